SELECT *, count(*) OVER () AS rows_loaded FROM location_daily
