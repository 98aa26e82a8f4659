"""Analytical queries over the raw table, the marts and the report log."""
