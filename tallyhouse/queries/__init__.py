"""Jobs and reports with a common signature: `query(spark, data_dir)` returns a DataFrame.

`data_dir` contains the input tables (see `sources.tables`). Queries that persist tables write to the
shared scratch directory (see `sources.scratch`); call the underlying job to choose the output location.
"""
