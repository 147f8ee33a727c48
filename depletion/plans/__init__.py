"""Jobs and queries over a folder of Parquet tables.

Every query function takes ``(spark, data_folder)`` and returns a DataFrame.
Where a query has an exact answer, a DuckDB statement of it sits beside the
function as a ``*_SQL`` constant.
"""
