"""Named queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that writes tables or runs a stream does so in a new folder under ``spark.checkpoint.dir``
and returns its output. The companion ``*_sql.py`` modules define equivalent queries in plain DuckDB
SQL, written for clarity rather than speed; the tests compare the results.
"""
