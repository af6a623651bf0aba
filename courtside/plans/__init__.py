"""Jobs over a folder of stored tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the stored tables as
``<name>.parquet``. Jobs read them with fixed schemas, compose operators and
return a DataFrame; jobs that load tables also write them, atomically, to a
fresh table store under the session's checkpoint folder.

Some modules carry reference SQL (DuckDB dialect, over views named after the
tables) stating what a job returns; the tests compare the two.
"""
