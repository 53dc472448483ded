"""Built-in jobs that run on a folder of subscriber tables.

Every job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a
DataFrame. A job that writes tables uses its own lakehouse in shared scratch space. To load a
persistent lakehouse, call the functions in ``tierhouse.plans`` or use the CLI.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries used by the tests.
"""
