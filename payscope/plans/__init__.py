"""End-to-end reports over a folder of tables.

Every report takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one Parquet file per table (``wage_extract.parquet``,
``extract_lines.parquet``, ...).  Where plain SQL can state a report's
result, a ``*_SQL`` constant beside it gives that statement over the same
tables (registered as views under their names); the tests run it on DuckDB
and compare.
"""
