"""End-to-end jobs over a folder of Parquet tables.

Every job is a function ``job(spark, tables_dir, ...) -> DataFrame`` that reads the tables it
needs from ``tables_dir`` and returns its result lazily (jobs that write files have run their
writes by the time they return, and return what they wrote, read back).
"""
