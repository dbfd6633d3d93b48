"""estuary: ingest, clean, profile and export tables with Spark, and alert on event streams.

Every public function takes and returns Spark DataFrames or Columns; the caller owns the
SparkSession. Sub-packages:

- ``functions``  column expressions (text tidying, JSON paths, UTC time arithmetic)
- ``sources``    readers for Parquet tables, text CSV, landed JSON Lines and HTTP pages
- ``sinks``      CSV, JSON Lines, XML and webhook writers with overwrite and row counts
- ``operators``  DataFrame -> DataFrame building blocks (cleaning, profiling, events, users, runs)
- ``plans``      end-to-end jobs over a folder of tables, one function per job
- ``streaming``  Structured Streaming versions of the event, relay and ingest jobs
"""

__version__ = "0.1.0"
