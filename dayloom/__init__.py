"""dayloom: date-partitioned, rerun-safe data pipelines on Spark DataFrames.

The library is a set of plain functions from DataFrames to DataFrames or Columns,
plus a few writers. Jobs compose them with ``DataFrame.transform`` and can be called
from any scheduler.

Subpackages:
    functions  Column expressions (date strings, intervals, strict casts, URIs).
    operators  DataFrame operators (task-log state, readiness, tables, routing, rates).
    sources    Readers and writers (Parquet, CSV, text, JSON, JDBC, object checks).
    streaming  Structured Streaming ingests and joins.
    plans      End-to-end jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
