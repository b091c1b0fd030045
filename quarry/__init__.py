"""quarry: table and stream analytics built on Spark DataFrames.

The package is organised by layer:

* ``quarry.sources``   - readers and writers at the edges (Parquet tables, landing text,
  JDBC, workbooks, paged services, locale CSV export).
* ``quarry.functions`` - native column expressions (name keys, amounts, percents, dates).
* ``quarry.operators`` - DataFrame-in, DataFrame-out building blocks (change data, windows,
  joins, reports, ledger close, marts, features, models, drift tests, audit rules).
* ``quarry.streaming`` - Structured Streaming jobs (file ingestion, change streams,
  windowed features, stream scoring).
* ``quarry.plans``     - named jobs over the raw tables, each a function ``(spark, root)``
  returning a DataFrame.
"""

__all__ = ["session"]
