"""sensorlogs: equipment sensor logs turned into analysis-ready Spark tables.

The package is organised by role:

* ``sources``   -- readers and writers for the raw formats (text logs, gzip uploads,
  the ';'-separated wiring CSV, the multi-line JSON asset register, parquet tables).
* ``functions`` -- column expressions: the line grammar, typed casts, UTC calendar helpers.
* ``operators`` -- ``DataFrame -> DataFrame`` transforms (enrichment, failures,
  statistics, data quality, graph and sampling operators).
* ``plans``     -- runnable jobs: the batch load, SQL surface, sinks, ingestion and
  every named report, each taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
