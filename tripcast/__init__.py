"""Trip and weather analytics on Spark.

The package turns raw yellow-cab trip files and weather API responses into a
trip fact table, a weather table and four marts, and offers the checks,
reports and streams a data team runs around them.  Everything is expressed with
the DataFrame and Structured Streaming APIs so that Catalyst plans each job.

Layout:

* ``functions``  column expressions (duration, labels, time parsing, rounding)
* ``sources``    readers for trip files, lookups, payloads, JDBC tables
* ``sinks``      lake, JSON Lines and JDBC writers
* ``operators``  DataFrame -> DataFrame building blocks (dedupe, enrich, ids,
  weather parsing, quality checks, joins with a size-checked broadcast)
* ``plans``      the marts and reports, each a function over DataFrames, plus
  runnable jobs that take ``(spark, tables_dir)``
* ``streaming``  the weather streams with checkpoints and quarantines
"""

__version__ = "0.1.0"
