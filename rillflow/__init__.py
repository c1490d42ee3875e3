"""rillflow: log, text, web-usage, market-data and file-ingest jobs on Spark.

Every job is a plain ``DataFrame -> DataFrame`` composition of built-in Spark SQL
expressions, so the same transform serves batch and Structured Streaming runs.
"""

__version__ = "0.1.0"
