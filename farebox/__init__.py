"""farebox: taxi-trip data pipelines and analytics on Spark.

The package loads monthly trip files, lands them in a partitioned lake,
models them as deduplicated facts with a zone dimension, checks their
quality, answers revenue and demand questions, and aggregates a live trip
topic in event-time windows. Every transformation is a DataFrame plan that
Catalyst optimizes; nothing is collected to the driver.

Layout:
    sources/    readers for Parquet, CSV, catalog tables, JDBC, many months
    sinks/      lake, catalog-table and JDBC writers
    functions/  column expressions (keys, time parsing, JSON, rounding)
    operators/  cleaning, relational helpers, data-quality checks, sessions
    plans/      staging and core models, analytical questions, warehouse
    streaming/  topic publish/decode, windowed stream aggregations, delivery
    jobs/       one ``(spark, root)`` job per named query over a table root
"""

__version__ = "0.1.0"
