"""tradeflow: stock-trade analytics on Spark DataFrames and Structured Streaming.

The package turns raw trade exports, staged daily files and a trade message
topic into reports, a staging table and a star-schema warehouse (a type-2
company dimension, a trading calendar and a trade fact table).

Layout:
    sources/    readers for the trade tables, staged CSV days and message topics
    sinks/      Parquet, CSV, JDBC and message writers with replace/append semantics
    functions/  column expressions: time parsing, money, JSON message codecs, calendar
    operators/  DataFrame -> DataFrame building blocks (aggregates, joins, SCD2, keys)
    plans/      end-to-end batch jobs, each with a runner over a folder of tables
    streaming/  Structured Streaming jobs over the message topic
"""

__version__ = "0.1.0"
