"""forgeline: Spark-native analytics for engine-assembly production records.

The package cleans raw gateway exports, loads them into a star schema
(one fact table, three dimensions), flags unusual units with z-scores and a
distributed isolation forest, reports data quality and machine drift, and
answers the operational questions a production dashboard asks.

Layout:
    functions/  Column expressions (parsing, calendar keys, labels).
    sources/    Readers and writers: raw landing rows, warehouse tables, JDBC.
    operators/  DataFrame -> DataFrame building blocks.
    plans/      Jobs and queries wired to tables, taking (spark, data_dir).
    streaming/  Structured Streaming variants of the load.
"""

__version__ = "0.1.0"
