"""sluice: Spark-native jobs over order and payment topics and order-table change logs.

The package turns raw landed Kafka topics (order and payment JSON messages) and
MySQL change logs of the hot and cold order tables into decoded, deduplicated
streams, running totals, skew-safe counts, sliding-window risk alerts and a
per-channel ledger. Every job is a DataFrame plan; the same operators serve
batch replays and Structured Streaming queries.

Layout
------
``sources``    readers for landed topics and change logs, with explicit schemas
``functions``  column expressions: JSON decoding, Java-style number text, scans
``operators``  DataFrame -> DataFrame building blocks
``plans``      one function per named job, taking ``(spark, tables_dir)``
``sinks``      text, key-value, topic and table writers
``streaming``  Structured Streaming forms of the jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
