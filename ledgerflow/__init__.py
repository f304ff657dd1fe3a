"""ledgerflow: transaction features and event-stream metrics on Apache Spark.

The package turns landed transaction files into per-user features and
summaries, and turns received newline-delimited JSON event lines into
per-window throughput, exact latency percentiles and purchase volume, both
in batch and on Structured Streaming.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.
"""

__all__ = ["schemas", "session"]
