"""Tables that a stream's micro-batches write, each batch visible once and as a whole.

Every attempt at a micro-batch writes to folders of its own, and one row in the log
then commits it.  What a failed attempt left behind is in no committed folder, so a
repeated micro-batch neither doubles nor overwrites anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = T.StructType().add("batch_id", "long").add("attempt", "string")


class CommittedBatches:
    """Tables below ``root``; ``state`` tables are read as of the latest batch, others over all batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.log_path = spark, root, f"{root}/_commits"
        self.last = None
        # An empty part, so that the log can be read before the first commit.
        self._append(spark.range(0), 0, "")

    def _append(self, rows: DataFrame, batch_id: int, attempt: str) -> None:
        rows.select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt")).coalesce(1).write.mode(
            "append").parquet(self.log_path)

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG).parquet(self.log_path)

    def latest(self) -> tuple[int, str] | None:
        """Number and attempt of the last committed batch."""
        self.last = self._log().orderBy(F.desc("batch_id")).first()
        return self.last

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame, attempt: str) -> DataFrame:
        """Write one attempt's rows of ``table`` and read them back."""
        path = f"{self.root}/{table}/attempt={attempt}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def commit(self, batch_id: int, attempt: str) -> None:
        self._append(self.spark.range(1), batch_id, attempt)

    def state(self, table: str, schema: T.StructType) -> DataFrame:
        """``table`` as the batch that :meth:`latest` found last left it."""
        if self.last is None:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/attempt={self.last.attempt}")

    def all(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of all committed batches."""
        if self.latest() is None:
            return self._empty(schema)
        rows = self.spark.read.schema(T.StructType([*schema.fields, _LOG["attempt"]])).parquet(f"{self.root}/{table}")
        return rows.join(F.broadcast(self._log().select("attempt")), "attempt", "left_semi").drop("attempt")
