"""A Parquet table that streaming micro-batches or landed files update in place.

The table is a folder of numbered versions.  An update reads the current
version, merges the new rows into it with a Spark join and writes the next
version; an append-only log then records which micro-batch (or which landed
files) the version applied.  The log entry is the commit point:

* a version folder without a log entry is an interrupted attempt, and the
  retry overwrites it;
* a batch id or file that already has a log entry is skipped, so replaying a
  micro-batch after a restart never applies it twice.

Each update is first written to a staging folder and read back, so the merge
never re-runs the (possibly stateful) plan that produced it and a lost
executor only repeats the merge.  The log holds one small row per update,
and every read of it is an aggregate over those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.keys import join_null_safe

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
])

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def replace_by_key(keys: Sequence[str]) -> Merge:
    """Merge that replaces every row whose key appears in the update (NULL keys match)."""
    def merge(current: DataFrame, update: DataFrame) -> DataFrame:
        kept = join_null_safe(current, update.select(*keys).distinct(), list(keys), "left_anti")
        return kept.unionByName(update)
    return merge


class VersionedTable:
    """A versioned Parquet table under ``root`` with schema ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Merge):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.log_path = f"{self.root}/_log"

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:09d}"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def current_version(self) -> int:
        value = self.log().agg(F.max("version")).head()[0]
        return int(value) if value is not None else 0

    def read(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (the latest commit by default); empty before any commit."""
        version = self.current_version() if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def batch_version(self, batch_id: int) -> int | None:
        """The version that committed micro-batch ``batch_id``, if any."""
        value = self.log().where(F.col("batch_id") == F.lit(batch_id)).agg(F.max("version")).head()[0]
        return int(value) if value is not None else None

    def applied_files(self) -> DataFrame:
        return self.log().where(F.col("source_file").isNotNull()).select("source_file").distinct()

    def commit(self, update: DataFrame, batch_id: int | None = None,
               files: Sequence[str] = ()) -> int:
        """Merge ``update`` into the table and commit it as the next version."""
        version = self.current_version() + 1
        staged = f"{self.root}/_staged/v{version:09d}"
        update.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(staged)
        merged = self.merge(self.read(), self.spark.read.schema(self.schema).parquet(staged))
        merged.write.mode("overwrite").parquet(self.version_path(version))
        entries = [(version, batch_id, f) for f in files] or [(version, batch_id, None)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        return version

    def upsert_batch(self, update: DataFrame, batch_id: int) -> bool:
        """Apply one micro-batch once; returns False for a batch already committed."""
        if self.batch_version(batch_id) is not None:
            return False
        self.commit(update, batch_id=batch_id)
        return True
