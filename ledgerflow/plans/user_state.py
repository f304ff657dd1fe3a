"""Per-user running totals kept as a table that landed files update in place.

Applying landed files aggregates their rows per user and merges the result
into the current version of a :class:`~ledgerflow.sources.versioned.VersionedTable`
with a full outer join on ``user_id``.  The table's log records which files
each version applied, so a file that was already applied is skipped after a
restart.  Per-user totals are counts, sums and a maximum, all mergeable, so
applying files one at a time in any order gives the totals of all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import transactions as txo
from ledgerflow.sources.versioned import VersionedTable

TOTALS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("amount_count", T.LongType()),
    T.StructField("amount_sum", T.DoubleType()),
    T.StructField("avg_amount", T.DoubleType()),
    T.StructField("last_event_timestamp", T.TimestampNTZType()),
])


class UserTotalsTable(VersionedTable):
    """Versioned per-user totals; updates are per-user deltas that add up."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, TOTALS_SCHEMA, txo.merge_user_totals)

    def apply_files(self, tx: DataFrame, files: list[str]) -> bool:
        """Apply the rows of landed ``files`` not applied yet; False when none is new."""
        done = {r[0] for r in self.applied_files().collect()}
        pending = [f for f in files if f not in done]
        if not pending:
            return False
        rows = tx.where(F.col("source_file").isin(pending))
        self.commit(txo.user_totals(rows), files=pending)
        return True

    def apply_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Apply one micro-batch of transaction rows once."""
        return self.upsert_batch(txo.user_totals(rows), batch_id)
