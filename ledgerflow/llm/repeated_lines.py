"""Removal of lines that an earlier document holds already.

Lines are known by hashes of their normalised form.  What was seen lies in runs:
tables bucketed and sorted by hash, one for each batch of documents.  A new batch
looks its lines up in all runs by merge joins that shuffle the batch alone, and its
own lines become a run.  When a level holds :data:`RUNS_PER_LEVEL` runs, they are
compacted into one run of the next level, so a batch meets few runs however many
came before it.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.recovery import checkpointed, shared_folder, sized_for_join

#: Batches that :func:`without_repeated_lines` cuts a table into.
BATCHES = 4
#: Runs of one level that are compacted into one of the next.
RUNS_PER_LEVEL = 3
#: Shorter lines are never removed.
MIN_CHARS = 10

_HASHES = ["h1", "h2"]
_WHITE_SPACE = " \t\n\x0b\f\r"


def _lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case; text of ASCII characters alone takes the quicker function."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _row_name(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id; equal rows share a name and lose the same lines."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc``, ``name``, ``place`` (from 0) and 128 bits of hash for each line long enough to be removed."""
    lines = docs.select(F.col(id_col).alias("doc"), _row_name(id_col, text_col).alias("name"),
                        F.posexplode(F.split(_lower_ascii(F.col(text_col)), "\n")).alias("place", "line"))
    keys = lines.select("doc", "name", "place", F.btrim("line", F.lit(_WHITE_SPACE)).alias("line"))
    return keys.where(F.length("line") >= min_chars).select(
        "doc", "name", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


class SeenLines:
    """Levels of runs that hold the hashes of all lines added so far.

    Batches are added in the order that decides which document keeps a line.
    """

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.runs_per_level = spark, runs_per_level
        self.folder, self.prefix = shared_folder(spark, "lines"), f"lines_{uuid.uuid4().hex}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.tables = 0

    def _write(self, run: DataFrame) -> str:
        name = f"{self.prefix}_{self.tables}"
        self.tables += 1
        (run.write.bucketBy(self.buckets, *_HASHES).sortBy(*_HASHES).option("path", f"{self.folder}/{name}")
         .format("parquet").saveAsTable(name))
        return name

    def _new_in(self, name: str) -> DataFrame:
        return self.spark.table(name).where("not seen")

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.runs_per_level:
                # A line is new in one run only, so the runs hold no hash twice.
                merged = self._new_in(runs[0])
                for name in runs[1:]:
                    merged = merged.unionByName(self._new_in(name))
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(merged.repartition(self.buckets, *_HASHES)))
                self.levels[level] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of :func:`line_hashes` and return those of its lines that an earlier document holds.

        Earlier are all documents of former batches, and in the batch those of smaller id.
        """
        self._compact()
        # A frequent line is one row for each task before it is shuffled.
        batch = lines.groupBy(*_HASHES).agg(F.min("doc").alias("first"), F.max("doc").alias("last"),
                                            F.bool_or(F.col("doc").isNull()).alias("unnamed"))
        seen = F.lit(False)
        for number, name in enumerate(name for runs in self.levels for name in runs):
            batch = batch.join(self._new_in(name).select(*_HASHES, F.lit(True).alias(f"in_{number}")), _HASHES, "left")
            seen = seen | F.col(f"in_{number}").isNotNull()
        run = self._write(batch.select(*_HASHES, "first", "last", "unnamed", seen.alias("seen")))
        if not self.levels:
            self.levels.append([])
        self.levels[0].append(run)
        repeated = self.spark.table(run).where("seen or first < last or (unnamed and first is not null)")
        later = F.col("seen") | (F.col("doc") > F.col("first")) | (F.col("doc").isNull() & F.col("first").isNotNull())
        return lines.join(sized_for_join(repeated), _HASHES).where(later).select("name", "place")

    def forget_tables(self) -> None:
        """Take the runs out of the session's catalogue; their files stay in the shared folder."""
        for number in range(self.tables):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.prefix}_{number}")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES,
                           min_chars: int = MIN_CHARS, runs_per_level: int = RUNS_PER_LEVEL) -> DataFrame:
    """Each row's text without the lines that a document of smaller id holds.

    Lines are compared without ASCII white space at their ends and with A to Z in lower
    case; those of fewer than ``min_chars`` characters then always stay.  A document
    keeps all its copies of a line that is in no earlier one.  Rows with one id are one
    document, and rows without an id are one more that comes last.  A null text is an
    empty one, which is a single empty line.

    Returns ``row`` (all columns of ``docs``), ``n_lines``, ``n_dropped``, ``kept_text`` and ``kept_sha256``.
    """
    spark = docs.sparkSession
    cuts = docs.select(F.percentile_approx(id_col, [k / batches for k in range(1, batches)], 1000)).first()[0] if batches > 1 else None
    number = sum((F.when(F.col("doc") <= F.lit(cut), 0).otherwise(1) for cut in sorted(set(cuts or []))), F.lit(0))
    path = shared_folder(spark, "line-hashes")
    line_hashes(docs, id_col, text_col, min_chars).withColumn("batch", number).write.partitionBy("batch").parquet(path)
    hashes = spark.read.schema("doc long, name struct<id: long, text: long>, place int, h1 long, h2 long, batch int").parquet(path)

    seen = SeenLines(spark, runs_per_level)
    dropped = seen.add(hashes.where("batch = 0"))
    for batch in range(1, len(set(cuts or [])) + 1):
        dropped = dropped.unionByName(seen.add(hashes.where(F.col("batch") == batch)))
    places = checkpointed(dropped.groupBy("name").agg(F.collect_set("place").alias("places")))
    seen.forget_tables()

    rows = docs.select(F.struct("*").alias("row"), _row_name(id_col, text_col).alias("name"), F.coalesce(text_col, F.lit("")).alias("text"))
    # A generator splits each text once; a plain column would be split again for every line taken from it.
    split = rows.join(places, "name", "left").select("row", "text", "places", F.inline(F.array(F.struct(F.split("text", "\n").alias("lines")))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n"))
    found = split.select("row", F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"), text.alias("kept_text"))
    return found.withColumn("kept_sha256", F.sha2("kept_text", 256))
