"""Streaming readers for landed files.

Landed files are read with the file stream source and their declared
schema.  ``glob`` selects files inside the landing folder (for example one
table's file), and ``max_files_per_trigger`` bounds each micro-batch, which
is how the stream keeps every batch, and every per-run group in it, within
executor memory.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.sources.tables import table_path


def table_location(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter under which landed table ``name`` can be streamed.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as a single file is streamed as its parent folder filtered to
    that file name, since a stream source reads folders.
    """
    path = table_path(base_dir, name)
    files = spark.read.schema(schemas.SCHEMAS[name]).parquet(path).inputFiles()
    leaf = f"{name}.parquet"
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + leaf):
        return base_dir.rstrip("/"), leaf
    return path, None


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def landed_lines(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return landed_stream(spark, folder, schemas.EVENT_LINES, glob, max_files_per_trigger)


def landed_transactions(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    return landed_stream(spark, folder, schemas.TRANSACTIONS, glob, max_files_per_trigger)


def landed_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      by_run: bool = False) -> DataFrame:
    """Newline-delimited text files (such as published NDJSON events) as a stream of ``line``.

    With ``by_run``, the files lie in a folder ``run_id=N`` for each run, and the stream has ``run_id`` too.
    Only a newline ends a line.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if by_run:
        reader = reader.schema(T.StructType().add("value", "string").add("run_id", "long"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumnRenamed("value", "line")


def in_landing_order(rows: DataFrame, position: Column, parts: int) -> Iterator[DataFrame]:
    """A landed table cut into ``parts`` again, by equal ranges of the whole number ``position``.

    Landed one after another, they show a stream job the table as it came in.  Rows
    without a position are in the first part; a part can be empty.
    """
    low, high = rows.agg(F.min(position), F.max(position)).head()
    low, high = low or 0, high or 0
    width = (high - low) // parts + 1
    for start in range(low, low + parts * width, width):
        inside = (position >= start) & (position < start + width)
        yield rows.where(inside | position.isNull() if start == low else inside)
