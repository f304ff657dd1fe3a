"""Batch readers for the landed tables.

Each reader applies the declared schema instead of inferring it, so a landed
file with a drifted column type fails the read rather than silently
changing the job.  Only the columns a query uses are read: Catalyst prunes
the Parquet ``ReadSchema`` to the projection and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of landed tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transactions")


def read_event_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received lines, spread over the cluster for the JSON decode.

    Decoding is the CPU-heavy step of every stream metric.  A large landing
    folder already splits into many more scan tasks than there are cores;
    a small one (a single file of a few row groups) is spread round-robin
    first so that all cores decode.
    """
    return with_min_parallelism(read_table(spark, base_dir, "event_lines"))


def with_min_parallelism(df: DataFrame) -> DataFrame:
    """``df`` unchanged when its scan already has a task per core, else spread evenly."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # a remote session exposes no partition counts; keep the scan as it is
    if splits >= cores:
        return df
    return df.repartition(cores)


def read_load_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_runs")


def read_nanosecond_parquet(spark: SparkSession, path: str, schema: T.StructType, ns_columns: list[str]) -> DataFrame:
    """Read Parquet whose ``ns_columns`` hold nanosecond timestamps, as microsecond zone-less times.

    Spark does not load nanosecond Parquet timestamps as timestamps, but it
    reads them as 64-bit integers when the schema says so.  Each value is
    then floored to whole microseconds (also before 1970) and returned as a
    ``timestamp_ntz`` column of the same name.  ``schema`` gives the other
    columns' types; the listed columns are read as ``bigint``.
    """
    from ledgerflow.operators.transactions import nanos_to_micros_ntz

    fields = [T.StructField(f.name, T.LongType()) if f.name in ns_columns else f for f in schema.fields]
    raw = spark.read.schema(T.StructType(fields)).parquet(path)
    return raw.select(*[nanos_to_micros_ntz(F.col(c)).alias(c) if c in ns_columns else F.col(c)
                        for c in raw.columns])
