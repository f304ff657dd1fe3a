"""Approximate nearest neighbours by a neighbour graph.

NN-descent builds the graph: a neighbour of a neighbour is likely a neighbour, so
every pass compares points with those around their neighbours and keeps the nearest,
until a pass finds few nearer ones.  Points with a neighbour in common are compared in
one group, several thousand at a time, so a vector travels once to a group and not once
for every pair.  A query then walks the graph from point to nearer point until none of
the nearest it knows leads on.  Equal vectors are one point of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.recovery import checkpointed

#: Neighbours of each point in the graph.
DEGREE = 32
#: Points compared with one another to begin with.
FIRST_GROUP = 512
#: Points, about, that one task improves in a pass; each is compared with the neighbours of all.
GROUP = 1024
#: The graph is done when a pass replaces less than this share of all neighbours.
SETTLED = 0.05
#: Nearest points that a query keeps on its walk, which ends when the neighbours of all of them are known.
BEAM = 64
#: Distances that a task holds at a time.
BLOCK = 1 << 24


def distance(a: str, b: str) -> Column:
    """Euclidean distance of two vectors of equal length in double precision."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
                              F.lit(0.0), lambda total, x: total + x))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return np.asarray(flat, dtype=np.float32).reshape(len(vectors), -1)


def _nearest(vectors: np.ndarray, own: np.ndarray, degree: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of the points numbered in ``own``: their numbers, distances to all others, and the numbers of the nearest."""
    squares = (vectors * vectors).sum(axis=1)
    size, keep = min(256, BLOCK // max(1, len(vectors)) + 1), min(degree, len(vectors) - 1)
    for at in range(0, len(own), size):
        rows = own[at:at + size]
        far = squares - 2 * vectors[rows] @ vectors.T
        far[np.arange(len(rows)), rows] = np.inf
        yield rows, far, np.argpartition(far, keep - 1, axis=1)[:, :keep] if 0 < keep < len(vectors) - 1 else np.argsort(far, axis=1)[:, :keep]


def _first_neighbours(degree: int, group: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), group):
                # The last rows of a batch join those before them.
                part = batch.slice(max(0, min(at, len(batch) - group)), group)
                skip = len(part) - min(group, len(batch) - at)
                ids = part.column(0).to_numpy()
                near = [x for *_, found in _nearest(_matrix(part.column(1)), np.arange(skip, len(part)), degree) for x in ids[found].tolist()]
                yield pa.RecordBatch.from_arrays([part.column(0)[skip:], pa.array(near, pa.list_(pa.int64()))], ["id", "near"])

    return run


def _improved(degree: int):
    def run(led: pa.Table, around: pa.Table) -> pa.Table:
        around = around.sort_by("id")
        ids, vectors = around.column("id").to_numpy(), _matrix(around.column("vector"))
        own = np.searchsorted(ids, led.column("id").to_numpy())
        before = led.column("near").combine_chunks()
        ends = np.append(0, np.cumsum(before.value_lengths().to_numpy(zero_copy_only=False)))
        known = np.searchsorted(ids, before.flatten().to_numpy())
        # Rounding differs between groups, so a neighbour as far as the last one is no gain.
        rounding = 1e-5 * float((vectors * vectors).sum(axis=1).max(initial=0))
        near, gains = [], []
        for rows, far, found in _nearest(vectors, own, degree):
            at = len(near)
            row = np.repeat(np.arange(len(rows)), np.diff(ends[at:at + len(rows) + 1]))
            old = known[ends[at]:ends[at + len(rows)]]
            last = np.full(len(rows), -np.inf, dtype=far.dtype)
            np.maximum.at(last, row, far[row, old])
            last[np.bincount(row, minlength=len(rows)) < found.shape[1]] = np.inf
            nearer = np.take_along_axis(far, found, axis=1) < last[:, None] - rounding
            new = ~np.isin(found + np.arange(len(rows))[:, None] * len(ids), old + row * len(ids))
            gains += (nearer & new).sum(axis=1).tolist()
            near += ids[found].tolist()
        return pa.table({"id": led.column("id"), "near": pa.array(near, pa.list_(pa.int64())), "gained": pa.array(gains, pa.int64())})

    return run


def centred(points: DataFrame) -> DataFrame:
    """``points`` moved to lie around their mean, as 32-bit floats.

    That changes no distance, and far from the origin small distances would drown in
    the squares of large coordinates.
    """
    sums = points.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.avg(F.col("x").cast("double")).alias("mean"))
    mean = F.array(*[F.lit(r["mean"]) for r in sums.orderBy("place").collect()])
    return points.withColumn("vector", F.zip_with("vector", mean, lambda x, m: (x - m).cast("float")))


def neighbour_graph(points: DataFrame, degree: int = DEGREE, first_group: int = FIRST_GROUP, group: int = GROUP,
                    settled: float = SETTLED) -> DataFrame:
    """``id`` and ``near``, the ids of about the ``degree`` nearest, for ``points`` (id, vector) with distinct vectors."""
    # Points that are close along a random direction start in one group.
    along = F.aggregate(F.transform("vector", lambda x, k: x * (F.pmod(F.xxhash64(k), F.lit(2001)) - 1000)), F.lit(0.0), lambda a, x: a + x)
    size = points.count()
    groups = size // group + 1
    graph = checkpointed(points.withColumn("along", along).repartitionByRange(size // (8 * first_group) + 1, "along").sortWithinPartitions("along")
                         .select("id", "vector").mapInArrow(_first_neighbours(degree, first_group), "id long, near array<long>"))
    turn, gained = 0, size * degree
    while gained > settled * size * degree:
        # Points that share their neighbour of least hash are in one group, with everything around them.
        leader = F.array_min(F.transform(F.array_append("near", F.col("id")), lambda x: F.struct(F.xxhash64(x, F.lit(turn)), x.alias("leader"))))["leader"]
        led = graph.select("id", "near", F.pmod(F.xxhash64(leader), F.lit(groups)).alias("group"))
        edges = led.select("id", "group", F.explode("near").alias("other"))
        back = edges.select(F.col("other").alias("id"), F.col("id").alias("other")).join(led.select("id", "group"), "id")
        around = edges.select("group", F.col("other").alias("id")).unionByName(back.select("group", F.col("other").alias("id")))
        members = around.unionByName(led.select("group", "id")).distinct().join(points, "id").select(F.col("group").alias("of"), "id", "vector")
        graph = checkpointed(led.groupBy("group").cogroup(members.groupBy("of")).applyInArrow(
            _improved(degree), "id long, near array<long>, gained long"))
        turn, gained = turn + 1, graph.agg(F.sum("gained")).first()[0] or 0
    return graph.select("id", "near")


def _top(rows: DataFrame, count: int, order: list[str]) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= count)


def nearest(vectors: DataFrame, is_query: Column, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            degree: int = DEGREE, beam: int = BEAM, group: int = GROUP) -> DataFrame:
    """The nearest other rows of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the Euclidean
    distance in double precision).  Ties go to the smaller id.  Vectors that are null,
    empty or zero or hold a null, NaN or infinity take no part, nor do vectors of
    another length than most have.
    """
    usable = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asked")).where(usable)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("vector") == (lengths[0].n if lengths else 0))
    # -0.0 and 0.0 are one value.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.when(x == 0, F.abs(x)).otherwise(x)))
    points = checkpointed(rows.groupBy("vector").agg(F.min("vec_id").alias("id")).select("id", "vector"))
    placed = checkpointed(rows.join(points, "vector").select("vec_id", "id", "asked").distinct())
    graph = neighbour_graph(checkpointed(centred(points)), degree, group=group)

    # All queries with one vector walk as one.
    asked = placed.where("asked").select(F.col("id").alias("query")).distinct()
    origin = checkpointed(asked.join(points, asked.query == points.id).select("query", F.col("vector").alias("origin")))
    found = origin.select("query", F.col("query").alias("id"), F.lit(0.0).alias("far"), F.lit(False).alias("expanded"))
    while not found.where("not expanded").isEmpty():
        reached = (found.where("not expanded").join(graph, "id").select("query", F.explode("near").alias("id")).distinct()
                   .join(found.select("query", "id"), ["query", "id"], "left_anti"))
        fresh = reached.join(points, "id").join(origin, "query").select(
            "query", "id", distance("vector", "origin").alias("far"), F.lit(False).alias("expanded"))
        # What falls behind the nearest known never comes back, so it need not be kept.
        found = checkpointed(_top(found.withColumn("expanded", F.lit(True)).unionByName(fresh), max(beam, count + 1), ["far", "id"]).drop("rank"))

    # A point stands for all rows with its vector; of those, only the first can be among the nearest.
    first = placed.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))).where(F.col("place") <= count + 1)
    close = _top(found, count + 1, ["far", "id"]).select("query", "id", "far")
    answers = (placed.where("asked").select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"))
               .join(close, "query").join(first.select("id", "vec_id"), "id").where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("far", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", F.col("far").alias("score"))
