"""Counts of hashes over all documents, without a row for each hash.

Documents hold far too many hashes (of shingles or byte strings) to shuffle them
as rows.  Instead, tasks pack the distinct hashes of a block of documents into
one sorted array for each range of hash values.  All arrays of a range meet in
one group, which counts in how many places each hash occurs and sends every
block its answers, again packed.  A hash takes part once for each block however
often it occurs there, so a frequent one makes no group large.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Hashes that meet in one group, about.
RANGE_HASHES = 2_000_000
#: Hashes in one block of documents, about; a longer document is a block of its own.
BLOCK_HASHES = 1_000_000

PACKED = "range long, block string, hashes binary, counts binary, owners binary"
_ANSWERED = "block string, range long, answer binary"


def ranges_for(hashes: float) -> int:
    return int(hashes // RANGE_HASHES) + 1


def pack(block: str, hashes: np.ndarray, counts: np.ndarray, ranges: int, documents: bytes,
         owners: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each range with the block's hashes, and one that carries ``documents``.

    ``hashes`` are distinct and sorted; ``counts`` are their occurrences in the
    block.  32 bits of each hash within its range are compared, so that a few in ten
    thousand count too high, and none too low.
    """
    scaled = (hashes >> np.uint64(32)) * np.uint64(ranges)
    cuts = np.searchsorted(scaled >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
    rest = (scaled + (((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(ranges)) >> np.uint64(32))).astype(np.uint32)
    small = np.minimum(counts, 255).astype(np.uint8)
    return packed_rows(block, documents, [(r, block, rest[a:b].tobytes(), small[a:b].tobytes(), b"" if owners is None else owners[a:b].tobytes())
             for r, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a])


def packed_rows(block: str, documents: bytes, rows: list[tuple]) -> pa.RecordBatch:
    """Rows of :data:`PACKED` with one more, in a range of its own, that carries ``documents`` to the block's answers."""
    rows = [(-1 - zlib.crc32(block.encode()), block, b"", b"", documents), *rows]
    kinds = (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["range", "block", "hashes", "counts", "owners"])


def levels_only(levels: np.ndarray, owners: bytes) -> bytes:
    return levels.tobytes()


def exchanged(packed: DataFrame, compute: Callable[[list[dict]], list[bytes]],
              finish: Callable[[bytes, list[bytes]], pa.RecordBatch], schema: str) -> DataFrame:
    """Rows of ``finish(documents, answers)`` for each block of ``packed`` rows.

    ``compute`` gets all rows of one range, from every block, and returns an answer
    for each.  A block's answers follow the ranges upwards.
    """

    def answer(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["block"])
        answers = [r["owners"] for r in rows] if rows[0]["range"] < 0 else compute(rows)
        return pa.table({"block": pa.array([r["block"] for r in rows]), "range": pa.array([r["range"] for r in rows]),
                         "answer": pa.array(answers, pa.binary())})

    def collect(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["range"])
        return pa.Table.from_batches([finish(rows[0]["answer"], [r["answer"] for r in rows[1:]])])

    return packed.groupBy("range").applyInArrow(answer, _ANSWERED).groupBy("block").applyInArrow(collect, schema)


def counted(packed: DataFrame, finish: Callable[[bytes, list[bytes]], pa.RecordBatch], schema: str,
            answer: Callable[[np.ndarray, bytes], bytes] = levels_only) -> DataFrame:
    """:func:`exchanged` for rows that :func:`pack` made.

    Each answer is ``answer(levels, owners)`` of one range, where a hash that occurs
    once everywhere has level 0 and others have higher levels the more they occur.
    """

    def compute(rows: list[dict]) -> list[bytes]:
        blobs = [np.frombuffer(r["hashes"], dtype=np.uint32) for r in rows]
        distinct, number = np.unique(np.concatenate(blobs), return_inverse=True)
        counts = np.concatenate([np.frombuffer(r["counts"], dtype=np.uint8) for r in rows])
        total = np.bincount(number, counts.astype(float), len(distinct))
        level = np.minimum(np.floor(np.log2(np.maximum(total, 1)) * 8), 255).astype(np.uint8)[number]
        return [answer(part, r["owners"]) for r, part in zip(rows, np.split(level, np.cumsum([len(b) for b in blobs])[:-1]))]

    return exchanged(packed, compute, finish, schema)


def blocks(batches: Iterator[pa.RecordBatch], hashes_of: Callable[[pa.RecordBatch], list[np.ndarray]]):
    """Documents grouped into blocks: (name, ids, hash arrays).  Names are unique within the table."""
    task, made = TaskContext.get().partitionId(), 0
    ids: list = []
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for at in range(0, len(batch), 250):
            part = batch.slice(at, 250)
            for key, found in zip(part.column(0).to_pylist(), hashes_of(part)):
                ids.append(key)
                held.append(found)
                size += len(found) + 1
                if size >= BLOCK_HASHES:
                    yield f"{task}.{made}", ids, held
                    ids, held, size, made = [], [], 0, made + 1
    if ids:
        yield f"{task}.{made}", ids, held
