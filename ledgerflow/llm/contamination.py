"""Passages of benchmark items inside documents.

An Aho-Corasick automaton holds every window of consecutive words of the
benchmark items and reads each document once.  Words are runs of ASCII letters
and digits and of all characters beyond ASCII, with ``A`` to ``Z`` lower-cased;
the automaton works on word numbers, and found words are mapped back to their
bytes in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import WordHasher, text_bytes, word_spans

WINDOW_WORDS = 13
#: Words of benchmark text in one automaton, which every executor holds.
AUTOMATON_WORDS = 200_000

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[0:128] = True
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

_MATCHES = ("doc_id {id}, n_words long, hits array<int>, items array<string>, "
            "spans array<struct<start:int,end:int>>")


def _hashed_words(texts: pa.Array, hasher: WordHasher):
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, SEPARATORS)
    return hasher(data, starts, ends), starts, ends, first, offsets


def _automaton(items: list[tuple[str | None, str]], window: int):
    """The automaton, the sorted hashes of its words, and its shortest window."""
    words, _, _, first, _ = _hashed_words(pa.array([text for _, text in items], pa.string()), WordHasher())
    vocabulary = np.unique(words)
    numbers = (np.searchsorted(vocabulary, words) + 1).tolist()
    owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for (name, _), a, b in zip(items, first[:-1].tolist(), first[1:].tolist()):
        for k in range(a, max(b - window, a) + 1 if b > a else a):
            owners[tuple(numbers[k:min(k + window, b)])].update([] if name is None else [name])
    machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for key, names in owners.items():
        machine.add_word(key, (len(key), names))
    machine.make_automaton()
    return machine, vocabulary, min(map(len, owners), default=0)


def _known_runs(numbers: np.ndarray, shortest: int) -> tuple[list[int], list[int]]:
    """Starts and ends of the runs of benchmark words that are long enough for a window."""
    known = np.concatenate([[False], numbers > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1])
    starts, ends = edges[::2], edges[1::2]
    keep = ends - starts >= shortest
    return starts[keep].tolist(), ends[keep].tolist()


def _matcher(items: list[tuple[str | None, str]], window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, vocabulary, shortest = _automaton(items, window)
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                words, starts, ends, first, offsets = _hashed_words(part.column(1), hasher)
                place = np.searchsorted(vocabulary, words)
                numbers = np.zeros(len(words), dtype=np.int64)
                if len(vocabulary):
                    place[place == len(vocabulary)] = 0
                    numbers = np.where(vocabulary[place] == words, place + 1, 0)
                out: dict[str, list] = {"hits": [], "items": [], "spans": []}
                for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    hit, names = np.zeros(b - a, dtype=bool), set()
                    for x, y in zip(*_known_runs(numbers[a:b], shortest)) if shortest else ():
                        for last, (length, owners) in machine.iter(tuple(numbers[a + x:a + y].tolist())):
                            hit[x + last - length + 1:x + last + 1] = True
                            names |= owners
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
                    out["hits"].append(np.flatnonzero(hit).tolist())
                    out["items"].append(sorted(names))
                    out["spans"].append([{"start": int(starts[a + s] - offsets[k]), "end": int(ends[a + e - 1] - offsets[k])}
                                         for s, e in zip(edges[::2].tolist(), edges[1::2].tolist())])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(first), pa.int64()), pa.array(out["hits"], pa.list_(pa.int32())),
                     pa.array(out["items"], pa.list_(pa.string())),
                     pa.array(out["spans"], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["doc_id", "n_words", "hits", "items", "spans"])

    return match


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                      automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """For every document, what it shares with the benchmark.

    Returns ``doc_id``, ``n_words``, ``hits`` (numbers of the words inside any
    occurrence of a window), ``items`` (sorted ids of the items with occurring
    windows) and ``spans`` (start and end byte of each run of hit words).

    A window is ``window`` consecutive words of an item; a shorter item with
    words is one window.  Null and wordless texts match nothing.  A null item id
    is matched but not listed; rows that repeat an item change nothing.  Other
    columns of the inputs are ignored.  A benchmark of more than about
    ``automaton_words`` words is split over several automatons, each reading the
    documents once, so that what an executor holds stays bounded.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body")).where(
        "body is not null").distinct()
    words = items.agg(F.coalesce(F.sum(F.octet_length("body") / 4), F.lit(0))).first()[0]
    blocks = int(words // automaton_words) + 1
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("body"))
    if blocks > 1:
        # Rows may share an id but differ in text.
        texts = texts.select(F.struct("doc_id", F.xxhash64("body").alias("text")).alias("doc_id"), "body")
    schema = _MATCHES.format(id=texts.schema["doc_id"].dataType.simpleString())
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        part = texts.mapInArrow(_matcher([(r.item, r.body) for r in rows], window), schema)
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found
    # Sets, so that repeated rows add nothing; every row was read once for each automaton.
    merged = [F.array_sort(F.flatten(F.collect_set(c))).alias(c) for c in ("hits", "items", "spans")]
    rows = found.groupBy("doc_id").agg(F.first("n_words").alias("n_words"), *merged, (F.count("*") / blocks).cast("int").alias("copies"))
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id.doc_id", "n_words", *[F.array_distinct(c).alias(c) for c in ("hits", "items", "spans")])


def contamination(documents: DataFrame, benchmark: DataFrame, percent: int = 5, **columns) -> DataFrame:
    """:func:`benchmark_matches` with a verdict: contaminated when at least ``percent`` of the words are hit."""
    found = benchmark_matches(documents, benchmark, **columns)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"), "items", "spans")
