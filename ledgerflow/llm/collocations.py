"""Phrases whose words occur together more often than by chance.

Counts come in stripes: each prefix has one counter of the words that follow it.  Its
keys stand for the phrase without its first word, which tells the next word too.  Tasks
build the stripes of their documents, and those of a prefix meet and are added up key by
key, without a row for each; only frequent phrases become rows.

Phrases grow by a word in each pass, and only where both parts one word shorter are
frequent.  Tasks look that up in a bitmap of fixed size.  A bit shared by two phrases
lets one be counted in vain, and never hides one.  Words and phrases are told apart by
64-bit hashes.

Most pairs of frequent words are rare, and their number grows faster than a corpus in
which ever more words become frequent.  So pairs are first counted by the slot of the
bitmap that they fall on, in about three bytes each, and only those on slots with enough
pairs get into stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.recovery import checkpointed
from ledgerflow.llm.words import WordHasher, mix, text_bytes, word_spans

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
#: Bits in the map of frequent phrases, a power of two.
FILTER_BITS = 1 << 27
#: A prefix with more than this share of all words has its stripe cut into slices, so at most 1 / share do.
HOT_SHARE = 0.001
#: Groups of candidates in a language whose best are found before they are ranked together.
RANKED_APART = 64
#: Bytes of text that a task reads at a time, about, and phrases that it counts before it passes them on.
STEP_BYTES = 2 << 20
HELD_PHRASES = 1_000_000
#: Places of word pairs that a task gathers before it passes on how many fell on each slot.
HELD_PLACES = 4_000_000
#: Slots whose counts are added up together; a slot's number within them takes 16 bits.
PAGE_SLOTS = 1 << 16

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATOR = _PIECE_END.copy()
_SEPARATOR[[0x20, 0x09]] = True
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _language_code(name: str) -> int:
    data = name.encode()
    return zlib.crc32(data) << 32 | zlib.crc32(data[::-1] + b"#")


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Languages, bytes, starts and ends of words, their ids, documents and pieces, some megabytes at a time."""
    hasher = WordHasher()
    for batch in batches:
        sizes = np.cumsum(np.diff(text_bytes(batch.column("text"))[1]))
        at = 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + STEP_BYTES, "right")))
            part = batch.slice(at, upto - at)
            at = upto
            data, offsets = text_bytes(part.column("text"))
            starts, ends, first = word_spans(data, offsets, _SEPARATOR)
            documents = np.repeat(np.arange(len(part)), np.diff(first))
            languages = part.column("lang").dictionary_encode()
            codes = np.array([_language_code(x) for x in languages.dictionary.to_pylist()], dtype=np.uint64)
            of_document = languages.indices.to_numpy()
            # The same word is another one in another language.
            words = mix(hasher(data, starts, ends) + codes[of_document[documents]]) if len(starts) else np.zeros(0, dtype=np.uint64)
            pieces = np.searchsorted(np.flatnonzero(_PIECE_END[data]), starts) + documents
            yield languages.dictionary.to_pylist(), of_document, data, starts, ends, words, documents, pieces


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names, of_document, data, starts, ends, words, documents, _ in _steps(batches):
        _, where, counts = np.unique(words, return_index=True, return_counts=True)
        spelled = [data[a:b].tobytes().lower() for a, b in zip(starts[where].tolist(), ends[where].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[k] for k in of_document[documents[where]].tolist()], pa.string()),
             pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def _word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        data, offsets = text_bytes(batch.column("phrase"))
        codes = np.array([_language_code(x) for x in batch.column("lang").to_pylist()], dtype=np.uint64)
        yield batch.append_column("id", pa.array(mix(hasher(data, offsets[:-1], offsets[1:]) + codes).view(np.int64)))


def _joined_ids(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Ids of phrases from those of their parts without the last and without the first word."""
    return mix(prefixes * _FACTOR + suffixes)


class FrequentIds:
    """A bitmap of ids; it may claim to hold an id that it doesn't, and never the reverse."""

    def __init__(self, ids: DataFrame, bits: int = FILTER_BITS):
        self.bits = bits
        slot = F.col("id").bitwiseAND(F.lit(bits - 1))
        # As many rows as the map has words at most, however many ids there are.
        found = ids.groupBy(F.shiftright(slot, 6).alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(id & 63 as int))")).alias("word")).toArrow()
        words = np.zeros(max(bits >> 6, 1), dtype=np.int64)
        words[found.column("at").to_numpy()] = found.column("word").to_numpy()
        self.packed = zlib.compress(words.tobytes(), 1)

    def opened(self) -> Callable[[np.ndarray], np.ndarray]:
        data = np.frombuffer(zlib.decompress(self.packed), dtype=np.uint8)

        def holds(ids: np.ndarray) -> np.ndarray:
            slots = ids & np.uint64(self.bits - 1)
            return (data[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0

        return holds


def _added_up(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    ids, prefixes, suffixes, counts = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(ids)
    first = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0))
    where = order[first]
    return ids[where], prefixes[where], suffixes[where], np.add.reduceat(counts[order], first)


def _stripe_rows(found: tuple[np.ndarray, ...], hot: np.ndarray, shards: int) -> pa.RecordBatch:
    """The stripes in ``found``, packed in one row for each shard; a hot prefix has a slice in every shard."""
    _, prefixes, suffixes, counts = found
    dealt = (mix(np.where(np.isin(prefixes, hot), suffixes, prefixes)) % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((prefixes, dealt))
    prefixes, suffixes, counts, dealt = (x[order] for x in (prefixes, suffixes, counts, dealt))
    stripes = np.flatnonzero(np.append(True, (prefixes[1:] != prefixes[:-1]) | (dealt[1:] != dealt[:-1])))
    rows = np.flatnonzero(np.append(True, np.diff(dealt[stripes]) != 0))
    ends = pa.array(np.append(stripes, len(prefixes)), pa.int32())
    counters = pa.StructArray.from_arrays(
        [pa.array(prefixes[stripes].view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(suffixes.view(np.int64))),
         pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["prefix", "suffixes", "counts"])
    return pa.RecordBatch.from_arrays([pa.array(dealt[stripes[rows]]), pa.ListArray.from_arrays(
        pa.array(np.append(rows, len(stripes)), pa.int32()), counters)], ["shard", "stripes"])


def _candidates(size: int, words: np.ndarray, pieces: np.ndarray, holds: Callable) -> tuple[np.ndarray, ...]:
    """Ids of all phrases of ``size`` words whose parts one word shorter are frequent, and of these parts, place by place."""
    if len(words) < size:
        return (words[:0],) * 3
    ids = words
    for _ in range(size - 2):
        ids = _joined_ids(ids[:-1], ids[1:])
    known = holds(ids)
    at = np.flatnonzero(known[:-1] & known[1:] & (pieces[:len(ids) - 1] == pieces[size - 1:]))
    return _joined_ids(ids[at], ids[at + 1]), ids[at], ids[at + 1]


def _slot_counts(frequent: FrequentIds, min_count: int):
    """How many pairs of frequent words fall on each slot, packed in one row for each page of slots."""

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        slots, counts = np.unique(np.concatenate(found), return_counts=True)
        # More than enough is enough, so most counts take a byte.
        counts = np.minimum(counts, min_count).astype(np.min_scalar_type(min_count))
        pages = slots // PAGE_SLOTS
        first = np.flatnonzero(np.append(True, np.diff(pages) != 0)[:len(pages)])
        spans = list(zip(first.tolist(), [*first[1:].tolist(), len(slots)]))
        within = (slots % PAGE_SLOTS).astype(np.uint16)
        return pa.RecordBatch.from_arrays(
            [pa.array(pages[first], pa.int64()), pa.array([within[a:b].tobytes() for a, b in spans], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], ["page", "slots", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds, found, held = frequent.opened(), [], 0
        for *_, words, _, pieces in _steps(batches):
            found.append((_candidates(2, words, pieces, holds)[0] & np.uint64(frequent.bits - 1)).astype(np.uint32))
            held += len(found[-1])
            if held > HELD_PLACES:
                yield packed(found)
                found, held = [], 0
        if held:
            yield packed(found)

    return run


def _full_slots(min_count: int):
    """The slots that at least ``min_count`` pairs fell on; all rows of a page are in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, slots, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total, at = totals.setdefault(page, np.zeros(PAGE_SLOTS, dtype=np.uint32)), np.frombuffer(slots, dtype=np.uint16)
                total[at] = np.minimum(total[at] + np.frombuffer(counts, dtype=np.min_scalar_type(min_count)), min_count)
        for page, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(page * PAGE_SLOTS + np.flatnonzero(total >= min_count), pa.int64())], ["id"])

    return run


def _stripes(size: int, frequent: FrequentIds, likely: FrequentIds | None, hot: np.ndarray, shards: int):
    """Stripes of the prefixes of ``size - 1`` words, of ``likely`` phrases only if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds, found, held = frequent.opened(), [], 0
        may_do = likely.opened() if likely else None
        for *_, words, _, pieces in _steps(batches):
            ids, prefixes, suffixes = _candidates(size, words, pieces, holds)
            if may_do:
                ids, prefixes, suffixes = (x[may_do(ids)] for x in (ids, prefixes, suffixes))
            phrases, where, counts = np.unique(ids, return_index=True, return_counts=True)
            if len(phrases):
                found.append((phrases, prefixes[where], suffixes[where], counts))
                held += len(phrases)
            if held > HELD_PHRASES:
                found = [_added_up(found)]
                held = len(found[0][0])
                if held > HELD_PHRASES // 2:
                    yield _stripe_rows(found[0], hot, shards)
                    found, held = [], 0
        if found:
            yield _stripe_rows(_added_up(found), hot, shards)

    return run


def _frequent_phrases(min_count: int):
    """Phrases that the stripes count at least ``min_count`` times; all stripes of a shard are in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, distinct = [], 0, 0
        for batch in batches:
            prefixes, suffixes, counts = batch.column("stripes").flatten().flatten()
            prefixes = np.repeat(prefixes.to_numpy().view(np.uint64), suffixes.value_lengths().to_numpy())
            suffixes = suffixes.flatten().to_numpy().view(np.uint64)
            found.append((_joined_ids(prefixes, suffixes), prefixes, suffixes, counts.flatten().to_numpy().astype(np.int64)))
            held += len(prefixes)
            if held > HELD_PHRASES + 2 * distinct:
                found = [_added_up(found)]
                held = distinct = len(found[0][0])
        if found:
            ids, prefixes, suffixes, counts = _added_up(found)
            often = counts >= min_count
            yield pa.RecordBatch.from_arrays([pa.array(x[often].view(np.int64)) for x in (prefixes, suffixes, counts, ids)],
                                             ["prefix", "suffix", "n", "id"])

    return run


def _extended(stripes: DataFrame, shorter: DataFrame, min_count: int) -> DataFrame:
    """The frequent phrases in ``stripes``, spelled and counted with all their beginnings and endings."""
    # A prefix (or the slice of a hot one) is in one shard, so its stripes are added up where they meet.
    merged = stripes.repartition("shard").mapInArrow(_frequent_phrases(min_count), "prefix long, suffix long, n long, id long")
    begin = shorter.select("lang", F.col("id").alias("prefix"), F.col("phrase").alias("begin"), "heads")
    end = shorter.select(F.col("id").alias("suffix"), F.col("phrase").alias("end"), "tails")
    return merged.join(begin, "prefix").join(end, "suffix").select(
        "lang", "id", "prefix", "suffix", "n", F.concat_ws(" ", "begin", F.substring_index("end", " ", -1)).alias("phrase"),
        F.array_append("heads", F.col("n")).alias("heads"), F.array_append("tails", F.col("n")).alias("tails"))


def _best_cut(phrases: DataFrame) -> Column:
    """The cut of lowest score: ``score``, ``k`` (words before it), ``l`` and ``r``."""
    def whole(x: Column) -> Column:
        return x.cast("decimal(18,0)")

    def cut(k: Column) -> Column:
        l, r = F.get("heads", k - 1), F.get("tails", F.size("tails") - k - 1)
        # 36 digits hold the products exactly.
        parts = {"above": whole(F.col("n") * 1000) * whole(F.col("total")), "below": whole(l) * whole(r)}
        score = F.call_function("div", parts["above"], parts["below"])
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads") - 1), cut))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The strongest phrases of 2 to ``max_words`` words in each language.

    A to Z count as lower case; spaces and tabs separate words, and no phrase crosses a
    line end or one of ``.,;:!?``.  A phrase occurs ``a`` times, at least ``min_count``.
    Cut in two parts that occur ``l`` and ``r`` times among ``n`` words, it scores
    ``1000 a n / (l r)``, rounded down, at its weakest cut (the first of equals).  A phrase
    is left out if a longer one covers all its occurrences.  Null texts are empty, a null
    language is ``und``, and repeated rows count each time.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``;
    ties go to the more frequent phrase, then to the first in byte order.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    counted = checkpointed(texts.mapInArrow(_word_counts, "lang string, phrase string, n long")
                           .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    totals = checkpointed(counted.groupBy("lang").agg(F.sum("n").alias("total")))
    words = totals.agg(F.sum("total")).first()[0] or 0
    frequent = counted.where(F.col("n") >= min_count).mapInArrow(_word_ids, "lang string, phrase string, n long, id long")
    shorter = checkpointed(frequent.withColumn("heads", F.array("n")).withColumn("tails", F.array("n")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = None
    for size in range(2, max_words + 1):
        hot = shorter.where(F.col("n") > HOT_SHARE * words).select("id").toArrow().column("id").to_numpy().view(np.uint64)
        parts, likely = FrequentIds(shorter.select("id")), None
        if size == 2:
            slots = texts.mapInArrow(_slot_counts(parts, min_count), "page long, slots binary, counts binary")
            likely = FrequentIds(slots.repartition(partitions, "page").mapInArrow(_full_slots(min_count), "id long"))
        stripes = texts.mapInArrow(_stripes(size, parts, likely, hot, 4 * partitions),
                                   "shard long, stripes array<struct<prefix: long, suffixes: array<long>, counts: array<int>>>")
        longer = checkpointed(_extended(stripes, shorter, min_count))
        if size > 2:
            kept = _uncovered(shorter, longer) if kept is None else kept.unionByName(_uncovered(shorter, longer))
        shorter = longer
    last = shorter.select("lang", "phrase", "n", "heads", "tails")
    kept = last if kept is None else kept.unionByName(last)
    scored = kept.join(F.broadcast(totals), "lang").withColumn("cut", _best_cut(kept))
    # No task ranks all phrases of a language: the best of each group are few.
    for groups in (RANKED_APART, 1):
        rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(groups)))
                                   .orderBy(F.desc("cut.score"), F.desc("n"), "phrase"))
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return scored.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def _uncovered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """``phrases`` but for those that one of ``longer``, by a word before or after, has in all places.

    A still longer phrase in all these places has one of ``longer`` between, so these suffice.
    """
    covering = longer.select(F.explode(F.array("prefix", "suffix")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("most"))
    return phrases.join(covering, "id", "left").where(F.col("most").isNull() | (F.col("most") < F.col("n"))).select(
        "lang", "phrase", "n", "heads", "tails")
