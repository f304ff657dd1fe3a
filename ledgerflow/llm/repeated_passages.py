"""Removal of long passages that occur more than once, by suffix arrays.

A byte goes when a string of 200 bytes that covers it starts anywhere else too, in
the same or another document.  One suffix array of all text can't be built in
parts, so the text is dealt out such that equal strings always meet:

1. Of the short byte strings inside each 200-byte window, the one with the least
   hash is the window's anchor.  Equal windows have equal anchors.
2. Anchors that occur once belong to windows that occur once, and go no further.
   Where the stretches of text around all occurrences of an anchor are equal, all
   their windows are repeated.
3. The stretches around the other anchors are dealt out by anchor.  Each share gets
   a suffix array by induced sorting, and its permuted common prefixes tell which
   windows occur more than once.

Copies of one stretch count as one within a block of documents and again within a
share, so a passage with many copies is sorted once.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import meeting
from ledgerflow.llm.recovery import checkpointed
from ledgerflow.llm.suffixes import permuted_common_prefixes, suffix_array
from ledgerflow.llm.words import BYTE_VALUES, mix, powers, text_bytes

PASSAGE_BYTES = 200
ANCHOR_BYTES = 80
#: Bytes of text in one suffix array, about.
SHARE_BYTES = 2_000_000
#: Anchors whose stretches meet in one task, about.
SHARE_ANCHORS = 400_000
ONCE, EQUAL, MIXED = 0, 1, 2

_BASE = 0xD1342543DE82EF95
_PLACE_BITS = 28
_SLICE_BYTES = 1 << 20


class Anchors:
    """Finds the anchors of all windows of a text."""

    def __init__(self, passage: int) -> None:
        self.passage, self.size = passage, min(ANCHOR_BYTES, passage)
        self.up, self.down = powers(_BASE, _SLICE_BYTES * 2), powers(pow(_BASE, -1, 1 << 64), _SLICE_BYTES * 2)

    def __call__(self, data: np.ndarray, offsets: np.ndarray):
        """(text number, anchor hash, stretch hash, number of windows) of each run of windows with one anchor.

        The runs of a text follow each other from its first window to its last.
        """
        n = len(data) - self.size + 1
        if len(data) < self.passage:
            return tuple(np.zeros(0, dtype=kind) for kind in (np.int64, np.uint64, np.uint64, np.int64))
        if len(data) > len(self.up):
            self.up, self.down = powers(_BASE, len(data)), powers(pow(_BASE, -1, 1 << 64), len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_EXACT[data] * self.up[:len(data)], out=sums[1:])
        hashes = (sums[self.size:] - sums[:n]) * self.down[:n]
        # The least hash, then the first place: the place fills the low bits.
        least = ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(n, dtype=np.uint64)
        width, span = self.passage - self.size + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
        inside = np.arange(len(place)) + self.passage <= offsets[text + 1]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (place[1:] != place[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(first)
        counts = np.add.reduceat(inside, starts) if len(starts) else starts
        stretch = (sums[starts + counts + self.passage - 1] - sums[starts]) * self.down[starts]
        return text[starts], mix(hashes[place[starts]]), mix(stretch + counts.astype(np.uint64)), counts


#: Unlike word hashes, anchors tell capital letters apart.
BYTE_EXACT = mix(np.arange(1, 257, dtype=np.uint64))


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in runs of about :data:`_SLICE_BYTES`: (number of the first, bytes, offsets)."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, "right")) - 1)
        yield at, data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at]
        at = upto


def _anchor_blocks(passage: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Anchors(passage)

        def anchors(part: pa.RecordBatch) -> list[np.ndarray]:
            out = []
            for _, data, offsets in _slices(part.column(1)):
                text, hashes, stretches, counts = find(data, offsets)
                cuts = np.searchsorted(text, np.arange(1, len(offsets) - 1))
                out += np.split(np.stack([hashes, stretches >> np.uint64(32), counts.astype(np.uint64)]), cuts, axis=1)
            return out

        for name, ids, found in meeting.blocks(batches, anchors):
            hashes, stretches, counts = np.concatenate(found, axis=1)
            order = np.lexsort((stretches, hashes))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(stretches[order]) != 0)
            number = np.empty(len(order), dtype=np.uint32)
            number[order] = np.cumsum(new) - 1
            first = order[new]
            documents = b"".join([np.array([len(ids), len(order), *ids, *(f.shape[1] for f in found)], dtype=np.int64).tobytes(),
                                  number.tobytes(), counts.astype(np.uint8).tobytes(), hashes.astype(np.uint8).tobytes()])
            yield meeting.pack(name, hashes[first], np.bincount(number, minlength=len(first)), ranges, documents,
                               stretches[first].astype(np.uint32))

    return run


def _compare_stretches(rows: list[dict]) -> list[bytes]:
    """For each anchor of each block whether it occurs once, with equal stretches only, or with different ones."""
    anchors, stretches = (np.concatenate([np.frombuffer(r[c], dtype=np.uint32) for r in rows]) for c in ("hashes", "owners"))
    times = np.concatenate([np.frombuffer(r["counts"], dtype=np.uint8) for r in rows]).astype(np.int64)
    order = np.lexsort((stretches, anchors))
    starts = np.flatnonzero(np.concatenate([[True], np.diff(anchors[order]) != 0]))
    ends = np.append(starts[1:], len(order)) - 1
    same = stretches[order[starts]] == stretches[order[ends]]
    kind = np.where(same, np.where(np.add.reduceat(times[order], starts) > 1, EQUAL, ONCE), MIXED).astype(np.uint8)
    out = np.empty(len(order), dtype=np.uint8)
    out[order] = np.repeat(kind, ends - starts + 1)
    parts = np.split(out, np.cumsum([len(r["counts"]) for r in rows])[:-1])
    return [r["range"].to_bytes(4, "little") + part.tobytes() for r, part in zip(rows, parts)]


#: A run of windows whose anchor occurs elsewhere: where it starts, its length, what is known, and its share.
_RUN = np.dtype([("first", np.int64), ("windows", np.uint8), ("kind", np.uint8), ("part", np.uint8), ("range", np.int32)])


def _shared_runs(documents: bytes, answers: list[bytes]) -> pa.RecordBatch:
    n, anchors = np.frombuffer(documents, dtype=np.int64, count=2)
    ids, lengths = np.frombuffer(documents, dtype=np.int64, count=2 * n, offset=16).reshape(2, -1)
    at = 16 + 16 * int(n)
    number = np.frombuffer(documents, dtype=np.uint32, count=anchors, offset=at)
    windows, part = np.frombuffer(documents, dtype=np.uint8, offset=at + 4 * int(anchors)).reshape(2, -1)
    runs = np.zeros(anchors, dtype=_RUN)
    if anchors:
        runs["kind"] = np.frombuffer(b"".join(a[4:] for a in answers), dtype=np.uint8)[number]
        of_range = [np.full(len(a) - 4, int.from_bytes(a[:4], "little")) for a in answers]
        runs["range"] = np.concatenate(of_range)[number]
    runs["windows"], runs["part"] = windows, part
    total = np.cumsum(windows, dtype=np.int64) - windows
    begin = np.cumsum(lengths) - lengths
    runs["first"] = total - np.repeat(total[np.minimum(begin, max(anchors - 1, 0))] if anchors else begin, lengths)
    rows = [(i, r[r["kind"] != ONCE]) for i, r in zip(ids.tolist(), np.split(runs, begin[1:]))]
    rows = [(i, r) for i, r in rows if len(r)]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array([r.tobytes() for _, r in rows], pa.binary())],
                                      ["key", "runs"])


def _stretch_blocks(passage: int):
    """The distinct stretches of each block of documents that need sorting, by share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs(part: pa.RecordBatch) -> list[np.ndarray]:
            texts.extend(part.column(1).to_pylist())
            return [np.frombuffer(r, dtype=_RUN) for r in part.column(2).to_pylist()]

        texts: list[str] = []
        mapped = (b.filter(b.column(2).is_valid()) for b in batches)
        for name, ids, found in meeting.blocks(mapped, runs):
            known: dict[tuple[int, int, bytes], int] = {}
            number = []
            for text, own in zip(texts, found):
                mixed = own[own["kind"] == MIXED]
                data = (text or "").encode() if len(mixed) else b""
                for first, windows, _, part, where in mixed.tolist():
                    number.append(known.setdefault((where, part, data[first:first + windows + passage - 1]), len(known)))
            del texts[:len(ids)]
            stretches = sorted(known)
            place = {known[key]: k for k, key in enumerate(stretches)}
            documents = b"".join([np.array([len(ids), *ids, *map(len, found)], dtype=np.int64).tobytes(),
                                  np.concatenate(found).tobytes(), np.array([place[k] for k in number], dtype=np.int32).tobytes()])
            counts = np.bincount(np.array(number, dtype=np.int64), minlength=len(known))
            rows = []
            for where, group in itertools.groupby(stretches, key=lambda k: k[0]):
                group = list(group)
                sizes = np.array([(len(s), p) for _, p, s in group], dtype=np.uint16)
                times = np.array([min(2, counts[known[key]]) for key in group], dtype=np.uint8)
                rows.append((where, name, b"".join(s for *_, s in group), times.tobytes(), sizes.tobytes()))
            yield meeting.packed_rows(name, documents, rows)

    return run


def repeated_windows(stretches: list[bytes], passage: int) -> list[np.ndarray]:
    """For distinct stretches, which of their windows occur in another one or twice in the same."""
    data = np.frombuffer(b"\xff".join(stretches), dtype=np.uint8).astype(np.uint16) + 1
    # Text never holds the byte 0xff, so no window with a boundary is in a stretch.
    text = np.append(data, 0)
    order = suffix_array(text, 257)
    shared = permuted_common_prefixes(text, order, passage) >= passage
    # The suffix before one that shares a window shares it too.
    shared[order[:-1]] |= shared[order[1:]]
    ends = np.cumsum([len(s) + 1 for s in stretches])
    return [shared[e - len(s) - 1:e - passage] for e, s in zip(ends.tolist(), stretches)]


def _sort_shares(passage: int):
    def marks(stretches: list[bytes], times: dict) -> dict[bytes, bytes]:
        found = repeated_windows(stretches, passage)
        return {s: np.packbits(w | (times[s] > 1)).tobytes() for s, w in zip(stretches, found)}

    def run(rows: list[dict]) -> list[bytes]:
        """For each stretch of each block, a bit for every repeated window."""
        times: dict[bytes, int] = {}
        part_of: dict[bytes, int] = {}
        keys = []
        for row in rows:
            at, own = 0, []
            for (size, part), count in zip(np.frombuffer(row["owners"], dtype=np.uint16).reshape(-1, 2).tolist(), row["counts"]):
                own.append(row["hashes"][at:at + size])
                at += size
                times[own[-1]] = times.get(own[-1], 0) + count
                part_of[own[-1]] = part
            keys.append(own)
        # Equal windows are in one part, so whole parts can be sorted together or apart.
        repeated: dict[bytes, bytes] = {}
        share: list[bytes] = []
        size = 0
        for _, group in itertools.groupby(sorted(part_of, key=part_of.get), key=part_of.get):
            for stretch in group:
                share.append(stretch)
                size += len(stretch)
            if size >= SHARE_BYTES:
                repeated |= marks(share, times)
                share, size = [], 0
        repeated |= marks(share, times) if share else {}
        return [b"".join(repeated[k] for k in own) for own in keys]

    return run


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sorted spans that may overlap or touch, as maximal ones; two columns."""
    reach = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return np.stack([starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]], axis=1)


def _spans(passage: int):
    def run(documents: bytes, answers: list[bytes]) -> pa.RecordBatch:
        n = int(np.frombuffer(documents, dtype=np.int64, count=1)[0])
        ids, lengths = np.frombuffer(documents, dtype=np.int64, count=2 * n, offset=8).reshape(2, -1)
        runs = np.frombuffer(documents, dtype=_RUN, count=int(lengths.sum()), offset=8 + 16 * n)
        number = np.frombuffer(documents, dtype=np.int32, offset=8 + 16 * n + runs.nbytes)
        # Documents are set far apart, so that all spans of the block can be merged at once.
        first = runs["first"] + np.repeat(np.arange(n) << _PLACE_BITS, lengths)
        equal, mixed = runs["kind"] == EQUAL, runs["kind"] == MIXED
        windows = runs["windows"].astype(np.int64)
        # A stretch's bits fill whole bytes, so their places follow from the numbers of windows.
        size = np.zeros(int(number.max(initial=-1)) + 1, dtype=np.int64)
        size[number] = (windows[mixed] + 7) // 8
        bits = np.unpackbits(np.frombuffer(b"".join(answers), dtype=np.uint8))
        begin = np.cumsum(windows[mixed]) - windows[mixed]
        within = np.arange(int(windows[mixed].sum())) - np.repeat(begin, windows[mixed])
        hit = bits[within + np.repeat(8 * (np.cumsum(size) - size)[number], windows[mixed])] > 0
        starts = (within + np.repeat(first[mixed], windows[mixed]))[hit]
        starts = np.concatenate([first[equal], starts])
        ends = starts + passage
        ends[:int(equal.sum())] += windows[equal] - 1
        order = np.argsort(starts, kind="stable")
        spans = merged_spans(starts[order], ends[order]) if len(order) else np.zeros((0, 2), dtype=np.int64)
        owner = spans[:, 0] >> _PLACE_BITS
        parts = np.split(spans - (owner << _PLACE_BITS)[:, None], np.searchsorted(owner, np.arange(1, n)))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array([x.tobytes() for x in parts], pa.binary())], ["key", "spans"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 250):
            part = batch.slice(at, 250)
            sizes, removed, runs, digests, texts = [], [], [], [], []
            for text, blob in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                data, spans = (text or "").encode(), np.frombuffer(blob or b"", dtype=np.int64).reshape(-1, 2).tolist()
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
                sizes.append(len(data))
                removed.append(len(data) - sum(map(len, kept)))
                runs.append(len(spans))
                digests.append(hashlib.sha256(b"".join(kept)).hexdigest())
                # A span can begin or end inside a character, whose other bytes go too.
                texts.append("".join(x.decode(errors="ignore") for x in kept) if spans else text)
            columns = [*(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(digests), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, part.column(2)], ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", "row"])


def without_repeated_passages(documents: DataFrame, text_col: str = "text", passage: int = PASSAGE_BYTES) -> DataFrame:
    """Every document without the bytes of passages that occur more than once.

    Returns ``row`` (the document's columns), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` (of the remaining bytes) and ``kept_text``
    (the remaining whole characters; null stays null).  ``passage`` is at most 255
    bytes more than :data:`ANCHOR_BYTES`.  A null text is empty, and a text shorter
    than a passage is kept whole.  Repeated rows count as copies of one another.
    """
    row = F.struct(*[F.col(c) for c in documents.columns if c != text_col])
    texts = documents.select(F.col(text_col).cast("string").alias("text"), row.alias("row"))
    # What is removed depends on the text alone, so rows with the same content can share a key.
    texts = texts.select(F.xxhash64("text", F.to_json("row")).alias("key"), "text", "row")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    anchors = 2 * size / (passage - min(ANCHOR_BYTES, passage) + 2)
    packed = texts.select("key", "text").mapInArrow(_anchor_blocks(passage, int(anchors // SHARE_ANCHORS) + 1), meeting.PACKED)
    runs = checkpointed(meeting.exchanged(packed, _compare_stretches, _shared_runs, "key long, runs binary").dropDuplicates(["key"]))
    stretches = texts.join(runs, "key", "left").select("key", "text", "runs").mapInArrow(_stretch_blocks(passage), meeting.PACKED)
    spans = meeting.exchanged(stretches, _sort_shares(passage), _spans(passage), "key long, spans binary").dropDuplicates(["key"])
    return texts.join(spans, "key", "left").select("text", "spans", "row").mapInArrow(
        _cut, f"n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string, row {texts.schema['row'].dataType.simpleString()}")
