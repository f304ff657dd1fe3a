"""Fill-in-the-middle examples: texts cut at two line ends, their middle moved to the end.

Finding a line end by its number takes the number of lines before it.  A rolling hash
cuts texts into chunks at places that depend on the content alone, so passages that
texts share give equal chunks.  How many lines and characters a chunk holds is counted
once and kept in a cache that compares whole contents; running totals of these counts
lead to the chunk that holds a cut, and only that chunk is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import mix, text_bytes

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
#: Bytes that the rolling hash sees, and the shortest, usual and longest chunk.
WINDOW, SHORTEST, USUAL, LONGEST = 16, 256, 2048, 1 << 16
#: Bytes of chunks that a task keeps in its cache.
CACHE_BYTES = 64 << 20
#: Bytes of text that a task cuts at a time, about; a longer text is cut alone.
STEP_BYTES = 4 << 20

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of one text end."""
    if len(data) <= SHORTEST:
        return [len(data)] if len(data) else []
    rolled, width = _GEAR[data], 1
    while width < WINDOW:
        # Sums over a window twice as wide; a byte's share moves up a bit with each step away.
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
        width *= 2
    ends, last = [], 0
    for end in [*(np.flatnonzero(rolled[WINDOW - 1:] < np.uint32((1 << 32) // USUAL)) + WINDOW).tolist(), len(data)]:
        while end - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if end - last >= SHORTEST or end == len(data):
            if end > last:
                ends.append(end)
            last = end
    return ends


class ChunkCounts:
    """Number of line ends and of characters in chunks, remembered by content."""

    def __init__(self, limit: int = CACHE_BYTES):
        self.limit, self.held = limit, 0
        self.known: dict[bytes, tuple[int, int]] = {}

    def __call__(self, chunk: bytes) -> tuple[int, int]:
        found = self.known.get(chunk)
        if found is None:
            found = chunk.count(b"\n"), characters(chunk)
            self.known[chunk] = found
            self.held += len(chunk)
            while self.held > self.limit:
                oldest = next(iter(self.known))
                del self.known[oldest]
                self.held -= len(oldest)
        return found


def characters(data: bytes) -> int:
    """Code points that begin in ``data``."""
    return int(np.count_nonzero(np.frombuffer(data, dtype=np.int8) >= -64))


class LinePlaces:
    """Byte and character offsets of the line ends of one text."""

    def __init__(self, text: bytes, data: np.ndarray, counts: ChunkCounts):
        self.text, self.ends = text, [0, *chunk_ends(data)]
        summaries = [counts(text[a:b]) for a, b in zip(self.ends, self.ends[1:])]
        self.totals = np.cumsum([(0, 0), *summaries], axis=0)
        self.newlines = int(self.totals[-1, 0])
        self.lines = self.newlines + bool(text and not text.endswith(b"\n"))

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters in the first ``lines`` lines."""
        if lines == 0:
            return 0, 0
        if lines > self.newlines:
            return len(self.text), int(self.totals[-1, 1])
        chunk = int(np.searchsorted(self.totals[:, 0], lines)) - 1
        at = self.ends[chunk]
        part = np.frombuffer(self.text[at:self.ends[chunk + 1]], dtype=np.uint8)
        size = int(np.flatnonzero(part == 10)[lines - 1 - int(self.totals[chunk, 0])]) + 1
        return at + size, int(self.totals[chunk, 1]) + characters(self.text[at:at + size])


def _steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(np.diff(text_bytes(batch.column("text"))[1]))
    at = 0
    while at < len(batch):
        before = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, before + STEP_BYTES, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = ChunkCounts()
    for batch in batches:
        for part in _steps(batch):
            data, offsets = text_bytes(part.column("text"))
            forms, draws = part.column("form").to_pylist(), zip(part.column("one").to_pylist(), part.column("two").to_pylist())
            made = []
            for a, b, form, (one, two) in zip(offsets[:-1].tolist(), offsets[1:].tolist(), forms, draws):
                text = data[a:b].tobytes()
                places = LinePlaces(text, data[a:b], counts)
                if form == "plain":
                    made.append((places.lines, None, None, text))
                    continue
                first, last = sorted((one % (places.lines + 1), two % (places.lines + 1)))
                (start, before), (end, through) = places.after(first), places.after(last)
                prefix, middle, suffix = text[:start], text[start:end], text[end:]
                order = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
                made.append((places.lines, before, through - before,
                             b"".join(x.encode() if isinstance(x, str) else x for x in (*order, MIDDLE, middle))))
            n, prefix_chars, middle_chars, output = zip(*made)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(n, pa.int64()), part.column("form"), pa.array(prefix_chars, pa.int64()),
                 pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["row", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """Each text as an example of filling in its middle, which is zero or more whole lines.

    The seed and the id alone decide on the cuts and the form, so reruns agree, and rows
    that share an id (or have none) are cut by the same draws.  ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: ``percent`` of the
    texts are rearranged, and never one that is null or empty or holds a marker.

    Returns ``row`` (all columns but the text), ``n`` (lines), ``form``, ``prefix_chars``
    and ``middle_chars`` (null if plain) and ``output``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(text_col, F.lit(""))
    whole = (F.col("text") == "") | F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when(whole | (draw[2] % 100 >= percent), "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), text.alias("text"), digest.alias("digest")).select(
        "row", "text", form.alias("form"), draw[0].alias("one"), draw[1].alias("two"))
    schema = (T.StructType([rows.schema["row"]]).add("n", "long").add("form", "string").add("prefix_chars", "long")
              .add("middle_chars", "long").add("output", "string"))
    return rows.mapInArrow(_rearranged, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "|".join(MARKERS))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .otherwise(F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))))
