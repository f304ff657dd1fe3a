"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones.  Rotating the vectors
of three neighbouring letters by their place and multiplying them binds them to
the vector of that letter group; the sum over a text is the text's profile, and
the mean over the texts of a language is the language's prototype.  A text
gets the language whose prototype has the largest cosine with its profile.

Profiles are never built for single texts: the product of a text's profile with
a prototype is a sum over its letter groups, and their vectors are so close to
orthogonal that the profile's length follows from the group counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
UNKNOWN = "und"
_SLICE_TEXTS, _SLICE_CHARS = 500, 1 << 21
_CACHED_GROUPS = 200_000


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)], dtype=bool)


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append((text or "").lower())
        chars += len(part[-1])
        if len(part) >= _SLICE_TEXTS or chars >= _SLICE_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def letter_groups(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of three characters: distinct codes, the number of each group in them, and where each text's groups begin.

    Everything but letters counts as a space, and runs of spaces as one.  Groups do
    not cross texts; a text without letters has none.
    """
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
    is_letter = letters[codes]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = is_letter[1:] | is_letter[:-1] | (owner[1:] != owner[:-1])
    is_letter, owner = is_letter[keep], owner[keep]
    codes = np.where(is_letter, codes[keep], np.uint32(32))
    inside = (owner[:-2] == owner[2:]) & (is_letter[:-2] | is_letter[1:-1] | is_letter[2:])
    # Few characters occur, so groups are numbered through a table and not by sorting.
    seen = np.zeros(int(codes.max()) + 1, dtype=bool)
    seen[codes] = True
    characters = np.flatnonzero(seen)
    small = np.zeros(len(seen), dtype=np.int64)
    small[characters] = np.arange(len(characters))
    place, n = small[codes], len(characters)
    cells = ((place[:-2] * n + place[1:-1]) * n + place[2:])[inside]
    if n ** 3 <= 1 << 23:
        filled = np.zeros(n ** 3, dtype=bool)
        filled[cells] = True
        distinct = np.flatnonzero(filled)
        table = np.zeros(n ** 3, dtype=np.int32)
        table[distinct] = np.arange(len(distinct))
        number = table[cells]
    else:
        distinct, number = np.unique(cells, return_inverse=True)
    a, b, c = (characters[x].astype(np.uint64) for x in (distinct // (n * n), distinct // n % n, distinct % n))
    groups = (a << np.uint64(42)) | (b << np.uint64(21)) | c
    return groups, number, np.searchsorted(owner[:-2][inside], np.arange(len(texts) + 1))


class GroupVectors:
    """Vectors of letter groups, bound from rotated letter vectors."""

    def __init__(self, dimensions: int) -> None:
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).integers(0, 2, self.dimensions, dtype=np.int8) * 2 - 1
        return self.letters[code]

    def __call__(self, groups: np.ndarray) -> np.ndarray:
        out = np.ones((len(groups), self.dimensions), dtype=np.int8)
        for place, shift in enumerate((42, 21, 0)):
            codes, number = np.unique((groups >> np.uint64(shift)) & np.uint64((1 << 21) - 1), return_inverse=True)
            table = np.stack([np.roll(self._letter(int(c)), 2 - place) for c in codes])
            out *= table[number]
        return out


def _profiler(dimensions: int):
    """Per batch and language, the sum of its texts' profiles, each scaled by its number of letter groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, letters, totals = GroupVectors(dimensions), _letters(), {}
        for batch in batches:
            langs, at = batch.column(1).to_pylist(), 0
            for part in _slices(batch.column(0).to_pylist()):
                distinct, number, cuts = letter_groups(part, letters)
                own, at = langs[at:at + len(part)], at + len(part)
                names = sorted(set(own))
                weights = np.zeros((len(names), len(distinct)), dtype=np.float32)
                for name, a, b in zip(own, cuts[:-1].tolist(), cuts[1:].tolist()):
                    if b > a:
                        weights[names.index(name)] += np.bincount(number[a:b], minlength=len(distinct)) / (b - a)
                for k in range(0, len(distinct), 2000):
                    for name, row in zip(names, weights[:, k:k + 2000] @ vectors(distinct[k:k + 2000]).astype(np.float32)):
                        totals[name] = totals.get(name, 0) + row.astype(np.float64)
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array([v.tolist() for v in totals.values()])], ["lang", "profile"])

    return run


def prototypes(documents: DataFrame, text: Column, lang: Column, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One unit vector per language label, from all labelled texts."""
    rows = documents.select(text.cast("string").alias("text"), lang.cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    parts = rows.mapInArrow(_profiler(dimensions), "lang string, profile array<double>")
    summed = (parts.select("lang", F.posexplode("profile").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("profile")))
    found = {r.lang: np.array(r.profile) for r in summed.collect()}

    return {k: (v) / np.linalg.norm(v) for k, v in sorted(found.items()) if np.any(v)}


def _classifier(names: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, vectors = _letters(), GroupVectors(table.shape[1])
        known, values = np.zeros(0, dtype=np.uint64), np.zeros((0, len(names)))
        for batch in batches:
            langs, scores = [], []
            for part in _slices(batch.column(1).to_pylist()):
                distinct, number, cuts = letter_groups(part, letters)
                new = np.setdiff1d(distinct, known)
                if len(known) + len(new) > _CACHED_GROUPS:
                    known, values, new = known[:0], values[:0], distinct
                if len(new):
                    fresh = np.concatenate([vectors(new[k:k + 2000]).astype(np.float32) @ table.T for k in range(0, len(new), 2000)])
                    order = np.argsort(known := np.concatenate([known, new]))
                    known, values = known[order], np.concatenate([values, fresh])[order]
                products = values[np.searchsorted(known, distinct)]
                sums, size = np.zeros((len(part), len(names))), np.zeros(len(part))
                for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                    if b > a:
                        counts = np.bincount(number[a:b], minlength=len(distinct)).astype(float)
                        sums[k], size[k] = counts @ products, np.sqrt(counts @ counts * table.shape[1])
                best = sums.argmax(axis=1)
                cosine = sums[np.arange(len(part)), best] / np.maximum(size, 1)
                langs += [names[b] if s else UNKNOWN for b, s in zip(best, size)]
                scores += np.where(size > 0, np.clip(cosine, 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return run


def identified(documents: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text by the closest of ``profiles``.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1).  A text
    that is null or has no letters is ``und`` with score 0, as is every text when
    there are no profiles.  Ties go to the first language in code-point order.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    if not profiles:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = sorted(profiles)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_classifier(names, np.stack([profiles[n] for n in names]).astype(np.float32)),
                           f"doc_id {kind}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents that is never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2, F.lit(False))


def identified_by_own_labels(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             lang_col: str = "lang", dimensions: int = DIMENSIONS) -> DataFrame:
    """Learn from the labelled documents that are not held out, then identify all documents."""
    learned = prototypes(documents.where(~held_out(id_col)), F.col(text_col), F.col(lang_col), dimensions)
    found = identified(documents, learned, id_col, text_col)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
