"""Repeated lines, fill-in-the-middle examples and phrases, against plain versions over made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import collocations, fill_in_middle, repeated_lines

SPACE = " \t\n\x0b\f\r"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    lines = ["".join(rng.choices("abÉé ß€", k=rng.randint(0, 30))) for _ in range(60)]
    made = ["\n".join(rng.choices(lines, k=rng.randint(1, 40))) for _ in range(80)]
    return [*made, None, "", "\n", "\n\n", "no end", "ends\n", "\tA LONGER line \r\nother line here", "a longer line\nother line here\na longer line",
            "holds <S> already", "x" * 300_000, "\n" * 5000, *made[:3], "ab" * 5000 + "\n" + "word " * 40_000]


@pytest.mark.parametrize("batches, runs_per_level", [(1, 3), (5, 2)])
def test_repeated_lines_match_a_plain_version(spark, texts, batches, runs_per_level):
    # Rows that share an id are one document; rows without an id are the last one.
    ids = [*range(len(texts)), 3, 3, None, None]
    rows = list(zip(ids, [*texts, texts[3], texts[5], texts[9], "only here, twice\nonly here, twice"]))

    def key(line: str) -> str | None:
        found = lowered(line.strip(SPACE))
        return found if len(found) >= 10 else None

    first: dict[str, float] = {}
    for number, text in rows:
        for line in (text or "").split("\n"):
            if key(line):
                at = float("inf") if number is None else number
                first[key(line)] = min(first.get(key(line), at), at)
    expected = []
    for number, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or first[key(x)] == (float("inf") if number is None else number)]
        expected.append((number, len(lines), len(lines) - len(kept), "\n".join(kept)))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, place string, h1 int")
    found = repeated_lines.without_repeated_lines(docs, batches=batches, runs_per_level=runs_per_level).collect()
    assert Counter((r.row.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found) == Counter(expected)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest() for r in found)


def test_no_lines_at_all(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.without_repeated_lines(empty).count() == 0
    assert fill_in_middle.fill_in_middle(empty).count() == 0
    assert collocations.collocations(empty.withColumn("lang", F.lit("en"))).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {(r.n_lines, r.n_dropped, r.kept_text) for r in repeated_lines.without_repeated_lines(blank).collect()} == {(1, 0, "")}


def test_middles_are_cut_at_drawn_lines_and_put_back(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "one\ntwo", "x")], "doc_id long, text string, form string")
    made = fill_in_middle.fill_in_middle(docs)
    found = {r.row.doc_id: r for r in made.withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()}
    assert len(found) == len(texts) + 1
    forms = set()
    for number, text in enumerate(texts):
        text, row = text or "", found[number]
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{number}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or "<S>" in text:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.again) == (len(units), text)
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}


def test_chunks_of_a_shared_passage_are_counted_once():
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh \n", k=60_000)).encode()
    counts = fill_in_middle.ChunkCounts()
    for start in (b"", b"another start\n"):
        text = start + passage
        places = fill_in_middle.LinePlaces(text, fill_in_middle.np.frombuffer(text, dtype="uint8"), counts)
        assert places.newlines == text.count(b"\n")
    assert counts.held < 1.2 * len(passage)
    small = fill_in_middle.ChunkCounts(limit=1000)
    fill_in_middle.LinePlaces(passage, fill_in_middle.np.frombuffer(passage, dtype="uint8"), small)
    assert small.held <= 1000


def test_phrases_match_a_plain_version(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "New", "york", "city", "hall", "é", "a\x00b", "und"]
    made = []
    for _ in range(400):
        parts = rng.choices([["new", "York"], ["New", "York", "City", "Hall"], ["of", "the"], *[[w] for w in vocabulary]], k=rng.randint(0, 30))
        made.append("".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for part in parts for w in part))
    langs = ["en", "fr", None, "und"]
    rows = [(text, langs[k % 4], k) for k, text in enumerate(made)] + [(None, "en", 0), ("", None, 0), (" .", "xx", 0)]

    least, counts, totals = 8, Counter(), Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            found = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(found)
            counts.update((lang, *found[k:k + size]) for size in range(1, 6) for k in range(len(found) - size + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    expected = []
    for lang in totals:
        own = []
        for p, a in candidates.items():
            inside = any(q[0] == p[0] and len(q) > len(p) and b >= a and any(q[k:k + len(p) - 1] == p[1:] for k in range(1, len(q)))
                         for q, b in candidates.items())
            if p[0] == lang and not inside:
                cuts = [(1000 * a * totals[lang] // (counts[p[:k]] * counts[(lang, *p[k:])]), k, counts[p[:k]], counts[(lang, *p[k:])]) for k in range(2, len(p))]
                score, _, l, r = min(cuts)
                own.append((-score, -a, " ".join(p[1:]).encode(), l, r))
        expected += [(lang, k + 1, p.decode(), -a, l, r, totals[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(own)[:20])]
    docs = spark.createDataFrame(rows, "text string, lang string, id int").repartition(3)
    found = collocations.collocations(docs, min_count=least, top=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert [t for _, t in found.dtypes] == ["string", "bigint", "string"] + ["bigint"] * 5


def test_rare_pairs_of_frequent_words_stay_out_of_stripes(spark, monkeypatch):
    """Made-up text: each of 60 words is frequent, and one pair of them; thousands of other pairs occur a few times."""
    text = " ".join(random.Random(5).choices([f"w{k}" for k in range(60)], k=6000)) + " . w1 w2" * 50
    counted, extended = [], collocations._extended

    def spied(stripes, *rest):
        entries = F.aggregate("stripes", F.lit(0), lambda n, stripe: n + F.size(stripe["suffixes"]))
        counted.append(stripes.agg(F.sum(entries)).first()[0])
        return extended(stripes, *rest)

    monkeypatch.setattr(collocations, "_extended", spied)
    docs = spark.createDataFrame([(text, "en")], "text string, lang string")
    assert [r.phrase for r in collocations.collocations(docs, min_count=30, max_words=2).collect()] == ["w1 w2"]
    assert counted == [1]


def test_scores_beyond_64_bits_are_exact(spark):
    n, total, l, r = 123_456_789_012_345, 98_765_432_109_876_543, 223_456_789_012_345, 323_456_789_012_345
    row = spark.createDataFrame([(n, total, [l, n], [r, n])], "n long, total long, heads array<long>, tails array<long>")
    cut = row.select(collocations._best_cut(row).alias("cut")).first().cut
    assert cut.score == 1000 * n * total // (l * r)
