"""Operators on documents, against plain versions over small made-up texts."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from ledgerflow.llm import contamination, languages, licenses, mixing, near_duplicates, repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, items string, spans string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = words(1, 300)
    edited = [w if k % 60 else "changed" for k, w in enumerate(base)]
    half = base[:150] + words(2, 150)
    passage = " ".join(words(3, 60))
    return [
        " ".join(base), " ".join(base), " ".join(edited), " ".join(half), None, "", " \t\n", "one", "One", "one two", "é\x00ß",
        f"start {passage} end", f"{passage.upper()}", f"x{passage}", f"{passage} {passage}", "a" * 1000, " ".join(words(4, 20_000)),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns named like those inside the operators must not disturb them.
    return spark.createDataFrame([(k, t, None, None, None, "x", "y") for k, t in enumerate(texts)], SCHEMA)


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[k:k + 5]) for k in range(max(len(found) - 4, 1))) if found else frozenset()


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    rows = near_duplicates.near_duplicates(documents).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def test_large_clusters_are_joined_in_parts(spark):
    base = words(5, 200)
    rows = [(k, " ".join(base[:k] + ["new"] + base[k + 1:])) for k in range(0, 200, 10)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), tree_sets=3).collect()
    assert {r.component_id for r in found} == {0}


def test_a_cluster_of_thousands_of_near_copies_is_joined_in_seconds():
    rng = random.Random(9)
    base, copies = words(6, 300), []
    for _ in range(2000):
        edited = list(base)
        for _ in range(rng.randint(1, 10)):
            edited[rng.randrange(300)] = f"new{rng.randrange(1000)}"
        copies.append(edited)
    numbers: dict[tuple, int] = {}
    sets = [np.unique([numbers.setdefault(tuple(c[k:k + 5]), len(numbers)) for k in range(296)]).astype(np.uint64) for c in copies]
    began = time.process_time()
    groups = near_duplicates.linked_groups(sets, 80)
    assert time.process_time() - began < 10
    for k in rng.sample(range(2000), 50):
        common = np.array([len(np.intersect1d(sets[k], s, assume_unique=True)) for s in sets])
        linked = 100 * common >= 80 * (len(sets[k]) + np.array([len(s) for s in sets]) - common)
        assert {groups[j] for j in np.flatnonzero(linked)} == {groups[k]}
    assert 1 < len(set(groups)) < 2000


def test_repeated_passages_match_all_windows(documents, texts):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in data:
        for k in range(len(text) - 199):
            seen[text[k:k + 200]] = seen.get(text[k:k + 200], 0) + 1
    expected = set()
    for number, text in enumerate(data):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\x01" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        expected.add((number, len(text), sum(gone), len(re.findall(b"\x01+", gone)), hashlib.sha256(kept).hexdigest()))
    rows = repeated_passages.without_repeated_passages(documents).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {tuple(r) for r in rows} == expected


@pytest.mark.parametrize("automaton_words", [200_000, 5])
def test_contamination_counts_words_in_windows(spark, documents, texts, automaton_words):
    item = " ".join(words(1, 300)[20:50])
    benchmark = spark.createDataFrame([(7, item), (8, "One, two"), (9, None), (10, "!"), (7, item)], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.benchmark_matches(documents, benchmark, automaton_words=automaton_words).collect()}
    assert len(found) == len(texts)
    assert (found[0].n_words, found[0].hits, found[0].items) == (300, list(range(20, 50)), ["7"])
    assert (found[9].hits, found[9].items) == ([0, 1], ["8"])
    assert texts[0].encode()[found[0].spans[0].start:found[0].spans[0].end].decode() == item
    assert found[4].n_words == 0 and not found[7].hits


@pytest.mark.parametrize("automaton_words", [200_000, 2])
def test_contamination_of_rows_that_share_an_id(spark, automaton_words):
    documents = spark.createDataFrame([(1, "see one two"), (1, "nothing"), (1, "see one two"), (None, "three four")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "one two"), (8, "three four")], "item_id long, text string")
    rows = contamination.contamination(documents, benchmark, automaton_words=automaton_words).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in rows) == [(0, 2, 2, ["8"]), (1, 1, 0, []), (1, 3, 2, ["7"]), (1, 3, 2, ["7"])]


def test_languages_learned_from_labels(spark):
    alphabets = {"aa": "abcdefg", "zz": "stuvwxyz"}
    rng = random.Random(3)
    rows = [(k, " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(30)), lang)
            for k, lang in enumerate(["aa", "zz"] * 60)]
    rows += [(200, None, "aa"), (201, "12 !?", "zz"), (202, "", None), (203, "abc fed", None)]
    found = {r.doc_id: r for r in languages.identified_by_own_labels(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:120])
    assert [found[k].lang_pred for k in (200, 201, 202, 203)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_licences_in_any_spelling(spark):
    mit = licenses.KNOWN[0][1]
    rows = [(1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("LICENSE", "LICENCE")), (2, "text\nReleased under the MIT licence\nmore"),
            (3, None), (4, ""), (5, mit + " extra words")]
    found = {r.doc_id: (r.license, r.notices) for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_notices_named_by_the_caller(spark):
    known = [("Own-1.0", "Free for non-commercial use."), ("Own-2.0", "Ask the copyright owner"), ("Own-3.0", "Terms\nof two lines")]
    rows = [(1, "text\nfree for noncommercial use\nmore"), (2, "Free for NON commercial use!"), (3, "a\n* Ask the copyright holder *"),
            (4, "ask the copyright owner today"), (5, "terms of two lines"), (6, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.license, r.notices) for r in licenses.license_scan(documents, known=known).collect()}
    assert found == {1: (None, ["Own-1.0"]), 2: ("Own-1.0", ["Own-1.0"]), 3: (None, ["Own-2.0"]), 4: (None, []), 5: ("Own-3.0", []), 6: (None, [])}
    assert [r.notices for r in licenses.license_scan(documents.limit(1), known=known[2:]).collect()] == [[]]


def test_licences_below_any_heading(spark):
    grant = licenses.KNOWN[1][1]
    headings = ["Copyright Joyent, Inc. and other Node contributors.\n", "The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n",
                "# MIT License\r\n\r\nCopyright OpenJS Foundation and other contributors\r\n\r\n", "(The MIT License)\n\n", "Not the MIT License\n"]
    found = licenses.license_scan(spark.createDataFrame([(k, x + grant) for k, x in enumerate(headings)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {0: "MIT", 1: "MIT", 2: "MIT", 3: "MIT", 4: None}


def test_full_texts_of_common_licences(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    texts = {name: (folder / f"{name}.txt").read_text() for name in (
        "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0")}
    rows = [(name, text) for name, text in texts.items()]
    rows += [("Apache-2.0", texts["Apache-2.0"].split("   APPENDIX")[0]), ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some One")),
             ("BSD-2-Clause", "Copyright (c) 2020, Some One\n" + texts["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* ")),
             (None, texts["MPL-2.0"] + "and more")]
    found = licenses.license_scan(spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {k: name for k, (name, _) in enumerate(rows)}


@pytest.mark.parametrize("group_documents", [2000, 50])
def test_mix_meets_targets_and_repeats(spark, group_documents):
    rng = random.Random(9)
    rows = [(k, " ".join(["w"] * rng.randint(0, 400)), rng.choice(["a", "b", "c", None])) for k in range(3000)] + [(9000, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mixing.mixed(d, group_documents=group_documents).toPandas().sort_values("doc_id", ignore_index=True) for d in (documents, documents.repartition(7)))
    assert first.equals(again) and len(first) == len(rows)
    assert (first.taken <= 2 * first["size"]).all()
    by_source = first.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((by_source.taken - by_source.target).abs() <= 0.001 * by_source.target).all()
    assert by_source.target.sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert (by_source.target <= 2 * by_source["size"] + 1e-6).all()


def test_pipeline_stages_keep_columns_on_odd_rows(spark, documents, tmp_path):
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    rows = documents.select(columns)
    odd = rows.unionByName(rows.where("doc_id = 3")).unionByName(rows.where("doc_id = 12").withColumn("doc_id", rows.doc_id - rows.doc_id))
    for docs in (odd, rows.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, str(tmp_path))
            if name != corpus_pipeline.STAGES[-1][0]:
                assert found.columns == columns
            assert found.count() <= docs.count()


def test_pipeline_rejects_rows_and_not_ids(spark, tmp_path):
    rows = [(1, "one two three", "en"), (1, None, "en"), (1, "item words here", "en"), (2, "four five", "en"), (None, None, None), (None, "six seven", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    spark.createDataFrame([(1, "item words here")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    lettered = corpus_pipeline.in_a_language(spark, documents, "")
    assert {(r.doc_id, r.text) for r in lettered.collect()} == {(k, t) for k, t, _ in rows if t}
    clean = corpus_pipeline.without_benchmark_text(spark, lettered, str(tmp_path))
    assert {r.text for r in clean.collect()} == {"one two three", "four five", "six seven"}


def test_pipeline_keeps_lettered_documents_without_any_label(spark):
    rows = [(1, "one two three", None), (2, "été", None), (3, None, None), (4, "12 !?", None), (5, "", None)]
    kept = corpus_pipeline.in_a_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_mix_with_a_document_as_large_as_half_its_source(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(["w"] * (6000 if k % 60 == 0 else rng.randint(1, 300))), f"s{k // 60}") for k in range(600)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by_source = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((by_source.taken - by_source.target).abs() <= 0.01 * by_source.target).all()
    assert (found.taken <= 2 * found["size"]).all()
