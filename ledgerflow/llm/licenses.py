"""Licence scan: whole texts looked up by the digest of their canonical form.

Case, punctuation, white space, copyright lines and interchangeable spellings
differ between copies of one licence.  The canonical form removes them, so that
every copy has the digest of the known text and a hash join finds it.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for one another; the second replaces the first.
SPELLINGS = (
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("analyse", "analyze"), ("artefact", "artifact"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("calibre", "caliber"), ("cancelled", "canceled"),
    ("catalogue", "catalog"), ("centre", "center"), ("copyright holder", "copyright owner"), ("emphasised", "emphasized"),
    ("favour", "favor"), ("favourite", "favorite"), ("fulfil", "fulfill"), ("fulfilment", "fulfillment"), ("https", "http"),
    ("initialise", "initialize"), ("judgement", "judgment"), ("labelling", "labeling"), ("labour", "labor"),
    ("licence", "license"), ("licenced", "licensed"), ("maximise", "maximize"), ("modelled", "modeled"),
    ("modelling", "modeling"), ("non commercial", "noncommercial"), ("offence", "offense"), ("optimise", "optimize"),
    ("organisation", "organization"), ("organise", "organize"), ("per cent", "percent"), ("practise", "practice"),
    ("programme", "program"), ("realise", "realize"), ("recognise", "recognize"), ("signalling", "signaling"),
    ("sub license", "sublicense"), ("sublicence", "sublicense"), ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
)

_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}©\n]*(?:copyright\s*(?:©|\(c\)|\d|:|[\[{<]y)|©|\(c\)\s*\d|all rights reserved).*$"

#: Lines before the terms that name the licence or a holder, with or without a year.
_HEADING = (r"\A(?:[^\p{L}\p{N}\n]*+(?:copyright\b[^\n]*+|(?:the )?(?:mit|expat|isc|zlib|(?:(?:new|modified|revised|simplified) )?bsd)"
            r"(?:[ -](?:[23][ -]clause|\W?(?:new|revised|simplified|freebsd)\W?|or))* licen[sc]e(?: ?\([^)\n]*\))?[^\p{L}\p{N}\n]*+"
            r"|all rights reserved[^\n]*+)?\n)++")

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""



def _full_texts() -> tuple[tuple[str, str], ...]:
    """SPDX identifier and text of the files in ``license_texts``, named by identifier and perhaps ``_`` and a variant.

    Copies often leave out the advice after the terms, or have bullets for numbers.
    """
    found = []
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda x: x.name):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for form in dict.fromkeys((text, terms + end, terms)):
            found += [(file.name.removesuffix(".txt").split("_")[0], x) for x in (form, re.sub(r"(?m)^\s*\d+\.\s", "\n", form))]
    return tuple(found)


#: SPDX identifier and text of known licences and of the notices that stand for them.
KNOWN = (
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("MIT", _MIT_GRANT),
    ("ISC", "ISC License\n" + _ISC_GRANT + "\n" + _ISC_WARRANTY),
    ("ISC", _ISC_GRANT + "\n" + _ISC_WARRANTY),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted.\n" + _ISC_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    *_full_texts(),
)


def words_only(text: Column) -> Column:
    """Lower-case words and numbers between double spaces, without heading and copyright lines."""
    lower = F.regexp_replace(F.lower(text), _HEADING, " ")
    marked = lower.contains("copyright") | lower.contains("©") | lower.contains("(c)") | lower.contains("all rights reserved")
    kept = F.when(marked, F.regexp_replace(lower, _COPYRIGHT_LINE, " ")).otherwise(lower)
    return F.concat(F.lit("  "), F.regexp_replace(kept, r"[^\p{L}\p{N}]+", "  "), F.lit("  "))


def _canonical(words: Column) -> Column:
    """:func:`words_only` text in one spelling."""
    for written, replacement in SPELLINGS:
        words = F.replace(words, F.lit(f" {written.replace(' ', '  ')} "), F.lit(f" {replacement.replace(' ', '  ')} "))
    return F.trim(F.regexp_replace(words, " +", " "))


def digest(words: Column) -> Column:
    """Digest of :func:`words_only` text in one spelling."""
    return F.sha2(_canonical(words), 256)


def opening(words: Column) -> Column:
    """The first characters of the text that :func:`digest` reads, found without spelling all of it."""
    return F.substring(_canonical(F.substring(words, 1, 400)), 1, 60)


def known_digests(spark: SparkSession, known=KNOWN) -> DataFrame:
    """``digest``, ``license``, ``opening``, ``size`` and ``longest`` word of the known texts; of licences with one canonical text, the first by name."""
    texts = spark.createDataFrame(list(known), "license string, body string").select("license", words_only(F.col("body")).alias("words"))
    longest = F.array_max(F.transform(F.split(_canonical(F.col("words")), " "), lambda x: F.struct(F.length(x), x.alias("word"))))["word"]
    return texts.groupBy(digest(F.col("words")).alias("digest")).agg(
        F.min("license").alias("license"), F.min(opening(F.col("words"))).alias("opening"), F.max(F.length("words")).alias("size"),
        F.min(longest).alias("longest"))


def _spellings(word: str) -> set[str]:
    """Patterns for all that :func:`digest` may read as ``word``, or as words that hold it."""
    found, new = set(), {word, *(written for written, replacement in SPELLINGS if word in replacement.split())}
    while new:
        found |= new
        new = {f" {x} ".replace(f" {replacement} ", f" {written} ").strip() for x in found for written, replacement in SPELLINGS} - found
    return {r"[^\p{L}\p{N}]+".join(x.split()) for x in found}


def license_scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", known=KNOWN) -> DataFrame:
    """Which texts are a known licence, and which hold one as a line of its own.

    Returns ``doc_id``, ``license`` (of the whole text, or null) and ``notices``
    (sorted licences that stand as a whole line).  Null, empty and wordless texts
    match nothing; repeated rows match alike.
    """
    whole = known_digests(documents.sparkSession, known).collect()
    digests = documents.sparkSession.createDataFrame([(r.digest, r.license) for r in whole], "digest string, license string")
    lines = [r for r in known_digests(documents.sparkSession, [k for k in known if "\n" not in k[1]]).collect()]
    by_digest = F.create_map(*[F.lit(x) for r in lines for x in (r.digest, r.license)]).cast("map<string,string>")
    longest_line = max([r.size for r in lines], default=0)
    # One spelling is never twice as long as another, so longer lines can't equal a known one.
    of_line = F.transform(F.filter(F.transform(F.split("body", r"[\r\n]+"), words_only), lambda x: F.length(x) <= 2 * longest_line),
                          lambda x: F.try_element_at(by_digest, digest(x)))
    # Only texts with the longest word of a known line can hold that line.
    marks = sorted({x for r in lines for x in _spellings(r.longest)})
    mentions = F.lower("body").rlike("|".join(marks)) if marks else F.lit(False)
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("body"))
    scanned = texts.withColumn("words", words_only(F.col("body"))).select(
        "doc_id", F.when(opening(F.col("words")).isin(sorted({r.opening for r in whole})), digest(F.col("words"))).alias("digest"),
        F.when(mentions, F.array_sort(F.array_distinct(F.array_compact(of_line)))).alias("notices"))
    # One row for each known text: a list fixed by the caller, so small enough for every executor.
    return scanned.join(F.broadcast(digests), "digest", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
