"""Main text of web pages by the maximum-scoring run of words and tags.

Words in running text score above zero, words in page furniture and all tags
below.  How much a word scores depends on the elements around it: their names,
classes, ids and roles are weighed by how often pages that mark their article
have words inside and outside it.  One linear scan finds the run with the
highest total, and its text, without furniture inside it, is the page's text.
"""

from __future__ import annotations

import html
import math
import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.recovery import checkpointed

#: Element names, and words in classes, ids and roles, that mark page furniture unless the labelled pages say otherwise.
FURNITURE = frozenset("""
ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer form gdpr head header menu modal nav navbar navigation newsletter notice
pagination popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar
widget
""".split())
#: Elements whose content is no text of the page.
RAW = frozenset("script style template noscript iframe object svg math textarea select button title canvas audio video".split())
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong
sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the labelled text.
LABELS = frozenset(["article", "main"])

TEXT = "text"
TAG_SCORE = -0.1
#: Of a piece of furniture text, however long: an advert costs less than a word, a menu of links more than a sentence.
FURNITURE_SCORE = -2.0
LARGEST_WEIGHT = 3.0
#: Weights that every task gets, those of the most frequent marks; others are joined to the pages that have the mark.
SENT_WEIGHTS = 10_000

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""", re.S)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_RAW_END = {name: re.compile(f"</{name}\\b[^<>]*>", re.I) for name in RAW}


class Element:
    """An open element: the one around it, the marks it adds to those further out, and whether it is marked or in a labelled article."""

    __slots__ = ("name", "parent", "marks", "marked", "labelled", "judged")

    def __init__(self, name: str, parent: Element | None, marks: frozenset[str]):
        self.name, self.parent, self.marks = name, parent, marks
        self.marked = bool(marks) or parent is not None and parent.marked
        self.labelled = name in LABELS or parent is not None and parent.labelled
        self.judged: tuple[float, Element | None] | None = None

    def judge(self, weights: Mapping[str, float]) -> tuple[float, Element | None]:
        """Lowest weight of all marks around, and the outermost element that this makes page furniture."""
        waiting, element = [], self
        while element is not None and element.judged is None:
            waiting.append(element)
            element = element.parent
        weight, furniture = element.judged if element else (math.inf, None)
        for element in reversed(waiting):
            weight = min([weight, *(weights.get(m, weights[TEXT]) for m in element.marks)])
            if furniture is None and weight <= 0:
                furniture = element
            element.judged = weight, furniture
        return weights[TEXT] if weight == math.inf else weight, furniture


def pieces(page: str) -> Iterator[tuple[int, str, Element, int]]:
    """The page's text in order: (block number, text, element that it is in, tags before it)."""
    stack = [Element("", None, frozenset())]
    open_marks: Counter[str] = Counter()
    open_names = Counter([""])

    def close() -> Element:
        element = stack.pop()
        open_marks.subtract(element.marks)
        open_names[element.name] -= 1
        return element

    block = tags = at = 0
    while True:
        token = _TOKEN.search(page, at)
        text = page[at:token.start() if token else len(page)]
        if text and not text.isspace():
            yield block, text, stack[-1], tags
            tags = 0
        elif text:
            yield block, " ", stack[-1], 0
        if not token:
            return
        at = token.end()
        if token[2] is None:
            continue
        name, tags = token[2].lower(), tags + 1
        if name in RAW:
            if not token[1]:
                end = _RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name not in INLINE:
            block += 1
        elif name == "br":
            yield block, " ", stack[-1], 0
        if token[1]:
            if open_names[name]:
                while close().name != name:
                    pass
            continue
        marks = {w for m in _MARK.finditer(token[3]) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())}
        if name in VOID or token[3].endswith("/") or name in INLINE and not marks:
            continue
        if name not in INLINE and stack[-1].name in ("p", name if name in ("li", "dt", "dd", "tr", "td", "th", "option") else "p"):
            close()
        if name in FURNITURE:
            marks.add(name)
        # Marks are held where they first appear, so deep nesting copies nothing.
        stack.append(Element(name, stack[-1], frozenset(m for m in marks if not open_marks[m])))
        open_marks.update(stack[-1].marks)
        open_names[name] += 1


def _add_words(words: dict[Element, int], inside: Counter, outside: Counter) -> None:
    """Count the words of each element for every mark around it, inside labelled articles and outside."""
    below: dict[Element, list[int]] = {}
    order, known = [], set()
    for element, size in words.items():
        below.setdefault(element, [0, 0])[element.labelled] += size
        if not element.marked:
            (inside if element.labelled else outside)[TEXT] += size
        path = []
        while element is not None and element not in known:
            known.add(element)
            path.append(element)
            element = element.parent
        order += reversed(path)
    # Every element comes after the one around it.
    for element in reversed(order):
        out, within = below.get(element, [0, 0])
        for mark in element.marks:
            inside[mark] += within
            outside[mark] += out
        if element.parent is not None:
            above = below.setdefault(element.parent, [0, 0])
            above[0] += out
            above[1] += within


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column(0):
            words: dict[Element, int] = {}
            for _, text, element, _ in pieces(page.as_py()):
                words[element] = words.get(element, 0) + len(text.split())
            if any(element.labelled for element in words):
                _add_words(words, inside, outside)
    names = list(inside | outside)
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                                      pa.array([outside[n] for n in names], pa.int64())], ["mark", "inside", "outside"])


def _weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = []
        for mark, inside, outside in zip(*(column.to_pylist() for column in batch.columns)):
            prior = (1, 50) if mark in FURNITURE else (50, 1)
            odds = math.log((inside + prior[0]) / (outside + prior[1]))
            weights.append(max(1.0 if mark == TEXT else -LARGEST_WEIGHT, min(LARGEST_WEIGHT, odds)))
        words = [a + b for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64()), pa.array(words, pa.int64())], ["mark", "weight", "words"])


def mark_weights(pages: DataFrame, html_col: str = "html", sent: int = SENT_WEIGHTS) -> tuple[dict[str, float], DataFrame | None]:
    """Score of a word by each mark around it, from the pages that hold an article or main element.

    Returns the weights of the ``sent`` most frequent marks and, if there are more,
    a table of the others (``mark``, ``weight``).  Marks that score as plain text are left out.
    """
    counted = pages.select(F.col(html_col).cast("string").alias("html")).where("html is not null").mapInArrow(
        _counts, "mark string, inside long, outside long")
    learned = checkpointed(counted.groupBy("mark").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
                           .mapInArrow(_weights, "mark string, weight double, words long"))
    known = {name: -LARGEST_WEIGHT for name in FURNITURE} | {TEXT: LARGEST_WEIGHT}
    known |= {r.mark: r.weight for r in learned.where(F.col("mark").isin(*known)).collect()}
    others = learned.where(~F.col("mark").isin(*known) & (F.col("weight") != known[TEXT]))
    first = others.orderBy(F.desc("words"), "mark").limit(sent + 1).collect()
    known |= {r.mark: r.weight for r in first[:sent]}
    if len(first) <= sent:
        return known, None
    after = first[sent]
    rest = others.where((F.col("words") < after.words) | (F.col("words") == after.words) & (F.col("mark") >= after.mark))
    return known, rest.select("mark", "weight")


def _elements(page: str) -> set[Element]:
    """All elements that have text somewhere inside."""
    found: set[Element] = set()
    for _, _, element, _ in pieces(page):
        while element is not None and element not in found:
            found.add(element)
            element = element.parent
    return found


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(key, mark) for key, page in zip(batch.column(0).to_pylist(), batch.column(1))
                 for mark in {m for element in _elements(page.as_py()) for m in element.marks}]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.string()) for k in (0, 1)], ["key", "mark"])


def _with_own_weights(rows: DataFrame, rest: DataFrame) -> DataFrame:
    """``rows`` with ``own``, the weights in ``rest`` of the marks that the page has."""
    keyed = rows.withColumn("key", F.sha2("html", 256))
    own = (keyed.where("html is not null").select("key", "html").mapInArrow(_marks, "key string, mark string").join(rest, "mark")
           .groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("mark", "weight"))).alias("own")))
    return keyed.join(own, "key", "left").drop("key")


def main_text(page: str | None, weights: Mapping[str, float]) -> str:
    """Blocks of the highest-scoring run, one per line, with references decoded and white space made single."""
    found = [(block, text, *element.judge(weights), tags) for block, text, element, tags in pieces(page or "")]
    best = total = 0.0
    start, run, charged = 0, (0, 0), None
    for k, (_, text, weight, furniture, tags) in enumerate(found):
        # A piece of furniture costs the same however much is in it.
        if furniture is None or furniture is not charged:
            total += TAG_SCORE * tags
            if total <= 0:
                total, start = 0.0, k
            total += weight * len(text.split()) if furniture is None else FURNITURE_SCORE
            charged = furniture
        if total > best:
            best, run = total, (start, k + 1)
    blocks: dict[int, list[str]] = {}
    for block, text, _, furniture, _ in found[slice(*run)]:
        if furniture is None:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               weights: dict[str, float] | None = None, sent: int = SENT_WEIGHTS) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).  A
    null or empty page, or one without running text, has an empty text.  Weights
    are learned from ``pages`` unless given.
    """
    scores, rest = (weights, None) if weights else mark_weights(pages, html_col, sent)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                own = part.column(3).to_pylist() if part.num_columns > 3 else [None] * len(part)
                texts = [main_text(page.as_py(), ChainMap(dict(extra), scores) if extra else scores) for page, extra in zip(part.column(2), own)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    if rest is not None:
        rows = _with_own_weights(rows, rest)
    return rows.mapInArrow(extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
