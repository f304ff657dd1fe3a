"""Web address filter: rules by host and path, and for other addresses boosted
trees over features of the address text.

The addresses that a rule judges are the labelled examples.  The trees see
length, path depth, share of digits, character entropy, number of parameters
and how often labelled addresses of the same top-level domain were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.recovery import checkpointed

#: (host, path, verdict); a rule fits its host and every subdomain.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Labelled addresses that the trees are fitted on, at most.
TRAINING_ROWS = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_blocked"]


def _rule_column(rules, host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0] + r[1]), r[0])):
        name, start, _ = rule
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character, from the share of each distinct character."""
    size = F.length(text)
    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0),
        lambda total, c: total - F.when(c == "", 0.0).otherwise(
            ((size - F.length(F.replace(text, c, F.lit("")))) / size)
            * F.log2((size - F.length(F.replace(text, c, F.lit("")))) / size)))


def _features(parts: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    return parts.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.split("path", "/")).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.when(F.length(url) > 0, _entropy(url)).otherwise(0.0),
        "parameters": F.size(F.split(url, "[?&]")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judged_addresses(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES,
                     training_rows: int = TRAINING_ROWS, trees: int = 10, depth: int = 4) -> DataFrame:
    """A verdict, ``allow`` or ``block``, for every row's address.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``p_block``
    (the trees' probability, null where a rule decides).  A null address or one
    without ``://`` has an empty host and path, fits no rule and is judged by the
    trees.  Repeated rows are judged alike.  If the rules label addresses with one
    verdict only, the others get that verdict; if they label none, ``allow``.
    """
    parts = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.translate(F.coalesce(F.regexp_extract(url_col, _PARTS, 1), F.lit("")), _UPPER, _LOWER).alias("host"),
        F.coalesce(F.regexp_extract(url_col, _PARTS, 2), F.lit("")).alias("path"))
    parts = parts.withColumns({
        "rule": _rule_column(rules, F.col("host"), F.col("path"), lambda r: r[0] + r[1]),
        "decided": _rule_column(rules, F.col("host"), F.col("path"), lambda r: r[2])})
    known = parts.where("rule is not null").select("url", "host", "path", "decided").distinct()
    blocked = (F.col("decided") == "block").cast("double")
    suffixes = checkpointed(known.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        ((F.sum(blocked) + 1) / (F.count("*") + 2)).alias("suffix_blocked")))
    # The hash order makes the sample the same in every run.
    labelled = _features(known.orderBy(F.xxhash64("url"), "url").limit(training_rows)).withColumn("label", blocked)
    classes = [r.decided for r in labelled.select("decided").distinct().collect()]
    output = ["page_id", "host", "path", "rule"]
    if len(classes) < 2:
        return parts.select(*output, F.coalesce("decided", F.lit(classes[0] if classes else "allow")).alias("verdict"),
                            F.lit(None).cast("double").alias("p_block"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def vectors(rows: DataFrame) -> DataFrame:
        # At most one row for each rule, as a labelled host ends like its rule's, so small enough to send to every executor.
        return assembler.transform(rows.join(F.broadcast(suffixes), "suffix", "left").fillna(0.5, ["suffix_blocked"]))

    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(vectors(labelled).select("features", "label"))
    judged = model.transform(vectors(_features(parts))).withColumn("p", vector_to_array("probability")[1])
    return judged.select(
        *output, F.coalesce("decided", F.when(F.col("p") > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("p")).alias("p_block"))
