"""Mixing text sources to target weights by balanced sampling.

Every source gets a share of the words by its weight, at most ``max_repeats``
times its own size.  A document is taken a whole number of times plus once more
with the fractional rest as its probability.  The cube method settles those
extra draws: it moves the probabilities of a few documents at a time along a
direction that keeps both the expected words and the expected number of
documents, until each is 0 or 1 and only a dozen documents are left, of which the
choice closest to the expected words is taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.recovery import checkpointed

WEIGHTS = (5, 2, 1)
#: Documents that one task balances at a time.
GROUP_DOCUMENTS = 2_000
#: A document with more than this share of its group's undecided words is decided before the others.
LARGE_SHARE = 0.05
#: Documents kept out of the moves, from which the last choice makes up the difference.
LANDING_DOCUMENTS = 10
NOT_SPACE = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = 150,
                   max_repeats: int = 2) -> DataFrame:
    """Target words of each source from ``sizes`` (source, source_size, n).

    Sources in code-point order, null last, weigh ``weights``, repeating.  They
    share ``percent`` of all words by weight; what would lift a source above
    ``max_repeats`` times its size goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("place", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double"))
    ranked = ranked.withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Words per unit of weight if all sources with a lower limit are full; the largest such level holds.
    level = (F.sum("source_size").over(everything) * percent / 100
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", "n", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def decide_large(chance: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Draw the documents that are too large for others to make up for, and spread the difference over the rest.

    The expected words stay the same.  As many documents as the landing takes are left open.
    """
    out = chance.copy()
    order = [k for k in np.argsort(-sizes, kind="stable").tolist() if 0 < out[k] < 1]
    for place, k in enumerate(order[:max(0, len(order) - LANDING_DOCUMENTS - 2)]):
        rest = np.array(order[place + 1:])
        room, expected = sizes[rest].sum(), out[rest] @ sizes[rest]
        if sizes[k] <= LARGE_SHARE * room:
            break
        taken = float(draws[k] < out[k])
        left = expected + (out[k] - taken) * sizes[k]
        if not 0 < left < room:
            taken = 1 - taken
            left = expected + (out[k] - taken) * sizes[k]
            if not 0 < left < room:
                break
        out[k] = taken
        out[rest] = out[rest] * (left / expected) if left < expected else 1 - (1 - out[rest]) * ((room - left) / (room - expected))
    return out


def balance(chance: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum of sizes; at most two stay between.

    ``draws`` holds a uniform number for each document.
    """
    out = chance.tolist()
    weight, uniform = sizes.tolist(), draws.tolist()
    active: list[int] = []
    for k, p in enumerate(out):
        if not 0 < p < 1:
            continue
        active.append(k)
        if len(active) < 3:
            continue
        a, b, c = active
        # The direction orthogonal to (1, 1, 1) and to the sizes.
        move = (weight[c] - weight[b], weight[a] - weight[c], weight[b] - weight[a])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - out[i]) / m if m > 0 else out[i] / -m for i, m in zip(active, move) if m)
        down = min(out[i] / m if m > 0 else (1 - out[i]) / -m for i, m in zip(active, move) if m)
        step = up if uniform[k] * (up + down) < down else -down
        for i, m in zip(active, move):
            out[i] += step * m
            if out[i] < 1e-9:
                out[i] = 0.0
            elif out[i] > 1 - 1e-9:
                out[i] = 1.0
        active = [i for i in active if 0 < out[i] < 1]
    return np.array(out)


def land(chance: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The choice of a few documents whose words, and next whose number, come closest to the expected."""
    choices = (np.arange(1 << len(chance))[:, None] >> np.arange(len(chance))) & 1
    words = np.abs(choices @ sizes - chance @ sizes)
    number = np.abs(choices.sum(axis=1) - chance.sum())
    return choices[np.lexsort((number, words))[0]].astype(float)


def _balanced(final: bool):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "doc_id", "size"], ignore_index=True)
        chance, sizes = group["chance"].to_numpy(dtype=float), group["size"].to_numpy(dtype=float)
        draws, moved = group["draw"].to_numpy(), slice(LANDING_DOCUMENTS, None)
        chance = decide_large(chance, sizes, draws)
        chance[moved] = balance(chance[moved], sizes[moved], draws[moved])
        if final:
            between = (chance > 0) & (chance < 1)
            chance[between] = land(chance[between], sizes[between])
        return group.assign(chance=chance)

    return run


def mixed(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple[int, ...] = WEIGHTS, percent: int = 150, max_repeats: int = 2, seed: int = 17,
          group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """How often a mix of the sources takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words the source should give), ``repeats`` and ``taken`` (``repeats`` times
    ``size``).  Draws depend on the document id and ``seed`` alone, so reruns
    agree.  Null, empty and wordless texts have size 0; a null source is a source
    of its own; repeated ids are drawn alike.  An empty table gives no rows.
    A source of any size is balanced in groups of about ``group_documents``; the
    dozen documents that each group leaves open are balanced again, in as many rounds
    as it takes until one group holds the rest.
    """
    if group_documents < 4 * (LANDING_DOCUMENTS + 2):
        raise ValueError(f"group_documents must be at least {4 * (LANDING_DOCUMENTS + 2)}")
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                            word_count(F.col(text_col)).alias("size"))
    docs = checkpointed(docs)
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    shares = source_targets(totals, weights, percent, max_repeats).select(
        F.col("source").alias("of"), "source_size", "target",
        F.ceil(F.col("n") / group_documents).alias("groups"))

    def uniform(name: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), "doc_id"), F.lit(1 << 40)) / float(1 << 40)

    drawn = (docs.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumns({"rate": F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0),
                           "draw": uniform("draw"), "place": uniform("place")})
             .withColumns({"whole": F.floor("rate"), "chance": F.col("rate") - F.floor("rate"),
                           "part": F.floor(uniform("part") * F.col("groups"))})
             .drop("rate", "groups"))
    between = (F.col("chance") > 0) & (F.col("chance") < 1)
    settled = checkpointed(drawn.groupBy("source", "part").applyInPandas(_balanced(final=False), drawn.schema))
    done, still_open = settled.where(~between), settled.where(between)
    groups = totals.agg(F.coalesce(F.ceil(F.max("n") / group_documents), F.lit(0))).first()[0]
    # What the groups of a large source leave open is balanced in fewer groups, until one holds all of it.
    while groups * (LANDING_DOCUMENTS + 2) > group_documents:
        groups = -(-groups * (LANDING_DOCUMENTS + 2) // group_documents)
        dealt = still_open.withColumn("part", F.floor(uniform(f"part of {groups}") * groups))
        settled = checkpointed(dealt.groupBy("source", "part").applyInPandas(_balanced(final=False), drawn.schema))
        done, still_open = done.unionByName(settled.where(~between)), settled.where(between)
    last = still_open.groupBy("source").applyInPandas(_balanced(final=True), drawn.schema)
    repeats = (F.col("whole") + F.col("chance")).cast("long")
    return done.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"),
        (repeats * F.col("size")).alias("taken"))
