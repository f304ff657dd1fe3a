"""Joins on grouping keys that may be NULL, and tasks of even size by key.

Grouping treats NULL as a value of its own (a NULL category or user is one
group), so joins that bring per-group results back must match NULL to NULL.
Spark plans ``<=>`` keys as ordinary equi-join keys (hash or sort-merge), so
these joins shuffle exactly like an ``=`` join would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task groups or sorts, about.
TASK_ROWS = 500_000


def dealt_by_key(rows: DataFrame, *keys: str, of: DataFrame | None = None, per_row: int = 1) -> DataFrame:
    """``rows`` with equal ``keys`` in one task, in tasks of about :data:`TASK_ROWS` rows.

    Grouping by nearly unique keys shrinks nothing ahead of the shuffle, so there a task would
    hold all groups of its share of the input, which grows with the input.  Dealt out first, rows
    are grouped in tasks of the same size however many there are.  ``of`` is a table that is
    quicker to count, with a row for each ``per_row`` of ``rows``.
    """
    tasks = (rows if of is None else of).count() * per_row // TASK_ROWS + 1
    return rows.repartition(tasks, *keys)


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``left`` and ``right`` on the columns ``on`` with NULL equal to NULL.

    The result keeps ``left``'s copy of the key columns.  ``how`` may be any
    join type that keeps left rows: inner, left, left_semi or left_anti.
    """
    if not on:
        raise ValueError("join_null_safe needs at least one key column")
    renamed = {c: f"__key_{c}" for c in on}
    right_r = right.select(*[F.col(c).alias(renamed[c]) for c in on],
                           *[F.col(c) for c in right.columns if c not in renamed])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right_r[renamed[c]]) for c in on])
    joined = left.join(right_r, cond, how)
    if how in ("left_semi", "leftsemi", "semi", "left_anti", "leftanti", "anti"):
        return joined
    return joined.drop(*renamed.values())
