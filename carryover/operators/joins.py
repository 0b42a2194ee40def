"""Joins of the migration: enrichment from a parent and skew-aware lookups.

The line table references one hit track on about a tenth of its rows.  A plain
shuffle join sends all of those rows to one task.  ``lookup_join`` finds such hot
values from a sample and joins their rows against a broadcast of just the hot
keys' parent rows (at most ``1 / support`` of them, a proven bound); all other
rows take an ordinary shuffle join.  Adaptive execution's skew-join splitting
stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SUPPORT = 0.01
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 17
SLOTS = 1 << 20


def hot_values(df: DataFrame, column: str, support: float = HOT_SUPPORT,
               fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> list:
    """Values of ``column`` that hold about ``support`` or more of the rows.

    Estimated from a Bernoulli sample; the list has at most ``2 / support``
    entries.  Only routing depends on it, never a result.
    """
    sample = df.select(column).where(F.col(column).isNotNull()).sample(False, fraction, seed)
    counts = sample.groupBy(column).count()
    total = sample.count()
    if total == 0:
        return []
    threshold = max(1, int(total * support / 2))
    top = (counts.where(F.col("count") >= threshold)
           .orderBy(F.col("count").desc(), F.col(column)).limit(int(2 / support)).collect())
    return [r[column] for r in top]


def lookup_join(df: DataFrame, ref: str, parent: DataFrame, parent_key: str, how: str = "inner",
                hot: list | None = None) -> DataFrame:
    """Join ``df`` to ``parent`` on ``df[ref] == parent[parent_key]``.

    ``parent_key`` must be unique in ``parent``.  Rows whose ``ref`` is one of
    the ``hot`` values are joined to a broadcast of those few parent rows; the
    rest use the normal planner-chosen join.  ``how`` is "inner" or "left".
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    cond = F.col(ref) == F.col(parent_key)
    if not hot:
        return df.join(parent, cond, how)
    is_hot = F.col(ref).isin(hot)
    hot_parent = F.broadcast(parent.where(F.col(parent_key).isin(hot)))
    hot_part = df.where(is_hot).join(hot_parent, cond, how)
    cold_part = df.where(~is_hot | F.col(ref).isNull()).join(parent.where(~F.col(parent_key).isin(hot)),
                                                             cond, how)
    return hot_part.unionByName(cold_part)


def enrich(child: DataFrame, parent: DataFrame, on: str, columns: list[str],
           parent_on: str | None = None) -> DataFrame:
    """Add parent ``columns`` to each child row; children with no parent are dropped.

    ``parent`` must hold each key once, so no child row is repeated.
    """
    parent_on = parent_on or on
    key_alias = f"_parent_{parent_on}"
    p = parent.select(F.col(parent_on).alias(key_alias), *[F.col(c) for c in columns])
    return child.join(p, F.col(on) == F.col(key_alias), "inner").drop(key_alias)


def maybe_in(rows: DataFrame, wanted: DataFrame, key: str, how: str, slots: int = SLOTS) -> DataFrame:
    """The rows whose key may be in ``wanted`` ("left_semi"), or surely is not ("left_anti").

    Only hash slots of the wanted keys are broadcast, at most ``slots`` of them, so that
    rows which cannot matter need not be shuffled.
    """
    def slot(column: str):
        return F.pmod(F.xxhash64(column), F.lit(slots))

    found = wanted.select(slot(key).alias("_slot")).distinct()
    return rows.join(F.broadcast(found), slot(key) == F.col("_slot"), how)
