"""Profiles of source columns: distinct counts, frequent values, quantile cuts, orphans.

Every profile pre-aggregates on the column first (map-side combine), so a value
that holds a third of all rows becomes one partial row per task before any
shuffle, and only counts travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) per column, NULLs not counted (HyperLogLog++)."""
    aggs = [F.approx_count_distinct(F.col(c), rsd).alias(c) for c in columns]
    row = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, approx_distinct)")


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values (ties to the smaller value) with their rows.

    Counting is a partial aggregation; the top-k is a bounded ordered take.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    top = counts.orderBy(F.col("count").desc(), F.col("value").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("value").asc()))
    return top.select(rank.cast("int").alias("rank"), "value", F.col("count").alias("rows"))


def share_of_values(df: DataFrame, column: str, min_share: float, total: int) -> DataFrame:
    """Values holding at least ``min_share`` of ``total`` rows, with their exact share."""
    threshold = min_share * total
    counts = df.groupBy(F.col(column)).count()
    return (counts.where(F.col(column).isNotNull() & (F.col("count") >= F.lit(threshold)))
            .select(F.col(column), (F.col("count") / F.lit(float(total))).alias("est_share")))


def quantile_cuts(df: DataFrame, column: str, parts: int, accuracy: int = 10_000) -> DataFrame:
    """``parts - 1`` cut values splitting ``column`` into parts of about equal row count.

    Uses Spark's Greenwald-Khanna sketch, so each cut is a value of the column;
    the rank error is about ``1 / accuracy`` of the rows.
    """
    fractions = [i / parts for i in range(1, parts)]
    cuts = df.agg(F.percentile_approx(F.col(column), fractions, accuracy).alias("cuts"))
    return cuts.select(F.posexplode("cuts").alias("pos", "cut_value")).select(
        (F.col("pos") + 1).cast("int").alias("cut_index"), F.col("cut_value"))


def reference_profile(child: DataFrame, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows, NULL references, dangling references and matched references.

    Children are first counted per reference value, so the join moves one row
    per distinct value instead of one per child.
    """
    per_value = child.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    joined = per_value.join(keys, F.col("_ref") == F.col("_key"), "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_key").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("dangling_refs"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("matched_refs"))
