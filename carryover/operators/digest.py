"""Digests of rows, and the comparison of two copies of a table by digests of key ranges."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carryover.session import materialize

RANGES = 1024


def row_digest(columns: list[str]) -> Column:
    """A 64-bit digest of some columns, which tells NULL from any value in each of them."""
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "0").otherwise("1") for c in columns])
    return F.xxhash64(nulls, *[F.col(f"`{c}`") for c in columns])


def _range_of(tables: list[DataFrame], key: str) -> Column:
    """A key's range: about ``RANGES`` equal parts of the numbers, or the first two characters of a text."""
    if not isinstance(tables[0].schema[key].dataType, T.LongType):
        return F.substring(key, 1, 2)
    ends = [t.agg(F.min(key), F.max(key)).first() for t in tables]
    ends = [(low, high) for low, high in ends if low is not None]
    if not ends:
        return F.lit(0)
    width = max(max(high for _, high in ends) - min(low for low, _ in ends), 1)
    return F.shiftright(key, max(math.ceil(math.log2(width / RANGES)), 0))


def _combined(table: DataFrame, by: list, columns: list[str]) -> DataFrame:
    digest = row_digest(columns).cast("decimal(38,0)")
    return table.groupBy(*by).agg(F.count("*").alias("rows"), F.sum(digest).alias("digest"))


def row_differences(original: DataFrame, copy: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose rows differ between two tables of the same columns: the keys and ``difference``.

    ``missing`` keys are only in the original, ``extra`` ones only in the copy, and ``changed`` ones have other
    values or another number of rows.  NULL equals NULL.  First each table is reduced to a digest per key range,
    which does not depend on the order of rows.  Only rows of ranges that differ are read again and compared.
    """
    key_range = _range_of([original, copy], keys[0]).alias("key_range")
    sides = [_combined(t, [key_range], original.columns) for t in (original, copy)]
    same = F.col("a.rows").eqNullSafe(F.col("b.rows")) & F.col("a.digest").eqNullSafe(F.col("b.digest"))
    in_range = F.col("a.key_range").eqNullSafe(F.col("b.key_range"))
    differing = materialize(sides[0].alias("a").join(sides[1].alias("b"), in_range, "full").where(~same).select(
        F.coalesce("a.key_range", "b.key_range").alias("differing")), "differing-ranges")
    again = [t.join(differing, key_range.eqNullSafe(F.col("differing")), "left_semi") for t in (original, copy)]
    a, b = (_combined(t, keys, original.columns) for t in again)
    joined = a.alias("a").join(b.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "full")
    difference = F.when(F.col("b.rows").isNull(), "missing").when(F.col("a.rows").isNull(), "extra").otherwise("changed")
    return joined.where(~same).select(*[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys],
                                      difference.alias("difference"))
