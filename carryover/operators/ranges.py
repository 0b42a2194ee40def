"""Reads in key ranges: whole tables without a shuffle where files allow it, and single pages of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 100_000


def unordered_files(table: DataFrame, key: str) -> list[str]:
    """Paths of the files whose blocks share keys with other blocks of ``table``, a plain read of files.

    Only the key column is read, and one row per file reaches the driver at most, which
    lists the files for the read itself.  A key that ends one block and starts the next
    counts as shared.
    """
    blocks = table.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                          F.col(key).alias("key")).groupBy("path", "start").agg(
        F.min("key").alias("least"), F.max("key").alias("greatest"), F.max(F.col("key").isNull()).alias("has_null"))
    by_key = Window.orderBy("least", "greatest", "path", "start")
    reached = F.max("greatest").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    following = F.lead("least").over(by_key)
    shared = F.coalesce(F.col("least") <= reached, F.lit(False)) | F.coalesce(following <= F.col("greatest"), F.lit(False))
    found = blocks.select("path", (shared | F.col("has_null")).alias("shared")).where("shared").select("path").distinct()
    return [r.path for r in found.collect()]


def read_in_ranges(table: DataFrame, key: str) -> DataFrame:
    """All rows of ``table``, a plain read of files, so that each task holds one range of ``key``.

    Files in key order are read as they lie, block by block.  Only the rows of files
    that overlap others, or hold null keys, are shuffled into ranges.
    """
    mixed = unordered_files(table, key)
    if not mixed:
        return table
    in_mixed = F.col("_metadata.file_path").isin(mixed)
    return table.where(~in_mixed).unionByName(table.where(in_mixed).repartitionByRange(key))


def range_counts(table: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """An index for pages: (least, greatest, rows, rows_before) per range of the integer column ``key``.

    Ranges are equally wide and hold about ``rows_per_range`` rows where keys are spread
    evenly.  Null keys form the first range.  The index has one row per range, so write it
    down to serve many pages.
    """
    span = table.agg(F.min(key).alias("least"), F.max(key).alias("greatest"), F.count("*").alias("rows")).first()
    keys = (span.greatest - span.least + 1) if span.least is not None else 1
    width = max(1, keys * rows_per_range // max(1, span.rows))
    number = F.floor((F.col(key).cast("decimal(20,0)") - F.lit(span.least or 0)) / F.lit(width))
    counted = table.groupBy(number.alias("range")).agg(
        F.min(key).alias("least"), F.max(key).alias("greatest"), F.count("*").alias("rows"))
    before = Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return counted.select("least", "greatest", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))


def rows_at(table: DataFrame, order_by: list[str], index: DataFrame, first: int, n: int) -> DataFrame:
    """The ``n`` rows from position ``first`` (from 0) in the order of ``order_by``, with their ``position``.

    ``index`` is that of ``range_counts`` for the first of these columns.  Only the ranges
    that hold the wanted positions are read and sorted.
    """
    key = order_by[0]
    wanted = index.where((F.col("rows_before") < first + n) & (F.col("rows_before") + F.col("rows") > first)).agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.min("rows_before").alias("before"),
        F.max(F.col("least").isNull()).alias("with_null")).first()
    if wanted.before is None:
        return table.limit(0).select(F.lit(0).cast("bigint").alias("position"), *table.columns)
    inside = F.col(key).between(wanted.least, wanted.greatest)
    if wanted.with_null:
        inside = inside | F.col(key).isNull()
    rows = table.where(inside).orderBy(*order_by).offset(first - wanted.before).limit(n)
    position = F.row_number().over(Window.orderBy(*order_by)) + F.lit(first - 1)
    return rows.select(position.cast("bigint").alias("position"), *table.columns)
