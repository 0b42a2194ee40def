"""Row-level checks that return the violating rows.

Spark's Parquet tables enforce no keys, widths or NOT NULL rules, so each
constraint of the target becomes a query whose result must be empty.  Every
check is an aggregation or join that scales with the data; rows are never collected
but for a few examples.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.text import utf16_units
from carryover.operators.joins import maybe_in
from carryover.session import materialize


ROWS_PER_PART = 1_000_000
REPEAT_SLOTS = 1 << 22


class CheckFailedError(RuntimeError):
    """A migration check found violations; ``rows_path`` is the table that holds all of them."""

    def __init__(self, table: str, check: str, detail: str, rows_path: str | None = None):
        super().__init__(f"{table}: check {check} failed: {detail}")
        self.table, self.check, self.detail, self.rows_path = table, check, detail, rows_path


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` (NULL included) held by two or more rows, with ``copies``.

    Only these columns are shuffled.  They are dealt out before they are counted, because counting nearly unique
    values where they are read fills a task's memory and saves nothing.
    """
    values = df.select(columns)
    parts = max(math.ceil(df.count() / ROWS_PER_PART), 1)
    return values.repartition(parts, *columns).groupBy(columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def written_repeats(df: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that two or more rows hold, written once."""
    return materialize(repeated_values(df, [column]).select(column), "repeated-values")


def distinct_rows(df: DataFrame, key: str | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """Identical repeated rows once (NULL equals NULL), or one row of each value of ``key``.

    Rows that are equal have the same value in their first column, so only rows whose value there
    comes up again are shuffled and compared.  ``repeated`` holds these values if they are known.
    """
    first = key or df.columns[0]
    repeated = written_repeats(df, first) if repeated is None else repeated
    if repeated.isEmpty():
        return df
    again = maybe_in(df, repeated, first, "left_semi", REPEAT_SLOTS).dropDuplicates([key] if key else None)
    return maybe_in(df, repeated, first, "left_anti", REPEAT_SLOTS).unionByName(again)


def exact_repeats(df: DataFrame, key: str) -> DataFrame:
    """Rows that occur two or more times, identical in every column, and how often."""
    counts = df.groupBy(*df.columns).count().where(F.col("count") >= 2)
    return counts.select(F.col(key).alias("key_value"), F.col("count").alias("copies"))


def key_conflicts(df: DataFrame, key: str, repeated: DataFrame | None = None) -> DataFrame:
    """Keys that are NULL or carried by rows that differ, with the number of different rows.

    ``repeated`` holds all keys of two or more rows, and maybe others, if they are known.
    """
    suspects = maybe_in(df, repeated_values(df, [key]) if repeated is None else repeated, key, "left_semi", REPEAT_SLOTS).where(F.col(key).isNotNull())
    distinct = suspects.unionByName(df.where(F.col(key).isNull())).dropDuplicates()
    per_key = distinct.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("key_value").isNull() | (F.col("distinct_rows") > 1))


def null_columns(columns: list[str]) -> Column:
    """Names of the NULL columns among ``columns``, comma-joined in order; NULL if none."""
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    joined = F.concat_ws(",", *parts)
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def check_not_null(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``: the key and the NULL column names."""
    return (df.select(F.col(key), null_columns(columns).alias("null_columns"))
            .where(F.col("null_columns").isNotNull()))


def check_widths(df: DataFrame, table: str, key: Column, widths: dict[str, int]) -> DataFrame:
    """Values longer than their width in UTF-16 units, one row per value; all columns are tested in one pass."""
    found = []
    for column, width in widths.items():
        units = utf16_units(F.col(column))
        found.append(F.when(units > width, F.struct(
            F.lit(table).alias("target_table"), F.lit(column).alias("column_name"),
            key.cast("string").alias("row_key"), units.alias("utf16_units"),
            F.lit(width).cast("int").alias("width"))))
    return df.select(F.explode(F.array_compact(F.array(*found))).alias("value")).select("value.*")


def check_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, with how many; those of several columns are joined by a slash."""
    texts = [F.col(k).cast("string") for k in keys]
    return repeated_values(df, keys).select(
        F.lit(table).alias("target_table"), (F.concat_ws("/", *texts) if len(keys) > 1 else texts[0]).alias("key_text"), "copies")


def check_reference(child: DataFrame, child_table: str, child_key: Column, ref: str,
                    parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL references of ``child`` that match no parent row.

    The values alone are compared first, so that only rows with a dangling one are shuffled.
    """
    values = child.select(F.col(ref).alias("_value")).where(F.col("_value").isNotNull())
    values = values.join(parent.select(F.col(parent_key).alias("_parent_key")), F.col("_value") == F.col("_parent_key"), "left_anti")
    values = materialize(values.distinct().withColumnRenamed("_value", ref), "dangling-values")
    dangling = maybe_in(child, values, ref, "left_semi", REPEAT_SLOTS).join(values, ref, "left_semi")
    return dangling.select(F.lit(child_table).alias("child_table"), child_key.cast("string").alias("child_key"),
                           F.lit(ref).alias("ref_column"), F.col(ref).cast("string").alias("ref_value"))


def fail_if_any(violations: DataFrame, table: str, check: str, named_in: str | None = None, show: int = 5) -> None:
    """Raise ``CheckFailedError`` if ``violations`` has rows, naming table, check and where all of them are.

    The violating rows are written in full to the shared folder; the message shows a
    few.  ``named_in`` is the column that names each row's table, if they differ.
    """
    rows = materialize(violations, f"violations-{check}")
    sample = rows.limit(show).collect()
    if sample:
        examples = "; ".join(str(r.asDict()) for r in sample)
        where = rows.inputFiles()[0].rsplit("/", 1)[0]
        raise CheckFailedError(sample[0][named_in] if named_in else table, check,
                               f"{rows.count()} rows, all in {where}; for example {examples}", where)
