"""Generated keys, key maps and reference rewriting.

New target keys are ``start + rank of the old key`` among the rows being
loaded.  A global ``row_number`` would pull every row into one task, so the rank
is computed in key ranges instead:

1. the keys alone are range-partitioned and sorted inside each range;
2. one aggregation counts the keys per range (one number per range);
3. a key's rank is its place in its range plus the counts of the ranges before it.

The result is exact and does not depend on where the ranges are cut or on how the
input is partitioned.  Only the per-range counts reach the driver.

Keys given by an earlier load never change: with its key map, only other rows are
numbered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.operators.checks import repeated_values
from carryover.session import materialize

ROWS_PER_RANGE = 2_000_000


class KeyConflictError(ValueError):
    """Raised when old keys are NULL or repeated, so they cannot map one-to-one."""


def max_key(df: DataFrame, column: str) -> int:
    """Highest value of ``column``, 0 for an empty table."""
    value = df.agg(F.max(F.col(column))).first()[0]
    return int(value) if value is not None else 0


def assign_keys(df: DataFrame, key: str, start: int, new_key: str = "new_key",
                label: str = "keys", rows_per_range: int = ROWS_PER_RANGE,
                known: DataFrame | None = None) -> DataFrame:
    """Return ``df`` with ``new_key = start + rank of key`` (1-based, ascending).

    ``key`` must be non-NULL and unique; otherwise ``KeyConflictError`` is
    raised and nothing is returned.  ``known`` is a key map of earlier loads: rows it
    names keep their keys, and the rank counts the others only.  The result is written
    to the shared folder, so later jobs read the keys instead of recomputing them.
    """
    rows = materialize(df.select(key), f"{label}-input")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(key)).alias("keys")).first()
    n, non_null = int(stats["n"]), int(stats["keys"])
    if n != non_null:
        raise KeyConflictError(f"{label}: {n - non_null} rows have a NULL {key}")
    if n == 0:
        return df.withColumn(new_key, F.lit(None).cast("bigint"))

    repeats = materialize(repeated_values(rows, [key]), f"{label}-repeats")
    shown = ", ".join(str(r[0]) for r in repeats.limit(5).collect())
    if shown:
        raise KeyConflictError(f"{label}: {repeats.count()} values of {key} are repeated by rows that differ; all are "
                               f"in {repeats.inputFiles()[0].rsplit('/', 1)[0]} (e.g. {shown})")
    fresh = rows
    if known is not None:
        given = known.select("old_key", F.col("new_key").alias("_given"))
        found = materialize(rows.join(given, F.col(key) == F.col("old_key"), "left"), f"{label}-known")
        fresh = found.where(F.col("old_key").isNull()).select(key)

    # Only the keys are sorted, in as many ranges as their number asks for.  The id that Spark
    # gives each sorted row holds its range and its place in it.
    placed = materialize(fresh.repartitionByRange(math.ceil(n / rows_per_range), key).sortWithinPartitions(key)
                         .withColumn("_id", F.monotonically_increasing_id()), label)
    in_range = F.shiftright("_id", 33)
    offsets, total = [], start
    for r in placed.groupBy(in_range.alias("_range")).count().orderBy("_range").collect():
        offsets.append((r["_range"], total))
        total += r["count"]
    before = df.sparkSession.createDataFrame(offsets, "_range bigint, _before bigint")
    numbered = placed.join(F.broadcast(before), in_range == F.col("_range")).select(
        F.col(key).alias("_key"), (F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1).alias(new_key))
    if known is not None:
        numbered = numbered.unionByName(found.where(F.col("old_key").isNotNull()).select(
            F.col(key).alias("_key"), F.col("_given").alias(new_key)))
    if df.columns == [key]:  # the numbered keys are all there is
        return materialize(numbered.withColumnRenamed("_key", key), f"{label}-numbered")
    return materialize(df.join(numbered, F.col(key) == F.col("_key")).drop("_key"), f"{label}-numbered")


def key_map(numbered: DataFrame, key: str, new_key: str = "new_key") -> DataFrame:
    """The old-to-new key map ``(old_key, new_key)`` of a numbered table."""
    return numbered.select(F.col(key).alias("old_key"), F.col(new_key).alias("new_key"))


def remap_reference(df: DataFrame, ref: str, mapping: DataFrame, into: str) -> DataFrame:
    """Set ``into`` to the new key of the row that ``ref`` names, NULL if none.

    A left join: rows whose reference is NULL or names no old key are kept with
    ``into`` NULL.  The old value is never used as a fallback, since it could
    equal an unrelated target key.
    """
    old, new = f"_old_{into}", f"_new_{into}"
    m = mapping.select(F.col("old_key").alias(old), F.col("new_key").alias(new))
    joined = df.join(m, F.col(ref) == F.col(old), "left")
    return joined.withColumn(into, F.col(new)).drop(old, new)
