"""Which columns refer to which tables, found from the values alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carryover.operators.checks import distinct_rows, union_all
from carryover.session import materialize

LEAST_PERCENT = 95


def discover_references(tables: dict[str, DataFrame], least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per whole-number column and table whose key holds nearly all of the column's values.

    A table's key is its first column, and rows with an equal key count once.  The values of all columns are counted
    first, so that a frequent value is one row from then on.  One join by value then meets every column with every key.
    """
    counted = []
    for name, table in tables.items():
        columns = [f.name for f in table.schema.fields if isinstance(f.dataType, T.LongType)]
        key = table.columns[0]
        rows = distinct_rows(table.select(*dict.fromkeys([key, *columns])), key)
        found = rows.select(F.lit(key).alias("column"), F.col(key).alias("value"), F.lit(1).cast("bigint").alias("rows"))
        if others := [c for c in columns if c != key]:  # a key's values are different already
            each = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in others]))
            found = found.unionByName(rows.select(each).where(F.col("value").isNotNull()).groupBy("column", "value").agg(
                F.count("*").alias("rows")))
        counted.append(found.where(F.col("value").isNotNull()).select(
            F.lit(name).alias("table"), "column", (F.col("column") == key).alias("is_key"), "value", "rows"))
    values = materialize(union_all(counted), "column-values")
    filled = values.groupBy("table", "column").agg(F.sum("rows").alias("filled_rows"), F.count("*").alias("parent_keys"),
                                                   F.first("is_key").alias("is_key"))
    keys = values.where("is_key").select(F.col("table").alias("parent_table"), "value")
    found = (values.join(keys, "value").where(~(F.col("is_key") & (F.col("table") == F.col("parent_table"))))
             .groupBy("table", "column", "parent_table")
             .agg(F.sum("rows").alias("matched_rows"), F.count("*").alias("used_keys")))
    parents = filled.where("is_key").select(F.col("table").alias("parent_table"), "parent_keys")
    return (found.join(filled.select("table", "column", "filled_rows"), ["table", "column"]).join(parents, "parent_table")
            .where(100 * F.col("matched_rows") >= least_percent * F.col("filled_rows"))
            .select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), "parent_table", "filled_rows",
                    "matched_rows", "used_keys", "parent_keys"))
