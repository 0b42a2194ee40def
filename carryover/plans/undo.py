"""Take a published migration back out of the target after business has gone on there.

Orders placed since the migration may name customers, employees and products that it
brought.  Those rows stay, with all that they refer to themselves; every other migrated row
goes, and so do all migrated orders with their lines.  Rows that the migration did not bring
are carried over as they are.

The reduced target is published like a migration: a new run folder whose report is written
last.  If the undo stops before that, readers still find the target as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.checks import fail_if_any, union_all
from carryover.operators.graph import ancestors
from carryover.plans.publish import (
    REPORT_DIR, UNDONE, is_undone, latest_published, read_run_table, reference_violations, table_dir,
)
from carryover.plans.reports import TABLE_ORDER
from carryover.session import join_path, materialize
from carryover.sources.schemas import TARGET_KEYS, TARGET_SCHEMAS


def _ids(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()


def needed_rows(own: dict[str, DataFrame], migrated: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The migrated rows that the target's ``own`` rows need, directly or through other rows; NULL references need nothing."""
    def named(table: str, *references: DataFrame) -> DataFrame:
        key = TARGET_KEYS[table][0]
        return migrated[table].join(union_all(list(references)).distinct(), F.col(key) == F.col("id"), "left_semi")

    managers = migrated["Employees"].select(F.col("EmployeeID").alias("id"), F.col("ReportsTo").alias("parent"))
    staff = ancestors(managers, _ids(own["Orders"], "EmployeeID").union(_ids(own["Employees"], "ReportsTo")), "needed-staff")
    products = materialize(named("Products", _ids(own["Order Details"], "ProductID")), "needed-products")
    return {
        "Employees": named("Employees", staff),
        "Customers": named("Customers", _ids(own["Orders"], "CustomerID")),
        "Categories": named("Categories", _ids(products, "CategoryID"), _ids(own["Products"], "CategoryID")),
        "Suppliers": named("Suppliers", _ids(products, "SupplierID"), _ids(own["Products"], "SupplierID")),
        "Products": products,
    }


def undo_migration(spark: SparkSession, root: str, current: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish the target without the migration; return the migrated rows that stay (target_table, row_key).

    ``current`` holds the seven target tables as they stand now, by default as they were published.
    The rows that the latest run under ``root`` brought are told by their keys; lines belong to their order.
    A repeated undo changes nothing and returns the same rows.
    """
    published = latest_published(spark, root)
    if published is None:
        raise FileNotFoundError(f"no published run under {root}")
    if is_undone(published):
        return staying_rows(spark, published)
    current = current or {t: read_run_table(spark, published, t) for t in TABLE_ORDER}
    run = join_path(root, "runs", f"{UNDONE}{uuid.uuid4().hex[:8]}")

    def write(rows: DataFrame, table: str, part: str) -> DataFrame:
        path, schema = join_path(run, table_dir(table), part), TARGET_SCHEMAS[table]
        rows.select(schema.names).write.mode("errorifexists").parquet(path)
        return spark.read.schema(schema).parquet(path)

    own, migrated = {}, {}
    for table in TABLE_ORDER:
        brought = "Orders" if table == "Order Details" else table
        key = TARGET_KEYS[brought][0]
        keys = spark.read.schema(TARGET_SCHEMAS[brought]).parquet(join_path(published, table_dir(brought), "new")).select(key)
        own[table] = write(current[table].join(keys, key, "left_anti"), table, "existing")
        migrated[table] = current[table].join(keys, key, "left_semi")
    staying = needed_rows(own, migrated)
    for table in TABLE_ORDER:
        write(staying.get(table, own[table].limit(0)), table, "new")
    fail_if_any(reference_violations({t: read_run_table(spark, run, t) for t in TABLE_ORDER}), "", "references", "child_table")
    staying_rows(spark, run).groupBy("target_table").agg(F.count(F.lit(1)).alias("staying_rows")).write.mode(
        "errorifexists").parquet(join_path(run, REPORT_DIR))
    return staying_rows(spark, run)


def staying_rows(spark: SparkSession, run: str) -> DataFrame:
    """(target_table, row_key) of the migrated rows that an undo left in the target."""
    return union_all([
        spark.read.schema(TARGET_SCHEMAS[table]).parquet(join_path(run, table_dir(table), "new")).select(
            F.lit(table).alias("target_table"), F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("row_key"))
        for table, keys in TARGET_KEYS.items()])
