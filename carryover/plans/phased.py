"""Phased order migration: invoices loaded in date-cut loads, each appending after the last.

A load takes the invoices matching its condition that no earlier load took,
numbers them after the highest order key written so far, and writes them as
its own folder under the load root.  Rerunning a load finds its invoices
already loaded and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.checks import check_widths, fail_if_any
from carryover.operators.keys import assign_keys, max_key, remap_reference
from carryover.plans.migration import Migration
from carryover.session import join_path, list_dirs, path_exists
from carryover.sources.schemas import widths_of

ORDER_COLUMNS = ["OrderID", "CustomerID", "EmployeeID", "OrderDate", "ShipAddress", "ShipCity", "ShipRegion",
                 "ShipPostalCode", "ShipCountry"]


def loaded_orders(m: Migration, root: str) -> DataFrame | None:
    """All orders written by earlier loads under ``root``, or None before the first."""
    parts = [join_path(root, load, part) for load in list_dirs(m.spark, root) if load.startswith("load=")
             for part in list_dirs(m.spark, join_path(root, load))]
    finished = [p for p in parts if path_exists(m.spark, join_path(p, "_SUCCESS"))]
    if not finished:
        return None
    return m.spark.read.option("basePath", root).parquet(*finished)


def as_orders(m: Migration, numbered: DataFrame) -> DataFrame:
    """Invoices with an OrderID in the order table's columns, after their source id; fails on overlong values."""
    credited = remap_reference(numbered, "SupportRepId", m.employee_map(), "EmployeeID")
    rows = credited.select(
        "source_invoice_id", "OrderID", F.col("CustomerId").cast("string").alias("CustomerID"), "EmployeeID",
        F.col("InvoiceDate").alias("OrderDate"), F.col("BillingAddress").alias("ShipAddress"),
        F.col("BillingCity").alias("ShipCity"), F.col("BillingState").alias("ShipRegion"),
        F.col("BillingPostalCode").alias("ShipPostalCode"), F.col("BillingCountry").alias("ShipCountry"))
    fail_if_any(check_widths(rows, "Orders", F.col("OrderID"), widths_of("Orders")), "Orders", "string_widths")
    return rows


def append_load(m: Migration, root: str, load: int, condition: Column) -> DataFrame:
    """Migrate the not yet loaded invoices matching ``condition`` as load number ``load``."""
    kept = m.invoices_enriched().where(condition)
    done = loaded_orders(m, root)
    start = m.highest_existing("Orders")
    if done is not None:
        kept = kept.join(done.select(F.col("source_invoice_id").alias("_done")),
                         F.col("InvoiceId") == F.col("_done"), "left_anti")
        start = max(start, max_key(done, "OrderID"))
    numbered = assign_keys(kept.withColumnRenamed("InvoiceId", "source_invoice_id"), "source_invoice_id",
                           start, "OrderID", f"phased-load-{load}")
    if numbered.isEmpty():
        return numbered
    rows = as_orders(m, numbered)
    path = join_path(root, f"load={load}")
    suffix = len([d for d in list_dirs(m.spark, path)])
    rows.write.mode("errorifexists").parquet(join_path(path, f"part={suffix}"))
    return rows


def phased_orders(m: Migration, root: str, cutover: str) -> DataFrame:
    """Two loads split at ``cutover`` (load 1 before it, load 2 the rest); returns all loaded orders."""
    date = F.col("InvoiceDate")
    boundary = F.lit(cutover).cast("timestamp_ntz")
    append_load(m, root, 1, date < boundary)
    append_load(m, root, 2, (date >= boundary) | date.isNull())
    return all_loads(m, root)


def all_loads(m: Migration, root: str) -> DataFrame:
    """The orders of all loads under ``root`` with the number of their load."""
    done = loaded_orders(m, root)
    if done is None:
        return m.new_orders().select(F.lit(0).cast("bigint").alias("source_invoice_id"), F.lit(0).alias("load"),
                                     *ORDER_COLUMNS).limit(0)
    return done.select("source_invoice_id", F.col("load").cast("int").alias("load"), *ORDER_COLUMNS)
