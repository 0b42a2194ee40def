"""Loads that append to one order table at the same time and never share a key.

A load takes blocks of keys by creating a file per block, which only one load can do, and
numbers its rows inside them.  A load that fails leaves its blocks unused and no rows; others
neither wait for it nor notice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.keys import assign_keys
from carryover.plans.migration import Migration
from carryover.plans.phased import as_orders
from carryover.session import create_once, join_path, list_dirs, list_files, path_exists

BLOCK_KEYS = 1_000_000


def take_blocks(m: Migration, root: str, n: int) -> list[int]:
    """Numbers of ``n`` key blocks under ``root`` that belong to the caller alone."""
    path = join_path(root, "_blocks")
    number = max([int(name) + 1 for name in list_files(m.spark, path) if name.isdigit()], default=0)
    taken = []
    while len(taken) < n:
        if create_once(m.spark, join_path(path, f"{number:012}")):
            taken.append(number)
        number += 1
    return taken


def keyed_orders(m: Migration, root: str, condition: Column, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """The invoices that meet ``condition`` as orders under keys that no other load of ``root`` has or gets."""
    invoices = m.invoices_enriched().where(condition).withColumnRenamed("InvoiceId", "source_invoice_id")
    ranked = assign_keys(invoices, "source_invoice_id", 0, "_rank", "concurrent-load")
    blocks = take_blocks(m, root, math.ceil(ranked.count() / block_keys)) or [0]
    place = F.col("_rank") - 1
    block = F.element_at(F.array(*map(F.lit, blocks)), (F.floor(place / block_keys) + 1).cast("int"))
    key = m.highest_existing("Orders") + block * block_keys + place % block_keys + 1
    return as_orders(m, ranked.withColumn("OrderID", key.cast("bigint")).drop("_rank"))


def append_orders(orders: DataFrame, root: str, load: str) -> None:
    """Add the orders of one load to the table under ``root``; a load that is there already is not repeated."""
    path = join_path(root, f"load={load}")
    if not path_exists(orders.sparkSession, join_path(path, "_SUCCESS")):
        orders.write.mode("append").parquet(path)


def appended_orders(m: Migration, root: str) -> DataFrame:
    """All finished loads under ``root``, with the column ``load``."""
    done = [join_path(root, d) for d in list_dirs(m.spark, root)
            if d.startswith("load=") and path_exists(m.spark, join_path(root, d, "_SUCCESS"))]
    return m.spark.read.option("basePath", root).parquet(*done)
