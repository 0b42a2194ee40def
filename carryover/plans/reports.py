"""Reports over a migration: what was dropped, left unresolved, loaded and reconciled.

All reports are aggregations over the same DataFrames the migration loads, so
they count exactly what would be published.  Joins against the line table
first aggregate the lines per key (orders, products), so a product on a tenth
of all lines becomes one partial row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.checks import union_all
from carryover.operators.joins import lookup_join
from carryover.plans.migration import Migration
from carryover.sources.schemas import GENERATED_KEYS, TARGET_SCHEMAS

TABLE_ORDER = ["Employees", "Customers", "Orders", "Categories", "Suppliers", "Products", "Order Details"]
AMOUNT = "decimal(38,4)"


def line_amount(price: str = "UnitPrice", quantity: str = "Quantity") -> Column:
    """UnitPrice × Quantity as an exact decimal."""
    return F.col(price).cast("decimal(19,4)") * F.col(quantity).cast("decimal(10,0)")


def _count(df: DataFrame) -> Column:
    return F.count(F.lit(1)).cast("bigint")


# ------------------------------------------------------------------ dropped rows
def dropped_invoices(m: Migration) -> DataFrame:
    customers = m.distinct("music_customer").select(F.col("CustomerId").alias("_cid")).distinct()
    inv = m.distinct("music_invoice").select("InvoiceId", "CustomerId")
    return (inv.join(customers, F.col("CustomerId") == F.col("_cid"), "left_anti")
            .select(F.lit("music_invoice").alias("source_table"), F.col("InvoiceId").alias("source_key"),
                    F.lit("no_customer").alias("reason")))


def dropped_tracks(m: Migration) -> DataFrame:
    albums = m.distinct("music_album").select(F.col("AlbumId").alias("_aid")).distinct()
    tracks = m.distinct("music_track").select("TrackId", "AlbumId")
    missing = tracks.join(albums, F.col("AlbumId") == F.col("_aid"), "left_anti")
    return missing.select(F.lit("music_track").alias("source_table"), F.col("TrackId").alias("source_key"),
                          F.when(F.col("AlbumId").isNull(), "no_album").otherwise("unknown_album").alias("reason"))


def line_parents(m: Migration, lines: DataFrame | None = None) -> DataFrame:
    """Distinct lines with the new OrderID and ProductID of their parents, NULL if none."""
    if lines is None and m.written_lines() is not None:
        return m.written_lines()
    lines = lines if lines is not None else m.distinct_lines()
    om = m.order_map().select(F.col("old_key").alias("_order_old"), F.col("new_key").alias("OrderID"))
    pm = m.product_map().select(F.col("old_key").alias("_product_old"), F.col("new_key").alias("ProductID"))
    with_order = lookup_join(lines, "InvoiceId", om, "_order_old", "left", m.hot_invoices()).drop("_order_old")
    return lookup_join(with_order, "TrackId", pm, "_product_old", "left", m.hot_tracks()).drop("_product_old")


def line_drop_reason(order: str = "OrderID", product: str = "ProductID") -> Column:
    return (F.when(F.col(order).isNull() & F.col(product).isNull(), "no_order_no_product")
            .when(F.col(order).isNull(), "no_order").when(F.col(product).isNull(), "no_product"))


def dropped_lines(m: Migration) -> DataFrame:
    resolved = line_parents(m)
    return (resolved.where(F.col("OrderID").isNull() | F.col("ProductID").isNull())
            .select(F.lit("music_invoice_line").alias("source_table"),
                    F.col("InvoiceLineId").alias("source_key"), line_drop_reason().alias("reason")))


def dropped_rows(m: Migration) -> DataFrame:
    """Each distinct source row not loaded because a parent is missing, with the reason."""
    return union_all([dropped_invoices(m), dropped_tracks(m), dropped_lines(m)])


# -------------------------------------------------------- unresolved references
def unresolved_references(m: Migration) -> DataFrame:
    """New rows whose reference is NULL although the source value was not."""
    def rows(df: DataFrame, table: str, key: str, column: str, src: str, new: str) -> DataFrame:
        return df.where(F.col(src).isNotNull() & F.col(new).isNull()).select(
            F.lit(table).alias("target_table"), F.col(key).alias("new_key"), F.lit(column).alias("column_name"),
            F.col(src).alias("source_value"))

    products = m.products_with_lineage()
    return union_all([
        rows(m.employees_with_lineage(), "Employees", "EmployeeID", "ReportsTo", "_src_ref", "ReportsTo"),
        rows(m.orders_with_lineage(), "Orders", "OrderID", "EmployeeID", "SupportRepId", "EmployeeID"),
        rows(products, "Products", "ProductID", "SupplierID", "ArtistId", "SupplierID"),
        rows(products, "Products", "ProductID", "CategoryID", "GenreId", "CategoryID"),
    ])


# ------------------------------------------------------------------- load report
def _metric(df: DataFrame, table: str, metric: str, value: Column) -> DataFrame:
    """One long-format row (target_table, metric, value) from an aggregate of ``df``."""
    return df.agg(value.alias("value")).select(
        F.lit(table).alias("target_table"), F.lit(metric).alias("metric"), "value")


def _pivot(rows: DataFrame, keys: list[str], metrics: list[str], value_type: str) -> DataFrame:
    """Turn long-format metric rows into one column per metric (a conditional aggregation)."""
    return rows.groupBy(*keys).agg(*[
        F.max(F.when(F.col("metric") == m, F.col("value"))).cast(value_type).alias(m) for m in metrics])


def load_report(m: Migration, new_rows: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per target table: existing, source, loaded, dropped, unresolved and total rows.

    ``new_rows`` may hold the new rows as written, so the report counts what
    was published; by default the migration's own DataFrames are counted.
    """
    new_rows = new_rows or {t: m.new_rows(t) for t in TABLE_ORDER}
    sources = {
        "Employees": m.distinct("music_employee"), "Customers": m.distinct("music_customer"),
        "Orders": m.distinct("music_invoice"), "Categories": m.distinct("music_genre"),
        "Suppliers": m.distinct("music_artist"), "Products": m.distinct("music_track"),
        "Order Details": m.distinct("music_invoice_line"),
    }
    dropped_of = {"music_invoice": "Orders", "music_track": "Products", "music_invoice_line": "Order Details"}
    mapping = F.create_map(*[x for k, v in dropped_of.items() for x in (F.lit(k), F.lit(v))])
    dropped = dropped_rows(m).groupBy(mapping[F.col("source_table")].alias("target_table")).agg(
        F.lit("dropped_rows").alias("metric"), _count(None).alias("value"))
    unresolved = (unresolved_references(m).select("target_table", "new_key").distinct()
                  .groupBy("target_table").agg(F.lit("unresolved_refs").alias("metric"), _count(None).alias("value")))
    rows = []
    for table in TABLE_ORDER:
        rows.append(_metric(m.existing(table), table, "existing_rows", _count(None)))
        rows.append(_metric(sources[table], table, "source_rows", _count(None)))
        rows.append(_metric(new_rows[table], table, "loaded_rows", _count(None)))
    long = union_all(rows + [dropped, unresolved])
    wide = _pivot(long, ["target_table"], ["existing_rows", "source_rows", "loaded_rows", "dropped_rows",
                                          "unresolved_refs"], "bigint")
    order = F.create_map(*[x for i, t in enumerate(TABLE_ORDER) for x in (F.lit(t), F.lit(i))])
    return wide.select(
        "target_table", "existing_rows", "source_rows", "loaded_rows",
        F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"),
        F.coalesce("unresolved_refs", F.lit(0)).cast("bigint").alias("unresolved_refs"),
        (F.col("existing_rows") + F.col("loaded_rows")).alias("total_rows"),
        order[F.col("target_table")].alias("_order")).coalesce(1).orderBy("_order").drop("_order")


# ---------------------------------------------------------------- control totals
def control_totals(m: Migration) -> DataFrame:
    """The same counts and sums from the source rows that should load and the new rows."""
    customers = m.distinct("music_customer").select(F.col("CustomerId").alias("_cid")).distinct()
    kept_invoices = (m.distinct("music_invoice").join(customers, F.col("CustomerId") == F.col("_cid"), "left_semi")
                     .select(F.col("InvoiceId").alias("_iid")).distinct())
    albums = m.distinct("music_album").select(F.col("AlbumId").alias("_aid")).distinct()
    kept_tracks = m.distinct("music_track").join(albums, F.col("AlbumId") == F.col("_aid"), "left_semi")
    track_ids = kept_tracks.select(F.col("TrackId").alias("_tid")).distinct()
    kept_lines = (m.distinct("music_invoice_line")
                  .join(kept_invoices, F.col("InvoiceId") == F.col("_iid"), "left_semi")
                  .join(track_ids, F.col("TrackId") == F.col("_tid"), "left_semi"))
    details = m.new_order_details(check=False, once=True)
    rows_of = F.count(F.lit(1))
    measures = [
        ("Employees", m.distinct("music_employee"), m.new_employees(), {"rows": rows_of}),
        ("Customers", m.distinct("music_customer"), m.new_customers(), {"rows": rows_of}),
        ("Orders", kept_invoices, m.new_orders(), {"rows": rows_of}),
        ("Categories", m.distinct("music_genre"), m.new_categories(), {"rows": rows_of}),
        ("Suppliers", m.distinct("music_artist"), m.new_suppliers(), {"rows": rows_of}),
        ("Products", kept_tracks, m.new_products(), {"rows": rows_of, "unit_price": F.sum("UnitPrice")}),
        ("Order Details", kept_lines, details,
         {"rows": rows_of, "quantity": F.sum("Quantity"), "amount": F.sum(line_amount())}),
    ]
    rows = []
    for table, source, target, values in measures:
        totals = [F.coalesce(value.cast(AMOUNT), F.lit(0).cast(AMOUNT)).alias(measure) for measure, value in values.items()]
        each = F.explode(F.array(*[F.struct(F.lit(measure).alias("measure"), F.col(measure).alias("value"))
                                   for measure in values]))
        for side, df in (("source_value", source), ("target_value", target)):
            rows.append(df.agg(*totals).select(each.alias("total")).select(
                F.lit(table).alias("target_table"), "total.measure", F.lit(side).alias("metric"), "total.value"))
    wide = _pivot(union_all(rows), ["target_table", "measure"], ["source_value", "target_value"], AMOUNT)
    return wide.select("target_table", "measure", "source_value", "target_value",
                       (F.col("source_value") == F.col("target_value")).alias("equal"))


# ------------------------------------------------------------- reconciliations
def order_line_totals(m: Migration) -> DataFrame:
    """New order lines summed per OrderID: lines, quantity and subtotal."""
    details = m.new_order_details(check=False, once=True)
    subtotal = line_amount() * (F.lit(1) - F.col("Discount"))
    return details.groupBy("OrderID").agg(
        _count(None).alias("lines"), F.sum("Quantity").cast("bigint").alias("quantity"),
        F.sum(subtotal).cast(AMOUNT).alias("subtotal"))


def order_subtotals(m: Migration) -> DataFrame:
    """Per new order: lines, quantity and subtotal of its new order lines (0 if none)."""
    totals = order_line_totals(m)
    orders = m.new_orders().select("OrderID")
    return orders.join(totals, "OrderID", "left").select(
        "OrderID", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("subtotal", F.lit(0)).cast(AMOUNT).alias("subtotal"))


def category_revenue(m: Migration) -> DataFrame:
    """Lines, quantity and amount of the new order lines per new category."""
    details = m.new_order_details(check=False, once=True)
    per_product = details.groupBy("ProductID").agg(
        _count(None).alias("_lines"), F.sum("Quantity").alias("_qty"), F.sum(line_amount()).alias("_amount"))
    products = m.new_products().select("ProductID", "CategoryID")
    per_category = (per_product.join(products, "ProductID").groupBy("CategoryID")
                    .agg(F.sum("_lines").alias("lines"), F.sum("_qty").alias("quantity"),
                         F.sum("_amount").alias("amount")))
    categories = m.new_categories().select("CategoryID", "CategoryName")
    joined = categories.join(per_category, "CategoryID", "full")
    return joined.select(
        "CategoryID", "CategoryName", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("amount"))


def customer_order_history(m: Migration) -> DataFrame:
    """Per new customer: orders, lines, quantity, amount, first and last order date."""
    totals = order_line_totals(m).select(
        "OrderID", F.col("lines").alias("_lines"), F.col("quantity").alias("_qty"),
        F.col("subtotal").alias("_amount"))
    orders = m.new_orders().select("OrderID", "CustomerID", "OrderDate")
    per_customer = (orders.join(totals, "OrderID", "left").groupBy("CustomerID").agg(
        _count(None).alias("orders"), F.sum("_lines").alias("lines"), F.sum("_qty").alias("quantity"),
        F.sum("_amount").alias("amount"), F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order")))
    customers = m.new_customers().select("CustomerID")
    return customers.join(per_customer, "CustomerID", "left").select(
        "CustomerID", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("amount"), "first_order", "last_order")


def employee_order_credit(m: Migration) -> DataFrame:
    """Per new employee (and NULL): new orders, distinct customers and sales credited."""
    totals = order_line_totals(m).select("OrderID", F.col("subtotal").alias("_amount"))
    orders = m.new_orders().select("OrderID", "CustomerID", "EmployeeID")
    per_employee = (orders.join(totals, "OrderID", "left").groupBy("EmployeeID").agg(
        _count(None).alias("orders"), F.countDistinct("CustomerID").alias("customers"),
        F.sum("_amount").alias("amount")))
    employees = m.new_employees().select("EmployeeID")
    return employees.join(per_employee, "EmployeeID", "full").select(
        "EmployeeID", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("amount"))


def new_key_ranges(m: Migration) -> DataFrame:
    """Per table with generated keys: highest existing key and the new key range."""
    maps = {"Employees": m.employee_map(), "Orders": m.order_map(), "Categories": m.category_map(),
            "Suppliers": m.supplier_map(), "Products": m.product_map()}
    frames = []
    for table in GENERATED_KEYS:
        high = m.highest_existing(table)
        frames.append(maps[table].agg(
            F.lit(table).alias("target_table"), F.lit(high).cast("bigint").alias("highest_existing"),
            F.count(F.lit(1)).cast("bigint").alias("new_keys"), F.min("new_key").alias("first_new"),
            F.max("new_key").alias("last_new")))
    return union_all(frames)


__all__ = ["TABLE_ORDER", "TARGET_SCHEMAS", "dropped_rows", "unresolved_references", "load_report",
           "control_totals", "order_subtotals", "category_revenue", "customer_order_history",
           "employee_order_credit", "new_key_ranges", "line_parents", "line_drop_reason", "line_amount"]
