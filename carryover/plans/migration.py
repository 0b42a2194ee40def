"""The seven table migrations, composed as DataFrames that share written key maps.

Dependency order: employees (self references), customers, orders (need the
employee key map), categories and suppliers, products (need both of their
maps), order details (need the order and product maps).  Each generated key is
``highest existing key + rank of the source key`` among the rows that load, and
every reference is rewritten by a join to the matching key map.

Source tables are deduplicated first (identical repeated rows count once) and
source keys are checked to be non-NULL and unique before they enter a key map.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.text import contact_name, digits_text
from carryover.operators.checks import (
    CheckFailedError, check_not_null, check_unique, check_widths, distinct_rows, fail_if_any, union_all,
)
from carryover.operators.digest import row_digest
from carryover.operators.joins import enrich, hot_values, lookup_join
from carryover.operators.keys import assign_keys, key_map, max_key, remap_reference
from carryover.operators.reshape import conform, fill_defaults, widen_schema
from carryover.session import join_path, materialize, write_once
from carryover.sources.parquet import read_existing, read_source
from carryover.sources.schemas import (
    EXISTING_SCHEMAS, EXISTING_TABLE_OF, GENERATED_KEYS, TARGET_SCHEMAS, widths_of,
)

STAGED_LINE_TYPES = {"InvoiceId": "bigint", "TrackId": "bigint", "UnitPrice": "decimal(19,4)", "Quantity": "int"}


def target_schema(table: str, current: dict[str, int] | None = None):
    """The target schema with the widened widths recorded in column metadata.

    ``current`` holds the widths that a published table has already; none may shrink.
    """
    return widen_schema(TARGET_SCHEMAS[table], widths_of(table), current)


class Migration:
    """One migration of a source database into a target that already holds rows.

    Stages are computed on first use and remembered, so jobs that need the same
    key map share one written copy of it.  ``earlier`` holds the ``loaded_rows`` of an
    earlier run over an earlier delivery of the source: its rows keep their keys, new
    rows get keys above them, and references to rows that have arrived since are filled.
    ``is_distinct`` says that no source row is repeated.  ``keys_dir`` is a folder for the key
    maps of these very tables: the first job that gives keys leaves them there, later ones use them.
    ``writes_rows`` says that whole rows are used several times, so they are written once with their keys.
    """

    def __init__(self, spark: SparkSession, source: dict[str, DataFrame], existing: dict[str, DataFrame] | None = None,
                 earlier: DataFrame | None = None, is_distinct: bool = False, keys_dir: str | None = None,
                 writes_rows: bool = False):
        self.spark = spark
        self.writes_rows = writes_rows
        self.keys_dir = keys_dir
        self.source = source
        self.is_distinct = is_distinct
        self.existing_tables = existing or {}
        self.earlier = earlier
        self._memo: dict[str, object] = {}

    @classmethod
    def from_folders(cls, spark: SparkSession, source_dir: str, existing_dir: str | None = None,
                     earlier: DataFrame | None = None, keys_dir: str | None = None) -> "Migration":
        return cls(spark, read_source(spark, source_dir), read_existing(spark, existing_dir or source_dir), earlier,
                   keys_dir=keys_dir)

    def _remember(self, name: str, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # ------------------------------------------------------------------ inputs
    def distinct(self, table: str) -> DataFrame:
        """Distinct rows of a source table."""
        if self.is_distinct:
            return self.source[table]
        return self._remember(f"distinct:{table}", lambda: distinct_rows(self.source[table]))

    def existing(self, target: str) -> DataFrame:
        """Rows already in a target table (empty for a table that starts empty)."""
        name = EXISTING_TABLE_OF.get(target)
        if name and name in self.existing_tables:
            return conform(self.existing_tables[name], target_schema(target))
        return self.spark.createDataFrame([], TARGET_SCHEMAS[target]).transform(
            lambda df: conform(df, target_schema(target)))

    def highest_existing(self, target: str) -> int:
        """Highest key in a target table, rows of earlier loads included."""
        def build():
            highest = max_key(self.existing(target), GENERATED_KEYS[target])
            known = self.earlier_keys(target)
            return highest if known is None else max(highest, max_key(known, "new_key"))
        return self._remember(f"highest:{target}", build)

    def earlier_keys(self, target: str) -> DataFrame | None:
        """The key map of a target table's rows from earlier loads."""
        if self.earlier is None:
            return None
        return key_map(self.earlier.where(F.col("target_table") == target), "source_key")

    def numbered(self, rows: DataFrame, target: str, others: DataFrame | None = None) -> DataFrame:
        """Rows with their target key; ``_src_id`` holds the source key.

        ``others`` has further columns of the same rows, which are shuffled only once, when the keys are known.
        """
        key, label = GENERATED_KEYS[target], target.lower()

        def number() -> DataFrame:
            return key_map(assign_keys(rows.select("_src_id"), "_src_id", self.highest_existing(target), key, label,
                                       known=self.earlier_keys(target)), "_src_id", key)

        keys = self._remember(f"keys:{target}", lambda: number() if self.keys_dir is None else write_once(
            number, self.spark, join_path(self.keys_dir, label)))
        keys = keys.select(F.col("old_key").alias("_old_key"), F.col("new_key").alias(key))
        keyed = rows.join(keys, F.col("_src_id") == F.col("_old_key")).drop("_old_key")
        if others is not None:
            keyed = keyed.join(others, "_src_id")
        return materialize(keyed, f"{label}-keyed") if self.writes_rows else keyed

    # --------------------------------------------------------------- employees
    def employees_numbered(self) -> DataFrame:
        def build():
            e = self.distinct("music_employee").withColumnRenamed("EmployeeId", "_src_id") \
                .withColumnRenamed("ReportsTo", "_src_ref")
            return self.numbered(e, "Employees")
        return self._remember("employees_numbered", build)

    def employee_map(self) -> DataFrame:
        self.employees_numbered()
        return self._memo["keys:Employees"]

    def employees_with_lineage(self) -> DataFrame:
        """New employee rows plus the source id and source manager reference."""
        numbered = remap_reference(self.employees_numbered(), "_src_ref", self.employee_map(), "ReportsTo")
        return numbered.withColumnRenamed("State", "Region").withColumnRenamed("Phone", "HomePhone")

    def new_employees(self) -> DataFrame:
        return conform(self.employees_with_lineage(), target_schema("Employees"))

    # --------------------------------------------------------------- customers
    def new_customers(self) -> DataFrame:
        c = self.distinct("music_customer")
        return conform(c.select(
            digits_text("CustomerId").alias("CustomerID"), F.col("Company").alias("CompanyName"),
            contact_name("FirstName", "LastName").alias("ContactName"), "Address", "City",
            F.col("State").alias("Region"), "PostalCode", "Country", "Phone", "Fax"), target_schema("Customers"))

    # ------------------------------------------------------------------ orders
    def customer_reps(self) -> DataFrame:
        """Each source customer id with its support representative."""
        return self.distinct("music_customer").select("CustomerId", "SupportRepId").distinct()

    def invoices_enriched(self) -> DataFrame:
        """Invoices whose customer exists, with that customer's support rep."""
        return enrich(self.distinct("music_invoice"), self.customer_reps(), "CustomerId", ["SupportRepId"])

    def orders_numbered(self) -> DataFrame:
        def build():
            kept = self.invoices_enriched().select(F.col("InvoiceId").alias("_src_id"), "SupportRepId")
            return self.numbered(kept, "Orders", self.distinct("music_invoice").withColumnRenamed("InvoiceId", "_src_id"))
        return self._remember("orders_numbered", build)

    def order_map(self) -> DataFrame:
        self.orders_numbered()
        return self._memo["keys:Orders"]

    def orders_with_lineage(self) -> DataFrame:
        o = remap_reference(self.orders_numbered(), "SupportRepId", self.employee_map(), "EmployeeID")
        return o.select(
            "_src_id", "SupportRepId", "OrderID", digits_text("CustomerId").alias("CustomerID"), "EmployeeID",
            F.col("InvoiceDate").alias("OrderDate"), F.col("BillingAddress").alias("ShipAddress"),
            F.col("BillingCity").alias("ShipCity"), F.col("BillingState").alias("ShipRegion"),
            F.col("BillingPostalCode").alias("ShipPostalCode"), F.col("BillingCountry").alias("ShipCountry"))

    def new_orders(self) -> DataFrame:
        return conform(self.orders_with_lineage(), target_schema("Orders"))

    # -------------------------------------------------------------- categories
    def categories_numbered(self) -> DataFrame:
        def build():
            g = self.distinct("music_genre").withColumnRenamed("GenreId", "_src_id")
            return self.numbered(g, "Categories")
        return self._remember("categories_numbered", build)

    def category_map(self) -> DataFrame:
        self.categories_numbered()
        return self._memo["keys:Categories"]

    def new_categories(self) -> DataFrame:
        return conform(self.categories_numbered().withColumnRenamed("Name", "CategoryName"),
                       target_schema("Categories"))

    # --------------------------------------------------------------- suppliers
    def suppliers_numbered(self) -> DataFrame:
        def build():
            a = self.distinct("music_artist").withColumnRenamed("ArtistId", "_src_id")
            return self.numbered(a, "Suppliers")
        return self._remember("suppliers_numbered", build)

    def supplier_map(self) -> DataFrame:
        self.suppliers_numbered()
        return self._memo["keys:Suppliers"]

    def new_suppliers(self) -> DataFrame:
        return conform(self.suppliers_numbered().withColumnRenamed("Name", "CompanyName"),
                       target_schema("Suppliers"))

    # ---------------------------------------------------------------- products
    def album_artists(self) -> DataFrame:
        return self.distinct("music_album").select("AlbumId", "ArtistId").distinct()

    def tracks_enriched(self) -> DataFrame:
        """Tracks whose album exists, with the album's artist."""
        t = self.distinct("music_track").select("TrackId", "Name", "AlbumId", "GenreId", "UnitPrice")
        return enrich(t, self.album_artists(), "AlbumId", ["ArtistId"])

    def products_numbered(self) -> DataFrame:
        def build():
            kept = self.tracks_enriched().select(F.col("TrackId").alias("_src_id"), "ArtistId")
            others = self.distinct("music_track").select(F.col("TrackId").alias("_src_id"), "Name", "GenreId", "UnitPrice")
            return self.numbered(kept, "Products", others)
        return self._remember("products_numbered", build)

    def product_map(self) -> DataFrame:
        self.products_numbered()
        return self._memo["keys:Products"]

    def products_with_lineage(self) -> DataFrame:
        p = remap_reference(self.products_numbered(), "ArtistId", self.supplier_map(), "SupplierID")
        p = remap_reference(p, "GenreId", self.category_map(), "CategoryID")
        return p.withColumnRenamed("Name", "ProductName")

    def new_products(self) -> DataFrame:
        return conform(self.products_with_lineage(), target_schema("Products"))

    # ----------------------------------------------------------- order details
    def distinct_lines(self) -> DataFrame:
        """Distinct invoice lines (identical repeats once)."""
        return self.distinct("music_invoice_line")

    def line_violations(self) -> DataFrame:
        """Distinct lines with a NULL or unrepresentable staged column."""
        lines = self.distinct("music_invoice_line")
        nulls = check_not_null(lines, "InvoiceLineId", list(STAGED_LINE_TYPES))
        unfit = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), F.lit(c))
                 for c, t in STAGED_LINE_TYPES.items()]
        bad = F.concat_ws(",", *unfit)
        overflow = (lines.select("InvoiceLineId", bad.alias("null_columns"))
                    .where(F.col("null_columns") != "")
                    .withColumn("null_columns", F.concat(F.lit("unfit:"), F.col("null_columns"))))
        return nulls.unionByName(overflow)

    def staged_lines(self, check: bool = True) -> DataFrame:
        """Distinct lines in the typed, not-null staging form; fails on a bad line."""
        if check:
            self._remember("lines_checked", lambda: fail_if_any(self.line_violations(), "Order Details",
                                                                "not_null_staging"))
        return self._staged(self.distinct_lines())

    def _staged(self, lines: DataFrame) -> DataFrame:
        return lines.withColumns({c: F.col(c).cast(t) for c, t in STAGED_LINE_TYPES.items()})

    def hot_tracks(self) -> list:
        """Tracks on about one percent or more of the lines (from a sample)."""
        return self._remember("hot_tracks", lambda: hot_values(self.source["music_invoice_line"], "TrackId"))

    def hot_invoices(self) -> list:
        """Invoices with about one percent or more of the lines (from a sample)."""
        return self._remember("hot_invoices", lambda: hot_values(self.source["music_invoice_line"], "InvoiceId"))

    def lines_with_parents(self, check: bool = True, once: bool = False) -> DataFrame:
        """Staged lines with the OrderID and ProductID of their parents, NULL if a parent was not migrated.

        They are written once, for the load, its checks and the reports.  A job that reads them only ``once`` does
        without that, so columns that it does not use are not shuffled either.
        """
        if check:
            self.staged_lines()
        if once and self.written_lines() is None:
            return self._with_parents(self._staged(self.distinct_lines()))
        return self._remember("lines_with_parents", lambda: materialize(self._with_parents(
            self._staged(self.distinct_lines())), "lines-with-parents"))

    def written_lines(self) -> DataFrame | None:
        """The ``lines_with_parents`` if a job has written them already."""
        return self._memo.get("lines_with_parents")

    def resolved_lines(self, check: bool = True, once: bool = False) -> DataFrame:
        """Staged lines with both parents migrated: line id, OrderID, ProductID and values."""
        return self.lines_with_parents(check, once).where(F.col("OrderID").isNotNull() & F.col("ProductID").isNotNull())

    def _with_parents(self, lines: DataFrame) -> DataFrame:
        om = self.order_map().select(F.col("old_key").alias("_order_old"), F.col("new_key").alias("OrderID"))
        pm = self.product_map().select(F.col("old_key").alias("_product_old"),
                                       F.col("new_key").alias("ProductID"))
        # Orders come last, so that the lines of an order are written together and take less room from then on.
        with_product = lookup_join(lines, "TrackId", pm, "_product_old", "left", self.hot_tracks()).drop("TrackId", "_product_old")
        return lookup_join(with_product, "InvoiceId", om, "_order_old", "left", self.hot_invoices()).drop("InvoiceId", "_order_old")

    def new_order_details(self, check: bool = True, once: bool = False) -> DataFrame:
        return conform(self.resolved_lines(check, once).withColumn("Discount", F.lit(0)),
                       target_schema("Order Details"))

    # ------------------------------------------------------------- loaded rows
    def loaded_rows(self, gone: DataFrame | None = None) -> DataFrame:
        """One row per source row that this or an earlier load brought in: its keys, its load and what became of it.

        ``new_key`` of an order line is its OrderID and ``reference_key`` its ProductID; ``digest`` stands for the
        target columns that are not among the keys.  ``status`` is ``gone`` for the rows (target_table, source_key) of
        ``gone``, ``new`` in the load that brings a row, then ``changed`` or ``same``, and ``dropped`` once a parent that
        it needs is missing.
        """
        def rows(df: DataFrame, table: str, source: str, new: str, reference: str | None = None,
                 category: str | None = None) -> DataFrame:
            columns = {"source_key": source, "new_key": new, "reference_key": reference, "category_key": category}
            target = {f"target_{f.name}": F.col(f.name).cast(f.dataType) for f in TARGET_SCHEMAS[table].fields
                      if f.name not in (new, reference, category)}
            found = fill_defaults(df, TARGET_SCHEMAS[table]).select(*[
                (F.col(c) if c else F.lit(None)).cast("bigint").alias(name) for name, c in columns.items()],
                *[c.alias(name) for name, c in target.items()]).withColumn("digest", row_digest(list(target))).drop(*target)
            return self._with_status(found, table, gone).select(
                F.lit(table).alias("target_table"), "source_key", F.col("load").cast("int").alias("load"), "new_key",
                "reference_key", "category_key", "digest", "status")

        return union_all([
            rows(self.employees_with_lineage(), "Employees", "_src_id", "EmployeeID", "ReportsTo"),
            rows(self.new_customers(), "Customers", "CustomerID", "CustomerID"),
            rows(self.orders_with_lineage(), "Orders", "_src_id", "OrderID", "EmployeeID"),
            rows(self.categories_numbered().withColumnRenamed("Name", "CategoryName"), "Categories", "_src_id", "CategoryID"),
            rows(self.suppliers_numbered().withColumnRenamed("Name", "CompanyName"), "Suppliers", "_src_id", "SupplierID"),
            rows(self.products_with_lineage(), "Products", "_src_id", "ProductID", "SupplierID", "CategoryID"),
            rows(self.resolved_lines().withColumn("Discount", F.lit(0)), "Order Details", "InvoiceLineId", "OrderID", "ProductID")])

    def _with_status(self, loaded: DataFrame, table: str, gone: DataFrame | None) -> DataFrame:
        """The loaded rows of one table, and those of earlier loads, with ``load`` and ``status``."""
        if self.earlier is None:
            loaded = loaded.withColumns({"load": F.lit(1), "status": F.lit("new")})
        else:
            this_load = self._remember("this_load", lambda: max_key(self.earlier, "load") + 1)
            values = ["new_key", "reference_key", "category_key", "digest"]
            before = self.earlier.where(F.col("target_table") == table).select(
                "source_key", F.col("load").alias("_load"), *[F.col(c).alias(f"_{c}") for c in values])
            is_same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values])
            status = (F.when(F.col("new_key").isNull(), "dropped").when(F.col("_load").isNull(), "new")
                      .when(is_same, "same").otherwise("changed"))
            loaded = loaded.join(before, "source_key", "full").withColumns({
                "status": status, "load": F.coalesce("_load", F.lit(this_load)), "new_key": F.coalesce("new_key", "_new_key")})
        if gone is not None:
            missing = gone.where(F.col("target_table") == table).select("source_key", F.lit(True).alias("_gone"))
            loaded = loaded.join(missing, "source_key", "left").withColumn(
                "status", F.when(F.col("_gone") & (F.col("status") != "dropped"), "gone").otherwise(F.col("status")))
        return loaded

    # ------------------------------------------------------------ whole tables
    NEW_ROWS = {
        "Employees": "new_employees", "Customers": "new_customers", "Orders": "new_orders",
        "Categories": "new_categories", "Suppliers": "new_suppliers", "Products": "new_products",
        "Order Details": "new_order_details",
    }

    def new_rows(self, table: str) -> DataFrame:
        return getattr(self, self.NEW_ROWS[table])()

    def whole_table(self, table: str) -> DataFrame:
        """Existing rows unchanged, then the new rows."""
        return self.existing(table).unionByName(self.new_rows(table))

    # ------------------------------------------------------------------ checks
    def width_violations(self, tables: list[str] | None = None, frames: dict[str, DataFrame] | None = None
                         ) -> DataFrame:
        """Values of the migrated tables (existing rows included) longer than their width."""
        out = []
        for table in tables or ["Customers", "Orders", "Categories", "Suppliers", "Products"]:
            df = frames[table] if frames else self.whole_table(table)
            key = F.col(TARGET_KEYS_TEXT[table])
            out.append(check_widths(df, table, key, widths_of(table)))
        return union_all(out)

    def duplicate_keys(self, frames: dict[str, DataFrame] | None = None) -> DataFrame:
        """Customer ids and (OrderID, ProductID) pairs held twice, existing rows included."""
        customers = frames["Customers"] if frames else self.whole_table("Customers")
        details = frames["Order Details"] if frames else self.whole_table("Order Details")
        return check_unique(customers, "Customers", ["CustomerID"]).unionByName(
            check_unique(details, "Order Details", ["OrderID", "ProductID"]))

    def checked_table(self, table: str) -> DataFrame:
        """The whole table after the checks a single-table job runs before loading."""
        if table == "Order Details" and self.written_lines() is None:  # written without the columns that only reports need
            whole = materialize(self.existing(table).unionByName(self.new_order_details(once=True)), "order-details")
        else:
            whole = self.whole_table(table)
        if widths_of(table):
            fail_if_any(self.width_violations([table], {table: whole}), table, "string_widths")
        if table == "Customers":
            fail_if_any(check_unique(whole, table, ["CustomerID"]), table, "duplicate_keys")
        if table == "Order Details":
            fail_if_any(check_unique(whole, table, ["OrderID", "ProductID"]), table, "duplicate_keys")
        return whole


TARGET_KEYS_TEXT = {
    "Employees": "EmployeeID", "Customers": "CustomerID", "Orders": "OrderID", "Categories": "CategoryID",
    "Suppliers": "SupplierID", "Products": "ProductID",
}

__all__ = ["Migration", "CheckFailedError", "target_schema", "EXISTING_SCHEMAS"]
