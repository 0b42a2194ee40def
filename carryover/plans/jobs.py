"""Runnable jobs over a folder that holds the source and existing target tables.

Each job takes ``(spark, folder)``: the folder holds the eight ``music_*``
source tables and the four ``trade_*`` tables already in the target, one
Parquet file per table.  Each returns a DataFrame; jobs that check the data run
their checks first and raise ``CheckFailedError`` or ``KeyConflictError``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.text import contact_name, utf16_units
from carryover.plans import discovery, matching, phased, publish, reports
from carryover.plans.migration import Migration
from carryover.session import join_path, lasting_dir, work_path
from carryover.sources.parquet import read_source, read_table
from carryover.sources.schemas import EXISTING_SCHEMAS
from carryover.streaming import loads


def _migration(spark: SparkSession, folder: str) -> Migration:
    """The migration of the folder's tables; jobs over the same files share their key maps, whichever runs first."""
    keys_dir = join_path(lasting_dir(spark), "carryover-keys", publish.input_fingerprint(spark, folder, folder))
    return Migration.from_folders(spark, folder, keys_dir=keys_dir)


# --------------------------------------------------------------- table migrations
def migrate_employees(spark: SparkSession, folder: str) -> DataFrame:
    """The whole target staff table: existing rows, then source employees under new keys."""
    return _migration(spark, folder).checked_table("Employees")


def migrate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The whole target customer table, source ids carried as text and names joined."""
    return _migration(spark, folder).checked_table("Customers")


def migrate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The whole target order table: invoices with a known customer under new keys."""
    return _migration(spark, folder).checked_table("Orders")


def migrate_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One target category per source genre."""
    return _migration(spark, folder).checked_table("Categories")


def migrate_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """The whole target supplier table: existing rows, then one supplier per artist."""
    return _migration(spark, folder).checked_table("Suppliers")


def migrate_products(spark: SparkSession, folder: str) -> DataFrame:
    """One product per track with a known album, supplier and category rewritten."""
    return _migration(spark, folder).checked_table("Products")


def migrate_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """One order line per distinct invoice line whose invoice and track were migrated."""
    return _migration(spark, folder).checked_table("Order Details")


# ---------------------------------------------------------------------- key maps
def employee_key_map(spark: SparkSession, folder: str) -> DataFrame:
    return _migration(spark, folder).employee_map()


def order_key_map(spark: SparkSession, folder: str) -> DataFrame:
    return _migration(spark, folder).order_map()


def product_key_map(spark: SparkSession, folder: str) -> DataFrame:
    return _migration(spark, folder).product_map()


def supplier_key_map(spark: SparkSession, folder: str) -> DataFrame:
    return _migration(spark, folder).supplier_map()


def category_key_map(spark: SparkSession, folder: str) -> DataFrame:
    return _migration(spark, folder).category_map()


# -------------------------------------------------------------------- enrichment
def enrich_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices with their customer's support rep; invoices of unknown customers dropped."""
    m = _migration(spark, folder)
    return m.invoices_enriched().select(
        "InvoiceId", "CustomerId", "SupportRepId", "InvoiceDate", "BillingAddress", "BillingCity",
        "BillingState", "BillingPostalCode", "BillingCountry")


def enrich_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with their album's artist; tracks with a NULL or unknown album dropped."""
    return _migration(spark, folder).tracks_enriched().select("TrackId", "Name", "GenreId", "UnitPrice",
                                                              "ArtistId")


def contact_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each source customer's contact name and its width in UTF-16 units."""
    c = _migration(spark, folder).distinct("music_customer")
    name = contact_name("FirstName", "LastName")
    return c.select("CustomerId", name.alias("ContactName"), utf16_units(name).alias("utf16_units"))


def resolve_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each migrated invoice line's composite target key (OrderID, ProductID)."""
    return _migration(spark, folder).resolved_lines().select("InvoiceLineId", "OrderID", "ProductID")


def stage_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoice lines in typed, not-null staging form; fails on a bad line."""
    return _migration(spark, folder).staged_lines()


# ----------------------------------------------------------------------- reports
def dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct source row the migration does not load, with the missing parent."""
    return reports.dropped_rows(_migration(spark, folder))


def unresolved_references(spark: SparkSession, folder: str) -> DataFrame:
    """New rows kept with a reference set NULL because the source value named no row."""
    return reports.unresolved_references(_migration(spark, folder))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per target table: rows existing, read, loaded, dropped, unresolved and in total."""
    return reports.load_report(_migration(spark, folder))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and sums from the source rows that should load beside those of the new rows."""
    return reports.control_totals(_migration(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of the new order lines per new category."""
    return reports.category_revenue(_migration(spark, folder))


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per new customer: orders, lines, amount and first and last order date."""
    return reports.customer_order_history(_migration(spark, folder))


def order_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Per new order: lines, quantity and subtotal of its order lines."""
    return reports.order_subtotals(_migration(spark, folder))


def employee_order_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Per new employee: orders, customers and sales credited through support reps."""
    return reports.employee_order_credit(_migration(spark, folder))


def new_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per table with generated keys: highest existing key and the new key range."""
    return reports.new_key_ranges(_migration(spark, folder))


# ----------------------------------------------------------- publish and verify
def _published_root(spark: SparkSession, folder: str) -> str:
    """Run the full migration into a new folder under the shared checkpoint folder."""
    root = work_path(spark, "published")
    publish.migrate_all(spark, folder, root)
    return root


def migrate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate and publish all seven tables together; returns the load report."""
    return publish.read_report(spark, _published_root(spark, folder))


def migration_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every check of the full migration and its violation count; publishes nothing."""
    return publish.dry_run(spark, folder)


def validate_published_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, order and types of the seven published tables, as stored."""
    tables = publish.read_published(spark, _published_root(spark, folder), declared=False)
    return spark.createDataFrame(publish.published_schema_rows(tables),
                                 "target_table string, position int, column_name string, data_type string")


def existing_rows_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Existing target rows that the published migration lost or changed (none if correct)."""
    tables = publish.read_published(spark, _published_root(spark, folder))
    return publish.existing_rows_changes(spark, folder, tables)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL references of the published tables that name no parent row."""
    m = _migration(spark, folder)
    tables = {t: m.existing(t).unionByName(m.new_rows(t) if t != "Order Details"
                                           else m.new_order_details(check=False))
              for t in reports.TABLE_ORDER}
    return publish.reference_violations(tables)


# --------------------------------------------------------------------- streaming
def stream_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines loaded continuously from the streaming line table."""
    return loads.stream_order_details(spark, folder, work_path(spark, "stream-order-details"))


def stream_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming lines that cannot load, set aside with their reason."""
    return loads.stream_line_quarantine(spark, folder, work_path(spark, "stream-quarantine"))


def stream_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders keyed on arrival from the streaming invoice table."""
    return loads.stream_orders(spark, folder, work_path(spark, "stream-orders"))


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily sales totals from the streaming line table."""
    return loads.stream_daily_sales(spark, folder, work_path(spark, "stream-daily-sales"))


# ------------------------------------------------------------ phased and matching
def incremental_order_migration(spark: SparkSession, folder: str, cutover: str = "2020-01-01 00:00:00"
                                ) -> DataFrame:
    """Invoices migrated in two loads split at a cut-over date, the second after the first."""
    return phased.phased_orders(_migration(spark, folder), work_path(spark, "phased-orders"), cutover)


def _branch_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The target's customers of a branch, which it keeps in a table of their own."""
    return read_table(spark, folder, "trade_branch_customers", EXISTING_SCHEMAS["trade_customers"])


def customer_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Source customers that probably already exist in the target under another key."""
    return matching.customer_match_candidates(_migration(spark, folder), _branch_customers(spark, folder))


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """One row per real customer of both databases, with its orders on either side."""
    return matching.customer_master(_migration(spark, folder), _branch_customers(spark, folder))


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of both databases, filed under one record per real customer."""
    return matching.merge_customers(_migration(spark, folder), _branch_customers(spark, folder), work_path(spark, "merged-customers"))


def discover_references(spark: SparkSession, folder: str) -> DataFrame:
    """Source columns whose values nearly all occur in the key of a table."""
    return discovery.discover_references(read_source(spark, folder))

