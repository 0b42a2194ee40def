"""Pre-flight profiles and checks of the source and of the migrated target.

These jobs answer the questions a migration owner asks before a run: do the
tables have the declared schema, are the keys usable, which rows repeat, how
skewed are the references, which values will not fit their widened columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carryover.functions.text import name_key, utf16_units
from carryover.operators.checks import check_not_null, exact_repeats, key_conflicts, union_all
from carryover.operators.joins import lookup_join
from carryover.operators.profile import (
    approx_distinct, quantile_cuts, reference_profile, share_of_values, top_values,
)
from carryover.operators.ranges import range_counts, read_in_ranges, rows_at
from carryover.operators.reshape import page_rows
from carryover.operators.scan import exclusive_running
from carryover.plans.migration import STAGED_LINE_TYPES, Migration
from carryover.session import materialize
from carryover.sources.parquet import read_found_schema, read_table
from carryover.sources.schemas import SOURCE_KEYS, SOURCE_REFERENCES, SOURCE_SCHEMAS, WIDENED_COLUMNS, widths_of


def _m(spark: SparkSession, folder: str) -> Migration:
    return Migration.from_folders(spark, folder)


# ------------------------------------------------------------------ schemas
SCHEMA_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()), T.StructField("found_type", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


def schema_rows(table: str, declared: T.StructType, found: T.StructType) -> list[tuple]:
    """Compare a declared and a found schema; names match regardless of case."""
    found_by = {f.name.lower(): f for f in found.fields}
    declared_names = {f.name.lower() for f in declared.fields}
    rows = []
    for f in declared.fields:
        got = found_by.get(f.name.lower())
        found_type = got.dataType.simpleString() if got else None
        expected = f.dataType.simpleString()
        rows.append((table, f.name, expected, found_type, found_type is not None and found_type == expected))
    for f in found.fields:
        if f.name.lower() not in declared_names:
            rows.append((table, f.name, None, f.dataType.simpleString(), False))
    return rows


def validate_schemas(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per declared or found column of each table, with ok when the types agree.

    Only the files' schemas are read (Parquet footers), never the rows.
    """
    rows = []
    for table, declared in schemas.items():
        rows.extend(schema_rows(table, declared, read_found_schema(spark, folder, table)))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def validate_source_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """One row per declared or found column of each source table, with ok when the types agree."""
    return validate_schemas(spark, folder, SOURCE_SCHEMAS)


# ------------------------------------------------------------ keys and repeats
def _raw_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t, s) for t, s in SOURCE_SCHEMAS.items()}


def source_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Source keys that are NULL or carried by rows that differ."""
    frames = [key_conflicts(df, SOURCE_KEYS[t]).select(F.lit(t).alias("table_name"), "key_value",
                                                        "distinct_rows")
              for t, df in _raw_sources(spark, folder).items()]
    return union_all(frames)


def exact_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows delivered two or more times, identical in every column."""
    frames = [exact_repeats(df, SOURCE_KEYS[t]).select(F.lit(t).alias("table_name"), "key_value", "copies")
              for t, df in _raw_sources(spark, folder).items()]
    return union_all(frames)


# -------------------------------------------------------------------- profiles
KEY_AND_REFERENCE_COLUMNS = {
    "music_employee": ["EmployeeId", "ReportsTo"],
    "music_customer": ["CustomerId", "SupportRepId"],
    "music_invoice": ["InvoiceId", "CustomerId"],
    "music_invoice_line": ["InvoiceLineId", "InvoiceId", "TrackId"],
    "music_genre": ["GenreId"],
    "music_artist": ["ArtistId"],
    "music_album": ["AlbumId", "ArtistId"],
    "music_track": ["TrackId", "AlbumId", "GenreId"],
}


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of every source key and reference column."""
    sources = _raw_sources(spark, folder)
    return union_all([approx_distinct(sources[t], cols).select(F.lit(t).alias("table_name"), "column_name",
                                                               "approx_distinct")
                      for t, cols in KEY_AND_REFERENCE_COLUMNS.items()])


def approx_hot_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks on at least one percent of all invoice lines, with their share."""
    lines = read_table(spark, folder, "music_invoice_line", SOURCE_SCHEMAS["music_invoice_line"])
    total = lines.count()
    if total == 0:
        return spark.createDataFrame([], "TrackId bigint, est_share double")
    return share_of_values(lines, "TrackId", 0.01, total)


def approx_line_key_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """99 cut values of InvoiceLineId splitting the line table into 100 even ranges."""
    lines = read_table(spark, folder, "music_invoice_line", SOURCE_SCHEMAS["music_invoice_line"])
    return quantile_cuts(lines, "InvoiceLineId", 100)


HOT_KEY_COLUMNS = [
    ("music_invoice_line", "InvoiceId"), ("music_invoice_line", "TrackId"), ("music_invoice", "CustomerId"),
    ("music_customer", "SupportRepId"), ("music_employee", "ReportsTo"), ("music_track", "AlbumId"),
    ("music_track", "GenreId"), ("music_album", "ArtistId"),
]


def hot_keys(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five most frequent values of each source reference column, with their share."""
    m = _m(spark, folder)
    frames = []
    for table, column in HOT_KEY_COLUMNS:
        distinct = m.distinct(table)
        total = distinct.count()
        top = top_values(distinct, column, k)
        frames.append(top.select(
            F.lit(f"{table}.{column}").alias("column_name"), "rank", "value", "rows",
            (F.col("rows") / F.lit(float(max(total, 1)))).alias("share")))
    return union_all(frames)


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Genre and artist names that collide ignoring case and surrounding blanks."""
    m = _m(spark, folder)
    frames = []
    for table, key in (("music_genre", "GenreId"), ("music_artist", "ArtistId")):
        named = m.distinct(table).where(F.col("Name").isNotNull()).select(
            F.col(key).alias("id"), name_key("Name").alias("name_key")).distinct()
        grouped = named.groupBy("name_key").agg(F.sort_array(F.collect_set("id")).alias("ids"))
        frames.append(grouped.select(F.lit(table).alias("table_name"), "name_key", "ids",
                                     F.size("ids").cast("bigint").alias("copies"))
                      .where(F.col("copies") >= 2))
    return union_all(frames)


def line_price_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines whose price differs from their track's list price."""
    m = _m(spark, folder)
    lines = m.distinct("music_invoice_line").select("InvoiceLineId", "TrackId", F.col("UnitPrice").alias("line_price"))
    tracks = m.distinct("music_track").select(F.col("TrackId").alias("_tid"), F.col("UnitPrice").alias("track_price"))
    joined = lookup_join(lines, "TrackId", tracks, "_tid", "inner", m.hot_tracks())
    return joined.where(F.col("line_price") != F.col("track_price")).select(
        "InvoiceLineId", "TrackId", "line_price", "track_price")


def orphan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source reference: child rows, NULL, dangling and matched references."""
    m = _m(spark, folder)
    frames = []
    for child, column, parent, key in SOURCE_REFERENCES:
        profile = reference_profile(m.distinct(child), column, m.distinct(parent), key)
        frames.append(profile.select(F.lit(f"{child}.{column}").alias("relation"), "child_rows", "null_refs",
                                     "dangling_refs", "matched_refs"))
    return union_all(frames)


# ------------------------------------------------------------- order of arrival
def backdated_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices dated before some invoice with a smaller id, and by how many days."""
    m = _m(spark, folder)
    invoices = materialize(m.distinct("music_invoice").select("InvoiceId", "InvoiceDate"), "backdated-input")
    scanned = exclusive_running(invoices, "InvoiceId", "InvoiceDate", "max_before", "latest_earlier_date")
    # Both columns are free of time zones, and so is their difference.
    gap = F.col("latest_earlier_date") - F.col("InvoiceDate")
    seconds = sum(F.extract(F.lit(unit), gap).cast("double") * size
                  for unit, size in (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1)))
    return (scanned.where(F.col("InvoiceDate") < F.col("latest_earlier_date"))
            .select("InvoiceId", "InvoiceDate", "latest_earlier_date", (seconds / 86_400).alias("days_back")))


def late_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrived after lines of later invoices.

    Lines are first reduced to one row per invoice (its smallest line id), so
    an invoice with very many lines never fills one task; the running minimum
    over later invoices is then joined back to the lines.
    """
    m = _m(spark, folder)
    lines = m.distinct("music_invoice_line").select("InvoiceLineId", "InvoiceId")
    per_invoice = materialize(lines.where(F.col("InvoiceId").isNotNull()).groupBy("InvoiceId")
                              .agg(F.min("InvoiceLineId").alias("_first")), "late-lines-input")
    scanned = exclusive_running(per_invoice, "InvoiceId", "_first", "min_after", "first_later_line")
    later = scanned.select(F.col("InvoiceId").alias("_iid"), "first_later_line").where(
        F.col("first_later_line").isNotNull())
    joined = lines.join(later, F.col("InvoiceId") == F.col("_iid"), "inner")
    return (joined.where(F.col("InvoiceLineId") > F.col("first_later_line"))
            .select("InvoiceLineId", "InvoiceId", "first_later_line"))


# ------------------------------------------------------------------ line reads
def read_invoice_lines_parallel(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice line exactly as stored, repeats included, read in ranges of its key.

    Files that lie in key order are read without a shuffle.  For a database source the
    same job reads each range with its own query (see ``carryover.sources.jdbc``).
    """
    return read_in_ranges(_lines(spark, folder), "InvoiceLineId")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "music_invoice_line", SOURCE_SCHEMAS["music_invoice_line"]).select(
        "InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity")


def page_invoice_lines(spark: SparkSession, folder: str, size: int = 800, pages: int = 3) -> DataFrame:
    """The first three pages of 800 invoice lines in InvoiceLineId order."""
    return page_rows(_lines(spark, folder), ["InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity"], size, pages)


def last_invoice_line_pages(spark: SparkSession, folder: str, size: int = 800, pages: int = 3) -> DataFrame:
    """The last three pages of 800 invoice lines in InvoiceLineId order; the last one may be short.

    A count per key range tells where these pages lie, so no other rows are sorted.
    """
    lines = _lines(spark, folder)
    index = materialize(range_counts(lines, "InvoiceLineId"), "line-ranges")
    total = index.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    first = max(0, -(-total // size) - pages) * size
    rows = rows_at(lines, lines.columns, index, first, size * pages)
    return rows.select(F.floor(F.col("position") / size).alias("page"),
                       (F.col("position") % size + 1).cast("int").alias("row_in_page"), *lines.columns)


# ------------------------------------------------------- checks of the target
def check_not_null_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoice lines with a NULL in a staged column, naming those columns."""
    lines = _m(spark, folder).distinct("music_invoice_line")
    return check_not_null(lines, "InvoiceLineId", list(STAGED_LINE_TYPES))


def check_string_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Every migrated value longer than its widened width in UTF-16 units."""
    return _m(spark, folder).width_violations()


def width_overflow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per widened column: width, longest value, overflowing values and NULLs."""
    m = _m(spark, folder)
    frames = []
    for table in dict.fromkeys(t for t, _, _ in WIDENED_COLUMNS):
        whole = m.whole_table(table)
        widths = widths_of(table)
        aggs = []
        for column, width in widths.items():
            units = utf16_units(F.col(column))
            aggs += [F.max(units).alias(f"{column}__max"),
                     F.count(F.when(units > width, 1)).alias(f"{column}__over"),
                     F.count(F.when(F.col(column).isNull(), 1)).alias(f"{column}__null")]
        row = whole.agg(*aggs)
        pairs = ", ".join(f"'{c}', {w}, `{c}__max`, `{c}__over`, `{c}__null`" for c, w in widths.items())
        frames.append(row.selectExpr(
            f"stack({len(widths)}, {pairs}) as (column_name, width, max_units, overflow_rows, null_rows)")
            .select(F.lit(table).alias("target_table"), "column_name", F.col("width").cast("int"),
                    F.col("max_units").cast("int"), F.col("overflow_rows").cast("bigint"),
                    F.col("null_rows").cast("bigint")))
    return union_all(frames)


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Carried customer ids and composite order line keys held twice, existing rows included."""
    m = _m(spark, folder)
    frames = {"Customers": m.whole_table("Customers"),
              "Order Details": m.existing("Order Details").unionByName(m.new_order_details(check=False))}
    return m.duplicate_keys(frames)
