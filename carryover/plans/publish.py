"""Write, audit, publish: all seven target tables together, or none.

Spark has no transaction over several tables, so a run writes every table to
a new run folder, checks what it wrote, and only then writes the load report.
The report's ``_SUCCESS`` file is the completion marker: readers only ever see
runs that have it, so a run that stops or fails part way publishes nothing and
leaves earlier published runs untouched.

Layout under a target root::

    runs/<fingerprint>-<attempt>/<table>/existing/   rows that were already there
    runs/<fingerprint>-<attempt>/<table>/new/        rows this run adds
    runs/<fingerprint>-<attempt>/_source/<table>/    latest delivered version of every source row
    runs/<fingerprint>-<attempt>/_loaded/            source keys, new keys, references and status
    runs/<fingerprint>-<attempt>/_report/            load report, written last

The fingerprint names the inputs (paths, sizes and modification times of the
source and existing tables).  If the latest published run has it, nothing is done,
so the source is never appended twice.  Partial attempts are
ignored, never read and never deleted by a later run.

A run over a later delivery of the source starts from the latest published run.  Rows
that the delivery lacks go on in their last delivered version, so the target keeps them.
Rows loaded before keep their keys, other rows get higher ones, and a key that was given
once is never given to another row.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.checks import (
    CheckFailedError, check_reference, distinct_rows, fail_if_any, key_conflicts, null_columns, union_all, written_repeats,
)
from carryover.plans.migration import Migration, target_schema
from carryover.plans.reports import TABLE_ORDER, load_report
from carryover.session import hadoop_fs, join_path, list_dirs, materialize, path_exists
from carryover.sources.parquet import read_existing, read_source, table_path
from carryover.sources.schemas import (
    EXISTING_SCHEMAS, EXISTING_TABLE_OF, SOURCE_KEYS, SOURCE_SCHEMAS, TARGET_KEYS, TARGET_REFERENCES, TARGET_SCHEMAS,
    WIDTH_METADATA_KEY,
)

REPORT_DIR = "_report"
LOADED_DIR = "_loaded"
SOURCE_DIR = "_source"
UNDONE = "undone-"  # the names of runs that took a migration back begin so
TARGET_OF = {"music_employee": "Employees", "music_customer": "Customers", "music_invoice": "Orders", "music_genre": "Categories",
             "music_artist": "Suppliers", "music_track": "Products", "music_invoice_line": "Order Details"}


def table_dir(table: str) -> str:
    return table.replace(" ", "_")


def input_fingerprint(spark: SparkSession, source_dir: str, existing_dir: str) -> str:
    """A short hash of the input tables' paths, sizes and modification times."""
    parts = []
    for folder, names in ((source_dir, SOURCE_SCHEMAS), (existing_dir, EXISTING_SCHEMAS)):
        for name in names:
            fs, jpath = hadoop_fs(spark, table_path(folder, name))
            status = fs.getFileStatus(jpath)
            summary = fs.getContentSummary(jpath)
            parts.append(f"{jpath.toString()}|{summary.getLength()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """Run folders under ``root`` whose report marker exists, oldest name first."""
    runs = join_path(root, "runs")
    return [name for name in list_dirs(spark, runs)
            if path_exists(spark, join_path(runs, name, REPORT_DIR, "_SUCCESS"))]


def latest_published(spark: SparkSession, root: str) -> str | None:
    runs = published_runs(spark, root)
    if not runs:
        return None
    stamped = []
    for name in runs:
        fs, jpath = hadoop_fs(spark, join_path(root, "runs", name, REPORT_DIR, "_SUCCESS"))
        stamped.append((fs.getFileStatus(jpath).getModificationTime(), name))
    return join_path(root, "runs", max(stamped)[1])


def is_undone(run: str | None) -> bool:
    """Whether a run took a migration back instead of bringing rows in."""
    return run is not None and run.rsplit("/", 1)[-1].startswith(UNDONE)


def read_run_table(spark: SparkSession, run: str, table: str, declared: bool = True) -> DataFrame:
    """One table of a run; ``declared=False`` reads the schema the files hold."""
    base = join_path(run, table_dir(table))
    reader = spark.read.schema(TARGET_SCHEMAS[table]) if declared else spark.read.option("mergeSchema", "true")
    return reader.parquet(join_path(base, "existing"), join_path(base, "new"))


def read_published(spark: SparkSession, root: str, declared: bool = True) -> dict[str, DataFrame]:
    """The seven tables of the latest published run; refuses a root with none."""
    run = latest_published(spark, root)
    if run is None:
        raise FileNotFoundError(f"no published run under {root}")
    return {t: read_run_table(spark, run, t, declared) for t in TABLE_ORDER}


def read_report(spark: SparkSession, root: str) -> DataFrame:
    run = latest_published(spark, root)
    if run is None:
        raise FileNotFoundError(f"no published run under {root}")
    return spark.read.parquet(join_path(run, REPORT_DIR))


def read_loaded_rows(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.parquet(join_path(run, LOADED_DIR))


def _latest_loaded(spark: SparkSession, root: str) -> DataFrame:
    run = latest_published(spark, root)
    if run is None:
        raise FileNotFoundError(f"no published run under {root}")
    return read_loaded_rows(spark, run).where(F.col("status") != "dropped")


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Source key, new key, references and load of every source row in the latest published run."""
    return _latest_loaded(spark, root).select("target_table", "source_key", "load", "new_key", "reference_key", "category_key")


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the latest delivery did to each source row in the target: new, changed, same, or gone from the delivery."""
    return _latest_loaded(spark, root).select("target_table", "source_key", "new_key", "status")


def stored_widths(spark: SparkSession, run: str, table: str) -> dict[str, int]:
    """The string widths that a published table was written with."""
    schema = spark.read.parquet(join_path(run, table_dir(table), "new")).schema
    return {f.name: f.metadata[WIDTH_METADATA_KEY] for f in schema.fields if WIDTH_METADATA_KEY in f.metadata}


# ------------------------------------------------------------------------ checks
def reference_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL target references with no parent row, over existing and new rows."""
    frames = []
    for child, column, parent, key in TARGET_REFERENCES:
        keys = TARGET_KEYS[child]
        child_key = (F.col(keys[0]).cast("string") if len(keys) == 1
                     else F.concat_ws("/", *[F.col(k).cast("string") for k in keys]))
        frames.append(check_reference(tables[child], child, child_key, column, tables[parent], key))
    return union_all(frames)


def null_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the written tables without a complete key: the table and the NULL columns."""
    return union_all([tables[t].select(F.lit(t).alias("target_table"), null_columns(list(keys)).alias("null_columns"))
                      .where(F.col("null_columns").isNotNull()) for t, keys in TARGET_KEYS.items()])


def run_checks(m: Migration, tables: dict[str, DataFrame]) -> None:
    """Key, width, uniqueness and reference checks over the given whole tables.

    The error names a table and check that failed and the place of all violating rows.
    """
    fail_if_any(null_keys(tables), "", "not_null_keys", "target_table")
    fail_if_any(m.width_violations(frames=tables), "", "string_widths", "target_table")
    fail_if_any(m.duplicate_keys(tables), "", "duplicate_keys", "target_table")
    fail_if_any(reference_violations(tables), "", "references", "child_table")


def source_schema_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    from carryover.plans.quality import validate_source_schemas
    return validate_source_schemas(spark, source_dir).where(~F.col("ok"))


def existing_schema_violations(spark: SparkSession, existing_dir: str) -> DataFrame:
    from carryover.plans.quality import validate_schemas
    return validate_schemas(spark, existing_dir, EXISTING_SCHEMAS).where(~F.col("ok"))


# ----------------------------------------------------------------------- running
class Publisher:
    """Writes one attempt of a migration under a target root."""

    def __init__(self, spark: SparkSession, source_dir: str, existing_dir: str, root: str):
        self.spark = spark
        self.source_dir, self.existing_dir, self.root = source_dir, existing_dir, root
        self.fingerprint = input_fingerprint(spark, source_dir, existing_dir)
        self.run = join_path(root, "runs", f"{self.fingerprint}-{uuid.uuid4().hex[:8]}")
        self.earlier_run = latest_published(spark, root)
        self._migration: Migration | None = None
        self.repeated_keys: dict[str, DataFrame] = {}  # kept rows repeat no key, so those of the delivery are all

    @property
    def migration(self) -> Migration:
        if self._migration is None:
            self._migration = Migration(self.spark, self.latest_source(), read_existing(self.spark, self.existing_dir),
                                        read_loaded_rows(self.spark, self.earlier_run) if self.earlier_run else None,
                                        is_distinct=True, writes_rows=True)
        return self._migration

    def latest_source(self) -> dict[str, DataFrame]:
        """Write the distinct delivered rows, and the earlier rows that this delivery lacks, and read both."""
        tables = {}
        for name, delivered in read_source(self.spark, self.source_dir).items():
            path, key = join_path(self.run, SOURCE_DIR, name), SOURCE_KEYS[name]
            self.repeated_keys[name] = written_repeats(delivered, key)
            distinct_rows(delivered, repeated=self.repeated_keys[name]).write.mode("errorifexists").parquet(join_path(path, "delivered"), compression="zstd")
            rows = self.spark.read.schema(SOURCE_SCHEMAS[name])
            if self.earlier_run:
                before = rows.option("recursiveFileLookup", "true").parquet(join_path(self.earlier_run, SOURCE_DIR, name))
                arrived = rows.parquet(join_path(path, "delivered")).select(key)
                before.join(arrived, key, "left_anti").write.mode("errorifexists").parquet(join_path(path, "kept"), compression="zstd")
            tables[name] = rows.option("recursiveFileLookup", "true").parquet(path)
        return tables

    def gone_rows(self) -> DataFrame | None:
        """(target_table, source_key) of the rows that this delivery lacks."""
        if not self.earlier_run:
            return None
        return union_all([
            self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(join_path(self.run, SOURCE_DIR, name, "kept")).select(
                F.lit(target).alias("target_table"), F.col(SOURCE_KEYS[name]).alias("source_key"))
            for name, target in TARGET_OF.items()])

    def already_published(self) -> str | None:
        """The latest published run, if it had the same input."""
        latest = self.earlier_run or ""
        return latest if latest.rsplit("/", 1)[-1].startswith(self.fingerprint + "-") else None

    def stage_table(self, table: str) -> None:
        """Write one whole table (existing rows and new rows) into the attempt folder."""
        m = self.migration
        base = join_path(self.run, table_dir(table))
        m.existing(table).write.mode("errorifexists").parquet(join_path(base, "existing"), compression="zstd")
        m.new_rows(table).write.mode("errorifexists").parquet(join_path(base, "new"), compression="zstd")

    def written(self) -> dict[str, DataFrame]:
        return {t: read_run_table(self.spark, self.run, t) for t in TABLE_ORDER}

    def publish(self) -> DataFrame:
        """Run the whole migration; return the load report of the published run."""
        if is_undone(self.earlier_run):
            raise ValueError(f"the migration under {self.root} was taken back; publish another one under a root of its own")
        done = self.already_published()
        if done is not None:
            return self.spark.read.parquet(join_path(done, REPORT_DIR))
        fail_if_any(source_schema_violations(self.spark, self.source_dir), "source", "source_schemas")
        fail_if_any(existing_schema_violations(self.spark, self.existing_dir), "", "existing_schemas", "table_name")
        fail_if_any(source_conflicts(self.migration.source, self.repeated_keys), "", "source_keys", "table_name")
        if self.earlier_run:
            for table in TABLE_ORDER:
                target_schema(table, stored_widths(self.spark, self.earlier_run, table))
        for table in TABLE_ORDER:
            self.stage_table(table)
        tables = self.written()
        run_checks(self.migration, tables)
        self.migration.loaded_rows(self.gone_rows()).write.mode("errorifexists").partitionBy("target_table").parquet(
            join_path(self.run, LOADED_DIR), compression="zstd")
        new_rows = {t: self.spark.read.parquet(join_path(self.run, table_dir(t), "new")) for t in TABLE_ORDER}
        report = load_report(self.migration, new_rows)
        report.write.mode("errorifexists").parquet(join_path(self.run, REPORT_DIR))
        return self.spark.read.parquet(join_path(self.run, REPORT_DIR))


def migrate_all(spark: SparkSession, source_dir: str, target_root: str, existing_dir: str | None = None
                ) -> DataFrame:
    """Migrate all seven tables and publish them together under ``target_root``.

    Raises ``CheckFailedError`` (naming table and check) or ``KeyConflictError``
    before anything is published.  Returns the load report.  A later delivery of the source
    brings the target up to date: published rows keep their keys, also if it lacks them.
    """
    return Publisher(spark, source_dir, existing_dir or source_dir, target_root).publish()


def restart_migration(spark: SparkSession, source_dir: str, target_root: str, existing_dir: str | None = None
                      ) -> DataFrame:
    """Rerun a migration whose earlier attempt stopped or failed before publishing.

    Unpublished attempts are ignored; a published run of the same inputs is
    returned as it is instead of being repeated.
    """
    return migrate_all(spark, source_dir, target_root, existing_dir)


def source_conflicts(source: dict[str, DataFrame], repeated: dict[str, DataFrame] | None = None) -> DataFrame:
    """Keys of the source tables that are NULL or carried by rows that differ; ``repeated`` has the repeated keys, if known."""
    return union_all([key_conflicts(rows, SOURCE_KEYS[table], (repeated or {}).get(table)).select(F.lit(table).alias("table_name"), "key_value", "distinct_rows")
                      for table, rows in source.items()])


def dry_run(spark: SparkSession, source_dir: str, existing_dir: str | None = None) -> DataFrame:
    """Every check of the full migration, without publishing: violations per check.

    Rows whose source key is NULL or stands for several rows are counted as such and left out of the other checks.
    """
    source = read_source(spark, source_dir)
    conflicts = materialize(source_conflicts(source), "source-conflicts")
    counts = {
        "source_schemas": source_schema_violations(spark, source_dir).count(),
        "source_keys": conflicts.count(),
        "not_null_lines": Migration(spark, source).line_violations().count(),
    }
    if counts["source_keys"]:
        for table, rows in source.items():
            unsound = conflicts.where(F.col("table_name") == table).select("key_value")
            source[table] = rows.where(F.col(SOURCE_KEYS[table]).isNotNull()).join(
                unsound, F.col(SOURCE_KEYS[table]) == F.col("key_value"), "left_anti")
    m = Migration(spark, source, read_existing(spark, existing_dir or source_dir))
    tables = {t: m.existing(t).unionByName(m.new_rows(t) if t != "Order Details"
                                           else m.new_order_details(check=False)) for t in TABLE_ORDER}
    counts["string_widths"] = m.width_violations(frames=tables).count()
    counts["duplicate_keys"] = m.duplicate_keys(tables).count()
    counts["references"] = reference_violations(tables).count()
    rows = [(name, value, value == 0) for name, value in counts.items()]
    return spark.createDataFrame(rows, "check_name string, violations bigint, passed boolean")


def existing_rows_changes(spark: SparkSession, existing_dir: str, published: dict[str, DataFrame]) -> DataFrame:
    """Existing target rows that are missing from, or differ in, the published tables."""
    existing = read_existing(spark, existing_dir)
    frames = []
    for table, name in EXISTING_TABLE_OF.items():
        before = existing[name]
        key = TARGET_KEYS[table][0]
        after = published[table].select(*[F.col(c).alias(f"_p_{c}") for c in before.columns])
        unmatched = before.join(after, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in before.columns], "left_anti")
        keys_after = published[table].select(F.col(key).alias("_k")).distinct()
        frames.append(unmatched.join(keys_after, F.col(key) == F.col("_k"), "left").select(
            F.lit(table).alias("target_table"), F.col(key).cast("string").alias("row_key"),
            F.when(F.col("_k").isNull(), "missing").otherwise("changed").alias("status")).distinct())
    return union_all(frames)


def published_schema_rows(tables: dict[str, DataFrame]) -> list[tuple]:
    rows = []
    for table in TABLE_ORDER:
        for i, field in enumerate(tables[table].schema.fields, start=1):
            rows.append((table, i, field.name, field.dataType.simpleString()))
    return rows


__all__ = ["CheckFailedError", "Publisher", "migrate_all", "restart_migration",
           "dry_run", "read_published", "read_report", "reference_violations", "existing_rows_changes",
           "published_schema_rows", "latest_published", "loaded_rows", "delivery_changes"]
