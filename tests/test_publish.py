"""Publishing all seven tables or none, restarts and failure cases."""

from __future__ import annotations

import decimal
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carryover.operators.checks import CheckFailedError
from carryover.operators.digest import row_differences
from carryover.operators.graph import ancestors
from carryover.plans import concurrent, jobs, migration, publish, quality, reports, undo
from carryover.plans.discovery import discover_references
from carryover.plans.migration import Migration
from carryover.session import create_once
from carryover.sources.parquet import read_source
from carryover.sources.schemas import SOURCE_REFERENCES, TARGET_REFERENCES, TARGET_SCHEMAS
from conftest import TABLES, data_dir, read_frame, rows_of_spark


def copy_tables(src: str, changes: dict) -> str:
    """Copy the small tables to a new folder, applying ``changes[table](frame)``."""
    out = tempfile.mkdtemp(prefix="carryover-input-")
    for table in TABLES:
        frame = read_frame(os.path.join(src, f"{table}.parquet"))
        if table in changes:
            frame = changes[table](frame)
        frame.to_parquet(os.path.join(out, f"{table}.parquet"), index=False)
    return out


def test_publish_then_rerun_is_a_no_op(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="carryover-target-")
    first = sorted(publish.migrate_all(spark, folder, root).collect())
    again = sorted(publish.restart_migration(spark, folder, root).collect())
    assert first == again
    assert len(publish.published_runs(spark, root)) == 1
    report = {r["target_table"]: r for r in first}
    for r in report.values():
        assert r["source_rows"] == r["loaded_rows"] + r["dropped_rows"]
        assert r["total_rows"] == r["existing_rows"] + r["loaded_rows"]
    tables = publish.read_published(spark, root)
    for table, df in tables.items():
        assert df.count() == report[table]["total_rows"]
    assert publish.reference_violations(tables).count() == 0
    assert publish.existing_rows_changes(spark, folder, tables).count() == 0


def test_stopped_attempt_is_ignored(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="carryover-target-")
    stopped = publish.Publisher(spark, folder, folder, root)
    stopped.stage_table("Employees")
    assert publish.latest_published(spark, root) is None
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, root)
    report = publish.restart_migration(spark, folder, root)
    clean_root = tempfile.mkdtemp(prefix="carryover-target-")
    assert sorted(report.collect()) == sorted(publish.migrate_all(spark, folder, clean_root).collect())


def test_overlong_name_fails_and_publishes_nothing(spark):
    # A made-up genre name one UTF-16 unit over the 120 allowed.
    def longer(frame):
        frame = frame.copy()
        frame.loc[0, "Name"] = "x" * 119 + "\U0001F600"
        return frame

    folder = copy_tables(data_dir("sf0.001"), {"music_genre": longer})
    root = tempfile.mkdtemp(prefix="carryover-target-")
    with pytest.raises(CheckFailedError) as failure:
        publish.migrate_all(spark, folder, root)
    assert "string_widths" in str(failure.value)
    assert publish.latest_published(spark, root) is None


def test_repeated_line_key_pair_fails(spark):
    # A made-up second line for an existing (invoice, track) pair under a new line id.
    def repeat(frame):
        extra = frame.iloc[[0]].copy()
        extra["InvoiceLineId"] = frame["InvoiceLineId"].max() + 1
        return pd.concat([frame, extra], ignore_index=True)

    folder = copy_tables(data_dir("sf0.001"), {"music_invoice_line": repeat})
    with pytest.raises(CheckFailedError) as failure:
        jobs.migrate_order_details(spark, folder)
    assert "duplicate_keys" in str(failure.value)


def test_null_line_field_fails_staging(spark):
    # A made-up line with a NULL quantity; it names no invoice, yet staging must still fail.
    def null_quantity(frame):
        extra = frame.iloc[[0]].copy()
        extra["InvoiceLineId"] = frame["InvoiceLineId"].max() + 1
        extra["InvoiceId"] = -5
        extra["Quantity"] = None
        return pd.concat([frame, extra], ignore_index=True)

    folder = copy_tables(data_dir("sf0.001"), {"music_invoice_line": null_quantity})
    violations = Migration.from_folders(spark, folder).line_violations().collect()
    assert [r["null_columns"] for r in violations] == ["Quantity"]
    with pytest.raises(CheckFailedError):
        jobs.stage_invoice_lines(spark, folder)


def test_existing_customer_id_collides(spark):
    # A made-up existing customer whose id equals a source customer id.
    def collide(frame):
        frame = frame.copy()
        frame.loc[0, "CustomerID"] = str(int(read_frame(
            os.path.join(data_dir("sf0.001"), "music_customer.parquet"))["CustomerId"].iloc[0]))
        return frame

    folder = copy_tables(data_dir("sf0.001"), {"trade_customers": collide})
    with pytest.raises(CheckFailedError):
        jobs.migrate_customers(spark, folder)


def test_dry_run_passes_on_clean_tables(spark):
    result = {r["check_name"]: r for r in publish.dry_run(spark, data_dir("odd")).collect()}
    assert set(result) == {"source_schemas", "source_keys", "not_null_lines", "string_widths",
                           "duplicate_keys", "references"}
    assert all(r["passed"] for r in result.values())


def test_control_totals_reconcile(spark):
    rows = jobs.control_totals(spark, data_dir("odd")).collect()
    assert len(rows) == 10 and all(r["equal"] for r in rows)
    amount = [r["target_value"] for r in rows if r["measure"] == "amount"][0]
    revenue = jobs.category_revenue(spark, data_dir("odd")).agg(F.sum("amount")).first()[0]
    assert revenue == amount


def test_conflicting_source_keys_publish_nothing(spark):
    # Made-up second versions of 50 lines under the same ids.
    def conflict(frame):
        extra = frame.drop_duplicates("InvoiceLineId").head(50).copy()
        extra["Quantity"] = pd.array([77] * len(extra), dtype=frame["Quantity"].dtype)
        return pd.concat([frame, extra], ignore_index=True)

    folder = copy_tables(data_dir("sf0.001"), {"music_invoice_line": conflict})
    root = tempfile.mkdtemp(prefix="carryover-target-")
    with pytest.raises(CheckFailedError) as failure:
        publish.migrate_all(spark, folder, root)
    assert (failure.value.table, failure.value.check) == ("music_invoice_line", "source_keys")
    assert spark.read.parquet(failure.value.rows_path).count() == 50
    assert publish.latest_published(spark, root) is None


def test_phased_load_of_no_invoices_and_of_undated_ones(spark):
    def empty(frame):
        return frame.head(0)

    def undated(frame):
        frame = frame.drop_duplicates("InvoiceId").copy()
        frame.loc[frame.index[0], "InvoiceDate"] = None
        return frame

    none = copy_tables(data_dir("sf0.001"), {"music_invoice": empty})
    assert jobs.incremental_order_migration(spark, none).count() == 0
    some = copy_tables(data_dir("sf0.001"), {"music_invoice": undated})
    assert jobs.incremental_order_migration(spark, some).where("OrderDate is null").count() == 1


def test_days_back_do_not_depend_on_the_time_zone(spark):
    def total():
        return quality.backdated_invoices(spark, data_dir("sf0.01")).agg(F.sum("days_back")).first()[0]

    before = total()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert total() == pytest.approx(before, abs=1e-6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_later_delivery_keeps_keys_and_adds_only_new_rows(spark):
    # The first delivery lacks every eleventh key of every source table.
    def earlier(frame):
        return frame[frame.iloc[:, 0].to_numpy("int64") % 11 != 0]

    whole = data_dir("sf0.001")
    part = copy_tables(whole, {t: earlier for t in TABLES if t.startswith("music_")})
    root = tempfile.mkdtemp(prefix="carryover-target-")
    publish.migrate_all(spark, part, root, existing_dir=whole)
    first = {(r["target_table"], r["source_key"]): r for r in publish.loaded_rows(spark, root).collect()}
    publish.migrate_all(spark, whole, root)
    publish.migrate_all(spark, whole, root)
    assert len(publish.published_runs(spark, root)) == 2
    rows = publish.loaded_rows(spark, root).collect()
    both = {(r["target_table"], r["source_key"]): r for r in rows}
    assert len(both) == len(rows) and set(first) < set(both)
    for key, row in both.items():
        assert row["load"] == (1 if key in first else 2)
        assert key not in first or row["new_key"] == first[key]["new_key"]
    for table in ("Employees", "Orders", "Categories", "Suppliers", "Products"):
        old = [r["new_key"] for r in first.values() if r["target_table"] == table]
        new = [r["new_key"] for r in sorted(rows) if r["target_table"] == table and r["load"] == 2]
        assert new == list(range(max(old) + 1, max(old) + 1 + len(new)))
    alone = Migration.from_folders(spark, whole).loaded_rows().select("target_table", "source_key").collect()
    assert {tuple(r) for r in alone} == set(both)


def test_renamed_column_of_an_existing_table_publishes_nothing(spark):
    folder = copy_tables(data_dir("sf0.001"), {"trade_employees": lambda f: f.rename(columns={"Notes": "Remarks"})})
    root = tempfile.mkdtemp(prefix="carryover-target-")
    with pytest.raises(CheckFailedError) as failure:
        publish.migrate_all(spark, folder, root)
    assert (failure.value.table, failure.value.check) == ("trade_employees", "existing_schemas")
    assert publish.latest_published(spark, root) is None


def test_rows_that_a_delivery_lacks_stay_with_their_keys(spark):
    # Made-up deliveries: one without every third row, one with a new price and without every fifth row, then all again.
    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="carryover-target-")

    def without(n, price=None):
        def change(frame):
            kept = frame[frame.iloc[:, 0].astype("int64") % n != 0].copy()
            if price and "UnitPrice" in kept and "TrackId" in kept and "InvoiceId" not in kept:
                kept["UnitPrice"] = pd.array([price] * len(kept), dtype=frame["UnitPrice"].dtype)
            return kept
        return change

    names = [t for t in TABLES if t.startswith("music_")]
    given: dict = {}
    for n, price in ((3, None), (5, decimal.Decimal("0.50")), (10 ** 9, None)):
        publish.migrate_all(spark, copy_tables(folder, {t: without(n, price) for t in names}), root)
        keys = {(r.target_table, r.source_key): (r.new_key, r.reference_key if r.target_table == "Order Details" else None)
                for r in publish.loaded_rows(spark, root).collect()}
        assert given.items() <= keys.items()
        given = keys
        status = {(r.target_table, r.source_key): r.status for r in publish.delivery_changes(spark, root).collect()}
        assert set(status) == set(keys)
        if n == 5:
            assert all((s == "gone") == (key % 5 == 0) for (t, key), s in status.items() if t == "Employees")
            assert {s for (t, key), s in status.items() if t == "Products" and key % 5} == {"changed", "new"}
    orders = [key for (t, _), (key, _) in given.items() if t == "Orders"]
    assert len(set(orders)) == len(orders)
    # Apart from keys, the target is what the last delivery alone gives.
    clean = Migration.from_folders(spark, folder)
    tables = publish.read_published(spark, root)
    for table, columns in {"Products": ["ProductName", "UnitPrice"], "Orders": ["CustomerID", "OrderDate", "ShipCity"],
                           "Order Details": ["UnitPrice", "Quantity"], "Customers": ["CustomerID", "Phone"]}.items():
        assert sorted(map(str, tables[table].select(*columns).collect())) == sorted(
            map(str, clean.whole_table(table).select(*columns).collect()))


def test_dry_run_checks_the_rows_with_sound_keys(spark):
    # Made-up faults: a second version of a genre, and an overlong name of another one.
    def faults(frame):
        extra = frame.iloc[[0]].copy()
        extra["Name"] = "another"
        frame = pd.concat([frame, extra], ignore_index=True)
        frame.loc[1, "Name"] = "x" * 121
        return frame

    folder = copy_tables(data_dir("sf0.001"), {"music_genre": faults})
    result = {r.check_name: r.violations for r in publish.dry_run(spark, folder).collect()}
    assert (result["source_keys"], result["string_widths"], result["duplicate_keys"]) == (1, 1, 0)


def test_row_differences(spark):
    rows = [(i, f"k{i % 7}", None if i % 3 else i) for i in range(3000)]
    original = spark.createDataFrame(rows, "id bigint, name string, value bigint")
    changed = [(i, n, v) for i, n, v in rows if i != 17] + [(-5, "x", None)]
    changed[100] = (changed[100][0], None, changed[100][2])
    copy = spark.createDataFrame(changed[::-1], original.schema)
    found = {r.id: r.difference for r in row_differences(original, copy, ["id"]).collect()}
    assert found == {17: "missing", -5: "extra", changed[100][0]: "changed"}
    assert row_differences(original, original.repartition(5), ["id"]).isEmpty()
    by_name = row_differences(original.select("name", "value"), copy.select("name", "value"), ["name"])
    assert "x" in {r.name for r in by_name.where("difference = 'extra'").collect()}


def test_references_are_found_from_the_values(spark):
    source = read_source(spark, data_dir("sf0.001"))
    found = {(r.child_table, r.child_column, r.parent_table): tuple(r[3:]) for r in discover_references(source).collect()}
    frames = {name: table.toPandas().drop_duplicates(table.columns[0]) for name, table in source.items()}
    wanted = {}
    for child, frame in frames.items():
        for column in [f.name for f in source[child].schema.fields if f.dataType.simpleString() == "bigint"]:
            filled = frame[column].dropna()
            for parent, other in frames.items():
                keys = set(other.iloc[:, 0].dropna())
                matched = filled[filled.isin(keys)]
                if (child, column) != (parent, other.columns[0]) and len(filled) and 100 * len(matched) >= 95 * len(filled):
                    wanted[child, column, parent] = (len(filled), len(matched), matched.nunique(), len(keys))
    assert found == wanted
    assert {(c, r, p) for c, r, p, _ in SOURCE_REFERENCES} <= set(found)


def test_concurrent_loads_share_no_key(spark):
    m, root = Migration.from_folders(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="carryover-loads-")
    m.employee_map(), m.highest_existing("Orders")

    def load(part: int) -> None:
        if part == 1:
            concurrent.keyed_orders(m, root, F.col("InvoiceId") % 3 == part, block_keys=100)  # ends before it writes
        concurrent.append_orders(concurrent.keyed_orders(m, root, F.col("InvoiceId") % 3 == part, block_keys=100), root, str(part))

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(load, range(3)))
    rows = concurrent.appended_orders(m, root).collect()
    assert sorted(r.source_invoice_id for r in rows) == sorted(r.old_key for r in m.order_map().collect())
    assert len({r.OrderID for r in rows}) == len(rows) and min(r.OrderID for r in rows) > m.highest_existing("Orders")
    assert not create_once(spark, f"{root}/_blocks/{0:012}")


def test_ancestors(spark):
    # A chain of 40 nodes, a loop of three with a node below it, and references to nodes that do not exist.
    parents = {i: i + 1 for i in range(40)} | {40: None, 50: 51, 51: 52, 52: 50, 53: 50, 60: 999, 61: 60}
    edges = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    for start in ([0], [37, 5], [53], [61, 40], [None], []):
        want, todo = set(), [s for s in start if s is not None]
        while todo:
            node = todo.pop()
            if node not in want:
                want.add(node)
                todo += [parents[node]] if parents.get(node) is not None else []
        found = ancestors(edges, spark.createDataFrame([(s,) for s in start], "id bigint")).collect()
        assert sorted(r.id for r in found) == sorted(want)


def test_undo_keeps_what_later_orders_need(spark, monkeypatch):
    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="carryover-target-")
    publish.migrate_all(spark, folder, root)
    before = publish.read_published(spark, root)
    brought = {(r.target_table, r.new_key) for r in publish.loaded_rows(spark, root).collect()}
    orders = sorted(k for t, k in brought if t == "Orders")[::40]
    current = dict(before)
    for table in ("Orders", "Order Details"):  # made-up later orders: some migrated ones once more
        again = before[table].where(F.col("OrderID").isin(orders)).withColumn("OrderID", -F.col("OrderID"))
        current[table] = before[table].unionByName(again)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(undo, "fail_if_any", stop)
        with pytest.raises(RuntimeError):
            undo.undo_migration(spark, root, current)
    assert publish.read_published(spark, root)["Orders"].count() == before["Orders"].count()

    rows = {t: [r.asDict() for r in df.collect()] for t, df in current.items()}
    number = {t: {int(r[k]): r for r in rows[t] if str(r[k]).lstrip("-").isdigit()} for t, k in
              (("Employees", "EmployeeID"), ("Customers", "CustomerID"), ("Products", "ProductID"))}
    want = set()

    def need(table, key):
        if key is None or not str(key).isdigit() or (table, int(key)) not in brought or (table, int(key)) in want:
            return
        want.add((table, int(key)))
        row = number.get(table, {}).get(int(key), {})
        for other, column in (("Employees", "ReportsTo"), ("Suppliers", "SupplierID"), ("Categories", "CategoryID")):
            need(other, row.get(column))

    for r in rows["Orders"]:
        if r["OrderID"] < 0:
            need("Customers", r["CustomerID"])
            need("Employees", r["EmployeeID"])
    for r in rows["Order Details"]:
        if r["OrderID"] < 0:
            need("Products", r["ProductID"])
    stay = undo.undo_migration(spark, root, current).collect()
    assert len({r.target_table for r in stay}) == 5
    assert sorted((r.target_table, int(r.row_key)) for r in stay) == sorted(want)
    assert sorted(undo.undo_migration(spark, root).collect()) == sorted(stay)
    assert len(publish.published_runs(spark, root)) == 2
    after = publish.read_published(spark, root)
    assert publish.reference_violations(after).isEmpty()
    assert publish.existing_rows_changes(spark, folder, after).isEmpty()
    assert after["Order Details"].exceptAll(current["Order Details"].where("OrderID < 0")).isEmpty()
    assert after["Orders"].where("OrderID < 0").count() == len(orders)
    with pytest.raises(ValueError):
        publish.migrate_all(spark, folder, root)


def test_line_digests_leave_out_the_keys_and_key_changes_are_noticed(spark):
    folder = data_dir("sf0.001")
    lines = Migration.from_folders(spark, folder).loaded_rows().where("target_table = 'Order Details'")
    values = Migration.from_folders(spark, folder).resolved_lines().select("UnitPrice", "Quantity").distinct().count()
    assert lines.select("digest").distinct().count() == values < lines.count()

    moved = lines.orderBy("source_key").first().source_key
    earlier = Migration.from_folders(spark, folder).loaded_rows().withColumn("reference_key", F.when(
        (F.col("target_table") == "Order Details") & (F.col("source_key") == moved), -1).otherwise(F.col("reference_key")))
    changed = Migration.from_folders(spark, folder, earlier=earlier).loaded_rows().where("status != 'same'").collect()
    assert [(r.target_table, r.source_key, r.status) for r in changed] == [("Order Details", moved, "changed")]


def test_later_jobs_use_the_keys_of_a_single_table_job(spark, monkeypatch):
    folder = copy_tables(data_dir("sf0.001"), {})
    staff = jobs.migrate_employees(spark, folder).collect()

    def number_again(*_, **__):
        raise AssertionError("the keys were there already")

    monkeypatch.setattr(migration, "assign_keys", number_again)
    keys = {r.old_key: r.new_key for r in jobs.employee_key_map(spark, folder).collect()}
    assert len(keys) == len(set(keys.values())) and set(keys.values()) <= {r.EmployeeID for r in staff}
    assert sorted(map(str, jobs.migrate_employees(spark, folder).collect())) == sorted(map(str, staff))
    changed = copy_tables(folder, {"music_employee": lambda f: f.iloc[1:]})
    with pytest.raises(AssertionError):
        jobs.employee_key_map(spark, changed)


def test_references_to_missing_rows_are_listed(spark):
    # Made-up tables in which one reference of each kind names no row.
    empty = {t: spark.createDataFrame([], schema) for t, schema in TARGET_SCHEMAS.items()}
    one = {
        "Employees": {"EmployeeID": 1, "ReportsTo": 9}, "Customers": {"CustomerID": "A"}, "Suppliers": {"SupplierID": 4},
        "Orders": {"OrderID": 2, "CustomerID": "B", "EmployeeID": 8}, "Products": {"ProductID": 3, "SupplierID": 5, "CategoryID": 6},
        "Order Details": {"OrderID": 7, "ProductID": 33}}
    tables = empty | {t: spark.createDataFrame([row], TARGET_SCHEMAS[t]) for t, row in one.items()}
    found = [tuple(r) for r in publish.reference_violations(tables).collect()]
    assert sorted((r[0], r[2]) for r in found) == sorted((child, column) for child, column, _, _ in TARGET_REFERENCES)
    sound = tables | {"Employees": spark.createDataFrame([{"EmployeeID": 1, "ReportsTo": 1}], TARGET_SCHEMAS["Employees"])}
    assert {r[0] for r in publish.reference_violations(sound).collect()} == {"Orders", "Products", "Order Details"}


def test_no_published_width_shrinks():
    assert migration.target_schema("Orders", {"ShipCity": 15})["ShipCity"].metadata
    with pytest.raises(ValueError):
        migration.target_schema("Orders", {"ShipCity": 41})


def test_reports_read_the_lines_that_were_written(spark):
    m = Migration.from_folders(spark, data_dir("odd"))
    before = rows_of_spark(reports.dropped_lines(m))
    m.new_order_details(check=False)
    again = reports.dropped_lines(m)
    assert before and rows_of_spark(again) == before
    assert not [f for f in again.inputFiles() if "music_invoice_line" in f]


def test_reports_that_read_lines_once_do_not_write_them(spark):
    m = Migration.from_folders(spark, data_dir("sf0.001"))
    for report in (reports.category_revenue, reports.customer_order_history):
        assert report(m).count() and m.written_lines() is None


def test_order_details_are_written_without_line_ids(spark):
    m = Migration.from_folders(spark, data_dir("sf0.001"))
    details = m.checked_table("Order Details")
    assert m.written_lines() is None and details.columns == TARGET_SCHEMAS["Order Details"].names
    assert details.inputFiles() and "order-details" in details.inputFiles()[0]
