"""Duplicate and misspelled customers against comparisons of all pairs."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from carryover.operators.checks import CheckFailedError
from carryover.operators.graph import connected_components
from carryover.plans import jobs, matching
from carryover.plans.migration import Migration
from carryover.sources.parquet import read_table
from carryover.sources.schemas import EXISTING_SCHEMAS
from conftest import data_dir


def groups_of(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(200)] + [(500, 501 + i) for i in range(100)] + [(900, 900), (901, 902), (902, 901)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == groups_of(nodes, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_records(spark, folder) -> list[dict]:
    m = Migration.from_folders(spark, folder)
    branch = read_table(spark, folder, "trade_branch_customers", EXISTING_SCHEMAS["trade_customers"])
    records = []
    for side, rows in (("store", m.new_customers()), ("target", m.existing("Customers")), ("branch", branch)):
        for r in set(rows.collect()):
            def text(value):
                return " ".join((value or "").lower().split()) or None

            def digits(value):
                return re.sub("[^0-9]", "", value or "") or None

            address = (text(r.Address), text(r.PostalCode))
            records.append({"side": side, "id": r.CustomerID, "fields": [
                text(r.ContactName), text(r.CompanyName), address if all(address) else None, digits(r.Phone), digits(r.Fax)]})
    return records


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_master_equals_all_pairs(spark, folder):
    folder = data_dir(folder)
    records = plain_records(spark, folder)
    links = [(i, j) for (i, a), (j, b) in combinations(enumerate(records), 2)
             if sum(x is not None and x == y for x, y in zip(a["fields"], b["fields"])) >= 2
             or (a["id"] == b["id"] and "store" not in (a["side"], b["side"]))]
    members = defaultdict(list)
    for i, root in groups_of(range(len(records)), links).items():
        members[root].append(records[i])
    m = Migration.from_folders(spark, folder)
    new, existing = defaultdict(list), defaultdict(list)
    for r in m.distinct("music_invoice").collect():
        new[str(r.CustomerId)].append(r.InvoiceDate)
    for r in m.existing("Orders").collect():
        existing[r.CustomerID].append(r.OrderDate)
    wanted, keeps = [], {}
    for group in members.values():
        target = sorted({r["id"] for r in group if r["side"] != "store"})
        store = sorted({r["id"] for r in group if r["side"] == "store"}, key=int)
        dates = [[d for i in ids for d in orders[i]] for ids, orders in ((store, new), (target, existing))]
        known = [d for d in dates[0] + dates[1] if d]
        kept = (target or store)[0]
        wanted.append((kept, bool(target), sum(r["side"] == "store" for r in group), sum(r["side"] != "store" for r in group),
                       len(dates[0]), len(dates[1]), min(known, default=None), max(known, default=None)))
        keeps |= {("store" if r["side"] == "store" else "target", r["id"]): kept for r in group}
    assert sorted(map(tuple, jobs.customer_master(spark, folder).collect()), key=str) == sorted(wanted, key=str)

    merged = jobs.merge_duplicate_customers(spark, folder).collect()
    orders = [(r.OrderID, keeps[("store", r.CustomerID)]) for r in m.new_orders().collect()]
    orders += [(r.OrderID, keeps.get(("target", r.CustomerID), r.CustomerID)) for r in m.existing("Orders").collect()]
    assert sorted((r.OrderID, r.CustomerID) for r in merged) == sorted(orders)


def test_candidates_agree_on_two_fields(spark):
    folder = data_dir("sf0.001")
    records = plain_records(spark, folder)
    wanted = Counter((int(a["id"]), b["id"], score) for a in records if a["side"] == "store" for b in records if b["side"] != "store"
                     if (score := sum(x is not None and x == y for x, y in zip(a["fields"], b["fields"]))) >= 2)
    got = jobs.customer_match_candidates(spark, folder).collect()
    assert wanted and Counter((r.source_customer_id, r.target_customer_id, r.score) for r in got) == wanted


def test_merge_refuses_an_id_of_two_customers(spark):
    # Made-up customers: the source customer 7 and an unrelated target customer who is called 7 as well.
    m = Migration.from_folders(spark, data_dir("sf0.001"))
    m.source["music_customer"] = spark.createDataFrame([(7, "Ann", "Lee")], "CustomerId bigint, FirstName string, LastName string").select(
        "*", *[spark_null(f) for f in m.source["music_customer"].schema.fields[3:]])
    m.existing_tables["trade_customers"] = spark.createDataFrame([("7", "Other")], "CustomerID string, CompanyName string")
    root = tempfile.mkdtemp(prefix="carryover-merged-")
    with pytest.raises(CheckFailedError):
        matching.merge_customers(m, m.existing_tables["trade_customers"].limit(0), root)
    assert os.listdir(root) == []


def spark_null(field):
    from pyspark.sql import functions as F
    return F.lit(None).cast(field.dataType).alias(field.name)


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_names_equal_all_pairs(spark):
    # Made-up names with typing errors, short ones included.
    rng = random.Random(8)
    names = ["".join(rng.choices("abé \U0001f600", k=rng.randrange(0, 9))) for _ in range(80)] + ["Ann Lee", "ann lee", "Anna Leigh"]
    customers = [(i, name, rng.choice(["X", "x", "Y", None])) for i, name in enumerate(names)]
    typed = [(i, name[:k] + rng.choice(["", "a", "b"]) + name[k + 1:], country) for i, name, country in customers
             if i % 2 == 0 for k in [rng.randrange(len(name) + 1)]] + [(998, None, "X"), (999, "Ann Lee", None)]
    wanted = {(t, c, edits) for t, a, x in typed for c, b, y in customers
              if a is not None and x and y and x.lower() == y.lower() and (edits := edits_between(a.lower(), b.lower())) <= 2}
    got = matching.fitting_customers(spark.createDataFrame(typed, "typed_id bigint, name string, country string"),
                                     spark.createDataFrame(customers, "customer_id bigint, name string, country string"))
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
