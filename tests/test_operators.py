"""Operators checked against brute force on small tables the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carryover.functions.text import contact_name, name_key, utf16_units
from carryover.operators.checks import distinct_rows, key_conflicts
from carryover.operators.graph import cycle_members, forest_walk, normalize_edges
from carryover.operators.keys import KeyConflictError, assign_keys
from carryover.operators.scan import exclusive_running


def test_assign_keys_matches_rank_over_many_ranges(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1, 10_000_000), 3000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string").repartition(7)
    numbered = assign_keys(df, "k", 100, "new_key", "test-keys", rows_per_range=250)
    got = {r["k"]: r["new_key"] for r in numbered.collect()}
    want = {k: 100 + i for i, k in enumerate(sorted(keys), start=1)}
    assert got == want


def test_assign_keys_does_not_depend_on_partitioning(spark):
    keys = list(range(5, 5000, 7))
    a = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(1)
    b = spark.createDataFrame([(k,) for k in reversed(keys)], "k bigint").repartition(13)
    ka = sorted(assign_keys(a, "k", 0, "n", "part-a", rows_per_range=100).collect())
    kb = sorted(assign_keys(b, "k", 0, "n", "part-b", rows_per_range=37).collect())
    assert ka == kb


def test_assign_keys_rejects_repeated_and_null_keys(spark):
    repeated = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k bigint, v string")
    with pytest.raises(KeyConflictError):
        assign_keys(repeated, "k", 0, "n", "repeated")
    nulls = spark.createDataFrame([(1,), (None,)], "k bigint")
    with pytest.raises(KeyConflictError):
        assign_keys(nulls, "k", 0, "n", "nulls")


def test_assign_keys_keeps_known_keys_of_the_given_rows_only(spark):
    rows = spark.createDataFrame([(k,) for k in (2, 4, 6)], "k bigint")
    known = spark.createDataFrame([(4, 11), (5, 12)], "old_key bigint, new_key bigint")
    numbered = assign_keys(rows, "k", 12, "n", "known-keys", known=known)
    assert sorted(map(tuple, numbered.collect())) == [(2, 13), (4, 11), (6, 14)]


def test_assign_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert assign_keys(empty, "k", 5, "n", "empty").count() == 0


def test_exclusive_running_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(k, rng.randint(0, 1000)) for k in rng.sample(range(1, 100_000), 700)] + [(None, 5)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    before = {r["k"]: r["out"] for r in exclusive_running(df, "k", "v", "max_before", "out",
                                                         rows_per_range=60).collect()}
    after = {r["k"]: r["out"] for r in exclusive_running(df, "k", "v", "min_after", "out",
                                                        rows_per_range=60).collect()}
    valid = [(k, v) for k, v in rows if k is not None]
    for k, _ in valid:
        smaller = [v for kk, v in valid if kk < k]
        larger = [v for kk, v in valid if kk > k]
        assert before[k] == (max(smaller) if smaller else None)
        assert after[k] == (min(larger) if larger else None)
    assert before[None] is None


def brute_walk(parent: dict):
    """For each node: (end, depth, ended) following parents until a repeat."""
    out = {}
    for v in parent:
        seen, cur = [v], v
        while True:
            p = parent[cur]
            if p is None:
                ended = "root"
                break
            if p not in parent:
                ended = "dangling"
                break
            if p in seen:
                ended = "cycle"
                break
            seen.append(p)
            cur = p
        out[v] = (cur, len(seen) - 1, ended)
    return out


def test_hierarchy_walk_cycles_and_spans(spark):
    from carryover.plans.hierarchy import Hierarchy

    # A made-up staff graph: a chain, a 3-cycle with a tail, a self-loop,
    # a 2-cycle, a dangling reference and a wide top manager.
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 10: 11, 11: 12, 12: 10, 13: 10, 14: 13,
              20: 20, 30: 31, 31: 30, 40: 99, 41: 40}
    parent.update({100 + i: 1 for i in range(30)})
    df = spark.createDataFrame([(k, v) for k, v in parent.items()], "EmployeeId bigint, ReportsTo bigint")
    h = Hierarchy(df)
    chains = {r["id"]: (r["top_id"], r["depth"], r["ended"]) for r in h.chains().collect()}
    assert chains == brute_walk(parent)
    cycles = {r["id"]: (r["cycle_id"], r["cycle_length"]) for r in h.cycles().collect()}
    assert cycles == {10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 1), 30: (30, 2), 31: (30, 2)}
    reach = {}
    for v in parent:
        cur, seen = v, set()
        while parent.get(cur) is not None and parent[cur] in parent and parent[cur] not in seen:
            cur = parent[cur]
            seen.add(cur)
            if cur != v:
                reach.setdefault(cur, set()).add(v)
    direct = {}
    for v, p in parent.items():
        if p is not None and p in parent:
            direct[p] = direct.get(p, 0) + 1
    span = {r["id"]: (r["direct_reports"], r["all_reports"]) for r in h.span().collect()}
    assert span == {m: (direct[m], len(reach.get(m, set()))) for m in direct}


def test_text_functions(spark):
    # Made-up names with an emoji, an accent, blanks and a NULL part.
    rows = [("Ana", "Ñuñez"), ("Bo", None), ("  X", "\U0001F600"), ("", "")]
    df = spark.createDataFrame(rows, "f string, l string")
    got = df.select(contact_name("f", "l").alias("c"), utf16_units(contact_name("f", "l")).alias("u"),
                    name_key(F.col("f")).alias("k")).collect()
    assert [(r["c"], r["u"]) for r in got] == [("Ana Ñuñez", 9), (None, None), ("  X \U0001F600", 6), (" ", 1)]
    assert [r["k"] for r in got] == ["ana", "bo", "x", ""]


def test_normalize_edges_marks_dangling(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 9)], "id bigint, p bigint")
    edges = {r["id"]: (r["ref"], r["parent"]) for r in normalize_edges(df, "id", "p").collect()}
    assert edges == {1: (None, None), 2: (1, 1), 3: (9, None)}
    assert cycle_members(normalize_edges(df, "id", "p")).count() == 0
    walk = {r["id"]: (r["end"], r["depth"], r["descendants"])
            for r in forest_walk(normalize_edges(df, "id", "p"), spark.createDataFrame([], "id bigint")).collect()}
    assert walk == {1: (1, 0, 1), 2: (1, 1, 0), 3: (3, 0, 0)}


def test_ranks_are_exact_over_many_ranges(spark):
    rows = spark.range(0, 6000, 4).select((F.col("id") * 7919 % 1_000_003).alias("k"))
    numbered = assign_keys(rows, "k", 10, rows_per_range=1).orderBy("k").collect()
    assert [r["new_key"] for r in numbered] == list(range(11, 1511))


def test_only_repeated_rows_are_shuffled(spark, tmp_path):
    def written(rows, name):
        spark.createDataFrame(rows, "k bigint, v string").write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    once = written([(i, "a") for i in range(20)] + [(None, "a")], "once")
    assert "Exchange" not in distinct_rows(once)._jdf.queryExecution().toString()
    twice = written([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d"), (None, "d")], "twice")
    assert sorted(map(str, distinct_rows(twice).collect())) == sorted(map(str, twice.distinct().collect()))
    assert sorted(str(r.k) for r in distinct_rows(twice, "k").collect()) == ["1", "2", "3", "None"]
    assert sorted((str(r[0]), r[1]) for r in key_conflicts(twice, "k").collect()) == [("1", 2), ("None", 1)]
