"""Reads in key ranges and single pages, against the whole table."""

from __future__ import annotations

import random

import pytest

from carryover.operators.ranges import range_counts, read_in_ranges, rows_at, unordered_files


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def written_files(spark, path, files):
    """One Parquet file for each list of keys."""
    for keys in files:
        rows = [(k, i) for i, k in enumerate(keys)]
        spark.createDataFrame(rows, "k bigint, v int").coalesce(1).write.mode("append").parquet(str(path))
    return spark.read.schema("k bigint, v int").parquet(str(path)).select("k", "v")


def test_files_in_key_order_are_read_without_a_shuffle(spark, tmp_path):
    table = written_files(spark, tmp_path / "a b", [range(0, 50), range(200, 260), range(50, 90)])
    read = read_in_ranges(table, "k")
    assert unordered_files(table, "k") == [] and "Exchange" not in plan_of(read)
    assert sorted(read.collect()) == sorted(table.collect())


def test_only_overlapping_files_are_shuffled_and_no_row_is_lost(spark, tmp_path):
    files = [range(0, 50), [50, 60, 60, 70], [70, 80], [90, None], [200], [300, 310], [305]]
    table = written_files(spark, tmp_path / "a b", files)
    assert len(unordered_files(table, "k")) == 5
    read = read_in_ranges(table, "k")
    assert "Exchange" in plan_of(read)
    assert sorted(map(str, read.collect())) == sorted(map(str, table.collect()))
    assert read_in_ranges(table.where("k > 1000"), "k").count() == 0


@pytest.mark.parametrize("rows_per_range", [1, 7, 10_000])
def test_any_page_equals_a_slice_of_the_sorted_table(spark, rows_per_range):
    rng = random.Random(2)
    keys = [rng.choice([None, 5, rng.randrange(-40, 40), rng.randrange(10 ** 12)]) for _ in range(120)]
    rows = [(k, i) for i, k in enumerate(keys)]
    table = spark.createDataFrame(rows, "k bigint, v int").cache()
    index = range_counts(table, "k", rows_per_range).cache()
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for first in (0, 25, 60, 110, 119, 120, 500):
        got = sorted((tuple(r) for r in rows_at(table, ["k", "v"], index, first, 20).collect()), key=lambda r: r[0])
        assert got == [(first + i, *row) for i, row in enumerate(rows[first:first + 20])]


def test_pages_of_an_empty_table(spark):
    table = spark.createDataFrame([], "k bigint, v int")
    assert rows_at(table, ["k"], range_counts(table, "k"), 0, 10).count() == 0
