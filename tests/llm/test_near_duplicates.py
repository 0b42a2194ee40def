"""Near-duplicate components against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from carryover.llm import near_duplicates, queries


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1) if size)


def expected(texts: dict) -> dict:
    """(set size, component) by id, comparing every two sets that share a shingle."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    shared: dict = defaultdict(lambda: defaultdict(int))
    holders = defaultdict(list)
    for i in sorted(sets):
        for shingle in sets[i]:
            for j in holders[shingle]:
                shared[i][j] += 1
            holders[shingle].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, others in shared.items():
        for j, both in others.items():
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def compare(spark, folder: str, texts: dict):
    rows = queries.near_duplicate_components(spark, folder).collect()
    assert len(rows) == len(texts)
    wanted = expected(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == wanted
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_ids_nulls_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "x y z"), (None, None), (2, "A b C")],
                                 "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(rows).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in found))) == sorted(map(str, [
        (1, 1, True), (1, 1, True), (None, None, True), (None, None, True), (2, 1, False)]))
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_estimate_is_close():
    rng = np.random.default_rng(1)
    for shared in (0, 300, 800):
        common, a, b = (rng.integers(0, 2 ** 63, n).astype(np.uint64) for n in (shared, 1000 - shared, 600))
        sets = [np.unique(np.concatenate([common, x])) for x in (a, b)]
        true = shared / (len(sets[0]) + len(sets[1]) - shared)
        sketches = [near_duplicates.registers(s)[None, :] for s in sets]
        sizes = [np.array([len(s)]) for s in sets]
        assert abs(near_duplicates.estimated_similarity(*sketches, *sizes)[0] - true) < 0.12


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(60)] + [("x", "y")], "a string, b string")
    roots = {r.node: r.root for r in near_duplicates.components(links).collect()}
    assert {n: r for n, r in roots.items() if n != r} == {**{f"{i:03}": "000" for i in range(1, 61)}, "y": "x"}


def test_a_family_without_links_gives_no_pairs(spark):
    # Made-up words: all 600 documents share a bucket and agree by 0.7, but for two that agree by 0.9.
    rng = np.random.default_rng(3)
    common, pair = (rng.integers(0, 2 ** 63, n).astype(np.uint64) for n in (140, 24))
    sets = [np.unique(np.concatenate([common, rng.integers(0, 2 ** 63, 30).astype(np.uint64)])) for _ in range(598)]
    sets += [np.unique(np.concatenate([common, pair, rng.integers(0, 2 ** 63, 6).astype(np.uint64)])) for _ in range(2)]
    both = near_duplicates.common_counts(sets)
    assert both[0, 0] == 170 and both[0, 1] == 140 and both[598, 599] == 164
    nodes = [f"{i:03}".encode() for i in range(600)]
    table = spark.createDataFrame([(n, n, s.tobytes()) for n, s in zip(nodes, sets)], "node binary, root binary, hashes binary")
    members = table.selectExpr("node", "1L AS key", "600L AS members")
    links = near_duplicates.links_within_buckets(members, table.select("node", "root"), table.select("node", "hashes"))
    assert [{bytes(r.a), bytes(r.b)} for r in links.collect()] == [{b"598", b"599"}]
