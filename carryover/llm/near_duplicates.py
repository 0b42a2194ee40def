"""Near-duplicate documents by SetSketch registers, confirmed on the full shingle sets.

A document is the set of its five-word shingles.  Its sketch has one register per hash
function: the smallest hash of the set, on an exponential scale and truncated to 16
bits.  Sketches of two sets merge by taking the larger registers, and registers of
similar sets tend to be equal.

1. Documents with the same set are one node from here on.
2. Registers are banded; nodes that share a band meet in a bucket.  In a small bucket all
   members are partners.  In a large one every member is a partner of its hub, the member
   that sits in the most and largest buckets, and so is closest to what the group has in
   common.  Members of large buckets also meet, in small groups, over pairs of registers,
   which finds copies of copies that have moved away from the hub.
3. The joint likelihood of two sketches gives their similarity; clearly different pairs go.
4. The rest is confirmed on the full sets, and linked documents form components.
5. A large bucket may still hold several components: members that resemble each other a
   little more than the hub.  Such members meet again over each of their shingles, all of
   them where few share it, and otherwise each with the smallest set that has it.
6. Members of a large bucket that are still in different components after that are all
   compared on their full sets, in blocks of bounded size.

No group is gathered in one task, and no step emits all pairs of a large group.  The last
one still compares them, as one matrix product for two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.columns import struct, utf8
from carryover.operators.joins import maybe_in
from carryover.session import materialize

SHINGLE = 5
SIMILARITY = 0.75

REGISTERS = 128
BAND = 4
BASE = 1.01
RATE = 20.0
LARGEST = 65_535
SMALL_BUCKET = 8
BLOCK_SETS = 500
BLOCK_SHINGLES = 500_000
# The estimate's standard error is at most 0.045, so this keeps nearly every true link.
MARGIN = 0.15

SKETCH_TYPE = "struct<n_shingles:bigint, node:binary, registers:binary>"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(7)
_BYTE_CODES = _random.integers(1, 2 ** 63, 256, np.uint64) | np.uint64(1)
_FACTORS = _random.integers(1, 2 ** 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 2 ** 63, REGISTERS, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2 ** 64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the different shingles of a text; a text of fewer words is one shingle."""
    words = text.translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(SHINGLE, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    # A prefix sum of position-weighted codes gives the hash of any stretch at once.
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[line] * _powers(_STEP, len(line)), dtype=np.uint64)])
    stretch = (total[ends] - total[starts]) * _powers(_BACK, len(line) + 1)[starts]
    return np.unique(_mixed(stretch + (ends - starts).astype(np.uint64)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set: larger registers stand for smaller minima."""
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 512):
        part = hashes[at:at + 512, None] * _FACTORS
        part += _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    spread = -np.log1p(-(least.astype(np.float64) + 1) / 2.0 ** 64.001) / RATE
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def _sketch_column(text: pa.Array) -> pa.Array:
    rows = []
    for value in utf8(text):
        hashes = shingles(value)
        rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), registers(hashes).tobytes()))
    n, nodes, sketches = zip(*rows) if rows else ((), (), ())
    return struct(n_shingles=pa.array(n, pa.int64()), node=pa.array(nodes, pa.binary()),
                  registers=pa.array(sketches, pa.binary()))


def _set_column(text: pa.Array) -> pa.Array:
    sets = [shingles(value) for value in utf8(text)]
    return struct(node=pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                  hashes=pa.array([s.tobytes() for s in sets], pa.binary()))


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs, given their registers (one row each) and set sizes."""
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - larger - smaller
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x):
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    above, below = chance(u - v * similarity), chance(v - u * similarity)
    likelihood = (larger * np.log(above) + smaller * np.log(below)
                  + equal * np.log(np.clip(1 - above - below, 1e-12, 1)))
    return similarity[np.arange(len(similarity)), likelihood.argmax(axis=1)]


def _estimate_column(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    def table(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)

    return pa.array(estimated_similarity(table(a), table(b), n_a.to_numpy(), n_b.to_numpy()), pa.float64())


def _linked_column(a: pa.Array, b: pa.Array) -> pa.Array:
    def linked(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= int(100 * SIMILARITY) * (len(x) + len(y) - both)

    return pa.array([linked(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())


def _met(keyed: DataFrame) -> DataFrame:
    """(node, key, members) for the keys that several nodes share; ``keyed`` has the columns node and key."""
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where(F.col("members") > 1)
    return keyed.join(sizes, "key")


def _partners(members: DataFrame, groups: DataFrame, everyone: bool) -> DataFrame:
    """Different pairs (a, b) of the members (node, key) with the partners (key, partners) of their groups.

    If ``everyone`` in a group is among its partners, each pair is made from one side only.
    """
    partners = F.filter(F.array_distinct(F.flatten(F.collect_list("partners"))),
                        lambda p: p > F.col("node") if everyone else p != F.col("node"))
    pairs = members.join(groups, "key").groupBy("node").agg(F.explode(partners).alias("partner"))
    return pairs.select(
        F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b"))


def shared_bands(nodes: DataFrame) -> DataFrame:
    """(node, key, members) for the buckets in which ``nodes`` (node, registers) share a band."""
    width = 2 * BAND
    bands = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)))
    keyed = nodes.select("node", "registers", bands.alias("band")).select(
        "node", F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("key"))
    return materialize(_met(keyed), "near-duplicate-buckets")


def candidate_pairs(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of ``nodes`` (node, registers) that meet in the buckets ``members``, by way of a hub in large ones."""
    is_small = F.col("members") <= SMALL_BUCKET
    small = members.where(is_small)
    large = members.where(~is_small)
    weight = large.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = large.join(weight, "node").groupBy("key").agg(F.array(F.max_by("node", F.struct("weight", "node"))).alias("partners"))
    everyone = small.groupBy("key").agg(F.collect_list("node").alias("partners"))

    half = REGISTERS // 2
    places = F.explode(F.sequence(F.lit(0), F.lit(half - 1)))
    crowded = nodes.join(weight.select("node"), "node", "left_semi").select("node", "registers", places.alias("place"))
    paired = crowded.select("node", F.xxhash64(
        "place", F.substring("registers", 2 * F.col("place") + 1, F.lit(2)),
        F.substring("registers", 2 * (F.col("place") + half) + 1, F.lit(2))).alias("key"))
    rare = _met(paired).where(is_small)
    groups = rare.groupBy("key").agg(F.collect_list("node").alias("partners"))
    return (_partners(small, everyone, True).unionByName(_partners(large, hubs, False))
            .unionByName(_partners(rare, groups, True)).distinct())


def likely_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sketches do not rule out a link."""
    sketch = nodes.select("node", "registers", "n_shingles")
    for side in ("a", "b"):
        pairs = pairs.join(sketch.select(*[F.col(c).alias(f"{c}_{side}") for c in sketch.columns])
                           .withColumnRenamed(f"node_{side}", side), side)
    estimate = F.arrow_udf(_estimate_column, "double")("registers_a", "registers_b", "n_shingles_a", "n_shingles_b")
    return materialize(pairs.where(estimate >= SIMILARITY - MARGIN).select("a", "b"), "near-duplicate-pairs")


def full_sets(documents: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, hashes) with all shingles of the ``wanted`` nodes, read from one document of each."""
    wanted = materialize(wanted.distinct().join(nodes, "node").select("content").distinct(), "near-duplicate-texts")
    texts = maybe_in(documents.select(F.xxhash64("text").alias("content"), "text"), wanted, "content", "left_semi")
    texts = texts.groupBy("content").agg(F.any_value("text").alias("text")).join(wanted, "content", "left_semi")
    sets = texts.select(F.arrow_udf(_set_column, "struct<node:binary, hashes:binary>")("text").alias("set"))
    return materialize(sets.select("set.*").dropDuplicates(["node"]), "near-duplicate-sets")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("hashes").alias(f"hashes_{side}")), side)
    return pairs.where(F.arrow_udf(_linked_column, "boolean")("hashes_a", "hashes_b")).select("a", "b")


def unsettled_members(members: DataFrame, rooted: DataFrame) -> DataFrame:
    """(node, root) for the members of large buckets that hold more than one component.

    ``rooted`` has the component (node, root) of every node with a link.
    """
    large = members.where(F.col("members") > SMALL_BUCKET).join(rooted, "node", "left").select(
        "key", "node", F.coalesce("root", "node").alias("root"))
    large = materialize(large, "near-duplicate-members")
    mixed = large.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
    mixed = materialize(mixed.where(F.col("least") != F.col("greatest")).select("key"), "near-duplicate-mixed")
    return materialize(large.join(mixed, "key", "left_semi").select("node", "root").distinct(), "near-duplicate-unsettled")


def pairs_between_components(unsettled: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``unsettled`` nodes (node, root) of different components that share a shingle.

    All holders of a shingle that at most ``SMALL_BUCKET`` nodes have are paired.  Holders
    of a more common one are paired with the smallest set among them.  If two of them are
    linked and have no other shingles in common than that set has, both are linked to it.
    """
    member = F.struct("node", "root")
    held = materialize(sets.join(unsettled, "node").select(member.alias("member"), "hashes"), "near-duplicate-holders")
    held = held.select("member", F.length("hashes").alias("size"),
                       F.explode(F.arrow_udf(_hash_column, "array<bigint>")("hashes")).alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders"),
                                         F.min_by("member", F.struct("size", "member")).alias("smallest"))
    shared = materialize(shared.where(F.col("holders") > 1), "near-duplicate-shared")
    is_rare = F.col("holders") <= SMALL_BUCKET
    common = held.join(shared.where(~is_rare), "shingle").select(F.col("member").alias("x"), F.col("smallest").alias("y"))
    groups = held.join(shared.where(is_rare), "shingle").groupBy("shingle").agg(
        F.array_sort(F.collect_list("member")).alias("group")).select("group").distinct()
    rare = groups.select("group", F.explode("group").alias("x")).select("x", F.explode("group").alias("y"))
    pairs = common.unionByName(rare.where(F.col("x.node") < F.col("y.node"))).where(F.col("x.root") != F.col("y.root"))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def links_within_buckets(members: DataFrame, unsettled: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between ``unsettled`` nodes (node, root) of different components that share a large bucket.

    A node needs three quarters of its shingles in other components, or it has no link there.  All others of a bucket
    are compared on their full sets.  They are dealt into blocks, and each task compares two blocks, so neither
    its memory nor the rows that leave it depend on the size of the bucket.
    """
    held = sets.join(unsettled, "node").select("node", "root", (F.length("hashes") / 8).alias("size"), F.explode(
        F.arrow_udf(_hash_column, "array<bigint>")("hashes")).alias("shingle"))
    shared = held.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
    shared = shared.where(F.col("least") != F.col("greatest")).select("shingle")
    possible = held.join(shared, "shingle").groupBy("node", "root", "size").agg(F.count("*").alias("shared"))
    possible = materialize(possible.where(F.col("shared") >= SIMILARITY * F.col("size")), "near-duplicate-possible")

    large = members.where(F.col("members") > SMALL_BUCKET).select("key", "node").join(possible, "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    buckets = large.groupBy("key").agg(blocks.alias("blocks"), F.min("root").alias("least"), F.max("root").alias("greatest"))
    buckets = buckets.where(F.col("least") != F.col("greatest")).select("key", "blocks")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1)))
    dealt = large.join(buckets, "key").withColumn("block", block).select("key", "node", "root", "block", other.alias("other"))
    dealt = dealt.select("key", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "node", "root")
    return dealt.join(sets, "node").groupBy("key", "x", "y").applyInArrow(_links_of_block, "a binary, b binary").distinct()


def _links_of_block(rows: pa.Table) -> pa.Table:
    """Links that connect all sets of a block which are linked directly or through others of it."""
    nodes = rows["node"].to_pylist()
    roots = np.unique(np.array([r.hex() for r in rows["root"].to_pylist()]), return_inverse=True)[1]
    links = []
    if roots.any():  # there are several components
        sets = [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        both = common_counts(sets)
        linked = 100 * both >= int(100 * SIMILARITY) * (sizes[:, None] + sizes[None, :] - both)
        linked &= roots[:, None] != roots[None, :]
        is_new = np.ones(len(sets), bool)
        for start in np.flatnonzero(linked.any(axis=1)):
            reached = [start] if is_new[start] else []
            is_new[start] = False
            while reached:
                at = reached.pop()
                found = np.flatnonzero(linked[at] & is_new)
                is_new[found] = False
                links += [(nodes[at], nodes[to]) for to in found]
                reached.extend(found)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common, as a matrix."""
    values, columns, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    both = np.zeros((len(sets), len(sets)), np.int64)
    both[np.diag_indices(len(sets))] = [len(s) for s in sets]
    is_shared = holders > 1
    places = (np.cumsum(is_shared) - 1)[columns]
    owners, places = owners[is_shared[columns]], places[is_shared[columns]]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    for first in range(0, int(is_shared.sum()), 4096):
        part = slice(*np.searchsorted(places, [first, first + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owners[part], places[part] - first] = 1
        counts = (holds @ holds.T).astype(np.int64)
        counts[np.diag_indices(len(sets))] = 0
        both += counts
    return both


def _hash_column(hashes: pa.Array) -> pa.Array:
    values = [np.frombuffer(h, np.int64) for h in hashes.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*values, np.empty(0, np.int64)])))


def node_components(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, root) for every node that is linked with another one."""
    members = shared_bands(nodes)
    pairs = likely_pairs(candidate_pairs(nodes, members), nodes)
    crowded = members.where(F.col("members") > SMALL_BUCKET).select("node")
    sets = full_sets(documents, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(crowded))
    rooted = components(confirmed(pairs, sets))
    for over_shingles in (True, False):
        unsettled = unsettled_members(members, rooted)
        if unsettled.isEmpty():
            break
        more = (confirmed(likely_pairs(pairs_between_components(unsettled, sets), nodes), sets) if over_shingles
                else links_within_buckets(members, unsettled, sets))
        more = materialize(more, "near-duplicate-more")
        if not more.isEmpty():
            rooted = components(more.unionByName(rooted.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    return rooted


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Alternates two steps that replace links by links to smaller nodes: every node links
    its larger neighbours to its smallest neighbour, then its smaller neighbours.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "component-links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        outward = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                                             F.col("least").alias("b")).distinct()
        outward = materialize(outward, "component-outward")
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*")
        after = materialize(inward.where(F.col("a") != F.col("b")).distinct(), "component-links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For each document its set size, its component and whether it is the one that stays.

    ``documents`` has the columns doc_id and text; others are ignored.  A component is
    named by its smallest doc_id.  Null texts and texts without words have an empty set
    and are linked with nothing.  Every row comes back; rows that repeat an id are kept
    or dropped together.
    """
    found = F.arrow_udf(_sketch_column, SKETCH_TYPE)("text")
    sketched = materialize(documents.select("doc_id", F.xxhash64("text").alias("content"), found.alias("found"))
                           .select("doc_id", "content", "found.*"), "near-duplicate-sketches")
    filled = sketched.where(F.col("n_shingles") > 0)
    nodes = filled.groupBy("node").agg(F.min("content").alias("content"), F.min("doc_id").alias("first"),
                                       F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers"))
    nodes = materialize(nodes, "near-duplicate-nodes")
    rooted = nodes.select("node", "first").join(node_components(documents, nodes), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    result = sketched.select("doc_id", "n_shingles", "node").join(named.select("node", "component_id"), "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each component, and all columns.

    Rows that repeat an id or have none count by their text: identical ones stay once.
    """
    found = materialize(near_duplicates(documents), "near-duplicate-components")
    dropped = materialize(found.where(~F.col("kept")).select("doc_id").distinct(), "near-duplicate-dropped")
    rest = maybe_in(documents, dropped, "doc_id", "left_anti").unionByName(
        maybe_in(documents, dropped, "doc_id", "left_semi").join(dropped, "doc_id", "left_anti")
        .select(*documents.columns))
    repeated = found.groupBy("doc_id").count().where((F.col("count") > 1) | F.col("doc_id").isNull())
    if repeated.isEmpty():
        return rest
    repeated = repeated.select(F.col("doc_id").alias("repeated_id"))
    is_repeated = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    return rest.join(repeated, is_repeated, "left_anti").unionByName(
        rest.join(repeated, is_repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
