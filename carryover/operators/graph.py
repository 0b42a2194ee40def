"""Hierarchies held as parent references: chains, cycles and span of control.

Each node names at most one parent, so the graph is functional: a path from
any node either ends (a NULL or dangling reference) or runs into a cycle.
Everything here is pointer doubling: each round joins the node table with
itself on the current pointer, doubling the distance the pointer covers, so a
hierarchy of depth d takes about log2(d) rounds of ordinary joins and
aggregations.  Each round is written to the shared folder, which cuts the
lineage of the iteration.  No path is ever expanded into rows, and no group is
collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.session import materialize


def normalize_edges(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(id, ref, parent): ``parent`` is ``ref`` when it names a node, else NULL."""
    ids = nodes.select(F.col(node).alias("_pid")).distinct()
    base = nodes.select(F.col(node).alias("id"), F.col(parent).alias("ref"))
    joined = base.join(ids, F.col("ref") == F.col("_pid"), "left")
    return joined.select("id", "ref", F.col("_pid").alias("parent"))


def _pointer_join(state: DataFrame, pointer: str, columns: dict[str, str]) -> DataFrame:
    """Join ``state`` to itself on ``state[pointer] == other.id``; other's columns get a prefix."""
    other = state.select(F.col("id").alias("_o_id"), *[F.col(c).alias(a) for c, a in columns.items()])
    return state.join(other, F.col(pointer) == F.col("_o_id"), "left").drop("_o_id")


def cycle_members(edges: DataFrame, label: str = "cycles") -> DataFrame:
    """Nodes on a directed cycle: (id, cycle_id, cycle_length).

    ``cycle_id`` is the smallest id on the cycle.  A saturating jump pointer
    (stays put at a node without parent) and the minimum id seen so far are
    doubled until the pointers stop moving or cover more steps than there are
    nodes; the nodes the pointers then land on, other than path ends, are
    exactly the cycle members.
    """
    n = edges.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)
    state = materialize(edges.select(
        "id", F.col("parent").isNotNull().alias("has_parent"),
        F.coalesce(F.col("parent"), F.col("id")).alias("jump"),
        F.least(F.col("id"), F.coalesce(F.col("parent"), F.col("id"))).alias("low")), f"{label}-0")
    for k in range(rounds):
        joined = _pointer_join(state, "jump", {"jump": "_o_jump", "low": "_o_low"})
        nxt = materialize(joined.select(
            "id", "has_parent", F.col("_o_jump").alias("jump"), F.least("low", "_o_low").alias("low"),
            (F.col("_o_jump") != F.col("jump")).alias("_moved")), f"{label}-{k + 1}")
        moved = nxt.where("_moved").limit(1).count()
        state = nxt.drop("_moved")
        if not moved:
            break
    landed = state.select(F.col("jump").alias("id")).distinct()
    members = (landed.join(state.select("id", "has_parent", "low"), "id")
               .where("has_parent").select("id", F.col("low").alias("cycle_id")))
    lengths = members.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return members.join(lengths, "cycle_id").select("id", "cycle_id", "cycle_length")


def forest_walk(edges: DataFrame, cut: DataFrame, label: str = "forest") -> DataFrame:
    """Walk the forest left when the parent edges of the ``cut`` nodes are removed.

    Returns (id, end, depth, descendants): ``end`` is the node where the path
    from ``id`` stops, ``depth`` its distance, and ``descendants`` the number of
    nodes below ``id`` in the forest.

    Descendant counts use the doubling identity
    ``C[k+1](v) = C[k](v) + sum of C[k](u) over u whose 2^k-th ancestor is v``,
    where ``C[k](v)`` counts descendants up to distance 2^k.
    """
    cut_ids = cut.select(F.col("id").alias("_cut")).withColumn("_is_cut", F.lit(True))
    forest = (edges.join(cut_ids, F.col("id") == F.col("_cut"), "left")
              .select("id", F.when(F.col("_is_cut").isNull(), F.col("parent")).alias("parent")))
    forest = materialize(forest, f"{label}-edges")
    children = forest.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("_p")).agg(
        F.count(F.lit(1)).alias("_c"))
    state = materialize(
        forest.join(children, F.col("id") == F.col("_p"), "left").select(
            "id", F.col("parent").alias("anc"), F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("desc"),
            F.coalesce(F.col("parent"), F.col("id")).alias("end"),
            F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("int").alias("depth")), f"{label}-0")
    k = 0
    while True:
        if state.where(F.col("anc").isNotNull()).limit(1).count() == 0:
            break
        k += 1
        lifted = state.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("_v")).agg(
            F.sum("desc").alias("_add"))
        step = _pointer_join(state, "anc", {"anc": "_a_anc"})
        step = _pointer_join(step, "end", {"end": "_e_end", "depth": "_e_depth"})
        step = step.join(lifted, F.col("id") == F.col("_v"), "left")
        state = materialize(step.select(
            "id", F.col("_a_anc").alias("anc"),
            (F.col("desc") + F.coalesce(F.col("_add"), F.lit(0))).cast("bigint").alias("desc"),
            F.col("_e_end").alias("end"), (F.col("depth") + F.col("_e_depth")).cast("int").alias("depth")),
            f"{label}-{k}")
    # Saturating end pointers may still need a few hops after ancestors run out.
    while True:
        step = _pointer_join(state, "end", {"end": "_e_end", "depth": "_e_depth"})
        unfinished = step.where(F.col("_e_end") != F.col("end")).limit(1).count()
        if not unfinished:
            break
        k += 1
        state = materialize(step.select(
            "id", "anc", "desc", F.col("_e_end").alias("end"),
            (F.col("depth") + F.col("_e_depth")).cast("int").alias("depth")), f"{label}-{k}")
    return state.select("id", "end", "depth", F.col("desc").alias("descendants"))


def ancestors(edges: DataFrame, start: DataFrame, label: str = "ancestors") -> DataFrame:
    """The nodes ``id`` of ``start`` and every node above them in ``edges`` (id, parent), each once.

    Pointers double in each round, and those past the top are left out, so a hierarchy of depth d takes
    about log2(d) rounds.  Nodes of a loop are all found as soon as one of them is.
    """
    reached = materialize(start.select("id").where(F.col("id").isNotNull()).distinct(), f"{label}-start")
    up = materialize(edges.where(F.col("parent").isNotNull()).select("id", F.col("parent").alias("above")), f"{label}-up")
    while True:
        found = materialize(reached.join(up, "id").select(F.col("above").alias("id")).distinct()
                            .join(reached, "id", "left_anti"), f"{label}-found")
        if found.isEmpty():
            return reached
        reached = reached.union(found)
        higher = up.select(F.col("id").alias("above"), F.col("above").alias("_higher"))
        up = materialize(up.join(higher, "above").select("id", F.col("_higher").alias("above")), f"{label}-up")


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b); a component is named by its smallest node.

    In each round every node moves to its neighbour that comes first in a random order, and links
    follow their ends.  Links inside a merged node disappear, so finished components take no
    further part, and the number of rounds grows with the logarithm of the largest component.
    """
    def first_in_round(column: str):
        return F.struct(F.xxhash64(F.lit(number), column), F.col(column))

    edges = materialize(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), f"{label}-links")
    at = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("at", F.col("node"))
    number = 0
    while not edges.isEmpty():
        number += 1
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(first_in_round("b")).alias("first"))
        moves = materialize(first.where(F.col("first") < first_in_round("a")).select(
            F.col("a").alias("from"), F.col("first.b").alias("to")), f"{label}-moves")

        def moved(rows: DataFrame, column: str) -> DataFrame:
            return rows.join(moves, F.col(column) == F.col("from"), "left").withColumn(
                column, F.coalesce("to", column)).drop("from", "to")

        edges = materialize(moved(moved(edges, "a"), "b").where(F.col("a") != F.col("b")).distinct(), f"{label}-links")
        at = materialize(moved(at, "at"), f"{label}-nodes")
    names = at.groupBy("at").agg(F.min("node").alias("component"))
    return at.join(names, "at").select("node", "component")
