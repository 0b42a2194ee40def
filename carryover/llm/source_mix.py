"""Mix documents of several sources so that each source gives its share of the words.

Every source has a target number of words.  Entropy balancing finds the document rates
that meet all targets and stay as close as possible, in relative entropy per word, to the
rates that the documents come with: each rate is multiplied by the exponential of its
source's multiplier, and none exceeds ``MOST``.  The multipliers solve the convex dual.  Each
Newton step is one aggregation over all documents; only its end is looked at by the driver.

Rates are then rounded to whole copies.  Within a group of documents of one source, from the
longest to the shortest, copies are handed out whenever the sum of the rates passes a whole
number, so a group misses its share by less than its longest document.

Everything here is a DataFrame expression; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
GROUP_DOCUMENTS = 1000
TOLERANCE = 1e-7
MOST_STEPS = 60

# Rates are added up as whole numbers of this size, so the sum does not depend on the order of addition.
_UNIT = 1 << 32


def text_words(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size), one row per source.

    The sources share ``share`` times all words by weights that repeat in the order of the
    source names, NULL last.  A target stops at ``most`` times its source's words, and what is
    left over goes to the others by weight.  A source without words gets none.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))
    # In the order in which the sources fill up, each level assumes that all before it are full.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    fits = F.when(level * F.col("weight") < F.col("cap"), level)
    levels = weighted.withColumn("level", fits)
    level = F.min("level").over(everything)  # NULL if every source is full
    return levels.select("source", "source_size", F.coalesce(F.least("cap", level * F.col("weight")), "cap")
                         .cast("double").alias("target"))


def _rate(most: float) -> Column:
    """A document's rate: its own one, tilted by its source's multiplier."""
    return F.least(F.lit(float(most)), F.col("rate") * F.exp("multiplier"))


def multipliers(groups: DataFrame, targets: DataFrame, most: float = MOST) -> DataFrame:
    """(source, multiplier) for which the tilted rates of ``groups`` (source, rate, words) meet ``targets``.

    Newton's method on the dual.  Each source keeps the bounds between which its multiplier must lie;
    a step that would leave them goes to their middle instead.
    """
    is_source = F.col("source").eqNullSafe(F.col("_source"))
    state = materialize(targets.select(
        "source", "target", F.lit(0.0).alias("multiplier"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"),
        (F.col("target") <= 0).alias("done")), "mix-multipliers")
    for _ in range(MOST_STEPS):
        rate = _rate(most)
        at = state.where(~F.col("done")).select(F.col("source").alias("_source"), "multiplier")
        sums = groups.join(at, is_source).groupBy("_source").agg(
            F.sum(F.col("words") * rate).alias("taken"),
            F.sum(F.when(rate < most, F.col("words") * rate).otherwise(0.0)).alias("slope"))
        gap = F.col("target") - F.col("taken")
        low = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("multiplier"))
        step = F.col("multiplier") + gap / F.nullif(F.col("slope"), F.lit(0.0))
        is_met = F.abs(gap) <= TOLERANCE * F.col("target")
        moved = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = materialize(state.join(sums, is_source, "left").select(
            "source", "target", F.when(F.col("done") | is_met, F.col("multiplier")).otherwise(moved).alias("multiplier"),
            F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"),
            F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"),
            (F.col("done") | is_met).alias("done")), "mix-multipliers")
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("source", "multiplier")


def mix_sources(documents: DataFrame, prior: Column | None = None, weights: tuple[int, ...] = WEIGHTS,
                share: float = SHARE, most: int = MOST) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often the mix takes each document.

    ``documents`` has the columns doc_id, source and text; others are ignored.  ``prior`` is the
    rate that a document would have without targets (by default the same for all); it must be
    above 0.  NULL and empty texts have no words.  Every row comes back once, repeated rows too.
    """
    prior = F.lit(1.0) if prior is None else prior.cast("double")
    sized = materialize(documents.select("doc_id", "source", text_words(F.col("text")).alias("size"), prior.alias("rate")),
                        "mix-documents")
    groups = materialize(sized.groupBy("source", "rate").agg(F.sum("size").alias("words"), F.count("*").alias("documents")),
                         "mix-groups")
    sizes = groups.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("documents").alias("documents"))
    targets = materialize(source_targets(sizes, weights, share, most), "mix-targets")
    solved = multipliers(groups, targets, most)
    source = F.col("source").eqNullSafe(F.col("_source"))
    facts = targets.join(solved.withColumnRenamed("source", "_source"), source).drop("_source").join(
        sizes.select(F.col("source").alias("_source"), "documents"), source).drop("_source")
    facts = materialize(facts.withColumnRenamed("source", "_source"), "mix-sources")

    units = F.round(_rate(most) * _UNIT).cast("bigint")
    order = F.xxhash64("doc_id", "size")
    group = F.pmod(order, F.ceil(F.col("documents") / GROUP_DOCUMENTS))
    rated = sized.join(facts, source).select("doc_id", "source", "size", "source_size", "target", units.alias("units"),
                                             order.alias("order"), group.alias("group"))
    passed = F.sum("units").over(Window.partitionBy("source", "group").orderBy(
        F.desc("size"), "order", "doc_id", "units").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.pmod(F.xxhash64("source", "group"), F.lit(_UNIT))  # so that groups do not all round the same way
    whole = rated.withColumn("passed", passed + start)
    copies = F.shiftright("passed", 32) - F.shiftright(F.col("passed") - F.col("units"), 32)
    return whole.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
