"""Staff hierarchy reports over the source employees: chains, cycles, span of control.

The target's ReportsTo is rewritten one hop at a time and keeps cycles as they
are; these reports show the owners what the hierarchy looks like before it is
loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.graph import cycle_members, forest_walk, normalize_edges
from carryover.plans.migration import Migration
from carryover.session import materialize


class Hierarchy:
    """Edges, cycles and forest walk of one employee table, computed once."""

    def __init__(self, employees: DataFrame, node: str = "EmployeeId", parent: str = "ReportsTo"):
        distinct = employees.select(node, parent).distinct()
        self.edges = materialize(normalize_edges(distinct, node, parent), "hierarchy-edges")
        self._cycles = None
        self._walk = None

    @classmethod
    def of_source(cls, spark: SparkSession, folder: str) -> "Hierarchy":
        return cls(Migration.from_folders(spark, folder).distinct("music_employee"))

    def cycles(self) -> DataFrame:
        if self._cycles is None:
            self._cycles = materialize(cycle_members(self.edges), "hierarchy-cycles")
        return self._cycles

    def walk(self) -> DataFrame:
        if self._walk is None:
            self._walk = materialize(forest_walk(self.edges, self.cycles()), "hierarchy-walk")
        return self._walk

    def chains(self) -> DataFrame:
        """(id, top_id, depth, ended) for every node."""
        cycles = self.cycles().select(F.col("id").alias("_cid"), "cycle_length")
        preds = (self.edges.join(self.cycles().select(F.col("id").alias("_m")), F.col("id") == F.col("_m"))
                 .select(F.col("parent").alias("_succ"), F.col("id").alias("_pred")))
        ends = self.edges.select(F.col("id").alias("_end"), F.col("ref").alias("_end_ref"))
        w = (self.walk().join(ends, F.col("end") == F.col("_end"), "left")
             .join(cycles, F.col("end") == F.col("_cid"), "left")
             .join(preds, F.col("end") == F.col("_succ"), "left"))
        in_cycle = F.col("_cid").isNotNull()
        return w.select(
            "id",
            F.when(in_cycle, F.col("_pred")).otherwise(F.col("end")).alias("top_id"),
            F.when(in_cycle, F.col("depth") + F.col("cycle_length") - 1).otherwise(F.col("depth"))
            .cast("int").alias("depth"),
            F.when(in_cycle, F.lit("cycle")).when(F.col("_end_ref").isNull(), F.lit("root"))
            .otherwise(F.lit("dangling")).alias("ended"))

    def span(self) -> DataFrame:
        """(id, direct_reports, all_reports) for every node named as a parent."""
        direct = self.edges.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
            F.count(F.lit(1)).alias("direct_reports"))
        cycles = self.cycles()
        walk = self.walk()
        per_cycle = (cycles.join(walk, "id").groupBy("cycle_id")
                     .agg((F.sum("descendants") + F.first("cycle_length") - 1).alias("_cycle_total")))
        member_total = cycles.join(per_cycle, "cycle_id").select(F.col("id").alias("_mid"), "_cycle_total")
        totals = (walk.join(member_total, F.col("id") == F.col("_mid"), "left")
                  .select("id", F.coalesce(F.col("_cycle_total"), F.col("descendants")).alias("all_reports")))
        return direct.join(totals, "id").select(
            "id", F.col("direct_reports").cast("bigint"), F.col("all_reports").cast("bigint"))


def reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    """For each source employee: the end of its manager chain, the depth and why it ended."""
    chains = Hierarchy.of_source(spark, folder).chains()
    return chains.select(F.col("id").alias("EmployeeId"), "top_id", "depth", "ended")


def reporting_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Employees on a loop of manager references, with the loop's smallest id and length."""
    cycles = Hierarchy.of_source(spark, folder).cycles()
    return cycles.select(F.col("id").alias("EmployeeId"), "cycle_id", "cycle_length")


def management_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per manager: direct reports and everyone who reaches them through ReportsTo."""
    span = Hierarchy.of_source(spark, folder).span()
    return span.select(F.col("id").alias("EmployeeId"), "direct_reports", "all_reports")
