"""Running extremes over a key order, computed in key ranges.

"The latest date among invoices with a smaller id" is a running maximum over
the whole table in id order.  An unpartitioned window would run it in one
task, so the rows are partitioned by ranges of the key instead: an aggregation
gives each range's extreme (one row per range), a window over those few rows
gives the extreme of the earlier (or later) ranges, and a window inside each
range finishes the job.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carryover.session import materialize

ROWS_PER_RANGE = 1_000_000


def exclusive_running(df: DataFrame, key: str, value: str, how: str, out: str,
                      rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``out``: the extreme of ``value`` over rows with a strictly smaller or larger key.

    ``how`` is ``"max_before"`` (greatest value among smaller keys) or
    ``"min_after"`` (least value among larger keys).  ``key`` must be an
    integer column; rows with a NULL key get NULL.
    """
    if how not in ("max_before", "min_after"):
        raise ValueError("how must be max_before or min_after")
    forward = how == "max_before"
    extreme, pick = (F.max, F.greatest) if forward else (F.min, F.least)

    def in_order(column: str):
        return F.col(column).asc() if forward else F.col(column).desc()

    ranges = max(1, math.ceil(df.count() / rows_per_range))
    ranged = materialize(df.repartitionByRange(ranges, key).withColumn("_range", F.spark_partition_id()),
                         "running-ranges")
    per_range = ranged.where(F.col(key).isNotNull()).groupBy("_range").agg(extreme(value).alias("_extreme"))
    before = Window.orderBy(in_order("_range")).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(F.col("_range").alias("_carried_to"), extreme("_extreme").over(before).alias("_carried"))

    # Both directions use a frame that grows from the start of the range, which
    # Spark evaluates in one pass; a frame running to the end would be
    # recomputed for every row.
    window = Window.partitionBy("_range").orderBy(in_order(key)).rangeBetween(Window.unboundedPreceding, -1)
    keyed = F.when(F.col(key).isNotNull(), F.col(value))
    combined = pick(extreme(keyed).over(window), F.col("_carried"))
    return (ranged.join(F.broadcast(carried), F.col("_range") == F.col("_carried_to"), "left")
            .withColumn(out, F.when(F.col(key).isNotNull(), combined)).drop("_range", "_carried_to", "_carried"))
