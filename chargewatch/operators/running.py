"""Running sums and counts of intervals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """Add sums over each group, from its first row in ``order`` up to the row itself.

    ``block`` rises with the order and cuts the groups into parts. Only one total for each
    part passes through a window over the whole group; null keys form a group.
    """
    rows = df.withColumns({"_block": block, **{f"_{name}": value for name, value in sums.items()}})
    totals = rows.groupBy(*keys, "_block").agg(*(F.sum(f"_{name}").alias(name) for name in sums))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*(F.col(key).alias(f"_of_{key}") for key in keys), F.col("_block").alias("_of_block"),
                           *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums))
    within = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys), F.col("_block") == F.col("_of_block"))
    rows = rows.join(totals, same).withColumns({name: F.col(f"_before_{name}") + F.sum(f"_{name}").over(within) for name in sums})
    return rows.select(*df.columns, *sums)


def covering(moments: DataFrame, intervals: dict[str, DataFrame], keys: Sequence[str], width: int) -> DataFrame:
    """Count for each row of ``moments`` the intervals of its group that cover its ``at``.

    ``at`` and the intervals' ``start`` and ``end``, which belong to them, are whole numbers.
    No row meets an interval: starts add one and ends take it away again in a running sum.
    Intervals are cut at multiples of ``width``, so each stretch of a group can be summed up
    for itself. The keys must not be null.
    """
    rows = moments.withColumns({"_block": F.floor(F.col("at") / width), "_turn": F.lit(1), **{name: F.lit(0) for name in intervals}})
    for name, spans in intervals.items():
        cut = spans.select(*keys, "start", "end", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor(F.col("end") / width))).alias("_block"))
        edges = F.array(F.struct(F.greatest("start", F.col("_block") * width).alias("at"), F.lit(0).alias("_turn"), F.lit(1).alias(name)),
                        F.struct(F.col("end").alias("at"), F.lit(2).alias("_turn"), F.lit(-1).alias(name)))
        rows = rows.unionByName(cut.select(*keys, "_block", F.inline(edges)), allowMissingColumns=True)
    order = Window.partitionBy(*keys, "_block").orderBy("at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({name: F.sum(name).over(order) for name in intervals}).where("_turn = 1").select(*moments.columns, *intervals)
