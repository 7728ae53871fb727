"""Exact percentiles of groups of any size.

Spark's own exact percentile keeps all distinct values of a group in the memory
of one task. Here values are counted per range first; running totals of the
ranges tell which of them hold the wanted ranks, and only those are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: str, value: str, shares: dict[str, float], count: str | None = None, width: float = 1.0) -> DataFrame:
    """Per group, the percentiles named in ``shares`` over its non-null values.

    A percentile lies at position (n - 1) * share in order, between two values
    in proportion. ``count`` is a column that says how often a row counts, by
    default once. ``width`` is the size of a value range: it changes how work
    is split, not the result.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(F.col(group), F.col(value).cast("double").alias("value"))
    counted = counted.agg(F.sum(count or F.lit(1)).alias("n")).withColumn("range", F.floor(F.col("value") / width))

    in_order = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy(group, "range").agg(F.sum("n").alias("in_range"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("in_range").over(in_order), F.lit(0)))
    ranges = ranges.withColumn("total", F.sum("in_range").over(Window.partitionBy(group)))
    # Ranks from 0 that are needed: the two around each position.
    position = {name: (F.col("total") - 1) * F.lit(share) for name, share in shares.items()}
    ranks = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(p), F.ceil(p)) for p in position.values()))))
    wanted = ranges.withColumn("ranks", F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("in_range"))))
    wanted = wanted.where(F.size("ranks") > 0).select(F.col(group).alias("own_group"), F.col("range").alias("own_range"), "before", "total", "ranks")

    near = counted.join(wanted, F.col(group).eqNullSafe(F.col("own_group")) & (F.col("range") == F.col("own_range")))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy(group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    near = near.withColumn("up_to", up_to).withColumn("rank", F.explode("ranks"))
    near = near.where((F.col("rank") < F.col("up_to")) & (F.col("rank") >= F.col("up_to") - F.col("n")))

    def percentile(name: str):
        p = position[name]
        low = F.max(F.when(F.col("rank") == F.floor(p), F.col("value")))
        high = F.max(F.when(F.col("rank") == F.ceil(p), F.col("value")))
        part = F.max(p - F.floor(p))
        return (low * (1 - part) + high * part).alias(name)

    return near.groupBy(group).agg(*map(percentile, shares))
