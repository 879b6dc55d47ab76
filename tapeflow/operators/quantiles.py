"""Exact nearest-rank and bounded-error quantiles per group, without one task per group.

The nearest-rank p-quantile of n sorted values is the value at 0-based position
floor((n - 1) * p + 0.5), so the median of 1, 2, 3, 4 is 3.

The exact version never gathers a group into one task: repeated values are
first collapsed to (value, count), the distinct values are range-partitioned
across the cluster in (group, value) order, each slice computes running counts,
and slice offsets (one row per slice) turn them into positions within the group.
A hot group or a hot value therefore spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.session import materialize

POOL = "__pool"


def nearest_rank_position(n: Column, p: float) -> Column:
    """0-based sorted position of the nearest-rank p-quantile among n values."""
    return F.floor((n - F.lit(1)).cast("double") * F.lit(float(p)) + F.lit(0.5)).cast("long")


def with_pool(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    """Group columns to use: `by`, or one constant column that pools all rows."""
    if by:
        return df, list(by)
    return df.withColumn(POOL, F.lit(0)), [POOL]


def nearest_rank_quantiles(
    values: DataFrame, groups: list[str], value_col: str, probs: Mapping[str, float]
) -> DataFrame:
    """Per group: n (non-null values) and, for each name in `probs`, the exact nearest-rank quantile.

    Null values are ignored; groups whose values are all null are not in the result.
    With no group columns all rows form one group and the result is one row.
    """
    rows = values.where(F.col(value_col).isNotNull())
    counted = rows.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("__cnt"))

    order = [*groups, value_col]
    # Stored once: range bounds are sampled anew in every run, and all branches below need the same slices.
    counted = materialize(counted.repartitionByRange(*order).withColumn("__slice", F.spark_partition_id()))
    slices = counted
    in_slice = Window.partitionBy("__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.withColumn("__cum_in_slice", F.sum("__cnt").over(in_slice))

    # One row per slice: rows before it in the global (group, value) order.
    slice_sizes = slices.groupBy("__slice").agg(F.sum("__cnt").alias("__slice_rows"))
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_offsets = slice_sizes.select(
        "__slice", F.coalesce(F.sum("__slice_rows").over(before), F.lit(0)).alias("__slice_offset")
    )

    ranked = slices.join(F.broadcast(slice_offsets), "__slice")
    upper = F.col("__slice_offset") + F.col("__cum_in_slice")
    if groups:
        # A group's rows lie together in the global order, from its smallest position on.
        extent = ranked.groupBy(*groups).agg(F.sum("__cnt").alias("n"), F.min(upper - F.col("__cnt")).alias("__group_offset"))
        ranked = ranked.join(extent, groups)
    else:
        # A single pooled group: its size is one scalar, computed once.
        n = counted.agg(F.sum("__cnt")).scalar()
        ranked = ranked.withColumns({"n": n, "__group_offset": F.lit(0).cast("long")})
    upper -= F.col("__group_offset")
    lower = upper - F.col("__cnt")
    picks = []
    for name, p in probs.items():
        target = nearest_rank_position(F.col("n"), p)
        picks.append(F.max(F.when((lower <= target) & (target < upper), F.col(value_col))).alias(name))
    return ranked.groupBy(*groups).agg(F.first("n").alias("n"), *picks)


#: Fractions that the quantile sketch is asked for: 0 to 1 in steps of 1/400.
GRID = 400


def bounded_rank_quantiles(
    values: DataFrame, groups: list[str], value_col: str, probs: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact n and quantiles whose position is within 1% of n of the nearest rank.

    Spark's mergeable quantile sketch answers for a fixed grid of fractions, which is fine enough to hold
    every element of a small group. The entry whose position is nearest to the wanted rank is taken.
    """
    sketch = values.where(F.col(value_col).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, [i / GRID for i in range(GRID + 1)], accuracy).alias("__grid"),
    )
    position = {name: nearest_rank_position(F.col("n"), p) for name, p in probs.items()}
    picks = [F.get("__grid", F.floor((t + 1) * GRID / F.col("n")).cast("int")).alias(name) for name, t in position.items()]
    return sketch.select(*groups, "n", *picks)
