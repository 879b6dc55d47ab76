"""Window helpers that keep every window partition bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.functions.timecols import utc_day


def running_sum(df: DataFrame, keys: list[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Running sum of `value_col` per `keys` in `order_col` order, never reset.

    A single window per key would put a key's whole history in one task. Instead
    the sum runs within each (key, UTC day), and each day adds the total of the
    key's earlier days, taken from a per-day table that is far smaller than the input.
    """
    day = "__day"
    with_day = df.withColumn(day, utc_day(F.col(order_col)))
    within = Window.partitionBy(*keys, day).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    with_day = with_day.withColumn("__within", F.sum(value_col).over(within))

    day_totals = with_day.groupBy(*keys, day).agg(F.sum(value_col).alias("__day_total"))
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_totals.select(*keys, day, F.coalesce(F.sum("__day_total").over(before), F.lit(0.0)).alias("__offset"))

    joined = with_day.join(offsets, on=[*keys, day], how="inner")
    return joined.withColumn(out_col, F.col("__offset") + F.col("__within")).drop(day, "__within", "__offset")
