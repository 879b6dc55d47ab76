"""Value area: the prices around the point of control that hold most of a day's volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _grow(levels: Column, poc: Column, target: Column) -> Column:
    """Add levels to the one at `poc`, the larger neighbour first, until `target` contracts are inside."""

    def volume(at: Column) -> Column:
        return F.when(at >= 0, F.get(levels, F.greatest(at, F.lit(0)))["contracts"])

    def step(area: Column, _: Column) -> Column:
        below, above = volume(area["low"] - 1), volume(area["high"] + 1)
        down = below.isNotNull() & (above.isNull() | (below >= above))
        grown = F.struct(
            (area["low"] - F.when(down, 1).otherwise(0)).alias("low"),
            (area["high"] + F.when(down, 0).otherwise(1)).alias("high"),
            (area["contracts"] + F.when(down, below).otherwise(above)).alias("contracts"),
        )
        return F.when((area["contracts"] >= target) | (below.isNull() & above.isNull()), area).otherwise(grown)

    start = F.struct(poc.alias("low"), poc.alias("high"), F.get(levels, poc)["contracts"].alias("contracts"))
    return F.aggregate(levels, start, step)


def value_area_1d(footprint: DataFrame, share: float = 0.7) -> DataFrame:
    """Per symbol and UTC day, from volume by price and minute: point of control, value area and volumes.

    The area starts at the price with the most volume (the lowest of equals) and gains the traded price above or
    below that has more, on a tie the lower one, while it holds less than `share` of the day's volume. Null prices
    don't count. Only a day's price levels meet in one row, however many trades it has.
    """
    by_price = (
        footprint.where(F.col("price").isNotNull())
        .groupBy("symbol", F.to_date("minute").alias("day"), "price").agg(F.sum("contracts").alias("contracts"))
    )
    days = by_price.groupBy("symbol", "day").agg(
        F.sort_array(F.collect_list(F.struct("price", "contracts"))).alias("levels"),
        F.sum("contracts").alias("contracts_total"),
        F.max(F.struct("contracts", (-F.col("price")).alias("lowest"))).alias("top"),
    )
    poc = (F.array_position(F.transform("levels", lambda level: level["price"]), -F.col("top.lowest")) - 1).cast("int")
    days = days.withColumn("poc", poc)
    days = days.withColumn("area", _grow(F.col("levels"), F.col("poc"), share * F.col("contracts_total")))
    return days.select(
        "symbol", "day",
        F.get("levels", F.col("poc"))["price"].alias("poc_price"),
        F.get("levels", F.col("area.high"))["price"].alias("value_area_high"),
        F.get("levels", F.col("area.low"))["price"].alias("value_area_low"),
        F.col("area.contracts").alias("value_area_contracts"),
        "contracts_total",
    )
