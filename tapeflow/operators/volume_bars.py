"""Order-flow bars that close after a fixed number of contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def volume_bars(ticks: DataFrame, bar_size: int = 1000, symbol: str | None = None) -> DataFrame:
    """Per symbol, bars of `bar_size` contracts each, numbered from 0; the last one holds what is left.

    Trades count in order of time, file and row; a trade across a border belongs to both bars, with its share of the
    contracts in each. Rows without a symbol, time or positive finite size are dropped.

    Running volumes are summed within an hour of a symbol and start from the volume of the hours before, so that a
    busy symbol is spread over its hours. Trades are numbered there as well: bars then tell first from last by a number
    and are summed up in a hash table, without sorting the trades again.
    """
    size = F.col("size")
    rows = ticks.where(F.col("symbol").isNotNull() & F.col("utc_now").isNotNull() & (size > 0) & (size < float("inf")))
    if symbol:
        rows = rows.where(F.col("symbol") == F.lit(symbol))
    rows = rows.withColumn("hour", F.floor(F.unix_micros("utc_now") / MICROS_PER_HOUR))
    order = ["utc_now", "source_file", "row_in_file"]
    in_hour = Window.partitionBy("symbol", "hour").orderBy(*order)
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("symbol", "hour").agg(F.sum(size).alias("volume")).select(
        "symbol", "hour", F.coalesce(F.sum("volume").over(earlier), F.lit(0.0)).alias("before"))
    rows = rows.withColumns({"upto": F.sum(size).over(so_far), "place": F.row_number().over(in_hour)}).join(hours, ["symbol", "hour"])
    stop = F.col("before") + F.col("upto")
    at = F.shiftleft("hour", 32) + F.col("place")
    rows = rows.select("symbol", "price", "side", "utc_now", at.alias("at"), (stop - size).alias("start"), stop.alias("stop"))

    bars = F.sequence(F.floor(F.col("start") / bar_size), F.ceil(F.col("stop") / bar_size) - 1)
    parts = rows.withColumn("bar_no", F.explode(bars))
    contracts = F.least("stop", (F.col("bar_no") + 1) * bar_size) - F.greatest("start", F.col("bar_no") * bar_size)
    parts = parts.withColumn("contracts", contracts)
    of_side = lambda side: F.sum(F.when(F.col("side") == side, F.col("contracts")).otherwise(0.0))
    price = F.when(~F.isnan("price"), F.col("price"))
    return parts.groupBy("symbol", "bar_no").agg(
        F.min("utc_now").alias("first_utc"), F.max("utc_now").alias("last_utc"),
        F.min_by("price", "at").alias("open_price"), F.max(price).alias("high_price"), F.min(price).alias("low_price"),
        F.max_by("price", "at").alias("close_price"), F.sum("contracts").alias("contracts_total"),
        of_side("BUY").alias("contracts_buy"), of_side("SELL").alias("contracts_sell"),
        (of_side("BUY") - of_side("SELL")).alias("delta_contracts"), F.count(F.lit(1)).alias("trades_count"),
    )
