"""The 30-column minute table: bars, then quote pressure, then trade speed, per (symbol, minute)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.operators.bars import KEY, bars_from_levels, levels_with_order, with_cvd
from tapeflow.operators.quotes import quote_pressure_1m
from tapeflow.operators.speed import LARGE_TRADE
from tapeflow.schemas import MINUTE_TABLE_COLUMNS


def levels_with_sizes(ticks: DataFrame, symbol: str | None = None, large_trade: float = LARGE_TRADE) -> DataFrame:
    """Footprint levels that also count trades with a size (`sized`) and large ones (`large`)."""
    return levels_with_order(
        ticks, symbol,
        extra_aggs=(
            F.count("size").alias("sized"),
            F.count_if(F.col("size") >= F.lit(float(large_trade))).alias("large"),
        ),
    )


def bars_with_speed_from_levels(levels: DataFrame) -> DataFrame:
    """Bars without cumulative delta plus the four trade-speed measures, from `levels_with_sizes`."""
    bars = bars_from_levels(levels, extra_aggs=(F.sum("sized").alias("sized"), F.sum("large").alias("large")))
    return bars.select(
        "*",
        F.col("trades_count").alias("trades_per_min"),
        F.try_divide(F.col("contracts_total"), F.col("sized")).alias("avg_contract_size"),
        F.col("contracts_total").alias("contracts_total_right"),
        F.col("large").alias("large_trades_count"),
    )


def bars_with_speed(
    ticks: DataFrame, symbol: str | None = None, large_trade: float = LARGE_TRADE, cvd: bool = True
) -> DataFrame:
    """Bars (with cumulative delta unless `cvd` is false) plus the four trade-speed measures, in one tick pass.

    Speed needs only counts and sums that the footprint levels can carry, so the
    minute table neither scans the ticks twice nor joins bars to a speed table.
    """
    bars = bars_with_speed_from_levels(levels_with_sizes(ticks, symbol, large_trade))
    return with_cvd(bars, materialized=True) if cvd else bars


def minute_table(
    ticks: DataFrame, quotes: DataFrame, symbol: str | None = None, large_trade: float = LARGE_TRADE
) -> DataFrame:
    """Each bar with its minute's quote pressure and trade speed.

    Minutes with quotes but no trades are absent; a bar without quotes has null
    quote columns, quotes_count included.
    """
    bars = bars_with_speed(ticks, symbol, large_trade)
    pressure = quote_pressure_1m(quotes, symbol)
    return bars.join(pressure, on=KEY, how="left").select(*MINUTE_TABLE_COLUMNS)


def select_available(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Keep whichever of `wanted` columns `df` has, in that order."""
    return df.select(*[c for c in wanted if c in df.columns])


def minute_table_from_features(bars: DataFrame, pressure: DataFrame, speed: DataFrame) -> DataFrame:
    """The minute table from stored feature tables: bars, left-joined to quote pressure, then to speed.

    The speed table's contracts_total becomes contracts_total_right. All three
    tables are keyed by (symbol, minute) and hash-partitioned on it for the joins.
    Columns that a stored table lacks are left out.
    """
    speed = speed.withColumnRenamed("contracts_total", "contracts_total_right")
    joined = bars.join(pressure, KEY, "left").join(speed, KEY, "left")
    return select_available(joined, MINUTE_TABLE_COLUMNS)
