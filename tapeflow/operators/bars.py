"""One-minute order-flow bars from trade ticks.

Ticks are aggregated once to price levels per (symbol, minute) — the footprint —
and the levels once more to bars. Open and close come from the levels' earliest
and latest rows, the volumes at the high and low from the top and bottom level,
and the point of control from the level with the most volume. No joins are
needed, and only the footprint step touches raw ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeflow.functions.timecols import minute_floor
from tapeflow.operators.windows import running_sum
from tapeflow.session import materialize
from tapeflow.schemas import BAR_COLUMNS

KEY = ["symbol", "minute"]

# Rows of one minute are ordered by receive time, then by file and position in it.
ORDER_KEY = ["utc_now", "source_file", "row_in_file"]


def valid_ticks(ticks: DataFrame, symbol: str | None = None) -> DataFrame:
    """Ticks with a symbol and a time, optionally of one symbol, with their minute."""
    rows = ticks.where(F.col("symbol").isNotNull() & F.col("utc_now").isNotNull())
    if symbol:
        rows = rows.where(F.col("symbol") == F.lit(symbol))
    return rows.withColumn("minute", minute_floor(F.col("utc_now")))


def _side_volume(side: str) -> Column:
    return F.when(F.col("side") == F.lit(side), F.col("size"))


def volume_aggs() -> list[Column]:
    return [
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("contracts"),
        F.coalesce(F.sum(_side_volume("BUY")), F.lit(0.0)).alias("contracts_buy"),
        F.coalesce(F.sum(_side_volume("SELL")), F.lit(0.0)).alias("contracts_sell"),
        F.count(F.lit(1)).alias("trades"),
    ]


def footprint(ticks: DataFrame, symbol: str | None = None) -> DataFrame:
    """Volume by price per (symbol, minute, price); a null price is one level."""
    levels = valid_ticks(ticks, symbol).groupBy(*KEY, "price").agg(*volume_aggs())
    return levels.select(
        *KEY, "price", "contracts", "contracts_buy", "contracts_sell",
        (F.col("contracts_buy") - F.col("contracts_sell")).alias("delta"), "trades",
    )


def levels_with_order(ticks: DataFrame, symbol: str | None = None, extra_aggs: tuple[Column, ...] = ()) -> DataFrame:
    """Footprint levels that also carry the (time, file, row) key of their first and last row."""
    order = F.struct(*[F.col(c) for c in ORDER_KEY])
    return valid_ticks(ticks, symbol).groupBy(*KEY, "price").agg(
        *volume_aggs(),
        F.min(order).alias("first_row"),
        F.max(order).alias("last_row"),
        *extra_aggs,
    )


def bars_from_levels(levels: DataFrame, extra_aggs: tuple[Column, ...] = ()) -> DataFrame:
    """Bars without cumulative delta from footprint levels carrying first and last row keys.

    `extra_aggs` are further aggregates over the same levels, computed in the same pass.
    """
    price = F.col("price")
    # Most volume wins; a priced level beats the null level; then the lowest price.
    poc_rank = F.struct(F.col("contracts"), price.isNotNull(), -price)
    bars = levels.groupBy(*KEY).agg(
        F.min_by(price, F.col("first_row")).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, F.col("last_row")).alias("close_price"),
        F.sum("contracts").alias("contracts_total"),
        F.sum("contracts_buy").alias("contracts_buy"),
        F.sum("contracts_sell").alias("contracts_sell"),
        F.sum("trades").alias("trades_count"),
        F.max_by(F.col("contracts_buy"), price).alias("contracts_buy_at_high"),
        F.max_by(F.col("contracts_sell"), price).alias("contracts_sell_at_high"),
        F.min_by(F.col("contracts_buy"), price).alias("contracts_buy_at_low"),
        F.min_by(F.col("contracts_sell"), price).alias("contracts_sell_at_low"),
        F.max_by(price, poc_rank).alias("poc_price"),
        F.max(F.col("contracts")).alias("poc_contracts"),
        F.count(F.lit(1)).alias("tpo_levels"),
        *extra_aggs,
    )
    return bars.withColumn("delta_contracts", F.col("contracts_buy") - F.col("contracts_sell"))


def with_cvd(bars: DataFrame, materialized: bool = False) -> DataFrame:
    """Add cvd_contracts, the running delta per symbol in minute order, never reset.

    The running sum reads the bars twice (per-day sums and day offsets). With
    `materialized`, bars computed from ticks are checkpointed first, so the ticks
    are aggregated once; bars read from storage need no checkpoint.
    """
    if materialized:
        bars = materialize(bars)
    return running_sum(bars, ["symbol"], "minute", "delta_contracts", "cvd_contracts")


def bars_1m(ticks: DataFrame, symbol: str | None = None) -> DataFrame:
    """One-minute bars per symbol: OHLC, volumes, delta, CVD, extremes, POC and levels."""
    return with_cvd(bars_from_levels(levels_with_order(ticks, symbol)), materialized=True).select(*BAR_COLUMNS)


def ticks_at_extremes(ticks: DataFrame) -> DataFrame:
    """Ticks printed exactly at their minute's high or low, flagged by extreme.

    The extremes are aggregated first, so raw ticks are never sorted, and not shuffled where that table is small.
    """
    rows = valid_ticks(ticks)
    extremes = rows.groupBy(*KEY).agg(F.max("price").alias("__high"), F.min("price").alias("__low"))
    flagged = rows.join(extremes, KEY).select(
        "source_file", "row_in_file", "symbol", "minute", "utc_now", "price", "size", "side",
        (F.col("price") == F.col("__high")).alias("at_high"), (F.col("price") == F.col("__low")).alias("at_low"),
    )
    return flagged.where(F.col("at_high") | F.col("at_low"))
