"""Leaderboards, previews and recent series over the minute and bar tables.

Each one is a row_number window with a limit, pooled or per group. Spark applies
the limit inside each input partition before the shuffle (a group limit), so no
task ever sees more than a handful of rows per group, even for one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.operators.quantiles import POOL, with_pool


def top_rows(df: DataFrame, by: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in `order`, numbered from 1 in `rank_col`."""
    rows, groups = with_pool(df, by)
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = rows.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    return ranked.drop(POOL) if not by else ranked


def top_volume_minutes(minutes: DataFrame, by: list[str] | None = None, k: int = 5) -> DataFrame:
    """The k busiest minutes by contracts_total; ties go to the smaller (symbol, minute)."""
    by = list(by or [])
    ranked = top_rows(minutes, by, [F.desc("contracts_total"), F.asc("symbol"), F.asc("minute")], k)
    cols = ["minute", "contracts_total", "contracts_buy", "contracts_sell", "delta_contracts", "trades_count",
            "spread_avg"]
    return ranked.select(*by, "rank", *([] if by else ["symbol"]), *cols)


def top_delta_minutes(minutes: DataFrame, by: list[str] | None = None, k: int = 5) -> DataFrame:
    """The k highest and k lowest delta minutes, with no sign filter."""
    by = list(by or [])
    tie = [F.asc("symbol"), F.asc("minute")]
    highest = top_rows(minutes, by, [F.desc("delta_contracts"), *tie], k).withColumn("direction", F.lit("highest"))
    lowest = top_rows(minutes, by, [F.asc("delta_contracts"), *tie], k).withColumn("direction", F.lit("lowest"))
    cols = ["minute", "delta_contracts", "contracts_total", "cvd_contracts"]
    return highest.unionByName(lowest).select(*by, "direction", "rank", *([] if by else ["symbol"]), *cols)


HIGHLOW_MEASURES = ["contracts_buy_at_high", "contracts_sell_at_high", "contracts_buy_at_low", "contracts_sell_at_low"]


def highlow_leaders(bars: DataFrame, by: list[str] | None = None, k: int = 10) -> DataFrame:
    """Per measure of aggressive volume at the extremes, the k bars with the largest value.

    Ties go to the smaller (symbol, minute); nulls rank last. Each row shows all four measures.
    Measures and prices that the bars lack are left out.
    """
    by = list(by or [])
    measures = [m for m in HIGHLOW_MEASURES if m in bars.columns]
    if not measures:
        raise ValueError("the bars hold no volume at their highs and lows")
    shown = ["symbol", "minute", *(c for c in ("high_price", "low_price") if c in bars.columns), *measures]
    base = bars.select(*shown)
    long = base.select(
        *shown, F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                    for m in measures])).alias("__m")
    ).select(*shown, "__m.measure", "__m.value")
    ranked = top_rows(long, [*by, "measure"], [F.desc_nulls_last("value"), F.asc("symbol"), F.asc("minute")], k)
    rest = [c for c in shown if c not in by]
    return ranked.select(*by, "measure", "rank", *rest)


def minute_preview(minutes: DataFrame, k: int = 20) -> DataFrame:
    """The first k minute-table rows in (symbol, minute) order, numbered from 1."""
    ranked = top_rows(minutes, [], [F.asc("symbol"), F.asc("minute")], k, rank_col="row_no")
    return ranked.select(
        "row_no", "symbol", "minute", "open_price", "high_price", "low_price", "close_price",
        "contracts_total", "delta_contracts", "quotes_count",
    )


SERIES_ZERO_FILLED = ["imbalance_avg", "spread_avg", "trades_per_min", "contracts_buy", "contracts_sell"]


def recent_series(minutes: DataFrame, by: list[str] | None = None, k: int = 500) -> DataFrame:
    """The latest k rows by (minute, symbol) per group, as chart series indexed from 0 (oldest)."""
    by = list(by or [])
    back = top_rows(minutes, by, [F.desc("minute"), F.desc("symbol")], k, rank_col="__back")
    rows, groups = with_pool(back, by)
    kept = F.count(F.lit(1)).over(Window.partitionBy(*groups))
    rows = rows.withColumn("idx", (kept - F.col("__back")).cast("int"))
    series = [
        "cvd_contracts", "delta_contracts", "contracts_total",
        *[F.coalesce(F.col(c), F.lit(0).cast(dt)).alias(c)
          for c, dt in zip(SERIES_ZERO_FILLED, ["double", "double", "bigint", "double", "double"])],
    ]
    if by:
        return rows.select(*by, "idx", "minute", *series)
    return rows.select("idx", "minute", "symbol", *series)
