"""Market report over the minute table: coverage, dominance, bias, regimes and flags.

The report is one row per group: pooled over all symbols by default, or per
symbol with `by=["symbol"]`. Every measure stays inside the plan; thresholds
are arguments with the customary defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.operators.quantiles import nearest_rank_quantiles

def recent_flips(minutes: DataFrame, groups: list[str], last_rows: int = 10) -> DataFrame:
    """Per group: sign flips of delta > 0 between neighbours among its last rows by (minute, symbol).

    The tail is cut before any shuffle: a per-group row_number limit, or a
    distributed top-k when all rows are pooled.
    """
    latest_order = [F.desc("minute"), F.desc("symbol")]
    rows = minutes.select(*groups, "minute", "symbol", "delta_contracts")
    if groups:
        tail = rows.withColumn("__back", F.row_number().over(Window.partitionBy(*groups).orderBy(*latest_order)))
        tail = tail.where(F.col("__back") <= last_rows)
    else:
        tail = rows.orderBy(*latest_order).limit(last_rows)
        tail = tail.withColumn("__back", F.row_number().over(Window.orderBy(*latest_order)))
    up = F.col("delta_contracts") > 0
    chrono = Window.partitionBy(*groups).orderBy(F.desc("__back"))
    tail = tail.withColumn("__flip", (up != F.lag(up).over(chrono)).cast("int"))
    return tail.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("__tail_rows"),
        F.coalesce(F.sum("__flip"), F.lit(0)).cast("int").alias("recent_flips"),
    )


def market_report(
    minutes: DataFrame,
    by: list[str] | None = None,
    dominance_ratio: float = 0.55,
    bias_high: float = 0.6,
    bias_low: float = 0.4,
    wide_spread: float = 1.5,
    compression_share: float = 0.25,
    spike_share: float = 0.10,
    extreme_imbalance: float = 0.4,
    regime_rows: int = 10,
    regime_flips: int = 3,
) -> DataFrame:
    """The report measures per group (pooled when `by` is empty)."""
    by = list(by or [])
    rows, groups = minutes, by

    # Both thresholds come from one quantile pass over (metric, value) rows.
    values = rows.select(*groups, F.col("contracts_total").cast("double").alias("contracts_total"),
                         F.col("imbalance_avg").cast("double").alias("imbalance_avg"))
    values = values.unpivot(groups, ["contracts_total", "imbalance_avg"], "metric", "value")
    q = nearest_rank_quantiles(values, [*groups, "metric"], "value", {"p10": 0.1, "p90": 0.9})

    def pick(metric: str, p: str, name: str):
        return F.max(F.when(F.col("metric") == metric, F.col(p))).alias(name)

    picks = [pick("contracts_total", "p10", "vol_p10"), pick("contracts_total", "p90", "vol_p90"),
             pick("imbalance_avg", "p10", "imbalance_p10"), pick("imbalance_avg", "p90", "imbalance_p90")]
    threshold_cols = ["vol_p10", "vol_p90", "imbalance_p10", "imbalance_p90"]
    if groups:
        # One threshold row per group; adaptive execution broadcasts it when it is small.
        flagged = rows.join(q.groupBy(*groups).agg(*picks), groups, "left")
    else:
        # Pooled: the thresholds are one row, read as one scalar subquery.
        t = q.agg(F.struct(*picks).alias("t")).select("t").scalar()
        flagged = rows.withColumns({c: t.getField(c) for c in threshold_cols})
    total = F.sum("contracts_total")
    measures = flagged.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.try_divide(F.sum("contracts_buy"), total).alias("buy_ratio"),
        F.try_divide(F.sum("contracts_sell"), total).alias("sell_ratio"),
        F.avg((F.col("delta_contracts") > 0).cast("double")).alias("delta_pos_share"),
        F.avg("spread_avg").alias("spread_mean"),
        F.avg((F.col("contracts_total") <= F.col("vol_p10")).cast("double")).alias("low_vol_share"),
        F.avg((F.col("contracts_total") >= F.col("vol_p90")).cast("double")).alias("high_vol_share"),
        F.first("imbalance_p10", ignorenulls=True).alias("imbalance_p10"),
        F.first("imbalance_p90", ignorenulls=True).alias("imbalance_p90"),
    )
    flips = recent_flips(rows, groups, regime_rows)
    if groups:
        report = measures.join(flips, groups, "left")
    else:
        tail = flips.select(F.struct("__tail_rows", "recent_flips")).scalar()
        report = measures.withColumns({c: tail.getField(c) for c in ("__tail_rows", "recent_flips")})

    buy, sell = F.col("buy_ratio"), F.col("sell_ratio")
    pos = F.col("delta_pos_share")
    report = report.select(
        *by,
        "row_count", "first_minute", "last_minute", "buy_ratio", "sell_ratio",
        F.when(buy > dominance_ratio, "buyers").when(sell > dominance_ratio, "sellers").otherwise("balanced")
        .alias("dominance"),
        "delta_pos_share",
        F.when(pos > bias_high, "positive").when(pos < bias_low, "negative").otherwise("mixed").alias("delta_bias"),
        "spread_mean",
        F.when(F.col("spread_mean") > wide_spread, "wide").otherwise("stable").alias("spread_regime"),
        "low_vol_share",
        F.coalesce((F.col("low_vol_share") > compression_share) & (F.col("spread_mean") <= wide_spread), F.lit(False))
        .alias("compression"),
        "high_vol_share",
        F.coalesce(F.col("high_vol_share") > spike_share, F.lit(False)).alias("volume_spike"),
        "imbalance_p10", "imbalance_p90",
        F.coalesce(
            (F.col("imbalance_p90") > extreme_imbalance) | (F.col("imbalance_p10") < -extreme_imbalance), F.lit(False)
        ).alias("extreme_imbalance"),
        F.coalesce(F.col("recent_flips"), F.lit(0)).alias("recent_flips"),
        ((F.col("__tail_rows") >= 3) & (F.col("recent_flips") >= regime_flips)).alias("regime_change"),
    )
    return report
