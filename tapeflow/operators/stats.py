"""Summary statistics of minute-table measures, pooled or per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.operators.quantiles import bounded_rank_quantiles, nearest_rank_quantiles

SUMMARY_METRICS = [
    "contracts_total", "contracts_buy", "contracts_sell", "delta_contracts", "cvd_contracts",
    "spread_avg", "imbalance_avg", "trades_per_min", "avg_contract_size", "large_trades_count",
]
DECILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def metric_values(minutes: DataFrame, by: list[str], metrics: list[str] = SUMMARY_METRICS) -> DataFrame:
    """Long form: one row per (group, metric) and minute, value as double (nulls kept)."""
    cast = minutes.select(*by, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(by, metrics, "metric", "value")


def summary_stats(minutes: DataFrame, by: list[str] | None = None, metrics: list[str] = SUMMARY_METRICS) -> DataFrame:
    """Per (group, metric): n, mean, sample std, min, max and nearest-rank p10, p50, p90.

    Every metric has a row, all null when it has no values.
    """
    by = list(by or [])
    long = metric_values(minutes, by, metrics)
    keys = [*by, "metric"]
    moments = long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quantiles = nearest_rank_quantiles(long, keys, "value", DECILES).drop("n")
    return moments.join(quantiles, keys, "left").select(*keys, "n", "mean", "std", "min", "max", *DECILES)


def approx_summary_quantiles(minutes: DataFrame, by: list[str], metrics: list[str] = SUMMARY_METRICS) -> DataFrame:
    """Per (group, metric): exact n and p10, p50, p90 within 1% of n positions of the nearest rank."""
    long = metric_values(minutes, by, metrics)
    keys = [*by, "metric"]
    n = long.groupBy(*keys).agg(F.count("value").alias("n"))
    quantiles = bounded_rank_quantiles(long, keys, "value", DECILES).drop("n")
    return n.join(quantiles, keys, "left").select(*keys, "n", *DECILES)

