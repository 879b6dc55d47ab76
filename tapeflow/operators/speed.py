"""One-minute trade speed: how many trades, how big, and how many large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.operators.bars import KEY, valid_ticks

LARGE_TRADE = 5.0


def trade_speed_1m(ticks: DataFrame, symbol: str | None = None, large_trade: float = LARGE_TRADE) -> DataFrame:
    """Per (symbol, minute): trade count, mean and total size, count of size >= large_trade."""
    return valid_ticks(ticks, symbol).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("trades_per_min"),
        F.avg("size").alias("avg_contract_size"),
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("contracts_total"),
        F.count_if(F.col("size") >= F.lit(float(large_trade))).alias("large_trades_count"),
    )
