"""What the lake covers: bars, trades and volume per symbol and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.functions.timecols import utc_day


def daily_session_coverage(bars: DataFrame) -> DataFrame:
    """Per (symbol, day): bar count, first and last minute, trades, volume, delta and closing CVD."""
    return bars.withColumn("day", utc_day(F.col("minute"))).groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("bar_minutes"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.sum("trades_count").alias("trades"),
        F.sum("contracts_total").alias("contracts"),
        F.sum("delta_contracts").alias("day_delta"),
        F.max_by("cvd_contracts", "minute").alias("closing_cvd"),
    )
