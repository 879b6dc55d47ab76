"""Feature and report jobs over the trade and quote lake.

Every job takes `(spark, data_dir)`, where `data_dir` holds the lake tables as
`<table>.parquet`, and returns a DataFrame. Jobs with a `write_to` argument
store their table as zstd Parquet there, by default in a fresh folder under the
checkpoint folder, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeflow.operators import bars as bars_ops
from tapeflow.operators import volume_bars as volume_ops
from tapeflow.operators import book_time, coverage, minute_table as mt, quotes, ranking, report, settings, speed, stats, value_area
from tapeflow.session import checkpoint_root, materialize, new_work_dir, use_utc
from tapeflow.sources.lake import read_table, require_rows


def trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return require_rows(read_table(spark, data_dir, "trade_ticks"), "trade data")


def quote_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return require_rows(read_table(spark, data_dir, "quote_dumps"), "quote data")


def write_feature_table(df: DataFrame, path: str) -> None:
    """Persist a feature table as zstd Parquet."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    write_feature_table(df, path)
    return df.sparkSession.read.parquet(path)


def bars_1m(spark: SparkSession, data_dir: str, symbol: str | None = None, write_to: str | None = None) -> DataFrame:
    """One-minute order-flow bars from the trade lake."""
    result = bars_ops.bars_1m(trade_ticks(spark, data_dir), symbol)
    return _stored(result, write_to or f"{new_work_dir(spark, 'features')}/bars_1m")


def footprint_1m(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """Volume by price per symbol and minute."""
    return bars_ops.footprint(trade_ticks(spark, data_dir), symbol)


def ticks_at_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades printed at their minute's high or low."""
    return bars_ops.ticks_at_extremes(trade_ticks(spark, data_dir))


def trade_speed_1m(
    spark: SparkSession, data_dir: str, symbol: str | None = None, large_trade: float = speed.LARGE_TRADE,
    write_to: str | None = None,
) -> DataFrame:
    """One-minute trade speed."""
    result = speed.trade_speed_1m(trade_ticks(spark, data_dir), symbol, large_trade)
    return _stored(result, write_to or f"{new_work_dir(spark, 'features')}/trade_speed_1m")


def quote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-quote book fields parsed from the dumps."""
    use_utc(spark)
    return quotes.quote_fields(read_table(spark, data_dir, "quote_dumps"))


def quote_pressure_1m(
    spark: SparkSession, data_dir: str, symbol: str | None = None, write_to: str | None = None
) -> DataFrame:
    """One-minute quote pressure."""
    result = quotes.quote_pressure_1m(quote_dumps(spark, data_dir), symbol)
    return _stored(result, write_to or f"{new_work_dir(spark, 'features')}/quote_pressure_1m")


def minute_table(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """The 30-column minute table (unordered; see `tapeflow.plans.exports` for the exports)."""
    use_utc(spark)
    ticks = trade_ticks(spark, data_dir)
    quote_rows = read_table(spark, data_dir, "quote_dumps")
    return mt.minute_table(ticks, quote_rows, symbol)


def reused_minute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute table computed once and checkpointed, for jobs that read it several times.

    The checkpoint is written to the shared checkpoint folder, so it also cuts the
    lineage back to the ticks and quotes.
    """
    checkpoint_root(spark)
    return minute_table(spark, data_dir).checkpoint(eager=True)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled summary statistics of the ten minute-table measures."""
    return stats.summary_stats(reused_minute_table(spark, data_dir))


def summary_stats_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics per symbol."""
    return stats.summary_stats(reused_minute_table(spark, data_dir), by=["symbol"])


def approx_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded-error deciles per symbol for long histories."""
    return stats.approx_summary_quantiles(reused_minute_table(spark, data_dir), by=["symbol"])


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled market report."""
    return report.market_report(reused_minute_table(spark, data_dir))


def market_report_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market report per symbol."""
    return report.market_report(reused_minute_table(spark, data_dir), by=["symbol"])


def top_volume_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_volume_minutes(minute_table(spark, data_dir))


def top_volume_minutes_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_volume_minutes(minute_table(spark, data_dir), by=["symbol"])


def top_delta_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_delta_minutes(minute_table(spark, data_dir))


def top_delta_minutes_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_delta_minutes(minute_table(spark, data_dir), by=["symbol"])


def minute_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.minute_preview(minute_table(spark, data_dir))


def recent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.recent_series(minute_table(spark, data_dir))


def recent_series_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.recent_series(minute_table(spark, data_dir), by=["symbol"])


def highlow_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.highlow_leaders(bars_ops.bars_1m(trade_ticks(spark, data_dir)))


def highlow_leaders_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.highlow_leaders(bars_ops.bars_1m(trade_ticks(spark, data_dir)), by=["symbol"])


def daily_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.daily_session_coverage(bars_ops.bars_1m(trade_ticks(spark, data_dir)))


FEATURE_TABLES = {"bars": "bars_1m", "pressure": "quote_pressure_1m", "speed": "trade_speed_1m"}


def write_feature_tables(spark: SparkSession, data_dir: str, feature_dir: str, symbol: str | None = None) -> None:
    """Compute and store the three one-minute feature tables as zstd Parquet under `feature_dir`."""
    bars_1m(spark, data_dir, symbol, write_to=f"{feature_dir}/bars_1m")
    quote_pressure_1m(spark, data_dir, symbol, write_to=f"{feature_dir}/quote_pressure_1m")
    trade_speed_1m(spark, data_dir, symbol, write_to=f"{feature_dir}/trade_speed_1m")


def read_feature_tables(spark: SparkSession, feature_dir: str) -> dict[str, DataFrame]:
    """Load the stored bar, quote-pressure and trade-speed tables; a missing one is an error."""
    tables = {}
    for key, name in FEATURE_TABLES.items():
        tables[key] = require_rows(spark.read.parquet(f"{feature_dir}/{name}"), f"{name} table in {feature_dir}")
    return tables


def minute_table_from_features(spark: SparkSession, feature_dir: str) -> DataFrame:
    """The minute table joined from stored feature tables."""
    t = read_feature_tables(spark, feature_dir)
    return mt.minute_table_from_features(t["bars"], t["pressure"], t["speed"])


def report_from_stored_features(spark: SparkSession, data_dir: str, feature_dir: str | None = None) -> DataFrame:
    """Store the three feature tables, then report from the stored tables alone.

    Returns the pooled market report. The summary statistics and the leaders at highs and lows are stored
    beside the feature tables, as `summary_stats` and `highlow_leaders`.
    """
    feature_dir = feature_dir or new_work_dir(spark, "features")
    write_feature_tables(spark, data_dir, feature_dir)
    minutes = materialize(minute_table_from_features(spark, feature_dir))
    metrics = [m for m in stats.SUMMARY_METRICS if m in minutes.columns]
    write_feature_table(stats.summary_stats(minutes, metrics=metrics), f"{feature_dir}/summary_stats")
    write_feature_table(highlow_report(spark, feature_dir), f"{feature_dir}/highlow_leaders")
    return report.market_report(minutes)


def value_area_1d(spark: SparkSession, data_dir: str, symbol: str | None = None, share: float = 0.7) -> DataFrame:
    """The price range of each day that holds most of the traded volume."""
    return value_area.value_area_1d(footprint_1m(spark, data_dir, symbol), share)


def volume_bars(spark: SparkSession, data_dir: str, symbol: str | None = None, bar_size: int = 1000) -> DataFrame:
    """Order-flow bars of a fixed number of contracts."""
    return volume_ops.volume_bars(trade_ticks(spark, data_dir), bar_size, symbol)


def time_weighted_book_1m(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """One-minute book state in which each quote counts as long as it stood."""
    use_utc(spark)
    return book_time.time_weighted_book_1m(read_table(spark, data_dir, "quote_dumps"), symbol=symbol)


def session_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logger settings in force during each capture session."""
    use_utc(spark)
    return settings.session_settings(read_table(spark, data_dir, "session_events"))


def market_report_tables(spark: SparkSession, data_dir: str, by: list[str] | None = None) -> dict[str, DataFrame]:
    """Everything a market report shows, as tables over one checkpointed minute table.

    report (coverage, dominance, bias, regimes, flags), summary statistics,
    the busiest and the highest/lowest delta minutes, the recent series and a
    preview of the first rows.
    """
    minutes = reused_minute_table(spark, data_dir)
    return {
        "report": report.market_report(minutes, by=by),
        "summary": stats.summary_stats(minutes, by=by),
        "top_volume": ranking.top_volume_minutes(minutes, by=by),
        "top_delta": ranking.top_delta_minutes(minutes, by=by),
        "recent_series": ranking.recent_series(minutes, by=by),
        "preview": ranking.minute_preview(minutes),
    }


def highlow_report(spark: SparkSession, feature_dir: str, k: int = 10) -> DataFrame:
    """High/low leaders from a stored bar table, showing whichever bar columns it holds."""
    bars = mt.select_available(read_feature_tables(spark, feature_dir)["bars"],
                               ["symbol", "minute", "high_price", "low_price", *ranking.HIGHLOW_MEASURES])
    return ranking.highlow_leaders(bars, k=k)
