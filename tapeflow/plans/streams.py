"""Streaming jobs over tables landing as Parquet files in a data folder.

Each job runs its streams with an available-now trigger (everything present,
then stop) and returns what the stream wrote, read back. The same `start_*`
functions run continuously with a processing-time trigger.

Tables and checkpoints lie under `root`, by default a fresh folder. A job that was
stopped goes on where it was when it is called again with the same `root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeflow.operators import rawlog
from tapeflow.schemas import QUOTE_DUMPS, QUOTE_FEED, RAW_LOG_LINES, TRADE_FEED, TRADE_TICKS
from tapeflow.session import new_work_dir, use_utc
from tapeflow.streaming import capture, features
from tapeflow.streaming.capture import append_to_table, read_stream


def _glob(name: str) -> str:
    return f"{name}.parquet"


def tick_capture(spark: SparkSession, data_dir: str, min_size: float = 0.0, root: str | None = None) -> DataFrame:
    """Capture the trade feed into a tick table; returns the captured ticks."""
    use_utc(spark)
    root = root or new_work_dir(spark, "tick-capture")
    capture.start_tick_capture(spark, data_dir, _glob("trade_feed"), f"{root}/ticks", f"{root}/_checkpoint",
                               min_size).awaitTermination()
    return spark.read.parquet(f"{root}/ticks").select("utc_now", "symbol", "price", "size", "side")


def quote_capture(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Capture the quote feed into a quote table of text dumps."""
    use_utc(spark)
    root = root or new_work_dir(spark, "quote-capture")
    capture.start_quote_capture(spark, data_dir, _glob("quote_feed"), f"{root}/quotes",
                                f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/quotes")


def event_capture(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Capture session events into an event table."""
    use_utc(spark)
    root = root or new_work_dir(spark, "event-capture")
    capture.start_event_capture(spark, data_dir, _glob("session_events"), f"{root}/events",
                                f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/events")


def streaming_tick_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse raw trade-log lines into typed rows as they arrive."""
    use_utc(spark)
    root = root or new_work_dir(spark, "tick-ingest")
    lines = read_stream(spark, data_dir, _glob("raw_log_lines"), RAW_LOG_LINES)
    append_to_table(rawlog.parse_ticks(lines), f"{root}/ticks", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/ticks")


def streaming_bars_1m(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One-minute bars kept current from the trade table read as a stream."""
    use_utc(spark)
    root = root or new_work_dir(spark, "streaming-bars")
    ticks = read_stream(spark, data_dir, _glob("trade_ticks"), TRADE_TICKS)
    query, store = features.start_bars(ticks, f"{root}/store", f"{root}/_checkpoint", spark)
    query.awaitTermination()
    return store.current_bars()


def streaming_trade_speed_1m(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One-minute trade speed kept current from the trade table read as a stream."""
    use_utc(spark)
    root = root or new_work_dir(spark, "streaming-speed")
    ticks = read_stream(spark, data_dir, _glob("trade_ticks"), TRADE_TICKS)
    query, store = features.start_trade_speed(ticks, f"{root}/store", f"{root}/_checkpoint", spark)
    query.awaitTermination()
    return store.current()


def streaming_quote_pressure_1m(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One-minute quote pressure kept current from the quote table read as a stream."""
    use_utc(spark)
    root = root or new_work_dir(spark, "streaming-pressure")
    quotes = read_stream(spark, data_dir, _glob("quote_dumps"), QUOTE_DUMPS)
    query, store = features.start_quote_pressure(quotes, f"{root}/store", f"{root}/_checkpoint", spark)
    query.awaitTermination()
    return store.current()


def streaming_minute_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The minute table kept current from the trade and quote tables, each read as a stream; either may run ahead."""
    use_utc(spark)
    root = root or new_work_dir(spark, "streaming-minutes")
    store = features.MinuteTableStore(spark, f"{root}/store")
    running = [
        store.follow(kind, read_stream(spark, data_dir, _glob(table), schema), f"{root}/_checkpoints/{kind}")
        for kind, table, schema in (("trades", "trade_ticks", TRADE_TICKS), ("quotes", "quote_dumps", QUOTE_DUMPS))
    ]
    for query in running:
        query.awaitTermination()
    return store.current_minutes()


def feed_to_bars(spark: SparkSession, data_dir: str, min_size: float = 0.0, root: str | None = None) -> DataFrame:
    """Capture the trade feed into a tick table and keep bars of the captured ticks current, in one stream."""
    use_utc(spark)
    root = root or new_work_dir(spark, "feed-to-bars")
    ticks = capture.capture_ticks(read_stream(spark, data_dir, _glob("trade_feed"), TRADE_FEED), min_size, keep_position=True)
    query, store = features.start_bars(ticks, f"{root}/store", f"{root}/_checkpoint", spark, table=f"{root}/ticks")
    query.awaitTermination()
    return store.current_bars()


def feed_to_quote_pressure(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Capture the quote feed as dumps into a quote table and keep their quote pressure current, in one stream."""
    use_utc(spark)
    root = root or new_work_dir(spark, "feed-to-pressure")
    quotes = capture.capture_quotes(read_stream(spark, data_dir, _glob("quote_feed"), QUOTE_FEED))
    query, store = features.start_quote_pressure(quotes, f"{root}/store", f"{root}/_checkpoint", spark, table=f"{root}/quotes")
    query.awaitTermination()
    return store.current()
