"""Export jobs: the minute-table dataset, raw capture-format logs, and their round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeflow.functions.quotes import with_book_fields
from tapeflow.functions.text import symbol_key
from tapeflow.operators import minute_table as mt
from tapeflow.operators import rawlog
from tapeflow.plans.features import trade_ticks
from tapeflow.session import new_work_dir, use_utc
from tapeflow.sources.lake import read_table
from tapeflow.sources.rawfiles import read_log_lines, write_log_files
from tapeflow.streaming.capture import capture_quotes

ORDER = ["symbol", "minute"]


def write_sequential_dataset(minutes: DataFrame, out_base: str) -> dict[str, str]:
    """Write the minute table in (symbol, minute) order as zstd Parquet, CSV with a header and NDJSON.

    The table is sorted once (range partitioned, so no single task sorts it
    all) and kept for the three writers; part files follow the sort order.
    """
    paths = {"parquet": f"{out_base}/parquet", "csv": f"{out_base}/csv", "ndjson": f"{out_base}/ndjson"}
    ordered = minutes.orderBy(*ORDER).persist()
    try:
        ordered.write.mode("overwrite").option("compression", "zstd").parquet(paths["parquet"])
        ordered.write.mode("overwrite").options(header=True, escape='"').csv(paths["csv"])
        ordered.write.mode("overwrite").option("ignoreNullFields", False).json(paths["ndjson"])
    finally:
        ordered.unpersist()
    return paths


def sequential_dataset(spark: SparkSession, data_dir: str, symbol: str | None = None,
                       out_base: str | None = None) -> DataFrame:
    """The 30-column minute table, exported three ways; returns the Parquet copy in order."""
    use_utc(spark)
    minutes = mt.minute_table(trade_ticks(spark, data_dir), read_table(spark, data_dir, "quote_dumps"), symbol)
    paths = write_sequential_dataset(minutes, out_base or new_work_dir(spark, "sequential-dataset"))
    return spark.read.parquet(paths["parquet"]).orderBy(*ORDER)


def _export(spark: SparkSession, lines: DataFrame, kind: str, out_dir: str | None) -> DataFrame:
    """Write the lines as log files of one kind and return the lines of those files."""
    out = out_dir or new_work_dir(spark, f"raw-{kind}")
    write_log_files(lines, out, in_ranges=True)
    return read_log_lines(spark, out, glob=f"*__{kind}.csv")


def raw_log_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lake ticks written back as capture-format CSV logs, one per symbol and session."""
    use_utc(spark)
    return _export(spark, rawlog.export_tick_lines(trade_ticks(spark, data_dir)), "ticks_simple", out_dir)


def raw_quote_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lake quotes written back as capture-format CSV logs."""
    use_utc(spark)
    lines = rawlog.export_quote_lines(read_table(spark, data_dir, "quote_dumps"))
    return _export(spark, lines, "quotes", out_dir)


def raw_event_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lake session events written back as capture-format CSV logs."""
    use_utc(spark)
    lines = rawlog.export_event_lines(read_table(spark, data_dir, "session_events"))
    return _export(spark, lines, "events", out_dir)


def raw_log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lake ticks as raw logs, read the files back and parse them as new logs are parsed."""
    use_utc(spark)
    lines = raw_log_export(spark, data_dir)
    return rawlog.as_lake_rows(rawlog.parse_ticks(lines)).select(
        "source_file", "row_in_file", "utc_now", "symbol", "price", "size", "side"
    )


def quote_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture live quotes as dumps, store them, and parse the stored dumps back."""
    use_utc(spark)
    out = new_work_dir(spark, "quote-roundtrip")
    capture_quotes(read_table(spark, data_dir, "quote_feed")).write.parquet(out)
    stored = with_book_fields(spark.read.parquet(out))
    return stored.select("utc_now", "symbol", "bid", "bid_size", "ask", "ask_size", "parsed")


def symbol_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-name keys of every symbol seen in the live feed or the lake."""
    use_utc(spark)
    feed = read_table(spark, data_dir, "trade_feed").select("symbol")
    lake = read_table(spark, data_dir, "trade_ticks").select("symbol")
    symbols = feed.unionByName(lake).distinct()
    return symbols.select("symbol", symbol_key(F.col("symbol")).alias("symbol_key"))
