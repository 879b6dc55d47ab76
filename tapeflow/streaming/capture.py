"""Live capture: trade, quote and session-event callbacks appended to the log tables.

The transforms are stateless column expressions, so the same functions serve
batch DataFrames and streams. The streaming jobs append to a Parquet table
through Spark's file sink, whose checkpoint and commit log make a restart
after a stop neither lose nor repeat a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapeflow.functions.numbers import finite_or_null
from tapeflow.functions.quotes import format_quote_dump
from tapeflow.schemas import QUOTE_FEED, SESSION_EVENTS, TRADE_FEED


def aggressor_side(aggressor):
    """Buy is BUY, Sell is SELL, anything else (None, null, other text) UNKNOWN."""
    return F.when(aggressor == "Buy", "BUY").when(aggressor == "Sell", "SELL").otherwise("UNKNOWN")


def capture_ticks(feed: DataFrame, min_size: float = 0.0, keep_position: bool = False) -> DataFrame:
    """Tick log rows from trade callbacks: side mapping, non-finite scrub, minimum-size filter.

    A trade is dropped only when `min_size` > 0 and its size is below it, so a NaN
    size stays (and becomes null). With `keep_position`, each row also carries the
    file and row it was read from, to order trades that share a receive time.
    """
    size = F.col("size")
    rows = feed
    if min_size > 0:
        rows = rows.where(~F.coalesce(size < F.lit(float(min_size)), F.lit(False)))
    cols = [
        "utc_now", "symbol",
        finite_or_null(F.col("price")).alias("price"),
        finite_or_null(size).alias("size"),
        aggressor_side(F.col("aggressor")).alias("side"),
    ]
    if keep_position:
        cols += [F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.row_index").alias("row_in_file")]
    return rows.select(*cols)


def capture_quotes(feed: DataFrame) -> DataFrame:
    """Quote log rows: each top-of-book callback as a `Quote {Bid=.., BidSize=.., Ask=.., AskSize=.. }` dump."""
    dump = format_quote_dump(F.col("bid"), F.col("bid_size"), F.col("ask"), F.col("ask_size"))
    return feed.select("utc_now", "symbol", dump.alias("quote_dump"))


def capture_events(events: DataFrame) -> DataFrame:
    """Event log rows; line breaks inside the details become spaces so each event stays one line."""
    return events.select("utc_now", "event", F.translate(F.col("details"), "\r\n", "  ").alias("details"))


def read_stream(spark: SparkSession, folder: str, glob: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in `folder` that match `glob`.

    Where `glob` names one table that is itself a folder of part files, the files in it are streamed.
    """
    if not set("*?[{") & set(glob):
        files = spark.read.schema(schema).parquet(f"{folder}/{glob}").inputFiles()
        if not any(file.endswith(f"/{glob}") for file in files):
            folder, glob = f"{folder}/{glob}", "*"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def append_to_table(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                    name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with a checkpoint (exactly-once file sink)."""
    writer = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_tick_capture(spark: SparkSession, folder: str, glob: str, table: str, checkpoint: str,
                       min_size: float = 0.0, available_now: bool = True) -> StreamingQuery:
    """Capture trade callbacks landing in `folder` into the tick table."""
    feed = read_stream(spark, folder, glob, TRADE_FEED)
    return append_to_table(capture_ticks(feed, min_size, keep_position=True), table, checkpoint, available_now)


def start_quote_capture(spark: SparkSession, folder: str, glob: str, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Capture top-of-book callbacks landing in `folder` into the quote table."""
    feed = read_stream(spark, folder, glob, QUOTE_FEED)
    return append_to_table(capture_quotes(feed), table, checkpoint, available_now)


def start_event_capture(spark: SparkSession, folder: str, glob: str, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Capture session events landing in `folder` into the event table."""
    events = read_stream(spark, folder, glob, SESSION_EVENTS)
    return append_to_table(capture_events(events), table, checkpoint, available_now)
