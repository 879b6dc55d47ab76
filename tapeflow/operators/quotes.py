"""Quote fields and one-minute quote pressure from logged top-of-book dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.functions.quotes import book_imbalance, spread, with_book_fields
from tapeflow.functions.timecols import minute_floor

KEY = ["symbol", "minute"]


def quote_fields(quotes: DataFrame) -> DataFrame:
    """One row per logged quote with bid, sizes, ask, spread, imbalance and a parsed flag."""
    rows = with_book_fields(quotes.select("source_file", "row_in_file", "utc_now", "symbol", "quote_dump"))
    return rows.select(
        "source_file", "row_in_file", "utc_now", "symbol", "bid", "bid_size", "ask", "ask_size",
        spread(F.col("bid"), F.col("ask")).alias("spread"),
        book_imbalance(F.col("bid_size"), F.col("ask_size")).alias("book_imbalance"),
        "parsed",
    )


def pressure_from_book(book: DataFrame) -> DataFrame:
    """Aggregate per-quote book values (symbol, minute, bid, bid_size, ask, ask_size) to pressure."""
    rows = book.select(
        *KEY,
        spread(F.col("bid"), F.col("ask")).alias("spread"),
        book_imbalance(F.col("bid_size"), F.col("ask_size")).alias("imbalance"),
        "bid_size", "ask_size",
    )
    return rows.groupBy(*KEY).agg(
        F.avg("spread").alias("spread_avg"),
        F.avg("imbalance").alias("imbalance_avg"),
        F.max("imbalance").alias("imbalance_max"),
        F.min("imbalance").alias("imbalance_min"),
        F.avg("bid_size").alias("bid_size_avg"),
        F.avg("ask_size").alias("ask_size_avg"),
        F.count(F.lit(1)).alias("quotes_count"),
    )


def quote_pressure_1m(quotes: DataFrame, symbol: str | None = None) -> DataFrame:
    """Per (symbol, minute): mean spread, imbalance mean/max/min, mean sizes, quote count.

    Every logged quote counts in quotes_count, parsed or not; means are per quote.
    """
    rows = quotes.where(F.col("symbol").isNotNull() & F.col("utc_now").isNotNull())
    if symbol:
        rows = rows.where(F.col("symbol") == F.lit(symbol))
    rows = with_book_fields(rows.select("symbol", minute_floor(F.col("utc_now")).alias("minute"), "quote_dump"))
    return pressure_from_book(rows)
