"""Trades with the top-of-book quote in force when each was received."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.operators.quotes import quote_fields
from tapeflow.schemas import TRADE_TICKS
from tapeflow.session import stored

BOOK = ["bid", "ask", "bid_size", "ask_size"]
MICROS_PER_HOUR = 3_600_000_000


def trades_with_quotes(ticks: DataFrame, quotes: DataFrame, symbol: str | None = None) -> DataFrame:
    """One row per trade with a symbol and a time, with its symbol's latest quote at or before it.

    Quotes without a bid or an ask don't count; among quotes of one time, the last by file and row does. A trade
    before the first quote has nulls. Trades and quotes are put in order within an hour of a symbol, so that a
    symbol with much of the data is spread over its hours; the last quote of the hours before comes from a
    table of one row per symbol and hour.

    Dumps are parsed once and the quotes stored. Those that don't count are left out only when read back, as Spark would
    otherwise parse every dump several times over for the filter.
    """
    known = F.col("symbol").isNotNull() & F.col("utc_now").isNotNull()
    if symbol:
        known &= F.col("symbol") == F.lit(symbol)
    hour = F.floor(F.unix_micros("utc_now") / F.lit(MICROS_PER_HOUR)).alias("hour")
    book = stored(quote_fields(quotes.where(known)).select("symbol", "utc_now", "source_file", "row_in_file", *BOOK), "quotes")
    book = book.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    quoted = book.select("symbol", hour, "utc_now", F.struct("utc_now", "source_file", "row_in_file", *BOOK).alias("quote"))
    traded = ticks.where(known).select("symbol", hour, "utc_now", F.struct(*TRADE_TICKS.fieldNames()).alias("trade"))
    rows = traded.unionByName(quoted, allowMissingColumns=True)

    in_hour = Window.partitionBy("symbol", "hour").orderBy(
        "utc_now", F.col("trade").isNotNull(), "quote.source_file", "quote.row_in_file")
    rows = rows.withColumn("latest", F.last("quote", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = traded.select("symbol", "hour").unionByName(quoted.select("symbol", "hour", "quote"), allowMissingColumns=True)
    carried = hours.groupBy("symbol", "hour").agg(F.max("quote").alias("quote")).select(
        "symbol", "hour", F.last("quote", ignorenulls=True).over(before).alias("carried"))

    trades = rows.where(F.col("trade").isNotNull()).select("symbol", "hour", "trade", "latest")
    trades = trades.join(carried, ["symbol", "hour"]).select("trade.*", F.coalesce("latest", "carried").alias("q"))
    age = (F.unix_micros("utc_now") - F.unix_micros("q.utc_now")) / F.lit(1e6)
    middle = (F.col("q.bid") + F.col("q.ask")) / 2
    return trades.select(
        "source_file", "row_in_file", "utc_now", "symbol", "price", "size", "side",
        *[F.col(f"q.{name}").alias(name) for name in BOOK],
        age.alias("quote_age"),
        (F.abs(F.col("price") - middle) * 2).alias("effective_spread"),
    )
