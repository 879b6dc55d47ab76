"""One-minute book state weighted by how long each quote stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.operators.quotes import quote_fields

MICROS_PER_MINUTE, MICROS_PER_HOUR = 60_000_000, 3_600_000_000


def standing_quotes(quotes: DataFrame, max_age_seconds: int = 300, symbol: str | None = None) -> DataFrame:
    """Quotes with a bid and an ask, and the microseconds `start` to `stop` in which each is its symbol's latest.

    A quote stands until the symbol's next one, and no longer than `max_age_seconds`. Of quotes of one time the last by
    file and row counts. Quotes are put in order within an hour of a symbol; the last of an hour ends with the first of
    the next hour that has any, which a table of one row per symbol and hour tells.
    """
    known = F.col("symbol").isNotNull() & F.col("utc_now").isNotNull()
    if symbol:
        known &= F.col("symbol") == F.lit(symbol)
    book = quote_fields(quotes.where(known)).where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    latest = F.max_by(F.struct("spread", "book_imbalance", "bid_size", "ask_size"), F.struct("source_file", "row_in_file"))
    start = F.unix_micros("utc_now")
    standing = book.groupBy("symbol", start.alias("start"), F.floor(start / MICROS_PER_HOUR).alias("hour")).agg(latest.alias("book"))
    hours = book.groupBy("symbol", F.floor(start / MICROS_PER_HOUR).alias("hour")).agg(F.min(start).alias("first"))
    following = hours.select("symbol", "hour", F.lead("first").over(Window.partitionBy("symbol").orderBy("hour")).alias("next_hour"))
    in_hour = Window.partitionBy("symbol", "hour").orderBy("start")
    standing = standing.withColumn("next", F.lead("start").over(in_hour)).join(following, ["symbol", "hour"])
    oldest = F.col("start") + max_age_seconds * 1_000_000
    return standing.select("symbol", "start", F.least(oldest, F.coalesce("next", "next_hour", oldest)).alias("stop"), "book.*")


def time_weighted_book_1m(quotes: DataFrame, max_age_seconds: int = 300, symbol: str | None = None) -> DataFrame:
    """Per (symbol, minute): seconds covered by quotes, and spread, imbalance and sizes weighted by how long each quote stood.

    A quote's time is split at minute borders, so minutes without a new quote have rows as well. Values that are null
    count neither in a mean nor in its weight. Crossed quotes count.
    """
    rows = standing_quotes(quotes, max_age_seconds, symbol)
    minute = F.explode(F.sequence(F.floor(F.col("start") / MICROS_PER_MINUTE), F.floor((F.col("stop") - 1) / MICROS_PER_MINUTE)))
    rows = rows.withColumn("minute", minute)
    border = F.col("minute") * MICROS_PER_MINUTE
    rows = rows.withColumn("stood", F.least("stop", border + MICROS_PER_MINUTE) - F.greatest("start", border))
    mean = lambda name: F.sum(F.col(name) * F.col("stood")) / F.sum(F.when(F.col(name).isNotNull(), F.col("stood")))
    return rows.groupBy("symbol", F.timestamp_micros(border).alias("minute")).agg(
        (F.sum("stood") / 1e6).alias("seconds_quoted"), mean("spread").alias("spread_tw"), mean("book_imbalance").alias("imbalance_tw"),
        mean("bid_size").alias("bid_size_tw"), mean("ask_size").alias("ask_size_tw"))
