"""One-minute features kept current while rows keep arriving, late ones included.

A micro-batch is aggregated on its own, and these partial sums are stored by UTC day and batch. The days that the
batch touched are then computed anew from all partial sums they have, and replace those days in the stored table.

- A retried batch replaces what its first try stored, so no row counts twice, and a restarted stream goes on.
- No row is too late, and nothing is kept in memory between batches: an old row touches its own day.
- A batch reads and writes the days of its own rows, whatever the length of the history.

Everything stored is plain Parquet. Cumulative delta depends on every earlier minute, so it is added when a table is
read, not rewritten for all later minutes on each late row.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapeflow.functions.quotes import book_imbalance, spread, with_book_fields
from tapeflow.functions.timecols import minute_floor, utc_day
from tapeflow.operators.bars import KEY, bars_from_levels, with_cvd
from tapeflow.operators.minute_table import bars_with_speed_from_levels, levels_with_sizes
from tapeflow.operators.speed import LARGE_TRADE
from tapeflow.schemas import BAR_COLUMNS, MINUTE_TABLE_COLUMNS, QUOTE_DUMPS, TRADE_TICKS

#: Book values that are averaged over a minute's quotes.
BOOK_MEANS = {"spread": "spread_avg", "imbalance": "imbalance_avg", "bid_size": "bid_size_avg", "ask_size": "ask_size_avg"}


def replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write rows as Parquet in folders by `columns`, replacing the folders that they belong to and no others."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*columns).parquet(path))


def partial_levels(ticks: DataFrame, large_trade: float = LARGE_TRADE) -> DataFrame:
    return levels_with_sizes(ticks, large_trade=large_trade)


def merged_levels(parts: DataFrame) -> DataFrame:
    """One row per (symbol, minute, price) from the rows that several batches have for it."""
    sums = [F.sum(name).alias(name) for name in ("contracts", "contracts_buy", "contracts_sell", "trades")]
    ends = [F.min("first_row").alias("first_row"), F.max("last_row").alias("last_row")]
    return parts.groupBy(*KEY, "price").agg(*sums, *ends, F.sum("sized").alias("sized"), F.sum("large").alias("large"))


def partial_pressure(quotes: DataFrame) -> DataFrame:
    """Per (symbol, minute): sums and counts of the book values, the extremes of imbalance, and the number of quotes."""
    rows = quotes.where(F.col("symbol").isNotNull() & F.col("utc_now").isNotNull())
    book = with_book_fields(rows.select("symbol", minute_floor(F.col("utc_now")).alias("minute"), "quote_dump"))
    book = book.select(
        *KEY, spread(F.col("bid"), F.col("ask")).alias("spread"), book_imbalance(F.col("bid_size"), F.col("ask_size")).alias("imbalance"),
        "bid_size", "ask_size")
    return book.groupBy(*KEY).agg(
        *(F.sum(name).alias(f"{name}_sum") for name in BOOK_MEANS), *(F.count(name).alias(f"{name}_n") for name in BOOK_MEANS),
        F.max("imbalance").alias("imbalance_max"), F.min("imbalance").alias("imbalance_min"), F.count(F.lit(1)).alias("quotes_count"))


def pressure_from_parts(parts: DataFrame) -> DataFrame:
    mean = {out: F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(out) for name, out in BOOK_MEANS.items()}
    return parts.groupBy(*KEY).agg(
        mean["spread_avg"], mean["imbalance_avg"], F.max("imbalance_max").alias("imbalance_max"), F.min("imbalance_min").alias("imbalance_min"),
        mean["bid_size_avg"], mean["ask_size_avg"], F.sum("quotes_count").alias("quotes_count"))


def speed_from_parts(levels: DataFrame) -> DataFrame:
    return levels.groupBy(*KEY).agg(
        F.sum("trades").alias("trades_per_min"), F.try_divide(F.sum("contracts"), F.sum("sized")).alias("avg_contract_size"),
        F.sum("contracts").alias("contracts_total"), F.sum("large").alias("large_trades_count"))


def bars_from_parts(levels: DataFrame) -> DataFrame:
    return bars_from_levels(merged_levels(levels))


def minutes_from_parts(levels: DataFrame, quotes: DataFrame) -> DataFrame:
    return bars_with_speed_from_levels(merged_levels(levels)).join(pressure_from_parts(quotes), KEY, "left")


#: What is stored of each kind of rows.
PARTS = {"trades": (partial_levels, TRADE_TICKS), "quotes": (partial_pressure, QUOTE_DUMPS)}


class MinuteStore:
    """A one-minute table under `root` that micro-batches of trades, quotes or both keep current.

    `finish` turns the partial sums of the `kinds`, in this order, into the table's rows.
    """

    def __init__(self, spark: SparkSession, root: str, kinds: list[str], finish: Callable[..., DataFrame]) -> None:
        self.spark, self.root, self.finish = spark, root.rstrip("/"), finish
        self.one_at_a_time = threading.Lock()  # streams of several kinds rewrite the same days
        self.parts: dict[str, StructType] = {}
        for kind in kinds:
            partial, schema = PARTS[kind]
            nothing = partial(spark.createDataFrame([], schema)).withColumn("day", utc_day(F.col("minute"))).withColumn("batch", F.lit(0).cast("long"))
            self.parts[kind] = nothing.schema
            nothing.write.mode("append").partitionBy("day", "batch").parquet(f"{self.root}/{kind}")

    def _stored(self, kind: str) -> DataFrame:
        return self.spark.read.schema(self.parts[kind]).parquet(f"{self.root}/{kind}")

    def add(self, kind: str, rows: DataFrame, batch_id: int) -> None:
        """Count a micro-batch's rows in; the same batch again changes nothing."""
        partial, _ = PARTS[kind]
        rows = partial(rows).withColumn("day", utc_day(F.col("minute"))).withColumn("batch", F.lit(batch_id).cast("long"))
        replace_partitions(rows, f"{self.root}/{kind}", "day", "batch")
        days = [row.day for row in self._stored(kind).where(F.col("batch") == batch_id).select("day").distinct().collect()]
        if days:
            with self.one_at_a_time:
                table = self.finish(*(self._stored(k).where(F.col("day").isin(days)) for k in self.parts))
                replace_partitions(table.withColumn("day", utc_day(F.col("minute"))), f"{self.root}/minutes", "day")

    def current(self) -> DataFrame:
        """The stored table; empty before the first rows."""
        schema = self.finish(*(self.spark.createDataFrame([], s) for s in self.parts.values())).schema
        self.spark.createDataFrame([], schema).withColumn("day", utc_day(F.col("minute"))).write.mode("append").partitionBy("day").parquet(f"{self.root}/minutes")
        return self.spark.read.schema(schema).parquet(f"{self.root}/minutes").select(*schema.fieldNames())

    def follow(self, kind: str, rows: DataFrame, checkpoint: str, available_now: bool = True, table: str | None = None) -> StreamingQuery:
        """Start a stream that counts `rows` in; with `table`, each batch's rows are first appended to that table."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            if table:
                replace_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), table, "batch")
                batch = self.spark.read.schema(batch.schema).parquet(f"{table}/batch={batch_id}") if not batch.isEmpty() else batch
            self.add(kind, batch, batch_id)

        writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


class BarStore(MinuteStore):
    """One-minute bars kept current from trades."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["trades"], bars_from_parts)

    def current_bars(self) -> DataFrame:
        """The stored bars with cumulative delta, in the bars_1m layout."""
        return with_cvd(self.current()).select(*BAR_COLUMNS)


class MinuteTableStore(MinuteStore):
    """The minute table kept current from trades and quotes, either of which may run ahead."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["trades", "quotes"], minutes_from_parts)

    def current_minutes(self) -> DataFrame:
        """The stored minutes with cumulative delta, in the minute table's layout."""
        return with_cvd(self.current()).select(*MINUTE_TABLE_COLUMNS)


def start_bars(ticks: DataFrame, root: str, checkpoint: str, spark: SparkSession,
               available_now: bool = True, table: str | None = None) -> tuple[StreamingQuery, BarStore]:
    """Keep one-minute bars of a tick stream current under `root`."""
    store = BarStore(spark, root)
    return store.follow("trades", ticks, checkpoint, available_now, table), store


def start_trade_speed(ticks: DataFrame, root: str, checkpoint: str, spark: SparkSession,
                      available_now: bool = True) -> tuple[StreamingQuery, MinuteStore]:
    """Keep one-minute trade speed of a tick stream current under `root`."""
    store = MinuteStore(spark, root, ["trades"], speed_from_parts)
    return store.follow("trades", ticks, checkpoint, available_now), store


def start_quote_pressure(quotes: DataFrame, root: str, checkpoint: str, spark: SparkSession,
                         available_now: bool = True, table: str | None = None) -> tuple[StreamingQuery, MinuteStore]:
    """Keep one-minute quote pressure of a quote stream current under `root`."""
    store = MinuteStore(spark, root, ["quotes"], pressure_from_parts)
    return store.follow("quotes", quotes, checkpoint, available_now, table), store
