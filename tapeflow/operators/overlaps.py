"""Capture sessions that logged the same trades, which everything computed from the lake then counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.session import materialize, stored

#: Lake file names of trade logs: prefix, symbol key (which may hold underscores), session and kind.
TRADE_FILE = r"^.*?__(.+)__(\d{8}_\d{6})__ticks_simple\.parquet$"

#: Trades of a session that are put in order together, so that a long session is the work of many tasks.
SLICE = 50_000


def numbered_trades(ticks: DataFrame) -> DataFrame:
    """Trades with a time, price and size, each row of a file once, with their place `n` among their session's."""
    valid = F.col("utc_now").isNotNull() & F.col("price").isNotNull() & F.col("size").isNotNull()
    trades = (
        ticks.where(valid)
        .select("source_file", "row_in_file", F.floor(F.col("row_in_file") / SLICE).alias("part"),
                F.unix_micros("utc_now").alias("at"), F.struct("price", "size", "side").alias("trade"))
        .repartition("source_file", "part").dropDuplicates(["source_file", "part", "row_in_file"])
    )
    in_part = Window.partitionBy("source_file", "part").orderBy("row_in_file")
    earlier = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = trades.groupBy("source_file", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "source_file", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    trades = trades.withColumn("place", F.row_number().over(in_part)).join(offsets, ["source_file", "part"])
    return trades.select("source_file", (F.col("offset") + F.col("place") - 1).alias("n"), "at", "trade")


def stretches(trades: DataFrame, run: int) -> DataFrame:
    """Every `run` consecutive trades of a session: the first one's `n`, a hash of their `content`, and all `times`."""
    own = F.floor(F.col("n") / SLICE)
    # The first trades of a slice also complete the stretches that begin in the slice before.
    slices = F.when((F.col("n") % SLICE < run - 1) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    following = Window.partitionBy("source_file", "slice").orderBy("n").rowsBetween(0, run - 1)
    return (
        trades.withColumn("slice", F.explode(slices))
        .select("source_file", "n", "slice", F.collect_list("at").over(following).alias("times"),
                F.xxhash64(F.collect_list("trade").over(following)).alias("content"))
        .where((F.size("times") == run) & (F.floor(F.col("n") / SLICE) == F.col("slice"))).drop("slice")
    )


def overlapping_sessions(ticks: DataFrame, run: int = 20, skew_seconds: int = 5) -> DataFrame:
    """Per session (`source_file`): its trades, how many another session of the symbol logged too, and in how many minutes.

    Trades are shared if they lie in a stretch of at least `run` consecutive trades that equal consecutive trades of the
    other session one by one, with times at most `skew_seconds` apart. `partners` counts the other sessions.

    Only sessions whose times meet another session's are compared, and of their stretches only those whose content
    several sessions have. These meet by content and time in a plain equality join, so sessions are never paired as such.
    """
    skew = skew_seconds * 1_000_000
    key = F.regexp_extract("source_file", TRADE_FILE, 1)
    trades = materialize(numbered_trades(ticks))
    sessions = ticks.select("source_file").distinct().join(
        trades.groupBy("source_file").agg(F.count(F.lit(1)).alias("trades"), F.min("at").alias("first"), F.max("at").alias("last")),
        "source_file", "left").withColumn("symbol_key", key)
    by_start = Window.partitionBy("symbol_key").orderBy("first")
    meets = (
        (F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("first") - skew)
        | (F.lead("first").over(by_start) <= F.col("last") + skew)
    )
    near = sessions.where("trades > 0").withColumn("meets", meets).where("meets").select("source_file")

    width = 10 * skew
    found = materialize(stretches(trades.join(near, "source_file", "left_semi"), run)).withColumn("symbol_key", key)
    session = F.xxhash64("source_file")
    several = found.groupBy("symbol_key", "content").agg(F.min(session).alias("one"), F.max(session).alias("other")).where("one <> other")
    # Stored, so that Spark knows its size and, while it is small, doesn't move the stretches with all their times.
    several = stored(several.select("symbol_key", "content"), "shared-stretches")
    found = found.join(several, ["symbol_key", "content"], "left_semi")
    start = F.get("times", F.lit(0))
    mine = found.withColumn("span", F.floor(start / width))
    theirs = found.select(
        "symbol_key", "content", F.col("source_file").alias("partner"), F.col("times").alias("their_times"),
        F.explode(F.array_distinct(F.array(F.floor((start - skew) / width), F.floor((start + skew) / width)))).alias("span"))
    together = F.forall(F.zip_with("times", "their_times", lambda a, b: F.abs(a - b) <= skew), lambda near: near)
    pairs = materialize(
        mine.join(theirs, ["symbol_key", "content", "span"]).where((F.col("source_file") != F.col("partner")) & together)
        .groupBy("source_file", "n").agg(F.first("times").alias("times"), F.collect_set("partner").alias("partners"))
    )
    shared = (
        pairs.select("source_file", "n", F.posexplode("times").alias("k", "at"))
        .groupBy("source_file", (F.col("n") + F.col("k")).alias("n")).agg(F.first("at").alias("at"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("shared"), F.count_distinct(F.floor(F.col("at") / 60_000_000)).alias("minutes"))
    )
    partners = (
        pairs.select("source_file", F.explode("partners").alias("partner")).distinct()
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("partners"))
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return sessions.join(shared, "source_file", "left").join(partners, "source_file", "left").select(
        "source_file", "symbol_key", count("trades").alias("trades"), count("shared").alias("shared_trades"),
        count("minutes").alias("shared_minutes"), count("partners").alias("partners"))
