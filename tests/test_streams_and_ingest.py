"""Streams resume after a stop without losing or repeating rows; ingest and refresh reruns change nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeflow.operators.bars import bars_1m
from tapeflow.operators.minute_table import minute_table
from tapeflow.plans import refresh, streams
from tapeflow.schemas import TRADE_TICKS
from tapeflow.sources.lake import read_table
from tapeflow.streaming import capture, features

from conftest import DATA_ROOT, rows_of


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write `df` as `parts` Parquet files of disjoint row slices; returns their folders."""
    numbered = df.withColumn("__part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        numbered.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_tick_capture_restart_loses_and_repeats_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="capture-")
    feed = read_table(spark, sf_small, "trade_feed")
    parts = split_into_files(feed, f"{root}/parts", 3)
    landing = f"{root}/landing"
    table, checkpoint = f"{root}/ticks", f"{root}/checkpoint"
    spark.read.parquet(parts[0]).write.parquet(f"{landing}/a")
    capture.start_tick_capture(spark, f"{landing}/a", "*.parquet", table, checkpoint).awaitTermination()
    # A second start over the same folder, now holding every part, resumes from the checkpoint.
    for i, part in enumerate(parts[1:], start=1):
        spark.read.parquet(part).write.mode("append").parquet(f"{landing}/a")
    capture.start_tick_capture(spark, f"{landing}/a", "*.parquet", table, checkpoint).awaitTermination()
    got = spark.read.parquet(table).select("utc_now", "symbol", "price", "size", "side")
    assert rows_of(got) == rows_of(capture.capture_ticks(feed))


def test_streaming_bars_absorb_late_rows(spark, sf_small):
    root = tempfile.mkdtemp(prefix="late-")
    ticks = read_table(spark, sf_small, "trade_ticks")
    cut = ticks.select(F.expr("percentile_approx(unix_micros(utc_now), 0.5)")).collect()[0][0]
    recent = ticks.where(F.unix_micros("utc_now") >= cut)
    old = ticks.where((F.unix_micros("utc_now") < cut) | F.col("utc_now").isNull())
    landing = f"{root}/landing"
    recent.write.parquet(landing)
    stream = capture.read_stream(spark, landing, "*.parquet", TRADE_TICKS)
    query, store = features.start_bars(stream, f"{root}/store", f"{root}/checkpoint", spark)
    query.awaitTermination()
    # The older half arrives afterwards, as late data, and a restarted stream picks it up.
    old.write.mode("append").parquet(landing)
    stream = capture.read_stream(spark, landing, "*.parquet", TRADE_TICKS)
    query, store = features.start_bars(stream, f"{root}/store", f"{root}/checkpoint", spark)
    query.awaitTermination()
    assert rows_of(store.current_bars()) == rows_of(bars_1m(ticks))


def test_feed_to_bars_equals_batch_bars_of_the_captured_feed(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/trade_feed.parquet")
    captured = capture.capture_ticks(feed, keep_position=True)
    assert rows_of(streams.feed_to_bars(spark, sf_small)) == rows_of(bars_1m(captured))


def test_refresh_merges_new_ticks_into_stored_minutes(spark, sf_small):
    root = tempfile.mkdtemp(prefix="refresh-")
    ticks = read_table(spark, sf_small, "trade_ticks")
    is_new = F.pmod(F.xxhash64("source_file", "row_in_file"), F.lit(50)) == 0
    stored, new = ticks.where(~is_new), ticks.where(is_new)
    refresh.write_store(bars_1m(stored), f"{root}/bars")
    assert refresh.refresh_bars(spark, f"{root}/bars", stored, new, f"{root}/staging")
    expected = bars_1m(ticks)
    assert rows_of(refresh.read_store(spark, f"{root}/bars", expected.columns)) == rows_of(expected)


def test_refresh_with_no_new_rows_writes_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="refresh-")
    ticks = read_table(spark, sf_small, "trade_ticks")
    store = f"{root}/bars"
    refresh.write_store(bars_1m(ticks), store)
    empty = spark.createDataFrame([], TRADE_TICKS)
    assert refresh.refresh_bars(spark, store, ticks, empty, f"{root}/staging") is False
    assert rows_of(refresh.read_store(spark, store, bars_1m(ticks).columns)) == rows_of(bars_1m(ticks))


def in_thirds(rows):
    """Late rows first: the last third in time, then the first, then the rest with rows that have no time."""
    third = F.ntile(3).over(Window.orderBy("utc_now"))
    numbered = rows.withColumn("third", F.when(F.col("utc_now").isNotNull(), third).otherwise(2))
    return [numbered.where(F.col("third") == k).drop("third") for k in (3, 1, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_minute_table_of_late_and_retried_batches(spark, folder):
    data_dir = str(DATA_ROOT / folder)
    ticks, quotes = read_table(spark, data_dir, "trade_ticks"), read_table(spark, data_dir, "quote_dumps")
    store = features.MinuteTableStore(spark, f"{tempfile.mkdtemp(prefix='minutes-')}/store")
    assert store.current_minutes().count() == 0
    for batch, (late_ticks, late_quotes) in enumerate(zip(in_thirds(ticks), in_thirds(quotes), strict=True)):
        store.add("quotes", late_quotes, batch)
        store.add("trades", late_ticks, batch)
        store.add("trades", late_ticks, batch)  # a batch that is tried again after a failure
    assert rows_of(store.current_minutes()) == rows_of(minute_table(ticks, quotes))


def test_feed_to_bars_goes_on_after_a_stop(spark, sf_small):
    root, feed = tempfile.mkdtemp(prefix="feed-"), spark.read.parquet(f"{sf_small}/trade_feed.parquet")
    parts = in_thirds(feed)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{root}/in/trade_feed.parquet")
        found = streams.feed_to_bars(spark, f"{root}/in", root=f"{root}/out")
    stored = spark.read.parquet(f"{root}/out/ticks").drop("batch")
    assert stored.count() == feed.count()
    assert rows_of(found) == rows_of(bars_1m(stored))


def test_event_capture_goes_on_after_a_stop(spark, sf_small):
    root, events = tempfile.mkdtemp(prefix="events-"), read_table(spark, sf_small, "session_events")
    for part in in_thirds(events):
        part.coalesce(1).write.mode("append").parquet(f"{root}/in/session_events.parquet")
        found = streams.event_capture(spark, f"{root}/in", root=f"{root}/out")
    assert rows_of(found) == rows_of(capture.capture_events(events))
