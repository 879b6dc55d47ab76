"""Folder tables, stored features, daily value areas, session settings and number texts."""

from __future__ import annotations

import random
import struct

import pytest
from pyspark.sql import functions as F

from tapeflow.functions.quotes import format_quote_dump
from tapeflow.operators.quantiles import nearest_rank_quantiles
from tapeflow.operators.ranking import highlow_leaders
from tapeflow.operators.settings import session_settings
from tapeflow.operators.value_area import value_area_1d
from tapeflow.plans import features, streams


@pytest.mark.parametrize("table,job", [("trade_ticks", "streaming_trade_speed_1m"), ("trade_feed", "tick_capture")])
def test_streams_read_a_table_that_is_a_folder(spark, sf_small, tmp_path, table, job):
    spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    run = getattr(streams, job)
    columns = [c for c in run(spark, sf_small).columns if c != "row_in_file"]
    single, parts = (sorted(map(str, run(spark, d).select(columns).collect())) for d in (sf_small, str(tmp_path)))
    assert single and parts == single


def test_dumped_numbers_read_back(spark):
    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    values = [v for v in values if v == v and abs(v) < 1e300] + [0.00012345678901234567, 1e-19, 1e21, -5e-324, 0.0, 1234567890.5]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    x = F.col("x")
    for row in rows.select("x", F.regexp_extract(format_quote_dump(x, x, x, x), "Bid=([^,]+)", 1).alias("text")).collect():
        assert float(row.text) == row.x and "E" not in row.text


def test_quantiles_do_not_rest_on_reused_exchanges(spark):
    values = spark.range(200_000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").cast("double").alias("v"))
    expected = {g: sorted(r.v for r in values.where(F.col("g") == g).collect())[50_000] for g in (0, 1)}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = {r.g: r.p50 for r in nearest_rank_quantiles(values, ["g"], "v", {"p50": 0.5}).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found == expected


def test_report_from_stored_features_equals_the_direct_report(spark, sf_small, tmp_path):
    stored = features.report_from_stored_features(spark, sf_small, str(tmp_path / "features")).collect()
    assert stored == features.market_report(spark, sf_small).collect()
    assert spark.read.parquet(f"{tmp_path}/features/summary_stats").count() == 10
    bars = spark.read.parquet(f"{tmp_path}/features/bars_1m").drop("contracts_buy_at_high", "low_price")
    assert {r.measure for r in highlow_leaders(bars).collect()} == {"contracts_sell_at_high", "contracts_buy_at_low", "contracts_sell_at_low"}


def test_value_area_grows_towards_volume(spark):
    levels = [("A", "2026-03-02 10:00:00", p, c) for p, c in [(1.0, 5.0), (2.0, 9.0), (3.0, 20.0), (5.0, 9.0), (6.0, 1.0), (None, 99.0)]]
    rows = spark.createDataFrame([*levels, ("B", "2026-03-02 10:00:00", 7.0, 2.0)], "symbol string, minute string, price double, contracts double")
    found = {r.symbol: tuple(r)[2:] for r in value_area_1d(rows.withColumn("minute", F.to_timestamp("minute"))).collect()}
    assert found == {"A": (3.0, 5.0, 2.0, 38.0, 44.0), "B": (7.0, 7.0, 7.0, 2.0, 2.0)}


def test_session_settings_by_event(spark):
    name = "feedlog___A_B__20260302_100000__events.parquet"
    rows = [
        (1, "INIT", "MinTradeSize=2.5, LogQuotes=True", name, 0), (1, "INIT", "MinTradeSize=2.5, LogQuotes=True", name, 0),
        (9, "SETTINGS_UPDATED", "XMinTradeSize=3, LogQuotes=maybe", name, 1), (None, "INIT", None, name, 2),
    ]
    events = spark.createDataFrame(rows, "t long, event string, details string, source_file string, row_in_file long")
    found = session_settings(events.withColumn("utc_now", F.timestamp_seconds("t"))).orderBy("row_in_file").collect()
    assert [(r.symbol_key, r.session, r.min_trade_size, r.log_quotes, r.valid_to is None) for r in found] == [
        ("_A_B", "20260302_100000", 2.5, True, False), ("_A_B", "20260302_100000", None, None, True)
    ]
