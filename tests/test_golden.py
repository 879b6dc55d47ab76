"""Hand-computed bars, quote pressure, trade speed and report flags on a tiny made-up session.

All rows below are made up for the test. They cover a point-of-control tie, an
unknown side, a bucket edge, equal timestamps, a missing minute, one-price bars,
two symbols, an unparseable dump, an empty book and the older dump layout.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tapeflow.operators.bars import bars_1m
from tapeflow.operators.minute_table import minute_table
from tapeflow.operators.quotes import quote_pressure_1m
from tapeflow.operators.report import market_report
from tapeflow.operators.speed import trade_speed_1m
from tapeflow.schemas import QUOTE_DUMPS, TRADE_TICKS


def t(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-02T{clock}")


TICKS = [
    # (time, symbol, price, size, side, row)
    ("14:30:00", "NQ", 100.00, 2.0, "BUY", 0),
    ("14:30:10", "NQ", 100.50, 5.0, "BUY", 1),
    ("14:30:20", "NQ", 100.50, 1.0, "SELL", 2),
    ("14:30:30", "NQ", 99.75, 6.0, "SELL", 3),
    ("14:30:59.999999", "NQ", 100.25, 3.0, "UNKNOWN", 4),
    ("14:31:00", "NQ", 100.25, 4.0, "SELL", 5),
    ("14:31:00", "NQ", 100.00, 1.0, "BUY", 6),
    ("14:33:05", "NQ", 101.00, 7.0, "BUY", 7),
    ("14:30:15", "ES", 50.00, 2.0, "SELL", 8),
]

QUOTES = [
    ("14:30:01", "NQ", "Quote {Bid=100, BidSize=3, Ask=100.25, AskSize=1, Id=1 }", 0),
    ("14:30:02", "NQ", "Quote {Bid=100, BidSize=1, Ask=100.75, AskSize=7, Id=2 }", 1),
    ("14:30:03", "NQ", "DumpObjectError: Exception oops", 2),
    ("14:31:01", "NQ", "Quote {Bid=100, BidSize=0, Ask=100.25, AskSize=0, Id=4 }", 3),
    ("14:32:01", "NQ", "Quote {Bid=100, BidSize=2, Ask=100.5, AskSize=2 }", 4),
]


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [(t(c), s, p, z, d, "golden__ticks_simple.parquet", r) for c, s, p, z, d, r in TICKS]
    return spark.createDataFrame(rows, TRADE_TICKS)


@pytest.fixture(scope="module")
def quotes(spark):
    return spark.createDataFrame([(t(c), s, q, "golden__quotes.parquet", r) for c, s, q, r in QUOTES], QUOTE_DUMPS)


def by_key(df):
    return {(r.symbol, r.minute.strftime("%H:%M")): r for r in df.collect()}


def test_bars(ticks):
    bars = by_key(bars_1m(ticks))
    expected = {
        # open, high, low, close, total, buy, sell, trades, delta, buy_hi, sell_hi, buy_lo, sell_lo, cvd, poc, poc_vol, tpo
        ("ES", "14:30"): (50, 50, 50, 50, 2, 0, 2, 1, -2, 0, 2, 0, 2, -2, 50, 2, 1),
        ("NQ", "14:30"): (100, 100.5, 99.75, 100.25, 17, 7, 7, 5, 0, 5, 1, 0, 6, 0, 99.75, 6, 4),
        ("NQ", "14:31"): (100.25, 100.25, 100, 100, 5, 1, 4, 2, -3, 0, 4, 1, 0, -3, 100.25, 4, 2),
        ("NQ", "14:33"): (101, 101, 101, 101, 7, 7, 0, 1, 7, 7, 0, 7, 0, 4, 101, 7, 1),
    }
    assert set(bars) == set(expected)
    for key, values in expected.items():
        assert tuple(bars[key])[2:] == pytest.approx(values), key


def test_quote_pressure(quotes):
    got = by_key(quote_pressure_1m(quotes))
    nq30, nq31, nq32 = got[("NQ", "14:30")], got[("NQ", "14:31")], got[("NQ", "14:32")]
    assert (nq30.spread_avg, nq30.imbalance_avg, nq30.imbalance_max, nq30.imbalance_min) == pytest.approx(
        (0.5, -0.125, 0.5, -0.75))
    assert (nq30.bid_size_avg, nq30.ask_size_avg, nq30.quotes_count) == (2, 4, 3)
    assert nq31.imbalance_avg is None and nq31.imbalance_max is None and nq31.quotes_count == 1
    assert (nq32.spread_avg, nq32.imbalance_avg) == (0.5, 0)


def test_trade_speed(ticks):
    got = {k: (r.trades_per_min, r.avg_contract_size, r.contracts_total, r.large_trades_count)
           for k, r in by_key(trade_speed_1m(ticks)).items()}
    assert got == {
        ("ES", "14:30"): (1, 2, 2, 0),
        ("NQ", "14:30"): (5, 3.4, 17, 2),
        ("NQ", "14:31"): (2, 2.5, 5, 0),
        ("NQ", "14:33"): (1, 7, 7, 1),
    }


def test_minute_table_drops_quote_only_minutes(ticks, quotes):
    minutes = by_key(minute_table(ticks, quotes))
    assert set(minutes) == {("ES", "14:30"), ("NQ", "14:30"), ("NQ", "14:31"), ("NQ", "14:33")}
    assert minutes[("ES", "14:30")].quotes_count is None
    assert minutes[("NQ", "14:33")].spread_avg is None


def test_pooled_report(ticks, quotes):
    r = market_report(minute_table(ticks, quotes)).collect()[0]
    assert r.row_count == 4
    assert (r.buy_ratio, r.sell_ratio, r.dominance) == (pytest.approx(15 / 31), pytest.approx(13 / 31), "balanced")
    assert (r.delta_pos_share, r.delta_bias) == (0.25, "negative")
    assert (r.spread_mean, r.spread_regime) == (0.375, "stable")
    assert (r.low_vol_share, r.compression) == (0.25, False)
    assert (r.high_vol_share, r.volume_spike) == (0.25, True)
    assert (r.imbalance_p10, r.imbalance_p90, r.extreme_imbalance) == (-0.125, -0.125, False)
    assert (r.recent_flips, r.regime_change) == (1, False)


def test_cvd_carries_over_days(spark):
    # Made-up ticks on two days: the running delta does not restart at midnight.
    rows = [
        (dt.datetime(2024, 1, 2, 23, 59), "NQ", 1.0, 3.0, "BUY", "f.parquet", 0),
        (dt.datetime(2024, 1, 3, 0, 0), "NQ", 1.0, 1.0, "SELL", "f.parquet", 1),
    ]
    cvd = [r.cvd_contracts for r in bars_1m(spark.createDataFrame(rows, TRADE_TICKS)).orderBy("minute").collect()]
    assert cvd == [3.0, 2.0]


def test_regime_change_flags_three_flips(spark):
    # Made-up minutes with deltas 1, -1, 1, 0: three flips of delta > 0.
    rows = [("NQ", dt.datetime(2024, 1, 2, 14, i), d) for i, d in enumerate([1.0, -1.0, 1.0, 0.0])]
    minutes = spark.createDataFrame(rows, "symbol string, minute timestamp, delta_contracts double")
    minutes = minutes.selectExpr(
        "*", "1.0 as contracts_total", "0.0 as contracts_buy", "0.0 as contracts_sell",
        "cast(null as double) as spread_avg", "cast(null as double) as imbalance_avg",
    )
    r = market_report(minutes).collect()[0]
    assert (r.recent_flips, r.regime_change) == (3, True)


def test_minute_table_from_stored_features_equals_one_pass_table(spark, sf_small, tmp_path):
    from tapeflow.plans import features

    from conftest import rows_of

    features.write_feature_tables(spark, sf_small, str(tmp_path / "features"))
    joined = features.minute_table_from_features(spark, str(tmp_path / "features"))
    assert rows_of(joined) == rows_of(features.minute_table(spark, sf_small))
    tables = features.market_report_tables(spark, sf_small)
    assert tables["report"].count() == 1 and tables["preview"].count() == 20
    assert features.highlow_report(spark, str(tmp_path / "features")).count() == 40


def test_read_log_kind_unions_flat_folder(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from tapeflow.sources.lake import read_log_kind, read_table

    ticks = read_table(spark, sf_small, "trade_ticks")
    files = [r.source_file for r in ticks.select("source_file").distinct().limit(3).collect()]
    for name in files:
        ticks.where(F.col("source_file") == name).toPandas().to_parquet(tmp_path / name, index=False)
    got = read_log_kind(spark, str(tmp_path), "trade_ticks", "ticks_simple")
    assert got.count() == ticks.where(F.col("source_file").isin(files)).count()
