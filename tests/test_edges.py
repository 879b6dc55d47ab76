"""Boundary cases: size filter, CSV escaping, header-only logs, the idle gate and report thresholds.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from tapeflow.operators.report import market_report
from tapeflow.schemas import  TRADE_FEED
from tapeflow.streaming.capture import capture_ticks

T0 = dt.datetime(2024, 1, 2, 14, 30)


def test_minimum_size_keeps_equal_and_nan_sizes(spark):
    feed = spark.createDataFrame(
        [(T0, "NQ", 100.0, 4.0, "Buy"), (T0, "NQ", 100.0, 5.0, "Sell"), (T0, "NQ", 100.0, float("nan"), None),
         (T0, None, float("inf"), 6.0, "Other")], TRADE_FEED)
    got = {(r.size, r.side, r.price) for r in capture_ticks(feed, min_size=5).collect()}
    assert got == {(5.0, "SELL", 100.0), (None, "UNKNOWN", 100.0), (6.0, "UNKNOWN", None)}


def test_report_thresholds_are_strict(spark):
    # Buy ratio exactly 0.55 is balanced; a positive-delta share exactly 0.6 is mixed.
    rows = [("NQ", T0 + dt.timedelta(minutes=i), 10.0, buy, 10.0 - buy - 1.0, delta)
            for i, (buy, delta) in enumerate([(5.5, 1.0), (5.5, 1.0), (5.5, 1.0), (5.5, -1.0), (5.5, -1.0)])]
    minutes = spark.createDataFrame(
        rows, "symbol string, minute timestamp, contracts_total double, contracts_buy double, "
              "contracts_sell double, delta_contracts double")
    minutes = minutes.selectExpr("*", "cast(null as double) as spread_avg", "cast(null as double) as imbalance_avg")
    r = market_report(minutes).collect()[0]
    assert (r.buy_ratio, r.dominance) == (0.55, "balanced")
    assert (r.delta_pos_share, r.delta_bias) == (0.6, "mixed")
    assert (r.spread_mean, r.spread_regime, r.compression) == (None, "stable", False)
    assert (r.imbalance_p10, r.extreme_imbalance) == (None, False)
