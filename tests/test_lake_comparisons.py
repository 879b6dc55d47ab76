"""Overlapping sessions, lake differences, volume bars and standing quotes on rows that the tests make up."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from tapeflow.operators import overlaps
from tapeflow.operators.overlaps import overlapping_sessions
from tapeflow.operators.volume_bars import volume_bars
from tapeflow.plans.features import trade_ticks
from tapeflow.schemas import TRADE_TICKS

START = datetime.datetime(2026, 3, 2, 9, 30)


def session(key: str, stamp: str) -> str:
    return f"feedlog__{key}__{stamp}__ticks_simple.parquet"


def at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def test_a_session_captured_twice_is_wholly_shared(spark, sf_small, monkeypatch):
    """A copy of each session under another stamp, one second later; slices are short so that stretches cross them."""
    monkeypatch.setattr(overlaps, "SLICE", 64)
    ticks = trade_ticks(spark, sf_small)
    again = ticks.withColumns({
        "utc_now": F.col("utc_now") + F.expr("interval 1 second"),
        "source_file": F.regexp_replace("source_file", r"__(\d{8})_(\d{6})__", "__$1_999999__"),
    })
    found = overlapping_sessions(ticks.unionByName(again)).collect()
    assert len(found) == 2 * ticks.select("source_file").distinct().count()
    for row in found:
        assert row.shared_trades == row.trades and row.partners == 1 and row.shared_minutes > 0


def test_only_long_close_stretches_are_shared(spark):
    """Made-up sessions: 30 trades, 25 of them again 2 seconds later, 19 in a third session, all of them an hour later in a fourth."""
    trades = [(100.0 + k % 7, float(k), "BUY" if k % 2 else None) for k in range(30)]
    sessions = {
        "20260302_093000": [(k, at(k), trades[k]) for k in range(30)],
        "20260302_093001": [(k, at(k + 2), trades[k]) for k in range(5, 30)],
        "20260302_093002": [(k, at(k), trades[k]) for k in range(19)],
        "20260302_103000": [(k, at(k + 3600), trades[k]) for k in range(30)],
        "20260302_113000": [(0, None, trades[0])],
    }
    rows = [(time, "S", *trade, session("_a__b", stamp), n) for stamp, kept in sessions.items() for n, time, trade in kept]
    rows += [(time, "S", *trade, session("other", "20260302_093000"), n) for n, time, trade in sessions["20260302_093000"]]
    found = overlapping_sessions(spark.createDataFrame(rows + rows[:9], TRADE_TICKS)).orderBy("symbol_key", "source_file").collect()
    assert [tuple(row)[1:] for row in found] == [
        ("_a__b", 30, 25, 1, 1), ("_a__b", 25, 25, 1, 1), ("_a__b", 19, 0, 0, 0), ("_a__b", 30, 0, 0, 0), ("_a__b", 0, 0, 0, 0), ("other", 30, 0, 0, 0)]
    assert overlapping_sessions(spark.createDataFrame([], TRADE_TICKS)).count() == 0


def test_a_large_trade_fills_several_bars(spark):
    rows = [(at(0), "S", 10.0, 600.0, "BUY", "f", 0), (at(4000), "S", 11.0, 2500.0, "SELL", "f", 1), (at(4000), "S", None, 1.5, None, "f", 2),
            (at(1), "S", 9.0, float("inf"), "BUY", "f", 3), (None, "S", 9.0, 5.0, "BUY", "f", 4), (at(1), None, 9.0, 5.0, "BUY", "f", 5)]
    found = volume_bars(spark.createDataFrame(rows, TRADE_TICKS)).orderBy("bar_no").collect()
    assert [(r.bar_no, r.contracts_total, r.delta_contracts, r.open_price, r.close_price, r.trades_count) for r in found] == [
        (0, 1000.0, 200.0, 10.0, 11.0, 2), (1, 1000.0, -1000.0, 11.0, 11.0, 1), (2, 1000.0, -1000.0, 11.0, 11.0, 1), (3, 101.5, -100.0, 11.0, None, 2)]
