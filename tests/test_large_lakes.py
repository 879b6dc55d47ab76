"""Work that must not be done twice over, as lakes are large: what the plans of lake jobs hold, and their results."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.functions.text import csv_field
from tapeflow.functions.timecols import parse_capture_time
from tapeflow.operators import overlaps
from tapeflow.operators.trade_quotes import trades_with_quotes
from tapeflow.operators.volume_bars import volume_bars
from tapeflow.schemas import QUOTE_DUMPS, TRADE_TICKS

START = datetime.datetime(2026, 3, 2, 9, 30)
NAME = "feedlog__S__20260302_09300{}__ticks_simple.parquet"


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ticks_of(spark, sessions: int = 1, trades: int = 30) -> DataFrame:
    """Made-up sessions; the first two log the same trades, all others have prices of their own."""
    return spark.createDataFrame([
        (START + datetime.timedelta(seconds=n), "S", 100.0 * max(k, 1) + n % 7, 1.0 + n, "BUY", NAME.format(k), n)
        for k in range(sessions) for n in range(trades)
    ], TRADE_TICKS)


def test_only_shared_stretches_are_compared(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(overlaps, "stored", lambda df, purpose: kept.append(df.count()) or df)
    found = {r.source_file: r.shared_trades for r in overlaps.overlapping_sessions(ticks_of(spark, 4)).collect()}
    assert found == {NAME.format(0): 30, NAME.format(1): 30, NAME.format(2): 0, NAME.format(3): 0}
    assert kept == [11]  # stretches of 20 among 30 trades


def test_quote_dumps_are_parsed_once(spark):
    dump = "Quote {Bid=99, BidSize=1, Ask=101, AskSize=2 }"
    quotes = spark.createDataFrame([(START, "S", dump, "q", 0), (START, "S", "null", "q", 1)], QUOTE_DUMPS)
    found = trades_with_quotes(ticks_of(spark, trades=3), quotes)
    assert "BidSize=" not in plan_of(found)
    assert [(r.bid, r.ask, r.quote_age) for r in found.orderBy("row_in_file").collect()] == [(99.0, 101.0, float(n)) for n in range(3)]


def test_volume_bars_sum_trades_without_sorting_them_again(spark):
    bars = volume_bars(ticks_of(spark))
    assert "SortAggregate" not in plan_of(bars)
    assert [(r.open_price, r.close_price, r.trades_count) for r in bars.collect()] == [(100.0, 101.0, 30)]


def test_capture_times_are_matched_once(spark):
    texts = ["2026-03-27T07:00:09.3817316Z", "2026-03-27T07:00:09.5Z", "2026-03-27T07:00:09Z", "2026-02-30T07:00:09Z", "2026-03-27T07:00:09.Z", "NA"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_capture_time(F.col("t")).alias("t"))
    assert plan_of(times).count(r"(\d{4}-") == 1
    at = datetime.datetime(2026, 3, 27, 7, 0, 9)
    assert [r.t for r in times.collect()] == [at.replace(microsecond=381731), at.replace(microsecond=500000), at, None, None, None]


def test_texts_without_line_ends_are_not_translated(spark):
    texts = ["plain", 'a,"b"', "a\r\nb", "a\n,", "", None]
    fields = spark.createDataFrame([(t,) for t in texts], "t string").select(csv_field(F.col("t")).alias("t"))
    assert plan_of(fields).count("RLIKE") == 0
    assert [r.t for r in fields.collect()] == ["plain", '"a,""b"""', "a  b", '"a ,"', "", ""]
