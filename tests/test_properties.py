"""Property tests of the distributed building blocks against brute-force Python."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tapeflow.functions.numbers import with_log_number_text
from tapeflow.operators.quantiles import bounded_rank_quantiles, nearest_rank_quantiles
from tapeflow.operators.windows import running_sum

PROBS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[math.floor((len(ordered) - 1) * p + 0.5)]


groups = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(min_value=-5, max_value=40).map(float)),
    min_size=1, max_size=120,
)


@settings(max_examples=12, deadline=None)
@given(groups)
def test_nearest_rank_quantiles_match_brute_force(spark, rows):
    # One group may hold most rows and most repeats; the answer must not change.
    rows = rows + [("hot", 7.0)] * 50
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r.g: (r.n, r.p10, r.p50, r.p90) for r in nearest_rank_quantiles(df, ["g"], "v", PROBS).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g]
        expected[g] = (len(vals), *[nearest_rank(vals, p) for p in PROBS.values()])
    assert got == expected


def test_nearest_rank_median_of_four(spark):
    df = spark.createDataFrame([("x", float(v)) for v in (4, 1, 3, 2)], "g string, v double")
    assert nearest_rank_quantiles(df, ["g"], "v", {"p50": 0.5}).collect()[0].p50 == 3.0


def test_nulls_are_ignored_by_quantiles(spark):
    df = spark.createDataFrame([("x", None), ("x", 1.0), ("x", 2.0)], "g string, v double")
    r = nearest_rank_quantiles(df, ["g"], "v", PROBS).collect()[0]
    assert (r.n, r.p10, r.p90) == (2, 1.0, 2.0)


def test_bounded_rank_quantiles_stay_within_one_percent(spark):
    rnd = random.Random(7)
    rows = [("small", float(rnd.randint(0, 30))) for _ in range(150)]
    rows += [("large", rnd.gauss(0, 10)) for _ in range(20_000)]
    rows += [("large", 3.0)] * 5_000
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in bounded_rank_quantiles(df, ["g"], "v", PROBS).collect()}
    for g in ("small", "large"):
        ordered = sorted(v for gg, v in rows if gg == g)
        n = len(ordered)
        assert got[g].n == n
        for name, p in PROBS.items():
            value = getattr(got[g], name)
            target = math.floor((n - 1) * p + 0.5)
            positions = [i for i, v in enumerate(ordered) if v == value]
            assert positions, f"{g} {name} returned a value not in the data"
            assert min(abs(i - target) for i in positions) <= 0.01 * n


def g17(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return "NA"
    text = "%.17g" % x
    mantissa, _, exponent = text.partition("e")
    if exponent:
        return f"{mantissa}E{exponent[0]}{exponent[1:].lstrip('0').rjust(2, '0')}"
    return mantissa


@settings(max_examples=6, deadline=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=300))
def test_log_number_text_is_17_significant_digits(spark, values):
    values = values + [-v for v in values[:20]] + [870.4, 7150.75, 2.0, 0.0, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in with_log_number_text(df, "x", "text").collect():
        assert row.text == g17(row.x), row.x


def test_log_number_text_of_very_small_and_large_numbers(spark):
    expected = {1.1e-6: "1.1000000000000001E-06", 1e-4: "0.0001", 1e17: "1E+17", 5e-324: "4.9406564584124654E-324"}
    df = spark.createDataFrame([(v,) for v in expected], "x double")
    assert {row.x: row.text for row in with_log_number_text(df, "x", "text").collect()} == expected


def test_running_sum_crosses_days(spark):
    rnd = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = [("s", start + dt.timedelta(minutes=i * 37), float(rnd.randint(-5, 5))) for i in range(300)]
    rows += [("t", start + dt.timedelta(minutes=i * 101), 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "symbol string, minute timestamp, delta double")
    got = {(r.symbol, r.minute): r.cvd for r in running_sum(df, ["symbol"], "minute", "delta", "cvd").collect()}
    for symbol in ("s", "t"):
        total = 0.0
        for _, minute, delta in sorted(r for r in rows if r[0] == symbol):
            total += delta
            assert got[(symbol, minute)] == total


def test_symbol_filter_reaches_the_scan(spark, sf_small):
    from tapeflow.operators.bars import levels_with_order
    from tapeflow.plans import features

    ticks = features.trade_ticks(spark, sf_small)
    for df in (levels_with_order(ticks, "/MQXH26:XFTA"), features.footprint_1m(spark, sf_small, "/MQXH26:XFTA")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [IsNotNull(symbol), IsNotNull(utc_now), EqualTo(symbol,/MQXH26:XFTA)]" in plan


def test_bars_aggregate_the_ticks_once(spark, sf_small):
    from tapeflow.operators.bars import bars_1m
    from tapeflow.plans import features

    plan = bars_1m(features.trade_ticks(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "trade_ticks" not in plan  # the running delta reads checkpointed bars, not the ticks again


def test_bars_read_only_needed_columns(spark, sf_small):
    from tapeflow.operators.speed import trade_speed_1m
    from tapeflow.plans import features

    plan = trade_speed_1m(features.trade_ticks(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<utc_now:timestamp,symbol:string,size:double>" in plan


def test_approx_summary_quantiles_job_within_tolerance(spark, sf_mid):
    from tapeflow.operators.stats import SUMMARY_METRICS
    from tapeflow.plans import features

    minutes = features.minute_table(spark, sf_mid).select("symbol", *SUMMARY_METRICS).collect()
    got = features.approx_summary_quantiles(spark, sf_mid).collect()
    assert len(got) == len({r.symbol for r in minutes}) * len(SUMMARY_METRICS)
    for r in got:
        values = sorted(getattr(m, r.metric) for m in minutes if m.symbol == r.symbol
                        and getattr(m, r.metric) is not None)
        assert r.n == len(values)
        for name, p in PROBS.items():
            value = getattr(r, name)
            if not values:
                assert value is None
                continue
            target = math.floor((len(values) - 1) * p + 0.5)
            positions = [i for i, v in enumerate(values) if float(v) == value]
            assert positions and min(abs(i - target) for i in positions) <= 0.01 * len(values)


FEATURE_JOBS = [
    "bars_1m", "footprint_1m", "ticks_at_extremes", "trade_speed_1m", "quote_fields", "quote_pressure_1m",
    "summary_stats", "summary_stats_by_symbol", "approx_summary_quantiles", "market_report",
    "market_report_by_symbol", "top_volume_minutes", "top_volume_minutes_by_symbol", "top_delta_minutes",
    "top_delta_minutes_by_symbol", "minute_preview", "recent_series", "recent_series_by_symbol",
    "highlow_leaders", "highlow_leaders_by_symbol", "daily_session_coverage",
]


def test_feature_plans_have_no_pair_joins_or_python(spark, sf_small):
    from tapeflow.plans import features

    for name in FEATURE_JOBS:
        plan = getattr(features, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        for operator in ("BroadcastNestedLoopJoin", "CartesianProduct", "EvalPython"):
            assert operator not in plan, f"{name} plans a {operator}"


# Made-up text for the test: commas, quotes, line breaks, unicode and blanks.
texts = st.one_of(st.none(), st.sampled_from(["NA", "", " ", '""', ","]),
                  st.text(alphabet=st.sampled_from(list('ab ,"\r\n\t;é€x')), max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=60))
def test_csv_fields_round_trip(spark, pairs):
    from pyspark.sql import functions as F

    from tapeflow.functions.text import csv_field, empty_to_null, split_csv_line

    df = spark.createDataFrame(pairs, "a string, b string")
    line = F.concat_ws(",", csv_field(F.col("a")), csv_field(F.col("b")))
    back = df.select("a", "b", split_csv_line(line, ["a", "b"]).alias("f")).select(
        "a", "b", empty_to_null(F.col("f.a")).alias("a2"), empty_to_null(F.col("f.b")).alias("b2"))

    def expected(text):
        if text is None:
            return None
        flat = text.replace("\r", " ").replace("\n", " ")
        return flat or None

    for row in back.collect():
        assert (row.a2, row.b2) == (expected(row.a), expected(row.b))
