"""Declared schemas of the lake, the raw logs, the live feeds and the feature tables.

Nothing is inferred: every read names its columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind](), True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType,
    "timestamp": T.TimestampType,
    "double": T.DoubleType,
    "bigint": T.LongType,
    "int": T.IntegerType,
    "boolean": T.BooleanType,
    "date": T.DateType,
}

TRADE_TICKS = _schema(
    "utc_now timestamp, symbol string, price double, size double, side string, source_file string, row_in_file bigint"
)
QUOTE_LOG = _schema("utc_now timestamp, symbol string, quote_dump string")
QUOTE_DUMPS = _schema("utc_now timestamp, symbol string, quote_dump string, source_file string, row_in_file bigint")
SESSION_EVENTS = _schema("utc_now timestamp, event string, details string, source_file string, row_in_file bigint")
RAW_LOG_LINES = _schema("file_name string, line_no bigint, line string")
LOG_FILES = _schema("file_name string, length bigint, modification_time timestamp, listed_at timestamp")
INGEST_MANIFEST = _schema(
    "file_name string, status string, csv_rows bigint, lake_rows bigint, recorded_at timestamp"
)
TRADE_FEED = _schema("utc_now timestamp, symbol string, price double, size double, aggressor string")
QUOTE_FEED = _schema("utc_now timestamp, symbol string, bid double, bid_size double, ask double, ask_size double")

LAKE_SCHEMAS = {
    "trade_ticks": TRADE_TICKS,
    "quote_dumps": QUOTE_DUMPS,
    "session_events": SESSION_EVENTS,
    "raw_log_lines": RAW_LOG_LINES,
    "log_files": LOG_FILES,
    "ingest_manifest": INGEST_MANIFEST,
    "trade_feed": TRADE_FEED,
    "quote_feed": QUOTE_FEED,
}

# Lake table of each log kind, and the kind's file-name suffix.
KIND_TABLES = {"ticks_simple": "trade_ticks", "quotes": "quote_dumps", "events": "session_events"}

BAR_COLUMNS = [
    "symbol", "minute", "open_price", "high_price", "low_price", "close_price",
    "contracts_total", "contracts_buy", "contracts_sell", "trades_count", "delta_contracts",
    "contracts_buy_at_high", "contracts_sell_at_high", "contracts_buy_at_low", "contracts_sell_at_low",
    "cvd_contracts", "poc_price", "poc_contracts", "tpo_levels",
]
QUOTE_PRESSURE_MEASURES = [
    "spread_avg", "imbalance_avg", "imbalance_max", "imbalance_min", "bid_size_avg", "ask_size_avg", "quotes_count",
]
MINUTE_TABLE_COLUMNS = (
    BAR_COLUMNS + QUOTE_PRESSURE_MEASURES
    + ["trades_per_min", "avg_contract_size", "contracts_total_right", "large_trades_count"]
)
