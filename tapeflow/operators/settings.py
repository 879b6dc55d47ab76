"""Logger settings in force during capture sessions, which explain gaps in the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.functions.numbers import parse_number

#: Lake file names of event logs: prefix, symbol key (which may hold underscores), session and kind.
EVENT_FILE = r"^.*?__(.+)__(\d{8}_\d{6})__events\.parquet$"


def _setting(name: str) -> Column:
    """The value of `name=` where it first stands at the start of the details or behind a comma and a space."""
    return F.regexp_extract("details", rf"(?s)(?:^|, ){name}=([^,]*)", 1)


def session_settings(events: DataFrame) -> DataFrame:
    """One row per session event: the settings it puts in force, from its time to that of the next event.

    Repeated rows of a file count once, and rows without a time are dropped. A setting that is missing or
    can't be read is null; nothing is carried over from earlier events.
    """
    rows = events.where(F.col("utc_now").isNotNull()).dropDuplicates(["source_file", "row_in_file"])
    in_file = Window.partitionBy("source_file").orderBy("utc_now", "row_in_file")
    logs_quotes = F.lower(_setting("LogQuotes"))
    return rows.select(
        "source_file",
        "row_in_file",
        F.regexp_extract("source_file", EVENT_FILE, 1).alias("symbol_key"),
        F.regexp_extract("source_file", EVENT_FILE, 2).alias("session"),
        "event",
        F.col("utc_now").alias("valid_from"),
        F.lead("utc_now").over(in_file).alias("valid_to"),
        parse_number(_setting("MinTradeSize")).alias("min_trade_size"),
        F.when(logs_quotes == "true", True).when(logs_quotes == "false", False).alias("log_quotes"),
    )
