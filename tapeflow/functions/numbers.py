"""Numeric columns: finite checks, strict number parsing and the log's 17-digit format."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A plain decimal number literal: optional sign, digits with an optional fraction, optional exponent.
NUMBER_LITERAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def finite_or_null(x: Column) -> Column:
    """The value when finite; NaN and +/-infinity become null."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_number(text: Column) -> Column:
    """Double of a number literal; anything else (`NA`, `NaN`, blanks, words) is null."""
    return F.when(text.rlike(NUMBER_LITERAL), text.try_cast("double"))


def with_log_number_text(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add `out`: the double column `source` written as the capture log does.

    The log writes 17 significant digits with no trailing zeros: fixed point for decimal exponents from -4 to 16,
    else `d.dddE+xx`; null and non-finite values are `NA`. The digits are those of the double's exact binary value,
    so 870.4 is written 870.39999999999998. The JVM's formatters pad its shortest digits with zeros instead, which
    is why this runs in Python, a batch of rows at a time.
    """
    def text(numbers: pd.Series) -> pd.Series:
        return pd.Series(["%.17G" % x if math.isfinite(x) else "NA" for x in numbers.astype(float)], dtype=object)

    return df.withColumn(out, F.pandas_udf(text, StringType())(F.col(source)))
