"""Top-of-book fields read from, and written to, the quote log's text dumps.

A logged quote looks like `Type {Bid=7114.5, BidSize=46, Ask=7114.75, AskSize=35, ... }`.
Only the first run of adjacent `Bid=, BidSize=, Ask=, AskSize=` fields counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeflow.functions.numbers import finite_or_null, parse_number

# The four adjacent book fields; spaces may follow each comma. The last value also
# stops at a space or the closing brace of the older layout `AskSize=n }`.
QUOTE_PATTERN = r"Bid=([^,]+), *BidSize=([^,]+), *Ask=([^,]+), *AskSize=([^, }]+)"

QUOTE_TYPE_NAME = "Quote"

BOOK_FIELDS = ["bid", "bid_size", "ask", "ask_size"]
BOOK_LABELS = ["Bid", "BidSize", "Ask", "AskSize"]


def with_book_fields(df: DataFrame, dump: str = "quote_dump") -> DataFrame:
    """Add bid, bid_size, ask, ask_size (finite numbers, else null) and `parsed` from a dump column.

    The pattern is matched once per dump; the short text that it matches is then split at its commas.
    """
    df = df.withColumn("__book", F.regexp_extract(F.col(dump), QUOTE_PATTERN, 0))
    df = df.withColumns({
        "parsed": F.coalesce(F.col("__book") != "", F.lit(False)),
        "__parts": F.split("__book", ","),
    })
    df = df.withColumns({
        f"__{name}_num": parse_number(F.substring(F.ltrim(F.get("__parts", F.lit(i))), len(label) + 2, 2**31 - 1))
        for i, (name, label) in enumerate(zip(BOOK_FIELDS, BOOK_LABELS))
    })
    df = df.withColumns({
        name: F.when(F.col("parsed"), finite_or_null(F.col(f"__{name}_num"))) for name in BOOK_FIELDS
    })
    return df.drop("__book", "__parts", *[f"__{name}_num" for name in BOOK_FIELDS])


def spread(bid: Column, ask: Column) -> Column:
    """Ask minus bid; negative for crossed quotes, which are kept."""
    return ask - bid


def book_imbalance(bid_size: Column, ask_size: Column) -> Column:
    """(bid_size - ask_size) / (bid_size + ask_size); null for an empty book or a missing size."""
    return F.try_divide(bid_size - ask_size, bid_size + ask_size)


def _dump_number(x: Column) -> Column:
    # Finite doubles print as plain decimals that read back as the same double: the JVM's
    # shortest round-trip text, with the decimal point moved to where an exponent puts it.
    shortest = finite_or_null(x).cast("string")
    parts = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, exponent = F.regexp_extract(shortest, parts, 1), F.regexp_extract(shortest, parts, 4).cast("int")
    digits = F.concat(F.regexp_extract(shortest, parts, 2), F.regexp_replace(F.regexp_extract(shortest, parts, 3), "0+$", ""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.when(rest == "", whole).otherwise(F.concat(whole, F.lit("."), rest))
    text = F.when(~shortest.contains("E"), shortest).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))
    return F.coalesce(text, F.lit("NaN"))


def format_quote_dump(bid: Column, bid_size: Column, ask: Column, ask_size: Column) -> Column:
    """Text dump of one top-of-book quote in the log's `Type {Name=value, ... }` layout.

    Non-finite numbers are written `NaN`, which the parser reads back as null.
    """
    return F.concat(
        F.lit(QUOTE_TYPE_NAME + " {Bid="), _dump_number(bid),
        F.lit(", BidSize="), _dump_number(bid_size),
        F.lit(", Ask="), _dump_number(ask),
        F.lit(", AskSize="), _dump_number(ask_size),
        F.lit(" }"),
    )
