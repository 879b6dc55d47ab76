"""Text columns of the capture logs: CSV fields, line clean-up and file-name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_SYMBOL = "UNKNOWN_SYMBOL"

# Characters that cannot appear in a file name: / \ : * ? " < > | and control codes below 32.
INVALID_FILE_NAME_CHARS = r'[/\\:*?"<>|\x00-\x1f]'

BOM = "\ufeff"


def symbol_key(symbol: Column) -> Column:
    """File-name key of a symbol: invalid characters become `_`; a blank name is UNKNOWN_SYMBOL."""
    blank = symbol.isNull() | symbol.rlike(r"(?U)^\s*$")
    return F.when(blank, F.lit(UNKNOWN_SYMBOL)).otherwise(F.regexp_replace(symbol, INVALID_FILE_NAME_CHARS, "_"))


def clean_line(line: Column) -> Column:
    """A raw log line without its leading byte-order mark and trailing carriage return."""
    line = F.when(line.startswith(BOM), F.regexp_replace(line, "^" + BOM, "")).otherwise(line)
    return F.when(line.contains("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)


def csv_field(text: Column) -> Column:
    """One CSV field as the logger writes it.

    CR and LF become spaces; a field holding a comma or double quote is wrapped in
    double quotes with inner quotes doubled; null is empty.
    """
    # Most texts hold no line ends, and looking for them costs far less than translating.
    flat = F.when(text.contains("\r") | text.contains("\n"), F.translate(text, "\r\n", "  ")).otherwise(text)
    quoted = F.concat(F.lit('"'), F.replace(flat, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.contains(",") | text.contains('"'), quoted).otherwise(flat), F.lit(""))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def split_csv_line(line: Column, names: list[str]) -> Column:
    """Split one CSV line into a struct of string fields, honouring double quotes.

    A quoted field loses its quotes and doubled quotes become one; missing trailing
    fields are null. A quote that opens the last field and ends the line leaves that
    field empty. Parsing runs in the JVM's CSV reader.
    """
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    line = F.when(line.contains('"') & line.rlike('(^|,)"$') & (quotes % 2 == 1), F.regexp_replace(line, '"$', "")).otherwise(line)
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(
        line,
        schema,
        {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "unescapedQuoteHandling": "STOP_AT_DELIMITER"},
    )
