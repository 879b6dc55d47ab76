"""A total order of documents, and small helpers that several operators share."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tapeflow.session import materialize

#: The column that holds a row's place in the order.
KEY = "_key"


def with_key(docs: DataFrame) -> DataFrame:
    """Add `_key`, a long that is different in every row and grows with `doc_id`.

    It is `doc_id` itself where that identifies the rows. Where ids are null or repeated, rows are
    numbered by id (null first), rows with the same id by their text; equal rows stay apart.
    """
    ids = docs.select("doc_id").groupBy("doc_id").count()
    if ids.filter(F.col("doc_id").isNull() | (F.col("count") > 1)).isEmpty():
        return docs.withColumn(KEY, F.col("doc_id").cast("long"))
    in_order = docs.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return materialize(in_order).withColumn(KEY, F.monotonically_increasing_id())


def with_own(docs: DataFrame, *new: str) -> DataFrame:
    """`_key` as in `with_key`, `doc_id`, `text`, and in the struct `own` all columns of `docs` but those named in `new`.

    An operator that works on this and selects `own.*` at its end keeps its caller's columns, whatever their names are.
    """
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in new))
    return with_key(docs.select("doc_id", "text", own.alias("own")))


@F.pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    """UTF-8 bytes of each text under zstd, to halve what a shuffle of whole texts moves; null counts as empty."""
    compressor = zstandard.ZstdCompressor(level=3)
    return pd.Series([compressor.compress((text or "").encode()) for text in texts], dtype=object)


def decompress(data: bytes) -> bytes:
    return zstandard.decompress(data)
