"""Document fingerprints from Lempel-Ziv phrases.

A Lempel-Ziv parse cuts a text into phrases, each the shortest that its dictionary does not hold yet. Texts
that a compressor would find alike share many phrases. The smallest hashes of a text's phrase set are its
fingerprint, and two fingerprints tell how large a part of all phrases the texts have in common.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.llm.ordered import KEY, compressed, decompress, with_key

#: Number of hashes in a fingerprint.
SIZE = 64

#: What phrases grow by: a word with the white space behind it, long ones in steps.
UNIT = re.compile(r"\S{1,8}\s*|\s+")


def lz_phrases(text: str) -> set[str]:
    """The dictionary that a Lempel-Ziv (1978) parse of the text builds, plus what is left at its end."""
    phrases: set[str] = set()
    phrase = ""
    for unit in UNIT.findall(text):
        phrase += unit
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def fingerprint(text: str | None) -> np.ndarray:
    """The `SIZE` smallest 32-bit hashes of the text's phrases in ascending order; fewer for short texts, none for an empty one."""
    hashes = np.array([xxhash.xxh32_intdigest(phrase) for phrase in lz_phrases(text or "")], dtype=">u4")
    return np.unique(hashes)[:SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases among all phrases of two texts, from 0 to 1; two empty texts are alike."""
    smallest = np.union1d(a, b)[:SIZE]
    if not len(smallest):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), smallest, assume_unique=True)) / len(smallest)


def edited_text(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(docs: DataFrame) -> DataFrame:
    """Texts in the order of `doc_id`, each in one task with the text behind it.

    Returns `part`, `guest`, `_key`, `doc_id` and `packed`, the compressed text. Within a part, rows are sorted;
    its last row is a guest, a copy of the next part's first. Behind the last document comes the first.
    """
    docs = with_key(docs.select("doc_id", "text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = docs.select(KEY).repartitionByRange(n, KEY).groupBy(F.spark_partition_id()).agg(F.min(KEY)).collect()
    bounds = np.array(sorted(row[1] for row in starts), dtype=np.int64)  # one number for each part

    @F.pandas_udf("array<int>")
    def parts(keys: pd.Series) -> pd.Series:
        """The row's part, and for the first of a part also the one before."""
        part = np.searchsorted(bounds, keys.to_numpy(), side="right") - 1
        first = bounds[part] == keys.to_numpy() if len(bounds) else part
        return pd.Series([[p, (p - 1) % len(bounds)] if f else [p] for p, f in zip(part.tolist(), first, strict=True)])

    return (
        docs.select(KEY, "doc_id", compressed("text").alias("packed"), parts(KEY).alias("parts"))
        .select(KEY, "doc_id", "packed", F.posexplode("parts").alias("guest", "part"))
        .repartition(n, "part")
        .sortWithinPartitions("part", "guest", KEY)
    )


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting = None
    for batch in batches:
        rows = []
        for part, guest, doc_id, packed in batch[["part", "guest", "doc_id", "packed"]].itertuples(index=False):
            text = decompress(packed).decode()
            own = fingerprint(text)
            if waiting and waiting[0] == part:
                _, before_id, before, before_print = waiting
                edited = edited_text(before, text)
                edited_print = fingerprint(edited)
                rows.append((
                    before_id, len(before), edited, before_print.tobytes(), edited_print.tobytes(),
                    likeness(before_print, edited_print), likeness(before_print, own),
                ))
            waiting = None if guest else (part, doc_id, text, own)
        columns = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def compare_with_following(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document are.

    The edited text is `edited_text` of the document and the next one by `doc_id`; the first follows the last,
    and a single document follows itself. Returns `doc_id`, `n_chars`, `edited`, both fingerprints (binary, of
    big-endian unsigned 32-bit hashes), `near_edited` and `near_next`. Every row is kept; a null text counts as
    empty. Rows with the same id, or none, are ordered by their text.
    """
    return with_following(docs).mapInPandas(
        _compare,
        "doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary,"
        " near_edited double, near_next double",
    )
