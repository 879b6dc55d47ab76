"""Byte-level BPE encoding and decoding of whole documents with the tiktoken library.

Long texts are cut at boundaries that the split pattern can never match across, so that each part
encodes on its own exactly as it does inside the whole text. A task then never runs the pattern
over more than about `PART_CHARS` characters at once, however long a document is.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern sees it (Python's own `\s` has four control characters more).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: No match holds white space behind another character, and a run of white space gives up its last
#: character to what follows it. So the start of a run and the place before its last character are safe.
SAFE_BOUNDARY = re.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])|(?=[{SPACE}][^{SPACE}])")

#: Characters of a long text that are encoded at a time.
PART_CHARS = 100_000

#: Runs of white space from this length on are encoded apart, as the one match that they are.
LONG_RUN = re.compile(rf"[{SPACE}]{{10000,}}")


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[bool, str]]:
    """Cut a text into parts of at least `size` characters, each with whether it is one long run of white space."""
    start = 0
    runs = [(m.start(), m.end() - (m.end() < len(text))) for m in LONG_RUN.finditer(text)]
    for run_start, run_end in [*runs, (len(text), len(text))]:
        while start < run_start:
            cut = SAFE_BOUNDARY.search(text, start + size, run_start)
            end = cut.start() if cut else run_start
            yield False, text[start:end]
            start = end
        if run_end > run_start:
            yield True, text[run_start:run_end]
            start = run_end


class Codec:
    """Encodes texts to, and decodes them from, little-endian unsigned 32-bit ids."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.split = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("ranks-unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(text) <= PART_CHARS:
            return array("I", self.split.encode_ordinary(text)).tobytes()
        return b"".join(
            array("I", (self.whole if one_run else self.split).encode_ordinary(part)).tobytes()
            for one_run, part in safe_parts(text)
        )

    def decode(self, ids: bytes | None) -> bytes:
        return self.split.decode_bytes(memoryview(ids or b"").cast("I").tolist())


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def bpe_functions(spark: SparkSession, rank_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions (encode, decode) for one rank file.

    `encode` turns text into the binary of its ids, little-endian unsigned 32-bit; null counts as
    empty text and has no ids. Special tokens have no meaning: their strings are ordinary text.
    `decode` turns such a binary back into the raw bytes, which need not be valid UTF-8 for a
    slice of ids. The rank file (about 1 MB, whatever the data) is read once and sent to the tasks.
    """
    shared = spark.sparkContext.broadcast(_read(rank_file))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(shared.value)
        for texts in batches:
            yield pd.Series([codec.encode(text) for text in texts], dtype=object)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(shared.value)
        for ids in batches:
            yield pd.Series([codec.decode(i) for i in ids], dtype=object)

    return encode, decode


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """`docs` (with a `text` column) plus `ids`, `n_tokens` and `decoded`.

    Every row is kept, repeated rows and null ids included; a null or empty text has empty `ids`
    and `decoded` and no tokens. Columns of these three names are replaced.
    """
    encode, decode = bpe_functions(docs.sparkSession, rank_file)
    return (
        docs.withColumn("ids", encode("text"))
        .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
        .withColumn("decoded", decode("ids"))
    )
