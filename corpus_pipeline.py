"""From raw documents to training sequences: filter, deduplicate, clean and pack a corpus.

`run(spark, data_dir)` reads `documents.parquet` (and `labels.parquet` for the toxicity filter) and applies the
stages in order. Each stage's result is written to the shared checkpoint folder and read from there by the next,
so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeflow.llm import near_copies, packing, personal_data, repeats, toxicity
from tapeflow.session import new_work_dir, use_small_batches


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with `n_chars` brought in line with the text."""
    return docs.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    use_small_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return toxicity.without_toxic(docs, docs.select("doc_id", "text").join(labels, "doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    use_small_batches(spark)
    return near_copies.group_near_copies(docs).filter("kept").select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passages of 100 bytes and more only where they occur first."""
    use_small_batches(spark)
    return _with_length(repeats.remove_repeats(docs), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in its place."""
    return _with_length(personal_data.redact_documents(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document's pieces, with their places in training sequences of 1024 tokens."""
    use_small_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.cut_documents(docs, tokenizer, end_id=2, capacity=1024)
    return packing.pack_with_ids(pieces, 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", drop_repeats),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last one's result."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
