"""Ready-made jobs over the `documents`, `labels`, `pages`, `benchmark` and `embeddings` tables of a data folder.

Each function takes (spark, data_dir), runs one operator over the whole table, and returns one row
per document (or piece, or page) with counts and digests that other systems can compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeflow.llm import (
    bpe, centroids, fingerprints, html_text, language_model, licenses, near_copies, packing, personal_data, quality, ranked_search, repeats, toxicity,
)
from tapeflow.session import use_small_batches


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the bytes that they decode to."""
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 1024 tokens."""
    pieces = packing.cut_documents(
        _table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), end_id=2, capacity=1024
    )
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and repetitions, and whether its rules' votes keep it."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "quality")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    extracted = html_text.extract_main_text(_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _fold(modulus: int) -> Column:
    """A stable fold number for each document: the CRC-32 of its id as text, modulo `modulus`."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when passages of 100 bytes and more stay only where they occur first."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, beside those of a half-replaced copy and of the next document."""
    compared = fingerprints.compare_with_following(_table(spark, data_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity; a fold of the labels is held out to measure it on."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    labelled = docs.join(labels.filter(_fold(4) != 2), "doc_id")
    scored = toxicity.score_toxicity(docs, labelled)
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-copies, and the one document of each group to keep."""
    grouped = near_copies.group_near_copies(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data; spans are written as `kind:start:end`."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")

    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(personal_data.FORMS)]
    return found.select("doc_id", *counts, F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a language model that one of seven folds is held out from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = language_model.score_documents(docs, _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), *scored.columns[1:])


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where evaluation texts turn up in the corpus."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names, and where."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = [F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")]
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", *joined, "score")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, and how tight the clusters are."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))
