"""Groups of near-copies among documents, by HyperMinHash sketches and exact verification.

A document is the set of its word shingles. Its sketch keeps, for each of many hash functions, only how many
leading zeros the smallest hash has and a few bits behind them. Documents whose sketches agree in all
registers of some band are candidates. The sketches estimate how similar candidates are, corrected for
registers that agree by chance, and what may reach the threshold is confirmed on the full sets.

Large groups never become all their pairs. Each band's candidates are first compared with one hub, and those
linked to it need no further comparison among each other. Documents that are still apart are compared in blocks,
on their full sets and inside one task, which returns only the links that join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.llm.ordered import KEY, compressed, decompress, with_own
from tapeflow.session import materialize

#: Words in a shingle.
WORDS = 5

#: Registers of a sketch, and the mantissa bits behind each one's count of leading zeros.
REGISTERS, MANTISSA = 192, 10

#: Bands, and registers in each. At a similarity of 0.75, two sketches agree in a band with probability 0.24.
BANDS, BAND_WIDTH = 40, 5

#: Standard deviations that an estimate may lie below the threshold before a pair is given up.
SLACK = 4.5

#: Candidates of a band that are compared with each other at once, and the shingles that they may have together.
BLOCK, BLOCK_SHINGLES = 2_000, 2_000_000

_RANDOM = np.random.default_rng(9)
FACTORS = _RANDOM.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_REGISTERS = np.array([_RANDOM.choice(REGISTERS, BAND_WIDTH, replace=False) for _ in range(BANDS)])

#: The chance that registers of different, equally large sets agree: equal zeros (1/3) and equal mantissas.
CHANCE = 2.0**-MANTISSA / 3


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; of all words together if they are fewer than a shingle has."""
    words = np.array([xxhash.xxh3_64_intdigest(word) for word in text.lower().split()], dtype=np.uint64)
    if not len(words):
        return words
    width = min(WORDS, len(words))
    h = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        h = _mixed(h + words[k : len(words) - width + 1 + k])
    return np.unique(h)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of 16 bits: leading zeros of the smallest hash, then the bits behind its first one."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 10_000):
        np.minimum(smallest, (hashes[at : at + 10_000, None] * FACTORS).min(axis=0), out=smallest)
    zeros = 63 - np.floor(np.log2(np.maximum(smallest, np.uint64(1)).astype(np.float64))).astype(np.int64).clip(0, 63)
    behind = (smallest << (zeros + 1).clip(0, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    return ((zeros.astype(np.uint64) << np.uint64(MANTISSA)) | behind).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches along the last axis, without the agreement that chance explains."""
    return ((a == b).mean(axis=-1) - CHANCE) / (1 - CHANCE)


def _sketch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, doc_id, text in batch.itertuples(index=False):
            hashes = shingles((text or "").encode())
            digest = xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
            rows.append((key, doc_id, len(hashes), digest, sketch(hashes).tobytes() if len(hashes) else None))
        yield pd.DataFrame(rows, columns=["key", "doc_id", "n", "digest", "registers"]).astype({"doc_id": "Int64"})


def _band_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        registers = np.frombuffer(b"".join(batch["registers"]), dtype=np.uint16).reshape(len(batch), REGISTERS)
        for at in range(0, len(batch), 1_000):
            chosen = registers[at : at + 1_000][:, BAND_REGISTERS].astype(np.uint64)
            h = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), chosen.shape[:2])
            for k in range(BAND_WIDTH):
                h = _mixed(h + chosen[:, :, k] + np.uint64(k))
            keys, sizes = (np.repeat(batch[c].to_numpy()[at : at + 1_000], BANDS) for c in ("key", "n"))
            numbers = np.tile(np.arange(BANDS, dtype=np.int32), len(chosen))
            yield pd.DataFrame({"band": h.ravel().view(np.int64), "number": numbers, "key": keys, "n": sizes})


def _least_estimate(threshold: float) -> float:
    """The estimate below which a pair can't reach the threshold, but for a negligible chance."""
    return threshold - SLACK * (threshold * (1 - threshold) / REGISTERS) ** 0.5


def _confirm(threshold: float):
    cut = _least_estimate(threshold)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = lru_cache(64)(lambda packed: shingles(decompress(packed)))
        for batch in batches:
            linked = []
            for a, b, of_a, of_b, text_a, text_b in batch.itertuples(index=False):
                if estimate(np.frombuffer(of_a, np.uint16), np.frombuffer(of_b, np.uint16)) >= cut:
                    x, y = full(text_a), full(text_b)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    if common >= threshold * (len(x) + len(y) - common):
                        linked.append((a, b))
            yield pd.DataFrame(linked, columns=["a", "b"], dtype="int64")

    return confirm


def confirm_links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (`a`, `b`) whose full shingle sets are as similar as `threshold`."""
    first = texts.select(F.col("key").alias("a"), F.col("registers").alias("of_a"), F.col("packed").alias("text_a"))
    second = texts.select(F.col("key").alias("b"), F.col("registers").alias("of_b"), F.col("packed").alias("text_b"))
    return (
        pairs.join(first, "a").join(second, "b")
        .select("a", "b", "of_a", "of_b", "text_a", "text_b")
        .mapInPandas(_confirm(threshold), "a long, b long")
    )


def connect(links: DataFrame) -> DataFrame:
    """Connected components of the links (`a`, `b`): for each linked `key`, the smallest `component` it reaches.

    Alternates between linking all larger neighbours of a key to its smallest one, and linking all smaller
    neighbours so, until every component is a star. A key's links are only ever summed up or joined.
    """
    stars = materialize(
        links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("u").alias("key"), F.col("v").alias("component"))
        state = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(smaller.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())


def _linking(threshold: float):
    """For a block: links, confirmed on the full sets, that join all components with a link between them.

    A pair is examined in the first band that both documents share, and not at all if links found before in the
    block already connect it. So there are fewer links than documents.
    """
    cut = _least_estimate(threshold)

    def pairs(group: pd.DataFrame) -> Iterator[tuple[int, int]]:
        key, own, packed = (group[c].to_numpy() for c in ("key", "own", "packed"))
        component = group["component"].to_numpy().copy()
        registers = np.frombuffer(b"".join(group["registers"]), dtype=np.uint16).reshape(len(group), REGISTERS)
        across = group["block"].iloc[0] != group["with"].iloc[0]
        number = group["number"].iloc[0]
        full = lru_cache(None)(lambda i: shingles(decompress(packed[i])))
        for i in range(len(group) - 1):
            apart = (component[i + 1 :] != component[i]) & ((own[i + 1 :] != own[i]) | (not across))
            others = i + 1 + np.flatnonzero(apart)
            others = others[estimate(registers[others], registers[i]) >= cut]
            shared = (registers[others] == registers[i])[:, BAND_REGISTERS].all(axis=2)
            others = others[shared.argmax(axis=1) == number]
            if not len(others):
                continue
            mine, theirs = full(i), [full(j) for j in others.tolist()]
            sizes = np.array([len(hashes) for hashes in theirs])
            hashes = np.concatenate(theirs)
            found = mine[np.searchsorted(mine, hashes).clip(max=len(mine) - 1)] == hashes
            common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
            for j in others[common >= threshold * (len(mine) + sizes - common)]:
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    yield tuple(sorted((key[i], key[j])))

    return pairs


def _by_block(pairs):
    """Apply `pairs` to each block of rows that arrive sorted by block."""

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, group in rows.groupby(["band", "block", "with"], sort=False):
            yield pd.DataFrame(list(pairs(group)), columns=["a", "b"], dtype="int64")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            group = held.groupby(["band", "block", "with"], sort=False).ngroup().to_numpy()
            ready, held = held[group < group[-1]], held[group == group[-1]]
            yield from found(ready)
        if held is not None:
            yield from found(held)

    return compare


def links_apart(placed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (`a`, `b`) that join what is still apart among the candidates of each band.

    `placed` has each candidate's `band`, its `number`, `key`, shingles `n` and the `component` known so far. Every
    two candidates of a band with several components meet in exactly one block.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    mixed = (
        placed.groupBy("band").agg(blocks.alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low != high").select("band", "blocks")
    )
    own, other = F.col("own"), F.col("other")
    return (
        placed.join(mixed, "band")
        .withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", "number", F.least(own, other).alias("block"), F.greatest(own, other).alias("with"), "own", "key", "component")
        .join(texts, "key")
        .repartition("band", "block", "with")
        .sortWithinPartitions("band", "block", "with")
        .mapInPandas(_by_block(_linking(threshold)), "a long, b long")
    )


def group_near_copies(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """`docs` plus `n_shingles`, `component_id` and `kept`.

    Two documents are linked if their sets of lower-case five-word shingles (ASCII letters only are lowered) have
    a Jaccard similarity of `threshold` or more. `component_id` is the smallest `doc_id` that a document reaches
    over links, itself included, and `kept` marks the one document of each group that has it.

    Every row is kept. Null and empty texts and texts without words have no shingles and no links. Shorter texts
    than a shingle are linked to those with the same words. Rows with the same id, or none, are told apart by
    their text, and the first of them stands for a group. Existing columns of the three names are replaced.
    """
    docs = with_own(docs, "n_shingles", "component_id", "kept")
    sketches = materialize(
        docs.select(KEY, "doc_id", "text")
        .mapInPandas(_sketch_rows, "key long, doc_id long, n long, digest binary, registers binary")
    )
    # Equal sets are linked already; one document stands for them.
    sets = materialize(
        sketches.filter("n > 0").groupBy("digest")
        .agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("registers").alias("registers"))
    )
    bands = sets.mapInPandas(_band_rows, "band long, number int, key long, n long")
    hubs = bands.groupBy("band").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("key"), "key")).alias("hub"))
    members = materialize(bands.join(hubs.filter("size > 1").select("band", F.col("hub.key").alias("hub")), "band"))
    candidates = members.select("key").distinct().join(sets.select("key", "registers"), "key")
    texts = materialize(docs.select(F.col(KEY).alias("key"), compressed("text").alias("packed")).join(candidates, "key"))
    to_hubs = members.filter("key != hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct()
    links = materialize(confirm_links(to_hubs, texts, threshold))
    linked = links.select(F.col("a").alias("key"), F.col("b").alias("hub"), F.col("b").alias("component"))
    placed = members.join(linked, ["key", "hub"], "left").withColumn("component", F.coalesce("component", "key"))
    components = connect(links.unionByName(links_apart(placed, texts, threshold)))
    of_set = (
        sets.join(components, "key", "left").select("digest", F.coalesce("component", "key").alias("component"))
    )
    found = (
        sketches.join(of_set, "digest", "left")
        .select("key", "n", F.coalesce("component", "key").alias("component"))
        .join(sketches.select(F.col("key").alias("component"), F.col("doc_id").alias("component_id")), "component")
        .select("key", F.col("n").alias("n_shingles"), "component_id", (F.col("key") == F.col("component")).alias("kept"))
    )
    return docs.select(F.col(KEY).alias("key"), "own").join(found, "key").select("own.*", "n_shingles", "component_id", "kept")
