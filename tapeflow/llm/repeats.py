"""Remove long passages that occur earlier in the corpus, to the byte, by prefix-free parsing.

A rolling hash over each text picks triggers: of all short grams in a string of `length` bytes, the one
with the smallest hash. Every such string so belongs to exactly one phrase, the stretch around its
trigger, and equal strings belong to phrases with equal triggers. The corpus becomes a dictionary of
distinct phrases and a parse that says where they occur:

- A phrase that occurs earlier in the parse is a repeat as a whole. Repetitive text is mostly this.
- A phrase that is alone with its trigger holds no repeat.
- Only the rest needs its text: phrases that share a trigger but differ, at the edges of repeats. A
  suffix array of these dictionary phrases, `length` bytes deep, puts equal strings side by side, and the
  parse tells which of them comes first in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeflow.llm.ordered import KEY, compressed, decompress, with_own
from tapeflow.session import materialize

#: Bytes in the grams that triggers are chosen from; a power of two.
GRAM = 16

#: Texts are parsed about this many bytes at a time; positions in a part take `POSITION_BITS`.
PART_BYTES, POSITION_BITS = 500_000, 24

#: Triggers with more different phrases than this are spread over tasks string by string.
COMMON_TRIGGER = 10_000

#: Different strings of common triggers that a task holds at a time.
HELD_STRINGS = 200_000

_RANDOM = np.random.default_rng(20)
BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
MULTIPLIERS = _RANDOM.integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)

#: What a task knows of a phrase: its trigger has no other phrase here; it has others; a note for other
#: tasks that a trigger has others; the phrase occurs earlier here.
ALONE, SHARED, NOTE, REPEAT = range(4)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the `GRAM` bytes from each position on."""
    h, n = BYTE_HASH[data], 1
    while n < GRAM:
        h = h[:-n] * MULTIPLIERS[n.bit_length() - 1] + h[n:]
        n *= 2
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return values if n == width else np.minimum(values[: len(values) - (width - n)], values[width - n :])


def parse_phrases(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of the joined texts: text number, first and last start of their strings, and trigger hash."""
    sizes = np.array([len(text) for text in texts])
    n_strings = np.maximum(sizes - length + 1, 0)
    if not n_strings.any():
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    grams = gram_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
    low = np.uint64((1 << POSITION_BITS) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # ties go to the first
    triggers = (smallest_in_window(ranked, length - GRAM + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), n_strings)
    offset = np.cumsum(sizes) - sizes
    starts = np.arange(n_strings.sum()) - np.repeat(np.cumsum(n_strings) - n_strings, n_strings) + offset[text]
    trigger = triggers[starts]
    first = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[first[1:], len(starts)] - 1
    return text[first], starts[first], starts[last], grams[trigger[first]]


def _parts(batch: pd.DataFrame, length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Key, offset and bytes of the batch's texts in key order, in parts; a very long text is cut so that no string is lost."""
    part, size = [], 0
    for key, packed in batch.sort_values("key")[["key", "packed"]].itertuples(index=False):
        data = decompress(packed)
        for offset in range(0, max(len(data) - length + 1, 1), PART_BYTES):
            piece = data[offset : offset + PART_BYTES + length - 1]
            if part and size + len(piece) > PART_BYTES:
                yield part
                part, size = [], 0
            part.append((key, offset, piece))
            size += len(piece)
    if part:
        yield part


def _parse(length: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for batch in batches for part in _parts(batch, length)):
            keys, offsets, texts = (list(column) for column in zip(*part, strict=True))
            text, first, last, trigger = parse_phrases(texts, length)
            data = memoryview(b"".join(texts))
            digest = xxhash.xxh3_64_intdigest
            ends = (last + length).tolist()
            phrase = np.array([digest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True)], dtype=np.uint64)
            to_text = np.array(offsets) - (np.cumsum([len(t) for t in texts]) - [len(t) for t in texts])
            rows = pd.DataFrame({
                "trigger": trigger.view(np.int64), "phrase": phrase.view(np.int64), "key": np.array(keys)[text],
                "start": first + to_text[text], "stop": last + to_text[text], "state": ALONE,
            })
            again = rows.duplicated("phrase").to_numpy()
            repeats = rows[again]
            run = ((repeats["key"] != repeats["key"].shift()) | (repeats["start"] != repeats["stop"].shift() + 1)).cumsum()
            repeats = repeats.groupby(run).agg(
                {"trigger": "first", "phrase": "first", "key": "first", "start": "first", "stop": "last"}
            )
            rows = rows[~again]
            shared = rows.duplicated("trigger", keep=False)
            rows.loc[shared, "state"] = SHARED
            notes = rows[shared].drop_duplicates("trigger").assign(state=NOTE)
            out = pd.concat([rows, notes, repeats.assign(state=REPEAT)])
            # A common trigger's phrases go to tasks of their own; only the note goes where the trigger is counted.
            by_trigger = out["state"].isin([ALONE, NOTE])
            yield pd.DataFrame({
                "route": out["trigger"].where(by_trigger, out["phrase"]), "other": out["phrase"].where(by_trigger, out["trigger"]),
                "key": out["key"], "start": out["start"], "more": out["stop"] - out["start"], "state": out["state"],
            })

    return parse


def find_phrases(texts: DataFrame, length: int) -> DataFrame:
    """Phrases with repeats: whole ones (`edge` false), and those that share their trigger with others (`edge` true).

    Each task sends a phrase once, however often it occurs there, so a passage in very many documents
    meets in one place as one row for each task.
    """
    parsed = texts.select("key", "packed").mapInPandas(
        _parse(length), "route long, other long, key long, start int, more int, state int"
    )
    same_phrase = Window.partitionBy("route", "other")
    same_route = Window.partitionBy("route")
    counted = F.col("state").isin(ALONE, SHARED)
    place = F.struct("key", "start")
    return (
        parsed.repartition("route")
        .withColumn("first", F.min(F.when(counted, place)).over(same_phrase))
        .withColumn("others", F.max(F.col("state") == NOTE).over(same_route) | (F.min("other").over(same_route) != F.max("other").over(same_route)))
        .filter(F.col("state") != NOTE)
        .withColumn("edge", counted & (place == F.col("first")))
        .filter(~F.col("edge") | F.col("others") | (F.col("state") == SHARED))
        .select(
            "key",
            F.when(F.col("state") == ALONE, F.col("route")).otherwise(F.col("other")).alias("trigger"),
            "start",
            (F.col("start") + F.col("more")).alias("stop"),
            "edge",
        )
    )


def equal_strings(phrases: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A class number for each string of `length` bytes in the phrases, with its phrase and its start there.

    Suffixes are ranked by their first 8 bytes, then by pairs of ranks twice as deep each time, as when a
    suffix array is built; two strings are equal when their ranks at full depth are.
    """
    sizes = np.array([len(phrase) for phrase in phrases])
    data = np.frombuffer(b"".join(phrases) + bytes(length), dtype=np.uint8).astype(np.uint64)
    rank, depth = data, 1
    while depth < 8:
        rank = (rank[:-depth] << np.uint64(8 * depth)) | rank[depth:]
        depth *= 2
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while depth < length:
        step = min(depth, length - depth)
        rank = np.unique((rank[:-step] << np.uint64(32)) | rank[step:], return_inverse=True)[1].astype(np.uint64)
        depth += step
    n = sizes - length + 1
    phrase = np.repeat(np.arange(len(phrases)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return rank[(np.cumsum(sizes) - sizes)[phrase] + start], phrase, start


def _whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Batches sorted by a column, cut between its values only."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        cut = int(held[column].searchsorted(held[column].iloc[-1]))
        if cut:
            yield held.iloc[:cut]
            held = held.iloc[cut:].reset_index(drop=True)
    if held is not None and len(held):
        yield held


def find_edge_repeats(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Strings in edge phrases that occur earlier, as runs of starts (`key`, `start`, `stop`)."""
    common = materialize(edges.groupBy("trigger").count().filter(F.col("count") > COMMON_TRIGGER).select("trigger"))
    if common.isEmpty():
        return compare_phrases(texts, edges, length)
    common = F.broadcast(common)  # at most one row for each `COMMON_TRIGGER` edges
    rare = compare_phrases(texts, edges.join(common, "trigger", "left_anti"), length)
    return rare.unionByName(compare_strings(texts, edges.join(common, "trigger", "left_semi"), length))


def compare_strings(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """`find_edge_repeats` for triggers with any number of phrases.

    A string's earliest place is a minimum, taken in each task first, so no task gets a row for every document that
    holds the string. All other places in the edges are repeats.
    """
    by_text = edges.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("edges"))

    def earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(places: dict[bytes, tuple[int, int, int]]) -> pd.DataFrame:
            return pd.DataFrame([(string, *place) for string, place in places.items()], columns=["string", "key", "edge", "start"])

        places: dict[bytes, tuple[int, int, int]] = {}
        for batch in batches:
            for key, packed, found in batch[["key", "packed", "edges"]].itertuples(index=False):
                data = decompress(packed)
                for edge in found:
                    for i in range(edge["start"], edge["stop"] + 1):
                        string, place = data[i : i + length], (key, edge["start"], i)
                        places[string] = min(places.get(string, place), place)
                    if len(places) > HELD_STRINGS:
                        yield rows(places)
                        places = {}
        yield rows(places)

    first = (
        texts.select("key", "packed").join(by_text, "key")
        .mapInPandas(earliest, "string binary, key long, edge int, start int")
        .groupBy("string").agg(F.min(F.struct("key", "edge", "start")).alias("first"))
        .groupBy(F.col("first.key").alias("key"), F.col("first.edge").alias("start"))
        .agg(F.collect_list("first.start").alias("kept"))
    )
    # What lies between the kept starts of an edge, and between them and its ends, repeats.
    kept = F.coalesce("kept", F.array().cast("array<int>"))
    before = F.sort_array(F.concat(F.array(F.col("start") - 1), kept))
    after = F.sort_array(F.concat(kept, F.array(F.col("stop") + 1)))
    gaps = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("start"), (b - 1).alias("stop")))
    return edges.join(first, ["key", "start"], "left").select("key", F.inline(F.filter(gaps, lambda gap: gap["start"] <= gap["stop"])))


def compare_phrases(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """`find_edge_repeats` for triggers with few phrases: those of a trigger are compared in one place."""
    by_text = edges.groupBy("key").agg(F.collect_list(F.struct("trigger", "start", "stop")).alias("edges"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, packed, found in batch[["key", "packed", "edges"]].itertuples(index=False):
                data = decompress(packed)
                rows += [(edge["trigger"], key, edge["start"], data[edge["start"] : edge["stop"] + length]) for edge in found]
            yield pd.DataFrame(rows, columns=["trigger", "key", "start", "data"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_groups(batches, "trigger"):
            batch = batch.sort_values(["key", "start"])
            rank, phrase, start = equal_strings(batch["data"].tolist(), length)
            again = pd.Series(rank).duplicated().to_numpy()
            keys = batch["key"].to_numpy()[phrase[again]]
            starts = batch["start"].to_numpy()[phrase[again]] + start[again]
            new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)][: len(keys)])
            last = np.r_[new[1:], len(keys)][: len(new)] - 1
            yield pd.DataFrame({"key": keys[new], "start": starts[new], "stop": starts[last]})

    return (
        texts.select("key", "packed").join(by_text, "key")
        .mapInPandas(cut, "trigger long, key long, start int, data binary")
        .repartition("trigger")
        .sortWithinPartitions("trigger")
        .mapInPandas(compare, "key long, start int, stop int")
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """`docs` with `text` cut to what doesn't repeat, plus `kept`, `n_bytes` and `removed`.

    A byte goes if a string of `length` bytes that covers it also starts earlier: in a document with a
    smaller `doc_id`, or further up in the same one. Strings are compared as they are in the input and
    never cross documents. `kept` holds the remaining bytes of the UTF-8 text, `text` the whole characters
    among them, `n_bytes` the length before, and `removed` the removed runs as an array of (start, end), end
    exclusive.

    Every row is kept. A null text counts as empty, and texts under `length` bytes stay whole. Of equal
    texts the first stays. Rows with the same id, or none, are ordered by their text. Existing columns of
    the three names are replaced.
    """
    docs = with_own(docs, "text", "kept", "n_bytes", "removed")
    # Stored, so that each later step reads compressed texts and runs one Python function on them.
    texts = materialize(docs.select(F.col(KEY).alias("key"), "own", compressed("text").alias("packed")))
    found = materialize(find_phrases(texts, length))
    at_edges = find_edge_repeats(texts, found.filter("edge").drop("edge"), length)
    repeats = (
        found.filter("not edge").select("key", "start", "stop").unionByName(at_edges)
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("repeats"))
    )

    @F.pandas_udf("text string, kept binary, n_bytes long, removed array<struct<start: long, end: long>>")
    def remove(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for packed, found in zip(texts, repeats, strict=True):
            data, removed = decompress(packed), []
            for run in found if found is not None else ():
                start, end = run["start"], run["stop"] + length
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(end, removed[-1][1])
                else:
                    removed.append([start, end])
            edges = [0, *(edge for run in removed for edge in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((kept.decode(errors="ignore"), kept, len(data), [{"start": a, "end": b} for a, b in removed]))
        return pd.DataFrame(rows, columns=["text", "kept", "n_bytes", "removed"])

    return texts.join(repeats, "key", "left").select("own", remove("packed", "repeats").alias("left")).select("own.*", "left.*")
