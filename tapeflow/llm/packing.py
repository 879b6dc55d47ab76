"""Pack tokenised documents into training sequences of a fixed length, with almost no padding.

How documents are combined depends on their lengths alone, and there are at most `capacity`
different ones. So Spark counts the lengths, the driver plans on that small histogram, and Spark
then gives every piece its place from its rank among the pieces of equal length.

The plan follows the linear grouping scheme for bin packing: large lengths are rounded up to the
longest of their equal-sized group, combinations of those few sizes are chosen to fill a sequence
best, the real lengths take the rounded ones' places, and small pieces go to the fullest sequence
that still has room for them.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tapeflow.llm.bpe import Codec
from tapeflow.session import materialize

#: Number of equal-sized groups that large lengths are rounded up in.
GROUPS = 64


class Run(NamedTuple):
    """`n` sequences that hold pieces of the same lengths."""

    n: int
    lengths: tuple[int, ...]


def cut_documents(docs: DataFrame, rank_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise `text`, add `end_id`, and cut what is longer than `capacity` into pieces.

    Returns `doc_id`, `piece` (from 0), `start` (the document's ids before it), `length` and `ids`
    (little-endian unsigned 32-bit). All pieces but a document's first are exactly `capacity` long.
    A null or empty text is one piece with the end id alone; repeated rows are cut once each.
    """
    with open(rank_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file of about 1 MB

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, end = Codec(shared.value), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = codec.encode(text) + end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [
                    (doc_id, k, start, stop - start, ids[4 * start : 4 * stop])
                    for k, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False))
                ]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def _fill(filled: int, sizes: np.ndarray, left: np.ndarray, capacity: int, pairs: bool) -> list[int]:
    """Indexes of the sizes that go beside what is `filled`: each time the largest that fits, or the two that fill best."""
    left, chosen = left.copy(), []
    while True:
        usable = np.flatnonzero((left > 0) & (sizes <= capacity - filled))
        if not len(usable):
            return chosen
        size = sizes[usable]
        now = [int(usable[size.argmax()])]
        if pairs:
            both = size[:, None] + size[None, :]
            both[both > capacity - filled] = 0
            both[np.diag_indices(len(size))] *= left[usable] > 1
            if both.max() > size.max():
                now = [int(usable[i]) for i in np.unravel_index(both.argmax(), both.shape)]
        np.subtract.at(left, now, 1)
        filled += int(sizes[now].sum())
        chosen += now


def _pack_large(counts: dict[int, int], capacity: int, groups: int, pairs: bool) -> list[Run]:
    """Combine rounded-up lengths into sequences, then put the real lengths in their places."""
    total = sum(counts.values())
    if not total:
        return []
    per_group = -(-total // groups)
    pools: list[list[list[int]]] = []  # for each group, [length, pieces left], longest first
    space = 0
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            if not space:
                pools.append([])
                space = per_group
            take = min(n, space)
            pools[-1].append([length, take])
            n -= take
            space -= take
    sizes = np.array([pool[0][0] for pool in pools])
    left = np.array([sum(n for _, n in pool) for pool in pools])
    runs = []
    while left.any():
        first = int(np.flatnonzero(left)[0])  # the largest size that is left
        left[first] -= 1
        slots = [first, *_fill(int(sizes[first]), sizes, left, capacity, pairs)]
        left[first] += 1
        need = np.bincount(slots, minlength=len(sizes))
        used = np.flatnonzero(need)
        repeat = int((left[used] // need[used]).min())
        left -= repeat * need
        while repeat:
            # As many equal sequences as the pieces at the head of each pool allow.
            now = {g: pools[g][0] for g in used.tolist()}
            n = min(repeat, *(head[1] // int(need[g]) for g, head in now.items()))
            if n:
                lengths = [now[g][0] for g in slots]
                for g, head in now.items():
                    head[1] -= n * int(need[g])
            else:  # a sequence whose pieces of one group differ in length
                n, lengths = 1, []
                for g in slots:
                    while not pools[g][0][1]:
                        pools[g].pop(0)
                    lengths.append(pools[g][0][0])
                    pools[g][0][1] -= 1
            for g in used.tolist():
                while pools[g] and not pools[g][0][1]:
                    pools[g].pop(0)
            runs.append(Run(n, tuple(lengths)))
            repeat -= n
    return runs


def _add_small(runs: list[Run], counts: dict[int, int], capacity: int) -> list[Run]:
    """Best fit: each small piece, longest first, goes to the fullest sequence that has room for it."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for run in runs:
        by_room[capacity - sum(run.lengths)].append(run)
    rooms = sorted(by_room)

    def put(run: Run) -> None:
        room = capacity - sum(run.lengths)
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append(run)

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                full, rest = divmod(n, fit)
                if full:
                    put(Run(full, (length,) * fit))
                if rest:
                    put(Run(1, (length,) * rest))
                break
            room = rooms[at]
            run = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            each = min(room // length, -(-n // run.n))  # as many in every sequence of the run as it takes
            take = min(run.n, n // each)
            put(Run(take, run.lengths + (length,) * each))
            if take < run.n:
                put(Run(run.n - take, run.lengths))
            n -= take * each
    return [run for runs in by_room.values() for run in runs]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Run]:
    """Runs of sequences that hold `counts[length]` pieces of each length, none above `capacity`.

    The histogram is small, so several roundings and ways to combine sizes are tried; the plan with
    the fewest sequences counts.
    """
    small = {length: n for length, n in counts.items() if length <= capacity // 4}
    large = {length: n for length, n in counts.items() if length not in small}
    plans = (
        _add_small(_pack_large(large, capacity, number, pairs), small, capacity)
        for number, pairs in ((groups, False), (groups, True), (4 * groups, False), (4 * groups, True), (16 * groups, False))
    )
    return min(plans, key=lambda runs: sum(run.n for run in runs))


def _places(runs: list[Run]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, pieces in each sequence, offset of the first)."""
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranked: dict[int, int] = defaultdict(int)
    sequence = 0
    for n, lengths in runs:
        offset = 0
        for length in sorted(set(lengths)):
            each = lengths.count(length)
            places[length].append((ranked[length], sequence, each, offset))
            ranked[length] += n * each
            offset += each * length
        sequence += n
    return {length: np.array(rows) for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: int, groups: int = GROUPS) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, whose `length` column is 1 to `capacity`.

    Every row gets a place, repeated rows and null ids included; the pieces of a sequence follow each
    other without gaps from offset 0. An empty table gives an empty result. Existing columns of the
    two names are replaced. The driver sees one count for each length, and for each partition and
    length in it; rows sorted by length make those about as many as partitions and lengths together.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    spread = F.xxhash64(*[c for c, kind in pieces.dtypes if kind != "void"])  # splits a length that most pieces have
    by_length = materialize(pieces.repartitionByRange("length", spread))
    held = by_length.groupBy(F.spark_partition_id().alias("part"), "length").count().collect()
    counts: dict[int, int] = defaultdict(int)
    first_rank: dict[int, dict[int, int]] = defaultdict(dict)
    for part, length, n in sorted(held):
        first_rank[part][length] = counts[length]
        counts[length] += n
    shared = pieces.sparkSession.sparkContext.broadcast((dict(first_rank), _places(plan_sequences(counts, capacity, groups))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ranks, places = shared.value
        seen = dict(ranks.get(TaskContext.get().partitionId(), {}))
        for batch in batches:
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for length, at in batch.groupby("length").indices.items():
                rank = seen[length] + np.arange(len(at))
                seen[length] += len(at)
                rows = places[length]
                row = rows[np.searchsorted(rows[:, 0], rank, side="right") - 1]
                within = rank - row[:, 0]
                sequence[at] = row[:, 1] + within // row[:, 2]
                offset[at] = row[:, 3] + within % row[:, 2] * length
            yield batch.assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in by_length.dtypes)
    return by_length.mapInPandas(place, f"{schema}, sequence_id long, offset long")


@F.pandas_udf(BinaryType())
def _compressed(values: pd.Series) -> pd.Series:
    compressor = zstandard.ZstdCompressor(level=3)
    return pd.Series([compressor.compress(value) for value in values], dtype=object)


@F.pandas_udf(BinaryType())
def _decompressed(values: pd.Series) -> pd.Series:
    return pd.Series([zstandard.decompress(value) for value in values], dtype=object)


def pack_with_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """As `pack`, for pieces that carry their `ids`: these are stored and moved under zstd, at about a third of their size."""
    packed = pack(pieces.withColumn("ids", _compressed("ids")), capacity)
    return packed.withColumn("ids", _decompressed("ids"))
