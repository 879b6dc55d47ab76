"""Ranked lexical search over documents with Block-Max MaxScore.

The index consists of segments, each an inverted index of some thousand documents in one row. A segment keeps
its posting lists in compressed blocks, and for every list and every block the largest weight that a document
in it has. A search visits the segments where they are stored:

- The lists that together can't lift a document over the scores found so far are non-essential. Only documents
  in the other, essential lists are candidates.
- The largest weight of a block tells whether a non-essential list can still lift a candidate. If not, the
  candidate goes before the block is decompressed.
- Each task keeps the best documents of all its segments, and the tasks' lists are merged.

The results are exact, whatever is skipped.
"""

from __future__ import annotations

import heapq
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from tapeflow.llm.ordered import KEY, with_key
from tapeflow.session import materialize, new_work_dir

#: A segment closes when it holds this many bytes of text or documents; a longer text is a segment of its own.
SEGMENT_BYTES, SEGMENT_DOCS = 8_000_000, 60_000

#: Documents in a block of a posting list.
BLOCK = 128

#: Query terms that are sent to the tasks at a time.
TERMS_AT_A_TIME = 500_000

#: Bytes of a long text that are cut into terms at a time.
PIECE = 4_000_000

#: Of each byte of UTF-8, what it counts as: ASCII letters in lower case, digits and all beyond ASCII make up terms.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

SEGMENT = (
    "n_docs long, terms array<string>, docs_with array<int>, keys binary, lengths binary, peaks binary,"
    " block_first binary, block_last binary, block_peak binary, gaps binary, gap_width binary, counts binary, count_width binary"
)


def count_terms(text: str | None) -> Counter[bytes]:
    """How often each term occurs in the whole text."""
    data, found, at = (text or "").encode().translate(LETTERS), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        found.update(data[at:end].split())
        at = end
    return found


def _length(text: str | None) -> int:
    data = np.frombuffer((text or "").encode().translate(LETTERS), dtype=np.uint8) != 32
    return int(np.count_nonzero(data[1:] & ~data[:-1])) + int(data[:1].sum())


@F.pandas_udf(LongType())
def n_terms(texts: pd.Series) -> pd.Series:
    """Number of terms in each text, repeated ones included."""
    return pd.Series([_length(text) for text in texts], dtype="int64")


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term that occurs `count` times adds to a document's score, before the term's own weight."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


def pack(values: np.ndarray, first: np.ndarray) -> tuple[bytes, bytes]:
    """Values in blocks that start at `first`, each block with as few bytes a value (1, 2 or 4) as it can; and these widths."""
    if not len(values):
        return bytes(4), b""
    largest = np.maximum.reduceat(values, first)
    width = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))
    each = np.repeat(width, np.diff(np.r_[first, len(values)]))
    at = np.cumsum(each) - each
    data = np.zeros(int(each.sum()) + 4, dtype=np.uint8)
    for k in range(4):
        wide = each > k
        data[at[wide] + k] = values[wide] >> (8 * k) & 255
    return data.tobytes(), width.astype(np.uint8).tobytes()


class Packed:
    """Reads values of chosen blocks back from what `pack` wrote."""

    def __init__(self, data: bytes, width: bytes, sizes: np.ndarray) -> None:
        self.data, self.width, self.sizes = np.frombuffer(data, np.uint8), np.frombuffer(width, np.uint8).astype(np.int64), sizes
        self.start = np.cumsum(self.width * sizes) - self.width * sizes

    def read(self, blocks: np.ndarray) -> np.ndarray:
        sizes, width = self.sizes[blocks], self.width[blocks]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        each = np.repeat(width, sizes)
        at = np.repeat(self.start[blocks], sizes) + within * each
        values = self.data[at].astype(np.int64)
        for k in range(1, int(width.max(initial=1))):
            values |= np.where(each > k, self.data[at + k].astype(np.int64) << (8 * k), 0)
        return values


def _segment(keys: array, lengths: array, n_lists: array, lists: array, counts: array, terms: list[bytes]) -> tuple:
    """One row of the index. `lists` and `counts` run over the documents, `n_lists` entries for each."""
    order = np.argsort(np.array(keys, dtype=np.int64), kind="stable")
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.arange(len(keys))
    length = np.array(lengths, dtype=np.int64)[order]
    listed, doc = np.array(lists, dtype=np.int64), np.repeat(place, n_lists)
    by_list = np.argsort(listed * len(keys) + doc)
    listed, doc, count = listed[by_list], doc[by_list], np.array(counts, dtype=np.int64)[by_list]
    sizes = np.bincount(listed, minlength=len(terms))
    start = np.cumsum(sizes) - sizes
    n_blocks = -(-sizes // BLOCK)
    number = np.arange(n_blocks.sum()) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    first = np.repeat(start, n_blocks) + BLOCK * number
    weight = impact(count, length[doc])
    gap = np.diff(doc, prepend=0)
    gap[first] = 0
    raw = lambda values: values.astype(np.int32).tobytes()
    return (
        len(keys), [term.decode() for term in terms], sizes.astype(np.int32),
        np.array(keys, dtype=np.int64)[order].tobytes(), length.tobytes(), raw(np.maximum.reduceat(weight, start)),
        raw(doc[first]), raw(doc[np.r_[first[1:], len(doc)] - 1]), raw(np.maximum.reduceat(weight, first)), *pack(gap, first), *pack(count, first),
    )


def _segments(n_docs: int, n_all: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def row() -> pd.DataFrame:
            return pd.DataFrame([_segment(*columns, list(numbers))], columns=[field.split()[0] for field in SEGMENT.split(", ")])

        def empty() -> tuple[array, ...]:
            return tuple(array(kind) for kind in "qqiii")

        columns, numbers, size = empty(), defaultdict(lambda: len(numbers)), 0
        for batch in batches:
            for key, text in batch[[KEY, "text"]].itertuples(index=False):
                found = count_terms(text)
                if not found:
                    continue
                if columns[0] and (size + len(text) > SEGMENT_BYTES or len(columns[0]) == SEGMENT_DOCS):
                    yield row()
                    columns, size = empty(), 0
                    numbers = defaultdict(lambda: len(numbers))
                keys, lengths, n_lists, lists, counts = columns
                keys.append(key)
                lengths.append(10 + 90 * found.total() * n_docs // n_all)
                n_lists.append(len(found))
                lists.extend(map(numbers.__getitem__, found))
                counts.extend(found.values())
                size += len(text)
        if columns[0]:
            yield row()

    return build


def build_index(docs: DataFrame) -> DataFrame:
    """The segments of an index over `docs` (with `_key` and `text`), as a table that can be stored and searched again.

    A document's length counts relative to the mean of all documents, so these are counted first.
    """
    total = docs.select(n_terms("text").alias("n")).filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    return docs.select(KEY, "text").mapInPandas(_segments(total[0], total[1] or 1), SEGMENT)


class Segment:
    """A segment that is searched."""

    def __init__(self, row: dict) -> None:
        numbers = lambda name, kind=np.int32: np.frombuffer(row[name], kind).astype(np.int64)
        self.number = {term: k for k, term in enumerate(row["terms"])}
        self.keys, self.lengths, self.peaks = numbers("keys", np.int64), numbers("lengths", np.int64), numbers("peaks")
        self.first, self.last, self.block_peak = numbers("block_first"), numbers("block_last"), numbers("block_peak")
        docs_with = np.asarray(row["docs_with"], dtype=np.int64)
        ends = np.cumsum(-(-docs_with // BLOCK))
        self.blocks = np.r_[0, ends]
        sizes = np.full(int(ends[-1]), BLOCK)
        sizes[ends - 1] = docs_with - BLOCK * (np.diff(self.blocks) - 1)
        self.sizes = sizes
        self.gaps, self.counts = Packed(row["gaps"], row["gap_width"], sizes), Packed(row["counts"], row["count_width"], sizes)

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the blocks and what the term weighs in each."""
        total, sizes = np.cumsum(self.gaps.read(blocks)), self.sizes[blocks]
        before = total[np.cumsum(sizes) - sizes]
        docs = total + np.repeat(self.first[blocks] - before, sizes)
        return docs, impact(self.counts.read(blocks), self.lengths[docs])

    def search(self, query: dict[str, int], best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The `k` best of `best` and this segment's documents, as (score, -key) in descending order."""
        lists = sorted((weight * int(self.peaks[n]), n, weight) for term, weight in query.items() if (n := self.number.get(term)) is not None)
        if not lists:
            return best
        bounds = np.cumsum([bound for bound, _, _ in lists])
        start = 0
        # The first documents give the scores that let the others be skipped.
        for stop in (*(stop for stop in (BLOCK * 4, BLOCK * 32) if stop < len(self.keys)), len(self.keys)):
            least = best[-1][0] if len(best) == k else 1
            essential = int(np.searchsorted(bounds, least))  # lists before it can't reach `least` together
            score = np.zeros(stop - start, dtype=np.int64)
            for _, n, weight in lists[essential:]:
                low, high = self.blocks[n], self.blocks[n + 1]
                from_block = low + np.searchsorted(self.last[low:high], start)
                to_block = low + np.searchsorted(self.first[low:high], stop)
                if from_block < to_block:
                    docs, weights = self.postings(np.arange(from_block, to_block))
                    inside = slice(*np.searchsorted(docs, (start, stop)))
                    score[docs[inside] - start] += weight * weights[inside]
            docs = np.flatnonzero(score)
            score = score[docs]
            docs += start
            for i in range(essential - 1, -1, -1):
                possible = score + bounds[i] >= least
                docs, score = docs[possible], score[possible]
                if not len(docs):
                    break
                self._add(lists[i], int(bounds[i - 1]) if i else 0, docs, score, least)
            found = np.flatnonzero(score >= least)
            if len(found) > k:
                at_least = np.partition(score[found], -k)[-k]
                found = found[score[found] >= at_least]
            best = heapq.nlargest(k, [*best, *zip(score[found].tolist(), (-self.keys[docs[found]]).tolist(), strict=True)])
            start = stop
        return best

    def _add(self, item: tuple[int, int, int], rest: int, docs: np.ndarray, score: np.ndarray, least: int) -> None:
        """Add one list's weights to the scores of those candidates that the block's largest weight may still lift to `least`.

        `rest` is what all lists still to come can add at most. Other candidates get a score of -1.
        """
        _, n, weight = item
        low, high = self.blocks[n], self.blocks[n + 1]
        block = low + np.searchsorted(self.last[low:high], docs)
        inside = block < high
        inside[inside] = self.first[block[inside]] <= docs[inside]
        lift = np.zeros(len(docs), dtype=np.int64)
        lift[inside] = weight * self.block_peak[block[inside]]
        hopeless = score + lift + rest < least
        score[hopeless] = -1 - rest - lift[hopeless]
        wanted = np.flatnonzero(inside & ~hopeless)
        if len(wanted):
            listed, weights = self.postings(np.unique(block[wanted]))
            at = np.searchsorted(listed, docs[wanted]).clip(max=len(listed) - 1)
            score[wanted] += np.where(listed[at] == docs[wanted], weight * weights[at], 0)


@F.pandas_udf(ArrayType(StringType()))
def terms_of(texts: pd.Series) -> pd.Series:
    """The distinct terms of each text."""
    return pd.Series([sorted(term.decode() for term in count_terms(text)) for text in texts], dtype=object)


def weigh_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """For each `_item`, its terms that documents hold, as an array `query` of (term, weight); rare ones weigh more."""
    n_docs = index.agg(F.sum("n_docs")).first()[0] or 0
    asked = items.select("_item", F.explode(terms_of("text")).alias("term"))
    held = index.select(F.explode(F.arrays_zip("terms", "docs_with")).alias("held")).select(F.col("held.terms").alias("term"), "held.docs_with")
    docs_with = held.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs_with").alias("n"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("n") + 1))).cast("long")
    weighed = asked.join(docs_with, "term").select("_item", F.struct("term", weight.alias("weight")).alias("term"))
    return weighed.filter("term.weight > 0").groupBy("_item").agg(F.collect_list("term").alias("query"))


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best documents for each row of `items` (with `_item` and `text`): `_item`, `rank`, `_key` and `score`.

    The index is read in full for every `TERMS_AT_A_TIME` terms of the items, however many items there are.
    """
    spark = index.sparkSession
    weighed = materialize(weigh_terms(index, items))
    n_parts = -(-(weighed.agg(F.sum(F.size("query"))).first()[0] or 0) // TERMS_AT_A_TIME)
    found = spark.createDataFrame([], "_item long, score long, _key long")
    for part in range(n_parts):
        rows = weighed.filter(F.pmod(F.xxhash64("_item"), F.lit(n_parts)) == part).collect()
        queries = spark.sparkContext.broadcast({item: {term: weight for term, weight in query} for item, query in rows})

        def best_here(segments: Iterator[pd.DataFrame], queries=queries) -> Iterator[pd.DataFrame]:
            best: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for batch in segments:
                for row in batch.to_dict("records"):
                    segment = Segment(row)
                    for item, query in queries.value.items():
                        best[item] = segment.search(query, best[item], k)
            rows = [(item, score, -key) for item, found in best.items() for score, key in found]
            yield pd.DataFrame(rows, columns=["_item", "score", "_key"], dtype="int64")

        found = found.unionByName(index.mapInPandas(best_here, "_item long, score long, _key long"))
    order = Window.partitionBy("_item").orderBy(F.desc("score"), "_key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For each row of `items` (`item_id`, `text`), the `k` documents that match its text best.

    Returns `item_id`, `rank` (from 1), `doc_id` and `score`. Terms are runs of ASCII letters in lower case, digits
    and all characters beyond ASCII. A term counts once in an item; in a document it weighs more the more often it
    occurs and the shorter the document is, and rare terms weigh more than frequent ones. Documents with equal
    scores are in order of `doc_id`.

    An item gets fewer rows, or none, if fewer documents have a score above 0. Documents and items with null or empty
    texts match nothing. Rows that share an id, or have none, are ranked each on their own; other columns are ignored.
    """
    docs = with_key(docs.select("doc_id", "text"))
    items = materialize(items.select("item_id", "text").withColumn("_item", F.monotonically_increasing_id()))
    folder = new_work_dir(docs.sparkSession, "search-index")
    build_index(docs).write.parquet(folder)
    found = search(docs.sparkSession.read.parquet(folder), items, k)
    return (
        found.join(docs.select(KEY, "doc_id"), KEY).join(items.select("_item", "item_id"), "_item")
        .select("item_id", "rank", "doc_id", "score")
    )
