"""Exact k-means on whole numbers, with zone maps along a Hilbert curve.

Vectors are put in the order of a Hilbert curve through all their dimensions and cut into blocks, each with the
smallest box around its vectors. How near and how far a centroid can be from any point of the box bounds its distance
to every vector inside: a centroid that is always farther than another one needs no comparison in that block. The
others, the block's candidates, are compared exactly with all of its vectors at once.

Everything is computed on integers, so the result is the same however the work is spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeflow.session import materialize

#: Vectors in a block.
BLOCK = 256

#: Bits of each dimension that the curve follows.
CURVE_BITS = 3

#: Whole numbers beyond this could overflow a squared distance of 64 bits.
LARGEST = 2**26

#: Up to here, products of floating-point vectors are exact.
EXACT_FLOAT = 2**21


def curve_places(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Where cells (rows of coordinates under 2**bits) lie on a Hilbert curve, as byte strings that sort so.

    Works from the coarsest bit to the finest: what lies in the upper half of a dimension is mirrored, what lies in
    the lower half swaps this dimension with the first one, so that the curve leaves each cell next to where it enters
    the following one. A Gray code over the dimensions then gives the order.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for k in range(len(x)):
            upper = (x[k] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[k] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)])
    packed = np.packbits(planes.transpose(2, 0, 1).reshape(cells.shape[0], -1).astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def distance_bounds(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance from each centroid to the nearest and to the farthest point of a box."""
    near = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    far = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return (near**2).sum(axis=1), (far**2).sum(axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box."""
    near, far = distance_bounds(low, high, centroids)
    return np.flatnonzero(near <= far.min())


def squared_distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of both."""
    if max(np.abs(values).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT_FLOAT:
        products = (values.astype(float) @ centroids.T.astype(float)).astype(np.int64)
    else:
        products = values @ centroids.T
    return (values**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * products


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """`vec_id` and `v`, the components times `scale`, rounded down; other vectors than `dimensions` finite numbers are left out."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.filter((F.size("embedding") == dimensions) & usable).select("vec_id", scaled.cast("array<long>").alias("v"))


def build_blocks(whole: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of vectors that lie together on the curve: `ids`, `values`, and the box from `low` to `high`, as raw integers."""
    low, high = whole.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch["v"])
                yield batch.assign(place=curve_places((values - low << CURVE_BITS) // (high - low + 1)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch[start : start + BLOCK]
                values = np.stack(part["v"])
                raw = values.tobytes(), values.min(axis=0).tobytes(), values.max(axis=0).tobytes()
                ids = [None if pd.isna(i) else int(i) for i in part["vec_id"]]
                yield pd.DataFrame([(ids, *raw)], columns=["ids", "values", "low", "high"])

    kind = dict(whole.dtypes)["vec_id"]
    return (
        whole.mapInPandas(place, f"vec_id {kind}, v array<long>, place binary")
        .repartitionByRange("place", "vec_id")  # the id spreads equal vectors
        .sortWithinPartitions("place", "vec_id")
        .mapInPandas(cut, "ids array<long>, values binary, low binary, high binary")
    )


def _nearest(batch: pd.DataFrame, centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: ids, values, and the numbers and squared distances of the nearest centroids; of equally near ones the first."""
    for ids, *raw in batch[["ids", "values", "low", "high"]].itertuples(index=False):
        values, low, high = (np.frombuffer(data, dtype=np.int64).reshape(-1, centroids.shape[1]) for data in raw)
        possible = candidates(low, high, centroids)
        distances = squared_distances(values, centroids[possible])
        yield ids, values, possible[distances.argmin(axis=1)], distances.min(axis=1)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each is the mean of the vectors nearest to it, rounded down; without any it stays."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros_like(centroids), np.zeros(k, dtype=np.int64)
        for batch in batches:
            for _, values, nearest, _ in _nearest(batch, centroids):
                np.add.at(total, nearest, values)
                n += np.bincount(nearest, minlength=k)
        yield pd.DataFrame({"cluster": range(k), "n": n, "total": list(total)})[n > 0]

    parts = blocks.mapInPandas(sums, "cluster int, n long, total array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.col("total")[d]) for d in range(dimensions))).collect()  # one row a cluster
    new = centroids.copy()
    for cluster, n, *total in totals:
        new[cluster] = np.array(total) // n
    return new


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """`vec_id`, `cluster` and squared `distance` of each vector, with `cluster_inertia`, `inertia` and `centroid_sha256`.

    Components count as whole numbers: `scale` times as large, rounded down. The first centroids are the `k` vectors
    whose `seed:vec_id` has the smallest SHA-256; then `rounds` times every vector goes to its nearest centroid and
    every centroid to the mean of its vectors, rounded down. Distances summed over a cluster are its inertia, the sum
    over all is `inertia`; the digest is that of the centroid's components, joined by commas.

    Vectors that are null, have another length, or components that are null, not finite or beyond 2**26 after scaling are
    left out. Rows with the same id, or none, count each; with fewer than `k` vectors there are fewer clusters, without any
    there is no row. Other columns are ignored.
    """
    whole = whole_vectors(vectors, dimensions, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(digest, "v").limit(k).select("v").collect()
    spark = vectors.sparkSession
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([row["v"] for row in first], dtype=np.int64)
    blocks = materialize(build_blocks(whole, dimensions))
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, _, nearest, distance in _nearest(batch, centroids):
                yield pd.DataFrame({"vec_id": pd.array(ids, dtype="Int64"), "cluster": nearest, "distance": distance})

    assigned = materialize(blocks.mapInPandas(assign, "vec_id long, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row a cluster
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    about = spark.createDataFrame(
        [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select(*(field.split()[0] for field in result.split(", ")))
