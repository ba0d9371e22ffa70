"""Exact centroid clustering with a pivot table (LAESA).

Vectors become whole numbers, so that every distance and mean is exact and a run can be repeated bit by bit.  The distances
of each vector to a few fixed pivots are computed once and stored beside it.  In every round, the triangle
inequality bounds the distance to each centroid from below by the difference of their distances to a pivot.
The centroid with the smallest bound is measured first; only centroids whose bound does not exceed that
distance are measured too.

Each task sums its vectors per cluster, so only one row per task and cluster is shuffled, and the driver sees
``n_clusters`` rows a round.

Vectors that are null, of another size than ``size``, or hold a null or non-finite component take no part.  The
first centroids are the vectors with the smallest hash of their id; a vector without an id can't be one, but is
clustered.  Of rows that share an id, the smaller vector goes first.  Equal distances go to the smaller
cluster number.  With fewer vectors than clusters, each is a centroid.  Components are limited to 2 ** 20 after scaling,
so that squared distances fit 64 bits; sums of distances beyond 64 bits are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import stage

N_PIVOTS = 8
LIMIT = 1 << 20
#: Covers the rounding of square roots of whole numbers below 2 ** 63.
_SLACK = 1e-3
TOTALS = "cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """(``vec_id``, ``x``): components times ``scale``, rounded down."""
    usable = "size(embedding) = {0} and forall(embedding, x -> coalesce(abs(x) < double('inf') and not isnan(x), false))"

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int")

    return embeddings.filter(usable.format(size)).select("vec_id", F.transform("embedding", whole).alias("x"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of two whole-number arrays, row by row, exactly."""
    apart = vectors.astype(np.int64) - others
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector and the squared distance to it."""
    n = len(vectors)
    between = np.sqrt([squared_distances(pivots, c) for c in centroids])
    bounds = np.zeros((n, len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - between[None, :, p]), out=bounds)
    best = bounds.argmin(axis=1)
    first = best.copy()
    least = squared_distances(vectors, centroids[best])
    reach = np.sqrt(least) + _SLACK
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, c] <= reach) & (first != c))
        found = squared_distances(vectors[rows], centroid)
        closer = (found < least[rows]) | ((found == least[rows]) & (c < best[rows]))
        best[rows[closer]], least[rows[closer]] = c, found[closer]
    return best, least


def _with_pivots(vectors: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    """``vectors`` with ``to_pivots``: the distance to every pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            far = np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1))
            offsets = np.arange(0, far.size + 1, len(pivots), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(far.ravel()))], ["vec_id", "x", "to_pivots"]
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, x array<int>, to_pivots array<double>")


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = _matrix(batch.column("x"), centroids.shape[1])
    return x, *nearest_centroids(x, _matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            x, best, _ = _assigned(batch, centroids, pivots)
            np.add.at(totals, best, np.column_stack([x, np.ones(len(x), np.int64)]))
        seen = np.flatnonzero(totals[:, -1])
        columns = [pa.array(seen), *(pa.array(c) for c in totals[seen].T.copy())]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", *(f"s{i}" for i in range(size + 1))])

    names = [f"s{i}" for i in range(size + 1)]
    sums = table.drop("vec_id").mapInArrow(run, "cluster long, " + ", ".join(f"{n} long" for n in names))
    moved = centroids.copy()
    for row in sums.groupBy("cluster").agg(*[F.sum(n) for n in names]).collect():
        moved[row[0]] = [total // row[-1] for total in row[1:-1]]
    return moved


def cluster_vectors(
    embeddings: DataFrame, n_clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: str = "1"
) -> DataFrame:
    """(``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``) per vector used.

    Distances are squared.  The inertia is their sum, over the cluster and over all vectors.
    """
    vectors = whole_vectors(embeddings, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.filter("vec_id is not null").orderBy(order, "x").select("x").limit(n_clusters).collect()
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    columns = f"vec_id {kind}, cluster int, distance long"
    if not chosen:
        return embeddings.sparkSession.createDataFrame([], f"{columns}, {TOTALS}")
    centroids = np.array([r.x for r in chosen], np.int64)
    pivots = centroids[:N_PIVOTS]
    table = stage(_with_pivots(vectors, pivots, size), "pivot-table")
    centroids = reduce(lambda c, _: _moved(table, c, pivots), range(rounds), centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, least = _assigned(batch, centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(least)], ["vec_id", "cluster", "distance"]
            )

    placed = stage(table.mapInArrow(run, columns), "clusters")
    sums = dict(placed.groupBy("cluster").agg(F.try_sum("distance")).collect())
    inertia = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    known = [
        (c, total, inertia, sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, total in sums.items()
    ]
    # One row per cluster.
    known = embeddings.sparkSession.createDataFrame(known, f"cluster int, {TOTALS}")
    return placed.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", *known.columns[1:])
