"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Each of ``PROJECTIONS`` random lines has one sorted array of the vectors' positions on it.  A query
opens a window around its own position on every line and widens all windows step by step (virtual
rehashing: no table is built anew).  A vector that lies in enough windows at once has collided often
enough to be verified by its true inner product.  Widening stops once ``VERIFIED_SHARE`` of a block, and
``VERIFIED_PER_RESULT`` vectors for each neighbour wanted, are verified.  The number of lines decides how well
collisions tell near vectors from others.  Verifying is cheap beside counting, so few lines and many
verified vectors give the same recall in a third of the time of many lines.

Vectors gain one component that gives all of them the same length, so that the largest inner product is
the smallest distance.  Vectors and queries meet in blocks of bounded size, every query with every
block, and the best of all blocks are merged.

Vectors that are null, zero, or hold a null or non-finite component take no part, nor do rows without
an id.  Vectors are compared only with those of the same number of components.  Equal scores go to the
smaller id.  With fewer than ``k`` candidates all are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
#: A vector in this share of the windows is verified.
COLLISIONS = 0.75
WIDENING = 1.06
VERIFIED_SHARE = 0.4
#: Keeps small blocks from being cut short.
VERIFIED_PER_RESULT = 10
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, length: float) -> None:
        self.vectors = vectors
        rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
        self.lines = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        placed = (vectors @ self.lines[:-1] + rest[:, None] * self.lines[-1]).T.copy()
        order = np.argsort(placed, axis=1, kind="stable")
        # Place of every vector on each line, in the smallest type that holds it.
        self.places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=self.places.dtype)[None], axis=1)
        placed.sort(axis=1)
        self.sorted = placed
        self.length = length
        self.width = 0.5 * length

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Rows that collide with ``query`` often enough, at least ``least`` of them if there are."""
        n = len(self.vectors)
        if least >= n:
            return np.arange(n)
        centre = query @ self.lines[:-1] * (self.length / np.linalg.norm(query))
        needed = int(COLLISIONS * PROJECTIONS)
        # Queries of a block need similar windows, so each starts a little below the last one's.
        width = self.width / WIDENING
        while True:
            low = [s.searchsorted(c - width) for s, c in zip(self.sorted, centre, strict=True)]
            high = [s.searchsorted(c + width, "right") for s, c in zip(self.sorted, centre, strict=True)]
            # Windows hold most of a block, so comparing all places costs less than gathering what lies inside.
            low, high = (np.array(x, self.places.dtype)[:, None] for x in (low, high))
            inside = (self.places >= low) & (self.places < high)
            found = np.flatnonzero(inside.sum(axis=0, dtype=np.min_scalar_type(PROJECTIONS)) >= needed)
            if len(found) >= least:
                self.width = width
                return found
            width *= WIDENING


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` largest inner products found.

    Both inputs hold ``vec_id`` and ``embedding``.  A query's own id is no candidate.
    """
    finite = "vec_id is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> coalesce(abs(x) < double('inf'), false) and not isnan(x))"
    embeddings, queries = (
        x.select("vec_id", "embedding").filter(finite).withColumn("size", F.size("embedding")) for x in (embeddings, queries)
    )
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    known = embeddings.agg(F.count("*"), F.max(norm)).first()
    length = float(np.sqrt(known[1] or 1.0))
    blocks = -(-known[0] // VECTORS_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))
        )

    def search(vectors: pa.Table, wanted: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(wanted):
            ids = vectors["vec_id"].to_numpy()
            index = ProjectionIndex(_matrix(vectors["embedding"]), length)
            least = 1 + max(k + int(VERIFIED_SHARE * len(ids)), VERIFIED_PER_RESULT * k)
            for query_id, query in zip(wanted["vec_id"].to_numpy(), _matrix(wanted["embedding"]), strict=True):
                rows = index.candidates(query, least)
                rows = rows[ids[rows] != query_id]
                if len(rows) > k:
                    rough = index.vectors[rows] @ query
                    rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9 * length**2]
                # Summed row by row, so that equal vectors get equal scores.
                scores = (index.vectors[rows] * query).sum(axis=1)
                best = np.lexsort((ids[rows], -scores))[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[rows[best]])
                found["score"].append(scores[best])
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(x) if x else [], kinds[c]) for c, x in found.items()})

    keys = ["size", "block", "query_block"]
    left = dealt(embeddings, "block", blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "block", blocks)
    left, right = (x.repartition(blocks * query_blocks, *keys) for x in (left, right))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
