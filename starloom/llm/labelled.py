"""Bounded samples of labelled documents for fitting classifiers, and model measures."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int
) -> DataFrame:
    """Texts with a ``label`` (0 or 1) and a ``weight``: at most ``per_class`` documents of each class.

    Fold ``held_out`` and rows without an id or a label are left out.  Sampled rows are picked by
    a hash of the id, whatever the table's order, and weigh as many rows as they stand for.
    """
    usable = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out)
    ).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    parts = [
        usable.filter(F.col("label") == k)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        .withColumn("weight", F.lit(n / min(n, per_class)))
        for k, n in sorted(counts.items())
    ]
    if not parts:
        return documents.select("text", F.lit(0).alias("label"), F.lit(1.0).alias("weight")).limit(0)
    picked = parts[0]
    for part in parts[1:]:
        picked = picked.unionByName(part)
    # At most 2 * per_class rows of three numbers, so the broadcast is bounded.
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label", "weight")


def ranking_quality(labels: np.ndarray, scores: np.ndarray) -> float:
    """Chance that a random row of label 1 scores above a random row of label 0 (ties count half)."""
    order, ranks = np.unique(scores, return_inverse=True)
    counts = np.bincount(ranks, minlength=len(order))
    mean_rank = np.cumsum(counts) - (counts - 1) / 2
    ones = labels == 1
    n1, n0 = ones.sum(), (~ones).sum()
    return float((mean_rank[ranks][ones].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)) if n1 and n0 else float("nan")
