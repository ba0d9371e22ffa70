"""Document quality classifier: averaged subword embeddings with a softmax output.

Every word and every run of four bytes hashes to a learned vector.  A document is the mean of its
vectors, and a softmax layer turns that mean into class probabilities.  A word that repeats its
predecessor also has a vector for the repetition itself.  Training is stochastic gradient descent
in numpy on a bounded sample of labelled documents; scoring runs in Arrow batches over whole texts.

Null, empty and blank texts have no vectors, so they get the score of the output layer's bias.
Repeated rows and rows without an id are scored like any other; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.hashing import WHITE_SPACE, byte_table, hash_words, text_bytes
from starloom.llm.labelled import labelled_sample

BUCKET_BITS = 17
GRAM_BYTES = 4
#: At most this many labelled documents of each class are used to fit the model.
SAMPLE_PER_CLASS = 3000
_SLICE_BYTES = 1 << 21


class QualityModel(NamedTuple):
    """Output weight of each hashed vector (embedding times softmax difference), and the bias."""

    weights: np.ndarray
    bias: float


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of all features and the number of the text that each belongs to."""
    shift = np.uint64(64 - BUCKET_BITS)
    words = hash_words(column)
    word_text = np.repeat(np.arange(len(column)), np.diff(words.offsets))
    repeats = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (word_text[1:] == word_text[:-1]))
    data, offsets = text_bytes(column)
    gram_text = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    n = max(len(data) - GRAM_BYTES + 1, 0)
    codes = np.zeros(n, np.uint64)
    for i in range(GRAM_BYTES):
        codes |= data[i : n + i].astype(np.uint64) << np.uint64(8 * i)
    inside = gram_text[:n] == gram_text[GRAM_BYTES - 1 :] if n else np.zeros(0, bool)
    # A run of blanks alone says nothing about a text.
    inside &= byte_table(WHITE_SPACE, False)[data[:n]] != 0
    grams = (codes[inside] * np.uint64(0x9E3779B97F4A7C15)) >> shift
    buckets = np.concatenate([words.hashes >> shift, np.zeros(len(repeats), np.uint64), grams]).astype(np.int64)
    return buckets, np.concatenate([word_text, word_text[repeats], gram_text[:n][inside]])


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about ``_SLICE_BYTES`` together; a longer text is a run of its own."""
    _, offsets = text_bytes(column)
    begin = 0
    while begin < len(column):
        end = max(int(np.searchsorted(offsets, offsets[begin] + _SLICE_BYTES, "right")) - 1, begin + 1)
        yield column.slice(begin, end - begin)
        begin = end


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, text in enumerate(batch.column("text")):
            buckets, _ = _buckets(pa.array([text.as_py()], pa.string()))
            found, counts = np.unique(buckets, return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "label": batch.column("label").slice(i, 1),
                    "weight": batch.column("weight").slice(i, 1),
                    "buckets": pa.array([found.astype(np.int32).tobytes()]),
                    "counts": pa.array([(counts / max(counts.sum(), 1)).astype(np.float32).tobytes()]),
                }
            )


def fit_quality(sample: DataFrame, dim: int = 8, epochs: int = 6, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Fit on a bounded ``sample`` of ``text``, ``label`` (0 or 1) and ``weight``.

    Without rows, or with one class only, the model scores every text alike.
    """
    rows = sample.mapInArrow(_count_features, "label int, weight double, buckets binary, counts binary").toArrow()
    labels = rows["label"].to_numpy()
    weights = rows["weight"].to_numpy() if len(labels) else np.zeros(0)
    prior = (np.dot(weights, labels) + 1) / (weights.sum() + 2)
    bias = float(np.log(prior / (1 - prior)))
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), bias)
    buckets = [np.frombuffer(x.as_py(), np.int32) for x in rows["buckets"]]
    shares = [np.frombuffer(x.as_py(), np.float32) for x in rows["counts"]]
    del rows
    # Rows of a canonical order, so that the fit does not depend on how Spark returned them.
    order = sorted(range(len(labels)), key=lambda i: (len(buckets[i]), buckets[i].tobytes(), shares[i].tobytes()))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (dim, 1 << BUCKET_BITS)).astype(np.float32)
    output = rng.normal(0, 0.5, (dim, 2)).astype(np.float32)
    intercept = np.array([0.0, bias], np.float32)
    step_weight = weights / weights.mean()
    batch = 16
    for epoch in range(epochs):
        now = rate * (1 - epoch / epochs)
        shuffled = rng.permutation(order)
        for k in range(0, len(shuffled), batch):
            rows_now = [i for i in shuffled[k : k + batch] if len(buckets[i])]
            if not rows_now:
                continue
            index = np.concatenate([buckets[i] for i in rows_now])
            share = np.concatenate([shares[i] for i in rows_now])
            sizes = np.array([len(buckets[i]) for i in rows_now])
            at = np.cumsum(sizes) - sizes
            mean = np.add.reduceat(vectors[:, index] * share, at, axis=1)
            logits = mean.T @ output + intercept
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = chance
            error[np.arange(len(rows_now)), labels[rows_now]] -= 1
            error *= np.minimum(step_weight[rows_now], 10)[:, None] / len(rows_now)
            back = (error @ output.T).astype(np.float32)
            output -= (now * (mean @ error)).astype(np.float32)
            intercept -= (now * 0.1 * error.sum(axis=0)).astype(np.float32)
            # A vector moves by its share of the text, scaled up because each share is small.
            scaled = share * (now * 50)
            for d in range(dim):
                np.subtract.at(vectors[d], index, np.repeat(back[:, d], sizes) * scaled)
    weight = (output[:, 1] - output[:, 0]) @ vectors
    return QualityModel(weight.astype(np.float32), float(intercept[1] - intercept[0]))


def score_texts(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each text."""
    scores = []
    for part in _slices(column):
        buckets, text = _buckets(part)
        total = np.bincount(text, model.weights[buckets], len(part))
        logit = model.bias + total / np.maximum(np.bincount(text, minlength=len(part)), 1)
        scores.append(1 / (1 + np.exp(-np.clip(logit, -50, 50))))
    return np.concatenate(scores) if scores else np.zeros(0)


def score_quality(documents: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``documents`` with the column ``score``: 0 to 1, higher for better texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score])

    kept = documents.drop(score)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType())]))


def quality_scores(
    documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Fit on the labelled documents outside fold ``held_out`` and score all ``documents``."""
    model = fit_quality(labelled_sample(documents, labels, "quality", folds, held_out, per_class))
    return score_quality(documents, model).withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
