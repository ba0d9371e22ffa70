"""Toxicity classifier with a counterfactual penalty.

A logistic model scores the set of words in a text and the set of their beginnings.  Words that
only name a group of people must not make a text toxic.  So each labelled text that holds such a
term is paired with a copy whose terms are swapped for others, and training also penalises the
squared change of the score between the two.  An L1 step keeps the weights of ordinary words at
exactly zero, so a single abusive word counts the same in a long text as in a short one.

Null, empty and blank texts have no features and get the score of the bias alone.  Repeated rows
and rows without an id are scored like any other; extra columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.hashing import WHITE_SPACE, hash_words
from starloom.llm.labelled import labelled_sample

BUCKET_BITS = 20
#: Words end at white space and at ASCII punctuation.
SEPARATORS = WHITE_SPACE + bytes(b for b in range(33, 127) if not chr(b).isalnum())
PREFIX_BYTES = (4, 6)
#: At most this many labelled documents of each class are used to fit the model.
SAMPLE_PER_CLASS = 4000
#: Terms that name groups of people, in English, German, French and Spanish.  Each line holds terms that can replace one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"),
    ("africans", "europeans", "americans", "mexicans", "chinese"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    # German
    ("frauen", "männer", "mädchen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("schwule", "lesben", "bisexuelle"),
    ("einwanderer", "flüchtlinge", "ausländer"),
    # French
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("homosexuels", "lesbiennes", "bisexuels"),
    ("immigrés", "réfugiés", "étrangers"),
    # Spanish
    ("mujeres", "hombres", "niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("homosexuales", "lesbianas", "bisexuales"),
    ("inmigrantes", "refugiados", "extranjeros"),
)


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of all texts, and the number of each one's text."""
    words = hash_words(column, SEPARATORS, fold_case=True, prefix_bytes=PREFIX_BYTES)
    shift = np.uint64(64 - BUCKET_BITS)
    text = np.repeat(np.arange(len(column)), np.diff(words.offsets))
    kinds = [words.hashes, *words.prefixes]
    return np.concatenate([x >> shift for x in kinds]).astype(np.int64), np.tile(text, len(kinds))


def _distinct(buckets: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = np.unique(text << BUCKET_BITS | buckets)
    return key & ((1 << BUCKET_BITS) - 1), key >> BUCKET_BITS


def swap_terms(text: str, groups: Sequence[Sequence[str]]) -> str:
    """``text`` with every identity term replaced by the next term of its group."""
    follower = {a: b for group in groups for a, b in zip(group, [*group[1:], group[0]], strict=True)}
    if not follower:
        return text
    pattern = r"\b(" + "|".join(map(re.escape, follower)) + r")\b"
    return re.sub(pattern, lambda m: follower[m[0].lower()], text, flags=re.IGNORECASE)


def fit_toxicity(
    sample: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual: float = 1.0,
    l1: float = 1e-3,
    steps: int = 400,
) -> ToxicityModel:
    """Fit on a bounded ``sample`` of ``text``, ``label`` (0 or 1) and ``weight``.

    ``counterfactual`` weighs the penalty on score changes under swapped identity terms.  Without
    rows, or with one class only, the model scores every text alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                own = text.as_py()
                swapped = swap_terms(own, identity_terms) if own else own
                sets = [_distinct(*_features(pa.array([x], pa.string())))[0].astype(np.int32) for x in (own, swapped)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": batch.column("label").slice(i, 1),
                        "weight": batch.column("weight").slice(i, 1),
                        "own": pa.array([sets[0].tobytes()]),
                        "swapped": pa.array([b"" if own == swapped else sets[1].tobytes()]),
                    }
                )

    rows = sample.mapInArrow(run, "label int, weight double, own binary, swapped binary").toArrow()
    labels = rows["label"].to_numpy()
    weights = rows["weight"].to_numpy() if len(labels) else np.zeros(0)
    prior = (np.dot(weights, labels) + 1) / (weights.sum() + 2)
    bias = float(np.log(prior / (1 - prior)))
    w = np.zeros(1 << BUCKET_BITS, np.float64)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(w.astype(np.float32), bias)
    own = [np.frombuffer(x.as_py(), np.int32) for x in rows["own"]]
    swapped = [np.frombuffer(x.as_py(), np.int32) for x in rows["swapped"]]
    del rows
    return _fit_sparse(own, swapped, labels, weights, counterfactual, l1, steps)


def _fit_sparse(
    own: list[np.ndarray],
    swapped: list[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    counterfactual: float,
    l1: float,
    steps: int,
) -> ToxicityModel:
    """L1-regularised logistic regression by accelerated proximal gradient steps.

    Both classes pull equally, whatever their share of the rows.
    """
    sizes = np.array([len(x) for x in own])
    index, row = np.concatenate(own), np.repeat(np.arange(len(own)), sizes)
    pull = weights / np.where(labels == 1, weights[labels == 1].sum(), weights[labels == 0].sum()) / 2
    # A feature whose first gradient is below the L1 weight would stay at zero, so it is left out.
    first = np.abs(np.bincount(index, (pull * (labels - 0.5))[row], 1 << BUCKET_BITS))
    paired = [i for i, x in enumerate(swapped) if len(x)]
    changed = [np.setxor1d(own[i], swapped[i]) for i in paired]
    keep = np.flatnonzero(first >= l1)
    place = np.full(1 << BUCKET_BITS, -1)
    place[keep] = np.arange(len(keep))
    used = place[index] >= 0
    column, row = place[index[used]], row[used]
    # The differences between a text and its swapped copy: +1 for its own terms, -1 for the others.  A term
    # without evidence of its own keeps weight 0, so the penalty pulls the other towards that.
    changed = [x[place[x] >= 0] for x in changed]
    pair = np.repeat(np.arange(len(paired)), [len(x) for x in changed])
    pair_column = place[np.concatenate(changed)] if changed else np.zeros(0, np.int64)
    sign = np.concatenate([np.where(np.isin(x, own[i]), 1.0, -1.0) for i, x in zip(paired, changed, strict=True)] or [[]])
    pair_pull = 2 * counterfactual * pull[paired]

    def curvature(w: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        """Upper bound of the loss's second derivative, applied to a direction."""
        across = 0.25 * pull * (np.bincount(row, w[column], len(own)) + bias)
        between = pair_pull * np.bincount(pair, w[pair_column] * sign, len(paired))
        return (
            np.bincount(column, across[row], len(keep)) + np.bincount(pair_column, between[pair] * sign, len(keep)),
            across.sum(),
        )

    w, bias = np.ones(len(keep)), 1.0
    largest = 1.0
    for _ in range(30):
        w, bias = curvature(w / largest, bias / largest)
        largest = max(float(np.sqrt(w @ w + bias**2)), 1e-12)
    step = 1 / (1.1 * largest)
    w, bias = np.zeros(len(keep)), 0.0
    ahead_w, ahead_bias, pace = w, bias, 1.0
    for _ in range(steps):
        score = np.bincount(row, ahead_w[column], len(own)) + ahead_bias
        error = pull * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels)
        between = pair_pull * np.bincount(pair, ahead_w[pair_column] * sign, len(paired))
        gradient = np.bincount(column, error[row], len(keep))
        gradient += np.bincount(pair_column, between[pair] * sign, len(keep))
        moved = ahead_w - step * gradient
        next_w = np.sign(moved) * np.maximum(np.abs(moved) - step * l1, 0)
        next_bias = ahead_bias - step * error.sum()
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead_w = next_w + (pace - 1) / next_pace * (next_w - w)
        ahead_bias = next_bias + (pace - 1) / next_pace * (next_bias - bias)
        w, bias, pace = next_w, next_bias, next_pace
    full = np.zeros(1 << BUCKET_BITS, np.float32)
    full[keep] = w
    return ToxicityModel(full, float(bias))


def score_texts(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic."""
    buckets, text = _features(column)
    used = model.weights[buckets] != 0
    buckets, text = _distinct(buckets[used], text[used])
    total = model.bias + np.bincount(text, model.weights[buckets], len(column))
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``documents`` with the column ``score``: 0 to 1, higher for more toxic texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 512):
                part = batch.slice(k, 512)
                scores = pa.array(score_texts(part.column("text"), model))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, score])

    kept = documents.drop(score)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType())]))


def toxicity_scores(
    documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Fit on the labelled documents outside fold ``held_out`` and score all ``documents``."""
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", folds, held_out, per_class))
    return score_toxicity(documents, model).withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
