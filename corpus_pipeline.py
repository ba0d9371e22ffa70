"""Corpus pipeline: raw documents to packed training sequences.

Each stage works on what its predecessor kept.  ``run`` writes every stage's result as Parquet in the
shared work folder, starts the next one from it and deletes what is no longer needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import jaccard, jobs, lines, mixing, quality
from starloom.session import release, stage, staged_frames

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(rows: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the present text."""
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels but one fold, does not reject."""
    labels = jobs.read_table(spark, source_dir, "labels")
    return quality.quality_scores(docs, labels).filter("predicted = 1").select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that many sources carry."""
    return _documents(lines.remove_boilerplate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = jaccard.near_duplicate_groups(docs, n_words=5, percent=80)
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, so that sources are closer in weight."""
    return mixing.mix_sources(docs, jobs.word_count(), max_repeats=2.0).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of the documents in training sequences."""
    return jobs.pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line deduplication", drop_boilerplate),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; returns the last one's result."""
    docs = jobs.read_table(spark, source_dir, "documents")
    earlier = staged_frames()
    for name, function in STAGES:
        docs = stage(function(spark, docs, source_dir), name.replace(" ", "-"))
        # The committed result needs neither its input nor what the stage wrote on the way.
        release(*(staged_frames() - earlier - {docs}))
    return docs
