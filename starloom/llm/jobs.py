"""The package's operators applied to the tables of a source folder.

Each job takes a session and a folder that holds one Parquet table per input and returns a DataFrame
over the whole table.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import starloom
from starloom.llm import (
    centroids,
    jaccard,
    lines,
    manifest,
    mixing,
    neighbours,
    packing,
    quality,
    rules,
    simhash,
    toxicity,
    urls,
)
from starloom.llm.labelled import fold
from starloom.session import read_input, stage

SEQUENCE_TOKENS = 2048
SITE_RULES = (
    urls.SiteRule("com/", "allow"),
    urls.SiteRule("example.com/en/", "block"),
    urls.SiteRule("www.example.com/en/", "allow"),
    urls.SiteRule("net/es/", "block"),
    urls.SiteRule("net/fr/", "block"),
)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """An input table.  Python workers started from now on also find this package."""
    root = os.path.dirname(os.path.dirname(starloom.__file__))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])
    return read_input(spark, source_dir, table)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_count(text: str = "text") -> Column:
    """Words of a text, as a cheap stand-in for its tokens."""
    return F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training mix of all documents: each source at its target weight, none repeated over four times."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "source", word_count().alias("n_words"))
    return mixing.mix_sources(documents, F.col("n_words"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources carry."""
    return lines.remove_boilerplate(read_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), 20)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard.near_duplicate_groups(read_table(spark, source_dir, "documents"), n_words=3, percent=90)


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; the model never sees the labels of one fold in three."""
    documents, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    scored = toxicity.toxicity_scores(documents.select("doc_id", "text"), labels, folds=3, held_out=1)
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's url by site rules and learned path templates."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2,048 tokens."""
    return pack(read_table(spark, source_dir, "documents"))


def pack(documents: DataFrame) -> DataFrame:
    """Pieces of the documents with a checksum of their tokens, their sequence and their offset in it."""
    pieces = packing.tokenize(documents, default_tokenizer(), SEQUENCE_TOKENS)
    pieces = stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.apply_rules(documents).select("doc_id", *measures, "base_failed", "kept", "failed")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; the model never sees the labels of one fold in five."""
    documents, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    scored = quality.quality_scores(documents.select("doc_id", "text"), labels, folds=5, held_out=0)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def near_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over four-word shingles differ in four bits or fewer."""
    groups = simhash.near_fingerprint_groups(read_table(spark, source_dir, "documents"), n_words=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle leaves and proofs of all documents, and whether a copy with some texts lower-cased still verifies."""
    documents = read_table(spark, source_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False)) & (lowered != F.col("text"))
    leaf = manifest.row_hash(*fields)
    received = documents.withColumn("lowered", F.when(changed, lowered))
    leaves = received.select(
        "doc_id",
        "lang",
        leaf.alias("leaf"),
        F.when(F.col("lowered").isNotNull(), manifest.row_hash(*fields[:-1], "lowered")).alias("received"),
    )
    built = manifest.build_manifest(leaves).withColumn(
        "folded_root", manifest.fold(F.coalesce("received", "leaf"), F.col("path"))
    )
    proof = manifest.path_hash(F.col("path")).alias("proof_sha256")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return built.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", verified)


def clustered_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All usable vectors in 16 clusters after three rounds."""
    return centroids.cluster_vectors(read_table(spark, source_dir, "embeddings"))
