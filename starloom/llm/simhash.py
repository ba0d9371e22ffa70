"""Groups of texts with nearly equal SimHash fingerprints, found by Golay-code fuzzy hashing.

A bit of the 64-bit fingerprint is one if it is set in over half the hashes of a text's word shingles.
Two fingerprints link if at most ``MAX_BITS`` bits differ.  The fingerprint is cut into three segments,
each a word of the 23-bit Golay code.  Four differing bits over three segments leave one of two cases:

* a segment without a difference: its value is a key of both fingerprints;
* two segments with one difference each.  A word has one home codeword and up to six near ones, and the home
  codeword of any word one bit away is among them.  So the pair of home codewords of the one fingerprint
  is among the pairs of near codewords of the other.

Each fingerprint is stored under six home keys and looks them up under about 87 keys, and every pair that meets
is checked bit by bit, so no link is missed.  Equal fingerprints are one node from the start.  Under each home key,
fingerprints are first compared with two pivots only; the lookup then skips pairs that are connected
already, so a large family of near copies is not compared pair by pair.

All joins here are shuffled (``merge``).  Spark guesses the size of a keyed table from its few columns before the
keys multiply its rows, and would send all of it through its driver to broadcast it.

Two unrelated fingerprints meet with odds of about one in 100,000, so the pairs to check grow with the
square of the number of distinct fingerprints; beyond some 100 million of them they outweigh the rest.

Null and blank texts have no shingles and the fingerprint zero, which links like any other.  Rows keep their
own ids: repeated ids are separate rows, a null id is never the smallest of its group, and a group of null ids
only has a null ``component_id``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.golay import home_codeword, near_codewords
from starloom.operators.components import component_labels
from starloom.session import release, stage

MAX_BITS = 4
SEED = 42
#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
_BLOCK = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes, n_words: int) -> Iterator[np.ndarray]:
    """XXH64 of the runs of ``n_words`` words in a lower-cased text, block by block; fewer words are one run."""
    words: list[bytes] = []
    at, found = 0, False
    while at < len(text):
        gap = _SPACE.search(text, at + _BLOCK)
        end = gap.start() if gap else len(text)
        words += text[at:end].split()
        at = end
        if len(words) >= n_words:
            found = True
            line = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = [0, *(ends[: len(words) - n_words] + 1).tolist()]
            runs = zip(starts, ends[n_words - 1 :].tolist(), strict=True)
            yield np.array([xxh64_intdigest(line[a:b], SEED) for a, b in runs], np.uint64)
            words = words[len(words) - n_words + 1 :]
    if words and not found:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: str | None, n_words: int) -> int:
    """SimHash of one text, as an unsigned integer."""
    counts, total = np.zeros(64, np.int64), 0
    # bytes.lower() changes A-Z only.
    for hashes in shingle_hashes((text or "").encode().lower(), n_words):
        total += len(hashes)
        for k in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[k : k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(documents: DataFrame, n_words: int) -> DataFrame:
    """(``doc_id``, ``fp``): the fingerprint of every text as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), n_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def fingerprint_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The six home keys and all lookup keys of each fingerprint (padded with -1)."""
    segments = [(fps.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    equal = np.stack([s | (i << 24) for i, s in enumerate(segments)], axis=1)
    homes, near = [home_codeword(s) for s in segments], [near_codewords(s) for s in segments]
    fuzzy_homes, fuzzy_near = [], []
    for k, (i, j) in enumerate(SEGMENT_PAIRS, start=len(SEGMENTS)):
        fuzzy_homes.append((homes[i] << 12) | homes[j] | (k << 24))
        a, b = near[i][:, :, None], near[j][:, None, :]
        fuzzy_near.append(np.where((a < 0) | (b < 0), -1, (a << 12) | b | (k << 24)).reshape(len(fps), -1))
    return np.column_stack([equal, *fuzzy_homes]), np.concatenate([equal, *fuzzy_near], axis=1)


def _keyed(nodes: DataFrame, lookup: bool) -> DataFrame:
    """``nodes`` (with ``fp``) once per home key, or once per lookup key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 4096):
                part = batch.slice(k, 4096)
                keys = fingerprint_keys(part.column("fp").to_numpy())[lookup]
                row, column = np.nonzero(keys >= 0)
                rows = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row, column].astype(np.int32)), *rows.columns], ["key", *rows.schema.names]
                )

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(run, f"key int, {columns}")


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def link_to_pivots(nodes: DataFrame) -> DataFrame:
    """(``a``, ``b``): links of fingerprints with the most frequent and the smallest one under each home key."""
    homes = _keyed(nodes, lookup=False)
    pivots = (
        homes.groupBy("key")
        .agg(F.max(F.struct("texts", "fp")).fp.alias("top"), F.min("fp").alias("least"), F.max("fp").alias("last"))
        .filter("least != last")
        .select("key", F.explode(F.array_distinct(F.array("top", "least"))).alias("b"))
    )
    pairs = homes.select("key", F.col("fp").alias("a")).join(pivots.hint("merge"), "key")
    return pairs.filter(_near("a", "b") & (F.col("a") != F.col("b"))).select("a", "b").distinct()


def link_components(nodes: DataFrame) -> DataFrame:
    """(``a``, ``b``): labels of different components of ``nodes`` (``fp``, ``label``, ``size``) that a link joins.

    Each key has a main component, the largest one under it.  Pairs within it are never formed.  Each key also
    has the bits that all, and that any, of its fingerprints have set.  They bound the distance to the nearest one from
    below, which rules out nearly all chance meetings before a pair is formed.
    """
    homes = stage(_keyed(nodes, lookup=False), "homes")
    main = homes.groupBy("key").agg(
        F.max(F.struct("size", "label")).label.alias("main"),
        # Of two components under a key of equal segments, one is not the main one and looks the other up.
        ((F.min("label") != F.max("label")) & (F.col("key") >= len(SEGMENTS) << 24)).alias("mixed"),
        F.bit_and("fp").alias("all_set"),
        F.bit_or("fp").alias("any_set"),
    )
    may_link = F.expr(f"bit_count(fp & ~any_set) + bit_count(~fp & all_set) <= {MAX_BITS}")
    seekers = _keyed(nodes.select("fp", "label"), lookup=True).join(main.hint("merge"), "key")
    seekers = seekers.filter(may_link & F.expr("mixed or label != main"))
    seekers = stage(seekers.select("key", F.col("fp").alias("fp_a"), F.col("label").alias("a"), "main"), "seekers")
    kept = homes.join(main.filter("mixed").hint("merge"), "key").filter("label != main")
    links = [
        seekers_side.join(homes_side.select("key", F.col("fp").alias("fp_b"), F.col("label").alias("b")).hint("merge"), "key")
        .filter((F.col("a") != F.col("b")) & _near("fp_a", "fp_b"))
        .select("a", "b")
        for seekers_side, homes_side in ((seekers.filter("a != main"), homes), (seekers.filter("a = main"), kept))
    ]
    found = stage(links[0].unionByName(links[1]).distinct(), "links")
    release(homes, seekers)
    return found


def near_fingerprint_groups(documents: DataFrame, n_words: int = 5) -> DataFrame:
    """(``doc_id``, ``fp``, ``component_id``) for each row of ``documents`` (``doc_id``, ``text``).

    The component id is the smallest ``doc_id`` that can be reached over links, the own included.
    """
    found = stage(fingerprints(documents, n_words), "fingerprints")
    nodes = stage(found.groupBy("fp").agg(F.count("*").alias("texts"), F.min("doc_id").alias("first")), "nodes")
    first = component_labels(link_to_pivots(nodes.select("fp", "texts"))).withColumnRenamed("node", "fp")
    sizes = first.groupBy("label").agg(F.count("*").alias("size"))
    placed = nodes.join(first.join(sizes.hint("merge"), "label").hint("merge"), "fp", "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label"), F.coalesce("size", F.lit(1).cast("long")).alias("size")
    )
    placed = stage(placed, "placed")
    merged = component_labels(link_components(placed.select("fp", "label", "size")))
    placed = placed.join(merged.toDF("label", "joined").hint("merge"), "label", "left").select(
        "fp", "first", F.coalesce("joined", "label").alias("label")
    )
    least = placed.groupBy("label").agg(F.min("first").alias("component_id"))
    placed = placed.join(least.hint("merge"), "label").select("fp", "component_id")
    return found.join(placed.hint("merge"), "fp").select("doc_id", "fp", "component_id")
