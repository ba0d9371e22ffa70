"""Groups of near-duplicate texts: an n-gram Jaccard join by vertical partitioning.

The hash order of all word n-grams is cut into fragments.  Two texts above the threshold differ in
few n-grams, so many of their fragments are identical, while texts that merely share a passage have
hardly any identical fragment.  The join therefore works in two steps:

1. *Candidates.*  Each text has one signature per fragment, and texts that share a signature are
   candidates.  Fragment counts are set so that two texts exactly at the threshold are expected to
   share at least ``EXPECTED_MATCHES`` signatures, so missing all of them has odds of about one
   in a million.  In a group that shares a signature every member is first paired with a few pivots only.
   After the linked texts are merged, members that are still apart are paired with the rest, so
   a large group of copies costs no more than a few pairs for each member and yet no link is lost.
   Pairs that cannot reach the threshold are mostly ruled out inside that join: each set carries the
   parity of its n-grams in 512 cells, and two sets differ in at least as many n-grams as cells.
2. *Verification.*  The n-grams that two candidates have in common are counted fragment by fragment,
   and the partial counts are summed for each pair.  The final test is exact.

Texts with equal n-gram sets are one node from the start.  A text with fewer words than an n-gram is a
single n-gram; null and blank texts have none and are linked with nothing.  Rows are told apart by
their sets, so repeated or null ids do no harm; extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.hashing import hash_words, mix, shingle_hashes
from starloom.operators.components import component_labels
from starloom.operators.joins import broadcast_if_small
from starloom.session import release, stage

EXPECTED_MATCHES = 16
#: Fragments in which the common n-grams of a pair are counted.
COUNT_FRAGMENTS = 4
_ROUND = np.uint64(0x9E3779B97F4A7C15)
_PARITY = [f"p{i}" for i in range(8)]


@lru_cache(maxsize=None)
def fragment_plan(size_class: int, percent: int) -> tuple[int, int, int]:
    """Fragments, independent orders and least n-grams of a fragment, for sets of 2^c to 2^(c+1)."""
    small, large = 1 << size_class, 2 << size_class
    least = 3 if small >= 64 else 1
    best = None
    for per_fragment in (16, 12, 10, 8, 6, 5, 4, 3, 2):
        fragments = max(small // per_fragment, 2)
        matches = math.inf
        for n in (small, large):
            differing = math.floor(n * (100 - percent) / percent)
            mean = n / fragments
            sparse = sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(least))
            matches = min(matches, fragments * (1 - 1 / fragments) ** differing * (1 - sparse))
        orders = math.ceil(EXPECTED_MATCHES / matches)
        # Among the plans with few signatures, prefer large fragments: they are more telling.
        cost = fragments * orders * (1 + 4 / per_fragment)
        if best is None or cost < best[0]:
            best = (cost, fragments, orders)
    return best[1], best[2], least


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Fragment signatures of one set of hashed n-grams."""
    n = len(grams)
    if n * (100 - percent) < percent:  # no different set can reach the threshold
        return np.zeros(0, np.uint64)
    own = n.bit_length() - 1
    smallest_partner = -(-n * percent // 100)
    found = []
    # A pair meets in the class of its smaller set.
    for size_class in range(smallest_partner.bit_length() - 1, own + 1):
        fragments, orders, least = fragment_plan(size_class, percent)
        rounds = np.arange(orders, dtype=np.uint64)[:, None]
        keys = mix(grams[None, :] + (rounds + np.uint64(1)) * _ROUND)
        at = (keys >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
        at = (at + rounds * np.uint64(fragments)).astype(np.int64).ravel()
        total = np.zeros(orders * fragments, np.uint64)
        np.add.at(total, at, keys.ravel())
        full = np.flatnonzero(np.bincount(at, minlength=len(total)) >= least)
        found.append(mix(total[full] + mix(full.astype(np.uint64) * np.uint64(64) + np.uint64(size_class))))
    return np.concatenate(found)


def _parity(grams: np.ndarray) -> np.ndarray:
    """Parity of the number of n-grams in each of 512 cells, as eight integers."""
    odd = np.bincount((mix(grams) >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether the sets of a candidate row (n_a, n_b, parity_a, parity_b) can reach the threshold.

    At the threshold ``(100 + percent) * differing = (100 - percent) * (n_a + n_b)``.
    """
    differing = sum(F.bit_count(F.col(f"parity_a.{p}").bitwiseXOR(F.col(f"parity_b.{p}"))) for p in _PARITY)
    return F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)") & (
        (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    )


def _gram_sets(text: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """The set of hashed n-grams of each text."""
    for k in range(0, len(text), 512):
        words = hash_words(text.slice(k, 512), fold_case=True)
        for i, j in zip(words.offsets[:-1], words.offsets[1:], strict=True):
            yield shingle_hashes(words.hashes[i:j], n_words)


def _described(documents: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Id, text key, set size, node (hash of the set) and signatures of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signs, cells = [], [], [], []
            for grams in _gram_sets(batch.column("text"), n_words):
                sizes.append(len(grams))
                nodes.append(mix(np.sum(mix(grams + _ROUND), keepdims=True) + np.uint64(len(grams)))[0])
                signs.append(signatures(grams, percent))
                cells.append(_parity(grams))
            lengths = np.cumsum([0, *map(len, signs)]).astype(np.int32)
            cells = np.array(cells, np.int64).reshape(-1, 8)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_key": batch.column("text_key"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "node": pa.array(np.array(nodes, np.uint64).view(np.int64)),
                    "parity": pa.StructArray.from_arrays([pa.array(c) for c in cells.T.copy()], _PARITY),
                    "signatures": pa.ListArray.from_arrays(
                        pa.array(lengths), pa.array(np.concatenate(signs).view(np.int64) if signs else [], pa.int64())
                    ),
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    parity = ", ".join(f"{p}: long" for p in _PARITY)
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run,
        f"doc_id {kind}, text_key long, n_shingles long, node long, parity struct<{parity}>, signatures array<long>",
    )


def _fragments_of(texts: DataFrame, n_words: int) -> DataFrame:
    """(node, fragment, grams) rows for a table of nodes and texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, grams in zip(batch.column("node"), _gram_sets(batch.column("text"), n_words), strict=True):
                # The set is sorted, so each fragment of the hash order is one slice of it.
                cuts = np.arange(1, COUNT_FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // COUNT_FRAGMENTS)
                at = np.concatenate([[0], np.searchsorted(grams, cuts), [len(grams)]]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": pa.array([node.as_py()] * COUNT_FRAGMENTS, pa.int64()),
                        "fragment": pa.array(range(COUNT_FRAGMENTS), pa.int32()),
                        "grams": pa.ListArray.from_arrays(pa.array(at), pa.array(grams.view(np.int64))),
                    }
                )

    return texts.select("node", "text").mapInArrow(run, "node long, fragment int, grams array<long>")


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, n_a, n_b) of nodes whose sets reach the threshold, staged in place of ``pairs``."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    keys = stage(nodes.join(wanted, "node").select("node", F.col("doc_id").alias("id"), "text_key"), "keys")
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # While the candidates are few, no text needs to be shuffled.
    texts = keyed.join(broadcast_if_small(keys), (keyed.text_key == keys.text_key) & keyed.doc_id.eqNullSafe(keys.id)).select("node", "text")
    sets = stage(_fragments_of(texts, n_words).dropDuplicates(["node", "fragment"]), "fragments")
    left = sets.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = sets.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    common = (
        pairs.join(right, "b")
        .join(left, ["a", "fragment"])
        .withColumn("common", F.size(F.array_intersect("grams_a", "grams_b")).cast("long"))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("common").alias("common"))
    )
    links = common.filter(F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")).select("a", "b")
    links = stage(links, "links")
    release(pairs, keys, sets)
    return links


def near_duplicate_groups(documents: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with ``n_shingles`` and ``component_id``.

    Two texts are linked when ``100 * common >= percent * union`` holds for their sets of n-grams.
    The component id is the smallest ``doc_id`` that can be reached over links, the own included.
    """
    described = stage(_described(documents, n_words, percent), "described")
    nodes = (
        described.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.max("n_shingles").alias("n"))
        .select("node", "n", "first.*")
    )
    signed = described.filter("size(signatures) > 0").groupBy("node").agg(F.any_value("signatures").alias("signatures"))
    # The pivots of a group are its extreme nodes in two orders; a lone signature links nothing.
    group = Window.partitionBy("signature")
    other = F.struct(F.xxhash64("node").alias("h"), F.col("node").alias("node"))
    groups = (
        signed.select(F.explode("signatures").alias("signature"), "node")
        .withColumns({"pivot": F.min("node").over(group), "last": F.max("node").over(group)})
        .filter("pivot != last")
        .withColumn("pivots", F.array("pivot", "last", F.min(other).over(group).node, F.max(other).over(group).node))
        .drop("last")
    )
    groups = stage(groups, "groups")
    members = groups.select("node").distinct()
    sizes = described.join(members, "node").groupBy("node").agg(
        F.any_value("n_shingles").alias("n"), F.any_value("parity").alias("parity")
    )
    sizes = stage(sizes, "sizes")
    size_a, size_b = (sizes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    stars = groups.select(F.explode("pivots").alias("p"), "node").filter("node != p")
    stars = stars.select(F.least("p", "node").alias("a"), F.greatest("p", "node").alias("b")).distinct()
    stars = stars.join(size_b, "b").join(size_a, "a").filter(_may_link(percent)).select("a", "b", "n_a", "n_b")
    links = _verified(stage(stars, "pairs"), nodes, documents, n_words, percent)
    labels = component_labels(links)
    # Members that are not yet merged with their pivot are compared with the others of the group.
    merged = labels.select("node", "label")
    placed = (
        groups.filter("node != pivot")
        .join(merged, "node", "left")
        .join(merged.select(F.col("node").alias("pivot"), F.col("label").alias("p_label")), "pivot", "left")
        .select(
            "signature", "node", F.coalesce("label", "node").alias("label"), F.coalesce("p_label", "pivot").alias("p_label")
        )
    )
    # Only groups with such a member matter from here on.
    open_groups = placed.filter("label != p_label").select("signature").distinct()
    placed = stage(placed.join(open_groups, "signature").join(sizes, "node"), "placed")
    release(groups, sizes)
    apart, others = (
        placed.select(
            "signature",
            (F.col("label") != F.col("p_label")).alias(f"apart_{x}"),
            F.col("node").alias(x),
            F.col("n").alias(f"n_{x}"),
            F.col("parity").alias(f"parity_{x}"),
            F.col("label").alias(f"l_{x}"),
        )
        for x in ("a", "b")
    )
    rest = (
        apart.filter("apart_a")
        .join(others, "signature")
        .filter(F.expr("l_a != l_b and (a < b or not apart_b)") & _may_link(percent))
        .select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            F.when(F.col("a") < F.col("b"), F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"),
            F.when(F.col("a") < F.col("b"), F.col("n_b")).otherwise(F.col("n_a")).alias("n_b"),
        )
        .distinct()
    )
    rest = stage(rest, "pairs")
    release(placed)
    if not rest.isEmpty():
        links = links.unionByName(_verified(rest, nodes, documents, n_words, percent))
        labels = component_labels(links)
    placed = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = placed.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    ids = placed.select("node", "label").join(least, "label").select("node", "component_id")
    return described.select("doc_id", "n_shingles", "node").join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
