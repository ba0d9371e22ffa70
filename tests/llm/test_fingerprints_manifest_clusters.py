"""Fingerprint groups, Merkle manifests and centroid clusters against plain computation on small rows."""

import math
import re
from hashlib import sha256

import numpy as np
from xxhash import xxh64_intdigest

from starloom.llm import centroids, golay, manifest, simhash


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items, linked):
    label = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_golay_code_is_perfect_and_finds_neighbours():
    words = np.random.default_rng(0).integers(0, 1 << 23, 500)
    homes = golay.home_codeword(words)
    for bit in range(23):
        assert (golay.near_codewords(words ^ (1 << bit)) == homes[:, None]).any(axis=1).all()


def test_keys_meet_for_every_distance_up_to_four():
    rng = np.random.default_rng(1)
    fps = rng.integers(-(2**63), 2**63 - 1, 3000, dtype=np.int64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, i % 5, replace=False)) for i in range(3000)], np.uint64)
    homes, _ = simhash.fingerprint_keys(fps)
    _, lookups = simhash.fingerprint_keys((fps.view(np.uint64) ^ flips).view(np.int64))
    assert all(np.isin(h, x).any() for h, x in zip(homes, lookups, strict=True))


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "one", "ONE", "a b c d", "É b c\x0bd e", "x" * 300_000]
    texts.append(" ".join(f"w{i}" for i in rng.integers(0, 900, 400_000)))
    for size in (60, 300, 900):
        for _ in range(4):
            base = [f"w{i}" for i in rng.integers(0, 500, size)]
            for k in range(12):
                copy = list(base)
                for _ in range(k % 4):
                    copy[rng.integers(0, size)] = "changed"
                texts.append(" ".join(copy))
    plain = [plain_fingerprint(t, 4) for t in texts]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    found = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_fingerprint_groups(rows, 4).collect()}
    label = components(plain, lambda a, b: (a ^ b).bit_count() <= 4)
    assert found == {i: (p, label[i]) for i, p in enumerate(plain)}
    assert 12 < len(set(label)) < len(set(plain))


def test_large_family_of_fingerprints_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64 - 1, 3, dtype=np.uint64)
    fps = {int(c) for c in centres}
    for i in range(600):
        start = int(centres[i % 3]) if i % 2 else int(rng.choice(list(fps)))
        fps.add(start ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False)))
    fps = [*fps, *(int(x) for x in rng.integers(0, 2**64 - 1, 200, dtype=np.uint64))]
    nodes = spark.createDataFrame([(x - 2**64 if x >= 2**63 else x, 1) for x in fps], "fp long, texts long")
    first = simhash.component_labels(simhash.link_to_pivots(nodes)).withColumnRenamed("node", "fp")
    sizes = first.groupBy("label").agg(simhash.F.count("*").alias("size"))
    placed = nodes.join(first.join(sizes, "label"), "fp", "left").selectExpr(
        "fp", "coalesce(label, fp) label", "coalesce(size, 1) size"
    )
    joined = {r.node: r.label for r in simhash.component_labels(simhash.link_components(placed)).collect()}
    found = {r.fp % 2**64: joined.get(r.label, r.label) for r in placed.collect()}
    label = components(fps, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len({(found[x], label[i]) for i, x in enumerate(fps)}) == len(set(found.values())) == len(set(label))


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root and, per node, the hashes beside its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for i, place in enumerate(at):
            run = runs[place // 8]
            paths[i].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
        nodes, at = [digest("".join(r)) for r in runs], [p // 8 for p in at]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), "en", f"t{i}") for i in rng.choice(2**40, 700, replace=False)]
    rows += [(i - 40, "de", "É") for i in range(1100)] + [(5, None, None), (6, "", ""), (7, "fr", "a"), (8, "fr", "b")]
    # Repeated ids and rows, and rows without an id.
    rows += [(9, "fr", "c"), (9, "fr", "d"), (9, "fr", "d"), (None, "fr", "e"), (None, "fr", "f"), (None, "fr", "f")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, place int")
    leaves = frame.withColumn("leaf", manifest.row_hash("doc_id", "lang", "text"))
    built = manifest.build_manifest(leaves).withColumn("folded", manifest.fold(manifest.F.col("leaf"), manifest.F.col("path")))
    found = sorted((r.doc_id or 0, r.lang or "", r.leaf, r.subroot, r.root, str([tuple(x) for x in r.path])) for r in built.collect())
    assert built.filter("folded != root or place != 1").count() == 0

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    expected, subroots, members = [], [], []
    for group in groups:
        own = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, paths = plain_tree([leaf(r) for r in own])
        subroots.append(subroot)
        members.append([(r, subroot, p) for r, p in zip(own, paths, strict=True)])
    root, tops = plain_tree(subroots)
    for own, top in zip(members, tops, strict=True):
        expected += [(r[0] or 0, r[1] or "", leaf(r), s, root, str([*p, *top])) for r, s, p in own]
    assert found == sorted(expected)


def test_manifest_of_no_and_one_document(spark):
    frame = spark.createDataFrame([(1, "en", "x")], "doc_id long, lang string, leaf string")
    assert [(r.subroot, r.root, r.path) for r in manifest.build_manifest(frame).collect()] == [("x", "x", [])]
    assert manifest.build_manifest(frame.limit(0)).collect() == []


def plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(middle))

    for _ in range(rounds):
        own = [[] for _ in middle]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(x) for x in zip(*o, strict=True)] if o else c for o, c in zip(own, middle, strict=True)]
    return [(i, *nearest(v)[::-1], sha256(",".join(map(str, middle[nearest(v)[1]])).encode()).hexdigest()) for i, v in kept]


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    sound = [(i, [float(x) for x in rng.normal(size=64).astype("float32")]) for i in range(300)]
    sound += [(i + 300, sound[i % 3][1]) for i in range(60)] + [(None, sound[9][1]), (7, sound[8][1])]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [math.nan] * 64), (904, [math.inf] * 64), (905, [None] * 64)]
    rows = spark.createDataFrame([(*r, "c") for r in sound + odd], "vec_id long, embedding array<float>, cluster string")
    found = centroids.cluster_vectors(rows).collect()
    plain = plain_clusters(sound, 16, 3)
    assert sorted(((r[0] or -1, r[1], r[2], r[5]) for r in found)) == sorted((i or -1, *x) for i, *x in plain)
    assert {r.inertia for r in found} == {sum(r[2] for r in plain)}
    assert {(r.cluster, r.cluster_inertia) for r in found} == {
        (c, sum(r[2] for r in plain if r[1] == c)) for c in {r[1] for r in plain}
    }


def test_clusters_of_few_huge_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = centroids.cluster_vectors(spark.createDataFrame([(1, [3e38] * 64), (2, [-3e38] * 64)], schema)).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(1, 0), (2, 0)]
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).collect() == []


def test_keyed_fingerprints_are_not_broadcast(spark):
    nodes = simhash.stage(spark.range(1000).selectExpr("xxhash64(id) fp", "1L texts"), "nodes")
    plan = simhash.link_to_pivots(nodes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
