"""Operators over whole collections, compared with direct computation on small tables."""

import os

import numpy as np

from starloom.llm import jaccard, licenses, lines, mixing, neighbours, packing, urls

DOCS = "doc_id long, text string, source string"


def _sentence(rng, n):
    return [f"w{i}" for i in rng.integers(0, 500, n)]


def test_near_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", "one two", "ONE two", "x"]
    for _ in range(12):
        base = _sentence(rng, int(rng.integers(20, 200)))
        for _ in range(int(rng.integers(1, 9))):
            copy = list(base)
            for _ in range(int(rng.integers(0, 5))):
                copy[rng.integers(0, len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(rows, 3, 90).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_lines_on_many_sites_are_removed(spark):
    rows = [(i, f"own {i}\n Terms of use \n\nfoot {i % 2}", f"s{i}") for i in range(6)]
    rows += [(6, None, None), (7, "", "s1"), (8, "Terms of use", None), (8, "Terms of use", None)]
    found = lines.remove_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=4).collect()
    texts = sorted((r.doc_id, r.text, r.removed_lines) for r in found if r.doc_id != 6)
    expected = [(i, f"own {i}\n\nfoot {i % 2}", 1) for i in range(6)]
    assert texts == [*expected, (7, "", 0), (8, "", 1), (8, "", 1)]
    assert [r.text for r in found if r.doc_id == 6] == [None]


def test_texts_copied_to_many_sites_stay_whole(spark):
    rng = np.random.default_rng(6)
    passages = [" ".join(_sentence(rng, 40)) for _ in range(8)]
    exact = "\n".join(passages[:4])
    near = ["\n".join([*passages[4:], f"seen by reader {i}"]) for i in range(12)]
    rows = [(i, f"{exact}\nTerms of use", f"s{i}") for i in range(12)]
    rows += [(20 + i, f"{text}\nTerms of use", f"s{i}") for i, text in enumerate(near)]
    rows += [(40 + i, " ".join(_sentence(rng, 30)) + "\nTerms of use", f"s{i}") for i in range(12)]
    found = lines.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in found} == {i: text.removesuffix("\nTerms of use") for i, text, _ in rows}


def test_mix_reaches_its_weights_and_loses_nothing(spark):
    sizes = {"big": 3000, "mid": 600, None: 150}
    rows = [(i, "t", s) for s, n in sizes.items() for i in range(n)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), packing.F.lit(1), max_repeats=4.0).toPandas()
    assert len(mixed[["doc_id", "source"]].drop_duplicates()) == len(rows)
    exponent = mixing.find_exponent(sizes, max_repeats=4.0)
    weights = mixing.temperature_weights(sizes, exponent)
    counts = mixed.source.fillna("none").value_counts(normalize=True)
    for source, weight in weights.items():
        assert abs(counts[source or "none"] - weight) < 0.02
    assert mixed.groupby(["doc_id", mixed.source.fillna("none")]).size().max() == 4
    half = mixed[mixed.mix_order < 0.5]
    assert abs(len(half) / len(mixed) - 0.5) < 0.05
    assert mixing.mix_sources(spark.createDataFrame([], DOCS), packing.F.lit(1)).count() == 0
    even = mixing.find_exponent({"a": 900, "b": 100}, entropy=0.8)
    shares = mixing.temperature_weights({"a": 900, "b": 100}, even).values()
    assert abs(-sum(w * np.log2(w) for w in shares) - 0.8) < 1e-6


def test_packing_is_a_round_trip_in_few_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(2)
    texts = [None, "", "a<|endoftext|>b", "naïve \u4e2d\u6587 \U0001f600", *(" ".join(_sentence(rng, int(n))) for n in rng.integers(1, 90, 200))]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    packed = packing.pack_pieces(packing.tokenize(rows, path, 64), 64).toPandas().sort_values(["doc_id", "piece"])
    encoder = packing.Encoder(path)
    for doc_id, pieces in packed.groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*encoder.whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert pieces.length.iloc[1:].eq(64).all()
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
        assert pieces.length.sum() <= 64
    assert packed.sequence_id.nunique() <= 1.03 * packed.length.sum() / 64 + 1


def test_very_long_blank_runs_get_the_ids_of_the_tokenizer():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (" " * 2_000_000, "a" + "\n" * 1_200_000 + "b"):
        assert encoder.encode(text).tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


def test_neighbours_find_most_of_the_true_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[1400:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10).toPandas()
    hits = total = 0
    for query, best in found[found.query_id < 1500].groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        hits, total = hits + len({*order} & {*best.vec_id}), total + 10
        assert np.allclose(best.sort_values("rank").score, scores[best.sort_values("rank").vec_id])
    assert total == 750 and hits >= 0.9 * total
    assert found.query_id.max() < 1500


def test_neighbours_are_found_among_many_components(spark):
    vectors = np.random.default_rng(5).normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for query, best in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({*np.argsort(-scores)[:20]} & {*best.vec_id})
    assert hits >= 0.9 * 100 * 20


def test_candidates_lie_in_enough_windows():
    vectors = np.random.default_rng(7).normal(size=(900, 8))
    vectors = np.vstack([vectors, vectors[:100]])  # repeated vectors share all their places
    length = np.sqrt((vectors**2).sum(axis=1).max())
    index = neighbours.ProjectionIndex(vectors, length)
    assert index.places.itemsize == 2
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
    placed = np.column_stack([vectors, rest]) @ index.lines
    for query in vectors[::50]:
        found = index.candidates(query, 300)
        centre = query @ index.lines[:-1] * (length / np.linalg.norm(query))
        hits = (np.abs(placed - centre) <= index.width).sum(axis=1)
        assert len(found) >= 300
        assert found.tolist() == np.flatnonzero(hits >= neighbours.COLLISIONS * neighbours.PROJECTIONS).tolist()
    assert index.candidates(vectors[0], 1000).tolist() == list(range(1000))


def test_url_rules_and_learned_templates(spark):
    site_rules = [urls.SiteRule("com/", "allow"), urls.SiteRule("a.com/x/", "block"), urls.SiteRule("b.net/ad/1", "block")]
    rows = ["http://www.A.com/x/1?q", "http://a.com/y", "http://ba.com/x/1", "http://a.com", "no url", None, "s://b.net/ok/5"]
    rows += [f"http://b.net/ad/1{i}" for i in range(40)] + ["http://b.net/ad/777"]
    table = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(table, site_rules).collect()}
    assert [found[i].rule for i in range(7)] == ["a.com/x/", "com/", "com/", None, None, None, None]
    assert [found[i].verdict for i in range(7)] == ["block", *["allow"] * 6]
    assert (found[0].host, found[0].path, found[3].path, found[5].host) == ("www.a.com", "/x/1", "", "")
    # No rule covers this url, but all examples of its template are blocked.
    assert (found[len(rows) - 1].rule, found[len(rows) - 1].verdict) == (None, "block")


def test_licences_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/x.py", "print(1)"),
        ("a/b/y.py", "# Licensed under the Apache License, Version 2.0\nprint(2)"),
        ("z/x.py", "no licence here"),
        (None, None),
        ("a/empty", ""),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.license_from) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/c/x.py": ("MIT", "a"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "z/x.py": (None, None),
        None: (None, None),
        "a/empty": ("MIT", "a"),
    }


def test_usual_notices_name_their_licence(spark):
    notice = """{0} This program is free software; you can redistribute it and/or modify
{0} it under the terms of the GNU General Public License as published by
{0} the Free Software Foundation; either version {1} of the License, or
{0} (at your option) any later version.
{0}
{0} You should have received a copy of the GNU General Public License
{0} along with this program."""
    title = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989"
    files = [
        ("a.py", notice.format("#", 3) + "\nimport os", "GPL-3.0"),
        ("b.c", "/*\n" + notice.format(" *", 2) + "\n */\nint x;", "GPL-2.0"),
        ("c.js", "// SPDX-License-Identifier: MIT\nlet x", "MIT"),
        ("d.h", "/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0"),
        ("e.h", "/* SPDX-License-Identifier: Zlib */", None),
        ("f/COPYING", title, "GPL-2.0"),
        ("f/g.c", "int y;", "GPL-2.0"),
    ]
    table = spark.createDataFrame([f[:2] for f in files], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(table).collect()} == {f[0]: f[2] for f in files}


def test_whole_licence_texts_keep_their_own_name(spark):
    # Title lines of the real texts, each followed by a passage that speaks of other licences.
    other = """

 1. Definitions
 This program may also be used under the terms of the GNU General Public License, Version 2.0, the GNU Lesser
 General Public License, Version 2.1, or any later versions of those licenses.
 This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
 License as published by the Free Software Foundation, either version 3 of the License."""
    titles = {
        "MPL-2.0": "Mozilla Public License Version 2.0\n==================================",
        "MPL-1.1": "   MOZILLA PUBLIC LICENSE\n        Version 1.1",
        "GPL-1.0": "  GNU GENERAL PUBLIC LICENSE\n   Version 1, February 1989",
        "LGPL-2.0": "  GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991",
        "LGPL-2.1": "  GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
        "Artistic-1.0": '\t The "Artistic License"\n\n\t\tPreamble',
    }
    rows = [(f"{k}/{name}", text) for k, t in titles.items() for name, text in [("COPYING", t + other), ("src/a.c", "int x;")]]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {path: path.split("/")[0] for path, _ in rows}


def test_mixing_plans_many_sources_quickly():
    counts = {(f"site{s}", b): float(s + b + 1) for s in range(2000) for b in range(4)}
    plan = mixing.plan_blocks(counts, 4.0, None, None, 1)
    assert {(s, b) for s, b, _ in plan} == set(counts)


def test_every_operator_takes_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string")
    pieces = spark.createDataFrame([], "doc_id long, piece int, start long, length long")
    assert jaccard.near_duplicate_groups(none).count() == 0
    assert lines.remove_boilerplate(none).count() == 0
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    assert urls.judge_urls(pages, []).count() == 0
    assert packing.pack_pieces(pieces, 8).count() == 0
    assert licenses.scan_licenses(none.selectExpr("source as path", "text")).count() == 0
