"""Artist ids grouped by shared names, against a union-find over the same records."""

import os

from starloom.plans import inputs
from starloom.plans.artist_identity import artist_identity_groups, identity_groups


def _groups(records):
    """(id, smallest id of the group, size) by union-find."""
    parent = {i: i for i, _ in records if i is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owner = {}
    for i, name in records:
        key = (name or "").strip(" \t\r\n\f\v").lower()
        if i is not None and key:
            a, b = sorted((root(i), root(owner.setdefault(key, i))))
            parent[b] = a
    sizes = {}
    for i in parent:
        sizes[root(i)] = sizes.get(root(i), 0) + 1
    return {(i, root(i), sizes[root(i)]) for i in parent}


def test_chains_blanks_and_missing_values(spark):
    records = [(f"A{k:02d}", n) for k in range(12) for n in (f"name {k}", f" NAME {k + 1}\t")]
    records += [("B1", None), ("B2", ""), ("B3", "  "), ("B4", "solo"), (None, "solo"), (None, None), ("B4", "solo")]
    got = identity_groups(spark.createDataFrame(records, "artist_id string, artist_name string")).collect()
    assert len(got) == 16
    assert {tuple(r) for r in got} == _groups(records)


def test_empty_catalogue(spark):
    assert identity_groups(spark.createDataFrame([], "artist_id string, artist_name string")).count() == 0


def test_catalogue_groups(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    records = [tuple(r) for r in inputs.song_records(spark, source).rows.select("artist_id", "artist_name").collect()]
    got = artist_identity_groups(spark, source).collect()
    assert {tuple(r) for r in got} == _groups(records)
