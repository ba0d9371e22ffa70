"""Groups of artist ids that stand for one artist.

The catalogue gives one artist several ids, and plays joined by name then multiply.  Ids that share a
name belong together, and so do ids that are joined by a chain of shared names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import component_labels
from starloom.plans import inputs
from starloom.plans.immigration import strip_ws
from starloom.session import stage


def identity_groups(records: DataFrame) -> DataFrame:
    """(``artist_id``, ``group_id``, ``group_size``); the group's id is its smallest artist id.

    Each id is linked to the smallest id of its name only, so a name with many ids costs one link for
    each of them.  Records without an id are left out; missing and blank names link nobody.
    """
    named = records.where(F.col("artist_id").isNotNull()).select("artist_id", F.lower(strip_ws("artist_name")).alias("name"))
    named = stage(named.distinct(), "artist-names")
    names = named.where(F.col("name") != "")
    links = names.join(names.groupBy("name").agg(F.min("artist_id").alias("b")), "name").select(F.col("artist_id").alias("a"), "b")
    labels = component_labels(links).select(F.col("node").alias("artist_id"), "label")
    ids = named.select("artist_id").distinct().join(labels, "artist_id", "left")
    placed = ids.select("artist_id", F.coalesce("label", "artist_id").alias("group_id"))
    return placed.join(placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select(
        "artist_id", "group_id", "group_size"
    )


def artist_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist ids of the song files, grouped by shared names."""
    return identity_groups(inputs.song_records(spark, source_dir).rows)
