"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import release, stage


def _point_to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """One contraction: the neighbours of each node are linked to its smallest neighbour instead.

    With ``smaller_only`` a node hands over its smaller neighbours and itself, else its larger ones.
    Both aggregate before they join, so a node with very many neighbours is no single task.
    """
    if smaller_only:
        near = links  # every link runs from the larger node a to the smaller node b
        least = near.groupBy("a").agg(F.min("b").alias("m"))
        moved = near.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a != b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(``node``, ``label``) for every linked node; the label is the smallest node of its component.

    ``links`` holds pairs ``a``, ``b`` of one orderable type.  Repeated, reversed and self links are
    fine; links with a null end are ignored.  Nodes without a link to another node are not returned.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage(links, "links")
    before = None
    while True:
        # The sums of both contractions stay the same only when every node points to its smallest.
        contracted = stage(_point_to_smallest(_point_to_smallest(links, False), True), "links")
        release(links)
        links = contracted
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = now
