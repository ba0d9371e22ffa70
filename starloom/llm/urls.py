"""URL filter: site rules, and path templates learned per host.

Urls that a rule covers get the rule's verdict, and serve as labelled examples for the others.  Per
host, the paths form a tree: numbers in a segment become ``#``, and where a position holds more than
``max_children`` different segments it becomes the wildcard ``*``.  Sibling templates whose share of
blocked examples is statistically alike are merged.  A template is rejected when its smoothed share of
blocked examples reaches ``purity``; few examples never suffice.

A null url, or one without ``://``, has an empty host and path, fits no rule and is allowed.  Repeated
rows are judged alike; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Segments of a path that are told apart; what follows them is one more segment.
DEPTH = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class SiteRule(NamedTuple):
    """``site`` is a domain and the start of a path, such as ``example.com/en/``."""

    site: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """The longest rule (``site``, ``verdict``) for a host or one of its parent domains, else null."""
    fits = F.lit(None).cast("struct<site: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.site), r.site)):
        domain, slash, start = rule.site.partition("/")
        covered = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fits = F.when(covered, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def path_templates(urls: DataFrame, max_children: int) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) and the ``parent`` and ``template`` of each path."""
    parts = F.array_remove(F.split(F.regexp_replace("path", "[0-9]+", "#"), "/"), "")
    tail = F.array_join(F.slice("_parts", DEPTH + 1, F.greatest(F.size("_parts") - DEPTH, F.lit(1))), "/")
    urls = urls.withColumn("_parts", parts).withColumns({"parent": F.lit(""), "template": F.lit("")})
    for level in range(DEPTH + 1):
        part = F.get("_parts", F.lit(level)) if level < DEPTH else F.when(F.size("_parts") > DEPTH, tail)
        urls = urls.withColumn("_part", part)
        children = urls.filter("_part is not null").groupBy("host", "template", "_part").count()
        # Only positions with many children are listed, so this table is far smaller than the urls.
        wide = children.groupBy("host", "template").count().filter(F.col("count") > max_children)
        wide = wide.select("host", "template", F.lit("*").alias("_any"))
        urls = urls.join(wide, ["host", "template"], "left").withColumns(
            {
                "parent": F.when(F.col("_part").isNull(), F.col("parent")).otherwise(F.col("template")),
                "template": F.concat(
                    "template", F.coalesce(F.concat(F.lit("/"), F.coalesce("_any", "_part")), F.lit(""))
                )
                if level == DEPTH
                else F.when(F.col("_part").isNull(), F.col("template")).otherwise(
                    F.concat("template", F.lit("/"), F.coalesce("_any", "_part"))
                ),
            }
        ).drop("_any")
    return urls.drop("_parts", "_part")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule],
    url: str = "url",
    max_children: int = 50,
    purity: float = 0.8,
    prior: float = 0.1,
    prior_weight: float = 4.0,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``template``, ``rule`` (or null) and ``verdict`` (allow or block)."""
    host, path = split_url(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = path_templates(judged, max_children)
    blocked = F.count_if(F.col("_rule.verdict") == "block")
    counts = judged.groupBy("host", "parent", "template").agg(
        F.count("_rule.verdict").alias("n"), blocked.alias("blocked")
    )
    # At most max_children + 1 siblings share a parent.
    family = Window.partitionBy("host", "parent")
    all_n, all_blocked = F.sum("n").over(family), F.sum("blocked").over(family)
    common = all_blocked / F.greatest(all_n, F.lit(1))
    spread = F.sqrt(common * (1 - common) / F.greatest("n", F.lit(1)))
    alike = (F.col("n") > 0) & (F.abs(F.col("blocked") / F.greatest("n", F.lit(1)) - common) <= 2 * spread)
    counts = counts.withColumn("_alike", alike)
    merged = Window.partitionBy("host", "parent", "_alike")
    n = F.when(F.col("_alike"), F.sum("n").over(merged)).otherwise(F.col("n"))
    bad = F.when(F.col("_alike"), F.sum("blocked").over(merged)).otherwise(F.col("blocked"))
    rejected = counts.withColumn("_share", (bad + prior * prior_weight) / (n + prior_weight))
    rejected = rejected.filter(F.col("_share") >= purity).select("host", "parent", "template", F.lit("block").alias("_learned"))
    return (
        judged.join(rejected, ["host", "parent", "template"], "left")
        .withColumn("rule", F.col("_rule.site"))
        .withColumn("verdict", F.coalesce("_rule.verdict", "_learned", F.lit("allow")))
        .drop("_rule", "_learned", "parent")
    )
