"""Removal of boilerplate lines: lines that many distinct sites carry.

Each line hash gets a HyperLogLog sketch of its sites; the sketches merge by aggregation, so a line on a
million sites costs no more than one on ten.  Lines whose estimate lies near the threshold are
counted again exactly.  A widespread line is boilerplate if at least ``min_sites`` different texts hold it that
consist mostly of words of their own.  It is then cut out of every document.

A text that was copied to many sites makes all its lines widespread, and is thereby told from a text with a common
footer.  Its own lines are content, so they stay in every copy; which copy to keep is left to near-copy removal.

Lines are compared without surrounding blanks.  Blank lines are never removed for being common.  A null
site counts as one site of its own.  A null text stays null, and a text of boilerplate only becomes
empty; no row is dropped.  Lines to remove are looked up by the hash of the whole text, so null and
repeated ids do no harm; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small
from starloom.session import release, stage

SKETCH_BITS = 10
#: Four standard errors of a sketch with 2 ** SKETCH_BITS registers.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: A text is taken for a copy if widespread lines make up this share of it.
COPIED_SHARE = 0.5


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\f"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def document_lines(documents: DataFrame, site: str) -> DataFrame:
    """(``text_key``, ``text_chars``, ``site``, ``line_key``, ``line_chars``) of every line that is not blank."""
    lines = F.filter(F.split("text", "\n"), lambda x: _trimmed(x) != "")
    return documents.select(
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.length("text").alias("text_chars"),
        F.inline(F.transform(lines, lambda x: F.struct(_line_key(x).alias("line_key"), F.length(_trimmed(x)).alias("line_chars")))),
    )


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(``line_key``, ``sites``) of the lines on at least ``min_sites`` distinct sites.

    ``sites`` is exact near the threshold and an estimate above it.
    """
    spread = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")
    )
    spread = stage(spread.filter(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")
    near = F.col("sites") <= min_sites * (1 + MARGIN)
    exact = (
        lines.join(spread.filter(near).select("line_key"), "line_key", "left_semi")
        .distinct()
        .groupBy("line_key")
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return spread.filter(~near).unionByName(exact)


def independent_lines(held: DataFrame, least: int) -> DataFrame:
    """``line_key`` of the lines in at least ``least`` texts that consist mostly of their own words.

    ``held`` has one row (``text_key``, ``line_key``, ``line_chars``, ``text_chars``) for each text and widespread line.
    """
    spread = held.groupBy("text_key").agg((F.sum("line_chars") / F.max("text_chars")).alias("share"))
    own = spread.filter(F.col("share") < COPIED_SHARE).select("text_key")
    return held.join(own, "text_key").groupBy("line_key").count().filter(F.col("count") >= least).select("line_key")


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``documents`` without the lines that ``min_sites`` sites or more carry, and ``removed_lines``."""
    lines = document_lines(documents, site)
    common = stage(widespread_lines(lines.select("site", "line_key"), min_sites), "line-sites")
    # While the widespread lines are few, no other line needs to be shuffled again.
    held = lines.drop("site").join(broadcast_if_small(common.select("line_key")), "line_key").distinct()
    held = stage(held, "held-lines")
    boilerplate = stage(independent_lines(held, min_sites), "boilerplate")
    release(common)
    # Equal texts lose the same lines, so one row per distinct text says what to cut.
    cuts = (
        held.join(boilerplate, "line_key")
        .groupBy("text_key")
        .agg(F.collect_set("line_key").alias("_cut"))
    )
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    joined = keyed.join(cuts.withColumnRenamed("text_key", "_text_key"), "_text_key", "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_cut", _line_key(x)))
    cut = F.col("_cut").isNotNull()
    columns = [c for c in documents.columns if c != "removed_lines"]
    return (
        joined.withColumn("_kept", F.when(cut, kept))
        .withColumn("removed_lines", F.when(cut, F.size(F.split("text", "\n")) - F.size("_kept")).otherwise(0))
        .withColumn("text", F.when(cut, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .select(*columns, "removed_lines")
    )
