"""Merkle manifest of a document table: a hash tree per group, whose leaf places come from bitmaps of ids.

1. *Ranks.*  The ids of a group go into bitmaps of ``IDS_PER_BITMAP`` bits, built where the ids are.  A directory
   holds the running total of their set bits.  The place of a leaf is the directory entry of its bitmap plus the set bits
   below its own, so leaves are never sorted.
2. *Levels.*  The place divided by ``FANOUT`` is the key of the parent, the remainder the slot of the node in it.
   Each level is one aggregation into slot arrays of ``FANOUT`` hashes, one eighth as large as the last.
3. *Paths.*  From the root down, each node gets the hashes beside it on every level, so a changed leaf can be
   folded to the root it would give, without the other documents.

Groups are in bytewise order under the root, the null group first.  A group or table of one leaf is its own root.
Leaves ascend by id, null ids first.  Rows of one id are ordered by their leaf hash and keep a leaf each;
fully equal rows are handled as one with a count until their places are given.  Extra columns pass through, but those
named like an added column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import release, stage

FANOUT = 8
ID_BITS = 10
IDS_PER_BITMAP = 1 << ID_BITS
#: Before every block of a real id.
_NULL_BLOCK = -(1 << 62)


def row_hash(*columns: str) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives together with the hashes beside its path."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x.left, node, x.right), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all hashes beside a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x.left, x.right)), ""), 256)


def _with_total_before(rows: DataFrame, group: list[str], part: Column, order: str, value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the earlier rows of the group.

    ``part`` ascends with ``order``.  Only the rows of one part, and the totals of the parts, are ordered together.
    """
    keys = [*group, "part"]
    earlier_parts = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("part", part)
    parts = rows.groupBy(*keys).agg(F.sum(value).alias("total"))
    parts = parts.select(*keys, F.coalesce(F.sum("total").over(earlier_parts), F.lit(0)).alias("base"))
    inner = F.coalesce(F.sum(value).over(earlier_rows), F.lit(0))
    return rows.withColumn("inner", inner).join(parts, keys).withColumn("before", F.col("base") + F.col("inner")).drop("part", "base", "inner")


def bitmap_directory(rows: DataFrame) -> DataFrame:
    """Bitmap, repeated ids, leaves ``before`` and leaves ``n`` of the whole group, per ``grp`` and ``block`` of ids."""
    # Ids travel to their bitmap, eight bytes each; partial bitmaps would be larger than the few ids in them.
    ids = rows.select("grp", "block", "bit", "copies").repartition("grp", "block")
    ids = ids.groupBy("grp", "block", "bit").agg(F.sum("copies").alias("copies"))
    repeated = F.when(F.col("copies") > 1, F.struct("bit", (F.col("copies") - 1).alias("surplus")))
    blocks = ids.groupBy("grp", "block").agg(
        F.substring(F.bitmap_construct_agg("bit"), 1, IDS_PER_BITMAP // 8).alias("bitmap"),
        F.collect_list(repeated).alias("repeated"),
        F.sum("copies").alias("leaves"),
    )
    blocks = stage(blocks, "bitmaps")
    sizes = blocks.groupBy("grp").agg(F.sum("leaves").alias("n"))
    return _with_total_before(blocks, ["grp"], F.shiftright("block", 12), "block", "leaves").join(sizes, "grp")


def _rank() -> Column:
    """Leaves of the bitmap whose id is smaller than the row's own."""
    whole = F.shiftright("bit", 3).cast("int")
    last = F.conv(F.hex(F.substring("bitmap", whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.bit_count(last.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int)) - 1")))
    surplus = F.aggregate(
        F.filter("repeated", lambda x: x.bit < F.col("bit")), F.lit(0).cast("long"), lambda total, x: total + x.surplus
    )
    return F.bitmap_count(F.substring("bitmap", F.lit(1), whole)) + below + surplus


def place_leaves(leaves: DataFrame, doc_id: str, group: str, leaf: str) -> DataFrame:
    """(``grp``, ``place``, ``n``, ``node``, ``item``) for each row: its place among the ``n`` leaves of its group."""
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("grp"),
        F.coalesce(F.shiftright(F.col(doc_id).cast("long"), ID_BITS), F.lit(_NULL_BLOCK)).alias("block"),
        F.coalesce(F.col(doc_id).cast("long").bitwiseAND(F.lit(IDS_PER_BITMAP - 1)), F.lit(0)).cast("long").alias("bit"),
        F.col(leaf).alias("node"),
        F.struct(*leaves.columns).alias("item"),
    )
    rows = stage(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")), "leaves")
    directory = stage(bitmap_directory(rows), "directory")
    ranked = rows.join(directory, ["grp", "block"]).select(
        *rows.columns,
        "n",
        (F.col("before") + _rank()).alias("place"),
        F.exists("repeated", lambda x: x.bit == F.col("bit")).alias("shared"),
    )
    ranked = stage(ranked, "ranked")
    # Rows that share their id follow each other by leaf hash.
    order = F.concat("node", F.hex(F.xxhash64("item")))
    shared = _with_total_before(
        ranked.filter("shared").withColumn("order", order), ["grp", "block", "bit"], F.substring("node", 1, 3), "order", "copies"
    )
    shared = shared.withColumn("place", F.explode(F.expr("sequence(place + before, place + before + copies - 1)")))
    columns = ["grp", "place", "n", "node", "item"]
    placed = stage(ranked.filter("not shared").select(*columns).unionByName(shared.select(*columns)), "placed")
    release(rows, directory, ranked)
    return placed


def _next_level(nodes: DataFrame) -> DataFrame:
    """One row per run of ``FANOUT`` neighbours, with the run and the hash of it.  A node alone in its tree is kept."""
    member = F.struct((F.col("place") % FANOUT).alias("slot"), "node", "item")
    runs = nodes.groupBy("grp", F.expr(f"place div {FANOUT}").alias("place"), "n").agg(
        F.array_sort(F.collect_list(member)).alias("run")
    )
    joined = F.sha2(F.array_join("run.node", ""), 256)
    return runs.withColumn("node", F.when(F.col("n") > 1, joined).otherwise(F.col("run")[0].node))


def _build(nodes: DataFrame, most: int) -> list[DataFrame]:
    """All levels above ``nodes``, the lowest first; no tree has more than ``most`` nodes."""
    levels = []
    while most > 1 or not levels:
        levels.append(stage(_next_level(nodes), "level"))
        smaller = F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n")
        nodes = levels[-1].select("grp", "place", smaller, "node", F.lit(None).alias("item"))
        most = -(-most // FANOUT)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The items of the lowest level, each with the columns of ``above`` and its own ``path`` put before that one."""
    extra = [c for c in above.columns if c not in ("grp", "place", "path")]
    for level in reversed(levels):
        members = level.drop("node").join(above, ["grp", "place"])
        members = members.select("grp", "place", "n", "path", *extra, "run.node", F.posexplode("run").alias("slot", "member"))
        beside = F.struct(
            F.array_join(F.slice("node", F.lit(1), F.col("slot")), "").alias("left"),
            F.array_join(F.slice("node", F.col("slot") + 2, F.lit(FANOUT)), "").alias("right"),
        )
        above = members.select(
            "grp",
            (F.col("place") * FANOUT + F.col("slot")).alias("place"),
            F.when(F.col("n") > 1, F.concat(F.array(beside), "path")).otherwise(F.col("path")).alias("path"),
            *extra,
            "member.item",
        )
        if level is not levels[0]:
            above = above.drop("item")
    return above


def build_manifest(leaves: DataFrame, doc_id: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``: the hashes left and right of the path on every level."""
    placed = place_leaves(leaves, doc_id, group, leaf)
    most = placed.agg(F.max("n")).first()[0] or 0
    trees = _build(placed, most)
    release(placed)
    # The groups are few: one row each.
    subroots = trees[-1].select("grp", "node")
    count = subroots.count()
    order = Window.partitionBy("top").orderBy("grp")
    tops = subroots.withColumn("top", F.lit("")).select(
        F.col("top").alias("grp"),
        (F.row_number().over(order) - 1).cast("long").alias("place"),
        F.lit(count).cast("long").alias("n"),
        "node",
        F.struct("grp", F.col("node").alias("subroot")).alias("item"),
    )
    upper = _build(tops, count)
    none = F.array().cast("array<struct<left:string,right:string>>")
    roots = upper[-1].select("grp", "place", F.col("node").alias("root"), none.alias("path"))
    groups = _descend(upper, roots).select("item.*", F.lit(0).cast("long").alias("place"), "root", "path")
    added = ["subroot", "root", "path"]
    columns = [F.col("item")[c].alias(c) for c in leaves.columns if c not in added]
    return _descend(trees, groups).select(*columns, *added)
