"""Finding the plays of a session, a user or a song title, as support requests need them.

The plays are stored once.  Their order lets a request by any of the three keys skip most files, and Bloom filters let a
request for a value that nobody has skip all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.loads import layout_interleaved, lookup_key
from starloom.operators.tables import TableStore, table_store
from starloom.plans import inputs
from starloom.sources.logs import plays

#: Kinds of request and the column that each looks up.
KINDS = {"session": "session_id", "user": "user_id", "song": "song"}
#: For each kind, a value that nobody has.
ABSENT = {"session": "-1", "user": "no such user", "song": "no such song"}
FOUND_COLUMNS = ["start_time", "user_id", "session_id", "item_in_session", "song", "artist"]
#: Rows of a page, the smallest part of a file that a lookup can skip.
PAGE_ROWS = 1000


def _with_filters(writer: DataFrameWriter) -> DataFrameWriter:
    writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS).option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in KINDS.values():
        writer = writer.option(f"parquet.bloom.filter.enabled#{lookup_key(column)}", "true")
    return writer


def store_plays(store: TableStore, events: DataFrame, files: int | None = None) -> None:
    """Store all plays for lookups.  By default there are 64 files, or more if the session uses more shuffle partitions."""
    rows = plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("sessionId").cast("bigint").alias("session_id"),
        F.col("itemInSession").cast("bigint").alias("item_in_session"),
        "song",
        "artist",
    )
    files = files or max(64, int(store.spark.conf.get("spark.sql.shuffle.partitions")))
    store.replace("plays", layout_interleaved(rows, ["user_id", "song"], files, within=["session_id"]), prepare=_with_filters)


def plays_of(stored: DataFrame, kind: str, values: Sequence[str]) -> DataFrame:
    """Plays whose key of this kind is, as text, one of ``values``; ``kind`` and ``value`` come first."""
    column = KINDS[kind]
    hashes = stored.sparkSession.range(1).select(*[F.xxhash64(F.lit(v)) for v in values]).first()
    # Plain comparisons with numbers reach the files' statistics and filters.
    near = reduce(or_, [F.col(lookup_key(column)) == F.lit(h) for h in hashes])
    text = F.col(column).cast("string")
    return stored.where(near & text.isin(list(values))).select(F.lit(kind).alias("kind"), text.alias("value"), *FOUND_COLUMNS)


def answer_requests(stored: DataFrame, requests: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per request (kind, value) and play found, or one without a play."""
    asked = stored.sparkSession.createDataFrame(list(requests), "kind string, value string")
    kinds = {k: sorted({v for kind, v in requests if kind == k}) for k in KINDS}
    found = reduce(DataFrame.unionByName, [plays_of(stored, k, v) for k, v in kinds.items() if v])
    # The requests are the caller's own list.  Answers may be many, so they are not shuffled by request.
    answered = found.join(F.broadcast(asked), ["kind", "value"])
    without = asked.join(found.select("kind", "value").distinct(), ["kind", "value"], "left_anti")
    return answered.unionByName(without, allowMissingColumns=True)


def usual_requests(stored: DataFrame) -> list[tuple[str, str]]:
    """For each kind the value with the most plays (ties: the smallest), and one that nobody has."""
    requests = []
    for kind, column in KINDS.items():
        named = stored.where(F.col(column).cast("string") != "")
        top = named.groupBy(column).count().orderBy(F.desc("count"), column).first()
        requests += [(kind, str(top[0]))] if top else []
        requests.append((kind, ABSENT[kind]))
    return requests


def find_plays(
    spark: SparkSession, source_dir: str, requests: Sequence[tuple[str, str]] | None = None, target_dir: str | None = None
) -> DataFrame:
    """Answer requests for plays from the stored table, which is written first if there is none."""
    store = table_store(spark, target_dir, "play-lookup")
    if not store.exists("plays"):
        store_plays(store, inputs.events(spark, source_dir))
    stored = store.read("plays")
    return answer_requests(stored, requests or usual_requests(stored))


# -- reference SQL (DuckDB, over the raw tables) used to test this job ---------

FIND_PLAYS_SQL = """
WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
requests AS (
    (SELECT 'session' AS kind, CAST(sessionId AS VARCHAR) AS value FROM plays WHERE sessionId IS NOT NULL
     GROUP BY sessionId ORDER BY count(*) DESC, sessionId LIMIT 1)
    UNION ALL
    (SELECT 'user', userId FROM plays WHERE userId <> '' GROUP BY userId ORDER BY count(*) DESC, userId LIMIT 1)
    UNION ALL
    (SELECT 'song', song FROM plays WHERE song <> '' GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
    UNION ALL VALUES ('session', '-1'), ('user', 'no such user'), ('song', 'no such song')
)
SELECT kind, value, make_timestamp(ts * 1000) AS start_time, userId AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session, song, artist
FROM requests LEFT JOIN plays
  ON value = CASE kind WHEN 'session' THEN CAST(sessionId AS VARCHAR) WHEN 'user' THEN userId ELSE song END
"""
