"""Listening analytics over the event log.

Every report aggregates plays (log rows with ``page`` exactly 'NextSong')
with partial aggregation, so one account holding a tenth of all rows costs
one partial row per task instead of one oversized group.  Where an order
within a user matters (level history), rows are first cut into time buckets
so no single task sorts a whole heavy user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_date, epoch_ms_to_timestamp
from starloom.plans import inputs
from starloom.sources.logs import plays, user_id_int

#: Relative standard error of the daily distinct-user sketch.  The report
#: promises a worst-case error of 2% per day; this keeps it at four standard
#: errors (few groups, large counts: where a sketch pays off).
DAILY_USERS_RSD = 0.005
#: Accuracy of percentile sketches: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000
#: Width of the time buckets that split a user's plays for ordered scans.
HISTORY_BUCKET_MS = 3_600_000


def _non_empty_user():
    return F.col("userId") != ""


def _user_or_null():
    return F.when(_non_empty_user(), F.col("userId"))


def daily_activity(events: DataFrame, approx: bool = False) -> DataFrame:
    p = plays(events)
    users = (
        F.approx_count_distinct(_user_or_null(), DAILY_USERS_RSD).cast("double").alias("users_estimate")
        if approx
        else F.count_distinct(_user_or_null()).alias("users")
    )
    return p.groupBy(epoch_ms_to_date("ts").alias("day")).agg(users, F.count(F.lit(1)).alias("plays"))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_activity(inputs.events(spark, source_dir))


def daily_active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct playing users per day from a HyperLogLog++ sketch (bounded memory per day)."""
    return daily_activity(inputs.events(spark, source_dir), approx=True)


def song_listeners_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners per played (song, artist), within the promised 5%.

    A per-group sketch costs about 12 KB per song at this accuracy whatever
    the song's audience, so millions of songs would hold gigabytes of
    sketches in every task.  Counting the distinct (song, artist, user) pairs
    first, with map-side de-duplication, and then counting per song is exact
    (so within any error bound) and shuffles one small row per listening pair.
    """
    p = plays(inputs.events(spark, source_dir)).where(_non_empty_user())
    per_listener = p.groupBy("song", "artist", "userId").agg(F.count(F.lit(1)).alias("__plays"))
    return per_listener.groupBy("song", "artist").agg(
        F.sum("__plays").cast("bigint").alias("plays"),
        F.count(F.lit(1)).cast("double").alias("listeners_estimate"),
    )


def plays_by_hour_level(spark: SparkSession, source_dir: str) -> DataFrame:
    p = plays(inputs.events(spark, source_dir))
    return p.groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_user_or_null()).alias("users")
    )


def listening_time_by_user_month(spark: SparkSession, source_dir: str) -> DataFrame:
    p = plays(inputs.events(spark, source_dir)).where(_non_empty_user())
    return p.groupBy(
        user_id_int("userId").alias("user_id"), F.date_format(epoch_ms_to_timestamp("ts"), "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds"))


def artist_play_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, listeners and play share per logged artist name.

    The share's denominator is one scalar aggregate, computed first and used
    as a literal, so no global window or cross join is needed.
    """
    p = plays(inputs.events(spark, source_dir)).where(F.col("artist").isNotNull())
    total = p.count()
    per_artist = p.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_user_or_null()).alias("listeners")
    )
    return per_artist.withColumn("play_share", F.col("plays") / F.lit(float(total) if total else None))


def level_runs(events: DataFrame, bucket_ms: int = HISTORY_BUCKET_MS) -> DataFrame:
    """Maximal runs of consecutive plays of one user at one level.

    Copies of a play are folded into one row with a count first.  Step 1
    finds runs inside (user, time bucket) groups with a window; step 2
    merges a bucket's first run into the previous bucket's last run when the
    level did not change, over the (much smaller) table of bucket runs.
    """
    rows = (
        plays(events)
        .where(_non_empty_user())
        .groupBy(
            user_id_int("userId").alias("user_id"),
            "level",
            F.struct(F.col("ts"), F.col("sessionId"), F.col("itemInSession")).alias("pos"),
            F.floor(F.col("ts") / bucket_ms).alias("bucket"),
        )
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    w = Window.partitionBy("user_id", "bucket").orderBy("pos")
    changed = (~F.col("level").eqNullSafe(F.lag("level").over(w))).cast("int")
    local = rows.withColumn("__chg", F.coalesce(changed, F.lit(1))).withColumn(
        "__run", F.sum("__chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    bucket_runs = local.groupBy("user_id", "bucket", "__run").agg(
        F.first("level").alias("level"), F.min("pos").alias("start"), F.sum("__copies").alias("plays")
    )
    w2 = Window.partitionBy("user_id").orderBy("start")
    flag = F.coalesce((~F.col("level").eqNullSafe(F.lag("level").over(w2))).cast("int"), F.lit(1))
    numbered = bucket_runs.withColumn("__flag", flag).withColumn(
        "__id", F.sum("__flag").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = numbered.groupBy("user_id", "__id").agg(
        F.first("level").alias("level"), F.min("start").alias("start"), F.sum("plays").alias("plays")
    )
    w3 = Window.partitionBy("user_id").orderBy("start")
    return runs.select(
        "user_id",
        "level",
        epoch_ms_to_timestamp(F.col("start.ts")).alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("start").over(w3)["ts"]).alias("valid_to"),
        F.col("plays").cast("bigint").alias("plays"),
    )


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_runs(inputs.events(spark, source_dir))


def sessions(events: DataFrame) -> DataFrame:
    """One row per (user, session id) of logged-in rows, exact copies counted once."""
    rows = events.where(_non_empty_user()).distinct()
    is_play = F.col("page") == "NextSong"
    per = rows.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("__first"),
        F.max("ts").alias("__last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.count_distinct(F.when(is_play, F.struct("song", "artist"))).alias("distinct_songs"),
    )
    return per.select(
        user_id_int("userId").alias("user_id"),
        F.col("sessionId").cast("bigint").alias("session_id"),
        epoch_ms_to_timestamp("__first").alias("started"),
        epoch_ms_to_timestamp("__last").alias("ended"),
        ((F.col("__last") - F.col("__first")) / 1000.0).alias("duration_seconds"),
        "events",
        "plays",
        "distinct_songs",
    )


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions(inputs.events(spark, source_dir))


def session_duration_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    ps = [0.5, 0.9, 0.99]
    q = sessions(inputs.events(spark, source_dir)).agg(
        F.percentile_approx("duration_seconds", ps, PERCENTILE_ACCURACY).alias("__q")
    )
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("__q").alias("duration_seconds"))).alias("__r")
    ).select(F.col("__r.p").alias("p"), F.col("__r.duration_seconds").alias("duration_seconds"))


#: Log pages that change or end a subscription.
SUBSCRIPTION_PAGES = {"upgrades": "Submit Upgrade", "downgrades": "Submit Downgrade", "cancellations": "Cancellation Confirmation"}


def subscription_changes(events: DataFrame) -> DataFrame:
    """Per UTC day: upgrades, downgrades, cancellations and distinct upgrading users.

    Only the three pages are read (the filter reaches the scan) and they are
    counted with one partial aggregation per day.
    """
    rows = events.where(F.col("page").isin(*SUBSCRIPTION_PAGES.values()))
    page = F.col("page")
    return rows.groupBy(epoch_ms_to_date("ts").alias("day")).agg(
        *[F.count_if(page == value).alias(name) for name, value in SUBSCRIPTION_PAGES.items()],
        F.count_distinct(F.when((page == SUBSCRIPTION_PAGES["upgrades"]) & _non_empty_user(), F.col("userId"))).alias(
            "upgrading_users"
        ),
    )


def subscription_changes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscription_changes(inputs.events(spark, source_dir))


def match_rates(events: DataFrame, records: DataFrame) -> DataFrame:
    """Per day: plays, exact catalogue matches and artist-name matches.

    Plays are first counted per (day, song, artist, length), then marked by
    existence joins against the distinct catalogue keys, so neither side
    fans out and copies never travel through the joins.  After the count a
    key has at most one row per day, so the joins cannot be skewed.
    """
    counted = plays(events).groupBy(epoch_ms_to_date("ts").alias("day"), "song", "artist", "length").agg(
        F.count(F.lit(1)).alias("__n")
    )
    exact = records.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).distinct().withColumn("__exact", F.lit(True))
    names = records.select(F.col("artist_name").alias("artist")).distinct().withColumn("__name", F.lit(True))
    marked = counted.join(exact, ["song", "artist", "length"], "left").join(names, ["artist"], "left")
    per_day = marked.groupBy("day").agg(
        F.sum("__n").alias("plays"),
        F.sum(F.when(F.col("__exact"), F.col("__n")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col("__name"), F.col("__n")).otherwise(0)).alias("artist_matched"),
    )
    return per_day.select(
        "day",
        F.col("plays").cast("bigint"),
        F.col("matched").cast("bigint"),
        F.col("artist_matched").cast("bigint"),
        (F.col("matched") / F.col("plays")).alias("match_rate"),
    )


def play_match_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_rates(inputs.events(spark, source_dir), inputs.song_records(spark, source_dir).rows)


# -- reference SQL (DuckDB, over the raw tables) used to test these jobs ------

_PLAY_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"
_USER_OR_NULL = "CASE WHEN userId <> '' THEN userId END"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_PLAY_DAY} AS day, count(DISTINCT {_USER_OR_NULL}) AS users, count(*) AS plays
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
"""

PLAYS_BY_HOUR_LEVEL_SQL = f"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT {_USER_OR_NULL}) AS users
FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2
"""

LISTENING_TIME_BY_USER_MONTH_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, strftime(make_timestamp(ts * 1000), '%Y-%m') AS month,
       count(*) AS plays, sum(length) AS seconds
FROM listen_events WHERE page = 'NextSong' AND userId <> '' GROUP BY userId, 2
"""

ARTIST_PLAY_COUNTS_SQL = f"""
SELECT artist, count(*) AS plays, count(DISTINCT {_USER_OR_NULL}) AS listeners,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS play_share
FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist
"""

SESSION_SUMMARY_SQL = """
WITH logged_in AS (SELECT DISTINCT * FROM listen_events WHERE userId <> '')
SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id,
       make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       CAST(max(ts) - min(ts) AS DOUBLE) / 1000.0 AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(s := song, a := artist) END) AS distinct_songs
FROM logged_in GROUP BY userId, sessionId
"""

USER_LEVEL_HISTORY_SQL = """
WITH p AS (
    SELECT TRY_CAST(userId AS INTEGER) AS user_id, level, ts, sessionId, itemInSession
    FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), flagged AS (
    SELECT *, CASE WHEN lag(level) OVER w IS NOT DISTINCT FROM level THEN 0 ELSE 1 END AS chg
    FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)
), numbered AS (
    SELECT *, sum(chg) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM flagged
), runs AS (
    SELECT user_id, run_id, any_value(level) AS level, min(ts) AS start_ts, count(*) AS plays
    FROM numbered GROUP BY user_id, run_id
)
SELECT user_id, level, make_timestamp(start_ts * 1000) AS valid_from,
       make_timestamp(lead(start_ts) OVER (PARTITION BY user_id ORDER BY run_id) * 1000) AS valid_to, plays
FROM runs
"""


def _match_rate_sql() -> str:
    from starloom.sources.songs import SONG_RECORDS_CTE_SQL

    return f"""
WITH {SONG_RECORDS_CTE_SQL},
exact AS (SELECT DISTINCT title, artist_name, duration FROM song_records),
names AS (SELECT DISTINCT artist_name FROM song_records),
p AS (SELECT {_PLAY_DAY} AS day, song, artist, length FROM listen_events WHERE page = 'NextSong')
SELECT p.day, count(*) AS plays, count(e.title) AS matched, count(n.artist_name) AS artist_matched,
       CAST(count(e.title) AS DOUBLE) / count(*) AS match_rate
FROM p
LEFT JOIN exact e ON e.title = p.song AND e.artist_name = p.artist AND e.duration = p.length
LEFT JOIN names n ON n.artist_name = p.artist
GROUP BY p.day
"""


PLAY_MATCH_RATE_DAILY_SQL = _match_rate_sql()

SUBSCRIPTION_CHANGES_DAILY_SQL = f"""
SELECT {_PLAY_DAY} AS day,
       count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       count(*) FILTER (WHERE page = 'Cancellation Confirmation') AS cancellations,
       count(DISTINCT CASE WHEN page = 'Submit Upgrade' AND userId <> '' THEN userId END) AS upgrading_users
FROM listen_events WHERE page IN ('Submit Upgrade', 'Submit Downgrade', 'Cancellation Confirmation')
GROUP BY 1
"""
