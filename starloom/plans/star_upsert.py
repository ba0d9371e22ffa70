"""The row-wise-upsert profile of the song-play star, as set-based merges.

A row-at-a-time loader inserts songs and artists from the first record of
each song file, then for each play upserts the user, inserts the time row if
absent, looks up the song and appends the play.  Here each table is one merge
over an explicit arrival order -- song files by path, plays by
``(ts, sessionId, itemInSession)`` -- with stored rows ahead of new ones:

* songs, time: insert-if-absent (first row per key wins);
* users: names and gender from the first play, level from the last;
* artists: name from the first record, location and coordinates from the last;
* songplays: appended, numbered 1..n in play order above the stored maximum,
  with song and artist ids from the lowest matching song id.

A play without a user id fails the load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import identity_key
from starloom.functions.time import epoch_ms_to_timestamp, time_dimension_columns
from starloom.operators.joins import first_per_key, lookup_first
from starloom.operators.loads import insert_ignore, upsert_columns
from starloom.operators.quality import QualityError
from starloom.operators.tables import TableStore, table_store
from starloom.plans import inputs
from starloom.session import cut_lineage, release, staged_frames
from starloom.sources.logs import plays, user_id_int

PLAY_ORDER = ["ts", "sessionId", "itemInSession"]
#: The five tables and their columns, in the order in which they load.
TABLES = {
    "songs": "song_id string, title string, artist_id string, year int, duration double",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "time": "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday string",
    "songplays": "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, song_id string, "
                 "artist_id string, session_id bigint, location string, user_agent string",
}
SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def validate_songs(first_records: DataFrame) -> None:
    bad = first_records.where(
        F.col("song_id").isNull()
        | F.col("title").isNull()
        | F.col("duration").isNull()
        | (F.col("year") < 0)
        | (F.col("duration") < 0)
    )
    if bad.limit(1).count():
        raise QualityError("songs load failed: a record lacks song_id, title or duration, or is negative")


def songs_batch(first_records: DataFrame) -> DataFrame:
    return first_records.select("song_id", "title", "artist_id", "year", "duration", "path")


def merge_songs(target: DataFrame | None, first_records: DataFrame) -> DataFrame:
    """Insert-if-absent by song id, the smallest path first."""
    validate_songs(first_records)
    batch = songs_batch(first_records).select("song_id", "title", "artist_id", "year", "duration", F.col("path").alias("__path"))
    if target is not None:
        target = target.withColumn("__path", F.lit(""))
    merged = insert_ignore(target, batch, ["song_id"], ["__path"])
    return merged.drop("__path")


def merge_artists(target: DataFrame | None, first_records: DataFrame) -> DataFrame:
    """Per artist id: the first record's name, the last record's location and coordinates."""
    rows = first_records.where(F.col("artist_id").isNotNull())
    first_names = rows.groupBy("artist_id").agg(F.min_by(F.struct("artist_name"), "path").alias("__f"))
    if first_names.where(F.col("__f.artist_name").isNull()).limit(1).count():
        raise QualityError("artists load failed: the first record of an artist has no name")
    batch = rows.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        F.col("path").alias("__path"),
    )
    if target is not None:
        target = target.withColumn("__path", F.lit(""))
    merged = upsert_columns(target, batch, ["artist_id"], ["location", "latitude", "longitude"], ["__path"])
    return merged.drop("__path")


def validate_plays(events: DataFrame) -> None:
    if plays(events).where(user_id_int("userId").isNull()).limit(1).count():
        raise QualityError("load failed: a play has an empty or missing userId")


def merge_users(target: DataFrame | None, events: DataFrame) -> DataFrame:
    """Names and gender from the user's first play, level from the last (even NULL)."""
    batch = plays(events).select(
        user_id_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *[F.col(c).alias(f"__{c}") for c in PLAY_ORDER],
    )
    order = [f"__{c}" for c in PLAY_ORDER]
    if target is not None:
        target = target.select(*[F.col(c) for c in target.columns], *[F.lit(None).cast("bigint").alias(o) for o in order])
    merged = upsert_columns(target, batch, ["user_id"], ["level"], order)
    return merged.drop(*order)


def time_batch(events: DataFrame) -> DataFrame:
    starts = plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return starts.select(*time_dimension_columns(F.col("start_time"), "monday0"))


def merge_time(target: DataFrame | None, events: DataFrame) -> DataFrame:
    """Insert-if-absent by start time (millisecond precision)."""
    batch = time_batch(events)
    if target is None:
        return batch
    return target.unionByName(batch.join(target.select("start_time"), "start_time", "left_anti"))


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with their artist's stored name: the lookup side of the fact."""
    return songs.join(artists.select("artist_id", "name"), "artist_id").select(
        F.col("title").alias("song"), F.col("name").alias("artist"), F.col("duration").alias("length"), "song_id", "artist_id"
    )


def songplays_batch(events: DataFrame, songs: DataFrame, artists: DataFrame, start_id: int = 1) -> DataFrame:
    """Every play, numbered from ``start_id`` in play order, with looked-up ids.

    Identical log rows are first folded into one row with a count, so a
    large group of copies neither lands in one join task nor is sorted row
    by row; each distinct row gets a block of consecutive ids and is expanded
    back into its copies at the end.  The log is read once: numbering writes the
    folded rows, and the lookup starts from these.  Remaining columns break ties
    deterministically.
    """
    cols = ["ts", "sessionId", "itemInSession", "userId", "level", "location", "userAgent", "song", "artist", "length"]
    rows = plays(events).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    keys = ["song", "artist", "length"]
    # The lookup returns at most one song for a play, so ids given before it stay valid and it runs once.
    numbered = identity_key(rows, [F.col(c) for c in cols], start_id, "__first_id", weight="__copies")
    matched = lookup_first(numbered, song_lookup(songs, artists), keys, "song_id", ["artist_id"])
    expanded = matched.withColumn("__k", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    return expanded.select(
        (F.col("__first_id") + F.col("__k")).alias("songplay_id"),
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_int("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("bigint").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


# -- table jobs over a source folder --------------------------------------


def _stored(store: TableStore, name: str) -> DataFrame | None:
    return store.read(name) if store.exists(name) else None


def upsert_songs(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Insert-if-absent the first song records into the stored songs table; return the table."""
    store = table_store(spark, target_dir, "upsert-star")
    store.replace("songs", merge_songs(_stored(store, "songs"), inputs.first_song_records(spark, source_dir).rows))
    return store.read("songs")


def upsert_artists(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge artists by id into the stored table, updating location and coordinates."""
    store = table_store(spark, target_dir, "upsert-star")
    store.replace("artists", merge_artists(_stored(store, "artists"), inputs.first_song_records(spark, source_dir).rows))
    return store.read("artists")


def upsert_users(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge users by id into the stored table, updating the level."""
    store = table_store(spark, target_dir, "upsert-star")
    events = inputs.events(spark, source_dir)
    validate_plays(events)
    store.replace("users", merge_users(_stored(store, "users"), events))
    return store.read("users")


def upsert_time(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Insert-if-absent the play timestamps into the stored time table."""
    store = table_store(spark, target_dir, "upsert-star")
    store.replace("time", merge_time(_stored(store, "time"), inputs.events(spark, source_dir)))
    return store.read("time")


def _append_plays(store: TableStore, events: DataFrame, songs: DataFrame, artists: DataFrame, start_id: int) -> str:
    """Append the numbered plays, then delete the files that numbering wrote; return the folder of the new rows."""
    before = staged_frames()
    written = store.append("songplays", songplays_batch(events, songs, artists, start_id))
    release(*staged_frames() - before)
    return written


def upsert_songplays(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append every play to the stored fact, ids above its maximum; return the appended rows.

    Song and artist ids are looked up in the stored songs and artists, which
    are merged from the song files first.
    """
    store = table_store(spark, target_dir, "upsert-star")
    records = cut_lineage(inputs.first_song_records(spark, source_dir).rows)
    store.replace("songs", merge_songs(_stored(store, "songs"), records))
    store.replace("artists", merge_artists(_stored(store, "artists"), records))
    start = 1
    if store.exists("songplays"):
        start = (store.read("songplays").agg(F.max("songplay_id")).first()[0] or 0) + 1
    written = _append_plays(store, inputs.events(spark, source_dir), store.read("songs"), store.read("artists"), start)
    return spark.read.parquet(written).select(*SONGPLAY_COLUMNS)


def top_songs_by_plays(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k most played catalogue songs under the upsert lookup rules.

    Plays are counted per lookup key (title, artist, length) before they meet
    the catalogue, so the join sees one row per distinct key and a hot song
    is one row; the ranking is a top-k, evaluated per partition before
    merging.
    """
    records = cut_lineage(inputs.first_song_records(spark, source_dir).rows)
    songs = merge_songs(None, records)
    artists = merge_artists(None, records)
    keys = ["song", "artist", "length"]
    per_key = plays(inputs.events(spark, source_dir)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__plays"))
    lookup = first_per_key(song_lookup(songs, artists), keys, "song_id", ["artist_id"])
    counts = per_key.join(lookup, keys).groupBy("song_id").agg(F.sum("__plays").cast("bigint").alias("plays"))
    top = counts.orderBy(F.desc("plays"), F.asc("song_id")).limit(k)
    # The window runs over the k surviving rows only.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("song_id"))).cast("int"))
    named = ranked.join(songs.select("song_id", "title", "artist_id"), "song_id", "left").join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    )
    return named.select("rank", "song_id", "title", "artist_name", "plays")


# -- the full load ------------------------------------------------------------


def load_upsert_star(spark: SparkSession, source_dir: str, store: TableStore, fresh: bool = False) -> str:
    """Merge the whole input into the store's five tables; return the new fact segment.

    With ``fresh``, or if the store has none of the tables, all five are dropped and created empty first.
    Songs and artists load before the log.  Every failure condition is checked
    before the first write, so a failed load leaves all tables unchanged.
    """
    fresh = fresh or not any(store.exists(name) for name in TABLES)

    def stored(name: str) -> DataFrame | None:
        return None if fresh else _stored(store, name)

    records = cut_lineage(inputs.first_song_records(spark, source_dir).rows)
    events = inputs.events(spark, source_dir)
    validate_plays(events)
    validate_songs(records)
    songs, artists = merge_songs(stored("songs"), records), merge_artists(stored("artists"), records)
    users, time = merge_users(stored("users"), events), merge_time(stored("time"), events)
    if fresh:
        for name, ddl in TABLES.items():
            store.recreate(name, ddl)
    for name, rows in (("songs", songs), ("artists", artists), ("users", users), ("time", time)):
        store.replace(name, rows)
    start = (store.read("songplays").agg(F.max("songplay_id")).first()[0] or 0) + 1 if store.exists("songplays") else 1
    return _append_plays(store, events, store.read("songs"), store.read("artists"), start)


def upsert_star_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, fresh: bool = False
) -> DataFrame:
    """Load fresh tables, or merge into those under ``target_dir`` unless ``fresh``; return this run's fact."""
    store = table_store(spark, target_dir, "upsert-star")
    written = load_upsert_star(spark, source_dir, store, fresh)
    return spark.read.parquet(written).select(*SONGPLAY_COLUMNS)


# -- reference SQL (DuckDB, over the raw tables) used to test these jobs ------


def _upsert_cte() -> str:
    from starloom.sources.songs import SONG_RECORDS_CTE_SQL

    return f"""{SONG_RECORDS_CTE_SQL},
upsert_songs AS (
    SELECT song_id, arg_min(struct_pack(title := title, artist_id := artist_id, year := year, duration := duration), path)
               AS v
    FROM first_song_records GROUP BY song_id
),
songs AS (SELECT song_id, v.title AS title, v.artist_id AS artist_id, v.year AS year, v.duration AS duration FROM upsert_songs),
upsert_artists AS (
    SELECT artist_id, arg_min(struct_pack(n := artist_name), path) AS f,
           arg_max(struct_pack(l := artist_location, la := artist_latitude, lo := artist_longitude), path) AS l
    FROM first_song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
),
artists AS (
    SELECT artist_id, f.n AS name, l.l AS location, l.la AS latitude, l.lo AS longitude FROM upsert_artists
),
lookup AS (
    SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
    FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY s.title, a.name, s.duration
),
songplays AS (
    SELECT CAST(row_number() OVER (ORDER BY p.ts NULLS FIRST, p.sessionId NULLS FIRST, p.itemInSession NULLS FIRST,
                                   p.userId NULLS FIRST, p.level NULLS FIRST, p.location NULLS FIRST,
                                   p.userAgent NULLS FIRST, p.song NULLS FIRST, p.artist NULLS FIRST,
                                   p.length NULLS FIRST, k.song_id NULLS FIRST) AS BIGINT) AS songplay_id,
           make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(NULLIF(trim(p.userId), '') AS INTEGER) AS user_id,
           p.level, k.song_id, k.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
    FROM listen_events p LEFT JOIN lookup k ON k.title = p.song AND k.name = p.artist AND k.duration = p.length
    WHERE p.page = 'NextSong'
)"""


UPSERT_SONGS_SQL = f"WITH {_upsert_cte()}\nSELECT * FROM songs"
UPSERT_ARTISTS_SQL = f"WITH {_upsert_cte()}\nSELECT * FROM artists"
UPSERT_SONGPLAYS_SQL = f"WITH {_upsert_cte()}\nSELECT * FROM songplays"

UPSERT_USERS_SQL = """
WITH p AS (
    SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level,
           row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS first_rank,
           row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS last_rank
    FROM listen_events WHERE page = 'NextSong'
)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM p f JOIN p l ON f.user_id = l.user_id AND f.first_rank = 1 AND l.last_rank = 1
"""

UPSERT_TIME_SQL = """
WITH t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM listen_events WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS VARCHAR) AS weekday
FROM t
"""

TOP_SONGS_BY_PLAYS_SQL = f"""
WITH {_upsert_cte()},
counts AS (SELECT song_id, count(*) AS plays FROM songplays WHERE song_id IS NOT NULL GROUP BY song_id),
top AS (SELECT song_id, plays, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM counts)
SELECT CAST(t.rank AS INTEGER) AS rank, t.song_id, s.title, a.name AS artist_name, t.plays
FROM top t LEFT JOIN songs s ON s.song_id = t.song_id LEFT JOIN artists a ON a.artist_id = s.artist_id
WHERE t.rank <= 10
"""
