"""Keyed lookup tables built from the daily event CSV exports.

The CSV files arrive as a table of raw lines ``(path, line_no, line)``.  They
are parsed in parallel with ``from_csv`` (comma separator, double-quote
quoting with doubled quotes inside), header lines dropped, and consolidated
into one fully quoted CSV of eleven columns.  Three keyed tables answer one
question each:

* ``session_items``: the play at a position of a session;
* ``user_sessions``: a user's session in play order;
* ``song_listeners``: who listened to a song title.

A keyed store keeps the last row written per key, so each table is one
aggregation with ``max_by`` over file order (path, then line number), and is
laid out grouped by its partition key and sorted by its clustering key, so a
lookup by key reads only the files and row groups that can hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.casts import text_to_bigint, text_to_int
from starloom.operators.loads import layout_keyed, read_csv_quoted, write_csv_quoted
from starloom.operators.tables import TableStore, table_store
from starloom.session import ensure_conf, new_run_dir, read_input

EVENT_LINES_TABLE = "event_csv_lines"

#: Header of the daily event CSV files, in column order.
CSV_HEADER = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
#: Raw positions kept by the consolidation, and their output names.
KEPT_FIELDS = [
    (0, "artist"), (2, "firstName"), (3, "gender"), (4, "itemInSession"), (5, "lastName"), (6, "length"),
    (7, "level"), (8, "location"), (12, "sessionId"), (13, "song"), (16, "userId"),
]
CONSOLIDATED_COLUMNS = [name for _, name in KEPT_FIELDS]

_CSV_SCHEMA = ", ".join(f"f{i} string" for i in range(len(CSV_HEADER)))
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Data lines parsed by position: ``path, line_no`` and the eleven kept fields.

    Line 0 of each file is its header.  An empty field is empty text, never
    NULL, as the raw text has no NULL.
    """
    parsed = lines.where(F.col("line_no") != 0).select(
        "path", "line_no", F.from_csv(F.col("line"), _CSV_SCHEMA, _CSV_OPTIONS).alias("__r")
    )
    return parsed.select(
        "path", "line_no", *[F.coalesce(F.col(f"__r.f{i}"), F.lit("")).alias(name) for i, name in KEPT_FIELDS]
    )


def consolidate(lines: DataFrame) -> DataFrame:
    """Events with a non-empty artist, repeated lines kept, with their file position."""
    return parse_event_lines(lines).where(F.col("artist") != "")


def _last_in_file_order(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row that comes last in file order."""
    keyed = rows.select(*keys, F.struct(*values).alias("__v"), F.struct("path", "line_no").alias("__pos"))
    agg = keyed.groupBy(*keys).agg(F.max_by("__v", "__pos").alias("__v"))
    return agg.select(*keys, "__v.*")


def session_items_from(events: DataFrame) -> DataFrame:
    rows = events.select(
        "path",
        "line_no",
        text_to_bigint("sessionId").alias("session_id"),
        text_to_int("itemInSession").alias("item_in_session"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        F.col("length").try_cast("float").alias("song_length"),
    )
    return _last_in_file_order(rows, ["session_id", "item_in_session"], ["artist_name", "song_title", "song_length"])


def user_sessions_from(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId") != "").select(
        "path",
        "line_no",
        text_to_int("userId").alias("user_id"),
        text_to_bigint("sessionId").alias("session_id"),
        text_to_int("itemInSession").alias("item_in_session"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    return _last_in_file_order(
        rows, ["user_id", "session_id", "item_in_session"], ["artist_name", "song_title", "first_name", "last_name"]
    )


def song_listeners_from(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId") != "").select(
        "path",
        "line_no",
        F.col("song").alias("song_title"),
        text_to_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    return _last_in_file_order(rows, ["song_title", "user_id"], ["first_name", "last_name"])


#: The three keyed tables: builder, partition key, clustering key, schema.
KEYED_TABLES = {
    "session_items": (session_items_from, ["session_id"], ["item_in_session"],
                      "session_id bigint, item_in_session int, artist_name string, song_title string, song_length float"),
    "user_sessions": (user_sessions_from, ["user_id", "session_id"], ["item_in_session"],
                      "user_id int, session_id bigint, item_in_session int, artist_name string, song_title string, "
                      "first_name string, last_name string"),
    "song_listeners": (song_listeners_from, ["song_title"], ["user_id"],
                       "song_title string, user_id int, first_name string, last_name string"),
}


def write_keyed(store: TableStore, name: str, events: DataFrame) -> DataFrame:
    """Build one keyed table, lay it out by key and replace it; return it read back."""
    build, partition_key, clustering_key, ddl = KEYED_TABLES[name]
    table = layout_keyed(build(events), partition_key, clustering_key)
    store.replace(name, table)
    schema = T.StructType.fromDDL(ddl)
    return store.spark.read.schema(schema).parquet(store.path_of(name))


def top_key(counts: DataFrame, count_col: str, tie_breakers: list[str]) -> DataFrame:
    """The one row with the largest count, ties to the smallest keys (a top-1)."""
    return counts.orderBy(F.desc(count_col), *[F.asc(c) for c in tie_breakers]).limit(1)


def busiest_session_item(items: DataFrame) -> DataFrame:
    """The last position of the session with most rows, in one aggregation."""
    per_session = items.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.max_by(F.struct("artist_name", "song_title", "song_length"), "item_in_session").alias("__last"),
    )
    return top_key(per_session, "__rows", ["session_id"]).select("__last.*")


def busiest_user_session(sessions: DataFrame) -> DataFrame:
    """Every row of the (user, session) pair with most rows, in play order."""
    counts = sessions.groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("__rows"))
    pick = F.broadcast(top_key(counts, "__rows", ["user_id", "session_id"]).select("user_id", "session_id"))
    rows = sessions.join(pick, ["user_id", "session_id"], "left_semi")
    return rows.select("item_in_session", "artist_name", "song_title", "first_name", "last_name").orderBy("item_in_session")


def most_heard_song_listeners(listeners: DataFrame) -> DataFrame:
    """Listeners of the title with the most user ids, by ascending user id."""
    counts = listeners.groupBy("song_title").agg(F.count(F.lit(1)).alias("__users"))
    pick = F.broadcast(top_key(counts, "__users", ["song_title"]).select("song_title"))
    rows = listeners.join(pick, "song_title", "left_semi")
    return rows.select("user_id", "first_name", "last_name").orderBy("user_id")


# -- jobs over a source folder ----------------------------------------------


def event_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_conf(spark)
    return read_input(spark, source_dir, EVENT_LINES_TABLE)


def event_csv_consolidation(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Write all kept events as one fully quoted CSV; return the file read back.

    Many tasks write the file and read it.  Only if a raw line holds a line break inside a field must one task read it.
    """
    path = target_path or new_run_dir(spark, "event-csv") + "/events.csv"
    lines = event_lines(spark, source_dir)
    write_csv_quoted(consolidate(lines).select(*CONSOLIDATED_COLUMNS), path)
    line_breaks = not lines.where(F.col("line").contains("\n")).isEmpty()
    return read_csv_quoted(spark, path, CONSOLIDATED_COLUMNS, line_breaks)


def _write_table(spark: SparkSession, source_dir: str, name: str, target_dir: str | None) -> DataFrame:
    store = table_store(spark, target_dir, "keyed")
    return write_keyed(store, name, consolidate(event_lines(spark, source_dir)))


def session_items_table(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Plays keyed by (session_id, item_in_session), grouped by session, last row per key."""
    return _write_table(spark, source_dir, "session_items", target_dir)


def user_sessions_table(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Plays keyed by (user_id, session_id, item_in_session), grouped by user session in play order."""
    return _write_table(spark, source_dir, "user_sessions", target_dir)


def song_listeners_table(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Listeners keyed by (song_title, user_id), grouped by title, ordered by user id."""
    return _write_table(spark, source_dir, "song_listeners", target_dir)


def session_item_lookup(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    return busiest_session_item(session_items_table(spark, source_dir, target_dir))


def user_session_playlist(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    return busiest_user_session(user_sessions_table(spark, source_dir, target_dir))


def song_listeners(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    return most_heard_song_listeners(song_listeners_table(spark, source_dir, target_dir))
