"""Staging of the application event log.

The raw log keeps the JSON names and loose types of the app (``userId`` is
text, empty for logged-out rows; ``registration`` is an epoch-millisecond
double).  Staging renames to snake case, converts to the declared types and
quarantines rows whose values do not fit, in one pass of column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import blank_to_null, fits_int, text_to_int, whole_double_to_bigint
from starloom.sources.songs import Staged

#: Raw log name, staged name and staged type, in staged column order.
LOG_COLUMNS: list[tuple[str, str, str]] = [
    ("artist", "artist", "string"),
    ("auth", "auth", "string"),
    ("firstName", "first_name", "string"),
    ("gender", "gender", "string"),
    ("itemInSession", "item_in_session", "int"),
    ("lastName", "last_name", "string"),
    ("length", "length", "double"),
    ("level", "level", "string"),
    ("location", "location", "string"),
    ("method", "method", "string"),
    ("page", "page", "string"),
    ("registration", "registration", "bigint"),
    ("sessionId", "session_id", "bigint"),
    ("song", "song", "string"),
    ("status", "status", "int"),
    ("ts", "ts", "bigint"),
    ("userAgent", "user_agent", "string"),
    ("userId", "user_id", "int"),
    ("src_file", "src_file", "string"),
]
STAGED_LOG_NAMES = [s for _, s, _ in LOG_COLUMNS]
LOG_TEXT_COLUMNS = [s for _, s, t in LOG_COLUMNS if t == "string"]

#: The raw log's columns and types.
RAW_LOG_DDL = (
    "artist string, auth string, firstName string, gender string, itemInSession bigint, lastName string, length double, "
    "level string, location string, method string, page string, registration double, sessionId bigint, song string, "
    "status bigint, ts bigint, userAgent string, userId string, src_file string"
)

#: The page value that marks a song play.
PLAY_PAGE = "NextSong"


def user_id_int(raw) -> "F.Column":
    """``userId`` text as INT: NULL when empty or blank, else its integer value."""
    return text_to_int(blank_to_null(raw))


def stage_log(events: DataFrame) -> Staged:
    """Typed, snake-case event rows plus quarantined rows with a reason.

    Repeated rows are kept.  A non-empty ``userId`` that is not an integer, a
    fractional ``registration``, or a position or status beyond 32 bits sends
    the row to quarantine.
    """
    uid_raw = blank_to_null(F.col("userId"))
    uid = text_to_int(uid_raw)
    reg = whole_double_to_bigint(F.col("registration"))
    checks = [
        (uid_raw.isNotNull() & uid.isNull(), "userId is not an integer"),
        (F.col("registration").isNotNull() & reg.isNull(), "registration is not a whole number"),
        (~fits_int(F.col("itemInSession")), "itemInSession does not fit INT"),
        (~fits_int(F.col("status")), "status does not fit INT"),
    ]
    reason = F.concat_ws("; ", *[F.when(cond, F.lit(msg)) for cond, msg in checks])
    converted = {
        "item_in_session": F.when(fits_int(F.col("itemInSession")), F.col("itemInSession").cast("int")),
        "status": F.when(fits_int(F.col("status")), F.col("status").cast("int")),
        "registration": reg,
        "user_id": uid,
        "session_id": F.col("sessionId").cast("bigint"),
        "ts": F.col("ts").cast("bigint"),
        "length": F.col("length").cast("double"),
    }
    cols = [converted.get(staged, F.col(raw)).alias(staged) for raw, staged, _ in LOG_COLUMNS]
    record = F.to_json(F.struct(*[F.col(raw) for raw, _, _ in LOG_COLUMNS]))
    typed = events.select(*cols, record.alias("__record"), reason.alias("__reason"))
    rows = typed.where(F.col("__reason") == "").select(*STAGED_LOG_NAMES)
    quarantine = typed.where(F.col("__reason") != "").select(
        F.col("src_file"), F.col("__record").alias("record"), F.col("__reason").alias("reason")
    )
    return Staged(rows, quarantine)


def plays(events: DataFrame) -> DataFrame:
    """Raw log rows that are song plays (``page`` exactly 'NextSong')."""
    return events.where(F.col("page") == PLAY_PAGE)
