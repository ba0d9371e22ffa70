"""Staging of song catalogue files.

A song file holds one JSON object per line, normally a single line.  The raw
files arrive as a table of ``(path, body)``; :func:`song_file_lines` explodes
the bodies into lines and :func:`stage_song_records` types each line against
the declared catalogue schema, sending lines that are not JSON objects, or
whose values do not convert, to a quarantine frame instead.

Everything is column expressions over the exploded lines, so parsing runs in
the executors, in parallel over files, with no Python in the hot path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import converts, text_to_double, text_to_int

#: The ten fields of a song record and their declared types, in file order.
SONG_FIELDS: list[tuple[str, str]] = [
    ("num_songs", "int"),
    ("artist_id", "string"),
    ("artist_latitude", "double"),
    ("artist_longitude", "double"),
    ("artist_location", "string"),
    ("artist_name", "string"),
    ("song_id", "string"),
    ("title", "string"),
    ("duration", "double"),
    ("year", "int"),
]
SONG_FIELD_NAMES = [n for n, _ in SONG_FIELDS]


@dataclass
class Staged:
    """A staging result: the typed rows and the quarantined ones with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def song_file_lines(song_files: DataFrame) -> DataFrame:
    """One row per non-empty line of each body: ``path, line_no, line``.

    ``line_no`` is the 0-based position of the line in its body, counting
    empty lines, so it points back to the file.
    """
    exploded = song_files.select("path", F.posexplode(F.split(F.col("body"), "\n")).alias("line_no", "line"))
    return exploded.where(~F.col("line").rlike(r"^\s*$")).select(
        "path", F.col("line_no").cast("int").alias("line_no"), "line"
    )


def _typed(raw: Column, type_name: str) -> Column:
    if type_name == "int":
        return text_to_int(raw)
    if type_name == "double":
        return text_to_double(raw)
    return raw


#: Closes the array that a line is read in, so that nothing after the line's object is overlooked.
_END = "end of line"


def _objects_in(line: str) -> Column:
    """The line's objects, followed by the closing one; null if the line is not strict JSON."""
    closed = F.concat(F.lit("["), F.col(line), F.lit(f',{{"{_END}":""}}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(closed, "array<map<string,string>>", strict)


def _only_object(objects: Column) -> Column:
    """The line's object, or null unless it is the only thing on the line."""
    ended = F.map_contains_key(F.get(objects, F.lit(1)), _END)
    return F.when((F.size(objects) == 2) & ended, F.get(objects, F.lit(0)))


def is_json_object(line: str) -> Column:
    """True when the text is exactly one JSON object: strictly quoted, with nothing after it."""
    return _only_object(_objects_in(line)).isNotNull()


def read_records(lines: DataFrame) -> DataFrame:
    """``path, line_no, line`` and ``record``: the line's JSON object as a map, or null if it is not one.

    An object may repeat a key; its first value counts.  The parse is a generator, so the optimizer cannot repeat it
    for every field.
    """
    parsed = lines.select("path", "line_no", "line", F.explode_outer(F.array(_objects_in("line"))).alias("__objects"))
    return parsed.select("path", "line_no", "line", _only_object(F.col("__objects")).alias("record"))


def type_song_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and a quarantine reason to ``path, line_no, line``.

    Fields are matched by key, case-sensitively.
    """
    return _typed_lines(read_records(lines), [(F.try_element_at("record", F.lit(n)), n, t) for n, t in SONG_FIELDS])


def _typed_lines(parsed: DataFrame, fields: list[tuple[Column, str, str]]) -> DataFrame:
    """``path, line_no, line``, the typed fields (given as text, name and type) and the reason to set a line aside."""
    typed = {n: _typed(raw, t) for raw, n, t in fields}
    bad = F.concat_ws(",", *[F.when(~converts(raw, typed[n]), F.lit(n)) for raw, n, t in fields if t != "string"])
    reason = F.when(F.col("record").isNull(), F.lit("not a JSON object")).when(
        bad != "", F.concat(F.lit("value does not convert: "), bad)
    )
    return parsed.select("path", "line_no", "line", *[v.alias(n) for n, v in typed.items()], reason.alias("reason"))


def stage_song_records(song_files: DataFrame) -> Staged:
    """Typed song records, one per valid line, plus the quarantined lines.

    Rows: ``path, line_no`` and the ten fields.  Quarantine: ``path, line_no,
    line, reason``.  Repeated bodies and repeated song ids are all kept.
    """
    typed = type_song_lines(song_file_lines(song_files))
    rows = typed.where(F.col("reason").isNull()).select("path", "line_no", *SONG_FIELD_NAMES)
    quarantine = typed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return Staged(rows, quarantine)


#: JSON paths of the catalogue staging table, in the order of its columns.
SONG_JSON_PATHS = [
    ("$.num_songs", "num_songs", "int"),
    ("$.artist_id", "artist_id", "string"),
    ("$.artist_name", "artist_name", "string"),
    ("$.artist_latitude", "artist_latitude", "double"),
    ("$.artist_longitude", "artist_longitude", "double"),
    ("$.artist_location", "artist_location", "string"),
    ("$.song_id", "song_id", "string"),
    ("$.title", "title", "string"),
    ("$.duration", "duration", "double"),
    ("$.year", "year", "int"),
]


def stage_by_json_paths(lines: DataFrame, paths: list[tuple[str, str, str]]) -> Staged:
    """Stage JSON lines through an ordered list of JSON paths.

    The i-th path fills the i-th declared column, whatever the names: binding
    is by position.  ``paths`` holds ``(json_path, column, type)`` triples.
    Plain keys (``$.title``) all come from one parse of the line.
    """

    def text(path: str) -> Column:
        key = re.fullmatch(r"\$\.(\w+)", path)
        return F.try_element_at("record", F.lit(key[1])) if key else F.get_json_object("line", path)

    out = _typed_lines(read_records(lines), [(text(p), c, t) for p, c, t in paths])
    columns = [c for _, c, _ in paths]
    return Staged(
        out.where(F.col("reason").isNull()).select("path", "line_no", *columns),
        out.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason"),
    )


def first_record_per_file(song_files: DataFrame) -> Staged:
    """The first non-empty line of each body, typed; later lines are ignored.

    A file whose first line is not a valid record is quarantined.  Taking the
    first element of the split body keeps this a per-row expression: no
    shuffle, no window.
    """
    first = song_files.select(
        "path",
        F.filter(F.split(F.col("body"), "\n"), lambda s: ~s.rlike(r"^\s*$")).alias("__lines"),
        F.split(F.col("body"), "\n").alias("__all"),
    ).select(
        "path",
        F.col("__lines")[0].alias("line"),
        (F.array_position(F.col("__all"), F.col("__lines")[0]) - 1).cast("int").alias("line_no"),
    ).where(F.col("line").isNotNull())
    typed = type_song_lines(first)
    rows = typed.where(F.col("reason").isNull()).select("path", *SONG_FIELD_NAMES)
    quarantine = typed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return Staged(rows, quarantine)


#: Song record staging as DuckDB SQL over a ``song_files`` table: a CTE list
#: defining ``song_records`` with the same rows and types as
#: :func:`stage_song_records`, used to test the Spark job.
SONG_RECORDS_CTE_SQL = r"""
song_line_parts AS (
    SELECT path, string_split(body, chr(10)) AS parts FROM song_files
),
song_lines AS (
    SELECT path, CAST(pos - 1 AS INTEGER) AS line_no, parts[pos] AS line
    FROM (SELECT path, parts, generate_subscripts(parts, 1) AS pos FROM song_line_parts)
    WHERE NOT regexp_matches(parts[pos], '^\s*$')
),
song_raw AS (
    SELECT path, line_no, line,
           coalesce(TRY(json_type(line)) = 'OBJECT', false) AS is_object,
           TRY(json_extract_string(line, '$.num_songs')) AS r_num_songs,
           TRY(json_extract_string(line, '$.artist_id')) AS artist_id,
           TRY(json_extract_string(line, '$.artist_latitude')) AS r_artist_latitude,
           TRY(json_extract_string(line, '$.artist_longitude')) AS r_artist_longitude,
           TRY(json_extract_string(line, '$.artist_location')) AS artist_location,
           TRY(json_extract_string(line, '$.artist_name')) AS artist_name,
           TRY(json_extract_string(line, '$.song_id')) AS song_id,
           TRY(json_extract_string(line, '$.title')) AS title,
           TRY(json_extract_string(line, '$.duration')) AS r_duration,
           TRY(json_extract_string(line, '$.year')) AS r_year
    FROM song_lines
),
song_typed AS (
    SELECT *,
           CASE WHEN regexp_matches(r_num_songs, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r_num_songs) AS INTEGER) END AS num_songs,
           TRY_CAST(r_artist_latitude AS DOUBLE) AS artist_latitude,
           TRY_CAST(r_artist_longitude AS DOUBLE) AS artist_longitude,
           TRY_CAST(r_duration AS DOUBLE) AS duration,
           CASE WHEN regexp_matches(r_year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r_year) AS INTEGER) END AS year
    FROM song_raw
),
song_records AS (
    SELECT path, line_no, num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
           artist_name, song_id, title, duration, year
    FROM song_typed
    WHERE is_object
      AND (r_num_songs IS NULL OR num_songs IS NOT NULL)
      AND (r_artist_latitude IS NULL OR artist_latitude IS NOT NULL)
      AND (r_artist_longitude IS NULL OR artist_longitude IS NOT NULL)
      AND (r_duration IS NULL OR duration IS NOT NULL)
      AND (r_year IS NULL OR year IS NOT NULL)
),
first_song_lines AS (
    SELECT path, min(line_no) AS line_no FROM song_lines GROUP BY path
),
first_song_records AS (
    SELECT r.* FROM song_records r JOIN first_song_lines f ON r.path = f.path AND r.line_no = f.line_no
)"""
