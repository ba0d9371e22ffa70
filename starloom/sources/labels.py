"""Code tables extracted from the label blocks of a SAS format program.

A label program holds blocks such as::

    value i94model
        1 = 'Air'
        9 = 'Not reported' ;

Each block starts at the first case-sensitive occurrence of its marker (even
inside a comment) and ends at the next ``;`` (even inside quotes).  The
marker's own line and lines without ``=`` are skipped; every other line is a
``code = label`` pair.  Both sides are stripped of white space (tabs and
carriage returns included) and then, when they start with a single quote,
lose their first and last characters, so padding inside quotes survives.

All of this is column expressions over ``(path, body)`` rows: many programs
parse in parallel and nothing is gathered on the driver except the (bounded)
list of malformed lines used for the error message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.quality import QualityError

#: Marker of each label block and the code table it fills.
CODE_TABLE_MARKERS = [
    ("i94cntyl", "i94cit_res"),
    ("i94prtl", "i94port"),
    ("i94model", "i94mode"),
    ("i94addrl", "i94addr"),
    ("I94VISA", "i94visa"),
]
#: Code tables whose codes are numbers (declared DOUBLE).
NUMERIC_CODE_TABLES = ("i94cit_res", "i94mode", "i94visa")
#: Label column name of each code table as declared.
LABEL_COLUMNS = {"i94cit_res": "country", "i94port": "port", "i94mode": "mode", "i94addr": "addr", "i94visa": "type"}


def slice_between(text: Column, marker: Column, end: str = ";") -> Column:
    """Text from the first occurrence of ``marker`` up to (not including) the next ``end``.

    NULL when the marker or the end is missing.
    """
    start = F.instr(text, marker)
    tail = F.when(start > 0, text.substr(start, F.length(text)))
    stop = F.instr(tail, F.lit(end))
    return F.when(stop > 0, tail.substr(F.lit(1), stop - 1))


def strip_unquote(side: Column) -> Column:
    """Strip white space, then drop the first and last characters of quoted text."""
    stripped = F.regexp_replace(side, r"^\s+|\s+$", "")
    return F.when(stripped.startswith("'"), stripped.substr(F.lit(2), F.length(stripped) - 2)).otherwise(stripped)


def label_lines(programs: DataFrame, markers=CODE_TABLE_MARKERS) -> DataFrame:
    """One row per (program, marker, line of the block): the raw material of the pairs.

    Columns ``path, table_name, block_found, line_pos, line``; ``block_found``
    is false (with NULL lines) when the marker or its ``;`` is missing.
    """
    marker_rows = F.array(*[F.struct(F.lit(m).alias("marker"), F.lit(t).alias("table_name")) for m, t in markers])
    per_marker = programs.select("path", "body", F.explode(marker_rows).alias("__m")).select(
        "path", F.col("__m.table_name").alias("table_name"), slice_between(F.col("body"), F.col("__m.marker")).alias("block")
    )
    return per_marker.select(
        "path",
        "table_name",
        F.col("block").isNotNull().alias("block_found"),
        F.posexplode_outer(F.split(F.col("block"), "\n")).alias("line_pos", "line"),
    )


def extract_code_rows(programs: DataFrame, markers=CODE_TABLE_MARKERS) -> tuple[DataFrame, DataFrame]:
    """Code rows and problems of every program.

    Rows: ``path, table_name, line_pos, code, code_num, label`` in file order
    (``line_pos``), repeated codes kept.  Problems: ``path, table_name,
    line_pos, problem`` for missing blocks and malformed lines.
    """
    lines = label_lines(programs, markers)
    pairs = lines.where((F.col("line_pos") > 0) & F.col("line").contains("="))
    parts = F.split(F.col("line"), "=", -1)
    code_side = F.regexp_replace(parts[0], r"^\s+|\s+$", "")
    label_side = F.regexp_replace(parts[1], r"^\s+|\s+$", "")
    problem = (
        F.when(F.size(parts) > 2, F.lit("more than one '=' on a line"))
        .when((code_side == "") | (label_side == ""), F.lit("empty side of '='"))
    )
    checked = pairs.select(
        "path", "table_name", "line_pos", strip_unquote(parts[0]).alias("code"), strip_unquote(parts[1]).alias("label"),
        problem.alias("problem"),
    )
    rows = checked.where(F.col("problem").isNull()).select(
        "path",
        "table_name",
        "line_pos",
        "code",
        F.when(F.col("table_name").isin(*NUMERIC_CODE_TABLES), F.col("code").try_cast("double")).alias("code_num"),
        "label",
    )
    missing = lines.where(~F.col("block_found")).select(
        "path", "table_name", F.lit(None).cast("int").alias("line_pos"), F.lit("marker or ';' not found").alias("problem")
    )
    problems = checked.where(F.col("problem").isNotNull()).select("path", "table_name", "line_pos", "problem").unionByName(missing)
    return rows, problems


def code_rows_or_fail(programs: DataFrame, markers=CODE_TABLE_MARKERS) -> DataFrame:
    """Code rows of every program; raise if any block is missing or a line is malformed."""
    rows, problems = extract_code_rows(programs, markers)
    found = problems.limit(20).collect()
    if found:
        listed = "; ".join(f"{r['path']} {r['table_name']} line {r['line_pos']}: {r['problem']}" for r in found)
        raise QualityError(f"label extraction failed: {listed}")
    return rows


def code_table(rows: DataFrame, table_name: str, first_only: bool = False) -> DataFrame:
    """One code table ``(code, <label column>)`` with codes typed as declared.

    ``first_only`` keeps the first label in file order for a repeated code,
    which is what a lookup needs.
    """
    part = rows.where(F.col("table_name") == table_name)
    code = F.col("code_num") if table_name in NUMERIC_CODE_TABLES else F.col("code")
    out = part.select("path", "line_pos", code.alias("code"), F.col("label").alias(LABEL_COLUMNS[table_name]))
    if first_only:
        label = LABEL_COLUMNS[table_name]
        out = out.groupBy("code").agg(F.min_by(F.col(label), F.struct("path", "line_pos")).alias(label))
        return out
    return out.select("code", LABEL_COLUMNS[table_name])


#: Label extraction as DuckDB SQL over a ``label_files`` table: a CTE list
#: defining ``code_rows(path, table_name, line_pos, code, code_num, label)``
#: with the same rows as :func:`extract_code_rows`, used to test the Spark job.
CODE_ROWS_CTE_SQL = r"""
label_markers(marker, table_name) AS (
    VALUES ('i94cntyl', 'i94cit_res'), ('i94prtl', 'i94port'), ('i94model', 'i94mode'),
           ('i94addrl', 'i94addr'), ('I94VISA', 'i94visa')
),
label_tails AS (
    SELECT f.path, m.table_name, substr(f.body, strpos(f.body, m.marker)) AS tail
    FROM label_files f, label_markers m
    WHERE strpos(f.body, m.marker) > 0
),
label_blocks AS (
    SELECT path, table_name, string_split(substr(tail, 1, strpos(tail, ';') - 1), chr(10)) AS parts
    FROM label_tails WHERE strpos(tail, ';') > 0
),
label_lines AS (
    SELECT path, table_name, pos - 1 AS line_pos, parts[pos] AS line
    FROM (SELECT path, table_name, parts, generate_subscripts(parts, 1) AS pos FROM label_blocks)
),
label_sides AS (
    SELECT path, table_name, line_pos,
           regexp_replace(string_split(line, '=')[1], '^\s+|\s+$', '', 'g') AS c,
           regexp_replace(string_split(line, '=')[2], '^\s+|\s+$', '', 'g') AS l
    FROM label_lines
    WHERE line_pos > 0 AND contains(line, '=')
),
code_rows AS (
    SELECT path, table_name, CAST(line_pos AS INTEGER) AS line_pos,
           CASE WHEN starts_with(c, '''') THEN substr(c, 2, length(c) - 2) ELSE c END AS code,
           CASE WHEN table_name IN ('i94cit_res', 'i94mode', 'i94visa')
                THEN TRY_CAST(CASE WHEN starts_with(c, '''') THEN substr(c, 2, length(c) - 2) ELSE c END AS DOUBLE)
           END AS code_num,
           CASE WHEN starts_with(l, '''') THEN substr(l, 2, length(l) - 2) ELSE l END AS label
    FROM label_sides
),
code_first AS (
    SELECT path, table_name, code, code_num, arg_min(label, line_pos) AS label
    FROM code_rows GROUP BY path, table_name, code, code_num
)"""
