"""Staging of song files, log rows, event CSV lines and label programs (made-up inputs)."""

import pytest
from builders import log_rows, song_body, song_files

from starloom.operators.quality import QualityError
from starloom.plans.keyed import consolidate, parse_event_lines
from starloom.sources.labels import code_rows_or_fail, extract_code_rows
from starloom.sources.logs import stage_log
from starloom.sources.songs import (
    SONG_JSON_PATHS,
    first_record_per_file,
    song_file_lines,
    stage_by_json_paths,
    stage_song_records,
)


@pytest.fixture(scope="module")
def dirty_songs(spark):
    two = song_body(song_id="S2a", title="Two A", duration=1.5) + "\n" + song_body(song_id="S2b", title="Two B", duration=2.5)
    return song_files(
        spark,
        [
            ("p/quoted.json", '{"song_id": "SQ", "title": "Q", "duration": "219.94343", "year": "1987"}'),
            ("p/missing.json", '{"song_id": "SM", "title": "M"}'),
            ("p/truncated.json", '{"song_id": "ST", "title'),
            ("p/two.json", two),
            ("p/bad_year.json", '{"song_id": "SB", "year": "19x7"}'),
            ("p/fraction_year.json", '{"song_id": "SF", "year": 1987.5}'),
            ("p/escaped.json", '{"song_id": "SE", "title": "Caf\\u00e9 \\"Live\\"", "artist_name": "Ana"}'),
            ("p/array.json", "[1, 2]"),
            ("p/blank_first.json", "\n" + song_body(song_id="SL", title="Later line")),
            ("p/case.json", '{"Song_Id": "X", "song_id": "SC"}'),
        ],
    )


def test_song_records_are_typed_and_quarantined(dirty_songs):
    staged = stage_song_records(dirty_songs)
    rows = {(r.path, r.line_no): r for r in staged.rows.collect()}
    bad = {r.path: r.reason for r in staged.quarantine.collect()}
    q = rows[("p/quoted.json", 0)]
    assert (q.duration, q.year) == (219.94343, 1987)
    m = rows[("p/missing.json", 0)]
    assert m.duration is None and m.artist_name is None
    assert rows[("p/two.json", 0)].song_id == "S2a" and rows[("p/two.json", 1)].song_id == "S2b"
    assert rows[("p/escaped.json", 0)].title == 'Café "Live"'
    assert rows[("p/blank_first.json", 1)].song_id == "SL"
    assert rows[("p/case.json", 0)].song_id == "SC"
    assert set(bad) == {"p/truncated.json", "p/bad_year.json", "p/fraction_year.json", "p/array.json"}
    assert "year" in bad["p/bad_year.json"]


def test_first_record_ignores_later_lines(dirty_songs):
    first = first_record_per_file(dirty_songs)
    rows = {r.path: r for r in first.rows.collect()}
    assert rows["p/two.json"].song_id == "S2a"
    assert rows["p/blank_first.json"].song_id == "SL"
    assert "p/truncated.json" in {r.path for r in first.quarantine.collect()}


def test_json_path_staging_equals_key_staging(dirty_songs):
    by_key = stage_song_records(dirty_songs).rows
    by_path = stage_by_json_paths(song_file_lines(dirty_songs), SONG_JSON_PATHS).rows
    cols = by_key.columns
    assert sorted(map(tuple, by_path.select(*cols).collect()), key=repr) == sorted(
        map(tuple, by_key.collect()), key=repr
    )


def test_json_paths_bind_by_position(spark):
    lines = spark.createDataFrame([("p", 0, '{"a": "x", "b": "7"}')], "path string, line_no int, line string")
    staged = stage_by_json_paths(lines, [("$.b", "first", "int"), ("$.a", "second", "string")]).rows.first()
    assert (staged.first, staged.second) == (7, "x")


def test_log_staging(spark):
    events = log_rows(
        spark,
        [
            dict(ts=1, page="NextSong", userId="12", sessionId=3_000_000_000, registration=1540000000000.0),
            dict(ts=2, page="Home", userId="", sessionId=1),
            dict(ts=3, page="Home", userId=" \t", sessionId=1),
            dict(ts=4, page="Home", userId="abc", sessionId=1),
            dict(ts=5, page="Home", userId="5", sessionId=1, registration=1.5),
            dict(ts=6, page="Home", userId="5", sessionId=1, itemInSession=2**40),
        ],
    )
    staged = stage_log(events)
    rows = {r.ts: r for r in staged.rows.collect()}
    assert rows[1].user_id == 12 and rows[1].session_id == 3_000_000_000 and rows[1].registration == 1540000000000
    assert rows[2].user_id is None and rows[3].user_id is None
    assert set(rows) == {1, 2, 3}
    reasons = [r.reason for r in staged.quarantine.collect()]
    assert len(reasons) == 3
    assert any("userId" in r for r in reasons) and any("registration" in r for r in reasons)


def test_event_csv_parsing(spark):
    header = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,status,ts,userId"
    lines = spark.createDataFrame(
        [
            ("f1.csv", 0, header),
            ("f1.csv", 1, 'Ana,Logged In,Kim,F,0,Doe,1.5,free,"Town, ST",PUT,NextSong,1.0,10,"A ""quoted"" song",200,1,7'),
            ("f1.csv", 2, ",Logged In,Kim,F,1,Doe,,free,\"Town, ST\",GET,Home,1.0,10,,200,2,7"),
            ("f2.csv", 0, header),
            ("f2.csv", 1, ' Bo ,Logged In,Lee,M,0,Roe,2.0,paid,Here,PUT,NextSong,1.0,11,Song,200,3,'),
        ],
        "path string, line_no long, line string",
    )
    parsed = {(r.path, r.line_no): r for r in parse_event_lines(lines).collect()}
    assert parsed[("f1.csv", 1)].location == "Town, ST" and parsed[("f1.csv", 1)].song == 'A "quoted" song'
    assert parsed[("f1.csv", 2)].artist == "" and parsed[("f1.csv", 2)].length == ""
    assert parsed[("f2.csv", 1)].artist == " Bo " and parsed[("f2.csv", 1)].userId == ""
    kept = consolidate(lines).collect()
    assert {(r.path, r.line_no) for r in kept} == {("f1.csv", 1), ("f2.csv", 1)}


LABEL_PROGRAM = (
    "value i94model\n"
    "    1 = 'Air'\n"
    "\t9\t=\t'Not reported' ;\n"
    "value $i94prtl\r\n"
    "    'AAA' = 'PORT ONE, XX  '\r\n"
    "    'AAA' = 'PORT AGAIN'\r\n"
    ";\n"
    "/* I94VISA - three categories\n"
    "    1 = Work\n"
    "*/\n"
    "value i94cntyl\n 100 = 'ALPHA'\n;\n"
    "value i94addrl\n 'XX'='EXAMPLE STATE'\n;\n"
    "run;\n"
)


def test_label_extraction(spark):
    programs = spark.createDataFrame([("labels/x.sas", LABEL_PROGRAM)], "path string, body string")
    rows = code_rows_or_fail(programs)
    got = {(r.table_name, r.line_pos, r.code, r.code_num, r.label) for r in rows.collect()}
    assert ("i94mode", 1, "1", 1.0, "Air") in got
    assert ("i94mode", 2, "9", 9.0, "Not reported") in got
    assert ("i94port", 1, "AAA", None, "PORT ONE, XX  ") in got  # padding inside quotes survives
    assert ("i94port", 2, "AAA", None, "PORT AGAIN") in got  # repeated codes are kept
    assert ("i94visa", 1, "1", 1.0, "Work") in got  # the marker counts even inside a comment
    # a block ends only at the next ';', so the visa block here also takes the country line
    assert ("i94visa", 4, "100", 100.0, "ALPHA") in got
    assert len(got) == 8


@pytest.mark.parametrize(
    "body, problem",
    [
        (LABEL_PROGRAM.replace("value i94addrl", "value i94addrX"), "not found"),
        (LABEL_PROGRAM.replace("1 = 'Air'", "1 = 'Air' = 'Sea'"), "more than one"),
        (LABEL_PROGRAM.replace("1 = 'Air'", "1 = "), "empty side"),
    ],
)
def test_label_extraction_fails_on_malformed_programs(spark, body, problem):
    programs = spark.createDataFrame([("labels/x.sas", body)], "path string, body string")
    _, problems = extract_code_rows(programs)
    assert any(problem in r.problem for r in problems.collect())
    with pytest.raises(QualityError):
        code_rows_or_fail(programs)


def test_lines_that_are_not_one_json_object_are_set_aside(spark):
    from starloom.sources.songs import is_json_object

    # Deliberately malformed lines, made up for this test.
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', "{'a':1}", "[1]", "", '{"a":1},{"b":2}', "null", '{"a":1}] x', '{"a":"x', '{"a":NaN}']
    good = ['{"a":1}', ' {"a": {"b": "x, y"}} ', "{}", '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}']
    rows = spark.createDataFrame([(x,) for x in [*bad, *good]], "line string")
    found = {r[0]: r[1] for r in rows.select("line", is_json_object("line")).collect()}
    assert [found[x] for x in [*bad, *good]] == [False] * len(bad) + [True] * len(good)


def test_records_with_a_repeated_key_are_staged(spark):
    # Made-up records: the first value counts, whichever way the file is read.
    bodies = [("p/a", '{"song_id":"S1","song_id":"S2","year":1999}'), ("p/b", '{"song_id":"S3","song_id":null}')]
    files = song_files(spark, bodies)
    staged = [stage_song_records(files), first_record_per_file(files), stage_by_json_paths(song_file_lines(files), SONG_JSON_PATHS)]
    for rows, quarantine in ((s.rows, s.quarantine) for s in staged):
        assert {(r.path, r.song_id, r.year) for r in rows.collect()} == {("p/a", "S1", 1999), ("p/b", "S3", None)}
        assert quarantine.count() == 0


def test_only_decimal_numbers_convert(spark):
    from starloom.functions.casts import text_to_double

    rows = spark.createDataFrame([(x,) for x in ["3f", "0x1p3", "NaN", "1.5", "-2e3", ".5"]], "t string")
    assert [r[0] for r in rows.select(text_to_double("t")).collect()] == [None, None, None, 1.5, -2000.0, 0.5]
