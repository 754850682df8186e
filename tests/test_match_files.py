"""CSV files with awkward text, loaded into typed tables that the match reports read."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from tidemark.plans import matches
from tidemark.plans.match_files import MATCH_TABLES, load_match_files, loaded_name
from tidemark.sources.readers import read_table, scan_csv
from tidemark.sources.schemas import RAW_SCHEMAS, parse_schema

# Invented text with everything that CSV must quote or that readers tend to change.
AWKWARD = ['say ""hi"", "you"', "two\nlines", "dos\r\nline", "a,b", " spaced ", "back\\slash", '\\"', "Ünï 试", "", None, '"', "'", "#no comment", "NULL", "null", "\t"]


def write_by_hand(path, header, rows):
    """Quote every text field and leave missing ones empty."""
    def field(value):
        if value is None:
            return ""
        return '"' + value.replace('"', '""') + '"' if isinstance(value, str) else str(value)

    path.write_text("\n".join([",".join(header), *(",".join(map(field, r)) for r in rows)]) + "\n", encoding="utf-8", newline="")


@pytest.fixture
def folder(tmp_path):
    maps = [(f"m{i}", text or "", text) for i, text in enumerate(AWKWARD)]
    write_by_hand(tmp_path / "maps.csv", ["mapid", "name", "description"], maps)
    values = {"bigint": 9007199254740993, "int": -7, "double": 0.1, "boolean": "true", "timestamp_ntz": "2016-02-29 23:59:59.123456", "string": "x"}
    for name in set(MATCH_TABLES) - {"maps"}:
        columns = [c.split() for c in RAW_SCHEMAS[name].split(", ")]
        rows = [[values[kind] for _, kind in columns], [values[kind] for _, kind in columns], [None] * len(columns)]
        write_by_hand(tmp_path / f"{name}.csv", [c for c, _ in columns], rows)
    return tmp_path


def test_text_survives_a_file_written_by_hand(spark, folder):
    path = load_match_files(spark, str(folder))
    assert {r.mapid: r.description for r in read_table(spark, path, "maps").collect()} == {f"m{i}": text for i, text in enumerate(AWKWARD)}
    assert spark.table(loaded_name("maps")).where("name = ''").count() == 2


def test_text_survives_pythons_writer(spark, tmp_path):
    with open(tmp_path / "maps.csv", "w", newline="", encoding="utf-8") as out:
        rows = csv.writer(out, lineterminator="\n")
        rows.writerow(["mapid", "name", "description"])
        rows.writerows((str(i), "n", text) for i, text in enumerate(AWKWARD) if text)
    got = scan_csv(spark, str(tmp_path / "maps.csv"), parse_schema(RAW_SCHEMAS["maps"])).collect()
    assert {r.mapid: r.description for r in got} == {str(i): text for i, text in enumerate(AWKWARD) if text}


def test_types_values_and_repeated_rows_survive(spark, folder):
    path = load_match_files(spark, str(folder))
    for name in MATCH_TABLES:
        assert read_table(spark, path, name).schema.simpleString() == parse_schema(RAW_SCHEMAS[name]).simpleString()
    rows = read_table(spark, path, "matches").orderBy("match_id").collect()
    assert rows[0].match_id is None and rows[1] == rows[2]
    assert (rows[1].is_team_game, rows[1].completion_date) == (True, dt.datetime(2016, 2, 29, 23, 59, 59, 123456))
    assert read_table(spark, path, "medals_matches_players").first()["medal_id"] == 9007199254740993


def test_reports_read_the_loaded_tables(spark, folder):
    path = load_match_files(spark, str(folder))
    assert [tuple(r) for r in matches.avg_kills_per_player(spark, path).where("player_gamertag is not null").collect()] == [("x", -7.0, 4)]


def test_a_bad_file_leaves_the_earlier_tables(spark, folder):
    load_match_files(spark, str(folder))
    before = spark.table(loaded_name("matches")).count()
    write_by_hand(folder / "medals_matches_players.csv", ["match_id", "player_gamertag", "medal_id", "count"], [("a", "b", "not a number", 1)])
    write_by_hand(folder / "matches.csv", [c.split()[0] for c in RAW_SCHEMAS["matches"].split(", ")], [])
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|NUMBER"):
        load_match_files(spark, str(folder))
    assert spark.table(loaded_name("matches")).count() == before == 3
