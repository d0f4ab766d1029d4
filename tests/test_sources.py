"""Raw-file readers: nulls kept apart from empty text, nothing trimmed, season from the folder.

Names and ids are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from plateline.schema import  PLAY_FIELDS
from plateline.sources import files


def test_roster_keeps_empty_text_apart_from_missing_fields(spark, tmp_path):
    path = tmp_path / "roster.csv"
    path.write_text('last,first,id,debut\n"",,x1,\n" Ames ","Ada ",x2,01/02/2010,extra\n"O""Neil",Bo,x3\n')
    got = sorted(tuple(r) for r in files.read_players(spark, str(path)).collect())
    assert got == [("", None, "x1"), (" Ames ", "Ada ", "x2"), ('O"Neil', "Bo", "x3")]


def test_play_season_comes_from_either_folder_style(spark, tmp_path):
    line = [""] * len(PLAY_FIELDS)
    line[PLAY_FIELDS.index("batter")] = "b1"
    line[PLAY_FIELDS.index("game_id")] = "ABC201504010"
    for folder in ("2014", "season=2015"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "plays.csv").write_text(",".join(line) + "\n")
    plain = files.read_plays(spark, str(tmp_path), [2014])
    keyed = files.read_plays(spark, str(tmp_path), [2015], dir_pattern="season={season}")
    assert [r["season"] for r in plain.collect()] == [2014]
    assert [r["season"] for r in keyed.collect()] == [2015]
    row = keyed.first()
    assert row["batter"] == "b1" and row["game_id"] == "ABC201504010" and row["pitcher"] is None
    assert len(plain.columns) == len(PLAY_FIELDS) + 1
