"""Play files taken in as they arrive: repeats, misfiled games and restarts change nothing. Names are invented."""

from __future__ import annotations

import pytest
from plateline.plans import intake
from plateline.schema import COUNTERS, PLAY_FIELDS, PLAYERS_SCHEMA
from plateline.sources import files, store

PLAYERS = [("Li", "Ann", "b1"), ("Ray", "Bo", "p1")]


def play(game_id, event_type, event_num):
    fields = {"game_id": game_id, "batter": "b1", "pitcher": "p1", "event_type": event_type, "batter_event_flag": "T", "ab_flag": "T"}
    return ",".join({**fields, "event_num": event_num}.get(name, "") for name in PLAY_FIELDS) + "\n"


def test_csv_files_count_for_the_season_played(spark, tmp_path):
    root, stats = tmp_path / "plays", str(tmp_path / "stats")
    players = spark.createDataFrame(PLAYERS, PLAYERS_SCHEMA)

    def arrive(season, name, *plays):
        (root / season).mkdir(parents=True, exist_ok=True)
        (root / season / name).write_text("".join(plays))

    def seasons_counted():
        changed = intake.take_in(
            spark, files.stream_plays(spark, str(root)), players, stats, str(tmp_path / "sums"), str(tmp_path / "checkpoint")
        )
        rows = store.read_season_stats(spark, stats).collect()
        return changed, {r["season"]: (r["matchup"], r["pa"], r["k"], r["hr"]) for r in rows}

    arrive("2014", "a.csv", play("XYZ201404010", "3", "1"), play("XYZ201404010", "23", "2"), play("XYZ201404010", "23", "2"))
    assert seasons_counted() == ([2014], {2014: ("Ann LiBo Ray", 2, 1, 1)})
    # A game of 2014 among the files of 2015, once more with a new play, and a game without a year in its id.
    arrive("2015", "b.csv", play("XYZ201404010", "3", "1"), play("XYZ201404010", "3", "3"))
    assert seasons_counted() == ([2014], {2014: ("Ann LiBo Ray", 3, 2, 1)})
    arrive("2015", "c.csv", play("XYZ", "3", "1"))
    assert seasons_counted() == ([2015], {2014: ("Ann LiBo Ray", 3, 2, 1), 2015: ("Ann LiBo Ray", 1, 1, 0)})
    assert seasons_counted()[0] == []


def test_counters_are_published_again_after_a_failure(spark, tmp_path, monkeypatch):
    (tmp_path / "plays" / "2014").mkdir(parents=True)
    (tmp_path / "plays" / "2014" / "a.csv").write_text(play("XYZ201404010", "3", "1"))
    players = spark.createDataFrame(PLAYERS, PLAYERS_SCHEMA)
    places = [str(tmp_path / name) for name in ("stats", "sums", "checkpoint")]

    def fail(*_, **__):
        raise OSError("made up")

    with monkeypatch.context() as broken, pytest.raises(OSError, match="made up"):
        broken.setattr("plateline.streaming.intake.write_season_stats", fail)
        intake.take_in(spark, files.stream_plays(spark, str(tmp_path / "plays")), players, *places)
    assert intake.take_in(spark, files.stream_plays(spark, str(tmp_path / "plays")), players, *places) == [2014]
    assert store.read_season_stats(spark, places[0]).select(*COUNTERS[:3]).first() == (1, 1, 1)
