"""Half-innings and games worked by hand. They are invented."""

from __future__ import annotations

from pyspark.sql import functions as F

from plateline.operators.history import reports_as_asked
from plateline.plans.messages import merged_report
from plateline.schema import PLAY_FIELDS
from plateline.sources import files


def plays_of(spark, plays, seasons=None):
    """Plays given as dicts of fields, each once for season 2015 or for the seasons listed under its index."""
    schema = ", ".join(f"{f} string" for f in PLAY_FIELDS) + ", season int"
    copies = [(play, season) for i, play in enumerate(plays) for season in (seasons or {}).get(i, [2015])]
    return spark.createDataFrame([(*[play.get(f) for f in PLAY_FIELDS], season) for play, season in copies], schema)


def half_inning():
    # A single, a stolen base, a two-run homer, and three outs; the last play before them has an odd number of outs.
    plays = [
        ("1", "0", None, None, {"batter_dest": "1"}),
        ("2", "0", "a", None, {"runner1_dest": "2"}),
        ("3", "0", None, "a", {"batter_dest": "4", "runner2_dest": "6"}),
        ("4", "?", None, None, {"batter_dest": "5"}),
        ("5", "0", "", None, {"batter_dest": "0"}),
        ("6", "1", None, None, {}),
        ("10", "2", None, None, {}),
        ("x", "0", None, None, {"batter_dest": "4"}),
    ]
    place = {"game_id": "g", "inning": "1", "batting_team": "0"}
    return [{**place, "event_num": n, "outs": outs, "first_runner": first, "second_runner": second, **dest} for n, outs, first, second, dest in plays]


COPIES = {0: [2015, 2014], 2: [2015, 2015]}  # copies, one of them misfiled


def test_requests_after_the_last_message_show_all_live_counts(spark, data_root):
    tables = str(data_root / "sf0.001")
    requests, stats, messages = (files.read_table(spark, tables, t) for t in ("stat_requests", "season_stats", "matchup_messages"))
    late = reports_as_asked(requests.withColumn("requested_at", F.lit("2999-01-01").cast("timestamp")), stats, messages)
    want = merged_report(spark, tables).drop("avg_text")
    assert set(map(tuple, late.drop("request_id").collect())) == set(map(tuple, want.select(late.columns[1:]).collect()))
