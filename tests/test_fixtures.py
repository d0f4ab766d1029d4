"""Golden tests on small hand-built inputs with hand-worked expected values.

All names, ids and messages below are invented for the tests.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plateline.operators import batch, messages, report, submissions
from plateline.schema import COUNTERS, FORM_POST_SCHEMA, MESSAGE_SCHEMA, PLAY_FIELDS, REQUEST_SCHEMA, STATS_SCHEMA
from plateline.sources import files

ROSTER_CSV = '''last,first,id,debut
Ames,Ada,amesa001,2010
Bell,Bo,bellb001,2011
Cruz,Cy,cruzc001,2009
Cruz,Cy,cruzc002,2014
"Dunn, Jr.","Di ""Ace""",dunnd001,2012
Eng,,enge001,2013
Fox,Flo,foxf001,2008
Fox,Flo,foxf001,2008
'''

# season, batter, pitcher, event_type, batter_event_flag, ab_flag, rbi_on_play
PLAYS = [
    (2013, "amesa001", "bellb001", "20", "T", "T", "0"),
    (2013, "amesa001", "bellb001", "3", "T", "T", "0"),
    (2013, "amesa001", "bellb001", "2", "T", "T", "0"),
    (2013, "amesa001", "bellb001", "14", "T", "F", "0"),
    (2013, "amesa001", "bellb001", "4", "F", "F", "0"),
    (2013, "bellb001", "amesa001", None, "T", None, "0"),
    (2014, "cruzc001", "bellb001", "20", "T", "T", "0"),
    (2014, "cruzc002", "bellb001", "3", "T", "T", "0"),
    (2014, "dunnd001", "amesa001", "14", "T", "F", "0"),
    (2014, "ghost001", "bellb001", "23", "T", "T", "1"),
    (2014, "amesa001", "ghost001", "23", "T", "T", "1"),
    (2014, "enge001", "bellb001", "20", "T", "T", "0"),
    (2014, "foxf001", "bellb001", "20", "T", "T", "0"),
    (2015, "amesa001", "bellb001", "21", "T", "T", "1"),
    (2015, "amesa001", "bellb001", "22", "T", "T", "0"),
    (2015, "amesa001", "bellb001", "23", "T", "T", "2"),
    (2015, "amesa001", "bellb001", "03", "T", "T", "0"),
    (2015, "amesa001", "bellb001", "15", "T", "F", "0"),
    (2015, "amesa001", "bellb001", "16", "T", "F", "0"),
    (2015, "amesa001", "bellb001", "23", "TT", "T", "1"),
    (2015, "amesa001", "bellb001", "23", "t", "T", "1"),
    (2015, "amesa001", "bellb001", "23", None, "T", "1"),
]

SEASON_STATS = [
    (2013, "Ada Ames", "Bo Bell", 4, 3, 1, 1, 0, 0, 1, 0, 0, 0),
    (2013, "Bo Bell", "Ada Ames", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (2014, "Cy Cruz", "Bo Bell", 2, 2, 1, 0, 0, 0, 1, 0, 0, 0),
    (2014, 'Di "Ace" Dunn, Jr.', "Ada Ames", 1, 0, 0, 1, 0, 0, 0, 0, 0, 0),
    (2014, "Flo Fox", "Bo Bell", 2, 2, 0, 0, 0, 0, 2, 0, 0, 0),
    (2015, "Ada Ames", "Bo Bell", 6, 4, 0, 0, 1, 1, 0, 1, 1, 1),
]

REPORT = [
    ("Ada Ames", "Bo Bell", "2013", 4, 3, 1, 1, 0, 1, 0, 0, 0, "0.333333333333333"),
    ("Ada Ames", "Bo Bell", "2014", 0, 0, 0, 0, 0, 0, 0, 0, 0, "-"),
    ("Ada Ames", "Bo Bell", "2015", 6, 4, 0, 1, 1, 0, 1, 1, 1, "0.75"),
    ("Ada Ames", "Bo Bell", "Total", 10, 7, 1, 2, 1, 1, 1, 1, 1, "0.571428571428571"),
    ("No One", "Bo Bell", "2013", 0, 0, 0, 0, 0, 0, 0, 0, 0, "-"),
    ("No One", "Bo Bell", "2014", 0, 0, 0, 0, 0, 0, 0, 0, 0, "-"),
    ("No One", "Bo Bell", "2015", 0, 0, 0, 0, 0, 0, 0, 0, 0, "-"),
    ("No One", "Bo Bell", "Total", 0, 0, 0, 0, 0, 0, 0, 0, 0, "-"),
]

MESSAGES = [
    "<current_observation><matchup>Ada AmesBo Bell</matchup><stats>PA AB h2B </stats></current_observation>",
    "<current_observation><matchup>Ada AmesBo Bell</matchup><stats>PA AB h3B </stats></current_observation>",
    "<current_observation><matchup>Ada AmesBo Bell</matchup><stats>PA AB h3B </stats></current_observation>",
    "<current_observation><matchup>Flo FoxBo Bell</matchup><stats></stats></current_observation>",
    "<matchup>Ada AmesBo Bell</matchup>",
    "<stats>PA HR </stats>",
    "<stats>PA walk </stats><matchup>Gil GrayBo Bell</matchup>",
    "<matchup>Gil GrayBo Bell</matchup><stats>PARK</stats>",
    "<matchup>Gil GrayBo Bell</matchup><stats>PA HBP </stats><stats>HR </stats>",
    "<matchup>A<B</matchup><stats>PA </stats>",
    "<matchup></matchup><stats>PA </stats>",
]

LIVE_COUNTERS = [
    ("Ada AmesBo Bell", 3, 3, 0, 0, 0, 0, 0, 1, 2, 0),
    ("Gil GrayBo Bell", 3, 0, 1, 1, 0, 1, 0, 0, 0, 0),
]

MERGED_REPORT = [
    ("Ada Ames", "Bo Bell", "2013", 4, 3, 1, 1, 0, 1, 0, 0, 0, "0.333333333333333"),
    ("Ada Ames", "Bo Bell", "2014", 0, 0, 0, 0, 0, 0, 0, 0, 0, "-"),
    ("Ada Ames", "Bo Bell", "2015", 9, 7, 0, 1, 1, 0, 2, 3, 1, "0.857142857142857"),
    ("Ada Ames", "Bo Bell", "Total", 13, 10, 1, 2, 1, 1, 2, 3, 1, "0.7"),
    ("Gil Gray", "Bo Bell", "2013", 0, 0, 0, 0, 0, 0, 0, 0, 0, "-"),
    ("Gil Gray", "Bo Bell", "2014", 0, 0, 0, 0, 0, 0, 0, 0, 0, "-"),
    ("Gil Gray", "Bo Bell", "2015", 3, 0, 1, 1, 1, 0, 0, 0, 0, "-"),
    ("Gil Gray", "Bo Bell", "Total", 3, 0, 1, 1, 1, 0, 0, 0, 0, "-"),
]

REPORT_FIELDS = ["batter", "pitcher", "year", "pa", "ab", "k", "bb", "hbp", "h1b", "h2b", "h3b", "hr", "avg_text"]


def play_line(season, batter, pitcher, event_type, flag, ab_flag, rbi):
    fields = [None] * len(PLAY_FIELDS)
    positions = {"batter": batter, "pitcher": pitcher, "event_type": event_type,
                 "batter_event_flag": flag, "ab_flag": ab_flag, "rbi_on_play": rbi,
                 "game_id": f"XXX{season}01010"}
    for name, value in positions.items():
        fields[PLAY_FIELDS.index(name)] = value
    return fields


def players_df(spark):
    path = Path(tempfile.mkdtemp(prefix="roster-")) / "players.csv"
    path.write_text(ROSTER_CSV)
    return files.read_players(spark, str(path))


def plays_df(spark):
    schema = ", ".join(f"{f} string" for f in PLAY_FIELDS) + ", season int"
    rows = [play_line(*p) + [p[0]] for p in PLAYS]
    return spark.createDataFrame(rows, schema)


def stats_df(spark):
    rows = [(s, b, p, b + p, *c) for s, b, p, *c in SEASON_STATS]
    return spark.createDataFrame(rows, STATS_SCHEMA)


def messages_df(spark, lines=MESSAGES):
    rows = [(i, "t", 0, None, None, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_roster_csv_reads_quotes_blanks_and_repeats(spark):
    got = sorted(tuple(r) for r in players_df(spark).collect())
    assert ("Dunn, Jr.", 'Di "Ace"', "dunnd001") in got
    assert ("Eng", None, "enge001") in got
    assert got.count(("Fox", "Flo", "foxf001")) == 2
    assert len(got) == 8


def test_season_build_matches_hand_count(spark):
    built = batch.season_counters(plays_df(spark), players_df(spark))
    got = sorted(tuple(r) for r in built.drop("matchup").collect())
    assert got == sorted(SEASON_STATS)
    keys = {r["matchup"] for r in built.collect()}
    assert "Ada AmesBo Bell" in keys


def test_row_level_joins_agree_with_the_pre_aggregated_build(spark):
    players, plays = players_df(spark), plays_df(spark)
    pas = batch.plate_appearances(batch.project_plays(plays))
    named = batch.with_pitcher_name(batch.with_batter_name(pas, players), players)
    classified = named.select(
        "season", "batter_name", "pitcher_name",
        *[v.alias(k) for k, v in batch.outcome_indicators().items()],
    )
    row_level = batch.sum_named_outcomes(classified)
    assert sorted(map(tuple, row_level.collect())) == sorted(
        map(tuple, batch.season_counters(plays, players).collect())
    )


def test_raw_files_build_reads_season_from_directory(spark, tmp_path):
    roster = tmp_path / "roster.csv"
    roster.write_text(ROSTER_CSV)
    for season in (2013, 2014, 2015):
        folder = tmp_path / "plays" / str(season)
        folder.mkdir(parents=True)
        lines = []
        for p in PLAYS:
            if p[0] == season:
                fields = play_line(*p)
                lines.append(",".join("" if f is None else f for f in fields))
        (folder / "events.csv").write_text("\n".join(lines) + "\n")
    from plateline.plans.batch import build_from_files

    out = build_from_files(spark, str(roster), str(tmp_path / "plays"), str(tmp_path / "store"))
    got = sorted(tuple(r) for r in out.drop("matchup").collect())
    assert got == sorted(SEASON_STATS)


def test_report_fixture(spark):
    requests = spark.createDataFrame(
        [(1, None, "Ada Ames", "Bo Bell"), (2, None, "No One", "Bo Bell"), (3, None, "Ada Ames", "Bo Bell"),
         (4, None, None, "Bo Bell")],
        REQUEST_SCHEMA,
    )
    got = report.matchup_report(stats_df(spark), requests).select(*REPORT_FIELDS).collect()
    assert [tuple(r) for r in got] == REPORT


def test_report_one_matchup_gives_four_lines_even_when_unknown(spark):
    got = report.report_one_matchup(stats_df(spark), "No One", "Bo Bell").select(*REPORT_FIELDS).collect()
    assert sorted(tuple(r) for r in got) == sorted(REPORT[4:])


def test_total_equals_sum_of_seasons(spark):
    requests = spark.createDataFrame([(1, None, "Ada Ames", "Bo Bell")], REQUEST_SCHEMA)
    lines = report.with_totals(stats_df(spark), requests).collect()
    seasons = [r for r in lines if r["year"] != "Total"]
    total = [r for r in lines if r["year"] == "Total"][0]
    for c in COUNTERS:
        assert total[c] == sum(r[c] for r in seasons)


def form_posts(spark):
    rows = [
        ("Ada Ames", "Bo Bell", "1", "1", None, None, None, None, None, "1", None, None),
        ("Ada Ames", "Bo Bell", "false", "0", "0.0", None, None, None, None, None, None, None),
        ("Ada Ames", "Bo Bell", None, None, None, None, None, None, None, None, None, None),
        (None, "Bo Bell", "1", None, None, None, None, None, None, None, None, None),
        ("0", "Bo Bell", "1", None, None, None, None, None, None, None, None, None),
        ("Ada Ames", "", "1", None, None, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame([(i, None, *r) for i, r in enumerate(rows)], FORM_POST_SCHEMA)


def test_submissions_encode_and_reject(spark):
    posts = form_posts(spark)
    encoded = [r["value"] for r in submissions.encode_submissions(posts).orderBy("post_id").collect()]
    assert encoded == [
        "<current_observation><matchup>Ada AmesBo Bell</matchup><stats>PA AB h2B </stats></current_observation>",
        "<current_observation><matchup>Ada AmesBo Bell</matchup><stats>PA K </stats></current_observation>",
        "<current_observation><matchup>Ada AmesBo Bell</matchup><stats></stats></current_observation>",
    ]
    rejected = sorted(tuple(r) for r in submissions.rejected_submissions(posts).collect())
    assert rejected == [(3, "batter"), (4, "batter"), (5, "pitcher")]


def test_live_counters_fixture(spark):
    got = messages.live_counts(messages_df(spark)).drop("season").collect()
    assert sorted(tuple(r) for r in got) == LIVE_COUNTERS


def test_legacy_triples_count_doubles_as_triples(spark):
    got = {r["matchup"]: r["h3b"] for r in messages.live_counts(messages_df(spark), legacy_triples=True).collect()}
    assert got["Ada AmesBo Bell"] == 1


def test_redelivered_copies_count_once(spark):
    msgs = messages_df(spark)
    doubled = msgs.unionByName(msgs.where(F.col("msg_offset") < 3))
    assert sorted(map(tuple, messages.live_counts(doubled).collect())) == sorted(
        map(tuple, messages.live_counts(msgs).collect())
    )


def test_merged_report_fixture(spark):
    live = messages.live_counts(messages_df(spark))
    current = report.current_stats(stats_df(spark), live)
    requests = spark.createDataFrame(
        [(1, None, "Ada Ames", "Bo Bell"), (2, None, "Gil Gray", "Bo Bell")], REQUEST_SCHEMA
    )
    got = report.matchup_report(current, requests).select(*REPORT_FIELDS).collect()
    assert [tuple(r) for r in got] == MERGED_REPORT


def _stage_topic(spark, folder: Path, parts: list[list[str]], start: int = 0) -> int:
    offset = start
    for part in parts:
        rows = [(offset + i, "t", 0, None, None, v) for i, v in enumerate(part)]
        offset += len(part)
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
    return offset


def test_upsert_is_idempotent(spark):
    stored = stats_df(spark)
    rebuilt = stored.where(F.col("season") == 2015).withColumn("pa", F.lit(99).cast("bigint"))
    once = report.upsert_stats(stored, rebuilt)
    twice = report.upsert_stats(once, rebuilt)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["pa"] for r in once.where(F.col("season") == 2015).collect()} == {99}


def test_rebuilding_a_season_in_place_touches_only_that_season(spark, tmp_path):
    from plateline.plans.batch import rebuild_season_in_store
    from plateline.sources import store

    path = str(tmp_path / "store")
    stale = stats_df(spark).withColumn("pa", F.lit(50).cast("bigint"))
    store.write_season_stats(stale, path)
    before = {p.name: sorted(f.name for f in p.iterdir()) for p in (tmp_path / "store").iterdir() if p.is_dir()}
    out = rebuild_season_in_store(spark, plays_df(spark), players_df(spark), path, 2015)
    got = sorted(tuple(r) for r in out.drop("matchup").collect())
    want = sorted([(s, b, p, 50, *c[1:]) for s, b, p, *c in SEASON_STATS if s != 2015]
                  + [r for r in SEASON_STATS if r[0] == 2015])
    assert got == want
    after = {p.name: sorted(f.name for f in p.iterdir()) for p in (tmp_path / "store").iterdir() if p.is_dir()}
    assert after["season=2013"] == before["season=2013"] and after["season=2014"] == before["season=2014"]


def test_colliding_name_pairs_stay_apart_in_the_build_and_add_up_in_the_report(spark):
    # 'A BC' + 'D E' and 'A B' + 'CD E' both give the key 'A BCD E'.
    roster = spark.createDataFrame(
        [("BC", "A", "p1"), ("E", "D", "p2"), ("B", "A", "p3"), ("E", "CD", "p4")],
        "last_name string, first_name string, player_id string",
    )
    plays = plays_df(spark).limit(0).unionByName(
        spark.createDataFrame(
            [play_line(2014, "p1", "p2", "20", "T", "T", "0") + [2014],
             play_line(2014, "p3", "p4", "3", "T", "T", "0") + [2014]],
            plays_df(spark).schema,
        )
    )
    built = batch.season_counters(plays, roster)
    rows = sorted((r["batter_name"], r["pitcher_name"], r["matchup"], r["h1b"], r["k"]) for r in built.collect())
    assert rows == [("A B", "CD E", "A BCD E", 0, 1), ("A BC", "D E", "A BCD E", 1, 0)]
    requests = spark.createDataFrame([(1, None, "A BC", "D E")], REQUEST_SCHEMA)
    line = {r["year"]: r for r in report.matchup_report(built, requests).collect()}["2014"]
    assert (line["pa"], line["ab"], line["k"], line["h1b"]) == (2, 2, 1, 1)
