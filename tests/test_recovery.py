"""Names found by splitting keys. Names are invented."""

from __future__ import annotations

from plateline.operators.recovery import recover_matchup_names, with_recovered_names
from plateline.schema import COUNTERS, STATS_SCHEMA


def stats_of(spark, rows):
    return spark.createDataFrame([(2015, b, p, key, *[1] * len(COUNTERS)) for key, b, p in rows], STATS_SCHEMA)


def test_only_keys_with_one_reading_get_names(spark):
    roster = [("Li", "Ann"), ("Li", "AnnAnn"), ("LiAnn", "Ann"), ("Ray", "Bo"), ("Ray", "Bo"), ("", "Bo"), (None, "Cy"), ("Éa", "Ó")]
    players = spark.createDataFrame([(last, first, "id") for last, first in roster], "last_name string, first_name string, player_id string")
    keys = [
        ("Bo RayÓ Éa", None, None),  # one reading
        ("Ann LiAnn Li", None, "Ann Li"),  # Ann Li + Ann Li only: "Ann LiAnn" + " Li" is no pair of names
        ("Ann LiAnnAnn Li", None, None),  # Ann Li + AnnAnn Li, or Ann LiAnn + Ann Li
        ("Bo Bo Ray", None, None),  # the empty last name: "Bo " + "Bo Ray"
        ("bo rayÓ Éa", None, None),
        ("x" * 50_000, None, None),
        ("", None, None),
        ("Bo RayBo Ray", "Bo Ray", "Bo Ray"),  # has its names
    ]
    stats = stats_of(spark, [*keys, keys[0]])
    found = recover_matchup_names(spark, stats, players)
    got = {r["matchup"]: tuple(r)[1:] for r in found.collect()}
    assert got == {
        "Bo RayÓ Éa": (1, "Bo Ray", "Ó Éa"),
        "Ann LiAnn Li": (1, "Ann Li", "Ann Li"),
        "Ann LiAnnAnn Li": (2, None, None),
        "Bo Bo Ray": (1, "Bo ", "Bo Ray"),
        "bo rayÓ Éa": (0, None, None),
        "x" * 50_000: (0, None, None),
        "": (0, None, None),
    }
    filled = with_recovered_names(stats, found)
    assert filled.schema.names == stats.schema.names and filled.count() == 9
    names = {r["matchup"]: (r["batter_name"], r["pitcher_name"]) for r in filled.collect()}
    assert names == {**{k: v[1:] for k, v in got.items()}, "Bo RayBo Ray": ("Bo Ray", "Bo Ray")}
    assert recover_matchup_names(spark, stats.limit(0), players).count() == 0
    assert {r["candidates"] for r in recover_matchup_names(spark, stats, players.limit(0)).collect()} == {0}
