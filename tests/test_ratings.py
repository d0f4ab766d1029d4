"""Ratings fitted by joins and sums, against a direct solution of the whole system. Names are invented."""

from __future__ import annotations

import numpy as np
import pytest

from plateline.operators import ratings
from plateline.operators.ratings import opponent_adjusted_ratings
from plateline.plans import batch
from plateline.schema import COUNTERS, STATS_SCHEMA


def solved_directly(rows):
    """Expected rows from Newton's method with a dense matrix; ``rows`` are stored counters."""
    pairs = {}
    for r in rows:
        if r["batter_name"] is not None and r["pitcher_name"] is not None:
            pair = pairs.setdefault((r["batter_name"], r["pitcher_name"]), [0, 0])
            pair[0] += r["ab"] or 0
            pair[1] += sum(r[c] or 0 for c in ("h1b", "h2b", "h3b", "hr"))
    pairs = {k: v for k, v in pairs.items() if v[0] > 0 and 0 <= v[1] <= v[0]}
    players = sorted({("batter", b) for b, _ in pairs} | {("pitcher", p) for _, p in pairs})
    place = {player: k for k, player in enumerate(players)}
    ab, hits = np.array(list(pairs.values()), float).T
    met = np.zeros((len(pairs), len(players)))
    for k, (b, p) in enumerate(pairs):
        met[k, place["batter", b]] = met[k, place["pitcher", p]] = 1
    base = np.log(hits.sum() / (ab.sum() - hits.sum()))
    rating = np.zeros(len(players))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(base + met @ rating)))
        slope = met.T @ (hits - ab * chance) - rating
        bend = (met.T * (ab * chance * (1 - chance))) @ met + np.eye(len(players))
        rating += np.linalg.solve(bend, slope)
    at_bats, hit_count = met.T @ ab, met.T @ hits
    return {p: (at_bats[k], hit_count[k] / at_bats[k], 1 / (1 + np.exp(-(base + rating[k])))) for p, k in place.items()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ratings_equal_a_direct_solution(spark, data_root, tables):
    want = solved_directly(spark.read.parquet(str(data_root / tables / "season_stats.parquet")).collect())
    found = batch.opponent_adjusted_ratings(spark, str(data_root / tables))
    got = {(r["role"], r["name"]): (r["ab"], r["avg"], r["adjusted_avg"]) for r in found.collect()}
    assert got.keys() == want.keys()
    assert all(got[p] == pytest.approx(want[p], abs=1e-8) for p in want)


def stored(spark, rows):
    """Rows of (batter, pitcher, at-bats, singles)."""
    blank = dict.fromkeys(COUNTERS)
    lines = [{**blank, "season": 2015, "batter_name": b, "pitcher_name": p, "matchup": "x", "ab": ab, "h1b": h} for b, p, ab, h in rows]
    return spark.createDataFrame([tuple(line[f.name] for f in STATS_SCHEMA) for line in lines], STATS_SCHEMA)


def test_strong_opponents_count(spark):
    # Ada and Bo hit equally often, but only Ada met the pitcher whom the others hardly hit.
    rows = [("Ada", "Strong", 100, 30), ("Bo", "Weak", 100, 30), ("Cy", "Strong", 100, 10), ("Cy", "Weak", 100, 40)]
    found = {r["name"]: r["adjusted_avg"] for r in opponent_adjusted_ratings(spark, stored(spark, rows)).collect()}
    assert found["Ada"] > 0.3 > found["Bo"] and found["Strong"] < found["Weak"]


def test_nothing_to_learn(spark):
    all_hits = opponent_adjusted_ratings(spark, stored(spark, [("Ada", "Di", 3, 3), ("Bo", "Di", 2, 5), ("Cy", "Di", 0, 0)]))
    assert sorted(map(tuple, all_hits.collect())) == [("batter", "Ada", 3, 1.0, 1.0), ("pitcher", "Di", 3, 1.0, 1.0)]
    assert opponent_adjusted_ratings(spark, stored(spark, [(None, "Di", 3, 1)])).count() == 0


def test_ratings_are_never_broadcast(spark):
    pairs = spark.createDataFrame([(1, 2, 5, 3), (1, 3, 4, 0)], "batter long, pitcher long, ab long, hits long")
    players = spark.createDataFrame([(1, 0.5, 1.0), (2, 0.25, 0.0), (3, 0.0, 2.0)], "player long, rating double, way double")
    met = ratings._with_ratings(pairs, players)
    assert sorted(map(tuple, met.collect())) == [(1, 2, 5, 3, 0.75, 1.0), (1, 3, 4, 0, 0.5, 3.0)]
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
