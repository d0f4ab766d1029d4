"""Names near each other, against a comparison of all pairs. Names are invented."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from plateline.functions.columns import full_name, plain_name
from plateline.operators import spelling
from plateline.operators.spelling import SHORT, misspelt_names
from plateline.plans import submissions
from plateline.sources import files

ROSTER = "last_name string, first_name string, player_id string"


def all_pairs(typed, players):
    roster = players.select(full_name("first_name", "last_name").alias("roster_name")).dropna().distinct()
    pairs = typed.dropna().distinct().crossJoin(roster)
    pairs = pairs.withColumn("distance", F.levenshtein(plain_name("typed_name"), plain_name("roster_name")))
    return {tuple(r) for r in pairs.where("distance <= 2").collect()}


def found(rows):
    listed = [tuple(r) for r in rows.collect()]
    assert len(listed) == len(set(listed))
    return set(listed)


def test_names_of_every_length_with_slips_anywhere(spark):
    rng = random.Random(5)
    roster, typed = [("", ""), ("", "a"), ("Ó", "Éa"), (None, "Cy"), ("Li", "Ann"), ("Li", " Ann")], ["", " ", "ab", None, "ANN   LI", "éa o"]
    for size in [*range(2, SHORT + 8), 80, 700]:
        for letters in ("ab", "abcdefghijklmnopqrstuvwxyzé"):
            name = "".join(rng.choices(letters, k=size))
            roster.append((name[size // 2 :], name[: size // 2]))
            for slips in (1, 2, 3):
                slipped = list(" ".join(roster[-1][::-1]))
                for _ in range(slips):
                    at = rng.randrange(len(slipped))
                    slipped[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
                typed.append("".join(slipped))
    players = spark.createDataFrame([(*names, "id") for names in roster], ROSTER)
    names = spark.createDataFrame([(t,) for t in typed * 2], "typed_name string")
    want = all_pairs(names, players)
    assert ("ANN   LI", " Ann Li", 0) in want and any(len(t) > 700 for t, _, _ in want)
    assert found(misspelt_names(spark, names, players)) == want
    assert found(misspelt_names(spark, names.limit(0), players)) == set()


def test_keys_of_names_are_never_broadcast(spark):
    # A few bytes of names have hundreds of keys each, which no planner's estimate shows.
    names = spark.createDataFrame([(k, f"ann li {k}", k % 2 == 0, True) for k in range(20)], "id long, plain string, typed boolean, listed boolean")
    near = spelling._candidates(names)
    assert {(0, 1), (2, 0), (0, 19)} <= {tuple(r) for r in near.collect()}
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_names_in_posts_and_requests(spark, data_root, tables):
    tables_dir = str(data_root / tables)
    posts, requests, players = (files.read_table(spark, tables_dir, t) for t in ("form_posts", "stat_requests", "players"))
    names = [t.select(F.explode(F.array("batter", "pitcher")).alias("typed_name")) for t in (posts, requests)]
    assert found(submissions.misspelt_names(spark, tables_dir)) == all_pairs(names[0].union(names[1]), players)
