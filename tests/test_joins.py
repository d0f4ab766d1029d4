"""The size-checked join and its salted fallback against a plain join.

Ids and names below are invented for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from plateline.operators.joins import dimension_join, hot_keys


@pytest.fixture()
def no_auto_broadcast(spark):
    """Make the planner shuffle, so the salted path is what runs."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def facts(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"id{i % 17}", f"x{i % 5}") for i in range(3000)]
    rows += [(9001, None, "n"), (9002, "nobody", "m"), (9003, "hot", "x0"), (9003, "hot", "x0")]
    return spark.createDataFrame(rows, "row long, batter string, extra string")


def dims(spark):
    rows = [("hot", "Ada Ames"), ("hot", "Ada Ames II")] + [(f"id{k}", f"N{k}") for k in range(12)]
    return spark.createDataFrame(rows, "batter string, batter_name string")


def as_sorted(df):
    return sorted(tuple(r) for r in df.select("row", "batter", "extra", "batter_name").collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, no_auto_broadcast, how):
    f, d = facts(spark), dims(spark)
    salted = dimension_join(f, d, "batter", how, max_broadcast_rows=0, salt_buckets=8)
    assert as_sorted(salted) == as_sorted(f.join(d, "batter", how))


def test_broadcast_path_equals_plain_join(spark):
    f, d = facts(spark), dims(spark)
    assert as_sorted(dimension_join(f, d, "batter", "left")) == as_sorted(f.join(d, "batter", "left"))


def test_hot_keys_finds_only_heavy_keys(spark):
    assert hot_keys(facts(spark), "batter", share=0.2) == ["hot"]


def test_fallback_paths_match_broadcast_paths_on_odd_tables(spark, data_root, no_auto_broadcast):
    from plateline.operators import audits, batch

    tables = str(data_root / "odd")
    plays = spark.read.parquet(f"{tables}/plays.parquet")
    players = spark.read.parquet(f"{tables}/players.parquet").select("last_name", "first_name", "player_id")
    pas = batch.plate_appearances(batch.project_plays(plays))

    def named(limit):
        return batch.with_pitcher_name(batch.with_batter_name(pas, players, limit), players, limit)

    assert Counter(map(tuple, named(0).collect())) == Counter(map(tuple, named(None).collect()))
    dropped = [
        Counter(map(tuple, audits.count_drops(audits.drop_reasons(plays, players, limit)).collect()))
        for limit in (0, None)
    ]
    assert dropped[0] == dropped[1]


def test_size_check_gates_the_broadcast_hint(spark, no_auto_broadcast):
    from plateline.operators.joins import bounded

    fact = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")

    def plan(side):
        return fact.join(side, "k")._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(bounded(dim, 50))
    assert "BroadcastHashJoin" not in plan(bounded(dim, 49))
