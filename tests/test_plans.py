"""Plan shape: pruning, pushdown, shared broadcasts, map-side aggregation, no Python in the hot path."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plateline.operators import batch, report
from plateline.plans import batch as batch_jobs
from plateline.plans import messages as message_jobs
from plateline.plans import reports as report_jobs
from plateline.sources import files, store
from plateline.workspace import checkpoint_root


def final_plan(df) -> str:
    """The adaptive plan as it ran (the small test results are collected to run it)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def initial_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan schemas and filters in full instead of cut at 100 characters."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


def test_build_prunes_columns_and_pushes_the_flag_filter(spark, tables):
    plays = spark.read.parquet(f"{tables}/plays.parquet")
    players = spark.read.parquet(f"{tables}/players.parquet")
    plan = initial_plan(batch.season_counters(plays, players))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(batter_event_flag,T\)", plan)
    assert ("ReadSchema: struct<batter:string,pitcher:string,event_type:string,"
            "batter_event_flag:string,ab_flag:string,season:int>") in plan
    assert "partial_sum" in plan


def test_build_broadcasts_the_roster_once_for_both_roles(spark, tables):
    plays = spark.read.parquet(f"{tables}/plays.parquet")
    players = spark.read.parquet(f"{tables}/players.parquet")
    plan = final_plan(batch.season_counters(plays, players))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "ReusedExchange" in plan


def test_raw_play_files_scan_reads_only_needed_fields(spark, tmp_path):
    folder = tmp_path / "plays" / "2014"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(",".join(["x"] * 97) + "\n")
    plays = files.read_plays(spark, str(tmp_path / "plays"), [2014])
    players = spark.createDataFrame([("L", "F", "x")], "last_name string, first_name string, player_id string")
    plan = initial_plan(batch.season_counters(plays, players, [2014]))
    assert "EqualTo(batter_event_flag,T)" in plan
    assert "ReadSchema: struct<batter:string,pitcher:string,event_type:string,batter_event_flag:string,ab_flag:string>" in plan


def test_store_lookup_prunes_seasons_and_pushes_the_key(spark, tables, tmp_path):
    stats = store.conform_stats(spark.read.parquet(f"{tables}/season_stats.parquet"))
    store.write_season_stats(stats, str(tmp_path / "store"))
    plan = initial_plan(report.lookup_matchup(store.read_season_stats(spark, str(tmp_path / "store"), [2014]), "A", "B"))
    assert "PartitionFilters: [isnotnull(season" in plan and "(season#" in plan
    assert "EqualTo(matchup,AB)" in plan


def test_store_write_replaces_only_the_seasons_written(spark, tables, tmp_path):
    path = str(tmp_path / "store")
    stats = store.conform_stats(spark.read.parquet(f"{tables}/season_stats.parquet"))
    store.write_season_stats(stats, path)
    before = store.read_season_stats(spark, path).where(F.col("season") != 2015).count()
    store.write_season_stats(stats.where(F.col("season") == 2015).limit(3), path)
    after = store.read_season_stats(spark, path)
    assert after.where(F.col("season") == 2015).count() == 3
    assert after.where(F.col("season") != 2015).count() == before


def test_report_reads_only_requested_keys_through_a_broadcast_semi_join(spark, tables):
    plan = final_plan(report_jobs.matchup_report(spark, tables))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


@pytest.mark.parametrize(
    "job",
    [batch_jobs.sum_matchups, batch_jobs.stats_drift, report_jobs.matchup_report,
     report_jobs.report_all_matchups, message_jobs.merged_report, message_jobs.current_stats],
)
def test_jobs_stay_in_the_jvm(spark, tables, job):
    plan = initial_plan(job(spark, tables))
    for python_node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_merged_report_filters_to_requested_keys_before_aggregating(spark, tables):
    plan = message_jobs.merged_report(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    union_at = next(i for i, line in enumerate(lines) if "Union" in line)
    semi_joins = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    # Both inputs of the union (stored counters and live counts) are semi-joined
    # with the requested keys below it, before the per-key aggregation above it.
    assert len([i for i in semi_joins if i > union_at]) >= 2


def test_merged_report_drops_other_matchups_before_removing_copies(spark, tables):
    plan = message_jobs.merged_report(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    copies_at = next(i for i, line in enumerate(lines) if "Aggregate [topic" in line)
    assert any("LeftSemi" in line for line in lines[copies_at:])


def test_malformed_messages_are_filtered_before_removing_copies(spark, tables):
    lines = message_jobs.well_formed_messages(spark, tables)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copies_at = next(i for i, line in enumerate(lines) if "Aggregate [topic" in line)
    assert any("Filter" in line and "value" in line for line in lines[copies_at:])


def test_stats_drift_shuffles_twice(spark, tables):
    assert initial_plan(batch_jobs.stats_drift(spark, tables)).count("Exchange hashpartitioning") == 2


def test_upsert_reads_plays_only_to_write_the_rebuilt_rows(spark, tables):
    assert "plays.parquet" not in initial_plan(batch_jobs.upsert_stats(spark, tables))


def test_store_write_empties_named_seasons_without_rows_and_copies_nothing(spark, tables, tmp_path):
    path = str(tmp_path / "store")
    stats = store.conform_stats(spark.read.parquet(f"{tables}/season_stats.parquet"))
    store.write_season_stats(stats, path)
    folders = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folders.glob("*"))
    store.write_season_stats(stats.where(F.col("season") == 2015), path, seasons=[2014, 2015])
    after = store.read_season_stats(spark, path)
    assert after.exceptAll(stats.where(F.col("season") != 2014)).count() == 0
    assert after.count() == stats.where(F.col("season") != 2014).count()
    store.write_season_stats(stats.limit(0), path, seasons=[2013, 2015])
    assert store.read_season_stats(spark, path).count() == 0
    assert set(folders.glob("*")) == before
