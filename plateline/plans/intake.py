"""Keep every season's matchup counters current from play files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateline.plans.live import finish, streamed_table
from plateline.sources import files, store
from plateline.streaming.intake import publish_seasons, start_intake
from plateline.workspace import run_folder


def take_in(
    spark: SparkSession, plays: DataFrame, players: DataFrame, stats_path: str, increments: str, checkpoint: str
) -> list[int]:
    """Count what is new in the stream ``plays`` and publish it; return the seasons that changed.

    Run again with the same folders to take in later files: those already counted are not read again.
    """
    finish(start_intake(plays, increments, checkpoint))
    return publish_seasons(spark, increments, players, stats_path)


def ingest_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plays table taken in as a stream of files; the stored counters after it."""
    schema = files.read_table(spark, tables_dir, "plays").schema
    plays = spark.readStream.schema(schema).parquet(streamed_table(tables_dir, "plays"))
    stats_path = run_folder(spark, "season-stats")
    players = files.read_table(spark, tables_dir, "players")
    take_in(spark, plays, players, stats_path, run_folder(spark, "play-increments"), run_folder(spark, "intake-checkpoint"))
    return store.read_season_stats(spark, stats_path)
