"""Intake of play files as they arrive, each play counted once.

Files come twice, and a game may lie in the wrong season's directory. So a play
is known by a digest of all its fields and of the season that its game id names;
the query's state remembers the digests of counted plays across restarts. Each
micro-batch stores what it adds, summed by player ids, in a folder of its own,
which a replay overwrites. Publishing then rewrites the counters of those seasons
alone that got something new, with the names of the roster as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plateline.operators.batch import classify_outcomes, plate_appearances, sum_named_outcomes, with_both_names
from plateline.operators.innings import play_digest
from plateline.schema import COUNTERS
from plateline.sources.store import write_season_stats
from plateline.workspace import read_if_any

INCREMENTS = f"season int, batter string, pitcher string, {', '.join(f'{c} bigint' for c in COUNTERS)}, batch_id bigint"
PUBLISHED = "_published"


def season_played() -> Column:
    """The year in the game id (its characters 4 to 7), or the file's season where that is no year."""
    year = F.substring("game_id", 4, 4)
    return F.when(year.rlike("^[0-9]{4}$"), year.cast("int")).otherwise(F.col("season"))


def countable_plays(plays: DataFrame) -> DataFrame:
    """Plate appearances with the season they were played in and ``play``, a digest that copies share."""
    played = plate_appearances(plays).withColumn("season", season_played())
    return played.select("season", "batter", "pitcher", "event_type", "ab_flag", play_digest("season").alias("play"))


def start_intake(plays: DataFrame, increments: str, checkpoint: str) -> StreamingQuery:
    """Count the plays of a stream that are new since the checkpoint, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("batter is not null and pitcher is not null")
        sums = classify_outcomes(known).groupBy("season", "batter", "pitcher").agg(*[F.sum(c).alias(c) for c in COUNTERS])
        sums.hint("rebalance", "season").write.partitionBy("season").mode("overwrite").parquet(
            f"{increments.rstrip('/')}/batch_id={batch_id}"
        )

    return (
        countable_plays(plays)
        .dropDuplicates(["play"])
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(f"play-intake-{uuid.uuid4().hex[:8]}")
        .trigger(availableNow=True)
        .start()
    )


def publish_seasons(spark: SparkSession, increments: str, players: DataFrame, stats_path: str) -> list[int]:
    """Rewrite the stored counters of each season with plays not yet published; return those seasons.

    The mark that they are published is set last: after a failure they are published again.
    """
    rows, marks = read_if_any(spark, increments, INCREMENTS), f"{increments.rstrip('/')}/{PUBLISHED}"
    through = read_if_any(spark, marks, "batch_id bigint").agg(F.max("batch_id")).first()[0]
    new = rows.where(F.col("batch_id") > F.lit(-1 if through is None else through))
    found = new.groupBy("season").agg(F.max("batch_id").alias("last")).collect()  # a row for each season
    if not found:
        return []
    seasons = sorted(r["season"] for r in found)
    last = max(r["last"] for r in found)
    counted = rows.where(F.col("season").isin(seasons) & (F.col("batch_id") <= last)).drop("batch_id")
    by_ids = counted.groupBy("season", "batter", "pitcher").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    write_season_stats(sum_named_outcomes(with_both_names(by_ids, players)), stats_path, seasons=seasons)
    spark.createDataFrame([(last,)], "batch_id bigint").write.mode("append").parquet(marks)
    return seasons
