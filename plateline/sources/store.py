"""The counter store: one Parquet dataset partitioned by season.

Files are range-partitioned and sorted by matchup inside each season, so a
lookup by matchup reads only the row groups whose min/max statistics cover the
key, the way a key-value store reads a row by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plateline.schema import STATS_COLUMNS, STATS_SCHEMA


def conform_stats(stats: DataFrame) -> DataFrame:
    """Select the stored columns in order with their stored types."""
    return stats.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATS_SCHEMA.fields])


def write_season_stats(
    stats: DataFrame, path: str, files_per_write: int | None = None, seasons: list[int] | None = None
) -> None:
    """Store counters partitioned by season, replacing only the seasons present in ``stats``.

    Dynamic partition overwrite leaves every other season's directory as it
    was. ``seasons`` names those being written: one of them without a row in
    ``stats`` is replaced too, by an empty partition.
    """
    stats = conform_stats(stats)
    wanted, seen, rows = sorted(set(seasons or [])), Observation(), stats
    if wanted:
        # Noted while the rows are written, so that they are neither built twice nor copied for it.
        rows = stats.observe(seen, *[F.max(F.col("season") == season).alias(str(season)) for season in wanted])
    laid_out = (
        rows.repartitionByRange(files_per_write, "season", "matchup")
        if files_per_write
        else rows.repartitionByRange("season", "matchup")
    )
    (
        laid_out.sortWithinPartitions("season", "matchup")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )
    present = seen.get if wanted else {}
    for season in wanted:
        if not present.get(str(season)):
            stats.limit(0).drop("season").write.mode("overwrite").parquet(f"{path.rstrip('/')}/season={season}")


def read_season_stats(
    spark: SparkSession, path: str, seasons: list[int] | None = None
) -> DataFrame:
    """Stored counters of the chosen seasons (all seasons when ``seasons`` is None).

    The season filter prunes partition directories; null names and cells stay null.
    """
    stats = conform_stats(spark.read.schema(STATS_SCHEMA).parquet(path))
    if seasons is not None:
        stats = stats.where(F.col("season").isin(list(seasons)))
    return stats


def stack_seasons(tables: dict[int, DataFrame]) -> DataFrame:
    """Stack per-season counter tables, each labelled with its year, into one."""
    columns = [c for c in STATS_COLUMNS if c != "season"]
    parts = [
        t.select(F.lit(season).cast("int").alias("season"), *columns)
        for season, t in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform_stats(out)
