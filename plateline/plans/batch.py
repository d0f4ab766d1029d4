"""Batch jobs over the play-by-play data, the roster and the counter store.

Each job takes a SparkSession and the folder holding the input tables
(``<tables_dir>/<name>.parquet``) and returns a DataFrame; jobs that store
results write them under a fresh folder of the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.functions.columns import full_name as full_name_expr, matchup_key
from plateline.operators import audits, batch, form, groups, innings, ratings, recovery, report, scouting, streaks
from plateline.schema import LIVE_SEASON, REPORT_SEASONS
from plateline.sources import files, store
from plateline.workspace import run_folder, written


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "plays")


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "players").select("last_name", "first_name", "player_id")


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.conform_stats(files.read_table(spark, tables_dir, "season_stats"))


def build_from_files(
    spark: SparkSession,
    players_csv: str,
    plays_root: str,
    stats_path: str,
    seasons: tuple[int, ...] = REPORT_SEASONS,
    dir_pattern: str = "{season}",
) -> DataFrame:
    """The season build from raw files: roster CSV and per-season play CSV directories.

    Stores the counters of ``seasons`` partitioned by season (other seasons
    already in the store are kept) and returns the built seasons as stored.
    """
    players = files.read_players(spark, players_csv)
    plays = files.read_plays(spark, plays_root, list(seasons), dir_pattern)
    built = batch.season_counters(plays, players, list(seasons))
    store.write_season_stats(built, stats_path, seasons=list(seasons))
    return store.read_season_stats(spark, stats_path, list(seasons))


def read_players(spark: SparkSession, players_csv: str) -> DataFrame:
    """The roster CSV as read by the build: three fields per line, header skipped."""
    return files.read_players(spark, players_csv)


def project_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch.project_plays(_plays(spark, tables_dir))


def plate_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch.plate_appearances(batch.project_plays(_plays(spark, tables_dir)))


def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch.classify_outcomes(batch.plate_appearances(batch.project_plays(_plays(spark, tables_dir))))


def player_dimension(spark: SparkSession, tables_dir: str, role: str = "batter") -> DataFrame:
    return batch.player_dimension(_players(spark, tables_dir), role)


def full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _players(spark, tables_dir).select(
        "player_id", full_name_expr("first_name", "last_name").alias("full_name")
    )


def with_batter_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    pas = batch.plate_appearances(batch.project_plays(_plays(spark, tables_dir)))
    return batch.with_batter_name(pas, _players(spark, tables_dir))


def with_pitcher_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    players = _players(spark, tables_dir)
    pas = batch.plate_appearances(batch.project_plays(_plays(spark, tables_dir)))
    return batch.with_pitcher_name(batch.with_batter_name(pas, players), players)


def sum_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters per season and name pair over every season in the plays."""
    return batch.season_counters(_plays(spark, tables_dir), _players(spark, tables_dir))


def write_season_stats(spark: SparkSession, tables_dir: str, season: int = LIVE_SEASON) -> DataFrame:
    """Start a store from the stored counters, write a fresh build of one season, read it back.

    Only the written season's partition is replaced.
    """
    path = run_folder(spark, "season-stats")
    store.write_season_stats(_stats(spark, tables_dir), path)
    built = batch.season_counters(_plays(spark, tables_dir), _players(spark, tables_dir), [season])
    store.write_season_stats(built, path, seasons=[season])
    return store.read_season_stats(spark, path)


def rebuild_season(spark: SparkSession, tables_dir: str, season: int = LIVE_SEASON) -> DataFrame:
    """Rebuild one season from plays, upsert it into the stored counters and store a new version."""
    rebuilt = batch.season_counters(_plays(spark, tables_dir), _players(spark, tables_dir), [season])
    rebuilt = written(spark, rebuilt, "rebuilt")
    merged = report.upsert_stats(_stats(spark, tables_dir), rebuilt)
    path = run_folder(spark, "season-stats-version")
    store.write_season_stats(merged, path)
    return store.read_season_stats(spark, path)


def rebuild_season_in_store(
    spark: SparkSession, plays: DataFrame, players: DataFrame, stats_path: str, season: int = LIVE_SEASON
) -> DataFrame:
    """Rebuild one season of an existing store in place; other seasons' files are not touched.

    Only the rebuilt season can change, so only its partition is merged and
    rewritten. The merged rows are checkpointed before the write, since the
    partition being replaced is also being read.
    """
    rebuilt = written(spark, batch.season_counters(plays, players, [season]), "rebuilt")
    current = store.read_season_stats(spark, stats_path, [season])
    merged = report.upsert_stats(current, rebuilt).checkpoint(eager=True)
    store.write_season_stats(merged, stats_path)
    return store.read_season_stats(spark, stats_path)


def upsert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counters with every key of a fresh all-season build replaced by the build."""
    rebuilt = batch.season_counters(_plays(spark, tables_dir), _players(spark, tables_dir))
    return report.upsert_stats(_stats(spark, tables_dir), written(spark, rebuilt, "rebuilt"))


def stats_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where a fresh build from plays disagrees with the stored counters."""
    built = batch.named_counters(_plays(spark, tables_dir), _players(spark, tables_dir)).withColumn(
        "matchup", matchup_key("batter_name", "pitcher_name")
    )
    return report.stats_drift(built, _stats(spark, tables_dir))


def build_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the build leaves out, counted per season and reason.

    The dropped rows themselves, with their reason, are written to a
    quarantine folder first; the counts are read from that folder, so the
    plays are scanned once.
    """
    tagged = audits.drop_reasons(_plays(spark, tables_dir), _players(spark, tables_dir))
    quarantine = run_folder(spark, "dropped-plays")
    # Rebalancing by the folder columns lets adaptive execution size the files and
    # split a large (season, reason) group, instead of every task writing a small
    # file into every folder.
    dropped = tagged.where(F.col("reason").isNotNull()).hint("rebalance", "season", "reason")
    dropped.write.partitionBy("season", "reason").parquet(quarantine)
    return audits.count_drops(spark.read.schema(dropped.schema).parquet(quarantine)).select("season", "reason", "rows")


def unknown_player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unknown_player_ids(_plays(spark, tables_dir), _players(spark, tables_dir))


def repeated_roster_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.repeated_roster_ids(_players(spark, tables_dir))


def homonym_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.homonym_players(_players(spark, tables_dir))


def matchup_hit_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matchup's longest run of plate appearances with a hit, per season."""
    return streaks.matchup_hit_streaks(_plays(spark, tables_dir), _players(spark, tables_dir))


def misfiled_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.misfiled_plays(_plays(spark, tables_dir))


def platoon_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batters' season lines by the pitcher's hand, and pitchers' by the batter's side."""
    return scouting.platoon_splits(_plays(spark, tables_dir), _players(spark, tables_dir))


def opponent_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All batters and pitchers rated together, each allowing for the opponents met."""
    return ratings.opponent_adjusted_ratings(spark, _stats(spark, tables_dir))


def recover_matchup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The players behind stored keys without names; a copy of the store gets the names found."""
    stats = _stats(spark, tables_dir)
    found = written(spark, recovery.recover_matchup_names(spark, stats, _players(spark, tables_dir)), "recovered-names")
    store.write_season_stats(recovery.with_recovered_names(stats, found), run_folder(spark, "season-stats-named"))
    return found


def run_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs to expect in the rest of a half-inning, by outs and bases taken."""
    return innings.run_values(_plays(spark, tables_dir))


def matchup_runs_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that each batter gained or cost the team against each pitcher."""
    return innings.matchup_runs_added(spark, _plays(spark, tables_dir), _players(spark, tables_dir))


def win_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home team's chance to win from each situation that occurred."""
    return innings.win_chances(spark, _plays(spark, tables_dir))


def form_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game after which each batter's hitting changed most."""
    return form.form_changes(spark, _plays(spark, tables_dir), _players(spark, tables_dir))


def rating_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which players can be compared, through opponents they share directly or over others."""
    return groups.rating_groups(spark, _stats(spark, tables_dir))
