"""Report jobs over the stored counters and the request log.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.functions.columns import average_text_sql, batting_average_sql, hits, total_walks
from plateline.operators import audits, report, scouting
from plateline.operators.ordering import with_row_position
from plateline.schema import COUNTERS, REPORT_SEASONS, STATS_COLUMNS
from plateline.sources import files, store


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.conform_stats(files.read_table(spark, tables_dir, "season_stats"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "stat_requests")


def first_requested_pair(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """The pair of the earliest request naming both players (a default report parameter)."""
    row = (
        _requests(spark, tables_dir)
        .where(F.col("batter").isNotNull() & F.col("pitcher").isNotNull())
        .orderBy("request_id")
        .select("batter", "pitcher")
        .first()
    )
    return (row["batter"], row["pitcher"]) if row else ("", "")


def matchup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.matchup_report(_stats(spark, tables_dir), _requests(spark, tables_dir))


def report_all_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.report_all_matchups(_stats(spark, tables_dir))


def report_one_matchup(
    spark: SparkSession, tables_dir: str, batter: str | None = None, pitcher: str | None = None
) -> DataFrame:
    if batter is None or pitcher is None:
        batter, pitcher = first_requested_pair(spark, tables_dir)
    return report.report_one_matchup(_stats(spark, tables_dir), batter, pitcher)


def lookup_matchup(
    spark: SparkSession, tables_dir: str, batter: str | None = None, pitcher: str | None = None
) -> DataFrame:
    if batter is None or pitcher is None:
        batter, pitcher = first_requested_pair(spark, tables_dir)
    return report.lookup_matchup(_stats(spark, tables_dir), batter, pitcher)


def season_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.season_grid(_stats(spark, tables_dir), _requests(spark, tables_dir))


def with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.with_totals(_stats(spark, tables_dir), _requests(spark, tables_dir))


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines numbered 1.. by pair, seasons ascending and the total last."""
    lines = report.with_totals(_stats(spark, tables_dir), _requests(spark, tables_dir))
    return with_row_position(lines, report.line_order()).select(
        "row_pos", "batter", "pitcher", "year", *COUNTERS
    )


def stat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.stat_lines(_stats(spark, tables_dir))


def batting_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    with_avg = _stats(spark, tables_dir).selectExpr("season", "matchup", f"{batting_average_sql()} AS avg")
    return with_avg.selectExpr("*", f"{average_text_sql('avg')} AS avg_text")


def hit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored line's hits (the average's numerator); registered as ``hits``."""
    return _stats(spark, tables_dir).select("season", "matchup", hits().alias("hits"))


def walk_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored line's walks of both kinds (the report's BB); registered as ``total_walks``."""
    return _stats(spark, tables_dir).select("season", "matchup", total_walks().alias("bb"))


def zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.zero_fill(_stats(spark, tables_dir))


def read_season_stats(
    spark: SparkSession, tables_dir: str, seasons: tuple[int, ...] = REPORT_SEASONS
) -> DataFrame:
    return _stats(spark, tables_dir).where(F.col("season").isin(list(seasons)))


def stack_seasons(spark: SparkSession, tables_dir: str, seasons: tuple[int, ...] = REPORT_SEASONS) -> DataFrame:
    """Stack one counter table per season (the store split by season) back into one."""
    stats = _stats(spark, tables_dir)
    per_season = {
        s: stats.where(F.col("season") == F.lit(s)).select(*[c for c in STATS_COLUMNS if c != "season"])
        for s in seasons
    }
    return store.stack_seasons(per_season)


def batter_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.player_season_totals(_stats(spark, tables_dir), "batter")


def pitcher_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.player_season_totals(_stats(spark, tables_dir), "pitcher")


def matchup_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.matchup_key_collisions(_stats(spark, tables_dir))


def season_stats_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.season_stats_audit(_stats(spark, tables_dir))


def career_matchup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored matchup's counters over all stored seasons, with walks combined and average."""
    return report.career_lines(_stats(spark, tables_dir))


def best_pitcher_matchups(spark: SparkSession, tables_dir: str, min_at_bats: int = 10) -> DataFrame:
    """Per batter, the pitcher hit best over the report seasons (at least ``min_at_bats`` at-bats)."""
    return report.best_pitcher_matchups(_stats(spark, tables_dir), min_at_bats)


def season_batting_leaders(spark: SparkSession, tables_dir: str, top: int = 10, min_at_bats: int = 50) -> DataFrame:
    """Per report season, the ten best batting averages among batters with 50 or more at-bats."""
    return report.season_batting_leaders(_stats(spark, tables_dir), top, min_at_bats)


def matchup_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The games behind each requested pair's report, with the average up to then."""
    plays, players = (files.read_table(spark, tables_dir, name) for name in ("plays", "players"))
    return scouting.matchup_game_log(_requests(spark, tables_dir), plays, players)


def matchup_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batting average to expect from each requested pair."""
    return scouting.matchup_forecast(_requests(spark, tables_dir), _stats(spark, tables_dir))
