"""Data-quality reports over the raw inputs and the store.

They explain where the build's numbers come from: rows it leaves out, ids
without a roster line, roster lines that multiply or merge players, keys that
collide, and stored rows that look damaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateline.functions.columns import full_name, matchup_key
from plateline.operators.batch import plate_appearances, project_plays
from plateline.operators.joins import DEFAULT_BROADCAST_ROWS, bounded, dimension_join
from plateline.schema import COUNTERS, STATS_COLUMNS


def roster_ids(players: DataFrame) -> DataFrame:
    """One row per player id: whether any of its roster lines gives a full name."""
    return players.groupBy("player_id").agg(
        F.max(full_name("first_name", "last_name").isNotNull()).alias("named")
    )


def drop_reasons(
    plays: DataFrame, players: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every play row with the first reason the season build leaves it out (null if counted).

    Reasons, in order: not_plate_appearance, unknown_batter, unknown_pitcher,
    null_name (every roster line of the batter or of the pitcher lacks a name part).
    """
    ids = roster_ids(players)
    # Joining on the id column by name keeps a single id column per role. The
    # joins still carry a full play row plus a few columns, just over whole-stage
    # code generation's default limit of 100 fields; sessions running this
    # audit should raise spark.sql.codegen.maxFields (see the README).
    b = ids.select(F.col("player_id").alias("batter"), F.col("named").alias("_b_named"))
    p = ids.select(F.col("player_id").alias("pitcher"), F.col("named").alias("_p_named"))
    with_b = dimension_join(plays, b, "batter", "left", max_broadcast_rows)
    tagged = dimension_join(with_b, p, "pitcher", "left", max_broadcast_rows)
    reason = (
        F.when(F.coalesce(F.col("batter_event_flag") != F.lit("T"), F.lit(True)), F.lit("not_plate_appearance"))
        .when(F.col("_b_named").isNull(), F.lit("unknown_batter"))
        .when(F.col("_p_named").isNull(), F.lit("unknown_pitcher"))
        .when(~F.col("_b_named") | ~F.col("_p_named"), F.lit("null_name"))
    )
    return tagged.select(*plays.columns, reason.alias("reason"))


def count_drops(dropped: DataFrame) -> DataFrame:
    """Rows per (season, reason) among rows that carry a reason."""
    return (
        dropped.where(F.col("reason").isNotNull())
        .groupBy("season", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unknown_player_ids(
    plays: DataFrame, players: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Ids used in plate appearances that match no roster line exactly, per role, with counts.

    Plays are first counted per id, so the anti join sees one row per id and role.
    """
    pas = plate_appearances(project_plays(plays))
    used = pas.select(
        F.explode(
            F.array(
                F.struct(F.lit("batter").alias("role"), F.col("batter").alias("player_id")),
                F.struct(F.lit("pitcher").alias("role"), F.col("pitcher").alias("player_id")),
            )
        ).alias("u")
    ).select("u.role", "u.player_id")
    counted = (
        used.where(F.col("player_id").isNotNull())
        .groupBy("role", "player_id")
        .agg(F.count(F.lit(1)).alias("plate_appearances"))
    )
    known = bounded(players.select("player_id").distinct(), max_broadcast_rows)
    return counted.join(known, "player_id", "left_anti").select("role", "player_id", "plate_appearances")


def repeated_roster_ids(players: DataFrame) -> DataFrame:
    """Ids on two or more roster lines: line count and distinct full names (null counts as one)."""
    name = full_name("first_name", "last_name")
    return (
        players.groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            (
                F.count_distinct(name)
                + F.max(name.isNull()).cast("bigint")
            ).alias("names"),
        )
        .where(F.col("lines") >= 2)
    )


def homonym_players(players: DataFrame) -> DataFrame:
    """Full names carried by two or more distinct ids; the build merges their matchups."""
    return (
        players.select(full_name("first_name", "last_name").alias("full_name"), "player_id")
        .where(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.count_distinct("player_id").alias("ids"))
        .where(F.col("ids") >= 2)
    )


def matchup_key_collisions(stats: DataFrame) -> DataFrame:
    """Stored (season, matchup) keys produced by two or more distinct name pairs."""
    return (
        stats.where(F.col("batter_name").isNotNull() & F.col("pitcher_name").isNotNull())
        .select("season", "matchup", "batter_name", "pitcher_name")
        .distinct()
        .groupBy("season", "matchup")
        .agg(F.count(F.lit(1)).alias("name_pairs"))
        .where(F.col("name_pairs") >= 2)
    )


def season_stats_audit(stats: DataFrame) -> DataFrame:
    """Per season: rows, repeated rows beyond the first copy, nameless rows, rows with a
    null counter and rows whose key disagrees with their names.

    Fully equal rows are grouped first (nulls compare equal in grouping), so
    the per-season step adds up per-distinct-row figures.
    """
    any_null = F.lit(False)
    for c in COUNTERS:
        any_null = any_null | F.col(c).isNull()
    nameless = F.col("batter_name").isNull() | F.col("pitcher_name").isNull()
    mismatch = F.coalesce(
        F.col("matchup") != matchup_key("batter_name", "pitcher_name"), F.lit(False)
    ) & ~nameless
    copies = stats.groupBy(*STATS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("season").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum(F.when(nameless, F.col("copies")).otherwise(0)).alias("nameless_rows"),
        F.sum(F.when(any_null, F.col("copies")).otherwise(0)).alias("rows_with_null_cell"),
        F.sum(F.when(mismatch, F.col("copies")).otherwise(0)).alias("key_mismatch"),
    )


def misfiled_plays(plays: DataFrame) -> DataFrame:
    """Plays whose game id names a year other than the season directory they came from.

    The year is characters 4-7 of the game id; ids shorter than 7 characters are skipped.
    """
    game_year = F.substring("game_id", 4, 4)
    return (
        plays.where(F.col("game_id").isNotNull() & (F.length("game_id") >= 7))
        .select("season", game_year.alias("game_year"))
        .where(F.col("game_year") != F.col("season").cast("string"))
        .groupBy("season", "game_year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def live_only_matchups(events: DataFrame, stats: DataFrame, season: int) -> DataFrame:
    """Matchups counted live with no stored row of that season: messages and live pa."""
    live = events.groupBy("matchup").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("pa").cast("bigint")).alias("pa")
    )
    stored = stats.where(F.col("season") == F.lit(season)).select("matchup").distinct()
    return live.join(stored, "matchup", "left_anti")


def legacy_triple_differences(events: DataFrame) -> DataFrame:
    """Per matchup, live triples under the corrected rule and under the legacy rule, where they differ.

    ``events`` carries both flags: ``h3b`` (token h3B) and ``legacy_h3b`` (token h2B).
    """
    return (
        events.groupBy("matchup")
        .agg(
            F.sum(F.col("h3b").cast("bigint")).alias("h3b"),
            F.sum(F.col("legacy_h3b").cast("bigint")).alias("legacy_h3b"),
        )
        .where(F.col("h3b") != F.col("legacy_h3b"))
    )
