"""The season build: raw plays and the roster to counters per batter-pitcher name pair.

The row-level steps (projection, plate-appearance filter, name joins,
classification) are exposed one by one. ``season_counters`` composes them in
the order that scales: it sums plays per (season, batter id, pitcher id)
before the roster joins. A join on ids replicates each play once per matching
roster line, so joining the per-id sums gives the same totals as joining every
play, while the map-side partial aggregate collapses hot batters before any
shuffle and the joins only see one row per id pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateline.functions.columns import exactly, full_name, matchup_key
from plateline.operators.joins import DEFAULT_BROADCAST_ROWS, bounded, dimension_join
from plateline.schema import COUNTERS, EVENT_CODES, PROJECTED_PLAY_FIELDS, STATS_COLUMNS


def project_plays(plays: DataFrame) -> DataFrame:
    """Season and the six fields the counters need (rbi_on_play is kept but unused)."""
    return plays.select("season", *PROJECTED_PLAY_FIELDS)


def plate_appearances(plays: DataFrame) -> DataFrame:
    """Plays that end a plate appearance: batter_event_flag is exactly ``'T'``.

    The comparison is on the whole string, so ``'t'``, ``'TT'``, ``' T'``, ``''``
    and null drop. Steals, pickoffs and the like have ``'F'``.
    """
    return plays.where(F.col("batter_event_flag") == F.lit("T"))


def outcome_indicators() -> dict[str, F.Column]:
    """Ten 0/1 integers from the at-bat flag and the event code, compared as text."""
    out = {"pa": F.lit(1), "ab": exactly("ab_flag", "T").cast("int")}
    for name, code in EVENT_CODES.items():
        out[name] = exactly("event_type", code).cast("int")
    return out


def classify_outcomes(appearances: DataFrame) -> DataFrame:
    """One row per plate appearance with season, batter, pitcher and ten INT counters.

    ``'03'`` or ``' 3'`` is not a strikeout; a null flag or code gives 0. At
    most one of k..hr is 1 on a row, since the codes are distinct.
    """
    ind = outcome_indicators()
    return appearances.select(
        "season", "batter", "pitcher", *[ind[c].cast("int").alias(c) for c in COUNTERS]
    )


def player_dimension(players: DataFrame, role: str = "batter") -> DataFrame:
    """Id-to-name table for one role: ``<role>`` is the id, ``<role>_name`` the full name.

    One row per roster line, so a repeated id stays repeated and multiplies
    the plays it joins.
    """
    return players.select(
        F.col("player_id").alias(role),
        full_name("first_name", "last_name").alias(f"{role}_name"),
    )


def with_batter_name(
    appearances: DataFrame, players: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Attach the batter's name; an id on no roster line drops, k lines give k rows."""
    names = player_dimension(players, "batter")
    return dimension_join(appearances, names, "batter", "inner", max_broadcast_rows).select(
        "season", "batter", "pitcher", "event_type", "ab_flag", "batter_name"
    )


def with_pitcher_name(
    with_batter: DataFrame, players: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Attach the pitcher's name from the same roster; unknown pitchers drop."""
    names = player_dimension(players, "pitcher")
    return dimension_join(with_batter, names, "pitcher", "inner", max_broadcast_rows).select(
        "season", "batter_name", "pitcher_name", "event_type", "ab_flag"
    )


def sum_named_outcomes(named: DataFrame) -> DataFrame:
    """Sum counters per (season, batter_name, pitcher_name); pairs with a null name drop.

    Two name pairs that concatenate to one matchup stay two rows.
    """
    return (
        named.where(F.col("batter_name").isNotNull() & F.col("pitcher_name").isNotNull())
        .groupBy("season", "batter_name", "pitcher_name")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
        .withColumn("matchup", matchup_key("batter_name", "pitcher_name"))
        .select(*STATS_COLUMNS)
    )


def counters_by_ids(plays: DataFrame, seasons: list[int] | None = None) -> DataFrame:
    """Per (season, batter id, pitcher id) sums of the ten counters over plate appearances.

    Rows without a batter or pitcher id cannot join the roster and are left out
    here; the season filter and the flag filter reach the scan.
    """
    pas = plate_appearances(project_plays(plays))
    if seasons is not None:
        pas = pas.where(F.col("season").isin(list(seasons)))
    pas = pas.where(F.col("batter").isNotNull() & F.col("pitcher").isNotNull())
    return (
        classify_outcomes(pas)
        .groupBy("season", "batter", "pitcher")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
    )


def named_counters(
    plays: DataFrame,
    players: DataFrame,
    seasons: list[int] | None = None,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Counters per season and id pair with both players' names, not yet summed by name."""
    return with_both_names(counters_by_ids(plays, seasons), players, max_broadcast_rows)


def with_both_names(
    by_ids: DataFrame, players: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``by_ids`` with the names behind its ``batter`` and ``pitcher`` ids.

    An id on several roster lines gives a row for each; ids without a full name drop.
    """
    names = bounded(
        players.select(
            F.col("player_id").alias("id"), full_name("first_name", "last_name").alias("name")
        ).where(F.col("name").isNotNull()),
        max_broadcast_rows,
    )
    # Both roles join the same broadcast relation, renamed only after each join,
    # so the roster is broadcast once and the second join reuses that exchange.
    b, p = names.alias("b"), names.alias("p")
    return (
        by_ids.join(b, F.col("batter") == F.col("b.id"), "inner")
        .select(*by_ids.columns, F.col("b.name").alias("batter_name"))
        .join(p, F.col("pitcher") == F.col("p.id"), "inner")
        .select(*by_ids.columns, "batter_name", F.col("p.name").alias("pitcher_name"))
    )


def season_counters(
    plays: DataFrame,
    players: DataFrame,
    seasons: list[int] | None = None,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Counters for every batter-pitcher name pair and season.

    Same result as joining every plate appearance to the roster twice and
    summing by names; homonyms merge, repeated roster ids count once per line,
    and roster lines without a full name cannot contribute.
    """
    return sum_named_outcomes(named_counters(plays, players, seasons, max_broadcast_rows))
