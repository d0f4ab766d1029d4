"""Matchup reports: season lines, a total line, walks combined and batting average.

The report is built with one shuffle over the store. Stored rows of the
wanted matchups are summed per matchup into one wide row holding every
season's counters (a conditional-sum pivot, combined map-side), and that row
is unpacked into one line per season plus a total line with a narrow
``inline``. A season without stored rows reads as zeros, and the total is the
sum of the season lines, so its average is a ratio of sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plateline.functions.columns import (
    average_text_sql,
    batting_average_sql,
    hits_sql,
    matchup_key,
    total_walks_sql,
    zero,
    zero_sql,
)
from plateline.operators.joins import DEFAULT_BROADCAST_ROWS, bounded
from plateline.schema import COUNTERS, REPORT_COUNTERS, REPORT_SEASONS, STATS_COLUMNS, TOTAL_LABEL


def _wide(counter: str, season: int) -> str:
    return f"{counter}_{season}"


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct (batter, pitcher) pairs as typed, with their matchup key; null names ignored."""
    return (
        requests.where(F.col("batter").isNotNull() & F.col("pitcher").isNotNull())
        .select("batter", "pitcher")
        .distinct()
        .withColumn("matchup", matchup_key("batter", "pitcher"))
    )


def lookup_matchup(stats: DataFrame, batter: str, pitcher: str) -> DataFrame:
    """Stored rows whose key is exactly ``batter + pitcher``; a filter the scan pushes down."""
    return stats.where(F.col("matchup") == F.lit(batter + pitcher))


def zero_fill(stats: DataFrame) -> DataFrame:
    """Absent counter cells read as 0; other columns unchanged."""
    return stats.withColumns({c: zero(c) for c in COUNTERS})


def seasons_wide(
    stats: DataFrame,
    seasons: tuple[int, ...] = REPORT_SEASONS,
    keys: DataFrame | None = None,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per matchup with ``<counter>_<season>`` sums for each report season.

    With ``keys`` (a DataFrame with a ``matchup`` column) only those matchups
    are read; the key list is broadcast into a semi join when its size allows.
    Repeated rows and colliding name pairs add up; null cells count as 0.
    """
    rows = stats
    if keys is not None:
        rows = rows.where(F.col("season").isin(list(seasons)))
        wanted = bounded(keys.select("matchup").distinct(), max_broadcast_rows)
        rows = rows.join(wanted, "matchup", "left_semi")
    return rows.groupBy("matchup").agg(*_season_sums(seasons))


def _season_sums(seasons: tuple[int, ...]) -> list[Column]:
    """``<counter>_<season>``: the counter summed over rows of that season (nulls as 0)."""
    return [
        F.expr(f"sum(CASE WHEN season = {s} THEN {zero_sql(c)} ELSE CAST(0 AS BIGINT) END) AS {_wide(c, s)}")
        for s in seasons
        for c in COUNTERS
    ]


def _line_sql(year: str, season: str, values: dict[str, str]) -> str:
    fields = ", ".join(f"'{c}', {values[c]}" for c in COUNTERS)
    return f"named_struct('year', {year}, 'season', {season}, {fields})"


def season_and_total_lines(
    wide: DataFrame, keep: list[str], seasons: tuple[int, ...] = REPORT_SEASONS, total: bool = True
) -> DataFrame:
    """Unpack a wide row into a line per season (and a total line) without a shuffle.

    A missing wide row (after an outer join) gives zeros.
    """
    lines = []
    for s in seasons:
        values = {c: zero_sql(_wide(c, s)) for c in COUNTERS}
        lines.append(_line_sql(f"'{s}'", f"CAST({s} AS INT)", values))
    if total:
        values = {c: " + ".join(zero_sql(_wide(c, s)) for s in seasons) for c in COUNTERS}
        lines.append(_line_sql(f"'{TOTAL_LABEL}'", "CAST(NULL AS INT)", values))
    return wide.selectExpr(*[f"`{k}`" for k in keep], f"inline(array({', '.join(lines)}))")


def report_columns() -> list[str]:
    """Report counters as SQL select items: bb combines both walks; avg follows."""
    out = [f"{total_walks_sql()} AS bb" if c == "bb" else c for c in REPORT_COUNTERS]
    out.append(f"{batting_average_sql()} AS avg")
    return out


def report_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Counter lines as report lines: ``keep`` columns, report counters, avg and its text."""
    with_avg = lines.selectExpr(*[f"`{k}`" for k in keep], *report_columns())
    return with_avg.selectExpr("*", f"{average_text_sql('avg')} AS avg_text")


def stat_lines(stats: DataFrame) -> DataFrame:
    """Each stored row as a report line: year text, report counters, average."""
    filled = zero_fill(stats).withColumn("year", F.col("season").cast("string"))
    return report_lines(filled, ["matchup", "year"])


def season_grid(
    stats: DataFrame,
    requests: DataFrame,
    seasons: tuple[int, ...] = REPORT_SEASONS,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """A zero-filled row per requested pair and report season."""
    pairs = requested_pairs(requests)
    wide = seasons_wide(stats, seasons, pairs, max_broadcast_rows)
    joined = pairs.join(wide, "matchup", "left")
    return season_and_total_lines(joined, ["batter", "pitcher"], seasons, total=False).select(
        "batter", "pitcher", "season", *COUNTERS
    )


def with_totals(
    stats: DataFrame,
    requests: DataFrame,
    seasons: tuple[int, ...] = REPORT_SEASONS,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The season grid with year as text, plus a 'Total' line per pair summing its seasons."""
    pairs = requested_pairs(requests)
    wide = seasons_wide(stats, seasons, pairs, max_broadcast_rows)
    joined = pairs.join(wide, "matchup", "left")
    return season_and_total_lines(joined, ["batter", "pitcher"], seasons).select(
        "batter", "pitcher", "year", *COUNTERS
    )


def line_order() -> list[Column]:
    """Pair, then seasons ascending, then the total line."""
    return [
        F.col("batter"),
        F.col("pitcher"),
        (F.col("year") == F.lit(TOTAL_LABEL)).alias("is_total"),
        F.col("year"),
    ]


def matchup_report(
    stats: DataFrame,
    requests: DataFrame,
    seasons: tuple[int, ...] = REPORT_SEASONS,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    ordered: bool = True,
) -> DataFrame:
    """Season lines and a total line for every requested pair, ordered by pair then year."""
    lines = with_totals(stats, requests, seasons, max_broadcast_rows)
    report = report_lines(lines, ["batter", "pitcher", "year"])
    if ordered:
        report = report.orderBy(
            "batter", "pitcher", (F.col("year") == F.lit(TOTAL_LABEL)), "year"
        )
    return report


def report_all_matchups(stats: DataFrame, seasons: tuple[int, ...] = REPORT_SEASONS) -> DataFrame:
    """The report for every stored matchup string (any season), without a request list."""
    wide = seasons_wide(stats, seasons)
    lines = season_and_total_lines(wide, ["matchup"], seasons)
    return report_lines(lines, ["matchup", "year"])


def report_one_matchup(
    stats: DataFrame, batter: str, pitcher: str, seasons: tuple[int, ...] = REPORT_SEASONS
) -> DataFrame:
    """Exactly four lines for one pair, zeros when nothing is stored.

    The global aggregate over the pushed-down key filter yields one row even
    when no stored row matches.
    """
    rows = lookup_matchup(stats, batter, pitcher).where(F.col("season").isin(list(seasons)))
    wide = rows.agg(*_season_sums(seasons)).select(
        F.lit(batter).alias("batter"), F.lit(pitcher).alias("pitcher"), "*"
    )
    lines = season_and_total_lines(wide, ["batter", "pitcher"], seasons)
    return report_lines(lines, ["batter", "pitcher", "year"])


def player_season_totals(stats: DataFrame, role: str) -> DataFrame:
    """A batter's (or pitcher's) season line over all opponents, from stored counters."""
    name = f"{role}_name"
    summed = (
        stats.where(F.col(name).isNotNull())
        .groupBy("season", name)
        .agg(*[F.sum(zero(c)).alias(c) for c in COUNTERS])
    )
    return summed.selectExpr("season", name, *report_columns())


def current_stats(stats: DataFrame, live: DataFrame) -> DataFrame:
    """Stored counters plus live counts, one row per (season, matchup) present in either.

    Names come from a stored row of the key that has both names (the greatest
    such pair when several differ); a key seen only live has null names.
    """
    stored = stats.select(*STATS_COLUMNS)
    deltas = live.select(
        "season",
        F.lit(None).cast("string").alias("batter_name"),
        F.lit(None).cast("string").alias("pitcher_name"),
        "matchup",
        *COUNTERS,
    )
    named = F.when(
        F.col("batter_name").isNotNull() & F.col("pitcher_name").isNotNull(),
        F.struct("batter_name", "pitcher_name"),
    )
    merged = (
        stored.unionByName(deltas)
        .groupBy("season", "matchup")
        .agg(F.max(named).alias("names"), *[F.sum(zero(c)).alias(c) for c in COUNTERS])
    )
    return merged.select(
        "season",
        F.col("names.batter_name").alias("batter_name"),
        F.col("names.pitcher_name").alias("pitcher_name"),
        "matchup",
        *COUNTERS,
    )


def upsert_stats(existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rebuilt keys replace stored rows; every other stored row stays, repeats and nulls kept.

    Keys are (season, matchup). Upserting the same rebuilt rows again changes nothing.
    """
    rebuilt = rebuilt.select(*STATS_COLUMNS)
    keys = rebuilt.select("season", "matchup")
    kept = existing.select(*STATS_COLUMNS).join(keys, ["season", "matchup"], "left_anti")
    return kept.select(*STATS_COLUMNS).unionByName(rebuilt)


def stats_drift(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys whose built counters differ from the stored sums; each d_<counter> is built minus stored.

    Both sides are summed per (season, matchup) and tagged with a sign, so the
    difference is one more sum over their union instead of a full outer join.
    """
    signed = built.select("season", "matchup", *[zero(c).alias(c) for c in COUNTERS]).unionByName(
        stored.select("season", "matchup", *[(-zero(c)).alias(c) for c in COUNTERS])
    )
    diff = signed.groupBy("season", "matchup").agg(*[F.sum(c).alias(f"d_{c}") for c in COUNTERS])
    differs = F.lit(False)
    for c in COUNTERS:
        differs = differs | (F.col(f"d_{c}") != 0)
    return diff.where(differs)


def career_lines(stats: DataFrame) -> DataFrame:
    """Each stored matchup's line over every stored season: counters, seasons seen, average."""
    summed = stats.groupBy("matchup").agg(
        F.count_distinct("season").alias("seasons"), *[F.sum(zero(c)).alias(c) for c in COUNTERS]
    )
    return report_lines(summed, ["matchup", "seasons"])


def best_pitcher_matchups(
    stats: DataFrame, min_at_bats: int = 10, seasons: tuple[int, ...] = REPORT_SEASONS
) -> DataFrame:
    """For each batter, the pitcher faced with the highest batting average over the
    report seasons, among pitchers faced for at least ``min_at_bats`` at-bats; ties go
    to the pitcher name first in code-point order.

    The choice is a ``min`` over (negated average, pitcher name) per batter, a
    hash aggregate combined map-side, so a batter with many opponents is not
    sorted in one task.
    """
    pairs = (
        stats.where(
            F.col("season").isin(list(seasons))
            & F.col("batter_name").isNotNull()
            & F.col("pitcher_name").isNotNull()
        )
        .groupBy("batter_name", "pitcher_name")
        .agg(*[F.sum(zero(c)).alias(c) for c in ("ab", "h1b", "h2b", "h3b", "hr")])
        .where(F.col("ab") >= F.lit(max(min_at_bats, 1)))
        .selectExpr("batter_name", "pitcher_name", "ab", f"{hits_sql()} AS hits",
                    f"{batting_average_sql()} AS avg")
    )
    best = pairs.groupBy("batter_name").agg(
        F.min(F.struct((-F.col("avg")).alias("neg_avg"), "pitcher_name", "ab", "hits")).alias("b")
    )
    return best.selectExpr(
        "batter_name", "b.pitcher_name AS pitcher_name", "b.ab AS ab", "b.hits AS hits",
        "-b.neg_avg AS avg", f"{average_text_sql('-b.neg_avg')} AS avg_text",
    )


def season_batting_leaders(
    stats: DataFrame, top: int = 10, min_at_bats: int = 50, seasons: tuple[int, ...] = REPORT_SEASONS
) -> DataFrame:
    """Per season, the ``top`` batters by batting average among those with at least
    ``min_at_bats`` at-bats over all pitchers; ties go to the name first in code-point order.

    A two-phase top-k: each partition keeps its own best ``top`` per season,
    and only those survivors (at most partitions x ``top`` per season) are
    ranked together, so no season is ranked in a single task.
    """
    totals = (
        stats.where(F.col("season").isin(list(seasons)) & F.col("batter_name").isNotNull())
        .groupBy("season", "batter_name")
        .agg(*[F.sum(zero(c)).alias(c) for c in ("ab", "h1b", "h2b", "h3b", "hr")])
        .where(F.col("ab") >= F.lit(max(min_at_bats, 1)))
        .selectExpr("season", "batter_name", "ab", f"{hits_sql()} AS hits", f"{batting_average_sql()} AS avg")
    )
    order = [F.col("avg").desc(), F.col("batter_name").asc()]
    local = (
        totals.withColumn("_part", F.spark_partition_id())
        .withColumn("_r", F.row_number().over(Window.partitionBy("_part", "season").orderBy(*order)))
        .where(F.col("_r") <= F.lit(top))
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("season").orderBy(*order)))
    return ranked.where(F.col("rank") <= F.lit(top)).selectExpr(
        "season", "CAST(rank AS INT) AS rank", "batter_name", "ab", "hits", "avg",
        f"{average_text_sql('avg')} AS avg_text",
    )
