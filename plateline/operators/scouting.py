"""Tables for choosing line-ups: splits by hand, a pair's games, and what to expect of a pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateline.functions.columns import batting_average, hits, matchup_key, zero
from plateline.operators.batch import outcome_indicators, plate_appearances, player_dimension
from plateline.operators.joins import bounded, dimension_join, fits_broadcast
from plateline.operators.recovery import readings

LINE = ["pa", "ab", "k", "bb", "hbp", "h1b", "h2b", "h3b", "hr"]


def _line() -> list[Column]:
    """Sums over plate appearances, with both kinds of walk as ``bb``."""
    each = outcome_indicators()
    each["bb"] = each["walk"] + each["iw"]
    return [F.sum(each[c]).alias(c) for c in LINE]


def _summed() -> list[Column]:
    return [F.sum(c).alias(c) for c in LINE]


def platoon_splits(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Season lines of batters by the pitcher's hand and of pitchers by the batter's side.

    A hand other than L, R or B is ``?``. Only the player whose line it is must
    be on the roster. Plays are summed per id before the names are joined.
    """

    def side(role: str, other: str) -> Column:
        known = F.when(F.col(f"{other}_hand").isin("L", "R", "B"), F.col(f"{other}_hand")).otherwise("?")
        return F.struct(F.lit(role).alias("role"), F.col(role).alias("id"), known.alias("hand"))

    both = F.explode(F.array(side("batter", "pitcher"), side("pitcher", "batter")))
    by_id = (
        plate_appearances(plays)
        .select("season", "ab_flag", "event_type", both.alias("side"))
        .select("season", "ab_flag", "event_type", "side.*")
        .where("id is not null")
        .groupBy("season", "role", "id", "hand")
        .agg(*_line())
    )
    names = player_dimension(players, "id").where("id_name is not null")
    return (
        dimension_join(by_id, names, "id")
        .groupBy("season", "role", F.col("id_name").alias("name"), "hand")
        .agg(*_summed())
        .withColumn("avg", batting_average())
    )


def requested_pairs(requests: DataFrame) -> DataFrame:
    """The distinct pairs asked for, as typed; a request without one of the names is passed over."""
    return requests.select("batter", "pitcher").dropna().distinct()


def _between(plays: DataFrame, wanted: DataFrame, players: DataFrame) -> DataFrame:
    """``plays`` without those of ids whose names make up no ``matchup`` of ``wanted``.

    Too many pairs of ids for a broadcast would save little; then all plays stay.
    """
    batters, pitchers = (player_dimension(players, role).dropna().distinct() for role in ("batter", "pitcher"))
    names = batters.select(F.col("batter_name").alias("name")).distinct()
    ids = (
        readings(wanted.select("matchup").distinct(), names)
        .join(batters, "batter_name")
        .join(pitchers, "pitcher_name")
        .select("batter", "pitcher")
        .distinct()
    )
    return plays.join(F.broadcast(ids), ["batter", "pitcher"], "left_semi") if fits_broadcast(ids) else plays


def matchup_game_log(requests: DataFrame, plays: DataFrame, players: DataFrame) -> DataFrame:
    """A line for each game that a requested pair met in, with the batting average up to and including it.

    Games go by season, then by the date and number in the game id. Plays
    without a game id are one game, the first of their season.
    """
    wanted = requested_pairs(requests).withColumn("matchup", matchup_key("batter", "pitcher"))
    met = _between(plate_appearances(plays), wanted, players)
    by_ids = met.groupBy("season", "game_id", "batter", "pitcher").agg(*_line())
    named = dimension_join(by_ids, player_dimension(players, "batter"), "batter")
    named = dimension_join(named, player_dimension(players, "pitcher"), "pitcher")
    games = (
        named.select("season", "game_id", matchup_key("batter_name", "pitcher_name").alias("matchup"), *LINE)
        .join(bounded(wanted), "matchup")
        .groupBy("batter", "pitcher", "season", "game_id")
        .agg(*_summed())
    )
    to_date = (
        Window.partitionBy("batter", "pitcher")
        .orderBy("season", F.col("game_id").isNotNull(), F.substring("game_id", 4, 9), "game_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    at_bats = F.sum("ab").over(to_date)
    average = F.try_divide(F.sum(hits()).over(to_date).cast("double"), at_bats.cast("double"))
    return games.withColumn("avg_to_date", average)


def matchup_forecast(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """The batting average to expect from each requested pair, beside the pair's own.

    The batter's average b and the pitcher's p are set against the average l of
    all: the odds are b * p / l to (1 - b) * (1 - p) / (1 - l). Where a player
    has no at-bats, or a divisor is 0, there is no forecast.
    """
    lines = stats.select("matchup", "batter_name", "pitcher_name", zero("ab").alias("ab"), hits().alias("hits"))
    totals = [F.sum("ab").alias("ab"), F.sum("hits").alias("hits")]
    average = F.try_divide(F.col("hits").cast("double"), F.col("ab").cast("double"))

    def player(role: str) -> DataFrame:
        own = lines.where(F.col(f"{role}_name").isNotNull()).groupBy(F.col(f"{role}_name").alias(role)).agg(*totals)
        return bounded(own.select(role, average.alias(f"{role}_avg")))

    everyone = F.lit(lines.agg(*totals).select(average.alias("avg")).first()["avg"]).cast("double")
    b, p = F.col("batter_avg"), F.col("pitcher_avg")
    hit = F.try_divide(b * p, everyone)
    out = F.try_divide((1 - b) * (1 - p), 1 - everyone)
    return (
        requested_pairs(requests)
        .withColumn("matchup", matchup_key("batter", "pitcher"))
        .join(lines.groupBy("matchup").agg(*totals), "matchup", "left")
        .join(player("batter"), "batter", "left")
        .join(player("pitcher"), "pitcher", "left")
        .select(
            "batter",
            "pitcher",
            zero("ab").alias("ab"),
            zero("hits").alias("hits"),
            average.alias("avg"),
            F.try_divide(hit, hit + out).alias("expected_avg"),
        )
    )
