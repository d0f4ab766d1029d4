"""Reports as they were when they were asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateline.functions.columns import matchup_key, zero
from plateline.operators.joins import bounded, dimension_join
from plateline.operators.messages import countable, counted_records, decode_stats, parse_messages
from plateline.operators.ordering import with_running_sums
from plateline.operators.report import report_lines, season_and_total_lines, seasons_wide
from plateline.schema import COUNTERS, LIVE_SEASON, REPORT_SEASONS


def reports_as_asked(requests: DataFrame, stats: DataFrame, messages: DataFrame) -> DataFrame:
    """Four report lines for each request that names both players, with the live counts received by then.

    Requests and records of a matchup are put on one timeline, along which the
    records' counts add up; a request reads the sums at its place. A matchup's
    timeline may span tasks, so a popular one doesn't hold up the job.
    """
    asked = requests.dropna(subset=["batter", "pitcher"]).select(
        "request_id", "batter", "pitcher", matchup_key("batter", "pitcher").alias("matchup"), "requested_at"
    )
    wanted = asked.select("matchup").distinct()
    events = countable(decode_stats(parse_messages(messages, ["received_at"]), keep=["received_at"]))
    events = counted_records(events.join(bounded(wanted), "matchup", "left_semi"))
    received = events.select(
        "matchup", F.col("received_at").alias("at"), F.lit(0).alias("asks"), *[F.col(c).cast("bigint").alias(c) for c in COUNTERS]
    )
    asks = asked.withColumnRenamed("requested_at", "at").withColumn("asks", F.lit(1))  # after records of the same time
    timeline = received.unionByName(asks, allowMissingColumns=True)
    then = with_running_sums(timeline, "matchup", ["at", "asks"], COUNTERS).where("asks = 1")
    wide = dimension_join(then, seasons_wide(stats, REPORT_SEASONS, wanted), "matchup", "left")
    live = {f"{c}_{LIVE_SEASON}": zero(f"{c}_{LIVE_SEASON}") + F.col(c) for c in COUNTERS}
    keys = ["request_id", "batter", "pitcher"]
    lines = season_and_total_lines(wide.withColumns(live).drop(*COUNTERS), keys)
    return report_lines(lines, [*keys, "year"]).drop("avg_text")
