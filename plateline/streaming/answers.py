"""Streaming jobs whose output is a table of results rather than increments.

``start_report_answers`` answers report requests as they arrive;
``start_running_counters`` keeps never-expiring running totals per matchup.
Both write one directory per micro-batch, overwritten on replay, so the
folder is correct after any failure and restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plateline.functions.columns import matchup_key
from plateline.operators.joins import DEFAULT_BROADCAST_ROWS, bounded, dimension_join
from plateline.operators.messages import countable
from plateline.operators.report import report_lines, season_and_total_lines
from plateline.schema import COUNTERS, REPORT_SEASONS


def batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def answer_requests(
    requests: DataFrame,
    wide: DataFrame,
    seasons: tuple[int, ...] = REPORT_SEASONS,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Four report lines for each request with both names; repeated pairs are answered each time.

    ``wide`` holds one row per stored matchup with ``<counter>_<season>`` sums.
    Only the matchups this batch asks for are read from it: the batch's keys
    go into a semi join, broadcast when their count allows.
    """
    asked = requests.where(F.col("batter").isNotNull() & F.col("pitcher").isNotNull()).select(
        "request_id", "batter", "pitcher", matchup_key("batter", "pitcher").alias("matchup")
    )
    keys = bounded(asked.select("matchup").distinct(), max_broadcast_rows)
    found = wide.join(keys, "matchup", "left_semi")
    # A popular pair repeats across requests; the per-matchup side has one row
    # per key, so it is broadcast when small and salted for hot keys otherwise.
    joined = dimension_join(asked, found, "matchup", "left", max_broadcast_rows)
    lines = season_and_total_lines(joined, ["request_id", "batter", "pitcher"], seasons)
    return report_lines(lines, ["request_id", "batter", "pitcher", "year"])


def answers_writer(
    wide: DataFrame, out: str, seasons: tuple[int, ...] = REPORT_SEASONS
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        answer_requests(batch, wide, seasons).write.mode("overwrite").parquet(batch_path(out, batch_id))

    return write


def start_report_answers(
    requests: DataFrame,
    wide: DataFrame,
    out: str,
    checkpoint: str,
    seasons: tuple[int, ...] = REPORT_SEASONS,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer a stream of report requests against a per-matchup wide table of stored counters."""
    writer = requests.writeStream.foreachBatch(answers_writer(wide, out, seasons)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """All per-batch output directories of a folder, with their batch id."""
    reader = spark.read.option("basePath", out)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(out)


def start_running_counters(
    events: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running totals per matchup, updated rows written per micro-batch.

    The totals are cumulative streaming state keyed by matchup; it never
    expires, since messages carry no event time to bound it.
    """
    totals = countable(events).groupBy("matchup").agg(
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in COUNTERS]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Updated rows arrive in one partition per state store; rebalancing sizes the files.
        batch.hint("rebalance").write.mode("overwrite").parquet(batch_path(out, batch_id))

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(updates: DataFrame) -> DataFrame:
    """The newest row per matchup among per-batch updates (the current running totals)."""
    newest = updates.groupBy("matchup").agg(F.max_by(F.struct(*COUNTERS), "batch_id").alias("t"))
    return newest.select("matchup", *[F.col(f"t.{c}").alias(c) for c in COUNTERS])
