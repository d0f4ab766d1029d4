"""Batch jobs over the message topic: decoding, quarantine and live counts merged with the store.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. The topic dump ``matchup_messages`` is read as a batch;
the streaming forms of the same transforms are in ``plateline.plans.live``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.operators import audits, history, messages, report
from plateline.schema import COUNTERS, LIVE_SEASON, RECORD_KEY, STATS_COLUMNS
from plateline.sources import files, store
from plateline.workspace import run_folder


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "matchup_messages")


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.conform_stats(files.read_table(spark, tables_dir, "season_stats"))


def well_formed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = messages.well_formed_messages(_messages(spark, tables_dir))
    return messages.counted_records(records).select("msg_offset", "value")


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = messages.parse_messages(_messages(spark, tables_dir))
    return messages.counted_records(parsed).select("msg_offset", "matchup", "stats")


def decode_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = messages.decoded_events(_messages(spark, tables_dir))
    return events.select("msg_offset", "matchup", *COUNTERS)


def decode_stats_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = messages.decoded_events(_messages(spark, tables_dir), legacy_triples=True)
    return events.select("msg_offset", "matchup", *COUNTERS)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the live update does not count, with the reason; also written to a quarantine folder."""
    rejected = messages.rejected_messages(_messages(spark, tables_dir))
    quarantine = run_folder(spark, "rejected-messages")
    rejected.hint("rebalance", "reason").write.partitionBy("reason").parquet(quarantine)
    return spark.read.schema(rejected.schema).parquet(quarantine).select("msg_offset", "reason", "value")


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.redelivered_messages(_messages(spark, tables_dir))


def live_counts(spark: SparkSession, tables_dir: str, legacy_triples: bool = False) -> DataFrame:
    """Counters the whole topic adds to the live season, computed as one batch."""
    return messages.live_counts(_messages(spark, tables_dir), LIVE_SEASON, legacy_triples)


def current_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counters plus the topic's live counts for the live season."""
    live = messages.live_counts(_messages(spark, tables_dir), LIVE_SEASON)
    return report.current_stats(_stats(spark, tables_dir), live).select(*STATS_COLUMNS)


def merged_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matchup report for the logged requests over stored plus live counters."""
    requests = files.read_table(spark, tables_dir, "stat_requests")
    wanted = report.requested_pairs(requests).select("matchup").distinct()
    live = messages.live_counts(_messages(spark, tables_dir), LIVE_SEASON, wanted=wanted)
    current = report.current_stats(_stats(spark, tables_dir), live)
    return report.matchup_report(current, requests)


def live_only_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = messages.countable(messages.decoded_events(_messages(spark, tables_dir)))
    return audits.live_only_matchups(events, _stats(spark, tables_dir), LIVE_SEASON).select(
        "matchup", "messages", "pa"
    )


def legacy_triple_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matchup, live triples under the corrected and the legacy triple rule, where they differ."""
    parsed = messages.counted_records(messages.parse_messages(_messages(spark, tables_dir)))
    events = parsed.where(F.col("matchup") != F.lit("")).select(
        *RECORD_KEY,
        "matchup",
        F.col("stats").contains("h3B").alias("h3b"),
        F.col("stats").contains("h2B").alias("legacy_h3b"),
    )
    return audits.legacy_triple_differences(events).select("matchup", "h3b", "legacy_h3b")


def late_messages(spark: SparkSession, tables_dir: str, min_seconds: float = 60.0) -> DataFrame:
    """Topic records that arrived more than a minute behind records with lower offsets."""
    return messages.late_messages(_messages(spark, tables_dir), min_seconds)


def reports_as_asked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each report request would have shown when it was made."""
    requests = files.read_table(spark, tables_dir, "stat_requests")
    return history.reports_as_asked(requests, _stats(spark, tables_dir), _messages(spark, tables_dir))
