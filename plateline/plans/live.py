"""Streaming jobs: live updates from the topic, their restart and replay forms, running
counters, folding live counts into a snapshot, and answering report requests as they arrive.

Each job runs its stream until it has caught up with its source
(``availableNow``), so a scheduler can run it as a periodic catch-up job or
switch the trigger for a continuous query, and returns what it stored as a
batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plateline.operators import batch, report
from plateline.operators.messages import counted_records, decode_stats, parse_messages
from plateline.schema import COUNTERS, LIVE_SEASON, RECORD_KEY, REQUEST_SCHEMA
from plateline.sources import files, store
from plateline.sources.topic import Topic, stream_topic
from plateline.streaming import answers, live
from plateline.streaming.delivered import ledger_before, not_delivered, record_delivered
from plateline.workspace import run_folder, written


def topic_of(tables_dir: str) -> Topic:
    """The topic dump among the input tables, read as a file-backed topic.

    """
    return Topic(path=streamed_table(tables_dir, "matchup_messages"))


def streamed_table(tables_dir: str, name: str) -> str:
    """A path for a file stream over a table that is one file or a folder of part files.

    A file stream source refuses a plain file but takes a pattern, and this
    one matches the table alone, whichever of the two it is.
    """
    return f"{tables_dir}/{name}.parque[t]"


def finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def run_live_updates(
    spark: SparkSession,
    topic: Topic,
    deltas: str,
    checkpoint: str,
    stream_id: str = "live",
    season: int = LIVE_SEASON,
    legacy_triples: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume everything new in the topic since the checkpoint and store its deltas.

    Run again with the same checkpoint to resume: only records not yet
    counted are read, so the stored totals equal one uninterrupted run.
    File-backed topics may hold redelivered copies, which are passed over
    however late they come; a Kafka source delivers each offset once.
    """
    messages = stream_topic(spark, topic, max_files_per_trigger)
    once = topic.format != "kafka"
    finish(
        live.start_live_updates(messages, deltas, checkpoint, stream_id, season, legacy_triples=legacy_triples, once=once)
    )


def consume_topic(
    spark: SparkSession,
    topic: Topic,
    legacy_triples: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the live update over a whole topic into a fresh delta folder and return the live totals."""
    deltas = run_folder(spark, "live-deltas")
    run_live_updates(
        spark,
        topic,
        deltas,
        run_folder(spark, "live-checkpoint"),
        legacy_triples=legacy_triples,
        max_files_per_trigger=max_files_per_trigger,
    )
    return live.live_totals(spark, deltas)


def live_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consume_topic(spark, topic_of(tables_dir)).select("season", "matchup", *COUNTERS)


def live_updates_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consume_topic(spark, topic_of(tables_dir), legacy_triples=True).select(
        "season", "matchup", *COUNTERS
    )


def write_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored per-micro-batch deltas of one live run, summed per (season, matchup)."""
    return consume_topic(spark, topic_of(tables_dir)).select("season", "matchup", *COUNTERS)


def reprocess(spark: SparkSession, topic: Topic, deltas: str, old_stream_id: str, new_stream_id: str) -> None:
    """Re-read a whole topic under a new stream id, replacing the old stream's deltas.

    The new run gets its own checkpoint, so it starts from the first offset. Its
    deltas do not count until it has caught up; then one mark switches the
    streams, so readers see the old counts or the new ones, never none or both.
    """
    live.mark_streams(spark, deltas, {new_stream_id: True})
    run_live_updates(spark, topic, deltas, run_folder(spark, f"checkpoint-{new_stream_id}"), new_stream_id)
    live.mark_streams(spark, deltas, {old_stream_id: True, new_stream_id: False})


def reprocess_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first stream counts the whole topic, then a reprocessing run replaces it; live totals after."""
    topic = topic_of(tables_dir)
    deltas = run_folder(spark, "live-deltas")
    run_live_updates(spark, topic, deltas, run_folder(spark, "checkpoint-first"), "first")
    reprocess(spark, topic, deltas, "first", "second")
    return live.live_totals(spark, deltas).select("season", "matchup", *COUNTERS)


def running_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-expiring running totals per matchup over the topic stream."""
    events = decode_stats(parse_messages(stream_topic(spark, topic_of(tables_dir)))).dropDuplicates(RECORD_KEY)
    out = run_folder(spark, "running-counters")
    finish(answers.start_running_counters(events, out, run_folder(spark, "running-checkpoint")))
    return answers.latest_totals(answers.read_batches(spark, out))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic as a stream, each record once, into one folder per micro-batch.

    Each micro-batch is rebalanced before it is written, so its files are
    sized by adaptive execution rather than one per state partition, and a
    replayed micro-batch overwrites its own folder.
    """
    out, delivered = run_folder(spark, "messages"), run_folder(spark, "delivered")

    def write(batch: DataFrame, batch_id: int) -> None:
        ledger = ledger_before(spark, delivered, batch_id)
        new = not_delivered(counted_records(batch), ledger)
        new.select("msg_offset", "value").hint("rebalance").write.mode("overwrite").parquet(
            answers.batch_path(out, batch_id)
        )
        record_delivered(ledger, batch, delivered, batch_id)

    query = (
        stream_topic(spark, topic_of(tables_dir)).writeStream.foreachBatch(write)
        .option("checkpointLocation", run_folder(spark, "messages-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    finish(query)
    return answers.read_batches(spark, out, "msg_offset bigint, value string, batch_id bigint").drop("batch_id")


def fold(spark: SparkSession, stored: DataFrame, deltas: str, through: DataFrame) -> str:
    """Write a new snapshot of the stored counters plus live counts, and mark those as folded.

    ``through`` names the last batch to fold of each stream. It is fixed before
    any delta is read, so a batch that lands meanwhile is neither folded nor marked.
    """
    through = spark.createDataFrame(through.collect(), through.schema)  # a row per stream
    snapshot = run_folder(spark, "snapshot")
    store.write_season_stats(report.current_stats(stored, live.live_totals(spark, deltas, through)), snapshot)
    live.record_folded(spark, deltas, through)
    return snapshot


def stored_report(spark: SparkSession, requests: DataFrame, snapshot: str, deltas: str) -> DataFrame:
    """Report requested pairs from a snapshot plus the live counts not folded into it."""
    current = report.current_stats(store.read_season_stats(spark, snapshot), live.live_totals(spark, deltas))
    return report.matchup_report(current, requests)


def report_from_live_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the topic's live counts, fold the first of them, and report from what is stored.

    The report reads the new snapshot and the remaining deltas; the topic is not decoded for it.
    """
    deltas = run_folder(spark, "live-deltas")
    run_live_updates(spark, topic_of(tables_dir), deltas, run_folder(spark, "live-checkpoint"))
    stored = store.conform_stats(files.read_table(spark, tables_dir, "season_stats"))
    snapshot = fold(spark, stored, deltas, live.first_batches(spark, deltas))
    return stored_report(spark, files.read_table(spark, tables_dir, "stat_requests"), snapshot, deltas)


def fold_and_rebuild(spark: SparkSession, tables_dir: str, season: int = LIVE_SEASON) -> DataFrame:
    """Fold live counts into a new snapshot, then rebuild a season from plays over it.

    The live update runs over the topic first. Its deltas plus the stored
    counters become a new snapshot, and the last folded batch of each stream is
    recorded so later reads add only newer deltas. The season rebuilt from
    plays then replaces the keys it computes, in a second new snapshot.
    """
    deltas = run_folder(spark, "live-deltas")
    run_live_updates(spark, topic_of(tables_dir), deltas, run_folder(spark, "live-checkpoint"))
    stored = store.conform_stats(files.read_table(spark, tables_dir, "season_stats"))
    snapshot = fold(spark, stored, deltas, live.last_batches(spark, deltas))
    plays = files.read_table(spark, tables_dir, "plays")
    players = files.read_table(spark, tables_dir, "players")
    rebuilt = written(spark, batch.season_counters(plays, players, [season]), "rebuilt")
    merged = report.upsert_stats(store.read_season_stats(spark, snapshot), rebuilt)
    rebuilt_snapshot = run_folder(spark, "snapshot")
    store.write_season_stats(merged, rebuilt_snapshot)
    return store.read_season_stats(spark, rebuilt_snapshot)


def answer_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the request log, read as a stream, against the stored counters.

    The per-matchup wide table is computed once per run and written, so each
    micro-batch reads a pre-aggregated table instead of re-summing the store.
    """
    stored = store.conform_stats(files.read_table(spark, tables_dir, "season_stats"))
    wide_path = run_folder(spark, "report-wide")
    report.seasons_wide(stored).write.parquet(wide_path)
    wide = spark.read.parquet(wide_path)
    requests = (
        spark.readStream.schema(REQUEST_SCHEMA).parquet(streamed_table(tables_dir, "stat_requests"))
    )
    out = run_folder(spark, "report-answers")
    finish(answers.start_report_answers(requests, wide, out, run_folder(spark, "answers-checkpoint")))
    return answers.read_batches(spark, out).drop("batch_id")



def live_delta_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delta ledger after a typical sequence over the topic.

    A first stream counts the whole topic and its batches are folded into a
    snapshot; then the topic is re-read under a second stream id, which
    excludes the first. The health table shows both streams.
    """
    topic = topic_of(tables_dir)
    deltas = run_folder(spark, "live-deltas")
    run_live_updates(spark, topic, deltas, run_folder(spark, "checkpoint-first"), "first")
    stored = store.conform_stats(files.read_table(spark, tables_dir, "season_stats"))
    fold(spark, stored, deltas, live.last_batches(spark, deltas))
    reprocess(spark, topic, deltas, "first", "second")
    return live.delta_health(spark, deltas)
