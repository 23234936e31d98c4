"""Streaming jobs that answer requests and match them with the model's replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from policyloom.functions.times import MILLISECOND, MINUTE, micros_between, whole
from policyloom.jobs.ask import Assistant
from policyloom.jobs.compaction import DEFAULT_UPKEEP
from policyloom.jobs.upsert import upsert
from policyloom.operators.skew import lookup_join, build_key_range_filter
from policyloom.scratch import checkpoint, checkpoint_and_count
from policyloom.sources.table import Table
from policyloom.streaming.runner import MicroBatch, run_stream

REPLY_DEADLINE = 5 * MINUTE


def answer_requests(
    requests: DataFrame,
    presets: DataFrame,
    assistant: Assistant,
    answers: Table,
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> None:
    """Answer requests as they arrive and append each answer to `answers` exactly once."""

    def answer_batch(batch: MicroBatch) -> None:
        if not batch.has_reached(answers):
            answers.append(
                assistant.answer_requests(batch.rows, presets), batch.receipt
            )
            DEFAULT_UPKEEP.apply(answers, ["question_id"])

    run_stream(requests, checkpoint_location, answer_batch, trigger_interval)


def compute_reply_latencies(
    requests: DataFrame,
    replies: DataFrame,
    deadline_micros: int = REPLY_DEADLINE,
    request_count: int | None = None,
) -> DataFrame:
    """Return each request's number of replies within the deadline, with the ID and latency of the first one."""
    requests_df = requests.select("question_id", "asked_at")
    distinct_replies_df = replies.select(
        "question_id", "reply_id", "replied_at"
    ).distinct()
    on_time_stats_df = (
        lookup_join(
            distinct_replies_df,
            requests_df,
            "question_id",
            "inner",
            ["reply_id"],
            request_count,
        )
        .withColumn("delay", micros_between("asked_at", "replied_at"))
        .filter(col("delay").between(0, deadline_micros))
        .groupBy("question_id")
        .agg(
            count("*").alias("replies"),
            F.min(struct("delay", "reply_id")).alias("first"),
        )
    )
    return requests_df.join(on_time_stats_df, "question_id", "left").select(
        "question_id",
        zeroifnull("replies").alias("timely_replies"),
        col("first.reply_id").alias("first_reply_id"),
        whole(col("first.delay"), MILLISECOND).alias("latency_ms"),
        col("replies").isNull().alias("overdue"),
    )


def match_replies(
    requests: DataFrame,
    replies: DataFrame,
    matches: Table,
    events: Table,
    checkpoint_location: str,
    deadline_micros: int = REPLY_DEADLINE,
    trigger_interval: str | None = None,
) -> None:
    """Upsert `compute_reply_latencies` of two streams into `matches`, regardless of arrival order or lateness.

    Spark's stream-stream outer join requires a watermark, which drops late rows and delays output for the
    newest requests. Instead, the keys and timestamps of both sides are logged in `events`, and each batch
    recomputes the requests that it affects. A request is overdue until an on-time reply is seen.
    Both tables are sorted by `question_id`, so a batch can skip files outside its key ranges.
    """
    requests_df = requests.select("question_id", "asked_at")
    replies_df = replies.filter(col("response").isNotNull()).select(
        "question_id", "reply_id", "replied_at"
    )

    def match_batch(batch: MicroBatch) -> None:
        if batch.has_reached(matches):
            return
        incoming_df = checkpoint(
            batch.rows.distinct().orderBy("question_id", "reply_id")
        )
        if not batch.has_reached(events):
            events.append(incoming_df, batch.receipt)
            DEFAULT_UPKEEP.apply(events, ["question_id", "reply_id"])
        key = col("question_id")
        batch_keys = checkpoint_and_count(
            incoming_df.select(key).distinct(), low=F.min(key), high=F.max(key)
        )
        key_range_filter = (
            build_key_range_filter(batch_keys.rows, "question_id", **batch_keys.totals)
            if batch_keys.count
            else lit(False)
        )
        candidate_events_df = events.read().filter(key_range_filter)
        matched_events_df = lookup_join(
            candidate_events_df,
            batch_keys.rows,
            "question_id",
            "left_semi",
            ["reply_id"],
            batch_keys.count,
        )
        is_reply = col("reply_id").isNotNull()
        latencies_df = compute_reply_latencies(
            matched_events_df.filter(~is_reply),
            matched_events_df.filter(is_reply),
            deadline_micros,
            batch_keys.count,
        )
        upsert(
            matches,
            checkpoint_and_count(latencies_df.orderBy(key)),
            ["question_id"],
            batch.receipt,
            among=key_range_filter,
        )

    run_stream(
        requests_df.unionByName(replies_df, allowMissingColumns=True),
        checkpoint_location,
        match_batch,
        trigger_interval,
    )
