"""Audit reports on the service's request, hit and reply logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from policyloom.functions.text import fill_missing_category, text_length, normalize_text
from policyloom.functions.times import (
    OPEN_END_MICROS,
    SECOND,
    period_end,
    utc_date,
    whole,
)
from policyloom.functions.vectors import is_valid_vector
from policyloom.operators.answer_replies import (
    select_best_replies,
    get_final_answers,
    verdict,
)
from policyloom.operators.chunking import DEFAULT_CHUNKING, ChunkingConfig
from policyloom.operators.deliveries import DELIVERY_ORDER, get_latest_deliveries
from policyloom.operators.history import current_rows
from policyloom.operators.skew import (
    lookup_join,
    top_n_per_key,
    with_running_aggregates,
)

_HIT_KEY_COLUMNS = ["question_id", "hit_rank"]


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Return the distinct served hits, without their text."""
    return hits.select(*_HIT_KEY_COLUMNS, "chunk_key").distinct()


def count_verdicts(replies: DataFrame, hits: DataFrame) -> DataFrame:
    """Count final answers by their leading verdict and the category of the question's top-ranked hit."""
    top_hits = top_n_per_key(hits, ["question_id"], ["hit_rank"], 1).select(
        "question_id", "category"
    )
    verdicts = get_final_answers(replies).select(
        "question_id", verdict("answer").alias("verdict")
    )
    counts = (
        verdicts.join(top_hits, "question_id", "left")
        .groupBy(fill_missing_category().alias("category"), "verdict")
        .agg(count("*").alias("questions"))
    )
    return counts.withColumn(
        "share",
        col("questions") / F.sum("questions").over(Window.partitionBy("category")),
    )


def check_citations(replies: DataFrame, hits: DataFrame) -> DataFrame:
    """Report which of a question's served files its final answer cites, by exact substring match."""
    served = hits.filter("source_file != ''").select(*_HIT_KEY_COLUMNS, "source_file")
    # Add a null-file row per reply so that the inner join keeps answers with no served files.
    files = (
        served.unionByName(replies.select("question_id"), allowMissingColumns=True)
        .groupBy("question_id", "source_file")
        .agg(F.min("hit_rank").alias("rank"))
    )
    is_cited = contains("answer", "source_file")
    # Only cited file names are collected, so the list size is bounded by what one answer can mention.
    return (
        lookup_join(
            files, get_final_answers(replies), "question_id", "inner", ["source_file"]
        )
        .groupBy("question_id", "reply_id")
        .agg(
            count("source_file").cast("int").alias("served_files"),
            sort_array(collect_list(when(is_cited, col("source_file")))).alias(
                "cited_files"
            ),
            F.min(when(is_cited, col("rank"))).alias("best_cited_rank"),
        )
    )


def count_daily_outcomes(
    requests: DataFrame, hits: DataFrame, replies: DataFrame, dimensions: int
) -> DataFrame:
    """Count answered requests and failures at each stage, per UTC day."""
    served = hits.select("question_id").distinct().withColumn("is_served", lit(True))
    replied = select_best_replies(replies).select("question_id", "is_answered")
    stages = {
        "bad_k": col("num_results") < 1,
        "no_embedding": ~col("is_embedded"),
        "no_hits": col("is_served").isNull(),
        "no_reply": col("is_answered").isNull(),
        "no_answer": ~col("is_answered"),
        "answered": lit(True),
    }
    dated_requests = requests.select(
        "question_id",
        "num_results",
        utc_date("asked_at").alias("asked_on"),
        is_valid_vector("query_vector", dimensions).alias("is_embedded"),
    )
    outcomes = (
        dated_requests.join(served, "question_id", "left")
        .join(replied, "question_id", "left")
        .withColumn(
            "stage",
            coalesce(*[when(condition, stage) for stage, condition in stages.items()]),
        )
    )
    daily_counts = outcomes.groupBy("asked_on").agg(
        count("*").alias("requests"),
        *[count_if(col("stage") == stage).alias(stage) for stage in stages]
    )
    return daily_counts.withColumn("success_rate", col("answered") / col("requests"))


def find_policy_gaps(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Return resolved `questions` answered with "not found" at least once, normalized for case and whitespace."""
    outcomes = get_final_answers(replies).select(
        "question_id", (verdict("answer") == "not found").alias("is_miss")
    )
    return (
        questions.filter(col("question").isNotNull())
        .join(outcomes, "question_id", "left")
        .groupBy(normalize_text("question").alias("question"))
        .agg(
            count("*").alias("requests"),
            count("is_miss").alias("answered"),
            count_if("is_miss").alias("misses"),
            F.max(when(col("is_miss"), col("asked_at"))).alias("last_missed_at"),
        )
        .filter("misses > 0")
    )


def classify_citation_validity(
    hits: DataFrame, requests: DataFrame, history: DataFrame
) -> DataFrame:
    """Classify each served hit's chunk as `in_force`, `superseded`, `not_yet` or `unknown` as of the request time.

    A hot chunk has many hits and, after reverts, many validity periods. To avoid a many-to-many join, hits and
    period boundaries are unioned into one timeline per chunk, and each hit is classified from running aggregates.
    """
    hit_events = lookup_join(
        deduplicate_hits(hits),
        requests.select("question_id", "asked_at"),
        "question_id",
        "inner",
        _HIT_KEY_COLUMNS,
    )
    hit_events = hit_events.select(
        *_HIT_KEY_COLUMNS, "chunk_key", unix_micros("asked_at").alias("at")
    )

    null_micros = lit(None).cast("bigint")
    start = unix_micros("valid_from")
    end = unix_micros("valid_to")
    boundaries = [
        # This sentinel sorts before every hit and only marks the chunk as known.
        (lit(-OPEN_END_MICROS), lit(-OPEN_END_MICROS), null_micros),
        (start, period_end(), null_micros),
        (end, null_micros, end),
    ]
    events = array(
        *[
            struct(a.alias("at"), b.alias("lasts_until"), c.alias("ended"))
            for a, b, c in boundaries
        ]
    )
    periods = history.select("chunk_key", "valid_from", "valid_to").distinct()
    served_periods = lookup_join(
        periods,
        hits.select("chunk_key").distinct(),
        "chunk_key",
        "left_semi",
        ["valid_from"],
    )
    boundary_events = (
        served_periods.select("chunk_key", inline(events))
        .filter(col("at").isNotNull())
        .distinct()
    )

    # On a timestamp tie, boundaries sort before hits because their question_id is null.
    timeline = with_running_aggregates(
        hit_events.unionByName(boundary_events, allowMissingColumns=True),
        "chunk_key",
        col("at"),
        {"covered_until": col("lasts_until"), "last_end": col("ended")},
        then_by=["question_id"],
    )
    validity = (
        when(col("covered_until").isNull(), "unknown")
        .when(col("covered_until") > col("at"), "in_force")
        .when(col("last_end").isNotNull(), "superseded")
        .otherwise("not_yet")
    )
    stale_seconds = when(
        validity == "superseded", whole(col("at") - col("last_end"), SECOND)
    )
    return timeline.filter(col("question_id").isNotNull()).select(
        *_HIT_KEY_COLUMNS,
        "chunk_key",
        validity.alias("validity"),
        stale_seconds.alias("stale_seconds")
    )


def find_expiring_answers(
    hits: DataFrame,
    history: DataFrame,
    bronze: DataFrame,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Return questions that were served a chunk that the next refresh will replace or withdraw."""
    deliveries = bronze.select(
        "record_id",
        *DELIVERY_ORDER,
        (text_length("content") <= chunking.min_chars).alias("withdraws")
    )
    latest = get_latest_deliveries(deliveries).select(
        "record_id", col("content_hash").alias("next_hash"), "withdraws"
    )
    current = (
        current_rows(history)
        .select("record_id", "content_hash", "chunk_key")
        .distinct()
    )
    expiring = (
        lookup_join(current, latest, "record_id", "inner", ["chunk_key"])
        .filter("content_hash != next_hash")
        .groupBy("chunk_key")
        .agg(F.max("withdraws").alias("is_withdrawn"))
    )
    is_expiring = col("is_withdrawn").isNotNull()
    return (
        lookup_join(
            deduplicate_hits(hits), expiring, "chunk_key", "left", _HIT_KEY_COLUMNS
        )
        .groupBy("question_id")
        .agg(
            count("*").alias("hits"),
            count_if(is_expiring).alias("expiring_hits"),
            count_if("is_withdrawn").alias("withdrawn_hits"),
            F.min(when(is_expiring, col("hit_rank"))).alias("best_expiring_rank"),
        )
        .filter("expiring_hits > 0")
    )


def summarise_document_usage(
    history: DataFrame, hits: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return retrieval statistics for each document in the history, including those never retrieved."""
    dated_hits = lookup_join(
        deduplicate_hits(hits),
        requests.select("question_id", "asked_at"),
        "question_id",
        "left",
        _HIT_KEY_COLUMNS,
    )
    chunk_to_document = history.select("chunk_key", "record_id").distinct()
    usage = (
        lookup_join(
            dated_hits,
            chunk_to_document,
            "chunk_key",
            "inner",
            _HIT_KEY_COLUMNS,
            keys_like=hits,
        )
        .groupBy("record_id")
        .agg(
            count("*").alias("hits"),
            count_if(col("hit_rank") == 1).alias("top_hits"),
            count_distinct("question_id").alias("questions"),
            count_distinct("chunk_key").alias("chunks_served"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )
    documents = history.groupBy("record_id").agg(
        F.max("is_current").alias("has_current")
    )
    count_cols = ["hits", "top_hits", "questions", "chunks_served"]
    return (
        documents.join(usage, "record_id", "left")
        .fillna(0, count_cols)
        .select(*usage.columns, "has_current")
    )
