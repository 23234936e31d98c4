"""Extract answers from logged language model replies and select each question's final answer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    is_variant_null,
    lit,
    lower,
    regexp_extract,
    transform,
    when,
)

from policyloom.functions.json_values import (
    as_array,
    as_object,
    as_string,
    get_variant,
    evaluate_once,
    parse_strict,
)
from policyloom.models.hosted import PREDICTION_TEXT_FIELDS
from policyloom.operators.skew import latest_per_key
from policyloom.session import configure

# The prompt instructs the model to start its answer with one of these verdicts.
VERDICTS = ("allowed", "not allowed", "conditional", "not found")
NO_VERDICT = "none"


def extract_answer_text(response: Column) -> Column:
    """Extract the answer from a raw response: empty if a known format has no text, null if the format is unknown.

    Uses the first element of `choices` if present, and otherwise falls back to the first element of `predictions`.
    """

    def parse_choice(content: Column) -> Column:
        parts = transform(
            as_array(content),
            lambda part: when(
                as_string(part, "$.type") == "text", as_string(part, "$.text")
            ),
        )
        return coalesce(
            as_string(content),
            array_join(parts, ""),
            when(is_variant_null(content), ""),
        )

    def parse_prediction(prediction: Column) -> Column:
        fields = [as_string(prediction, f"$.{name}") for name in PREDICTION_TEXT_FIELDS]
        first_non_empty = coalesce(
            *[when(text != "", text) for text in fields], lit("")
        )
        return when(as_object(prediction).isNull(), as_string(prediction)).otherwise(
            first_non_empty
        )

    def parse_reply(reply: Column) -> Column:
        choice = evaluate_once(
            get_variant(reply, "$.choices[0].message.content"), parse_choice
        )
        prediction = evaluate_once(
            get_variant(reply, "$.predictions[0]"), parse_prediction
        )
        return when(get_variant(reply, "$.choices[0]").isNotNull(), choice).otherwise(
            prediction
        )

    return evaluate_once(parse_strict(response), parse_reply)


def with_answers(replies: DataFrame) -> DataFrame:
    """Replace each raw `response` with a `status` (`ok`, `empty`, `unsupported`, `call_failed`) and an `answer`."""
    configure(replies.sparkSession)
    text = col("text")
    status = (
        when(col("response").isNull(), "call_failed")
        .when(text.isNull(), "unsupported")
        .when(text == "", "empty")
        .otherwise("ok")
    )
    return replies.withColumn("text", extract_answer_text(col("response"))).select(
        "reply_id",
        "question_id",
        "replied_at",
        status.alias("status"),
        when(text != "", text).alias("answer"),
    )


def select_best_replies(replies: DataFrame) -> DataFrame:
    """Return each question's latest reply that has an answer, falling back to one with a null `answer`."""
    parsed = with_answers(replies).withColumn("is_answered", col("answer").isNotNull())
    return latest_per_key(
        parsed, ["question_id"], ["is_answered", "replied_at", "reply_id"]
    )


def get_final_answers(replies: DataFrame) -> DataFrame:
    """Return the `question_id`, `reply_id` and `answer` of each answered question's latest answer."""
    return (
        select_best_replies(replies)
        .filter("is_answered")
        .select("question_id", "reply_id", "answer")
    )


def verdict(answer: Column | str) -> Column:
    """Extract the verdict at the start of an answer, ignoring case and leading markup. Defaults to `none`."""
    matched = regexp_extract(
        lower(answer), rf"\A\P{{L}}*+({'|'.join(VERDICTS)})(?!\p{{L}})", 1
    )
    return when(matched == "", NO_VERDICT).otherwise(matched)
