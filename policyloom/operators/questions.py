"""Resolve the question text for each request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from policyloom.functions.text import strip_white_space
from policyloom.operators.skew import lookup_join
from policyloom.scratch import checkpoint_and_count

DEFAULT_PRESET = "leave allowance"
DEFAULT_NUM_RESULTS = 3


def resolve_questions(
    requests: DataFrame,
    presets: DataFrame,
    default_preset: str = DEFAULT_PRESET,
    default_num_results: int = DEFAULT_NUM_RESULTS,
) -> DataFrame:
    """Set each request's `question` to its trimmed free text, falling back to its preset, then the default preset.

    `origin` records which source was used. A null `num_results` is set to the default, and `accepted` is true
    when `num_results` is positive.
    """
    free_text = col("free_text")
    preset_question = col("preset_question")
    preset_lookup = checkpoint_and_count(
        presets.select("preset", col("question").alias("preset_question")),
        default=F.max(when(col("preset") == default_preset, preset_question)),
    )
    num_results = coalesce("num_results", lit(default_num_results))
    resolved_cols = {
        "question": when(free_text != "", free_text).otherwise(
            coalesce(preset_question, lit(preset_lookup.totals["default"]))
        ),
        "origin": when(free_text != "", "custom")
        .when(preset_question.isNotNull(), "preset")
        .otherwise("default"),
        "num_results": num_results,
        "accepted": num_results > 0,
    }
    stripped = requests.withColumn("free_text", strip_white_space("question"))
    joined = lookup_join(
        stripped,
        preset_lookup.rows,
        "preset",
        "left",
        ["question_id"],
        preset_lookup.count,
    )
    return joined.withColumns(resolved_cols).select(
        *requests.columns, "origin", "accepted"
    )
