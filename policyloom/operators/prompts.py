"""Build the context, prompt and source list from ranked search hits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    format_string,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from policyloom.functions.text import format_for_display

DEFAULT_INSTRUCTIONS = (
    "The context below holds numbered excerpts from company policies. Base your reply on that context only.\n"
    "Open with one verdict: Allowed, Not allowed, Conditional or Not found.\n"
    "Then explain briefly, naming the source_file of every excerpt that you rely on.\n"
    "When the excerpts do not settle the question, reply: Not found in the provided policies.\n\n"
)

# Templates for one hit in the context, the prompt text after the instructions, and one line of the source list.
CONTEXT_BLOCK_TEMPLATE = (
    "[Source %d]\nsource_file: %s\ncategory: %s\nchunk_key: %s\ntext: %s"
)
PROMPT_TAIL_TEMPLATE = "Policy context:\n%s\n\nQuestion:\n%s\n"
SOURCE_LINE_TEMPLATE = "- source_file=%s, category=%s, chunk_key=%s"

SOURCE_FIELDS = ("source_file", "category", "chunk_key")
PASSAGE_COLUMNS = (*SOURCE_FIELDS, "chunk")


def aggregate_passages(hits: DataFrame) -> DataFrame:
    """Collect each question's distinct hits into a `passages` array sorted by rank.

    Group size is bounded by the number of results requested, all of which go into a single prompt.
    Partial aggregation removes duplicates before the shuffle.
    """
    passage = struct(
        "hit_rank",
        *[name for name in hits.columns if name not in ("question_id", "hit_rank")]
    )
    return hits.groupBy("question_id").agg(
        sort_array(collect_set(passage)).alias("passages")
    )


def context(passages: Column | str = "passages") -> Column:
    """Format the passages as blocks numbered from 1 and separated by blank lines."""

    def format_block(passage: Column, index: Column) -> Column:
        return format_string(
            CONTEXT_BLOCK_TEMPLATE,
            index + 1,
            *[format_for_display(passage[name]) for name in PASSAGE_COLUMNS]
        )

    return array_join(transform(passages, format_block), "\n\n")


def format_sources(passages: Column | str = "passages") -> Column:
    """Format the user-facing source list, with one line per passage."""

    def format_line(passage: Column) -> Column:
        return format_string(
            SOURCE_LINE_TEMPLATE,
            *[format_for_display(passage[name]) for name in SOURCE_FIELDS]
        )

    return array_join(transform(passages, format_line), "\n")


def assemble_context(hits: DataFrame) -> DataFrame:
    """Return each question's `context`, with its length and number of `sources`."""
    aggregated = aggregate_passages(
        hits.select("question_id", "hit_rank", *PASSAGE_COLUMNS)
    )
    contexts = aggregated.select(
        "question_id", context().alias("context"), size("passages").alias("sources")
    )
    return contexts.withColumn("context_length", length("context"))


def list_sources(hits: DataFrame) -> DataFrame:
    """Return each question's formatted `sources`, with counts of `hits` and distinct `files`."""
    return aggregate_passages(
        hits.select("question_id", "hit_rank", *SOURCE_FIELDS)
    ).select(
        "question_id",
        format_sources().alias("sources"),
        size("passages").alias("hits"),
        size(array_distinct(array_compact("passages.source_file"))).alias("files"),
    )


def with_prompts(
    questions: DataFrame, instructions: str = DEFAULT_INSTRUCTIONS
) -> DataFrame:
    """Add `prompt_tail` and `prompt`, built from `question` and `passages`. Both are null if `passages` is null."""
    tail = format_string(PROMPT_TAIL_TEMPLATE, context(), coalesce("question", lit("")))
    with_tail = questions.withColumn(
        "prompt_tail", when(col("passages").isNotNull(), tail)
    )
    return with_tail.withColumn("prompt", concat(lit(instructions), "prompt_tail"))
