"""Reports on the logs of requests, served hits and model replies."""

from pyspark.sql import DataFrame, SparkSession

from policyloom.operators import answer_audit
from policyloom.operators.answer_replies import with_answers
from policyloom.plans.dataset import DIMENSIONS, Dataset


def parse_answer_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer from each logged model response, flagging empty and unsupported responses."""
    return (
        with_answers(Dataset(spark, data_dir)["answer_replies"])
        .drop("replied_at")
        .distinct()
    )


def answer_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers by policy category and leading verdict, including answers with no verdict."""
    data = Dataset(spark, data_dir)
    return answer_audit.count_verdicts(data["answer_replies"], data["served_hits"])


def answer_citation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each answer cites a source file that was retrieved for its question."""
    data = Dataset(spark, data_dir)
    return answer_audit.check_citations(data["answer_replies"], data["served_hits"])


def ask_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of answered requests and of failed requests by failure stage."""
    data = Dataset(spark, data_dir)
    return answer_audit.count_daily_outcomes(
        data["ask_requests"], data["served_hits"], data["answer_replies"], DIMENSIONS
    )


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions with a "not found" verdict to identify gaps in policy coverage."""
    data = Dataset(spark, data_dir)
    return answer_audit.find_policy_gaps(data.questions(), data["answer_replies"])


def stale_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each served hit by whether its chunk was valid at request time."""
    data = Dataset(spark, data_dir)
    return answer_audit.classify_citation_validity(
        data["served_hits"], data["ask_requests"], data["chunk_history"]
    )


def answers_affected_by_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past questions whose sources the next refresh will replace or withdraw, so they can be rerun."""
    data = Dataset(spark, data_dir)
    return answer_audit.find_expiring_answers(
        data["served_hits"], data["chunk_history"], data.bronze()
    )


def document_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retrievals per document, including documents that were never retrieved."""
    data = Dataset(spark, data_dir)
    return answer_audit.summarise_document_usage(
        data["chunk_history"], data["served_hits"], data["ask_requests"]
    )
