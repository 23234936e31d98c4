"""Search reports for a corpus: retrieval quality metrics and related documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from policyloom.functions.text import normalize_label
from policyloom.functions.vectors import mean_vector
from policyloom.operators.skew import top_n_per_key
from policyloom.scratch import checkpoint
from policyloom.search.cells import DEFAULT_CELL_OPTIONS, CellOptions
from policyloom.search.exact import exact_search
from policyloom.search.ranking import Ranking, with_num_results
from policyloom.search.retriever import Retriever


def evaluate_retrieval(
    questions: DataFrame, corpus: DataFrame, dimensions: int, num_results: int
) -> DataFrame:
    """Compute precision, hit rate and mean reciprocal rank per question `category`.

    A hit is relevant if its category matches the question's.
    """
    labelled_df = questions.filter(col("category").isNotNull()).withColumn(
        "category", normalize_label("category")
    )
    corpus_df = corpus.select(
        "chunk_key", "embedding", col("category").alias("found_in")
    )
    hits_df = exact_search(
        with_num_results(labelled_df, num_results), corpus_df, Ranking(dimensions)
    )
    relevance_df = hits_df.groupBy(
        "question_id", normalize_label("found_in").alias("category")
    ).agg(count("*").alias("relevant"), F.min("hit_rank").alias("first_rank"))
    question_count = count("*")
    return (
        labelled_df.join(relevance_df, ["question_id", "category"], "left")
        .groupBy("category")
        .agg(
            question_count.alias("questions"),
            (zeroifnull(F.sum("relevant")) / (num_results * question_count)).alias(
                f"precision_at_{num_results}"
            ),
            (count("relevant") / question_count).alias("hit_rate"),
            (zeroifnull(F.sum(1 / col("first_rank"))) / question_count).alias(
                "mean_reciprocal_rank"
            ),
        )
    )


def find_related_documents(
    chunks: DataFrame,
    dimensions: int,
    num_results: int,
    cell_options: CellOptions = DEFAULT_CELL_OPTIONS,
) -> DataFrame:
    """Return each document's nearest neighbours by cosine similarity of their mean chunk embeddings."""
    documents_df = checkpoint(
        chunks.groupBy("record_id").agg(
            mean_vector("embedding", dimensions).alias("embedding")
        )
    )
    retriever = Retriever(
        documents_df.toDF("related_id", "embedding"),
        dimensions,
        "related_id",
        cell_options,
    )
    # Request one extra hit because a document usually matches itself.
    hits_df = retriever(
        with_num_results(
            documents_df.toDF("question_id", "query_vector"), num_results + 1
        )
    )
    related_df = top_n_per_key(
        hits_df.filter("question_id != related_id"),
        ["question_id"],
        ["hit_rank"],
        num_results,
        "place",
    )
    return related_df.selectExpr(
        "question_id AS record_id", "place AS hit_rank", "related_id", "score"
    )
