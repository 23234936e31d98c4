"""Plans that train models on the stored embeddings and policy text."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
)

from policyloom.learning import topics
from policyloom.learning.categories import CategoryModel, build_labelled_documents
from policyloom.learning.corpus_embedder import fit_embedder, save_embedder
from policyloom.learning.projection import Projection
from policyloom.operators.embedding import embed_questions, embed_texts
from policyloom.operators.history import get_live_chunks
from policyloom.plans.dataset import (
    DIMENSIONS,
    LOCAL_BATCH_SIZE,
    SERVING_MODEL,
    Dataset,
    make_scratch_table,
)
from policyloom.scratch import checkpoint, checkpoint_and_count, create_scratch_folder
from policyloom.search.exact import exact_search
from policyloom.search.ranking import Ranking, with_num_results

logger = logging.getLogger(__name__)


def reduce_embedding_dimensions(
    spark: SparkSession, data_dir: str, components: int = DIMENSIONS // 2
) -> DataFrame:
    """Fit and save a variance-maximising projection to fewer dimensions, and store the reduced vectors."""
    vectors = checkpoint(
        _load_serving_rows(spark, data_dir).select("chunk_key", "embedding")
    )
    projection = Projection.learn(vectors, "embedding", DIMENSIONS, components)
    projection.save(spark, create_scratch_folder(spark, "projection"))
    return (
        make_scratch_table(spark, "reduced")
        .overwrite(projection.apply(vectors, "embedding"))
        .read()
    )


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a category classifier on labelled document vectors to predict missing labels and flag suspect ones.

    Save the model and log its accuracy on the held-out test set.
    """
    documents = checkpoint(
        build_labelled_documents(_load_serving_rows(spark, data_dir), DIMENSIONS)
    )
    model = CategoryModel.learn(documents.filter("subset = 'train'"), DIMENSIONS)
    model.save(spark, create_scratch_folder(spark, "category-model"))
    predictions = checkpoint_and_count(
        model.predict(documents).drop("embedding"),
        tested=expr("count_if(subset = 'test')"),
        accuracy=expr(
            "avg(CASE WHEN subset = 'test' THEN int(predicted <=> label) END)"
        ),
    )
    logger.info(
        "Category accuracy on %(tested)d test documents: %(accuracy)s",
        predictions.totals,
    )
    return predictions.rows


def question_topics(
    spark: SparkSession, data_dir: str, topic_count: int = 16, seed: int = 0
) -> DataFrame:
    """Cluster logged questions into topics by embedding, with a representative request for each topic."""
    return topics.cluster_questions(
        Dataset(spark, data_dir)["ask_requests"], DIMENSIONS, topic_count, seed
    )


def train_corpus_embedder(
    spark: SparkSession, data_dir: str, num_results: int = 5
) -> DataFrame:
    """Train and save an embedder on the live chunks, store their vectors and search them for each suite question.

    `relevant_hits` counts the hits whose category matches the question's.
    """
    data = Dataset(spark, data_dir)
    chunks = checkpoint_and_count(
        get_live_chunks(data["chunk_history"]).select("chunk_key", "chunk", "category")
    )
    embedder = fit_embedder(chunks, "chunk", DIMENSIONS)
    save_embedder(embedder, spark, create_scratch_folder(spark, "corpus-embedder"))
    embedded_chunks = embed_texts(
        chunks.rows, "chunk", embedder, LOCAL_BATCH_SIZE
    ).drop("chunk")
    vectors = (
        make_scratch_table(spark, "corpus-vectors").overwrite(embedded_chunks).read()
    )

    suite = data["suite_questions"]
    questions = with_num_results(
        embed_questions(suite, embedder, LOCAL_BATCH_SIZE), num_results
    )
    hit_struct = struct("hit_rank", "chunk_key", "category")
    grouped_hits = exact_search(questions, vectors, Ranking(DIMENSIONS)).groupBy(
        "question_id"
    )
    results = suite.join(
        grouped_hits.agg(sort_array(collect_list(hit_struct)).alias("hits")),
        "question_id",
        "left",
    )
    ranked_hits = coalesce("hits", array())
    matching_categories = F.filter(
        ranked_hits["category"], lambda category: category == col("category")
    )
    return results.select(
        "question_id",
        ranked_hits["chunk_key"].alias("chunk_keys"),
        size(matching_categories).alias("relevant_hits"),
    )


def _load_serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load searchable rows for the serving model only, as the retired model uses a different embedding space."""
    return (
        Dataset(spark, data_dir)
        .searchable()
        .filter(col("embedding_model") == SERVING_MODEL)
    )
