"""Plans for exact search, vector indexing and retrieval reports."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from policyloom.functions.text import normalize_label
from policyloom.jobs.ask import look_up, build_gold_search
from policyloom.jobs.index import ENTRY_COLUMNS, IndexLayout, VectorIndex
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators.chunking import DEFAULT_CHUNKING, explode_chunks
from policyloom.operators.embedding import embed_questions
from policyloom.operators.history import select_embeddable_chunks, filter_valid_at
from policyloom.operators.skew import repartition_if_small
from policyloom.operators.worklist import get_searchable_rows
from policyloom.plans.dataset import (
    DIMENSIONS,
    LOCAL_BATCH_SIZE,
    OFFLINE_DIMENSIONS,
    QUARTER_START,
    SERVING_MODEL,
    Dataset,
    make_scratch_table,
)
from policyloom.scratch import checkpoint_and_count, create_scratch_folder
from policyloom.search import reports
from policyloom.search.cells import WORD_COUNT_CELL_OPTIONS, CellIndex, CellOptions
from policyloom.search.compression import compress, search_compressed
from policyloom.search.exact import make_embedding_decoder, exact_search
from policyloom.search.ranking import Ranking, with_num_results
from policyloom.search.retriever import with_details

_LOOKUP_COLUMNS = (
    "preset string, hit_rank int, chunk_key string, score double, chunk string, source_file string, category string, "
    "vectors_read bigint"
)


def search_top_k(spark: SparkSession, data_dir: str, num_results: int = 5) -> DataFrame:
    """Return the exact top-k nearest chunks for each suite question, with their text and source."""
    data = Dataset(spark, data_dir)
    questions = with_num_results(data["suite_questions"], num_results)
    hits = build_gold_search(data["chunk_embeddings"], DIMENSIONS, exact=True)(
        questions
    )
    return hits.select(
        "question_id",
        "hit_rank",
        "chunk_key",
        "score",
        "chunk",
        "source_file",
        "category",
    )


def search_other_metrics(
    spark: SparkSession, data_dir: str, num_results: int = 3
) -> DataFrame:
    """Search by Euclidean distance and by dot product, for models where vector magnitude is meaningful."""
    data = Dataset(spark, data_dir)
    questions = with_num_results(data["suite_questions"], num_results)
    corpus = data.searchable(in_place=True).select(
        "chunk_key", "embedding", "source_file"
    )

    def search(metric: str) -> DataFrame:
        return exact_search(questions, corpus, Ranking(DIMENSIONS, metric)).withColumn(
            "metric", lit(metric)
        )

    return (
        search("l2")
        .union(search("dot"))
        .select(
            "question_id", "metric", "hit_rank", "chunk_key", "score", "source_file"
        )
    )


def search_within_category(
    spark: SparkSession, data_dir: str, num_results: int = 3
) -> DataFrame:
    """Return the top documents in each question's category, each represented by its highest-scoring chunk."""
    data = Dataset(spark, data_dir)
    category = normalize_label("category").alias("area")
    questions = with_num_results(
        data["suite_questions"].select("*", category), num_results
    )
    corpus = data.searchable(in_place=True).select(
        "chunk_key", "embedding", "record_id", "source_file", category
    )
    hits = exact_search(
        questions, corpus, Ranking(DIMENSIONS, scope="area", one_per="record_id")
    )
    return hits.select(
        "question_id", "hit_rank", "record_id", "chunk_key", "source_file", "score"
    )


def passage_search(
    spark: SparkSession, data_dir: str, num_results: int = 3
) -> DataFrame:
    """Chunk, embed and search the `documents` collection for each passage in `benchmark`.

    The scan outputs only keys and scores. Text for the top-k hits is extracted from their documents afterwards.
    """
    data = Dataset(spark, data_dir)
    documents = data["documents"].select("doc_id", "source", "text")
    passages = data["benchmark"].selectExpr(
        "item_id AS question_id", "text AS question"
    )
    chunks = explode_chunks(
        repartition_if_small(documents.drop("source"), "doc_id"), "text"
    ).drop("chunk_length")
    hits = _search_texts(
        with_num_results(passages, num_results), chunks, ("doc_id", "chunk_index")
    )
    results = with_details(checkpoint_and_count(hits), documents, "doc_id")
    results = results.withColumn(
        "chunk", DEFAULT_CHUNKING.chunk_at(col("text"), col("chunk_index"))
    )
    return results.selectExpr(
        "question_id AS item_id",
        "hit_rank",
        "doc_id",
        "chunk_index",
        "score",
        "chunk",
        "source",
    )


def search_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = QUARTER_START,
    num_results: int = 3,
) -> DataFrame:
    """Run a point-in-time search over the chunks valid at `moment`, re-embedding them as Gold may no longer have them."""
    data = Dataset(spark, data_dir)
    chunks = select_embeddable_chunks(filter_valid_at(data["chunk_history"], moment))
    questions = with_num_results(data["suite_questions"], num_results)
    hits = _search_texts(
        questions,
        chunks.select("chunk_key", "chunk", "source_file", "valid_to"),
        ("chunk_key",),
    )
    return hits.select(
        "question_id", "hit_rank", "chunk_key", "score", "source_file", "valid_to"
    )


def retrieval_quality(
    spark: SparkSession, data_dir: str, num_results: int = 5
) -> DataFrame:
    """Measure, per category, how often retrieved chunks match the suite question's category."""
    data = Dataset(spark, data_dir)
    return reports.evaluate_retrieval(
        data["suite_questions"], data.searchable(in_place=True), DIMENSIONS, num_results
    )


def related_documents(
    spark: SparkSession, data_dir: str, num_results: int = 3
) -> DataFrame:
    """Find each policy's nearest neighbours to help identify overlaps and contradictions."""
    chunks = (
        Dataset(spark, data_dir)
        .searchable()
        .filter(col("embedding_model") == SERVING_MODEL)
    )
    return reports.find_related_documents(chunks, DIMENSIONS, num_results)


def build_vector_index(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Build a stored index over Gold, partitioned by cell, and return each entry's cell and centroid distance."""
    gold = Dataset(spark, data_dir)["chunk_embeddings"]
    layout = IndexLayout(CellOptions(seed=seed, rough=False), shelf_rows=1)
    index = VectorIndex(spark, create_scratch_folder(spark, "index")).build(
        gold, DIMENSIONS, layout
    )
    return index.read().select("chunk_key", "cell", "distance")


def search_vector_index(
    spark: SparkSession, data_dir: str, num_results: int = 5
) -> DataFrame:
    """Run an approximate nearest-neighbour search against a stored index for each request."""
    data = Dataset(spark, data_dir)
    hits = create_stored_index(data["index_entries"]).search(
        with_num_results(data["ask_requests"], num_results)
    )
    return hits.select(
        "question_id", "hit_rank", "chunk_key", "score", "source_file", "category"
    )


def sync_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync a stored index with Gold, and return its entries labelled as inserted, updated or kept."""
    data = Dataset(spark, data_dir)
    index = create_stored_index(data["index_entries"])
    values = struct(*ENTRY_COLUMNS[1:])
    entries_before = index.read().select(
        "chunk_key", values.alias("old"), col("cell").alias("old_cell")
    )
    index.sync(data["chunk_embeddings"])
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == values, "kept")
        .otherwise("updated")
    )
    entries_after = index.read().join(entries_before, "chunk_key", "left")
    return entries_after.select(
        "chunk_key", action.alias("action"), *ENTRY_COLUMNS[1:], "old_cell", "cell"
    )


def index_recall_curve(
    spark: SparkSession,
    data_dir: str,
    probe_counts: tuple[int, ...] = (1, 2, 4, 8),
    num_results: int = 5,
) -> DataFrame:
    """Measure recall against the fraction of the index scanned, to tune the number of cells to probe."""
    data = Dataset(spark, data_dir)
    corpus = data.searchable(in_place=True).select("chunk_key", "embedding")
    index = CellIndex.build(corpus, DIMENSIONS, CellOptions(rough=False))
    return index.recall_curve(
        with_num_results(data["suite_questions"], num_results),
        Ranking(DIMENSIONS),
        probe_counts,
    )


def compressed_index_search(
    spark: SparkSession, data_dir: str, num_results: int = 5
) -> DataFrame:
    """Store Gold vectors compressed to about a quarter of their size, and run the suite against only that copy."""
    data = Dataset(spark, data_dir)
    codes = compress(
        data.searchable(in_place=True).select("chunk_key", "embedding"), DIMENSIONS
    )
    codes_table = make_scratch_table(spark, "compressed-index").overwrite(codes)
    hits = search_compressed(
        with_num_results(data["suite_questions"], num_results),
        codes_table.read(),
        DIMENSIONS,
    )
    return hits.select(
        "question_id", "hit_rank", "chunk_key", col("score").alias("estimated_score")
    )


def lookup_one_question(
    spark: SparkSession, data_dir: str, num_results: int = 3
) -> DataFrame:
    """Index the offline Gold table, then run a separate source lookup for each preset question.

    Each lookup reads at most half of the vectors or 2,000, whichever is greater, and usually far fewer.
    """
    data = Dataset(spark, data_dir)
    embedder = HashingEmbedder(OFFLINE_DIMENSIONS)
    layout = IndexLayout(WORD_COUNT_CELL_OPTIONS, shelf_rows=1, with_text=True)
    searchable_rows = get_searchable_rows(
        data["offline_embeddings"], OFFLINE_DIMENSIONS, embedder.name
    )
    entries = checkpoint_and_count(searchable_rows.select(*layout.columns))
    index = VectorIndex(spark, create_scratch_folder(spark, "index")).load(
        entries, OFFLINE_DIMENSIONS, layout
    )

    empty_hits = spark.createDataFrame([], _LOOKUP_COLUMNS)
    max_vectors = max(entries.count // 2, 2_000)
    lookup_results = (
        look_up(index, embedder, row.question, num_results, max_vectors).withColumn(
            "preset", lit(row.preset)
        )
        for row in data["question_presets"].toLocalIterator()
    )
    return reduce(
        DataFrame.union,
        (hits.select(*empty_hits.columns) for hits in lookup_results),
        empty_hits.limit(0),
    )


def create_stored_index(entries: DataFrame) -> VectorIndex:
    """Create a vector index in a new scratch folder and load `entries` into it."""
    spark = entries.sparkSession
    index = VectorIndex(spark, create_scratch_folder(spark, "index"))
    return index.load(checkpoint_and_count(entries.select(*ENTRY_COLUMNS)), DIMENSIONS)


def _search_texts(
    questions: DataFrame, chunks: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    embedder = HashingEmbedder()
    return exact_search(
        embed_questions(questions, embedder, LOCAL_BATCH_SIZE),
        chunks,
        Ranking(embedder.dimensions, keys=keys),
        make_embedding_decoder("chunk", embedder, LOCAL_BATCH_SIZE),
    )
