import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from policyloom.jobs.index import VectorIndex
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators.embedding import embed_questions
from policyloom.scratch import checkpoint_and_count
from policyloom.search import grid, retriever
from policyloom.search.cells import CellIndex, CellOptions, cell_sizes
from policyloom.search.compression import compress
from policyloom.search.exact import make_embedding_decoder, exact_search
from policyloom.search.grid import grid_search
from policyloom.search.ranking import (
    METRICS,
    Ranking,
    TopKAccumulator,
    with_num_results,
)
from policyloom.search.reports import find_related_documents
from tests.builders import RecordingEmbedder, make_dataframe, collect_sorted_tuples

QUESTION_SCHEMA = (
    "question_id bigint, query_vector array<float>, num_results int, area string"
)
CORPUS_SCHEMA = (
    "chunk_key string, embedding array<float>, record_id string, area string"
)
HIT_COLUMNS = ("question_id", "hit_rank", "chunk_key", "score")


def make_search_data_with_ties(
    seed: int, num_rows: int = 120
) -> tuple[list[tuple], list[tuple]]:
    """Generate questions and a corpus of small integer vectors. About a third of the corpus shares one vector."""
    rng = random.Random(seed)

    def random_vector() -> list[float]:
        return [float(rng.randint(-2, 2)) for _ in range(3)]

    questions = [
        (
            n,
            random_vector(),
            rng.choice([0, 1, 2, 3]),
            rng.choice([None, "a", "b", "unknown"]),
        )
        for n in range(12)
    ]
    corpus = []
    for key in rng.sample(range(1000), num_rows):
        embedding = rng.choice([[1.0, 1.0, 0.0], random_vector(), random_vector()])
        corpus.append(
            (f"k{key}", embedding, f"r{rng.randrange(6)}", rng.choice([None, *"abc"]))
        )
    return questions, corpus


def brute_force_hits(
    questions: list[tuple], corpus: list[tuple], ranking: Ranking
) -> list[tuple]:
    hits = []
    for question_id, query_vector, num_results, area in questions:
        scored = []
        for key, vector, record_id, chunk_area in corpus:
            if (
                any(query_vector)
                and any(vector)
                and (not ranking.scope or area in (None, chunk_area))
            ):
                dot = float(np.dot(query_vector, vector))
                cosine = dot / math.hypot(*query_vector) / math.hypot(*vector)
                score = {
                    "dot": dot,
                    "l2": math.dist(query_vector, vector),
                    "cosine": cosine,
                }
                scored.append(
                    (
                        round(score[ranking.metric], 6),
                        key,
                        record_id if ranking.one_per else key,
                    )
                )
        best_by_group, sign = {}, 1 if ranking.metric == "l2" else -1
        for score, key, group in sorted(
            scored, key=lambda hit: (sign * hit[0], hit[1])
        ):
            best_by_group.setdefault(group, (key, score))
        hits += [
            (question_id, rank, *hit)
            for rank, hit in enumerate(list(best_by_group.values())[:num_results], 1)
        ]
    return sorted(hits, key=repr)


rankings = st.builds(
    Ranking,
    st.just(3),
    st.sampled_from(METRICS),
    st.just(("chunk_key",)),
    st.sampled_from([None, "area"]),
    st.sampled_from([None, "record_id"]),
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(), st.integers(1, 150), st.integers(1, 150), rankings)
def test_top_k_accumulator_matches_brute_force_for_any_batch_size(
    seed, num_rows, batch_size, ranking
):
    questions, corpus = make_search_data_with_ties(seed, num_rows)
    column_names = ["question_id", "query_vector", "num_results", "area"]
    *columns, scopes = zip(*questions)
    questions_table = pa.table([*columns, pa.array(scopes, pa.string())], column_names)
    accumulator = TopKAccumulator(questions_table, ranking)
    for start in range(0, num_rows, batch_size):
        keys, vectors, record_ids, areas = zip(*corpus[start : start + batch_size])
        corpus_batch = pa.table(
            {
                "chunk_key": keys,
                "record_id": record_ids,
                "area": pa.array(areas, pa.string()),
            }
        )
        accumulator.offer(corpus_batch, np.array(vectors))
    actual = [row for batch in accumulator.candidates() for row in batch.to_pylist()]
    expected = brute_force_hits(questions, corpus, ranking)
    assert sorted(
        (row["question_id"], row["chunk_key"], abs(row["merit"])) for row in actual
    ) == sorted(
        (question_id, key, abs(score)) for question_id, _, key, score in expected
    )


@pytest.mark.parametrize(
    "ranking",
    [
        Ranking(3),
        Ranking(3, "l2"),
        Ranking(3, "dot", scope="area", one_per="record_id"),
    ],
)
def test_broadcast_and_shuffle_search_match_brute_force(spark, ranking):
    questions, corpus = make_search_data_with_ties(1)
    questions.append((99, [1.0, 1.0, 0.0], 7, None))
    questions_df = make_dataframe(spark, questions, QUESTION_SCHEMA)
    corpus_df = make_dataframe(spark, corpus, CORPUS_SCHEMA).repartition(3)
    expected = brute_force_hits(questions, corpus, ranking)
    assert (
        collect_sorted_tuples(
            exact_search(questions_df, corpus_df, ranking), *HIT_COLUMNS
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            exact_search(questions_df, corpus_df, ranking, broadcast_limit=2),
            *HIT_COLUMNS,
        )
        == expected
    )

    # Every question probes every cell, and the duplicate vectors make one cell skewed.
    probes_df = questions_df.withColumn("cells", expr("sequence(0, 19)"))
    assigned_df = corpus_df.withColumn("cell", expr("pmod(hash(embedding), 20)"))
    assert (
        collect_sorted_tuples(
            grid_search(
                probes_df,
                assigned_df,
                ranking,
                cell_sizes(assigned_df, 20),
                group_rows=4,
            ),
            *HIT_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize("probes", [5, 20])
def test_candidates_per_task_stay_bounded_as_probes_increase(
    spark, monkeypatch, probes
):
    monkeypatch.setattr(grid, "RANKED_ROWS", 2_000, raising=False)
    num_questions = 200 * spark.sparkContext.defaultParallelism
    vector_expr = "array(float(sin(id)), float(cos(id)))"
    ranking = Ranking(2)
    questions_df = spark.range(num_questions).selectExpr(
        "id AS question_id", f"{vector_expr} AS query_vector", "3 AS num_results"
    )
    columns = (
        "string(id) AS chunk_key",
        f"{vector_expr} AS embedding",
        f"int(id % {probes}) AS cell",
    )
    assigned_df = spark.range(100).selectExpr(*columns)
    probes_df = questions_df.withColumn("cells", expr(f"sequence(0, {probes - 1})"))
    hits_df = grid_search(
        probes_df, assigned_df, ranking, cell_sizes(assigned_df, probes)
    )
    actual = collect_sorted_tuples(
        hits_df.withColumn("task", spark_partition_id()), *HIT_COLUMNS, "task"
    )
    assert max(Counter(task for *_, task in actual).values()) * probes < 4_000
    assert sorted(hit[:-1] for hit in actual) == sorted(
        collect_sorted_tuples(
            exact_search(questions_df, assigned_df, ranking), *HIT_COLUMNS
        )
    )


def test_text_search_returns_same_hits_and_embeds_once_with_or_without_broadcast(
    spark, tmp_path
):
    embedder = RecordingEmbedder(tmp_path, 32)
    chunks_df = make_dataframe(
        spark,
        [(f"k{n}", f"word{n % 5} word{n % 3}") for n in range(30)],
        "chunk_key string, chunk string",
    )
    raw_questions_df = make_dataframe(
        spark,
        [(1, "WORD1"), (2, "word2 word4"), (3, "?")],
        "question_id int, question string",
    )
    questions_df = with_num_results(
        embed_questions(raw_questions_df, HashingEmbedder(32)), 2
    )
    search_args = (
        questions_df,
        chunks_df,
        Ranking(32),
        make_embedding_decoder("chunk", embedder, 9),
    )
    hits = collect_sorted_tuples(exact_search(*search_args))
    assert len(hits) == 4 and hits == collect_sorted_tuples(
        exact_search(*search_args, broadcast_limit=0)
    )
    assert len(embedder.texts) == 2 * 30


def test_l2_distance_is_accurate_for_close_vectors_with_large_norms(spark):
    questions_df = make_dataframe(spark, [(1, [8000.0, 1.0], 2, None)], QUESTION_SCHEMA)
    corpus_df = make_dataframe(
        spark,
        [("a", [8000.0 + 2**-10, 1.0], "", ""), ("b", [8000.0, 1.0 + 2**-16], "", "")],
        CORPUS_SCHEMA,
    )
    assert collect_sorted_tuples(
        exact_search(questions_df, corpus_df, Ranking(2, "l2")), *HIT_COLUMNS
    ) == [(1, 1, "b", 0.000015), (1, 2, "a", 0.000977)]


def test_large_num_results_keeps_window_group_limit_for_other_questions(spark, capsys):
    questions, corpus = make_search_data_with_ties(2)
    questions.append((99, [1.0, 0.0, 0.0], 5_000, None))
    hits_df = exact_search(
        make_dataframe(spark, questions, QUESTION_SCHEMA),
        make_dataframe(spark, corpus, CORPUS_SCHEMA),
        Ranking(3),
    )
    hits_df.explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out
    assert collect_sorted_tuples(hits_df, *HIT_COLUMNS) == brute_force_hits(
        questions, corpus, Ranking(3)
    )


def test_rejects_num_results_below_one(spark):
    with pytest.raises(ValueError, match="num_results"):
        with_num_results(spark.range(1), 0)


@pytest.fixture(scope="module")
def formless(spark):
    """Return questions and a corpus of unclustered random vectors, the worst case for an index."""
    vectors = np.random.default_rng(0).standard_normal((2400, 16)).tolist()
    corpus_df = make_dataframe(
        spark,
        [(f"k{n}", vector, f"r{n}", None) for n, vector in enumerate(vectors[400:])],
        CORPUS_SCHEMA,
    )
    return (
        make_dataframe(
            spark,
            [(n, vector, 5, None) for n, vector in enumerate(vectors[:400])],
            QUESTION_SCHEMA,
        ),
        corpus_df,
    )


def test_recall_increases_with_probes(formless):
    questions_df, corpus_df = formless
    index = CellIndex.build(corpus_df, 16)
    ranking = Ranking(16)
    exact_hits = set(
        collect_sorted_tuples(
            exact_search(questions_df, corpus_df, ranking), "question_id", "chunk_key"
        )
    )

    def compute_recall(**options) -> float:
        approx_hits = collect_sorted_tuples(
            index.search(questions_df, ranking, **options), "question_id", "chunk_key"
        )
        return len(exact_hits.intersection(approx_hits)) / len(exact_hits)

    assert 0.95 < compute_recall() < 1
    assert (
        compute_recall(probes=1) < 0.6
        and 0.95 < compute_recall(probes=24) < compute_recall(probes=45) == 1
    )
    curve = {
        row.probes: row.recall
        for row in index.recall_curve(questions_df, ranking, [3]).collect()
    }
    assert curve["3"] == compute_recall(probes=3)


def test_stored_index_probe_count_is_independent_of_partitioning(
    spark, formless, tmp_path
):
    corpus_df = formless[1]
    VectorIndex(spark, str(tmp_path)).load(
        checkpoint_and_count(corpus_df.repartition(5)), 16
    )
    stored_probes = VectorIndex(spark, str(tmp_path)).entries.notes["probes"]
    assert (
        stored_probes
        == CellIndex.build(corpus_df, 16).probes
        > math.ceil(1.5 * math.sqrt(45))
    )


def test_duplicate_vectors_do_not_inflate_estimated_recall(spark, formless):
    questions_df, corpus_df = formless
    duplicates_df = corpus_df.crossJoin(spark.range(12, numPartitions=1)).selectExpr(
        "chunk_key || '.' || id AS key", "embedding"
    )
    ranking = Ranking(16, keys=("key",))
    columns = ("question_id", "key")
    exact_hits = set(
        collect_sorted_tuples(
            exact_search(questions_df, duplicates_df, ranking), *columns
        )
    )
    assert (
        len(
            exact_hits.intersection(
                collect_sorted_tuples(
                    CellIndex.build(duplicates_df, 16).search(questions_df, ranking),
                    *columns,
                )
            )
        )
        > 1900
    )


def test_requested_cell_count_is_used_unless_too_large_to_broadcast(formless):
    sizes = CellIndex.build(formless[1], 16, CellOptions(count=7)).sizes
    assert (len(sizes), sizes.sum()) == (7, 2000) and sizes.all()
    with pytest.raises(ValueError, match="can be broadcast"):
        CellIndex.build(formless[1], 16, CellOptions(count=10**8))


def test_centroid_is_mean_of_all_rows_in_large_cell(spark):
    corpus_df = spark.range(50_000).selectExpr(
        "array(float(id % 7 = 0), float(id % 7 > 0)) AS embedding"
    )
    (centroid,) = CellIndex.build(corpus_df, 2, CellOptions(count=1)).centres
    assert centroid == pytest.approx([7143 / 50_000, 42_857 / 50_000], abs=1e-6)


def test_search_probes_more_cells_when_nearest_have_too_few_rows(formless):
    questions_df, corpus_df = formless
    large_k_df = questions_df.filter("question_id < 2").withColumn(
        "num_results", expr("int(300 + question_id * 5000)")
    )
    hits_df = CellIndex.build(corpus_df, 16).search(large_k_df, Ranking(16), probes=1)
    assert collect_sorted_tuples(
        hits_df.groupBy("question_id").agg(count_distinct("chunk_key"))
    ) == [(0, 300), (1, 2000)]


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_indexed_retrieval_preserves_metadata_columns(
    formless, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(retriever, "BROADCAST_ROWS", broadcast_rows)
    questions_df, corpus_df = formless
    columns = ("question_id", "chunk_key", "score", "record_id")
    exact_hits = set(
        collect_sorted_tuples(
            exact_search(questions_df, corpus_df, Ranking(16)), *columns
        )
    )
    approx_hits = collect_sorted_tuples(
        retriever.Retriever(corpus_df, 16)(questions_df), *columns
    )
    assert len(approx_hits) == 2000 and len(exact_hits.intersection(approx_hits)) > 1900


def test_hits_are_independent_of_question_batch_size(spark, formless):
    questions_df, corpus_df = formless
    small_batch_df = questions_df.filter("question_id < 40")
    vector_expr = "transform(sequence(1, 16), n -> float(sin(id * n)))"
    extra_questions_df = spark.range(1000, 11_000).selectExpr(
        "id", vector_expr, "1", "''"
    )
    search = retriever.Retriever(corpus_df, 16)
    small_batch_hits = collect_sorted_tuples(search(small_batch_df), *HIT_COLUMNS)
    assert small_batch_hits == collect_sorted_tuples(
        search(small_batch_df.union(extra_questions_df)).filter("question_id < 40"),
        *HIT_COLUMNS,
    )
    assert small_batch_hits != collect_sorted_tuples(
        exact_search(small_batch_df, corpus_df, Ranking(16)), *HIT_COLUMNS
    )


def test_find_related_documents_approximates_exact_search(formless):
    _, chunks_df = formless
    questions_df = with_num_results(
        chunks_df.selectExpr("record_id AS question_id", "embedding AS query_vector"), 4
    )
    exact_hits = set(
        collect_sorted_tuples(
            exact_search(questions_df, chunks_df, Ranking(16)),
            "question_id",
            "record_id",
        )
    )
    approx_hits = collect_sorted_tuples(
        find_related_documents(chunks_df, 16, 3), "record_id", "related_id"
    )
    assert (
        len(approx_hits) == 6000
        and len(exact_hits.intersection(approx_hits)) > 0.94 * 6000
    )


def test_compresses_64_dimensional_vector_to_72_bytes(spark):
    df = make_dataframe(
        spark, [("k", [-0.5] * 64)], "chunk_key string, embedding array<float>"
    )
    assert collect_sorted_tuples(compress(df, 64)) == [("k", b"\xff" * 72)]
