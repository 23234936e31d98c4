import numpy as np
import pytest

from policyloom import matrices
from policyloom.errors import ModelError
from policyloom.jobs.gold import refresh_gold
from policyloom.learning import categories
from policyloom.learning.categories import CategoryModel
from policyloom.learning.clustering import fit_centroids
from policyloom.learning.corpus_embedder import (
    fit_embedder,
    load_embedder,
    save_embedder,
)
from policyloom.learning.projection import Projection
from policyloom.operators.history import backfill_history
from policyloom.scratch import checkpoint_and_count
from policyloom.sources.table import Table
from tests.builders import (
    day,
    deliveries,
    make_dataframe,
    make_text,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("collect_bytes", [2**30, 0])
def test_aggregates_partial_sums_with_and_without_shuffle(
    spark, monkeypatch, collect_bytes
):
    monkeypatch.setattr(matrices, "_COLLECT_BYTES", collect_bytes)

    def accumulate(batch, acc):
        ids = np.asarray(batch["id"])
        np.add.at(acc, (ids % 3, ids % 2), ids)

    sums = matrices.aggregate_matrix(
        spark.range(12, numPartitions=5), (4, 2), accumulate
    )
    assert sums.tolist() == [[6, 12], [14, 8], [10, 16], [0, 0]]


def test_centroids_do_not_depend_on_partitioning(spark):
    vectors_df = make_dataframe(
        spark,
        np.random.default_rng(0).standard_normal((600, 1, 5)).tolist(),
        "v array<float>",
    )
    first, second = (
        fit_centroids(
            checkpoint_and_count(vectors_df.repartition(num_partitions)), "v", 5, 9
        )
        for num_partitions in (1, 7)
    )
    assert np.array_equal(first, second)


def test_raises_when_clustering_does_not_converge(spark):
    vectors_df = make_dataframe(
        spark,
        np.random.default_rng(0).standard_normal((600, 1, 5)).tolist(),
        "v array<float>",
    )
    with pytest.raises(ModelError, match="still changing"):
        fit_centroids(
            checkpoint_and_count(vectors_df), "v", 5, 9, tolerance=0, max_passes=2
        )


def test_rare_vectors_get_centroids_despite_many_duplicates(spark):
    vectors_df = spark.range(20_000).selectExpr(
        "array(1F, float(if(id < 5, id + 1, 0))) AS v"
    )
    assert len(fit_centroids(checkpoint_and_count(vectors_df), "v", 2, 16)) == 6


def test_projection_reduces_query_vectors_after_save_and_load(spark, tmp_path):
    vectors_df = make_dataframe(
        spark, [([3.0, 1.0, 0.5],), ([-1.0, 1.0, 0.5],), (None,)], "v array<float>"
    )
    Projection.learn(vectors_df, "v", 3, 1).save(spark, str(tmp_path))
    query_df = make_dataframe(spark, [([2.0, 1.0, 2.5],)], "query_vector array<float>")
    assert collect_sorted_tuples(
        Projection.load(spark, str(tmp_path)).apply(query_df, "query_vector")
    ) == [([1.0], 4.0)]


def test_category_model_predicts_after_save_and_load(spark, tmp_path):
    documents_df = make_dataframe(
        spark,
        [("east", [1.0, 0.1]), ("north", [0.1, 1.0])],
        "label string, embedding array<float>",
    )
    CategoryModel.learn(documents_df, 2).save(spark, str(tmp_path))
    predictions_df = CategoryModel.load(spark, str(tmp_path)).predict(documents_df)
    assert (
        collect_sorted_tuples(predictions_df, "label = predicted", "confidence > 0.99")
        == [(True, True)] * 2
    )
    untrained_predictions_df = CategoryModel.learn(documents_df.limit(0), 2).predict(
        documents_df
    )
    assert (
        collect_sorted_tuples(untrained_predictions_df, "predicted", "confidence")
        == [(None, None)] * 2
    )


def test_predictions_do_not_depend_on_label_block_size(spark, monkeypatch):
    documents_df = spark.range(20_001).selectExpr(
        "string(id) AS label",
        "transform(sequence(1, 8), n -> float(hash(id, n))) AS embedding",
    )
    model = CategoryModel.learn(documents_df, 8)
    sample_df = documents_df.filter("label LIKE '%000'")
    multi_block_results = collect_sorted_tuples(
        model.predict(sample_df), "label = predicted", "round(confidence, 9)"
    )
    monkeypatch.setattr(categories, "BLOCK_LABELS", 10**6)
    assert multi_block_results == collect_sorted_tuples(
        model.predict(sample_df), "true", "round(confidence, 9)"
    )


def test_rarest_word_in_large_vocabulary_retrieves_its_text(spark):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 20))
        for start in range(0, 60_000, 20)
    ] * 2 + ["zyzzyva"]
    embedder = fit_embedder(
        checkpoint_and_count(make_dataframe(spark, list(zip(texts)), "text string")),
        "text",
    )
    known_vector, unknown_vector = embedder(["Zyzzyva?", "unheard of"])
    assert (matrices.normalize_rows(embedder(texts)) @ known_vector).argmax() == len(
        texts
    ) - 1 and not unknown_vector.any()
    assert embedder([f"w{n}" for n in range(60_000)]).any(axis=1).all()


def test_corpus_embedder_refreshes_gold_after_save_and_load(spark, tmp_path):
    bronze_df = deliveries(
        spark, ("a", make_text("hotel"), 1), ("b", make_text("leave"), 1)
    )
    history = checkpoint_and_count(backfill_history(bronze_df))
    fitted_embedder = fit_embedder(history, "chunk", dimensions=4)
    save_embedder(fitted_embedder, spark, str(tmp_path / "model"))
    loaded_embedder = load_embedder(spark, str(tmp_path / "model"))
    assert (
        np.allclose(
            loaded_embedder(["HOTEL", "leave"]), fitted_embedder(["hotel", "Leave"])
        )
        and not loaded_embedder(["unheard"]).any()
    )

    gold_table = Table(spark, str(tmp_path / "gold"))
    refresh_gold(history.rows, gold_table, loaded_embedder, day(2))
    assert (
        collect_sorted_tuples(gold_table.read(), "embedding_model", "size(embedding)")
        == [(fitted_embedder.name, 4)] * 2
    )
