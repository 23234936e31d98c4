"""Validate plans that have no SQL equivalent against brute-force results and held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from policyloom.plans import (
    asking,
    embeddings,
    ingestion,
    layers,
    layers_sql,
    learning,
    search,
    streams,
)
from policyloom.plans.dataset_sql import BRONZE_CTE, LIVE_CHUNKS_CTE
from tests import brute_force
from tests.brute_force import (
    CosineSimilarities,
    is_valid_vector,
    read_question_vectors,
    read,
    searchable,
    filter_searchable_rows,
    l2_normalize,
)
from tests.compare import run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, datasets) -> str:
    return datasets[request.param]


def group_by(rows, key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def extract_embeddings(rows: dict[str, dict]) -> dict[str, list]:
    return {key: row["embedding"] for key, row in rows.items()}


def assert_ranked(
    hits: list, key_col: str, score_col: str, expected_count: int
) -> None:
    sorted_hits = sorted(hits, key=lambda hit: (-hit[score_col], hit[key_col]))
    assert [hit.hit_rank for hit in sorted_hits] == list(range(1, expected_count + 1))
    assert len({hit[key_col] for hit in hits}) == expected_count


def assert_equal_vectors_share_a_group(vectors: list, groups: list) -> None:
    vector_keys = list(map(repr, vectors))
    assert len(set(zip(vector_keys, groups))) == len(set(vector_keys))


@pytest.mark.parametrize(
    "plan",
    [asking.ask_all_requests, asking.ask_through_index, streams.stream_ask_requests],
)
def test_requests_are_answered_from_nearest_chunks(spark, data_dir, plan):
    corpus = searchable(data_dir)
    cosines = CosineSimilarities(
        read_question_vectors(data_dir, "ask_requests"), extract_embeddings(corpus)
    )
    answers = group_by(plan(spark, data_dir).collect(), "question_id")
    requests = read(data_dir, "ask_requests")
    assert len(answers) == len(requests)
    in_top_k = []
    for request in requests:
        (row,) = answers[request["question_id"]]
        k = 3 if request["num_results"] is None else request["num_results"]
        assert row.status == (
            "bad_k"
            if k < 1
            else "ok" if is_valid_vector(request["query_vector"]) else "no_embedding"
        )
        if row.status != "ok":
            assert (row.chunk_keys, row.answer) == (None, None)
            continue
        scores = np.array([cosines.of(row.question_id, key) for key in row.chunk_keys])
        assert len(set(row.chunk_keys)) == len(scores) == min(k, len(corpus))
        assert (np.diff(scores) <= 1e-6).all()
        assert row.answer == "{chunk} ({source_file})".format_map(
            corpus[row.chunk_keys[0]]
        )
        in_top_k.extend(scores >= cosines.kth_best(row.question_id, k) - 1e-6)
    assert np.mean(in_top_k) >= 0.95


def test_answers_are_generated_from_the_served_hits(spark, data_dir):
    hits_by_question = group_by(read(data_dir, "served_hits"), "question_id")
    rows = asking.generate_answers(spark, data_dir).collect()
    assert sorted(row.question_id for row in rows) == sorted(
        group_by(read(data_dir, "ask_requests"), "question_id")
    )
    for row in rows:
        hits = {hit["hit_rank"]: hit for hit in hits_by_question[row.question_id]}
        if not hits or sum(len(hit["chunk"]) for hit in hits.values()) > 3000:
            assert (row.status, row.answer) == (
                "model_error" if hits else "no_hits",
                None,
            ) and row.error_text
        else:
            assert row[1:] == (
                "ok",
                "{chunk} ({source_file})".format_map(hits[min(hits)]),
                None,
            )


def test_batch_splitting_preserves_embeddings(spark, data_dir):
    live_chunks = run_sql(
        f"WITH {LIVE_CHUNKS_CTE} SELECT chunk_key, chunk FROM live ORDER BY chunk_key",
        data_dir,
    ).to_pylist()
    rows = sorted(embeddings.embed_with_timeout_split(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (row["chunk_key"], brute_force.hash_embed(row["chunk"], 256))
        for row in live_chunks
    ]

    def get_split_sizes(size: int) -> set[int]:
        return (
            {size}
            if size <= 3
            else get_split_sizes(size // 2) | get_split_sizes(size - size // 2)
        )

    assert max(row.batch_size for row in rows) == 16 and all(
        row.call_size in get_split_sizes(row.batch_size) for row in rows
    )


def test_index_search_returns_exact_scores_with_high_recall(spark, data_dir):
    entries = {
        row["chunk_key"]: row
        for row in read(data_dir, "index_entries")
        if is_valid_vector(row["embedding"])
    }
    questions = read_question_vectors(data_dir, "ask_requests")
    cosines = CosineSimilarities(questions, extract_embeddings(entries))
    hits_by_question = group_by(
        search.search_vector_index(spark, data_dir).collect(), "question_id"
    )
    assert hits_by_question.keys() == questions.keys()
    in_top_k = []
    for question_id, hits in hits_by_question.items():
        assert_ranked(hits, "chunk_key", "score", 5)
        for hit in hits:
            entry = entries[hit.chunk_key]
            assert hit.score == pytest.approx(
                cosines.of(question_id, hit.chunk_key), abs=6e-7
            )
            assert (hit.source_file, hit.category) == (
                entry["source_file"],
                entry["category"],
            )
            in_top_k.append(hit.score >= cosines.kth_best(question_id, 5) - 1e-6)
    assert np.mean(in_top_k) >= 0.95


def hash_embed_questions(data_dir: str, table: str, key_col: str) -> dict:
    vectors = {
        row[key_col]: brute_force.hash_embed(row["question"], 128)
        for row in read(data_dir, table)
    }
    return {key: vector for key, vector in vectors.items() if any(vector)}


def test_single_question_lookup_approximates_exact_top_k(spark, data_dir):
    corpus = filter_searchable_rows(
        read(data_dir, "offline_embeddings"), "hash-128", 128
    )
    questions = hash_embed_questions(data_dir, "question_presets", "preset")
    cosines = CosineSimilarities(questions, extract_embeddings(corpus))
    hits_by_preset = group_by(
        search.lookup_one_question(spark, data_dir).collect(), "preset"
    )
    assert hits_by_preset.keys() == questions.keys()
    for preset, hits in hits_by_preset.items():
        assert_ranked(hits, "chunk_key", "score", 3)
        for hit in hits:
            assert hit.score == pytest.approx(
                cosines.of(preset, hit.chunk_key), abs=6e-7
            )
            assert hit.score >= cosines.kth_best(preset, hit.hit_rank) - 0.05
            assert hit.chunk == corpus[hit.chunk_key][
                "chunk"
            ] and 3 <= hit.vectors_read <= len(corpus)


def test_updates_are_searchable_after_index_sync(spark, data_dir):
    before = filter_searchable_rows(
        read(data_dir, "offline_embeddings"), "hash-128", 128
    )
    after = filter_searchable_rows(
        run_sql(layers_sql.REFRESHED_OFFLINE_GOLD, data_dir).to_pylist(),
        "hash-128",
        128,
    )
    synced_columns = ("source_file", "category", "embedding")
    updated_count = sum(
        any(before[key][name] != after[key][name] for name in synced_columns)
        for key in before.keys() & after
    )
    questions = hash_embed_questions(data_dir, "suite_questions", "question_id")
    cosines = CosineSimilarities(questions, extract_embeddings(after))
    in_top_k = []
    rows = layers.refresh_sync_smoke_test(spark, data_dir).collect()
    assert len(rows) == len(read(data_dir, "suite_questions"))
    for row in rows:
        assert row[4:] == (
            len(after.keys() - before),
            updated_count,
            len(before.keys() - after),
            len(after),
        )
        assert row.status == ("ok" if row.question_id in questions else "no_hits")
        if row.status == "ok":
            assert len(set(row.chunk_keys)) == 5
            assert row.answer == "{chunk} ({source_file})".format_map(
                after[row.chunk_keys[0]]
            )
            fifth_best = cosines.kth_best(row.question_id, 5)
            in_top_k += [
                cosines.of(row.question_id, key) >= fifth_best - 1e-6
                for key in row.chunk_keys
            ]
    assert np.mean(in_top_k) >= 0.95


def test_index_cells_are_stable_clusters(spark, data_dir):
    corpus = searchable(data_dir)
    rows = search.build_vector_index(spark, data_dir).collect()
    assert sorted(row.chunk_key for row in rows) == sorted(corpus)
    max_cells = math.ceil(math.sqrt(len(corpus)))
    vectors = [corpus[row.chunk_key]["embedding"] for row in rows]
    cells = [row.cell for row in rows]
    assert set(cells) <= set(range(max_cells)) and len(set(cells)) >= max_cells / 2
    assert all(0 <= row.distance <= 2 for row in rows)
    assert_equal_vectors_share_a_group(vectors, cells)
    assert (
        brute_force.nearest_centroid_accuracy(l2_normalize(vectors), np.array(cells))
        >= 0.9
    )


def test_index_sync_mirrors_gold_without_reassigning_unchanged_entries(spark, data_dir):
    corpus = searchable(data_dir)
    before = {row["chunk_key"]: row for row in read(data_dir, "index_entries")}
    rows = search.sync_vector_index(spark, data_dir).collect()
    assert sorted(row.chunk_key for row in rows) == sorted(corpus)
    columns = ["source_file", "category", "embedding_model", "embedding"]
    for row in rows:
        old_entry = before.get(row.chunk_key)
        assert all(row[name] == corpus[row.chunk_key][name] for name in columns)
        is_unchanged = old_entry and all(
            row[name] == old_entry[name] for name in columns
        )
        assert row.action == (
            "kept" if is_unchanged else "updated" if old_entry else "inserted"
        )
        assert row.cell >= 0 and (row.old_cell is None) == (old_entry is None)
        assert row.action != "kept" or row.cell == row.old_cell
    assert_equal_vectors_share_a_group(
        [row.embedding for row in rows], [row.cell for row in rows]
    )


def test_recall_curve_rises_to_one(spark, data_dir):
    curve = {
        row.probes: row for row in search.index_recall_curve(spark, data_dir).collect()
    }
    points = [curve[probes] for probes in ("1", "2", "4", "8", "all")]
    question_count = len(read_question_vectors(data_dir, "suite_questions"))
    assert {(point.questions, point.exact_hits) for point in points} == {
        (question_count, 5 * question_count)
    }
    for metric in ("recall", "scanned_share"):
        values = [point[metric] for point in points]
        assert values == sorted(values) and values[0] > 0 and values[-1] == 1
    assert curve["8"].recall >= 0.85


def test_compressed_search_approximates_exact_cosine_similarity(spark, data_dir):
    questions = read_question_vectors(data_dir, "suite_questions")
    cosines = CosineSimilarities(questions, extract_embeddings(searchable(data_dir)))
    hits_by_question = group_by(
        search.compressed_index_search(spark, data_dir).collect(), "question_id"
    )
    assert hits_by_question.keys() == questions.keys()
    for question_id, hits in hits_by_question.items():
        assert_ranked(hits, "chunk_key", "estimated_score", 5)
        for hit in hits:
            assert hit.estimated_score == pytest.approx(
                cosines.of(question_id, hit.chunk_key), abs=0.005
            )
            assert (
                cosines.of(question_id, hit.chunk_key)
                >= cosines.kth_best(question_id, 5) - 0.01
            )


def test_related_documents_are_nearest_neighbours_excluding_self(spark, data_dir):
    chunks = group_by(searchable(data_dir, "enc-v2").values(), "record_id")
    document_vectors = {
        record_id: np.mean([row["embedding"] for row in rows], axis=0)
        for record_id, rows in chunks.items()
    }
    cosines = CosineSimilarities(document_vectors, document_vectors)
    hits_by_record = group_by(
        search.related_documents(spark, data_dir).collect(), "record_id"
    )
    assert hits_by_record.keys() == document_vectors.keys()
    for record_id, hits in hits_by_record.items():
        assert_ranked(hits, "related_id", "score", 3)
        for hit in hits:
            assert hit.related_id != record_id
            assert hit.score == pytest.approx(
                cosines.of(record_id, hit.related_id), abs=6e-7
            )
            assert hit.score >= cosines.kth_best(record_id, 3, without=record_id) - 1e-6


def test_profile_estimates_are_within_tolerance(spark, data_dir):
    exact_profile = run_sql(
        f"""WITH {BRONZE_CTE} SELECT coalesce(category, '(none)') AS label, count(*) AS deliveries,
            count(DISTINCT record_id) AS documents, count(DISTINCT (record_id, content_hash)) AS versions,
            list(length(content)) FILTER (content IS NOT NULL) AS lengths FROM bronze GROUP BY label""",
        data_dir,
    ).to_pylist()
    profile = {
        row.category: row
        for row in ingestion.approx_corpus_profile(spark, data_dir).collect()
    }
    assert len(profile) == len(exact_profile)
    for expected in exact_profile:
        row, lengths = profile[expected["label"]], sorted(expected["lengths"] or [None])
        assert (row.deliveries, row.max_length) == (expected["deliveries"], lengths[-1])
        assert all(
            row[name] == pytest.approx(expected[name], rel=0.05, abs=2)
            for name in ("documents", "versions")
        )
        for quantile, length in [(0.5, row.median_length), (0.95, row.p95_length)]:
            ranks = [rank for rank, value in enumerate(lengths, 1) if value == length]
            assert (
                min(abs(rank - quantile * len(lengths)) for rank in ranks)
                <= 0.01 * len(lengths) + 1
            )


def test_projection_retains_maximum_variance(spark, data_dir):
    corpus = searchable(data_dir, "enc-v2")
    rows = learning.reduce_embedding_dimensions(spark, data_dir).collect()
    assert sorted(row.chunk_key for row in rows) == sorted(corpus)
    vectors = np.array([corpus[row.chunk_key]["embedding"] for row in rows])
    centred = vectors - vectors.mean(axis=0)
    reduced = np.array([row.reduced for row in rows])
    assert reduced.shape[1] == 32
    assert np.allclose(
        (reduced**2).sum(axis=1) + [row.residual for row in rows],
        (centred**2).sum(axis=1),
        atol=1e-4,
    )
    assert np.allclose(reduced.mean(axis=0), 0, atol=1e-6)
    assert np.allclose(
        reduced.var(axis=0),
        np.linalg.eigvalsh(centred.T @ centred / len(rows))[::-1][:32],
        atol=1e-5,
    )
    assert_equal_vectors_share_a_group(
        vectors.tolist(), [(tuple(row.reduced), row.residual) for row in rows]
    )


def test_predicts_categories_for_held_out_documents(spark, data_dir):
    chunks = group_by(searchable(data_dir, "enc-v2").values(), "record_id")
    rows = learning.predict_missing_category(spark, data_dir).collect()
    assert sorted(row.record_id for row in rows) == sorted(chunks)
    subsets = group_by(rows, "subset")
    for row in rows:
        latest_chunk = min(
            chunks[row.record_id],
            key=lambda chunk: (-chunk["embedded_at"].timestamp(), chunk["chunk_key"]),
        )
        assert row.label == (
            (latest_chunk["category"] or "").strip(" ").lower() or None
        )
        assert row.subset == (
            "unlabelled"
            if row.label is None
            else "test" if row.record_id[0] in "012" else "train"
        )
        assert (
            row.predicted in {train_row.label for train_row in subsets["train"]}
            and 0 < row.confidence <= 1
        )
    if len(subsets["train"]) >= 100:
        assert np.mean([row.predicted == row.label for row in subsets["test"]]) >= 0.8


def test_topics_are_stable_and_have_one_example_each(spark, data_dir):
    vectors = read_question_vectors(data_dir, "ask_requests")
    rows = learning.question_topics(spark, data_dir).collect()
    assert sorted(row.question_id for row in rows) == sorted(vectors)
    topics = group_by(rows, "topic")
    assert set(topics) <= set(range(16)) and len(topics) >= 8
    for members in topics.values():
        unit_vectors = l2_normalize([vectors[row.question_id] for row in members])
        assert np.allclose(
            [row.distance for row in members],
            np.linalg.norm(unit_vectors - unit_vectors.mean(axis=0), axis=1),
        )
        assert {row.topic_size for row in members} == {len(members)}
        exemplar = min(
            members, key=lambda row: (round(row.distance, 6), row.question_id)
        )
        assert [row for row in members if row.is_example] == [exemplar]
    question_vectors = [vectors[row.question_id] for row in rows]
    topic_ids = [row.topic for row in rows]
    assert_equal_vectors_share_a_group(question_vectors, topic_ids)
    assert (
        brute_force.nearest_centroid_accuracy(
            l2_normalize(question_vectors), np.array(topic_ids)
        )
        >= 0.95
    )


def test_trained_embedder_matches_or_beats_hashing_baseline(spark, data_dir):
    live_chunks = {
        row["chunk_key"]: row
        for row in run_sql(f"WITH {LIVE_CHUNKS_CTE} FROM live", data_dir).to_pylist()
    }
    suite = {row["question_id"]: row for row in read(data_dir, "suite_questions")}
    vocabulary = {
        word
        for chunk in live_chunks.values()
        for word in brute_force.words(chunk["chunk"])
    }

    def count_relevant_hits(question_id: int, keys: list[str]) -> int:
        category = suite[question_id]["category"]
        return (
            0
            if category is None
            else Counter(live_chunks[key]["category"] for key in keys)[category]
        )

    rows = learning.train_corpus_embedder(spark, data_dir).collect()
    assert sorted(row.question_id for row in rows) == sorted(suite)
    for row in rows:
        known_words = vocabulary.intersection(
            brute_force.words(suite[row.question_id]["question"])
        )
        assert len(set(row.chunk_keys)) == (5 if known_words else 0)
        assert row.relevant_hits == count_relevant_hits(row.question_id, row.chunk_keys)
    question_texts = [suite[row.question_id]["question"].lower() for row in rows]
    assert_equal_vectors_share_a_group(
        question_texts, [tuple(row.chunk_keys) for row in rows]
    )

    if len(live_chunks) >= 1000:
        questions = {
            key: brute_force.hash_embed(row["question"], 256)
            for key, row in suite.items()
        }
        questions = {key: vector for key, vector in questions.items() if any(vector)}
        cosines = CosineSimilarities(
            questions,
            {
                key: brute_force.hash_embed(row["chunk"], 256)
                for key, row in live_chunks.items()
            },
        )
        baseline_hits = {
            question_id: sorted(
                live_chunks, key=lambda key: -cosines.of(question_id, key)
            )[:5]
            for question_id in questions
        }
        assert sum(row.relevant_hits for row in rows) >= sum(
            count_relevant_hits(*item) for item in baseline_hits.items()
        )
