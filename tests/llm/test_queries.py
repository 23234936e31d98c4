"""Tests for the built-in queries and the corpus pipeline, using the sample tables."""

import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from policyloom.llm import queries, queries_sql
from policyloom.scratch import checkpoint_to_parquet
from tests.brute_force import read
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import documents, edited, in_order, text
from tests.llm.test_suffix_dedup import brute_force


@pytest.fixture(scope="module")
def sample(datasets) -> str:
    return datasets["sample"]


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in read(sample, "documents")}


@pytest.mark.parametrize(
    "name", ["archived_pages", "url_verdicts", "exact_duplicates", "near_duplicates"]
)
def test_query_matches_equivalent_sql(spark, sample, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample),
        run_sql(getattr(queries_sql, name.upper()), sample),
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample, texts):
    labels = {row["doc_id"]: row["toxic"] for row in read(sample, "labels")}
    rows = collect_sorted_tuples(
        queries.toxicity_scores(spark, sample), "doc_id", "held_out", "predicted"
    )
    assert [row[:2] for row in rows] == in_order(
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in texts
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in labels
    )
    assert (
        confusion_matrix[0, 1] == 0 and confusion_matrix[1, 1] >= confusion_matrix[1, 0]
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read(sample, "documents")}
    rows = collect_sorted_tuples(
        queries.document_languages(spark, sample).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert {doc_id for doc_id, _ in rows} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(labels[doc_id] == language for doc_id, language in rows) > 0.98 * len(
        rows
    )


def test_repeated_passages_match_brute_force(spark, sample, texts):
    expected = brute_force(list(texts.items()), 50)
    expected_hashed = [
        (*row[:3], len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *row, spans, retained_bytes in expected
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, sample)) == in_order(
        expected_hashed
    )


def test_detects_all_verbatim_benchmark_leaks(spark, sample, texts):
    items = read(sample, "benchmark")
    verbatim_leaks = {
        (doc_id, item["item_id"])
        for doc_id, content in texts.items()
        for item in items
        if item["text"] in content
    }
    detected_leaks = set(
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, sample), "doc_id", "explode(item_ids)"
        )
    )
    assert (
        verbatim_leaks
        and verbatim_leaks <= detected_leaks
        and len(detected_leaks) <= 1.1 * len(verbatim_leaks)
    )


def test_packed_sequences_have_under_one_percent_padding(spark, sample, texts):
    rows = collect_sorted_tuples(
        queries.packed_sequences(spark, sample),
        "doc_id",
        "n_tokens",
        "sequence_id",
        "sequence_length",
    )
    assert {row[0] for row in rows} == set(texts)
    assert sum(row[1] for row in rows) > 0.99 * sum(
        dict(row[2:] for row in rows).values()
    )


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, sample, texts):
    rows = collect_sorted_tuples(queries.balanced_shards(spark, sample))
    encoded_texts = {doc_id: content.encode() for doc_id, content in texts.items()}
    assert [row[:4] for row in rows] == in_order(
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes")
        for doc_id, data in encoded_texts.items()
    )
    shard_sizes, group_sizes = Counter(), Counter()
    for doc_id, size, _, _, shard, _, _ in rows:
        shard_sizes[shard] += size
        group_sizes[shard, texts[doc_id]] += size
    assert sorted(shard_sizes) == list(range(24)) and len(group_sizes) == len(
        set(texts.values())
    )
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        group_sizes.values()
    )


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    benchmark_text = text(999, 30)
    make_dataframe(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    clean_rows = [
        (n, text(n, 60 + n, language), language)
        for n in range(200)
        for language in [["aa", "bb"][n % 2]]
    ]
    retained_rows = [
        *clean_rows[1:],
        (500, *clean_rows[0][1:]),
        (None, text(600), None),
        (501, text(601, 50_000), "aa"),
    ]
    dropped_by_stage = {
        "language_id": [
            (300, None, "aa"),
            (301, "", None),
            (302, "1 2 3", "aa"),
            (303, text(1, 80, "cc"), None),
        ],
        "exact_dedup": [clean_rows[0], clean_rows[1]],
        "near_dedup": [(304, edited(clean_rows[198][1], 0, 2), "aa")],
        "decontamination": [(305, f"{text(700)} {benchmark_text}", "aa")],
    }
    rows = retained_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    docs = input_df = documents(spark, rows, "doc_id bigint, text string, lang string")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = checkpoint_to_parquet(stage(spark, docs, str(tmp_path)), name)
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert docs.dtypes == input_df.dtypes and collect_sorted_tuples(
            docs, "doc_id", "text", "lang"
        ) == in_order(rows), name
    assert set(collect_sorted_tuples(pack(spark, docs, str(tmp_path)), "doc_id")) == {
        row[:1] for row in retained_rows
    }


def test_pipeline_handles_empty_input(spark, datasets):
    assert corpus_pipeline.run(spark, datasets["empty"]).isEmpty()
