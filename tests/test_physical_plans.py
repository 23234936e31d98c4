"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from policyloom.jobs.silver import refresh_silver, silver_table
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators.history import get_live_chunks
from policyloom.operators.worklist import stale_documents
from policyloom.plans import history, search, service_logs
from policyloom.plans.dataset import Dataset
from policyloom.search.exact import make_embedding_decoder, exact_search
from policyloom.search.ranking import Ranking, with_num_results
from tests.builders import day, deliveries, make_text


@pytest.fixture
def explain(spark, capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


@pytest.mark.parametrize(
    "plan", [history.chunk_documents, service_logs.parse_answer_replies]
)
def test_chunking_and_response_parsing_use_no_python_udfs(
    spark, datasets, explain, plan
):
    assert not re.search(
        "Python|Arrow|Pandas", explain(plan(spark, datasets["awkward"]))
    )


def test_change_detection_reads_no_vectors_and_shuffles_no_text(
    spark, datasets, explain
):
    dataset = Dataset(spark, datasets["awkward"])
    plan = explain(
        stale_documents(
            get_live_chunks(dataset["chunk_history"]), dataset["chunk_embeddings"]
        )
    )
    assert "embedding:" not in plan
    assert "record_id" in shuffled_columns(plan) and "chunk" not in shuffled_columns(
        plan
    )
    assert "content" not in shuffled_columns(
        explain(history.changed_documents(spark, datasets["awkward"]))
    )


def test_timestamp_filters_are_pushed_down(spark, datasets, explain):
    for plan in (history.chunks_as_of, history.silver_change_feed):
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(valid_from",
            explain(plan(spark, datasets["awkward"])),
        )


def test_live_chunks_scan_prunes_historical_partitions(spark, locations, explain):
    silver = silver_table(spark, locations.silver)
    refresh_silver(deliveries(spark, ("a", make_text("alpha"), 1)), silver, day(1))
    assert re.search(
        r"PartitionFilters: .*is_current", explain(get_live_chunks(silver.read()))
    )


def test_exact_search_uses_no_joins_and_shuffles_no_vectors_or_text(
    spark, datasets, explain
):
    dataset = Dataset(spark, datasets["awkward"])
    embedder = HashingEmbedder(64)
    chunks_df = dataset["chunk_history"].select("chunk_key", "chunk")
    decoder = make_embedding_decoder("chunk", embedder, 9)
    plan = explain(
        exact_search(
            with_num_results(dataset["suite_questions"], 3),
            chunks_df,
            Ranking(64),
            decoder,
        )
    )
    assert (
        "WindowGroupLimit" in plan
        and "Join" not in plan
        and not {"embedding", "chunk"} & shuffled_columns(plan)
    )


def test_shuffles_vectors_only_for_duplicate_keys(spark, datasets, explain):
    plan_tree = explain(
        Dataset(spark, datasets["awkward"]).searchable(in_place=True)
    ).partition("\n\n")[0]
    assert (
        plan_tree.count(" Exchange") == 1
        and "LeftSemi" in plan_tree.partition(" Exchange")[2]
    )


def test_shuffles_text_only_for_search_hits(spark, datasets, explain):
    plan_tree = explain(search.search_top_k(spark, datasets["awkward"])).partition(
        "\n\n"
    )[0]
    assert "LeftSemi" in plan_tree.partition(" Exchange")[2]


def test_response_json_is_parsed_once(spark, datasets, explain):
    assert (
        explain(service_logs.answer_verdicts(spark, datasets["awkward"])).count(
            "parseJson"
        )
        == 1
    )
