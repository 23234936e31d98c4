import re
from pathlib import Path

from policyloom.cli import main
from policyloom.plans.catalog import all_plans
from policyloom.sources.table import Table
from tests.builders import (
    make_document,
    make_dataframe,
    write_landing_file,
    make_text,
    collect_sorted_tuples,
)


def test_end_to_end_from_ingestion_to_answers(spark, locations, tmp_path, capsys):
    def run_cli(command: str, *args: str) -> int:
        return main([command, str(tmp_path), *args], spark)

    assert run_cli("ask", "--question", "hotel") == 1
    assert "There is no table" in capsys.readouterr().err

    write_landing_file(
        locations,
        "1.json",
        [
            make_document("hotel.txt", make_text("hotel")),
            make_document("leave.txt", make_text("leave")),
        ],
    )
    assert (
        run_cli("refresh")
        == run_cli("index", "build")
        == run_cli("index", "check")
        == 0
    )
    write_landing_file(
        locations,
        "2.json",
        [
            make_document("hotel.txt", None),
            make_document("meals.txt", make_text("meals")),
        ],
    )
    assert (run_cli("refresh"), run_cli("index", "check")) == (0, 1)
    assert run_cli("ask", "--question", "hotel hotel leave", "--num-results", "1") == 0
    assert "(leave.txt)" in capsys.readouterr().out
    assert (
        run_cli("index", "sync") == run_cli("compact") == run_cli("index", "check") == 0
    )

    for search_flags in ([], ["--exact"]):
        assert (
            run_cli("ask", "--question", "Meals?", "--num-results", "1", *search_flags)
            == 0
        )
        assert (
            "(meals.txt)\n\nSources:\n- source_file=meals.txt, category=hr"
            in capsys.readouterr().out
        )

    questions_path = str(tmp_path / "asked")
    rows = [(1, "leave", None, None), (2, "???", None, 2)]
    make_dataframe(
        spark,
        rows,
        "question_id bigint, question string, preset string, num_results int",
    ).write.parquet(questions_path)
    assert (
        run_cli("answer", questions_path),
        run_cli("smoke-test", questions_path),
    ) == (0, 1)
    assert collect_sorted_tuples(
        Table(spark, locations.answers).read(), "question_id", "status"
    ) == [(1, "ok"), (2, "no_hits")]


def test_changing_embedding_model_requires_replace_model_flag(
    spark, locations, tmp_path, capsys
):
    refresh_args = ["refresh", str(tmp_path), "--schema", "changing_models"]
    write_landing_file(
        locations, "1.json", make_document("hotel.txt", make_text("hotel"))
    )
    assert (
        main([*refresh_args, "--dimensions", "8"], spark),
        main(refresh_args, spark),
    ) == (0, 1)
    assert "--replace-model" in capsys.readouterr().err
    assert collect_sorted_tuples(
        spark.table("changing_models.gold"), "embedding_model"
    ) == [("hash-8",)]
    assert main([*refresh_args, "--replace-model"], spark) == 0
    assert collect_sorted_tuples(
        Table(spark, locations.gold).read(), "embedding_model"
    ) == [("hash-256",)]


def test_plan_command_writes_output(spark, datasets, tmp_path):
    assert (
        main(
            [
                "plan",
                "layer_summary",
                datasets["awkward"],
                "--output",
                str(tmp_path / "result"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_docs_list_all_plans():
    guide = (Path(__file__).parent.parent / "docs" / "plans.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \| [A-Z].*\. \|$", guide, re.MULTILINE)) == set(
        all_plans()
    )
