"""Command-line interface. A job exits with status 1 if any check fails; `plan` only reports failed checks."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from policyloom.errors import ConcurrentWriteError, UnansweredError
from policyloom.jobs.ask import (
    SMOKE_TEST_TOP_K,
    Assistant,
    build_gold_search,
    search_index,
    build_single_query_search,
)
from policyloom.jobs.bronze import BRONZE_ORDER
from policyloom.jobs.compaction import compact
from policyloom.jobs.gold import GOLD_ORDER
from policyloom.jobs.index import IndexLayout, VectorIndex, check_readiness
from policyloom.jobs.locations import Locations
from policyloom.jobs.refresh import refresh
from policyloom.jobs.silver import SILVER_ORDER
from policyloom.models.answerers import ExtractiveAnswerer
from policyloom.models.embedders import Embedder, HashingEmbedder
from policyloom.models.hosted import Endpoint, HostedAnswerer, HostedEmbedder
from policyloom.operators.answering import Search
from policyloom.operators.quality import enforce
from policyloom.operators.questions import DEFAULT_PRESET, DEFAULT_NUM_RESULTS
from policyloom.plans.catalog import all_plans
from policyloom.search.cells import (
    DEFAULT_CELL_OPTIONS,
    WORD_COUNT_CELL_OPTIONS,
    CellOptions,
)
from policyloom.session import get_session
from policyloom.sources.catalog import TableName
from policyloom.sources.table import Table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("policyloom").setLevel(logging.INFO)
    try:
        options.run(spark or get_session(), options)
    except (
        ValueError,
        FileNotFoundError,
        ConcurrentWriteError,
        UnansweredError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new files, merge the chunk history and embed what changed."""
    locations = _resolve_locations(options)
    embedder = _build_embedder(options)
    if not options.replace_model and (
        other_model := _find_other_model(Table(spark, locations.gold), embedder)
    ):
        raise ValueError(
            f"Gold holds vectors of {other_model}; give --replace-model to redo them with {embedder.name}"
        )
    refresh(
        spark,
        replace(locations, landing=options.landing or locations.landing),
        embedder,
        environment=options.environment,
        batch_size=options.batch_size,
        prune=not options.keep_withdrawn,
        replace_other_models=options.replace_model,
        reuse_vectors=options.reuse_vectors,
    )


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the vector index, sync it with Gold, or check that it is ready."""
    locations = _resolve_locations(options)
    gold = Table(spark, locations.gold)
    index = VectorIndex(spark, locations.index)
    if options.action == "build":
        index.build(
            gold.read(),
            options.dimensions,
            IndexLayout(_get_cell_options(options), with_text=True),
        )
    if options.action == "check":
        _, check = check_readiness(gold.read(), index.read(), index.dimensions)
        enforce([check])
    else:
        index.catch_up(gold)


def _run_ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer one question and list its sources."""
    answer_df = _build_assistant(spark, options, one_question=True).answer_one(
        _load_presets(spark, options),
        options.question,
        options.preset,
        options.num_results,
    )
    print(
        "{question}\n\n{answer}\n\nSources:\n{sources}".format(
            **answer_df.first().asDict()
        )
    )


def _run_answer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a Parquet table of requests and append the answers to the answers table."""
    answers_df = _build_assistant(spark, options).answer_requests(
        spark.read.parquet(options.requests), _load_presets(spark, options)
    )
    print(
        f"Answers are in {Table(spark, _resolve_locations(options).answers).append(answers_df).path}"
    )


def _run_smoke_test(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a Parquet table of test questions, and fail if any of them fails."""
    suite_df = spark.read.parquet(options.suite)
    report = _build_assistant(spark, options).run_suite(suite_df, options.num_results)
    report.answers.filter("error_text IS NOT NULL").select(
        "question_id", "question", "error_text"
    ).show(truncate=80)
    enforce([report.check])


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of Bronze, Silver, Gold and the index."""
    locations = _resolve_locations(options)
    compact(Table(spark, locations.bronze), BRONZE_ORDER)
    compact(Table(spark, locations.silver), SILVER_ORDER)
    compact(Table(spark, locations.gold), GOLD_ORDER)
    if (index := VectorIndex(spark, locations.index)).entries.exists:
        index.compact()


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job or report over a folder of tables."""
    result_df = all_plans()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _resolve_locations(options: argparse.Namespace) -> Locations:
    layers = ("bronze", "silver", "gold") if options.schema else ()
    return Locations.under(
        options.root,
        **{layer: TableName(options.schema, layer, options.root) for layer in layers},
    )


def _get_cell_options(options: argparse.Namespace) -> CellOptions:
    return (
        DEFAULT_CELL_OPTIONS if options.embedding_endpoint else WORD_COUNT_CELL_OPTIONS
    )


def _find_other_model(gold: Table, embedder: Embedder) -> str | None:
    """Return the name of any model in Gold other than `embedder`. Parquet statistics skip non-matching data."""
    if not gold.exists:
        return None
    row = (
        gold.read()
        .filter(col("embedding_model") != embedder.name)
        .select("embedding_model")
        .first()
    )
    return row and row.embedding_model


def _build_embedder(options: argparse.Namespace) -> Embedder:
    if not options.embedding_endpoint:
        return HashingEmbedder(options.dimensions)
    model, url = options.embedding_endpoint
    return HostedEmbedder(
        model,
        options.dimensions,
        Endpoint(url, options.token_variable),
        options.concurrency,
    )


def _build_search(
    spark: SparkSession, options: argparse.Namespace, one_question: bool
) -> Search:
    locations = _resolve_locations(options)
    embedder = _build_embedder(options)
    gold = Table(spark, locations.gold)
    index = VectorIndex(spark, locations.index)
    # Vectors from other models are in a different embedding space, so similarity to the query is meaningless.
    gold_df = gold.read().filter(col("embedding_model") == embedder.name)
    if options.exact or not index.entries.exists:
        return build_gold_search(
            gold_df, options.dimensions, options.exact, _get_cell_options(options)
        )
    can_use_index_only = (
        one_question
        and not options.probes
        and "chunk" in index.columns
        and index.mirrors(gold)
    )
    if can_use_index_only and not _find_other_model(gold, embedder):
        return build_single_query_search(index)
    return search_index(index, gold_df, options.probes)


def _build_assistant(
    spark: SparkSession, options: argparse.Namespace, one_question: bool = False
) -> Assistant:
    search = _build_search(spark, options, one_question)
    embedder = _build_embedder(options)
    model = ExtractiveAnswerer()
    if options.chat_endpoint:
        name, url = options.chat_endpoint
        model = HostedAnswerer(
            name, Endpoint(url, options.token_variable), options.concurrency
        )
    return Assistant(search, options.dimensions, model, embedder, options.batch_size)


def _load_presets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.presets:
        return spark.read.parquet(options.presets)
    return spark.createDataFrame([], "preset string, question string")


def _build_parser() -> argparse.ArgumentParser:
    storage_parser = argparse.ArgumentParser(add_help=False)
    storage_parser.add_argument("root", help="the folder that holds the tables")
    storage_parser.add_argument(
        "--schema",
        help="also keep the layers in the catalog, as SCHEMA.bronze, .silver and .gold",
    )

    embed_parser = argparse.ArgumentParser(add_help=False, parents=[storage_parser])
    embed_parser.add_argument(
        "--dimensions",
        type=int,
        default=256,
        help="length of a vector (default: %(default)s)",
    )
    embed_parser.add_argument(
        "--embedding-endpoint",
        nargs=2,
        metavar=("MODEL", "URL"),
        help="default: hashed words",
    )
    embed_parser.add_argument(
        "--batch-size",
        type=int,
        default=1,
        help="texts per embedding call (default: %(default)s)",
    )
    embed_parser.add_argument(
        "--concurrency",
        type=int,
        help="the most calls to an endpoint in flight at once",
    )
    embed_parser.add_argument(
        "--token-variable",
        help="the executors' environment variable that holds a bearer token",
    )

    query_parser = argparse.ArgumentParser(add_help=False, parents=[embed_parser])
    query_parser.add_argument(
        "--chat-endpoint",
        nargs=2,
        metavar=("MODEL", "URL"),
        help="default: quote the best passage",
    )
    query_parser.add_argument(
        "--exact",
        action="store_true",
        help="compare with every vector in place of using an index",
    )
    query_parser.add_argument(
        "--probes",
        type=int,
        help="cells of the stored index per question (default: as it was built)",
    )
    query_parser.add_argument(
        "--presets", help="a Parquet table of preset and question"
    )

    parser = argparse.ArgumentParser(
        prog="policyloom", description="Prepare policy documents and answer questions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(parents),
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh, embed_parser)
    refresh_parser.add_argument(
        "--landing", help="the folder where JSON files arrive (default: ROOT/landing)"
    )
    refresh_parser.add_argument("--environment", default="dev")
    refresh_parser.add_argument(
        "--keep-withdrawn",
        action="store_true",
        help="leave withdrawn documents' vectors in Gold",
    )
    refresh_parser.add_argument(
        "--replace-model",
        action="store_true",
        help="embed another model's documents again",
    )
    refresh_parser.add_argument(
        "--reuse-vectors",
        action="store_true",
        help="do not embed text that Gold holds already",
    )

    add_command("index", _index, embed_parser).add_argument(
        "action", choices=["build", "sync", "check"]
    )

    ask_parser = add_command("ask", _run_ask, query_parser)
    ask_parser.add_argument("--question", default="")
    ask_parser.add_argument(
        "--preset", default=DEFAULT_PRESET, help="used if the question is empty"
    )
    ask_parser.add_argument("--num-results", type=int, default=DEFAULT_NUM_RESULTS)

    add_command("answer", _run_answer, query_parser).add_argument(
        "requests", help="question_id, question, preset and num_results"
    )

    smoke_test_parser = add_command("smoke-test", _run_smoke_test, query_parser)
    smoke_test_parser.add_argument("suite", help="question_id and question")
    smoke_test_parser.add_argument("--num-results", type=int, default=SMOKE_TEST_TOP_K)

    add_command("compact", _run_compact, storage_parser)

    plan_parser = add_command("plan", _run_plan)
    plan_parser.add_argument(
        "name", choices=sorted(all_plans()), metavar="name", help="one of: %(choices)s"
    )
    plan_parser.add_argument("data_dir")
    plan_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    return parser
