"""Check that every plan with an exact result matches its DuckDB reference query."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from policyloom.errors import UnansweredError
from policyloom.plans.catalog import all_plans
from tests.compare import assert_same_rows, run_sql

PLANS = all_plans()
EMPTY = pytest.param("empty", marks=pytest.mark.thorough)


def get_reference_sql(name: str) -> str | None:
    sql_module = f"{PLANS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(sql_module), name.upper(), None)
        if importlib.util.find_spec(sql_module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected case. Plans run concurrently because small tables leave most cores idle."""

    def run_plan(name: str, dataset: str):
        return PLANS[name](spark, datasets[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_plan, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", EMPTY])
@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql(results, datasets, name, dataset):
    if (name, dataset) == ("ask_one_question", "empty"):
        assert isinstance(results[name, dataset].exception(), UnansweredError)
    else:
        assert_same_rows(
            results[name, dataset].result(),
            run_sql(get_reference_sql(name), datasets[dataset]),
        )


@pytest.mark.parametrize("dataset", [EMPTY])
@pytest.mark.parametrize(
    "name", [name for name in PLANS if not get_reference_sql(name)]
)
def test_plan_without_reference_sql_handles_empty_tables(results, name, dataset):
    rows = results[name, dataset].result().to_pylist()
    if name == "index_recall_curve":
        assert [list(row.values())[1:] for row in rows] == [[0, 0, None, None]] * 5
    else:
        assert rows == []
