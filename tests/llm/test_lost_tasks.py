"""Tests that simulate executor loss by killing tasks partway through writing to shared files."""

import os

from pyspark import TaskContext

from policyloom.llm import bwt, exact_dedup
from policyloom.llm.suffix_dedup import remove_duplicate_substrings
from tests.builders import collect_sorted_tuples
from tests.llm import test_exact_dedup, test_suffix_dedup
from tests.llm.corpus import documents, text

ROWS = [(n, f"{text(n % 4, 30)} {text(n % 6, 30)}") for n in range(30)]


def fail_first_attempt(func):
    def wrapper(*args):
        result = func(*args)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return result

    return wrapper


def test_task_retry_recovers_from_partially_built_bwt(spark, monkeypatch):
    monkeypatch.setattr(bwt, "_extend", fail_first_attempt(bwt._extend))
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, ROWS))
    ) == test_suffix_dedup.brute_force(ROWS, 50)


def test_bucket_write_is_idempotent_on_task_retry(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_chain", fail_first_attempt(exact_dedup._chain))
    result = exact_dedup.find_duplicates(documents(spark, ROWS))
    assert collect_sorted_tuples(
        result, *test_exact_dedup.COLUMNS
    ) == test_exact_dedup.brute_force_dedup(ROWS)
