"""Helpers for generating small synthetic test corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi na pu ri sa te vo".split(),
    "bb": "sch ung ber keit lich ge zu ß ö".split(),
    "cc": "ква жу ми ло пра сте вы".split(),
    "dd": "xq wj yq qx jw xx".split(),
}

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = "_rank _result _unwanted _repeated _lane bucket digest group id kept key label node row row_key score size".split()


def words(seed: int, num_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int = 80, language: str = "aa") -> str:
    return " ".join(words(seed, num_words, language))


def edited(original: str, seed: int, num_edits: int) -> str:
    """Return `original` with `num_edits` randomly chosen words replaced."""
    tokens = original.split()
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    extra_columns = dict.fromkeys([*CLASHING_NAMES, "dotted.name"], lit("extra"))
    return make_dataframe(spark, rows, schema).withColumns(extra_columns).coalesce(3)


def in_order(rows) -> list[tuple]:
    """Sort rows in the same order as `tests.builders.collect_sorted_tuples`."""
    return sorted(rows, key=repr)
