import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from policyloom.operators import skew
from tests.builders import make_dataframe, collect_sorted_tuples


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where about a third of the rows have key 0 and some have a null key."""
    return spark.range(900).select(
        "id",
        expr("CASE WHEN id % 3 = 0 THEN 0 ELSE nullif(id % 50, 7) END").alias("key"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_lookup_join_matches_plain_join(spark, lopsided, how, first_key):
    lookup_df = spark.range(first_key, 30).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.lookup_join(
        lopsided, lookup_df, "key", how, ["id"], rows_per_lane=40
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        lopsided.join(lookup_df, "key", how)
    )


def test_hot_keys_over_the_limit_are_still_joined(spark, lopsided, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 3)
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.lookup_join(
        lopsided, lookup_df, "key", "inner", ["id"], rows_per_lane=2
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        lopsided.join(lookup_df, "key")
    )


@pytest.mark.parametrize("instants", [1, 60])
@pytest.mark.parametrize("then_by", [[], ["id"]])
def test_running_aggregates_match_single_window_per_key(spark, instants, then_by):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(instants)
    values = [rng.choice([None, rng.randint(0, 999)]) for _ in range(200)]
    rows = [
        (n, rng.choice("aaab"), rng.randrange(instants) - 30, value)
        for n, value in enumerate(values)
    ]
    events_df = make_dataframe(
        no_coalesce_spark, rows, "id int, key string, at bigint, value int"
    )
    window = Window.partitionBy("key").orderBy("at", *then_by)
    preceding_window = (window.rowsBetween if then_by else window.rangeBetween)(
        Window.unboundedPreceding, -1
    )
    actual_df = skew.with_running_aggregates(
        events_df, "key", col("at"), {"peak": col("value")}, "before", then_by
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        events_df.select(
            "*",
            F.max("value").over(preceding_window),
            count("*").over(preceding_window),
        )
    )


def test_key_range_filter_excludes_gaps_between_keys(spark):
    keys_df = make_dataframe(spark, [(-5,), (3,), (4,), (9_000,)], "id bigint")
    filtered_df = spark.range(-10, 10_000).filter(
        skew.build_key_range_filter(keys_df, "id", -5, 9_000)
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(keys_df)


def test_latest_per_key_applies_window_group_limit_before_shuffle(lopsided, capsys):
    skew.latest_per_key(lopsided, ["key"], ["id"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
