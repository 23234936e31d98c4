"""Tests for URL filtering rules. The URLs are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import col

from policyloom.llm.ordered import search_sorted, prefix_join
from policyloom.llm.url_filter import apply_url_rules
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import documents, in_order

PAGE_SCHEMA = "page_id bigint, url string, host string"
RULE_SCHEMA = "host string, path string, verdict string"


def brute_force_filter(
    pages: list[tuple], rules: list[tuple], default: str
) -> list[tuple]:
    expected = []
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host = host_and_path.partition("/")[0]
        host, path = host.encode().lower().decode(), host_and_path[len(host) :]
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in (
                ((h or "").lower(), p or "", v) for h, p, v in rules if v
            )
            if (not domain or f".{host}".endswith(f".{domain}"))
            and path.startswith(prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, default))[-2:])
        )
    return in_order(expected)


def test_search_sorted_matches_bisect_right(spark):
    result_df = spark.range(-2, 9).select(
        "id", search_sorted(col("id"), [-1, 2, 2, 3, 7]), search_sorted(col("id"), [])
    )
    assert collect_sorted_tuples(result_df) == in_order(
        (n, sum(bound <= n for bound in (-1, 2, 2, 3, 7)), 0) for n in range(-2, 9)
    )


def test_prefix_join_finds_all_matches_across_partitions(spark):
    rng = random.Random(0)
    keys, prefixes = (
        {"".join(rng.choices("abé", k=rng.randint(0, max_length))) for _ in range(900)}
        for max_length in (8, 4)
    )
    keys_df = make_dataframe(
        spark, [(key, key) for key in keys], "key string, point string"
    )
    joined_df = prefix_join(
        keys_df,
        make_dataframe(
            spark, [(key, key) for key in prefixes], "key string, value string"
        ),
    )
    assert collect_sorted_tuples(joined_df) == in_order(
        (key, prefix) for key in keys for prefix in prefixes if key.startswith(prefix)
    )


def test_longest_matching_rule_takes_precedence(spark, capsys):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("a.example.net", "/", "block"),
    ]
    urls = [
        "https://WWW.Example.NET/en/x?q=/de/#top",
        "https://example.net/EN/",
        "https://badexample.net/en/",
        "https://example.net",
        "https://example.net:80/en/",
        "https://a.example.net/en/",
        "x://example.net?u=http://example.net/en/",
        "example.net/en/",
        None,
    ]
    result_df = apply_url_rules(
        documents(spark, list(enumerate(urls)), PAGE_SCHEMA),
        make_dataframe(spark, rules, RULE_SCHEMA),
    )
    assert collect_sorted_tuples(result_df) == [
        (0, "www.example.net", "/en/x", "example.net/en/", "allow"),
        (1, "example.net", "/EN/", "net/", "block"),
        (2, "badexample.net", "/en/", "net/", "block"),
        (3, "example.net", "", None, "allow"),
        (4, "example.net:80", "/en/", None, "allow"),
        (5, "a.example.net", "/en/", "example.net/en/", "allow"),
        (6, "example.net", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
    ]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_many_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "a-b", "é", ""], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/\n"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_host_and_path(3, 2), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [(None, "/xy/x", "block"), ("b", None, "allow"), ("a", "/x", None)]
    rules += [("a", "/x#a", "block"), ("a?", "", "block")]
    pages = [
        (
            n,
            (
                "http://{}{}".format(*generate_host_and_path(4, 3))
                if n % 3
                else "http://a.b/x"
            ),
        )
        for n in range(900)
    ]
    pages += [
        (None, "http://a/"),
        (1, "://"),
        (1, "://"),
        (2, ""),
        (3, "http://É.a/" + "x" * 1_000_000),
    ]
    result_df = apply_url_rules(
        documents(spark, pages, PAGE_SCHEMA),
        make_dataframe(spark, rules, RULE_SCHEMA),
        default="review",
    )
    assert collect_sorted_tuples(result_df) == brute_force_filter(
        pages, rules, "review"
    )


@pytest.mark.parametrize(
    ("pages", "rules"), [([], [("a", "/", "block")]), ([(1, "http://a/")], [])]
)
def test_handles_empty_pages_or_rules(spark, pages, rules):
    result_df = apply_url_rules(
        make_dataframe(spark, pages, PAGE_SCHEMA),
        make_dataframe(spark, rules, RULE_SCHEMA),
    )
    assert collect_sorted_tuples(result_df) == brute_force_filter(pages, rules, "allow")
