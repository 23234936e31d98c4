"""URL filtering against a host and path rule table of any size, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
)

from policyloom.llm.ordered import prefix_join
from policyloom.operators.skew import lookup_join
from policyloom.scratch import checkpoint

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, best matching `rule` (if any) and `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path; an empty or null host or path is a wildcard. Precedence goes to the longest
    rule, then the longest host, then `block` over `allow`. Rules with a null verdict are ignored.
    Unmatched URLs get `default`. A null URL, or one without `://`, has an empty host and path.
    Null and duplicate ids are passed through unchanged, and other columns are ignored.

    Matching uses two sort-based prefix joins, so neither side is broadcast: the first matches each distinct
    host to rule hosts, and the second matches each distinct address to rule paths within those hosts.
    """
    url = coalesce(col(url_col), lit(""))
    parsed = pages.select(
        col(id_col).alias("id"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("address", concat("host", "path"))
    addresses = checkpoint(
        parsed.groupBy("host", "path").agg(count("*").alias("pages"))
    )
    matches = _match_rules(addresses, _normalize_rules(rules))
    best_matches = checkpoint(
        matches.groupBy("point.address", "point.pages").agg(
            F.max("value").alias("winner")
        )
    )
    joined = lookup_join(
        parsed, best_matches, "address", "left", ["id"], counted_in="pages"
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return joined.select(
        col("id").alias(id_col), "host", "path", "winner.rule", verdict
    )


def reverse_host_key(host: Column) -> Column:
    """Convert `www.example.com` to `com.example.www.`, so a key prefix-matches only its domain and subdomains."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per distinct rule with its `domain` key, `path`, and a `value` struct that sorts by precedence."""
    host, path = (coalesce(name, lit("")) for name in ("host", "path"))
    normalized = rules.select(
        _ascii_lower(host).alias("host"), path.alias("path"), "verdict"
    )
    rule = concat("host", "path")
    # These characters never appear in a parsed host or path, so they are safe to use as key delimiters.
    valid_rules = normalized.filter(col("verdict").isNotNull() & ~rule.rlike("[?#]"))
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    value = struct(
        length(rule).alias("length"),
        length("host").alias("reach"),
        rule.alias("rule"),
        "verdict",
    )
    domain = when(col("host") == "", "").otherwise(reverse_host_key(col("host")))
    return deduplicated.select(domain.alias("domain"), "path", value.alias("value"))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each address, as `point`, to the `value` of every matching rule."""
    hosts = addresses.groupBy("host").agg(count("*").alias("addresses"))
    matches = prefix_join(
        hosts.select(
            reverse_host_key(col("host")).alias("key"),
            struct("host", "addresses").alias("point"),
        ),
        rules.select(
            col("domain").alias("key"), col("domain").alias("value")
        ).distinct(),
    )
    # The collected lists are bounded: a host matches at most one domain per DNS label.
    domains = checkpoint(
        matches.groupBy("point.host", "point.addresses").agg(
            collect_list("value").alias("domains")
        )
    )
    candidates = lookup_join(
        addresses, domains, "host", "inner", ["path"], counted_in="addresses"
    )
    join_key = concat("domain", lit("?"), "path")
    probes = candidates.withColumn("domain", explode("domains")).select(
        concat(join_key, lit("#"), "host").alias("key"),
        struct(concat("host", "path").alias("address"), "pages").alias("point"),
    )
    return prefix_join(probes, rules.select(join_key.alias("key"), "value"))
