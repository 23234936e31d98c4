"""Near-duplicate document detection with MinHash LSH.

1. Compute a b-bit MinHash signature and band keys for each text, then deduplicate identical texts.
2. Compare the signatures of texts that share a band, and group the candidate pairs into clusters.
3. Compare full shingle sets within each cluster, and group the verified pairs into connected components.

Boilerplate can put many texts in one band or cluster even though they are not near duplicates. In that case, counting
each text's unshared shingles identifies, in linear time, texts that cannot match and can be pruned before comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
    zeroifnull,
)

from policyloom.llm.components import find_similar_components
from policyloom.llm.documents import (
    select_kept_rows,
    select_keyed_texts,
    with_text_columns,
)
from policyloom.llm.minhash import MinHashConfig
from policyloom.operators.skew import lookup_join, prefilter_by_key_hash, top_n_per_key
from policyloom.scratch import (
    Counted,
    checkpoint,
    checkpoint_and_count,
    checkpoint_to_parquet,
)

# Target block size, in texts and in bytes of text. Each task compares at most two blocks.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 2 * 2**20

DEFAULT_MINHASH_CONFIG = MinHashConfig()


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    block_texts: int = BLOCK_TEXTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id`, `kept` and `row_key` for each input row.

    `component_id` is the minimum id in a connected component of near duplicates, and that document is marked `kept`.
    Null, empty and blank texts never match. A null id is kept only if its component has no other id. Duplicate rows
    get the same result, while rows that share only an id are evaluated separately. Other columns are ignored, and
    empty input produces empty output. `block_texts` affects performance only, not the result.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    hashed = texts.withColumns(
        {"digest": unhex(sha2("text", 256)), "size": length("text")}
    )
    sketch_schema = "n_shingles bigint, signature binary, bands array<bigint>"
    sketched = with_text_columns(hashed, "text", sketch_schema, lambda: config.sketch)
    sketches = checkpoint_to_parquet(sketched.drop("text"), "sketches")
    deduplicated = top_n_per_key(
        sketches.filter("n_shingles > 0"), ["digest"], ["row_key"], 1
    ).drop("_rank")
    nodes = checkpoint_to_parquet(
        deduplicated.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )

    def fetch_texts(selected: Counted) -> DataFrame:
        prefiltered = prefilter_by_key_hash(
            texts.drop("id"), selected, "row_key"
        ).dropDuplicates(["row_key"])
        return prefiltered.join(selected.rows, "row_key").select(
            "node", col("text").alias("payload")
        )

    def compute_pruning_scores(node_ids: DataFrame) -> DataFrame:
        selected = checkpoint_and_count(
            nodes.join(node_ids, "node").select("node", "row_key", "n_shingles")
        )
        shingle_counts = selected.rows.join(
            _count_unshared_shingles(fetch_texts(selected), config), "node", "left"
        )
        score = config.remoteness(col("n_shingles"), zeroifnull("private"))
        return shingle_counts.select("node", score.alias("remoteness"))

    band_members = nodes.select(
        explode("bands").alias("group"), "node", lit(1 / block_texts).alias("weight")
    )
    signatures = nodes.select("node", col("signature").alias("payload"))
    clusters = find_similar_components(
        band_members, signatures, config.likely, compute_pruning_scores
    )

    weight = least(
        greatest(col("size") / BLOCK_BYTES, lit(1 / block_texts)), lit(0.5)
    ).alias("weight")
    candidates = checkpoint_and_count(
        nodes.join(clusters, "node").select(
            col("label").alias("group"), "node", weight, "row_key", "id"
        )
    )
    cluster_members = candidates.rows.select("group", "node", "weight")
    components = find_similar_components(
        cluster_members,
        checkpoint_to_parquet(fetch_texts(candidates), "suspects"),
        config.confirmed,
        compute_pruning_scores,
    )

    component_members = checkpoint(
        components.join(candidates.rows, "node").select("node", "label", "id")
    )
    min_ids = component_members.groupBy("label").agg(F.min("id").alias("first"))
    min_id_by_node = lookup_join(
        component_members.drop("id"), min_ids, "label", "inner", ["node"]
    )
    min_id_by_digest = nodes.join(min_id_by_node, "node", "left").select(
        "digest", coalesce("first", "id").alias("first")
    )
    joined = lookup_join(sketches, min_id_by_digest, "digest", "left", ["id"])
    result = joined.withColumn("component_id", coalesce("first", "id"))
    is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
    return result.select(
        col("id").alias(id_col), "n_shingles", "component_id", is_kept, "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the full rows of `docs` that `find_near_duplicates` marks as kept, deduplicating repeated rows."""
    return select_kept_rows(
        docs,
        find_near_duplicates(docs, config, id_col=id_col, text_col=text_col),
        id_col,
        text_col,
    )


def _count_unshared_shingles(payloads: DataFrame, config: MinHashConfig) -> DataFrame:
    """Count the shingles unique to each `node` as `private`. Nodes with none are omitted."""
    hashed = with_text_columns(
        payloads, "payload", "shingles array<bigint>", lambda: config.hashed_shingles
    )
    by_shingle = hashed.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    return unshared.groupBy("node").agg(count("*").alias("private"))
