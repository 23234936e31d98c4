"""Run the corpus operators with their production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size, unhex

from policyloom.llm import archive, decontamination, language, toxicity
from policyloom.llm.documents import encode_utf8
from policyloom.llm.exact_dedup import find_duplicates
from policyloom.llm.minhash import MinHashConfig
from policyloom.llm.near_dedup import find_near_duplicates
from policyloom.llm.packing import pack_documents
from policyloom.llm.sharding import assign_shards
from policyloom.llm.suffix_dedup import remove_duplicate_substrings
from policyloom.llm.tokens import Tokenizer
from policyloom.llm.url_filter import apply_url_rules
from policyloom.plans.dataset import REFRESH_TIMESTAMP, Dataset
from policyloom.scratch import create_scratch_folder

URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""

SHARDS = 24
# Per-row storage overhead in a shard, in addition to the text.
ROW_OVERHEAD_BYTES = 8


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the document id hashes to `fold` out of `num_folds`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with 20% of the labels held out."""
    tables = Dataset(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    docs = tables["documents"]
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_lexicon(docs, tables["labels"].filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "terms"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, read the records back, and list the pages they contain."""
    archive_dir = create_scratch_folder(spark, "archive")
    archive.archive_pages(
        Dataset(spark, data_dir)["pages"], archive_dir, captured_at=REFRESH_TIMESTAMP
    )
    return archive.list_pages(archive.read_records(spark, archive_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    return apply_url_rules(Dataset(spark, data_dir)["pages"], spark.sql(URL_RULES))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in packed training sequences of 512 to 8,192 tokens."""
    return pack_documents(Dataset(spark, data_dir)["documents"], Tokenizer.load()).drop(
        "row_key"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the maximum id and the size of its exact-duplicate group."""
    return find_duplicates(Dataset(spark, data_dir)["documents"]).drop("row_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using models fitted with 25% of the documents held out."""
    docs = Dataset(spark, data_dir)["documents"]
    is_held_out = _in_fold(2, 4)
    scored_df = language.identify_language(
        docs, language.fit_language_models(docs.filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of 50 bytes or more that occur in an earlier document."""
    return remove_duplicate_substrings(
        Dataset(spark, data_dir)["documents"], min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its near-duplicate cluster (Jaccard >= 0.85 on three-word shingles)."""
    minhash_config = MinHashConfig(threshold=0.85, shingle_words=3)
    return find_near_duplicates(
        Dataset(spark, data_dir)["documents"], minhash_config
    ).drop("row_key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains, either verbatim or paraphrased."""
    tables = Dataset(spark, data_dir)
    return decontamination.flag_contaminated(tables["documents"], tables["benchmark"])


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents in id order to 24 shards of nearly equal byte size, co-locating identical texts."""
    text_bytes = encode_utf8("text")
    doc_stats_df = Dataset(spark, data_dir)["documents"].select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
    )
    sharded_df = assign_shards(
        doc_stats_df, SHARDS, size=col("size"), order=col("doc_id"), group=col("digest")
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )
