"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory, and processes the full output of
the previous stage. All but the last return complete rows of `docs`, including any extra columns. Empty input
produces empty output. Null text is treated as empty, and null ids rank last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from policyloom.llm.decontamination import drop_contaminated
from policyloom.llm.exact_dedup import drop_exact_duplicates
from policyloom.llm.language import identify_language, fit_language_models
from policyloom.llm.minhash import MinHashConfig
from policyloom.llm.near_dedup import drop_near_duplicates
from policyloom.llm.packing import pack_documents
from policyloom.llm.tokens import Tokenizer
from policyloom.plans.dataset import Dataset
from policyloom.scratch import checkpoint_to_parquet


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in `docs`.

    Unlabelled documents can pass, and labels are not modified. Duplicate rows are all kept or all dropped.
    """
    classified_df = identify_language(
        docs.select(struct("*").alias("row"), "text"), fit_language_models(docs)
    )
    return classified_df.filter("NOT rejected").select("row.*")


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping a single row with the highest id."""
    return drop_exact_duplicates(docs)


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per connected component of texts sharing 80% of their five-word shingles."""
    return drop_near_duplicates(docs, MinHashConfig(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, Dataset(spark, sf_dir)["benchmark"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into training sequences, returning one row per document segment."""
    return pack_documents(docs, Tokenizer.load()).drop("row_key")


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_fuzzy),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to the shared scratch directory."""
    docs = Dataset(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
