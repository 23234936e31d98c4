"""Text chunking with overlapping sliding windows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    substring,
    when,
    zeroifnull,
)

from policyloom.functions import keys
from policyloom.functions.text import text_length, sliding_windows

# Chunk columns shared by Silver and Gold.
CHUNK_COLUMNS = (
    "chunk_key",
    "record_id",
    "chunk_index",
    "chunk",
    "chunk_length",
    "category",
    "source_file",
    "path",
    "content_hash",
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk `size` and `overlap`, in code points. Only chunks longer than `min_chars` are kept."""

    size: int = 500
    overlap: int = 100
    min_chars: int = 50

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"overlap must be at least 0 and below the size of {self.size}, not {self.overlap}"
            )
        if not 0 <= self.min_chars < self.size:
            raise ValueError(
                f"min_chars must be at least 0 and below the size of {self.size}, not {self.min_chars}"
            )

    @property
    def step(self) -> int:
        return self.size - self.overlap

    def chunks(self, text: Column | str) -> Column:
        """Split `text` into chunks. Only trailing windows can be dropped, so array positions match window indexes."""
        return sliding_windows(text, self.size, self.step, self.min_chars + 1)

    def chunk_at(self, text: Column, index: Column) -> Column:
        """Return the chunk of `text` at the zero-based `index`."""
        return substring(text, index * self.step + 1, self.size)

    def count(self, length: Column) -> Column:
        """Return the number of chunks for a text of `length` code points."""
        return greatest(ceil((length - self.min_chars) / self.step), lit(0))

    def uncovered(self, length: Column) -> Column:
        """Return how many of a text's `length` code points are not covered by any chunk."""
        count = self.count(length)
        return length - when(
            count > 0, least(length, (count - 1) * self.step + self.size)
        ).otherwise(0)


DEFAULT_CHUNKING = ChunkingConfig()


def explode_chunks(
    df: DataFrame, text_column: str, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Explode `text_column` into one row per chunk, replacing it with `chunk_index`, `chunk` and `chunk_length`."""
    other_columns = [name for name in df.columns if name != text_column]
    chunks = df.select(
        *other_columns,
        posexplode(chunking.chunks(text_column)).alias("chunk_index", "chunk"),
    )
    return chunks.withColumn("chunk_length", F.length("chunk"))


def chunk_deliveries(
    deliveries: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Split each delivery's `content` into chunks and add `chunk_key`, keeping the other columns."""
    return explode_chunks(deliveries, "content", chunking).withColumn(
        "chunk_key", keys.chunk_key()
    )


def explode_chunk_keys(versions: DataFrame, count: Column) -> DataFrame:
    """Generate the same keys as `chunk_deliveries` from each version's chunk `count`, without splitting any text."""
    indexed = versions.withColumn(
        "chunk_index", explode(when(count > 0, sequence(lit(0), count - 1)))
    )
    return indexed.select(
        keys.chunk_key().alias("chunk_key"), "record_id", "content_hash"
    )


def compute_chunking_costs(
    documents: DataFrame, text_column: str, configs: Sequence[ChunkingConfig]
) -> DataFrame:
    """Compute the volume of text to embed and the amount left uncovered for each chunking config."""

    def build_labels(cfg: ChunkingConfig) -> list[Column]:
        return [lit(cfg.size).alias("chunk_size"), lit(cfg.overlap).alias("overlap")]

    config_results = [
        struct(
            *build_labels(cfg),
            cfg.uncovered(col("length")).alias("lost"),
            cfg.chunks(text_column).alias("kept"),
        )
        for cfg in dict.fromkeys(configs)
    ]
    chunked = documents.withColumn("length", text_length(text_column)).select(
        inline(array(*config_results))
    )
    exploded = chunked.select(
        "chunk_size",
        "overlap",
        "lost",
        posexplode_outer("kept").alias("place", "chunk"),
    )
    chunk_metrics = exploded.select(
        "chunk_size",
        "overlap",
        F.length("chunk").alias("length"),
        keys.fingerprint("chunk").alias("fingerprint"),
        when(coalesce("place", lit(0)) == 0, col("lost")).alias("lost"),
        col("place").isNull().alias("is_empty"),
    )
    all_configs = documents.sparkSession.range(1, numPartitions=1).select(
        inline(array(*[struct(*build_labels(cfg)) for cfg in configs]))
    )
    return (
        chunk_metrics.unionByName(all_configs, allowMissingColumns=True)
        .groupBy("chunk_size", "overlap")
        .agg(
            F.count("length").alias("chunks"),
            zeroifnull(F.sum("length")).alias("chunk_chars"),
            count_distinct("fingerprint").alias("distinct_texts"),
            zeroifnull(F.sum("lost")).alias("lost_chars"),
            count_if("is_empty").alias("empty_documents"),
        )
    )
