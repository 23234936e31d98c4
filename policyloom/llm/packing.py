"""Best-fit decreasing bin packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from policyloom.llm.documents import TextFunction, select_keyed_texts, with_text_columns
from policyloom.llm.tokens import Tokenizer
from policyloom.scratch import checkpoint_and_count

# Target number of document chunks per hash bucket, each packed by one task. Larger buckets would not reduce padding.
POOL_PIECES = 32_768

_PLACEMENT_SCHEMA = "sequence_id bigint, sequence_length int, sequence_offset int"


def transformer_costs(
    lengths: Iterable[int], overhead: int = 64, attention_parity: int = 32_768
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of a sequence of each length.

    The cost is the token count plus a fixed `overhead` and a quadratic attention term, which equals the token
    count at length `attention_parity`. Intermediate lengths therefore have the lowest cost per token.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


DEFAULT_COSTS = transformer_costs((512, 1024, 2048, 4096, 8192))


def best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack `sizes` in the given order and return each item's bin, each item's offset, and each bin's length.

    Each item goes into the open bin, of any length, where it leaves the least capacity. If it fits in none, a new bin
    is opened with the lowest cost per token among the lengths that fit. Finally, each bin shrinks to the cheapest
    length that fits its contents. Ties go to the shorter length and to the most recently used bin.
    """
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    free_capacities: list[int] = []
    bins_by_capacity: dict[int, list[int]] = defaultdict(list)
    bins, offsets, bin_loads = [], [], []
    for size in sizes:
        index = bisect_left(free_capacities, size)
        if index == len(free_capacities):
            bin_id = len(bin_loads)
            capacity = next(length for length in by_unit_cost if length >= size)
            bin_loads.append(0)
        else:
            capacity = free_capacities[index]
            bin_id = bins_by_capacity[capacity].pop()
            if not bins_by_capacity[capacity]:
                del free_capacities[index]
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if not bins_by_capacity[capacity - size]:
            insort(free_capacities, capacity - size)
        bins_by_capacity[capacity - size].append(bin_id)
    return (
        bins,
        offsets,
        [next(length for length in by_cost if length >= load) for load in bin_loads],
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_pieces: int = POOL_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign every token of every document to a sequence whose length is one of the keys of `costs`.

    Returns one row per chunk: the document id, `token_start` and `n_tokens` within the document, `sequence_id`,
    `sequence_length`, `sequence_offset` and `row_key`. A document and its end-of-text token form one chunk unless they
    exceed the maximum length, in which case they are split into maximum-length chunks and a remainder. A null or empty
    text produces only the end-of-text token. Duplicate rows and rows with null or duplicate ids are all packed.
    Equal-sized chunks are processed in id order, so the result does not depend on partitioning. Other columns are
    ignored, and empty input produces empty output. Only token counts are shuffled, never text.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Sequence lengths must be positive, and there must be one")
    max_length = max(costs)

    def make_token_counter() -> TextFunction:
        count = tokenizer.counter()
        return lambda texts: [pa.array(count(texts))]

    counts = with_text_columns(
        select_keyed_texts(docs, id_col, text_col),
        "text",
        "tokens bigint",
        make_token_counter,
    )
    exploded = counts.withColumn(
        "token_start", explode(sequence(lit(0), col("tokens") - 1, lit(max_length)))
    )
    chunk_size = least(col("tokens") - col("token_start"), lit(max_length)).cast("int")
    chunks = checkpoint_and_count(
        exploded.select("id", "row_key", "token_start", chunk_size.alias("n_tokens"))
    )

    def pack_bucket(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("row_key", "ascending"),
            ("token_start", "ascending"),
        ]
        table = table.drop_columns("pool").sort_by(sort_keys)
        bins, offsets, lengths = best_fit(table["n_tokens"].to_pylist(), costs)
        table = table.append_column(
            "sequence_id", [np.array(bins) + (key[0].as_py() << 32)]
        )
        table = table.append_column(
            "sequence_length", [np.array(lengths, np.int32)[bins]]
        )
        return table.append_column("sequence_offset", [np.array(offsets, np.int32)])

    bucket_id = pmod(
        xxhash64("row_key", "token_start"), lit(chunks.count // pool_pieces + 1)
    )
    buckets = chunks.rows.withColumn("pool", bucket_id).groupBy("pool")
    placements = buckets.applyInArrow(
        lambda key, table: pack_bucket(key, table),
        f"{chunks.rows.schema.toDDL()}, {_PLACEMENT_SCHEMA}",
    )
    return placements.select(
        col("id").alias(id_col), *placements.columns[2:], "row_key"
    )


def build_token_sequences(
    docs: DataFrame,
    placements: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build the sequences planned by `pack_documents`, returning `sequence_id`, `tokens` and ordered `piece_lengths`.

    `tokens` is padded to the sequence length with end-of-text tokens. Use `piece_lengths` to build attention masks.
    """

    def make_encoder() -> TextFunction:
        encode = tokenizer.encoder()
        return lambda texts: [encode(texts)]

    def with_tokens(chunk: Column) -> Column:
        return chunk.withField(
            "tokens",
            F.slice("whole", chunk.token_start.cast("int") + 1, chunk.n_tokens),
        )

    # Each collect_list is limited to the chunks of one document (here) or one sequence (below).
    doc_placements = placements.groupBy("row_key").agg(
        collect_list(struct("*")).alias("pieces")
    )
    texts = (
        select_keyed_texts(docs, id_col, text_col)
        .dropDuplicates(["row_key"])
        .join(doc_placements, "row_key")
    )
    encoded = with_text_columns(texts, "text", "whole array<int>", make_encoder)
    sorted_chunks = array_sort(
        collect_list(struct("sequence_offset", "n_tokens", "tokens"))
    ).alias("pieces")
    chunks = encoded.select(inline(transform("pieces", with_tokens)))
    sequences = chunks.groupBy("sequence_id", "sequence_length").agg(sorted_chunks)
    tokens = flatten("pieces.tokens")
    padding = array_repeat(
        lit(tokenizer.end_of_text), col("sequence_length") - F.size(tokens)
    )
    return sequences.select(
        "sequence_id",
        concat(tokens, padding).alias("tokens"),
        col("pieces.n_tokens").alias("piece_lengths"),
    )
