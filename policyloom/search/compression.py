"""Scalar quantization to nine bits per component, for cosine search over about a quarter of the bytes.

Each vector is scaled so that its largest magnitude is 255, which does not affect cosine similarity. A code is one
magnitude byte per component followed by one sign bit per component: 72 bytes for 64 dimensions.
The error per component is at most half a quantization step, so the cosine error is at most sqrt(dimensions) / 510.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from policyloom.matrices import to_matrix, with_computed_columns
from policyloom.search.exact import VectorDecoder, exact_search
from policyloom.search.ranking import Ranking


def compress(corpus: DataFrame, dimensions: int) -> DataFrame:
    """Replace each `embedding` with its quantized binary `code`."""

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        vectors = to_matrix(batch["embedding"], dimensions)
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        magnitudes = np.rint(
            255 * np.abs(vectors) / np.where(max_abs > 0, max_abs, 1)
        ).astype(np.uint8)
        codes = np.hstack([magnitudes, np.packbits(vectors < 0, axis=1)])
        return {"code": pa.array(map(bytes, codes), pa.binary())}

    return with_computed_columns(corpus, {"code": BinaryType()}, encode).drop(
        "embedding"
    )


def search_compressed(
    questions: DataFrame, compressed_corpus: DataFrame, dimensions: int
) -> DataFrame:
    """Return the top hits by cosine similarity to the quantized vectors."""

    def decode(column: pa.Array) -> np.ndarray:
        codes = np.frombuffer(
            b"".join(column.to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(len(column), -1)
        signs = np.unpackbits(codes[:, dimensions:], axis=1, count=dimensions)
        return codes[:, :dimensions] * (1.0 - 2.0 * signs)

    return exact_search(
        questions, compressed_corpus, Ranking(dimensions), VectorDecoder("code", decode)
    )
