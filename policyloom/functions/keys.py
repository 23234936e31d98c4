"""Hash keys that identify documents, versions and chunks."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, sha2, unhex

KEY_SEPARATOR = "||"


def _key(*parts: Column | str) -> Column:
    """Return the SHA-256 hex digest of the non-null parts. Separators are not escaped, so keys can collide."""
    return sha2(concat_ws(KEY_SEPARATOR, *parts), 256)


def record_id() -> Column:
    """Hash `source_file` and `path` into a document key that is stable across edits but not renames."""
    return _key("source_file", "path")


def content_hash() -> Column:
    """Hash `content` and `category` into a version key, so a category change counts as an edit."""
    return _key("content", "category")


def chunk_key() -> Column:
    """Hash `record_id`, `content_hash` and `chunk_index` into a chunk key."""
    return _key("record_id", "content_hash", col("chunk_index").cast("string"))


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte digest for use in joins and distinct counts, to avoid shuffling the full text."""
    return unhex(sha2(text, 256))
