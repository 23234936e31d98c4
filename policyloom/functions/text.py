"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Unicode whitespace characters.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for null values in prompts and source lists, and for null categories in reports.
MISSING_VALUE = "None"
MISSING_CATEGORY = "(none)"


def sliding_windows(
    text: Column | str, size: int, step: int, min_size: int = 1
) -> Column:
    """Split `text` into windows of `min_size` to `size` code points, with a stride of `step`.

    A single regex scan is linear in the text length. Calling `substring` per window
    would rescan the UTF-8 bytes from the start each time, which is quadratic for long documents.
    """
    return regexp_extract_all(
        text, lit(f"(?s)(?=(.{{{min_size},{size}}}+)).{{1,{step}}}+"), 1
    )


def text_length(text: Column | str) -> Column:
    """Return the length of `text`, or 0 if it is null."""
    return coalesce(length(text), lit(0))


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes plain spaces only."""
    return btrim(text, lit(_WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Lowercase `text` and collapse consecutive whitespace into a single space."""
    return regexp_replace(lower(text), r"(?U)\s+", " ")


def normalize_label(label: Column | str) -> Column:
    """Lowercase `label` and trim leading and trailing spaces."""
    return lower(trim(label))


def format_for_display(value: Column) -> Column:
    """Replace nulls with `MISSING_VALUE` for display in prompts and source lists."""
    return coalesce(value, lit(MISSING_VALUE))


def fill_missing_category(category: Column | str = "category") -> Column:
    """Replace null categories with `MISSING_CATEGORY` for grouping in reports."""
    return coalesce(category, lit(MISSING_CATEGORY))
