"""Parsing and normalization of manually entered labels and categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category for non-manipulative text.
NO_CATEGORY = "none"

_DECIMAL = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"


def label_index(label: Column) -> Column:
    """Parse the integer part of a decimal label (``1``, ``+0``, ``1.9``), or null if invalid."""
    return F.regexp_extract(label.cast("string"), _DECIMAL, 1).try_cast("int")


def normalize_category(category: Column) -> Column:
    """Trim and lowercase a category; return null if the result is empty."""
    return F.nullif(F.lower(F.trim(category)), F.lit(""))
