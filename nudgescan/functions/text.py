"""Text normalization, tokenization and basic statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \p{Alnum} and \s are ASCII-only, so accented letters split tokens.
_TOKEN = r"\p{Alnum}+"
_NOISE = r"[^\p{Alnum}\s]"
# Words are delimited by Unicode whitespace and the four ASCII separator control characters.
_WORD = r"[^\p{IsWhite_Space}\x1C-\x1F]+"
_NON_UPPERCASE = r"\P{IsUppercase}+"


def clean_text(lower_text: Column) -> Column:
    """Replace each character of lowercased text with a space, except a-z, 0-9 and whitespace."""
    return F.regexp_replace(lower_text, _NOISE, " ")


def tokenize(lower_text: Column) -> Column:
    """Split lowercased text into ASCII alphanumeric tokens; return an empty array for null."""
    return F.regexp_extract_all(F.coalesce(lower_text, F.lit("")), F.lit(_TOKEN), 0)


def extract_ngrams(lower_text: Column, n: int) -> Column:
    """Extract all overlapping n-grams whose tokens are separated by exactly one ASCII space."""
    pattern = " ".join([f"{_TOKEN}+"] * n)
    return F.regexp_extract_all(
        lower_text, F.lit(rf"(?<!\p{{Alnum}})(?=({pattern})){_TOKEN}"), 1
    )


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words in any script; return 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD))


def caps_ratio(text: Column) -> Column:
    """Return the fraction of Unicode uppercase characters as a float32; 0 if null or empty."""
    uppercase_count = F.length(F.regexp_replace(text, _NON_UPPERCASE, ""))
    return F.coalesce(F.try_divide(uppercase_count, F.length(text)), F.lit(0.0)).cast(
        "float"
    )
