"""Built-in keyword lists and keyword scoring.

Entries match as substrings of the lowercased text, including inside longer words. Each matching
entry adds 1 to the score, regardless of how often it occurs.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nudgescan.functions.expressions import bind, constant_array

# Keywords that create time pressure.
URGENCY = (
    "deadline",
    "ending",
    "exclusive",
    "expire",
    "fast",
    "final",
    "flash",
    "hurry",
    "last",
    "limited",
    "now",
    "now or never",
    "quick",
    "soon",
    "today",
    "urgent",
)
# Keywords that suggest limited supply.
SCARCITY = (
    "almost gone",
    "exclusive",
    "few",
    "last chance",
    "left",
    "limited",
    "only",
    "popular",
    "rare",
    "remaining",
    "running out",
    "sell out",
    "shortage",
    "stock",
)
# Keywords that suggest popularity. "trending" is listed twice, so it counts double.
SOCIAL_PROOF = (
    "best seller",
    "customers",
    "everyone",
    "favorite",
    "join",
    "others",
    "people",
    "popular",
    "rating",
    "recommended",
    "reviews",
    "trending",
    "trending",
)
SOCIAL_PROOF_EXTENDED = (*SOCIAL_PROOF, "fake")

BUILT_IN_LISTS = {
    "urgency": URGENCY,
    "scarcity": SCARCITY,
    "social_proof": SOCIAL_PROOF,
}
EXTENDED_LISTS = {**BUILT_IN_LISTS, "social_proof": SOCIAL_PROOF_EXTENDED}

ENTRY_SCHEMA = "list_name string, keyword string"
BUILT_IN_ENTRIES = tuple(
    {"list_name": name, "keyword": keyword}
    for name, keywords in BUILT_IN_LISTS.items()
    for keyword in sorted(set(keywords))
)
BUILT_IN_KEYWORDS = tuple(sorted({entry["keyword"] for entry in BUILT_IN_ENTRIES}))


def keyword_score(lower_text: Column, keywords: Sequence[str]) -> Column:
    """Count the list entries found in lowercased text; return 0 for null."""
    matches = (lower_text.contains(keyword.lower()).cast("int") for keyword in keywords)
    return F.coalesce(sum(matches, F.lit(0)), F.lit(0))


def matched_keywords(lower_text: Column, keywords: Sequence[str]) -> Column:
    """Return the distinct keywords found in lowercased text, in ascending order."""
    entries = constant_array(
        sorted({keyword.lower() for keyword in keywords}), "string"
    )
    return bind(
        lower_text, lambda text: F.filter(entries, lambda x: F.contains(text, x))
    )


def matched_entries(lower_text: Column) -> Column:
    """Return the built-in entries found in lowercased text as ``(list_name, keyword)`` structs."""
    entries = constant_array(BUILT_IN_ENTRIES, f"struct<{ENTRY_SCHEMA}>")
    return bind(
        lower_text, lambda text: F.filter(entries, lambda x: text.contains(x.keyword))
    )


def count_occurrences(lower_text: Column, keyword: Column) -> Column:
    """Count non-overlapping occurrences of a non-empty keyword, scanning left to right."""
    removed_bytes = F.octet_length(lower_text) - F.octet_length(
        F.replace(lower_text, keyword)
    )
    return (removed_bytes / F.octet_length(keyword)).cast("int")


def occurs_as_word(lower_text: Column, keyword: Column) -> Column:
    """Check whether a built-in keyword occurs as a whole word, with no adjacent a-z or 0-9."""
    # Spark compiles a literal pattern once but recompiles others whenever they change between rows.
    branches = (
        F.when(
            keyword == term,
            lower_text.rlike(rf"(?<!\p{{Alnum}})\Q{term}\E(?!\p{{Alnum}})"),
        )
        for term in BUILT_IN_KEYWORDS
    )
    return F.coalesce(*branches)
