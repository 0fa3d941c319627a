"""DuckDB SQL equivalents of the per-text queries, run against views named after the tables."""

from collections.abc import Sequence

from nudgescan.functions.keywords import (
    SCARCITY,
    SOCIAL_PROOF,
    SOCIAL_PROOF_EXTENDED,
    URGENCY,
)

# DuckDB lowercases one code point at a time, which is only incorrect for the dotted capital I.
LOWERED = "lower(replace(text, chr(304), 'i' || chr(775)))"


def _found_keywords_sql(keywords: Sequence[str]) -> str:
    return f"[entry FOR entry IN {list(keywords)} IF contains({LOWERED}, entry)]"


def _score(keywords: Sequence[str]) -> str:
    return f"len({_found_keywords_sql(keywords)})::INT"


def _distinct_matches_sql(keywords: Sequence[str]) -> str:
    return f"list_sort(list_distinct({_found_keywords_sql(keywords)}))"


def feature_columns(social_proof_keywords: Sequence[str] = SOCIAL_PROOF) -> str:
    """Build the SELECT list for the seven features derived from ``text``."""
    return rf"""
    regexp_replace({LOWERED}, '[^a-z0-9 \x09-\x0D]', ' ', 'g') AS text_cleaned,
    {_score(URGENCY)} AS urgency_score,
    {_score(SCARCITY)} AS scarcity_score,
    {_score(social_proof_keywords)} AS social_proof_score,
    len(regexp_extract_all(coalesce(text, ''), '[^\pZ\x09-\x0D\x1C-\x1F\x85]+'))::INT
        AS text_length,
    if(text != '', len(regexp_extract_all(text, '\p{{Lu}}')) / length(text), 0)::FLOAT
        AS caps_ratio,
    regexp_extract_all(coalesce({LOWERED}, ''), '[a-z0-9]+') AS words_array"""


TEXT_FEATURES = f"SELECT text_id, {feature_columns()} FROM labeled_texts"

CLEANED_TEXTS = f"SELECT text_id, text_cleaned, words_array FROM ({TEXT_FEATURES})"

DOCUMENT_LENGTHS = f"""
SELECT doc_id, text_length, caps_ratio FROM (SELECT doc_id, {feature_columns()} FROM documents)
"""

URGENCY_SCORES = f"""
SELECT text_id, {_score(URGENCY)} AS urgency_score, {_distinct_matches_sql(URGENCY)} AS matched
FROM labeled_texts
"""

SCARCITY_SCORES = f"""
SELECT text_id, {_score(SCARCITY)} AS scarcity_score, {_distinct_matches_sql(SCARCITY)} AS matched
FROM labeled_texts
"""

SOCIAL_PROOF_SCORES = f"""
SELECT text_id, {_score(SOCIAL_PROOF)} AS social_proof_score,
       {_score(SOCIAL_PROOF_EXTENDED)} AS extended_score, {_distinct_matches_sql(SOCIAL_PROOF)} AS matched
FROM labeled_texts
"""

_SAVED_FEATURE_VALUES = f"""
WITH featurized AS (SELECT text_id, {feature_columns()} FROM labeled_texts WHERE text IS NOT NULL),
words AS (SELECT text_id, unnest(words_array) AS feature FROM featurized),
scalars AS (SELECT text_id, COLUMNS('_score|_length|_ratio')::DOUBLE FROM featurized)
SELECT text_id, feature, count(*) * idf AS feature_value
FROM words JOIN detector_features USING (feature)
WHERE kind = 'term'
GROUP BY text_id, feature, idf
UNION ALL
FROM (UNPIVOT scalars ON COLUMNS(* EXCLUDE text_id) INTO NAME feature VALUE feature_value)
"""

LINEAR_PREDICTIONS = f"""
SELECT text_id, margin, 1 / (1 + exp(-margin)) AS probability, margin > 0 AS prediction
FROM (
    SELECT text_id, sum(feature_value * weight)
           + (SELECT weight FROM detector_features WHERE kind = 'intercept') AS margin
    FROM ({_SAVED_FEATURE_VALUES}) JOIN detector_features USING (feature)
    GROUP BY text_id
)
"""

FOREST_PREDICTIONS = f"""
WITH RECURSIVE present AS MATERIALIZED ({_SAVED_FEATURE_VALUES}),
visited AS (
    SELECT text_id, unnest((SELECT list(DISTINCT tree_no) FROM detector_nodes)) AS tree_no,
           1 AS node_no
    FROM labeled_texts
    WHERE text IS NOT NULL
    UNION ALL
    SELECT text_id, tree_no, 2 * node_no + (coalesce(feature_value, 0) > threshold)::INT
    FROM visited
    JOIN detector_nodes USING (tree_no, node_no)
    LEFT JOIN present USING (text_id, feature)
    WHERE NOT is_leaf
)
SELECT text_id, sum(flagged_share) / count(*) AS probability, probability > 0.5 AS prediction
FROM visited JOIN detector_nodes USING (tree_no, node_no)
WHERE is_leaf
GROUP BY text_id
"""
