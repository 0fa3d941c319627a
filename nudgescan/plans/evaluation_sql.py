"""DuckDB reference SQL for the evaluation queries, over views named after the tables."""

from nudgescan.functions.keywords import BUILT_IN_ENTRIES, BUILT_IN_KEYWORDS
from nudgescan.plans.corpus_sql import CLEAN_CORPUS, TEST_ROWS
from nudgescan.plans.texts_sql import (
    FOREST_PREDICTIONS,
    LINEAR_PREDICTIONS,
    LOWERED,
    TEXT_FEATURES,
)


def _metrics_sql(corpus: str) -> str:
    """Build the metrics query for both models, computing AUROC with the rank-sum formula."""
    return f"""
    WITH verdicts AS (
        SELECT 'logistic_regression' AS model, text_id, margin AS score, prediction
        FROM ({LINEAR_PREDICTIONS})
        UNION ALL
        SELECT 'random_forest', text_id, probability, prediction FROM ({FOREST_PREDICTIONS})
    ),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
               + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
        FROM verdicts JOIN ({corpus}) USING (text_id)
    )
    SELECT model, count(text_id) AS row_count,
           avg((prediction::INT = label_index)::INT) AS accuracy,
           count(*) FILTER (prediction AND label_index > 0) AS true_positives,
           count(*) FILTER (prediction AND label_index <= 0) AS false_positives,
           count(*) FILTER (NOT prediction AND label_index > 0) AS false_negatives,
           count(*) FILTER (NOT prediction AND label_index <= 0) AS true_negatives,
           count(*) FILTER (label_index > 0) AS positives,
           count(*) FILTER (label_index <= 0) AS negatives,
           (sum(mid_rank) FILTER (label_index > 0) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auroc
    FROM (SELECT unnest(['logistic_regression', 'random_forest']) AS model)
    LEFT JOIN ranked USING (model)
    GROUP BY model"""


CONFUSION_COUNTS = f"""
SELECT * EXCLUDE (positives, negatives, auroc) FROM ({_metrics_sql(CLEAN_CORPUS)})
"""

EXACT_AUROC = (
    f"SELECT model, positives, negatives, auroc FROM ({_metrics_sql(CLEAN_CORPUS)})"
)

MODEL_SELECTION = f"""
SELECT model, row_count AS test_rows, accuracy, auroc,
       row_number() OVER (ORDER BY accuracy DESC, model) = 1 AS selected
FROM ({_metrics_sql(TEST_ROWS)})
"""

_LINEAR_ON_CORPUS = f"({LINEAR_PREDICTIONS}) JOIN ({CLEAN_CORPUS}) USING (text_id)"

RATES_BY_THRESHOLD = f"""
WITH trials AS (
    SELECT label_index > 0 AS positive, probability, unnest(range(1, 100)) AS cutoff_percent
    FROM {_LINEAR_ON_CORPUS}
)
SELECT cutoff_percent::INT AS cutoff_percent,
       count(*) FILTER (probability > cutoff_percent / 100 AND positive) AS true_positives,
       count(*) FILTER (probability > cutoff_percent / 100 AND NOT positive) AS false_positives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(count(*) FILTER (positive), 0) AS recall_rate,
       false_positives / nullif(count(*) FILTER (NOT positive), 0) AS false_alarm_rate
FROM range(1, 100) AS cutoffs(cutoff_percent) LEFT JOIN trials USING (cutoff_percent)
GROUP BY cutoffs.cutoff_percent
"""

CALIBRATION_BANDS = f"""
SELECT least(floor(probability * 10), 9)::INT AS band, count(*) AS row_count,
       avg(probability) AS mean_probability, avg((label_index > 0)::INT) AS positive_share
FROM {_LINEAR_ON_CORPUS}
GROUP BY band
"""

DETECTION_BY_CATEGORY = f"""
SELECT coalesce(nullif(lower(trim(category, ' ')), ''), 'unknown') AS category,
       count(*) AS row_count,
       avg((urgency_score + scarcity_score + social_proof_score > 0)::INT) AS keyword_share,
       avg(linear.prediction::INT) AS linear_share,
       avg(forest.prediction::INT) AS forest_share
FROM ({CLEAN_CORPUS})
JOIN ({TEXT_FEATURES}) USING (text_id)
JOIN ({LINEAR_PREDICTIONS}) AS linear USING (text_id)
JOIN ({FOREST_PREDICTIONS}) AS forest USING (text_id)
GROUP BY 1
"""

TOP_MISCLASSIFICATIONS = f"""
SELECT text_id, if(prediction, 'false_positive', 'false_negative') AS mistake,
       row_number() OVER (PARTITION BY prediction ORDER BY abs(margin) DESC, text_id)::INT AS place,
       text, label_index, margin
FROM {_LINEAR_ON_CORPUS}
WHERE prediction != (label_index > 0)
QUALIFY place <= 100
"""

KEYWORD_HIT_RATES = f"""
SELECT list_name, keyword, count(text_id) AS hit_rows,
       count(*) FILTER (
           regexp_matches({LOWERED}, '(^|[^a-z0-9])' || keyword || '($|[^a-z0-9])')
       ) AS whole_word_rows,
       count(*) FILTER (label_index > 0) AS positive_rows,
       positive_rows / nullif(hit_rows, 0) AS positive_share
FROM (SELECT unnest({list(BUILT_IN_ENTRIES)}, recursive := true))
LEFT JOIN ({CLEAN_CORPUS}) ON contains({LOWERED}, keyword)
GROUP BY list_name, keyword
"""

FEATURE_PROFILE = f"""
WITH scalars AS (
    SELECT label_index, COLUMNS('_score|_length|_ratio')::DOUBLE
    FROM ({CLEAN_CORPUS}) JOIN ({TEXT_FEATURES}) USING (text_id)
)
SELECT label_index, feature, count(*) AS row_count, count(*) FILTER (amount != 0) AS nonzero_rows,
       avg(amount) AS mean_value, stddev_samp(amount) AS std_value,
       min(amount) AS min_value, max(amount) AS max_value
FROM (UNPIVOT scalars ON COLUMNS(* EXCLUDE label_index) INTO NAME feature VALUE amount)
GROUP BY label_index, feature
"""

KEYWORD_SUGGESTIONS = f"""
WITH runs AS (
    SELECT text_id, lower(trim(category, ' ')) AS kind,
           string_split(unnest(regexp_extract_all({LOWERED}, '[a-z0-9]+( [a-z0-9]+)*')), ' ') AS run
    FROM ({CLEAN_CORPUS})
    WHERE trim(category, ' ') != ''
),
terms AS (
    SELECT DISTINCT text_id, kind, array_to_string(run[start:start + more], ' ') AS term
    FROM (SELECT *, generate_subscripts(run, 1) AS start FROM runs), range(3) AS lengths(more)
    WHERE start + more <= len(run)
),
counts AS (
    SELECT kind, term, count(*) AS hit_rows,
           (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS other_rows
    FROM terms GROUP BY kind, term
)
SELECT kind AS category,
       (row_number() OVER (PARTITION BY kind ORDER BY hit_rows DESC, term))::INT AS place,
       term, hit_rows, other_rows
FROM counts
WHERE kind != 'none' AND hit_rows >= 2 AND hit_rows >= 3 * other_rows
  AND NOT regexp_matches(term, '{"|".join(BUILT_IN_KEYWORDS)}')
QUALIFY place <= 50
"""
