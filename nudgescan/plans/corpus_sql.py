"""DuckDB reference SQL for the corpus queries, over views named after the tables."""

from nudgescan.functions.keywords import SOCIAL_PROOF_EXTENDED
from nudgescan.operators.features import SCALAR_FEATURES
from nudgescan.plans.texts_sql import LOWERED, feature_columns

_LABEL_INDEX = r"""TRY_CAST(
    regexp_extract(label, '^[ \x09-\x0D]*([+-]?[0-9]+)(\.[0-9]*)?[ \x09-\x0D]*$', 1) AS INT)"""


def _valid_records_sql(records: str) -> str:
    return f"""
    SELECT * EXCLUDE label, {_LABEL_INDEX} AS label_index FROM ({records})
    WHERE text IS NOT NULL AND label_index IS NOT NULL"""


def _term_counts_sql(texts: str) -> str:
    return f"""
    SELECT text_id, term, count(*)::INT AS term_count
    FROM (SELECT text_id, unnest(regexp_extract_all({LOWERED}, '[a-z0-9]+')) AS term FROM ({texts}))
    GROUP BY ALL"""


def _vocabulary_sql(texts: str) -> str:
    return f"""
    SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS row_count,
           (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INT AS term_no,
           (SELECT count(*) FROM ({texts})) AS corpus_rows
    FROM ({_term_counts_sql(texts)})
    GROUP BY term HAVING row_count >= 2 QUALIFY term_no < 1000"""


def _idf_sql(texts: str) -> str:
    return f"SELECT *, ln((corpus_rows + 1) / (row_count + 1)) AS idf FROM ({_vocabulary_sql(texts)})"


def _weights(texts: str, fitted_on: str) -> str:
    return f"""
    SELECT text_id, term, term_no, term_count, term_count * idf AS weight
    FROM ({_term_counts_sql(texts)}) JOIN ({_idf_sql(fitted_on)}) USING (term)"""


_NUMBERED_RECORDS = r"""
SELECT line_id AS text_id, file_name,
       TRY_CAST(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS page_id,
       fields[2] AS text, fields[3] AS label, fields[4] AS category
FROM (
    SELECT *, [
        nullif(if(field ^@ '"',
                  replace(regexp_extract(field, '^"((\\"|[^"])*)', 1), '\"', '"'), field), '')
        FOR field IN regexp_extract_all(chr(9) || raw_line, '\t("(\\"|[^"])*"?|[^\t]*)', 1)
    ] AS fields
    FROM corpus_lines
    WHERE line_no != 1 AND regexp_matches(raw_line, '[^\x00-\x20]')
)
"""

ANNOTATION_RECORDS = f"SELECT * EXCLUDE text_id FROM ({_NUMBERED_RECORDS})"

CLEAN_RECORDS = _valid_records_sql(ANNOTATION_RECORDS)

RECORD_COUNTS_BY_FILE = f"""
WITH fates AS (
    SELECT file_name, {_LABEL_INDEX} AS label_index,
           CASE WHEN text IS NULL THEN 'no_text' WHEN label IS NULL THEN 'no_label'
                WHEN label_index IS NULL THEN 'bad_label' ELSE 'kept' END AS fate
    FROM ({_NUMBERED_RECORDS})
)
SELECT file_name, count(fate) AS records,
       count(*) FILTER (fate = 'no_text') AS no_text,
       count(*) FILTER (fate = 'no_label') AS no_label,
       count(*) FILTER (fate = 'bad_label') AS bad_label,
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'kept' AND label_index NOT IN (0, 1)) AS other_class
FROM (SELECT DISTINCT file_name FROM corpus_lines) LEFT JOIN fates USING (file_name)
GROUP BY file_name
"""

PREPARED_RECORDS = f"""
SELECT text, label_index, category, {feature_columns(SOCIAL_PROOF_EXTENDED)}
FROM ({CLEAN_RECORDS})
"""

FILE_VOCABULARY = f"""
SELECT term, term_no, total_count, row_count, idf FROM ({_idf_sql(_valid_records_sql(_NUMBERED_RECORDS))})
"""

CLEAN_CORPUS = f"SELECT text_id, text, label_index, category FROM ({_valid_records_sql('FROM labeled_texts')})"

_SPLIT_CORPUS = f"""
SELECT *, (('0x' || left(md5('42:' || text), 8))::BIGINT % 100)::INT AS bucket,
       if(bucket >= 80, 'test', 'train') AS side
FROM ({CLEAN_CORPUS})
"""
TRAINING_ROWS = f"FROM ({_SPLIT_CORPUS}) WHERE side = 'train'"
TEST_ROWS = f"FROM ({_SPLIT_CORPUS}) WHERE side = 'test'"

SPLIT_ASSIGNMENTS = f"SELECT text_id, label_index, bucket, side FROM ({_SPLIT_CORPUS})"

VOCABULARY = f"SELECT term, term_no, total_count, row_count FROM ({_vocabulary_sql(CLEAN_CORPUS)})"

TERM_IDF = f"SELECT term, row_count, corpus_rows, idf FROM ({_idf_sql(CLEAN_CORPUS)})"

_CORPUS_WEIGHTS = _weights(CLEAN_CORPUS, fitted_on=CLEAN_CORPUS)

TERM_COUNTS = f"SELECT text_id, term, term_no, term_count FROM ({_CORPUS_WEIGHTS})"

TFIDF_WEIGHTS = f"SELECT text_id, term, weight FROM ({_CORPUS_WEIGHTS})"

HELD_OUT_WEIGHTS = f"""
SELECT text_id, term, term_no, weight FROM ({_weights(TEST_ROWS, fitted_on=TRAINING_ROWS)})
"""

FEATURE_MATRIX = f"""
WITH scalars AS (
    SELECT text_id, unnest(range(5)) + (SELECT count(*) FROM ({VOCABULARY})) AS feature_no,
           unnest({list(SCALAR_FEATURES)}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in SCALAR_FEATURES)}]) AS feature_value
    FROM (SELECT text_id, {feature_columns()} FROM ({CLEAN_CORPUS}))
)
SELECT text_id, feature_no::INT AS feature_no, feature, feature_value,
       (SELECT count(*) + 5 FROM ({VOCABULARY}))::INT AS width
FROM (FROM scalars UNION ALL SELECT text_id, term_no, term, weight FROM ({_CORPUS_WEIGHTS}))
WHERE feature_value != 0
"""
