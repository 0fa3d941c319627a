"""Compare query results with their reference SQL, executed in DuckDB."""

import pytest

from nudgescan.models.vocabulary import EmptyVocabularyError
from nudgescan.plans import (
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    requested_urls,
    requested_urls_sql,
    texts,
    texts_sql,
)
from tests.helpers import assert_same_rows, collect_tuples, run_sql

SQL_BY_QUERY = {
    texts.clean_and_tokenize: texts_sql.CLEANED_TEXTS,
    texts.urgency_score: texts_sql.URGENCY_SCORES,
    texts.scarcity_score: texts_sql.SCARCITY_SCORES,
    texts.social_proof_score: texts_sql.SOCIAL_PROOF_SCORES,
    texts.length_and_caps: texts_sql.DOCUMENT_LENGTHS,
    texts.text_features: texts_sql.TEXT_FEATURES,
    texts.classify_text_linear: texts_sql.LINEAR_PREDICTIONS,
    texts.classify_text_forest: texts_sql.FOREST_PREDICTIONS,
    corpus.read_labeled_tsv: corpus_sql.ANNOTATION_RECORDS,
    corpus.audit_corpus_files: corpus_sql.RECORD_COUNTS_BY_FILE,
    corpus.preprocess_corpus_files: corpus_sql.PREPARED_RECORDS,
    corpus.clean_labeled_corpus: corpus_sql.CLEAN_CORPUS,
    corpus.split_by_text: corpus_sql.SPLIT_ASSIGNMENTS,
    corpus.fit_vocabulary: corpus_sql.VOCABULARY,
    corpus.fit_idf: corpus_sql.TERM_IDF,
    corpus.term_counts: corpus_sql.TERM_COUNTS,
    corpus.tfidf_weights: corpus_sql.TFIDF_WEIGHTS,
    corpus.held_out_tfidf: corpus_sql.HELD_OUT_WEIGHTS,
    corpus.assemble_features: corpus_sql.FEATURE_MATRIX,
    corpus.stream_corpus_vocabulary: corpus_sql.FILE_VOCABULARY,
    evaluation.detector_accuracy: evaluation_sql.CONFUSION_COUNTS,
    evaluation.detector_auroc: evaluation_sql.EXACT_AUROC,
    evaluation.select_best_model: evaluation_sql.MODEL_SELECTION,
    evaluation.threshold_sweep: evaluation_sql.RATES_BY_THRESHOLD,
    evaluation.detector_calibration: evaluation_sql.CALIBRATION_BANDS,
    evaluation.detection_by_category: evaluation_sql.DETECTION_BY_CATEGORY,
    evaluation.worst_mistakes: evaluation_sql.TOP_MISCLASSIFICATIONS,
    evaluation.keyword_precision: evaluation_sql.KEYWORD_HIT_RATES,
    evaluation.suggest_keywords: evaluation_sql.KEYWORD_SUGGESTIONS,
    evaluation.feature_profile_by_label: evaluation_sql.FEATURE_PROFILE,
    requested_urls.resolve_redirects: requested_urls_sql.REDIRECT_OUTCOMES,
    requested_urls.fetch_pages: requested_urls_sql.FETCHED_PAGES,
}
VOCABULARY_DEPENDENT_QUERIES = [
    corpus.fit_vocabulary,
    corpus.fit_idf,
    corpus.term_counts,
    corpus.tfidf_weights,
    corpus.held_out_tfidf,
    corpus.assemble_features,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_reference(spark, data_dir, empty_dir, query):
    if data_dir == empty_dir and query in VOCABULARY_DEPENDENT_QUERIES:
        with pytest.raises(EmptyVocabularyError, match="no term occurs in 2 or more"):
            query(spark, data_dir)
        return
    result_df = query(spark, data_dir)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_tuples(expected))
