"""Compare page text and subword queries with a Python reference, exactly or within tolerance."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from nudgescan.plans import evaluation, monitoring, pages, requested_urls, sites, texts
from nudgescan.plans.evaluation_sql import EXACT_AUROC
from tests import by_hand
from tests.expected import expected_for, group_by_key
from tests.helpers import assert_same_rows, collect_tuples, run_sql

EXACT_QUERIES = [
    texts.encode_subwords,
    texts.predict_sentiment,
    pages.decode_page_bytes,
    pages.extract_page_text,
    pages.page_wording_features,
    pages.analyze_stored_html,
    pages.custom_keyword_scores,
    pages.page_keyword_report,
    pages.flag_page_passages,
    pages.explain_page_verdicts,
    pages.verdict_changes,
    pages.rescore_stored_pages,
    pages.refresh_verdict_table,
    pages.analyze_response_stream,
    requested_urls.rehearse_live_fetch,
    requested_urls.scrape_requested_pages,
    requested_urls.analyze_requested_pages,
    requested_urls.analyze_request_stream,
    requested_urls.daily_request_report,
    sites.fetch_outcomes_by_site,
    sites.site_report,
    sites.top_pages_per_site,
    sites.persistent_urgency_claims,
    sites.model_disagreement,
    sites.vocabulary_coverage,
    sites.stream_site_alerts,
    sites.scan_whole_sites,
    monitoring.sentiment_by_verdict,
    monitoring.weekly_feature_drift,
    monitoring.stream_hourly_verdicts,
]


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_python_reference(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), getattr(expected_for(data_dir), query.__name__)()
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    fetched_pages = [
        page for page in expected_for(data_dir).responses if page.status == 200
    ]
    estimates = collect_tuples(monitoring.approx_sites_analyzed(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(
        {p.fetched_at.date() for p in fetched_pages}
    )
    for date, *approx_counts in estimates:
        daily_pages = [page for page in fetched_pages if page.fetched_at.date() == date]
        cumulative_pages = [
            page for page in fetched_pages if page.fetched_at.date() <= date
        ]
        exact_counts = [
            len({getattr(page, column) for page in window_pages})
            for window_pages in (daily_pages, cumulative_pages)
            for column in ("host", "url")
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    expected = expected_for(data_dir)
    features = [
        {**by_hand.scalar_features(page.text), "margin": expected.margin(page.text)}
        for page in expected.readable
    ]
    actual = collect_tuples(monitoring.approx_feature_quantiles(spark, data_dir))
    assert len(actual) == (6 * 99 if features else 0)
    for feature, rows in group_by_key(sorted(actual), lambda row: row[0]):
        values = sorted(page[feature] for page in features)
        tolerance = 0.005 * len(features) + 1
        assert [row[3] for row in rows] == sorted(row[3] for row in rows)
        for _, percentile, page_count, value in rows:
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert page_count == len(values)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= page_count * percentile / 100
                <= max_rank + tolerance
            )


def test_approx_unknown_terms_reports_only_frequent_terms(spark, data_dir):
    expected = expected_for(data_dir)
    counts = Counter(expected.unknown_tokens(expected.readable))
    total = counts.total()
    actual = collect_tuples(monitoring.approx_unknown_terms(spark, data_dir))
    assert all(
        row == (row[0], counts[row[0]], total) and row[1] >= 0.001 * total
        for row in actual
    )
    assert {term for term in counts if counts[term] >= 0.002 * total} <= {
        row[0] for row in actual
    }


def test_binned_auroc_approximates_exact_auroc(spark, data_dir):
    binned = sorted(collect_tuples(evaluation.detector_auroc_binned(spark, data_dir)))
    exact = sorted(collect_tuples(run_sql(EXACT_AUROC, data_dir)))
    assert [row[:3] for row in binned] == [row[:3] for row in exact]
    assert [row[3] for row in binned] == pytest.approx(
        [row[3] for row in exact], abs=0.003
    )
