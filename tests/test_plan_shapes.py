"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from nudgescan.jobs import sites as site_scan
from nudgescan.models.tabular import DetectorPair
from nudgescan.operators.features import add_text_features
from nudgescan.operators.pages import with_text
from nudgescan.operators.verdicts import analyze_texts, analyze_request_pages
from nudgescan.plans import evaluation, inputs, monitoring, pages, requested_urls, sites
from nudgescan.sources import tables
from nudgescan.sources.recorded_web import RecordedWeb
from tests.helpers import assert_same_rows, physical_plan

PAGE_QUERIES = [
    pages.decode_page_bytes,
    pages.extract_page_text,
    pages.page_wording_features,
    pages.custom_keyword_scores,
    pages.page_keyword_report,
    pages.flag_page_passages,
    pages.explain_page_verdicts,
    pages.verdict_changes,
    sites.fetch_outcomes_by_site,
    sites.site_report,
    sites.top_pages_per_site,
    sites.persistent_urgency_claims,
    sites.model_disagreement,
    sites.vocabulary_coverage,
    monitoring.sentiment_by_verdict,
    monitoring.weekly_feature_drift,
    monitoring.approx_feature_quantiles,
    requested_urls.daily_request_report,
]


def test_text_scoring_uses_no_python_udf_or_shuffle(spark, small_dir):
    texts_df = tables.LABELED_TEXTS.load(spark, small_dir).select("text")
    plan = physical_plan(DetectorPair.load(spark, small_dir).with_flags(texts_df))
    assert not re.search("EvalPython|Exchange", plan)
    assert "ReadSchema: struct<text:string>" in plan


def test_text_features_use_whole_stage_codegen(spark, small_dir):
    plan = physical_plan(add_text_features(tables.LABELED_TEXTS.load(spark, small_dir)))
    assert "lambdafunction" not in plan
    assert plan.count("Project") == plan.count("*(1) Project") > 0


def get_sorted_or_shuffled_columns(df) -> set[str]:
    """Return the input column names of all Sort and Exchange nodes in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    node_inputs = re.findall(
        r"^\(\d+\) (?:Sort|\w*Exchange)\b.*\nInput.*", plan, re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(node_inputs)))


def test_scoring_does_not_sort_or_shuffle_page_content(
    spark, small_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 100)
    analyzed_df = analyze_request_pages(
        tables.PAGE_REQUESTS.load(spark, small_dir).select("url").distinct(),
        RecordedWeb(tables.PAGE_RESPONSES.load(spark, small_dir)),
        DetectorPair.load(spark, small_dir).linear,
        inputs.sentiment_model(spark, small_dir),
    )
    reports = (
        sites.site_report,
        sites.top_pages_per_site,
        requested_urls.daily_request_report,
    )
    for result_df in (analyzed_df, *(report(spark, small_dir) for report in reports)):
        assert "prediction" in get_sorted_or_shuffled_columns(result_df)
        assert not get_sorted_or_shuffled_columns(result_df) & {"content", "text"}


def test_pages_are_analyzed_without_a_shuffle(spark, small_dir):
    analyzed_df = analyze_texts(
        with_text(tables.PAGE_RESPONSES.load(spark, small_dir)),
        DetectorPair.load(spark, small_dir).forest,
        inputs.sentiment_model(spark, small_dir),
    )
    assert "Exchange" not in physical_plan(analyzed_df)


@pytest.mark.parametrize("query", PAGE_QUERIES, ids=lambda query: query.__name__)
def test_pages_are_parsed_and_tokenized_once(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert plan.count("read_markup(") == 1
    assert plan.count(r"\p{Alnum}+") <= 1
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(pages.page_keyword_report(spark, small_dir))
    assert "EqualTo(status,200)" in plan
    assert "ReadSchema: struct<response_id:bigint,status:int,content:binary>" in plan
    for query in (monitoring.approx_sites_analyzed, requested_urls.resolve_redirects):
        assert "content#" not in physical_plan(query(spark, small_dir))


@pytest.mark.parametrize("query", [sites.top_pages_per_site, evaluation.worst_mistakes])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", physical_plan(query(spark, small_dir))
    )


def test_site_scan_does_not_broadcast_visited_urls(spark, tmp_path):
    # The URLs are synthetic test data.
    rows = [("http://a.test/", ["http://a.test/", "http://a.test/new"], 0)]
    visited_dir = str(tmp_path / "seen")
    spark.createDataFrame(
        rows, "url string, links array<string>, depth int"
    ).write.parquet(visited_dir)
    frontier_df = site_scan._get_unvisited_links(spark.read.parquet(visited_dir), 0)
    assert "Broadcast" not in physical_plan(frontier_df)
    assert_same_rows(frontier_df, [("http://a.test/new",)])


def test_only_small_inputs_are_repartitioned_for_parallelism(
    spark, small_dir, monkeypatch
):
    assert "Exchange" in physical_plan(
        tables.DOCUMENTS.load(spark, small_dir, spread=True)
    )
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 100)
    assert "Exchange" not in physical_plan(
        tables.DOCUMENTS.load(spark, small_dir, spread=True)
    )


def test_repartitioned_read_supports_glob_patterns(spark, small_dir):
    documents_df = tables.DOCUMENTS.load(spark, small_dir)
    glob_df = tables.DOCUMENTS.read(spark, f"{small_dir}/doc*.parquet", spread=True)
    assert glob_df.count() == documents_df.count()
