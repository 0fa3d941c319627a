"""Hot keys are distributed across tasks, and query plans for large inputs return the same results."""

import random
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nudgescan.operators import skew
from nudgescan.operators.custom_keywords import score_keyword_lists
from nudgescan.operators.pages import (
    transform_latest_responses,
    explode_passages,
    extract_readable_pages,
)
from nudgescan.operators.skew import (
    LookupTable,
    bloom_filter,
    changed_rows,
    compute_per_distinct_key,
    prefilter_by_ids,
)
from nudgescan.plans import inputs, requested_urls, sites
from nudgescan.plans.requested_urls_sql import FETCHED_PAGES, REDIRECT_OUTCOMES
from nudgescan.sources.endpoint_web import endpoint_web
from nudgescan.sources.tables import (
    KEYWORD_LISTS,
    PAGE_RESPONSES,
    WEB_ENDPOINTS,
    collect_bounded,
)
from tests.expected import expected_for
from tests.helpers import (
    assert_same_rows,
    partition_sizes,
    physical_plan,
    collect_tuples,
    run_sql,
)


def test_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": "32"})
    rows = [(row_id, (0, None, row_id)[row_id % 3]) for row_id in range(30_000)]
    joined_df = compute_per_distinct_key(
        spark.createDataFrame(rows, "id long, key long"),
        "key",
        lambda keys_df: keys_df.filter("key != 5").withColumn("next", F.col("key") + 1),
    )
    expected = [
        (row_id, key, None if key in (None, 5) else key + 1) for row_id, key in rows
    ]
    assert_same_rows(joined_df, expected)
    assert max(partition_sizes(joined_df)) < 3000


def test_lookup_table_is_broadcast_only_below_threshold(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "64KB"})
    df = spark.range(300).selectExpr("id AS row", "id % 150 AS id")
    for width, should_broadcast in ((10, True), (1000, False)):
        table = LookupTable.build(
            spark.range(100).withColumn("text", F.lit("x" * width)), "id"
        )
        assert table.fits_broadcast is should_broadcast
        expected = [
            (n, n % 150, "x" * width if n % 150 < 100 else None) for n in range(300)
        ]
        assert_same_rows(table.attach(df), expected)


def test_lookup_table_is_sized_and_materialized_in_one_job(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "lookup")
    try:
        LookupTable.build(spark.range(100), "id")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("lookup")) == 1
    for empty_df in (
        spark.range(0),
        spark.range(9).limit(0),
        spark.range(9).filter("id < 0"),
    ):
        assert LookupTable.build(empty_df.groupBy("id").count(), "id").fits_broadcast


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BLOOM_WORDS", 256)
    filtered_df = bloom_filter(spark.range(100_000), spark.range(0, 100_000, 100), "id")
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert filtered_df.count() < 2000


def test_scan_returns_only_latest_responses_for_requested_urls(spark, odd_dir):
    scanned_dfs = []
    urls_df = spark.createDataFrame([("http://shop.test/",)], "url string")
    transform_latest_responses(
        PAGE_RESPONSES.load(spark, odd_dir),
        lambda df: scanned_dfs.append(df) or df,
        urls_df,
    )
    latest = expected_for(odd_dir).latest["http://shop.test/"]
    assert set(collect_tuples(scanned_dfs[0].select("response_id"))) == {
        (latest.response_id,)
    }


def test_saturated_bloom_filter_does_not_change_results(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(skew, "BLOOM_WORDS", 1)
    for query in (sites.site_report, requested_urls.analyze_requested_pages):
        assert_same_rows(
            query(spark, odd_dir), getattr(expected_for(odd_dir), query.__name__)()
        )


def test_responses_are_deduplicated_per_batch_before_scoring(spark):
    responses_df = spark.range(0, 9000, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id) AS response_id",
        "200 AS status",
        "binary('<p>a<p>b') AS content",
    )
    assert extract_readable_pages(responses_df).count() == 6000 + 2
    assert explode_passages(responses_df).count() == 2 * (6000 + 2)
    assert (
        physical_plan(extract_readable_pages(responses_df)).count("ArrowEvalPython")
        == 1
    )


def test_detects_changes_across_partitions_of_hot_key(spark, as_if_large, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "40"})
    rng = random.Random(3)
    rows = sorted(
        (rng.choice("aaaaaabbcd"), time, rng.random() < 0.5) for time in range(90)
    )
    df = spark.createDataFrame(rows, "key string, time int, flag boolean")
    changes_df = changed_rows(df, "key", ["time"], "flag").select(
        "key", "time", "previous.time"
    )
    expected = [
        (current[0], current[1], previous[1])
        for previous, current in pairwise(rows)
        if previous[0] == current[0] and previous[2] != current[2]
    ]
    assert_same_rows(changes_df, expected)


def test_redirects_and_requests_resolve_without_broadcast(spark, odd_dir, as_if_large):
    for query, sql in [
        (requested_urls.resolve_redirects, REDIRECT_OUTCOMES),
        (requested_urls.fetch_pages, FETCHED_PAGES),
    ]:
        assert_same_rows(query(spark, odd_dir), collect_tuples(run_sql(sql, odd_dir)))
    streamed_df = requested_urls.analyze_request_stream(spark, odd_dir)
    assert_same_rows(streamed_df, expected_for(odd_dir).analyze_request_stream())


def test_plan_size_estimate_does_not_compound_across_redirect_hops(spark, as_if_large):
    # A synthetic chain of eight redirects.
    urls = [f"http://a.test/{i}" for i in range(9)]
    rows = [
        (
            i,
            url,
            "a.test",
            302 if target else 200,
            target,
            url.encode(),
            0,
            0,
            False,
            None,
        )
        for i, (url, target) in enumerate(pairwise([*urls, None]))
    ]
    web = endpoint_web(
        spark.createDataFrame(rows, WEB_ENDPOINTS.schema),
        inputs.ENDPOINT_FETCH_SETTINGS,
    )
    chains_df = web._chains.rows
    assert_same_rows(
        chains_df, [(url, urls[-1], 8 - i) for i, url in enumerate(urls[:-1])]
    )
    assert chains_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


def test_multi_pass_keyword_scoring_returns_same_scores(spark, odd_dir):
    pages_df = extract_readable_pages(inputs.responses(spark, odd_dir))
    keywords_df = KEYWORD_LISTS.load(spark, odd_dir)
    scores_df = score_keyword_lists(
        pages_df, "response_id", keywords_df, characters_per_pass=25
    )
    assert_same_rows(scores_df, expected_for(odd_dir).custom_keyword_scores())
    assert score_keyword_lists(pages_df, "response_id", keywords_df.limit(0)).isEmpty()


def test_collect_bounded_rejects_table_over_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "the table")) == 5
    with pytest.raises(ValueError, match="the table has more than 5 rows"):
        collect_bounded(spark.range(6), 5, "the table")


@pytest.mark.parametrize("count", [1, 11, skew.MAX_PUSHDOWN_IDS])
def test_id_predicate_pushdown_prunes_row_groups(spark, tmp_path, count):
    log_path = str(tmp_path / "log.parquet")
    row_group_size = 20
    pq.write_table(
        pa.table({"id": range(40_000)}), log_path, row_group_size=row_group_size
    )
    ids = random.Random(count).sample(range(40_000), count)
    filtered_df = prefilter_by_ids(
        spark.read.parquet(log_path), spark.createDataFrame(pa.table({"id": ids})), "id"
    )
    assert sorted(row.id for row in filtered_df.collect()) == sorted(ids)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        count <= scan.metrics().apply("numOutputRows").value() <= count * row_group_size
    )


@pytest.mark.parametrize(
    "ids", [[], [None], [3, None, 3, -2], [*range(-5, 60, 2), 2**40]]
)
@pytest.mark.parametrize("max_listed", [0, 3, 100])
def test_prefilter_returns_same_rows_above_and_below_pushdown_limit(
    spark, ids, max_listed
):
    ids_df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    filtered_df = prefilter_by_ids(spark.range(-3, 50), ids_df, "id", max_listed)
    assert_same_rows(
        filtered_df, [(row_id,) for row_id in range(-3, 50) if row_id in ids]
    )
