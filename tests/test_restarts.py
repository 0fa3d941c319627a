"""Tests that job and stream output is unaffected by batching, duplicate input or restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nudgescan.jobs import archive, requested_urls, sites
from nudgescan.models.tabular import DetectorPair
from nudgescan.plans import inputs
from nudgescan.plans.corpus_sql import FILE_VOCABULARY
from nudgescan.plans.requested_urls_sql import FETCHED_PAGES
from nudgescan.sources import tables
from nudgescan.sources.recorded_web import RecordedWeb
from nudgescan.storage import merged
from nudgescan.storage.results import read_current
from nudgescan.streaming import responses
from nudgescan.streaming.requested_urls import follow_requests
from nudgescan.streaming.vocabulary import follow_vocabulary
from tests.expected import expected_for
from tests.helpers import assert_same_rows, collect_tuples, run_sql
from tests.odd_tables import (
    TSV_FILES,
    START,
    make_edge_case_requests,
    make_edge_case_responses,
    make_response,
    write_table,
)


@pytest.fixture(scope="module")
def detectors(spark, odd_dir) -> DetectorPair:
    return DetectorPair.load(spark, odd_dir)


@pytest.fixture(params=["snapshots", "changes"])
def either_table_layout(request, monkeypatch) -> None:
    if request.param == "changes":
        monkeypatch.setattr(merged, "ALWAYS_REWRITE_BYTES", 0)
        monkeypatch.setattr(merged, "MAX_PENDING_SHARE", 100)


def make_overlapping_batches(rows: list[dict]) -> list[list[dict]]:
    """Shuffle the rows and split them into three overlapping batches."""
    shuffled = random.Random(6).sample(rows, len(rows))
    return [shuffled[offset::3] + shuffled[:25] for offset in range(3)]


def make_counting_detector(spark, detector) -> SimpleNamespace:
    """Wrap a detector to count classified rows in a ``texts`` accumulator."""
    text_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: text_count.add(1) or text).asNondeterministic()
    return SimpleNamespace(
        texts=text_count,
        classify=lambda df: detector.classify(
            df.withColumn("text", counting_udf("text"))
        ),
    )


def remove_last_commit(output: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_crash(tmp_path: Path, table: str, rows: list[dict], job):
    """Run the job after writing each input batch, simulating a crash at the end of the second run.

    Each file's modification time is a month earlier than the previous one's, to simulate
    late-arriving files.
    """
    for batch_id, batch in enumerate(make_overlapping_batches(rows)):
        path = tmp_path / "in" / f"{batch_id}.parquet"
        mtime = START - timedelta(30 * batch_id)
        write_table(path, table, batch)
        os.utime(path, (mtime.timestamp(), mtime.timestamp()))
        result_df = job(str(tmp_path / "in"), str(tmp_path / "out"))
        if batch_id == 1:
            remove_last_commit(tmp_path / "out")
    return result_df


def test_request_stream_writes_each_result_exactly_once(
    spark, odd_dir, tmp_path, detectors
):
    log_path = tables.PAGE_RESPONSES.path(odd_dir)
    model = inputs.sentiment_model(spark, odd_dir)

    def job(source: str, output: str):
        return follow_requests(spark, source, log_path, output, detectors.linear, model)

    result_df = run_with_crash(
        tmp_path, "page_requests", make_edge_case_requests(), job
    )
    assert_same_rows(result_df, expected_for(odd_dir).analyze_request_stream())


def test_response_stream_writes_each_result_exactly_once(
    spark, odd_dir, tmp_path, detectors
):
    model = inputs.sentiment_model(spark, odd_dir)

    def job(source: str, output: str):
        return responses.follow_responses(
            spark, source, output, detectors.forest, model
        )

    result_df = run_with_crash(
        tmp_path, "page_responses", make_edge_case_responses(), job
    )
    assert_same_rows(result_df, expected_for(odd_dir).analyze_response_stream())


def test_late_data_updates_past_hourly_counts(spark, odd_dir, tmp_path, detectors):
    def job(source: str, output: str):
        return responses.follow_hourly_counts(spark, source, output, detectors.linear)

    result_df = run_with_crash(
        tmp_path, "page_responses", make_edge_case_responses(), job
    )
    assert_same_rows(result_df, expected_for(odd_dir).stream_hourly_verdicts())


def test_late_data_backdates_site_alerts(
    spark, sample_dir, tmp_path, either_table_layout
):
    expected = expected_for(sample_dir)
    detector = DetectorPair.load(spark, sample_dir).linear

    def job(source: str, output: str):
        return responses.follow_site_alerts(spark, source, output, detector)

    rows = [vars(row) for row in expected.table("page_responses")]
    result_df = run_with_crash(tmp_path, "page_responses", rows, job)
    assert_same_rows(result_df, expected.stream_site_alerts())
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "out" / "_checkpoint")
    )
    assert state_df.count() == len(
        {(page.host, page.url) for page in expected.readable if page.flagged}
    )


def test_no_annotation_file_is_counted_twice(
    spark, odd_dir, tmp_path, either_table_layout
):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    for name, lines in TSV_FILES.items():
        (source / name.replace("é", "e")).write_text("\n".join(lines), encoding="utf-8")
        result_df = follow_vocabulary(spark, str(source), str(output))
        remove_last_commit(output)
    assert_same_rows(result_df, collect_tuples(run_sql(FILE_VOCABULARY, odd_dir)))


def test_verdicts_merge_in_any_order(
    spark, odd_dir, tmp_path, detectors, either_table_layout
):
    table = archive.verdict_table(spark, str(tmp_path / "out"))
    batches = make_overlapping_batches(make_edge_case_responses())
    for batch_id, batch in enumerate([*batches, batches[0]]):
        write_table(tmp_path / f"{batch_id}.parquet", "page_responses", batch)
        batch_df = tables.PAGE_RESPONSES.read(
            spark, str(tmp_path / f"{batch_id}.parquet")
        )
        table.merge(archive.build_verdict_updates(batch_df, detectors.linear), batch_id)
    assert_same_rows(table.read(), expected_for(odd_dir).refresh_verdict_table())


def test_late_response_does_not_overwrite_newer_verdict(
    spark, odd_dir, tmp_path, detectors
):
    def job(source: str, output: str):
        return archive.refresh_verdicts(spark, source, output, detectors.linear)

    result_df = run_with_crash(
        tmp_path, "page_responses", make_edge_case_responses(), job
    )
    assert_same_rows(result_df, expected_for(odd_dir).refresh_verdict_table())


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_refresh_merges_files_with_overlapping_time_ranges(
    spark, sample_dir, tmp_path, order
):
    expected = expected_for(sample_dir)
    detector = DetectorPair.load(spark, sample_dir).linear
    for parity in order:
        rows = [
            vars(row)
            for row in expected.table("page_responses")
            if row.response_id % 2 == parity
        ]
        write_table(tmp_path / "in" / f"{parity}.parquet", "page_responses", rows)
        result_df = archive.refresh_verdicts(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), detector
        )
    assert_same_rows(result_df, expected.refresh_verdict_table())


def test_refresh_scores_only_new_responses_despite_equal_stored_at(
    spark, tmp_path, detectors
):
    detector = make_counting_detector(spark, detectors.linear)
    for i, body in enumerate([b"hurry", b"shipping"], 1):
        row = make_response(i, f"http://a.test/{i}", body, stored_at=START)
        write_table(tmp_path / "in" / f"{i}.parquet", "page_responses", [row])
        result_df = archive.refresh_verdicts(
            spark, f"{tmp_path}/in/*.parquet", f"{tmp_path}/out", detector
        )
        assert detector.texts.value == i
    assert_same_rows(
        result_df.select("response_id", "prediction"), [(1, True), (2, False)]
    )


def test_page_is_scored_only_on_first_request(spark, tmp_path, detectors):
    detector = make_counting_detector(spark, detectors.linear)
    log_path = tmp_path / "log.parquet"
    write_table(
        log_path,
        "page_responses",
        [make_response(i, f"http://a.test/{i}", b"hurry") for i in range(50)],
    )
    for run, (page_ids, expected_count) in enumerate(
        [([1, 2, 2], 2), ([2, 3], 3), ([1], 3)]
    ):
        rows = [
            (10 * run + i, f"http://a.test/{page_id}", START, START)
            for i, page_id in enumerate(page_ids)
        ]
        write_table(tmp_path / "in" / f"{run}.parquet", "page_requests", rows)
        result_df = follow_requests(
            spark, f"{tmp_path}/in", str(log_path), f"{tmp_path}/out", detector
        )
        assert detector.texts.value == expected_count
    assert result_df.filter("prediction").count() == 6


def test_site_scan_resumes_from_last_completed_depth(
    spark, odd_dir, tmp_path, detectors
):
    args = tables.PAGE_REQUESTS.path(odd_dir), str(tmp_path), detectors.linear
    kwargs = {
        "endpoints": tables.WEB_ENDPOINTS.path(odd_dir),
        "settings": inputs.ENDPOINT_FETCH_SETTINGS,
    }
    expected = list(expected_for(odd_dir).scan_whole_sites())
    shallow_df = sites.scan_sites(spark, *args, max_depth=1, **kwargs)
    assert_same_rows(shallow_df, [row for row in expected if row[1] <= 1])
    assert max(row[1] for row in expected) == 3
    assert_same_rows(sites.scan_sites(spark, *args, **kwargs), expected)


def test_rerun_fetches_only_missing_requests(spark, tmp_path):
    requests_path = tmp_path / "requests.parquet"
    log_path = tmp_path / "log.parquet"
    output = str(tmp_path / "out")
    for request_ids, body in [([1], b"old"), ([1, 2, 2], b"new"), ([1, 2], b"newer")]:
        rows = [
            (request_id, "http://a.test/", START, START) for request_id in request_ids
        ]
        write_table(requests_path, "page_requests", rows)
        write_table(
            log_path, "page_responses", [make_response(1, "http://a.test/", body)]
        )
        result_df = requested_urls.fetch_requests(
            spark, str(requests_path), str(log_path), output
        )
    assert_same_rows(
        result_df.select("request_id", "content"), [(1, b"old"), (2, b"new")]
    )


def test_interrupted_fetch_preserves_completed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    sources = tables.PAGE_REQUESTS.path(odd_dir), tables.PAGE_RESPONSES.path(odd_dir)
    original_fetch = RecordedWeb.fetch
    batch_sizes = []

    def interrupt_second_fetch(web, requests_df):
        batch_sizes.append(requests_df.count())
        if len(batch_sizes) == 2:
            raise KeyboardInterrupt
        return original_fetch(web, requests_df)

    monkeypatch.setattr(RecordedWeb, "fetch", interrupt_second_fetch)
    with pytest.raises(KeyboardInterrupt):
        requested_urls.fetch_requests(spark, *sources, str(tmp_path), batches=2)
    result_df = requested_urls.fetch_requests(spark, *sources, str(tmp_path), batches=2)
    assert batch_sizes[0] > 0 and batch_sizes[2:] == [0, batch_sizes[1]]
    assert_same_rows(result_df, collect_tuples(run_sql(FETCHED_PAGES, odd_dir)))


def test_rescore_archive_is_idempotent(spark, odd_dir, tmp_path):
    sources = (
        tables.LABELED_TEXTS.path(odd_dir),
        tables.PAGE_RESPONSES.path(odd_dir),
        odd_dir,
    )
    for _ in range(2):
        archive.rescore_archive(spark, *sources, str(tmp_path))
    stored_df = read_current(spark, str(tmp_path))
    assert_same_rows(stored_df, expected_for(odd_dir).rescore_stored_pages())
