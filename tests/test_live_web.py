"""Tests for the crawler, run against a fake HTTP backend."""

from collections import Counter
from datetime import UTC, datetime
from itertools import islice, pairwise

import pytest

from nudgescan.jobs.sites import scan_sites
from nudgescan.models.tabular import LinearDetector
from nudgescan.sources import live_web
from nudgescan.sources.cookies import cookie_header, update_cookie_jar
from nudgescan.sources.http_client import FetchSettings, HttpClient
from nudgescan.sources.live_web import crawl
from nudgescan.sources.recorded_web import RecordedWeb
from nudgescan.streaming.requested_urls import follow_live_requests
from tests.fake_web import FakeWeb
from tests.helpers import assert_same_rows, make_text_df
from tests.odd_tables import START, write_table


@pytest.fixture
def web(tmp_path_factory) -> FakeWeb:
    return FakeWeb(tmp_path_factory.mktemp("journal"), seconds_per_request=0.02)


def make_fetch_settings(web: FakeWeb, **overrides) -> FetchSettings:
    return FetchSettings(
        **{"pause_seconds": 0, "allow_private_hosts": True, **overrides}, connect=web
    )


def create_url_df(spark, urls):
    return make_text_df(spark, urls).toDF("url")


def test_crawl_records_response_or_error_for_every_url(spark, tmp_path, web):
    expected = [
        ("http://a.test/moved", 200, b"<p>hurry</p>", None),
        ("http://b.test/moved", 200, b"<p>hurry</p>", None),
        ("http://a.test/zipped", 200, b"shipping", None),
        ("http://a.test/missing", 404, b"gone", None),
        ("http://a.test/loop", None, None, "too_many_redirects"),
        ("http://a.test/escape", None, None, "unreachable"),
        ("http://a.test/bomb", None, None, "body_too_large"),
        ("http://a.test/slow", None, None, "timeout"),
        ("http://a.test/refused", None, None, "connection_error"),
        ("https://a.test/certificate", None, None, "tls_error"),
        ("http://a.test:port/", None, None, "invalid_url"),
        ("file:///etc/hosts", None, None, "invalid_url"),
        (None, None, None, "invalid_url"),
    ]
    requests_df = create_url_df(spark, [row[0] for row in expected])
    settings = make_fetch_settings(web, max_body_bytes=1000, tries=1)
    log_df = crawl(requests_df.union(requests_df), str(tmp_path), settings)
    assert_same_rows(RecordedWeb(log_df).fetch(requests_df), expected)
    requested_urls = [url for *_, url in web.requests()]
    assert (
        len(requested_urls)
        == len(set(requested_urls))
        == log_df.select("response_id").distinct().count()
    )
    assert all(url.startswith("http") for url in requested_urls)


def test_rerun_fetches_only_missing_or_stale_urls(spark, tmp_path, web, monkeypatch):
    monkeypatch.setattr(live_web, "URLS_PER_CORE", 2)
    urls = [f"http://a.test/{i}" for i in range(12)]
    log_dir = str(tmp_path / "log")
    crawl(create_url_df(spark, urls[:10]), log_dir, make_fetch_settings(web))
    assert (
        crawl(create_url_df(spark, urls), log_dir, make_fetch_settings(web)).count()
        == 12
    )
    assert len(web.requests()) == 12
    log_df = crawl(
        create_url_df(spark, urls[:1]),
        log_dir,
        make_fetch_settings(web),
        datetime.now(UTC),
    )
    assert log_df.select("response_id").distinct().count() == len(web.requests()) == 13


def test_crawl_respects_per_host_connection_limit(spark, tmp_path, web):
    urls = [f"http://{('hot', 'HOT', 'me@hot')[i % 3]}.test:80/{i}" for i in range(60)]
    crawl(
        create_url_df(spark, urls),
        str(tmp_path),
        make_fetch_settings(web, connections_per_host=2),
    )
    intervals = web.requests()
    assert len(intervals) == 60
    assert (
        max(
            sum(start <= ts < end for start, end, _ in intervals)
            for ts, *_ in intervals
        )
        <= 2
    )


def test_requests_to_same_host_are_rate_limited(web):
    targets = [{"url": f"http://a.test/{i}", "host": "a.test"} for i in range(4)]
    list(HttpClient(make_fetch_settings(web, pause_seconds=0.1)).exchanges(targets))
    assert all(
        current[0] - previous[1] >= 0.099
        for previous, current in pairwise(web.requests())
    )


def test_hot_host_does_not_block_other_hosts_in_same_task(web):
    hosts = ["hot.test" if i % 10 == 0 else f"{i}.test" for i in range(200)]
    targets = [
        {"url": f"http://{host}/{i}", "host": host} for i, host in enumerate(hosts)
    ]
    exchanges = HttpClient(make_fetch_settings(web, pause_seconds=60)).exchanges(
        targets
    )
    assert {exchange["host"] for exchange in islice(exchanges, 181)} == set(hosts)


def test_hot_host_gets_extra_batches_without_rereading_log(
    spark, tmp_path, web, monkeypatch
):
    reads, read_log = [], live_web._read_log
    monkeypatch.setattr(
        live_web, "_read_log", lambda *args: reads.append(1) or read_log(*args)
    )
    monkeypatch.setattr(live_web, "URLS_PER_CONNECTION", 2)
    urls = [f"http://hot.test/{i}" for i in range(40)] + ["http://a.test/moved"]
    log_df = crawl(create_url_df(spark, urls), str(tmp_path), make_fetch_settings(web))
    assert log_df.select("response_id").distinct().count() == 43
    assert all("hot.test" in url for *_, url in web.requests()[-8:])
    assert len(reads) == 2


def test_transient_errors_are_retried_within_and_across_runs(spark, tmp_path, web):
    requests_df = create_url_df(
        spark, [f"http://a.test/{path}" for path in ("flaky", "slow", "certificate")]
    )
    for max_attempts in (3, 1):
        log_df = crawl(
            requests_df, str(tmp_path), make_fetch_settings(web, tries=max_attempts)
        )
    attempts_by_path = Counter(url.rpartition("/")[2] for *_, url in web.requests())
    assert attempts_by_path == {"flaky": 3, "slow": 4, "certificate": 1}
    assert log_df.filter("status = 200").count() == 1


def test_cookies_persist_across_redirects(spark, tmp_path, web):
    requests_df = create_url_df(spark, ["http://a.test/guarded"])
    fetched_df = RecordedWeb(
        crawl(requests_df, str(tmp_path), make_fetch_settings(web))
    ).fetch(requests_df)
    assert_same_rows(fetched_df.drop("url"), [(200, b"<p>hurry</p>", None)])


def test_cookies_are_scoped_by_domain():
    jar = update_cookie_jar(
        None,
        "a.test",
        ["own=1; Path=/", "b=2; Domain=b.test", "wide=3; domain=.A.test"],
    )
    expected = {
        "a.test": "wide=3; own=1",
        "www.a.test": "wide=3",
        "b.test": "",
        "sofa.test": "",
    }
    assert {host: cookie_header(jar, host) for host in expected} == expected


def test_scan_sites_crawls_live_pages(spark, odd_dir, tmp_path, web):
    write_table(
        tmp_path / "in.parquet",
        "page_requests",
        [(1, "http://a.test/index", START, START)],
    )
    paths = str(tmp_path / "in.parquet"), str(tmp_path / "out")
    result_df = scan_sites(
        spark,
        *paths,
        LinearDetector.load(spark, odd_dir),
        settings=make_fetch_settings(web),
    )
    expected = [
        ("http://a.test/index", 0, False, None),
        ("http://a.test/moved", 1, True, None),
    ]
    assert_same_rows(result_df, expected)


def test_slow_response_body_times_out(web):
    client = HttpClient(make_fetch_settings(web, deadline_seconds=0.001))
    (exchange,) = client.exchanges([{"url": "http://a.test/", "host": "a.test"}])
    assert exchange["transport_error"] == "timeout"


def test_private_addresses_are_blocked_by_default(web):
    hosts = ["127.0.0.1", "10.0.0.7", "169.254.0.1", "[::1]", "0x7f.1"]
    targets = [{"url": f"http://{host}/", "host": host} for host in hosts]
    exchanges = HttpClient(FetchSettings(connect=web)).exchanges(targets)
    assert {exchange["transport_error"] for exchange in exchanges} == {
        "private_address"
    }
    assert not web.requests()


def test_request_stream_fetches_and_scores_live_pages(spark, odd_dir, tmp_path, web):
    detector = LinearDetector.load(spark, odd_dir)
    paths = ["moved", "zipped", "slow"]
    rows = [(i, f"http://a.test/{path}", START, START) for i, path in enumerate(paths)]
    write_table(tmp_path / "in" / "requests.parquet", "page_requests", rows * 2)
    result_df = follow_live_requests(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        detector,
        settings=make_fetch_settings(web),
    )
    assert_same_rows(
        result_df.select("request_id", "prediction", "sentiment", "error"),
        [
            (0, True, None, None),
            (1, False, None, None),
            (2, None, "", "Failed to retrieve data"),
        ],
    )
