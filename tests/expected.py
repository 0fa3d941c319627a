"""Plain Python reference implementations for queries that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from functools import cache, cached_property
from statistics import fmean
from types import SimpleNamespace
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq

from nudgescan.plans.corpus_sql import CLEAN_CORPUS
from nudgescan.plans.evaluation_sql import MODEL_SELECTION
from tests import by_hand
from tests.by_hand import BUILT_IN_LISTS
from tests.helpers import collect_tuples, run_sql, make_text_df

FETCH_ERROR_MESSAGE = "Failed to retrieve data"
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def group_by_key(rows: Iterable, key: Callable) -> Iterable[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def mean(values: Iterable[float]) -> float | None:
    values = list(values)
    return fmean(values) if values else None


@cache
def expected_for(data_dir: str) -> "Expected":
    return Expected(data_dir)


def expected_predictions(spark, detector, data_dir: str) -> list[tuple]:
    """Return each request ID with the detector's prediction for its reference page text."""
    texts = {row[0]: row[2] for row in expected_for(data_dir).scrape_requested_pages()}
    classified_df = detector.classify(
        make_text_df(spark, filter(None, set(texts.values())))
    )
    predictions = dict(collect_tuples(classified_df.select("text", "prediction")))
    return [(request_id, predictions.get(text)) for request_id, text in texts.items()]


class Expected:
    """Expected results, computed in memory. Methods named after a query produce its rows."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.features = {row.feature: row for row in self.table("detector_features")}
        self.terms = {name for name, row in self.features.items() if row.kind == "term"}
        self.intercept = next(
            row.weight for row in self.features.values() if row.kind == "intercept"
        )
        self.nodes = {
            (row.tree_no, row.node_no): row for row in self.table("detector_nodes")
        }
        self.pieces = {row.piece: row for row in self.table("subword_pieces")}
        self.requests = {
            row.request_id: row for row in self.table("page_requests")
        }.values()
        deduplicated = {
            row.response_id: row for row in self.table("page_responses")
        }.values()
        self.responses = sorted(
            deduplicated, key=lambda row: (row.fetched_at, row.response_id)
        )
        self.encoded = cache(self._encoded)
        for page in self.responses:
            html = by_hand.decode(page.content or b"")[1]
            page.passages = by_hand.passages(html) if page.status == 200 else []
            page.text = " ".join(page.passages) if page.status == 200 else None
            page.flagged = self.margin(page.text) > 0 if page.text else None
        self.readable = [page for page in self.responses if page.text]
        self.latest = {page.url: page for page in self.responses}

    def table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def feature_values(self, text: str) -> dict[str, float]:
        counts = Counter(token for token in by_hand.tokens(text) if token in self.terms)
        tf_idf = {
            term: count * self.features[term].idf for term, count in counts.items()
        }
        return tf_idf | by_hand.scalar_features(text)

    def margin(self, text: str) -> float:
        values = self.feature_values(text).items()
        return self.intercept + sum(
            value * self.features[name].weight for name, value in values
        )

    def forest_flags(self, text: str | None) -> bool | None:
        if not text:
            return None
        values = self.feature_values(text)
        leaf_probabilities = []
        for node in [node for node in self.nodes.values() if node.node_no == 1]:
            while not node.is_leaf:
                goes_right = values.get(node.feature, 0) > node.threshold
                node = self.nodes[node.tree_no, 2 * node.node_no + goes_right]
            leaf_probabilities.append(node.flagged_share)
        return fmean(leaf_probabilities) > 0.5

    def _encoded(self, text: str) -> SimpleNamespace:
        pieces = by_hand.subword_pieces(text, self.pieces)
        rows = [self.pieces[piece] for piece in ["[CLS]", *pieces[:510], "[SEP]"]]
        negative = fmean(row.negative_weight for row in rows)
        positive = fmean(row.positive_weight for row in rows)
        return SimpleNamespace(
            ids=[row.token_id for row in rows],
            truncated=len(pieces) > 510,
            logits=(negative, positive),
            sentiment="Positive" if positive > negative else "Negative",
        )

    def sentiment_and_error(self, text: str | None) -> tuple[str, str | None]:
        return (
            (self.encoded(text).sentiment, None) if text else ("", FETCH_ERROR_MESSAGE)
        )

    def visit(self, url: str | None) -> SimpleNamespace:
        missing_page = SimpleNamespace(text=None, flagged=None, status=None)
        if not (url or "").lower().startswith(("http://", "https://")):
            return missing_page
        for _ in range(31):
            page = self.latest.get(url, missing_page)
            if page.status not in REDIRECT_STATUSES or page.redirect_url is None:
                return page
            url = page.redirect_url
        return missing_page

    @cached_property
    def endpoints(self) -> dict[str, SimpleNamespace]:
        return {row.url: row for row in self.table("web_endpoints")}

    def ask(self, url: str | None) -> SimpleNamespace | str:
        """Simulate a request and return the final endpoint after redirects, or an error code."""
        if not (url or "").lower().startswith(("http://", "https://")):
            return "invalid_url"
        cookie_hosts = set()
        for _ in range(31):
            if not (endpoint := self.endpoints.get(url)):
                return "unreachable"
            if endpoint.resets >= 3 or endpoint.delay_ms > 10_000:
                return "connection_error" if endpoint.resets >= 3 else "timeout"
            if endpoint.consent_url is not None and endpoint.host not in cookie_hosts:
                url = endpoint.consent_url
                continue
            cookie_hosts |= {endpoint.host} if endpoint.sets_cookie else set()
            if (
                endpoint.status not in REDIRECT_STATUSES
                or endpoint.redirect_url is None
            ):
                return (
                    "body_too_large"
                    if len(endpoint.content or b"") > 2**20
                    else endpoint
                )
            url = endpoint.redirect_url
        return "too_many_redirects"

    def rehearse_live_fetch(self):
        for request in self.requests:
            result = self.ask(request.url)
            fields = (
                (None, None, result)
                if isinstance(result, str)
                else (result.status, result.content, None)
            )
            yield request.request_id, request.url, *fields

    def scan_whole_sites(self):
        queue = [
            (url, 0) for url in {request.url for request in self.requests} - {None}
        ]
        seen = {url for url, _ in queue}
        for url, depth in queue:
            page = self.ask(url)
            is_success = not isinstance(page, str) and page.status == 200
            html = by_hand.decode(page.content or b"")[1] if is_success else ""
            text = " ".join(by_hand.passages(html))
            yield (
                (url, depth, self.margin(text) > 0, None)
                if text
                else (url, depth, None, FETCH_ERROR_MESSAGE)
            )
            for link in {
                urljoin(page.url, href).partition("#")[0]
                for href in by_hand.hrefs(html)
            }:
                parts = urlsplit(link)
                is_internal = (
                    parts.scheme in ("http", "https") and parts.netloc == page.host
                )
                if is_internal and link not in seen:
                    seen.add(link)
                    queue.append((link, depth + 1))

    def unknown_tokens(self, pages: Iterable) -> list[str]:
        tokens = (token for page in pages for token in by_hand.tokens(page.text))
        return [token for token in tokens if token not in self.terms]

    def encode_subwords(self):
        for row in self.table("labeled_texts"):
            if row.text is not None:
                encoded = self.encoded(row.text)
                yield row.text_id, encoded.ids, [1] * len(
                    encoded.ids
                ), encoded.truncated

    def predict_sentiment(self):
        for row in self.table("labeled_texts"):
            if row.text is not None:
                encoded = self.encoded(row.text)
                yield row.text_id, *encoded.logits, encoded.sentiment

    def decode_page_bytes(self):
        for page in self.responses:
            if page.content is not None:
                yield page.response_id, *by_hand.decode(page.content)

    def extract_page_text(self):
        return [(page.response_id, page.text) for page in self.responses]

    def page_wording_features(self):
        for page in self.table("pages"):
            text = " ".join(by_hand.passages(page.html or ""))
            yield page.page_id, page.url, *by_hand.scalar_features(text).values()

    def analyze_stored_html(self):
        for page in self.table("pages"):
            text = " ".join(by_hand.passages(page.html or ""))
            flagged = self.margin(text) > 0 if text else None
            yield page.page_id, page.url, flagged, *self.sentiment_and_error(text)

    def custom_keyword_scores(self):
        entries = [row for row in self.table("keyword_lists") if row.term]
        for page in self.readable:
            text = page.text.lower()
            scores = Counter(
                row.list_name for row in entries if row.term.lower() in text
            )
            yield from ((page.response_id, *score) for score in scores.items())

    def page_keyword_report(self):
        for page in self.readable:
            text = page.text.lower()
            for name, keywords in BUILT_IN_LISTS.items():
                for word in {keyword for keyword in keywords if keyword in text}:
                    yield page.response_id, name, word, text.count(word), text.index(
                        word
                    ) + 1

    def flag_page_passages(self):
        for page in self.readable:
            for passage_no, passage in enumerate(page.passages, 1):
                if (margin := self.margin(passage)) > 0:
                    yield page.response_id, passage_no, passage, 1 / (
                        1 + math.exp(-margin)
                    )

    def explain_page_verdicts(self):
        for page in [page for page in self.readable if page.flagged]:
            values = self.feature_values(page.text).items()
            contributions = [
                (name, value, value * self.features[name].weight)
                for name, value in values
            ]
            contributions.sort(
                key=lambda row: (-row[2], self.features[row[0]].feature_no)
            )
            for rank, row in enumerate(
                [row for row in contributions if row[2] > 0][:5], 1
            ):
                yield page.response_id, rank, *row

    def verdict_changes(self):
        last_seen = {}
        for page in self.readable:
            previous = last_seen.get(page.url, page)
            if previous.flagged != page.flagged:
                change = page.response_id, page.url, page.fetched_at, page.flagged
                yield *change, previous.response_id, previous.fetched_at
            last_seen[page.url] = page

    def rescore_stored_pages(self):
        selection = run_sql(
            f"SELECT model FROM ({MODEL_SELECTION}) WHERE selected", self.data_dir
        )
        model = selection["model"][0].as_py()
        for page in self.responses:
            flagged = (
                self.forest_flags(page.text)
                if model == "random_forest"
                else page.flagged
            )
            yield page.response_id, page.url, model, flagged, (
                None if page.text else FETCH_ERROR_MESSAGE
            )

    def refresh_verdict_table(self):
        for url, pages in group_by_key(self.responses, lambda page: page.url):
            latest = pages[-1]
            verdict = latest.flagged, None if latest.text else FETCH_ERROR_MESSAGE
            yield url, latest.response_id, latest.fetched_at, pages[
                0
            ].fetched_at, *verdict

    def analyze_response_stream(self):
        for page in self.responses:
            analysis = self.forest_flags(page.text), *self.sentiment_and_error(
                page.text
            )
            yield page.response_id, page.url, *analysis

    def scrape_requested_pages(self):
        return [
            (row.request_id, row.url, self.visit(row.url).text) for row in self.requests
        ]

    def analyze_request_stream(self):
        for row in self.requests:
            page = self.visit(row.url)
            analysis = page.flagged, *self.sentiment_and_error(page.text)
            yield row.request_id, row.url, row.requested_at, *analysis

    def analyze_requested_pages(self):
        return [(*row[:2], *row[3:]) for row in self.analyze_request_stream()]

    def daily_request_report(self):
        for date, rows in group_by_key(
            self.analyze_request_stream(), lambda row: row[2].date()
        ):
            _, urls, _, verdicts, sentiments, errors = zip(*rows, strict=True)
            counts = (
                errors.count(FETCH_ERROR_MESSAGE),
                verdicts.count(True),
                sentiments.count("Positive"),
            )
            flagged_rate = mean(verdict for verdict in verdicts if verdict is not None)
            yield date, len(rows), len(set(urls) - {None}), *counts, flagged_rate

    def fetch_outcomes_by_site(self):
        def classify_outcome(page) -> str:
            if page.status == 200:
                return "readable" if page.text else "no_text"
            if page.status is None:
                return "no_answer"
            return "redirect" if page.status in REDIRECT_STATUSES else "bad_status"

        for host, fetches in group_by_key(self.responses, lambda page: page.host):
            for outcome, pages in group_by_key(fetches, classify_outcome):
                urls = {page.url for page in pages}
                yield host, outcome, len(pages), len(urls), len(pages) / len(fetches)

    def site_report(self):
        for host, pages in group_by_key(self.latest.values(), lambda page: page.host):
            flags = [page.flagged for page in pages if page.text]
            scalars = [
                by_hand.scalar_features(page.text) for page in pages if page.text
            ]
            means = [
                mean(row[f"{name}_score"] for row in scalars) for name in BUILT_IN_LISTS
            ]
            yield host, len(pages), len(flags), sum(flags), mean(flags), *means

    def top_pages_per_site(self):
        flagged_pages = [page for page in self.latest.values() if page.flagged]
        for host, pages in group_by_key(flagged_pages, lambda page: page.host):
            pages.sort(key=lambda page: (-self.margin(page.text), page.response_id))
            for rank, page in enumerate(pages[:5], 1):
                yield host, rank, page.url, page.response_id, self.margin(page.text)

    def persistent_urgency_claims(self):
        claims = defaultdict(list)
        for page in self.readable:
            for passage in set(page.passages):
                if (
                    by_hand.scalar_features(passage)["urgency_score"]
                    and self.margin(passage) > 0
                ):
                    claims[page.host, passage].append(page)
        for claim, pages in claims.items():
            first_seen = pages[0].fetched_at
            last_seen = pages[-1].fetched_at
            if last_seen - first_seen >= timedelta(hours=168):
                yield *claim, first_seen, last_seen, len(pages), len(
                    {page.url for page in pages}
                )

    def model_disagreement(self):
        for host, pages in group_by_key(self.readable, lambda page: page.host):
            pairs = [(page.flagged, self.forest_flags(page.text)) for page in pages]
            counts = [
                pairs.count((linear, forest))
                for linear in (True, False)
                for forest in (True, False)
            ]
            yield host, len(pages), *counts, mean(
                linear != forest for linear, forest in pairs
            )

    def vocabulary_coverage(self):
        for host, pages in group_by_key(self.readable, lambda page: page.host):
            n_tokens = sum(len(by_hand.tokens(page.text)) for page in pages)
            oov_tokens = self.unknown_tokens(pages)
            n_known = n_tokens - len(oov_tokens)
            coverage = n_known / n_tokens if n_tokens else None
            yield host, len(pages), n_tokens, n_known, len(set(oov_tokens)), coverage

    def stream_site_alerts(self):
        flagged_pages = [page for page in self.readable if page.flagged]
        for host, pages in group_by_key(flagged_pages, lambda page: page.host):
            times = sorted(
                fetches[0].fetched_at
                for _, fetches in group_by_key(pages, lambda page: page.url)
            )
            yield host, len(times), times[0], times[2] if len(times) > 2 else None

    def stream_hourly_verdicts(self):
        hourly_groups = group_by_key(
            self.responses,
            lambda page: page.fetched_at.replace(minute=0, second=0, microsecond=0),
        )
        for hour, pages in hourly_groups:
            flags = [page.flagged for page in pages]
            yield hour, len(pages), flags.count(None), flags.count(True)

    def sentiment_by_verdict(self):
        for flagged, group in group_by_key(self.readable, lambda page: page.flagged):
            for label, pages in group_by_key(
                group, lambda page: self.encoded(page.text).sentiment
            ):
                hosts = {page.host for page in pages}
                n_truncated = sum(self.encoded(page.text).truncated for page in pages)
                yield flagged, label, len(pages), len(hosts), n_truncated, len(
                    pages
                ) / len(group)

    def weekly_feature_drift(self):
        def compute_smoothed_histogram(scores: list[int]) -> list[float]:
            counts = Counter(min(score, 5) for score in scores)
            return [(counts[bucket] + 1) / (len(scores) + 6) for bucket in range(6)]

        def get_week_start(page):
            return page.fetched_at.date() - timedelta(days=page.fetched_at.weekday())

        texts = run_sql(CLEAN_CORPUS, self.data_dir)["text"].to_pylist()
        baseline = [by_hand.scalar_features(text) for text in texts]
        for week, pages in group_by_key(self.readable, get_week_start):
            for name in [f"{name}_score" for name in BUILT_IN_LISTS]:
                scores = [by_hand.scalar_features(page.text)[name] for page in pages]
                bins = zip(
                    compute_smoothed_histogram(scores),
                    compute_smoothed_histogram([row[name] for row in baseline]),
                    strict=True,
                )
                drift = sum((p - q) * math.log(p / q) for p, q in bins)
                yield week, name, len(pages), mean(scores), drift
