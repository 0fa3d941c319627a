"""A fake HTTP connection pool, so tests never open a socket."""

import gzip
import io
import json
import time
import uuid
from dataclasses import dataclass
from pathlib import Path

import urllib3

from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class FakeWeb:
    """Serve canned responses by URL path and log each request to a directory shared by tasks."""

    journal: Path
    seconds_per_request: float = 0.0

    def __call__(self) -> "FakeWeb":
        return self

    def requests(self) -> list[tuple[float, float, str]]:
        """Return ``(start, end, url)`` for each logged request, sorted by start time."""
        return sorted(
            tuple(json.loads(path.read_text())) for path in self.journal.glob("*.json")
        )

    def request(self, method: str, url: str, **options) -> urllib3.HTTPResponse:
        assert method == "GET" and options["timeout"] and not options["redirect"]
        start = time.time()
        time.sleep(self.seconds_per_request)
        (self.journal / f"{uuid.uuid4()}.json").write_text(
            json.dumps([start, time.time(), url])
        )
        path = urllib3.util.parse_url(url).path
        if (
            path == "/flaky"
            and sum(logged_url == url for *_, logged_url in self.requests()) < 3
        ):
            path = "/slow"
        if path == "/guarded" and options["headers"].get("Cookie") != "agreed=yes":
            path = "/ask"
        status, headers, body = _response_for_path(path)
        return urllib3.HTTPResponse(
            io.BytesIO(body), headers, status, preload_content=False
        )


def _response_for_path(path: str) -> tuple[int, dict, bytes]:
    failures = {
        "/slow": urllib3.exceptions.ReadTimeoutError(None, path, "timed out"),
        "/refused": urllib3.exceptions.NewConnectionError(None, "refused"),
        "/certificate": urllib3.exceptions.SSLError("expired"),
    }
    if path in failures:
        raise failures[path]
    responses = {
        "/moved": (301, {"Location": "/again"}, b""),
        "/again": (302, {"Location": "http://other.test/pushy"}, b""),
        "/loop": (302, {"Location": "/loop"}, b""),
        "/ask": (302, {"Location": "http://consent.a.test/agree"}, b""),
        "/agree": (
            302,
            {"Location": "//a.test/guarded", "Set-Cookie": "agreed=yes;Domain=a.test"},
            b"",
        ),
        "/index": (
            200,
            {},
            b"<a href=moved>shipping</a><a href=http://b.test/><a href=index>",
        ),
        "/escape": (302, {"Location": "file:///etc/hosts"}, b""),
        "/missing": (404, {}, b"gone"),
        "/zipped": (200, {"Content-Encoding": "gzip"}, gzip.compress(b"shipping")),
        "/bomb": (200, {"Content-Encoding": "gzip"}, gzip.compress(b"x" * 100_000)),
    }
    return responses.get(path, (200, {"Content-Type": "text/html"}, b"<p>hurry</p>"))
