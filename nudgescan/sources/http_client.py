"""A per-task HTTP client with timeouts, response size limits and per-host rate limiting."""

import heapq
import ipaddress
import socket
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import urljoin

import urllib3

from nudgescan.functions.urls import REDIRECT_STATUSES
from nudgescan.sources.cookies import cookie_header, update_cookie_jar
from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)

USER_AGENT = "nudgescan"
# Errors for which a retry may succeed.
TRANSIENT_ERRORS = ("timeout", "connection_error")

_READ_BYTES = 64 * 1024


@dataclass(frozen=True)
class FetchSettings:
    """HTTP client settings. ``connect`` is the connection pool factory, e.g. for using a proxy."""

    timeout_seconds: float = 10.0
    deadline_seconds: float = 60.0
    max_body_bytes: int = 10 * 2**20
    tries: int = 3
    connections_per_host: int = 4
    pause_seconds: float = 0.5
    threads_per_task: int = 16
    allow_private_hosts: bool = False
    connect: Callable[[], urllib3.PoolManager] = urllib3.PoolManager


class _FetchLimitError(Exception):
    """Raised when a request violates a fetch limit. The message is the error code to record."""


class HttpClient:
    """Fetches from many hosts concurrently, with one rate-limited connection per host."""

    def __init__(self, settings: FetchSettings) -> None:
        self._settings = settings
        self._pool = settings.connect()
        self._refusals: dict[str, str | None] = {}

    def exchanges(self, targets: Iterable[dict]) -> Iterator[dict]:
        """Yield a response or ``transport_error`` per ``url`` and ``host``, in completion order.

        Each host has its own queue and occupies a thread only while a request is in flight, so a
        slow or high-volume host does not block others. URLs are requeued after transient errors.
        """
        settings = self._settings
        queues = defaultdict(deque)
        for target in targets:
            queues[target["host"]].append((target, 1))
        # Min-heap of hosts with queued URLs and no request in flight, keyed by next allowed time.
        idle_hosts = sorted((0.0, host) for host in queues)
        in_flight = {}
        with ThreadPoolExecutor(settings.threads_per_task) as executor:
            while idle_hosts or in_flight:
                can_submit = idle_hosts and len(in_flight) < settings.threads_per_task
                wait_seconds = (
                    idle_hosts[0][0] - time.monotonic() if can_submit else None
                )
                if can_submit and (wait_seconds <= 0 or not in_flight):
                    time.sleep(max(wait_seconds, 0))
                    target, attempt = queues[heapq.heappop(idle_hosts)[1]].popleft()
                    in_flight[executor.submit(self._exchange, target)] = target, attempt
                    continue
                for future in wait(in_flight, wait_seconds, FIRST_COMPLETED).done:
                    (target, attempt), exchange = in_flight.pop(future), future.result()
                    host, error = target["host"], exchange.get("transport_error")
                    if error in TRANSIENT_ERRORS and attempt < settings.tries:
                        queues[host].append((target, attempt + 1))
                    else:
                        yield exchange
                    if queues[host]:
                        heapq.heappush(
                            idle_hosts, (time.monotonic() + self._pause(exchange), host)
                        )

    def _pause(self, exchange: dict) -> float:
        """Return the delay before the next request to a host, or zero if it was not contacted."""
        contacted = exchange.get("transport_error") not in (
            "unknown_host",
            "private_address",
        )
        return self._settings.pause_seconds if contacted else 0.0

    def _exchange(self, target: dict) -> dict:
        try:
            result = self._get(target["url"], target["host"], target.get("cookies"))
        except _FetchLimitError as limit_error:
            result = {"transport_error": str(limit_error)}
        except (urllib3.exceptions.HTTPError, OSError, ValueError) as error:
            result = {"transport_error": _classify_error(error)}
        return {**target, "cookies": None, **result, "fetched_at": datetime.now(UTC)}

    def _get(self, url: str, host: str, cookies: str | None) -> dict:
        """GET a URL and return the response fields, with ``cookies`` to forward on a redirect."""
        settings = self._settings
        if not settings.allow_private_hosts:
            self._require_public(urllib3.util.parse_url(url).host or "")
        headers = urllib3.make_headers(user_agent=USER_AGENT, accept_encoding=True)
        if host_cookies := cookie_header(cookies, host):
            headers["Cookie"] = host_cookies
        deadline = time.monotonic() + settings.deadline_seconds
        response = self._pool.request(
            "GET",
            url,
            headers=headers,
            timeout=settings.timeout_seconds,
            retries=False,
            redirect=False,
            preload_content=False,
        )
        with closing(response):
            content = self._read_body(response, deadline)
        location = response.headers.get("Location")
        cookies = update_cookie_jar(
            cookies, host, response.headers.getlist("Set-Cookie")
        )
        return {
            "status": response.status,
            "redirect_url": urljoin(url, location) if location else None,
            "content_type": response.headers.get("Content-Type"),
            "content": content,
            "cookies": cookies if response.status in REDIRECT_STATUSES else None,
        }

    def _read_body(self, response: urllib3.BaseHTTPResponse, deadline: float) -> bytes:
        """Read the full body or raise, since a truncated page could be classified differently."""
        body = bytearray()
        while chunk := response.read1(_READ_BYTES):
            body += chunk
            if len(body) > self._settings.max_body_bytes:
                raise _FetchLimitError("body_too_large")
            if time.monotonic() > deadline:
                raise _FetchLimitError("timeout")
        return bytes(body)

    def _require_public(self, hostname: str) -> None:
        """Prevent submitted URLs from reaching the cluster's internal network (SSRF)."""
        if hostname not in self._refusals:
            self._refusals[hostname] = _check_public_address(hostname)
        if self._refusals[hostname]:
            raise _FetchLimitError(self._refusals[hostname])


def _check_public_address(hostname: str) -> str | None:
    try:
        records = socket.getaddrinfo(hostname.strip("[]"), None)
    except socket.gaierror:
        return "unknown_host"
    is_public = all(
        ipaddress.ip_address(address[0]).is_global for *_, address in records
    )
    return None if is_public else "private_address"


def _classify_error(error: Exception) -> str:
    if isinstance(error, ValueError):
        return "invalid_url"
    if isinstance(error, urllib3.exceptions.SSLError):
        return "tls_error"
    # urllib3 raises a subclass of its TimeoutError for refused connections.
    refused = isinstance(error, urllib3.exceptions.NewConnectionError)
    timed_out = isinstance(error, urllib3.exceptions.TimeoutError | TimeoutError)
    return "timeout" if timed_out and not refused else "connection_error"
