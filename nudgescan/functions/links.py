"""Link extraction and resolution to absolute URLs."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from nudgescan.functions.expressions import bind
from nudgescan.functions.markup import extract_hrefs
from nudgescan.functions.urls import is_web_url, raw_url_host
from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)

# Scheme, authority, path and query, each with its delimiter (RFC 3986, appendix B).
_URL_PARTS = re.compile(r"([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?")


def extract_same_host_links(content: Column, url: Column) -> Column:
    """Extract a page's distinct HTTP(S) links whose host exactly matches its own."""

    @F.arrow_udf("array<string>")
    def read_links(bodies: pa.Array, urls: pa.Array) -> pa.Array:
        pages = zip(bodies.to_pylist(), urls.to_pylist(), strict=True)
        links = [
            sorted({resolve_url(base, x) for x in extract_hrefs(body or b"")})
            for body, base in pages
        ]
        return pa.array(links, pa.list_(pa.string()))

    page = F.struct(
        read_links(content, url).alias("links"), raw_url_host(url).alias("host")
    )
    return bind(
        page,
        lambda x: F.filter(
            x.links, lambda link: is_web_url(link) & (raw_url_host(link) == x.host)
        ),
    )


def resolve_url(base: str, reference: str) -> str:
    """Resolve a reference against a base URL per RFC 3986, dropping the fragment.

    Unlike ``urljoin``, this applies no other normalization, so the result matches the URL as the
    site writes it.
    """
    scheme, authority, path, query = _URL_PARTS.match(reference).groups("")
    base_scheme, base_authority, base_path, base_query = _URL_PARTS.match(base).groups(
        ""
    )
    if not scheme and not authority:
        authority = base_authority
        if not path:
            return base_scheme + authority + base_path + (query or base_query)
        if not path.startswith("/"):
            path = f"{base_path.rpartition('/')[0]}/{path}"
    return (scheme or base_scheme) + authority + _remove_dot_segments(path) + query


def _remove_dot_segments(path: str) -> str:
    first, *segments = path.split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    needs_trailing_slash = segments[-1:] in (["."], [".."])
    return "/".join([first, *resolved_segments, *[""] * needs_trailing_slash])
