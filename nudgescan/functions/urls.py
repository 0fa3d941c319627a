"""Column expressions for URLs and HTTP status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK_STATUS = 200
REDIRECT_STATUSES = (301, 302, 303, 307, 308)

_WEB_SCHEME = r"(?i)\Ahttps?://"
_HOST = _WEB_SCHEME + r"(?:[^/?#\\]*@)?(\[[^\]]*\]|[^/?#:\\]*)"


def is_web_url(url: Column) -> Column:
    """Check whether a URL has a fetchable scheme (http or https, case-insensitive). Never null."""
    return F.coalesce(url.rlike(_WEB_SCHEME), F.lit(False))


def raw_url_host(url: Column) -> Column:
    """Extract the host of an HTTP(S) URL in its original case, without credentials or port."""
    return F.regexp_extract(url, _HOST, 1)


def url_host(url: Column) -> Column:
    """Extract the lowercased host of an HTTP(S) URL."""
    return F.lower(raw_url_host(url))


def is_redirect_status(status: Column) -> Column:
    """Check whether an HTTP status code is a redirect."""
    return status.isin(*REDIRECT_STATUSES)
