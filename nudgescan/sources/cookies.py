"""A cookie jar for one redirect chain, serialized as JSON so it can be stored in a column.

Redirect chains are short-lived, so cookies are scoped by domain only.
"""

import json
import re
from collections.abc import Iterable

from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)

_PAIR = re.compile(r"\s*([^=;\s]+)\s*=\s*([^;]*)")
_DOMAIN = re.compile(r";\s*domain\s*=\s*\.?([^;\s]+\.[^;\s]+)", re.IGNORECASE)


def cookie_header(jar: str | None, host: str) -> str:
    """Return the Cookie header value for a host, or an empty string if no cookies match."""
    return "; ".join(
        f"{name}={value}"
        for domain, cookies in json.loads(jar or "{}").items()
        if host == domain or domain.startswith(".") and f".{host}".endswith(domain)
        for name, value in cookies.items()
    )


def update_cookie_jar(
    jar: str | None, host: str, set_cookie_headers: Iterable[str]
) -> str | None:
    """Return the updated jar, rejecting cookies whose domain does not match the host."""
    cookies_by_domain = json.loads(jar or "{}")
    for header in set_cookie_headers:
        pair_match = _PAIR.match(header)
        domain_match = _DOMAIN.search(header)
        domain = f".{domain_match[1].lower()}" if domain_match else host
        if pair_match and f".{host}".endswith(domain):
            cookies_by_domain.setdefault(domain, {})[pair_match[1]] = pair_match[
                2
            ].strip()
    return json.dumps(cookies_by_domain, sort_keys=True) if cookies_by_domain else None
