"""URL sort keys. Host labels are reversed so that a domain and its subdomains sort together."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
)

MatchType = Literal["url", "host", "domain"]

# Captures host, port, path and query. Matches any string, so malformed URLs also get a key.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(\[[^\]/?#]*\]|[^:/?#]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: Column | str) -> Column:
    """`https://www.Example.org:443/A?b=2&a=1#top` becomes `org,example)/a?a=1&b=2`.

    Scheme, user, `www`, ports 80 and 443, the fragment and the order of parameters do not count.
    Spaces and control characters become `%20`, and null is read as the empty URL.
    """
    host, port, path, query = _parse_url(url)
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        host,
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")"),
        regexp_replace(path, "^$", "/"),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def key_prefixes(url: Column | str, match: MatchType) -> Column:
    """Return the index line prefixes matching a URL, its host, or its host and subdomains."""
    if match == "url":
        return array(concat(url_key(url), lit(" ")))
    host, *_ = _parse_url(url)
    return array(
        *(concat(host, lit(sep)) for sep in {"host": "):", "domain": "):,"}[match])
    )


def _parse_url(url: Column | str) -> tuple[Column, ...]:
    cleaned = regexp_replace(lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20")
    host, *rest = (
        regexp_extract(cleaned, _URL_PATTERN, group) for group in range(1, 5)
    )
    return array_join(reverse(split(host, r"\.")), ","), *rest
