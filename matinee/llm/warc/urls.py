"""URL canonicalization, so that crawled variants of the same resource compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
)

# Captures the authority (excluding userinfo), path and query of an HTTP(S) URL.
_HTTP_URL = r"(?is)^https?://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: Column | str) -> Column:
    """Normalize an HTTP or HTTPS URL to ``host/path?query``, or return null for anything else.

    Drops the scheme, userinfo, ``www.``, default ports, fragment and tracking parameters. Lowercases the host and
    sorts the query parameters. The path is unchanged, except that an empty path becomes ``/``.
    """
    authority, path, query = (
        regexp_extract(btrim(url, lit(" <>")), _HTTP_URL, group) for group in (1, 2, 3)
    )
    host = nullif(
        regexp_replace(lower(authority), r"^www\.|\.?(:(80|443)?)?$", ""), lit("")
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    return concat(host, lit("/"), concat_ws("?", substr(path, lit(2)), sorted_query))
