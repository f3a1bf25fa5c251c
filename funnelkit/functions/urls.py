"""Identifiers taken from URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and authority ("https://host:443"), or a bare network location ("//host").
_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*"


def url_path(url: Column) -> Column:
    """The path part of a URL: scheme, host, query and fragment removed."""
    no_authority = F.regexp_replace(url, _AUTHORITY, "")
    return F.regexp_extract(no_authority, r"^([^?#]*)", 1)


def url_id(url: Column) -> Column:
    """Last non-empty segment of a URL's path; null for null, empty text or a path without segments."""
    segment = F.regexp_extract(url_path(url), r"([^/]+)/*$", 1)
    return F.when(url.isNotNull() & (url != ""), F.nullif(segment, F.lit("")))


def last_segment_after_slash(text: Column) -> Column:
    """The part after the last '/' once trailing '/' characters are removed."""
    return F.substring_index(F.regexp_replace(text, "/+$", ""), "/", -1)
