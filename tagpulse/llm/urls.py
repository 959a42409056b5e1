"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = r"^(?:utm_[^=]*|gclid|fbclid)="
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_META_REFRESH_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^<>]*?\scontent\s*=\s*["']?[\d.\s]*[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Normalise a URL by removing its scheme, default port, fragment and tracking parameters.

    Returns an empty string for a URL without a host.
    """
    host = regexp_replace(extract_host(url), r":(?:80|443)\z", "")
    path = path_of(url)
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = regexp_replace(array_join(parameters, "&"), r"(?s)\A(?=.)", "?")
    return when(host == "", "").otherwise(
        concat(host, when(path == "", "/").otherwise(path), query)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def resolve(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url``; null if it is empty, fragment-only or not an HTTP(S) link."""
    scheme = substring_index(base_url, "://", 1)
    origin = concat(scheme, lit("://"), _extract_url_part(base_url, 1))
    path, suffix = (
        regexp_extract(href, r"(?s)\A([^?#]*)(.*)", group_index)
        for group_index in (1, 2)
    )
    base_dir = concat(regexp_extract(path_of(base_url), r"(?s)\A(.*)/", 1), lit("/"))
    full_path = (
        when(path == "", path_of(base_url))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    return (
        when(href.rlike(r"(?i)\Ahttps?://"), href)
        .when(href.rlike(r"\A(?:\z|#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .when(href.startswith("//"), concat(scheme, lit(":"), href))
        .otherwise(concat(origin, _remove_dot_segments(full_path), suffix))
    )


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Return an array of a page's canonical link and meta refresh targets, ignoring comments and scripts."""
    stripped_html = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    hrefs = array(
        *(
            regexp_extract(stripped_html, pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    targets = transform(
        hrefs, lambda href: resolve(url, replace(href, lit("&amp;"), lit("&")))
    )
    return when(html.rlike("(?i)canonical|refresh"), array_compact(targets)).otherwise(
        array()
    )
