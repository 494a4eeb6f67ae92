"""URL functions made of built-in expressions. None of them decodes or re-encodes anything."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    endswith,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from gleanery.functions.text import blank_to_null, trim_white_space

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = f"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_URL_PARTS_PATTERN = rf"(?s)\A({_ORIGIN})([^?#]*+)(.*)"


def strip_query(url: Column) -> Column:
    """Cut at the first ``?``. A fragment survives if no ``?`` precedes it."""
    return substring_index(url, "?", 1)


def strip_fragment(url: Column) -> Column:
    """Cut at the first ``#``."""
    return substring_index(url, "#", 1)


def url_host(url: Column) -> Column:
    """The lower-case host without user and port; null if there is none, as in ``mailto:`` links."""
    pattern = rf"\A{_SCHEME}//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"
    return blank_to_null(lower(regexp_extract(url, pattern, 1)))


def matches_domain(host: Column, domain: Column) -> Column:
    """Whether the host is the domain or one of its subdomains; false if either is null."""
    dot = lit(".")
    return coalesce(endswith(concat(dot, host), concat(dot, domain)), lit(False))


def request_key(url: Column) -> Column:
    """What makes two requests the same: the URL without its fragment, and with its query pieces sorted."""
    parts = split(strip_fragment(url), r"\?", 2)
    query = array_join(sort_array(split(get(parts, 1), "&")), "&")
    return when(isnotnull(url), concat_ws("?", get(parts, 0), query))


def resolve_url(base: Column, href: Column) -> Column:
    """Make a link absolute as RFC 3986 prescribes, after removing white space around it."""
    return _evaluate_once(
        _evaluate_once(trim_white_space(href), lambda link: _join_url(base, link)),
        _remove_dot_segments,
    )


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however many conditional branches use it."""
    return get(transform(array(value), body), 0)


def _join_url(base: Column, link: Column) -> Column:
    def starts(pattern: str) -> Column:
        return regexp_like(link, lit(rf"\A(?:{pattern})"))

    document = strip_query(strip_fragment(base))
    with_root = regexp_replace(document, rf"\A{_SCHEME}//[^/]*+\z", "$0/")
    inherited = (
        when(starts("/(?!/)"), regexp_extract(base, rf"\A{_ORIGIN}", 0))
        .when(starts(_SCHEME), "")
        .when(starts("//"), regexp_extract(base, rf"\A{_SCHEME}", 0))
        .when(starts(r"\?"), document)
        .when(starts(r"#|\z"), strip_fragment(base))
        .otherwise(regexp_extract(with_root, r"(?s)\A.*/", 0))
    )
    return concat(inherited, link)


def _remove_dot_segments(url: Column) -> Column:
    def follow(kept: Column, segment: Column) -> Column:
        parent = regexp_replace(kept, r"/?[^/]*+\z", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", kept)
            .otherwise(concat(kept, segment))
        )

    origin, path, rest = (
        regexp_extract(url, _URL_PARTS_PATTERN, part) for part in (1, 2, 3)
    )
    # Leading dots of a path without a root go, and trailing dots name a folder.
    path = regexp_replace(
        regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", ""), r"/\.\.?\z", "$0/"
    )
    segments = regexp_extract_all(path, lit("/[^/]*+|[^/]++"), 0)
    plain = concat(origin, aggregate(segments, lit(""), follow), rest)
    return when(url.contains("/.") | url.contains(":."), plain).otherwise(url)
