"""Column expressions for parsing, normalising and resolving URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if null or absent."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def canonicalise_url(url: Column) -> Column:
    """Return a canonical key shared by equivalent URLs, or null if there is no host.

    Drops the scheme, default port, fragment and ``utm_`` parameters, and treats an empty path as ``/``.
    """
    host = regexp_replace(extract_host(url), r":(80|443)\z", "")
    parameters = F.filter(
        split(_part(url, 3), "&"), lambda parameter: ~parameter.startswith("utm_")
    )
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(nullif(host, lit("")), path, lit("?"), array_join(parameters, "&"))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative reference against the ``base`` URL."""
    path, suffix = (
        regexp_extract(reference, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_extract(extract_path(base), r"(?s)\A(.*)/", 1), lit("/"))
    full_path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    return (
        when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            concat(substring_index(base, "//", 1), reference),
        )
        .when((reference == "") | reference.startswith("#"), base)
        .otherwise(
            concat(
                regexp_extract(base, r"\A[^/]*://[^/?#]*", 0),
                _remove_dot_segments(full_path),
                suffix,
            )
        )
    )
