"""Extract URL aliases from HTML: canonical links and meta refresh redirects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from tabloom.llm.urls.parts import resolve_url

# Match comments and scripts without capturing them, so that tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET = r"""(?i)\A[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract a double-quoted, single-quoted or unquoted attribute value, or an empty string if it is missing."""
    return regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s"']*)""", 1
    )


def extract_page_links(pages_df: DataFrame) -> DataFrame:
    """Return ``source`` and ``target`` for each canonical link and meta refresh in pages with ``url`` and ``html``."""
    tag = col("tag")
    tags = F.filter(
        regexp_extract_all("html", lit(_TAGS)),
        lambda x: x.rlike("(?i)canonical|refresh"),
    )
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(\A|\s)canonical(\s|\z)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    refresh_target = regexp_extract(
        _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
    )
    raw_reference = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_target
    )
    reference = btrim(replace(raw_reference, lit("&amp;"), lit("&")), lit(" \t\r\n"))

    tags_df = pages_df.filter(col("url").isNotNull()).select(
        "url", explode(tags).alias("tag")
    )
    references_df = tags_df.select(
        "url", explode(array_compact(array(reference))).alias("reference")
    )
    return references_df.select(
        col("url").alias("source"),
        resolve_url(col("url"), col("reference")).alias("target"),
    )
