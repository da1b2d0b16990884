"""Apply allow and block rules to URLs, and propagate blocks to every alias of a blocked URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tabloom.llm.components import connected_components
from tabloom.llm.urls.parts import extract_host, extract_path, canonicalise_url
from tabloom.operators.joins import broadcast_if_small
from tabloom.sources.storage import Stager, scratch_tables, stage

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, action string"

_OUTPUT_COLUMNS = ["host", "path", "rule", "verdict", "blocked_alias"]


def _find_best_matching_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``action`` for each ``url`` that matches a rule.

    Both joins are equi-joins. The first finds the rule path lengths for each host, and the second looks up the URL's
    path prefix of each length. This avoids comparing a URL with every rule for its host.
    """
    host = col("host")
    rules_df = rules_df.filter(col("action").isin(ALLOW, BLOCK) & (host != "")).select(
        extract_host(concat(lit("://"), host)).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "action",
    )
    max_labels = rules_df.agg(F.max(size(split(host, r"\.")))).first()[0] or 1
    host_suffixes = array_distinct(
        array(*[substring_index(host, ".", -n) for n in range(1, max_labels + 1)])
    )
    lengths_df = rules_df.select("host", length("path").alias("length")).distinct()

    candidates_df = urls_df.withColumn("host", extract_host(col("url"))).withColumn(
        "host", explode(host_suffixes)
    )
    candidates_df = candidates_df.join(broadcast_if_small(lengths_df), "host")
    candidates_df = candidates_df.withColumn(
        "path", left(extract_path(col("url")), "length")
    )
    matched_df = candidates_df.join(
        broadcast_if_small(rules_df), ["host", "path"]
    ).withColumn("rule", concat("host", "path"))
    priority = struct(
        length("rule"), col("action") == ALLOW, length("host"), "rule", "action"
    )
    return (
        matched_df.groupBy("url")
        .agg(F.max(priority).alias("winner"))
        .select("url", "winner.rule", "winner.action")
    )


def _find_blocked_resources(
    matched_df: DataFrame, links_df: DataFrame, stage_temp: Stager
) -> DataFrame:
    """Return each ``resource`` in a component with rule-blocked URLs, and the minimum of those as ``blocked_alias``."""
    components_df = connected_components(
        links_df.select(
            canonicalise_url(col("source")), canonicalise_url(col("target"))
        )
    )
    blocked_df = matched_df.filter(col("action") == BLOCK).select(
        "url", canonicalise_url(col("url")).alias("node")
    )
    by_component = blocked_df.join(components_df, "node", "left").groupBy(
        coalesce("component", "node").alias("component")
    )
    members_df = stage_temp(by_component.agg(F.min("url").alias("blocked_alias"))).join(
        components_df, "component", "left"
    )
    return members_df.select(
        coalesce("node", "component").alias("resource"), "blocked_alias"
    )


def apply_url_rules(
    df: DataFrame, rules_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to a DataFrame with a ``url`` column.

    A rule (``host``, ``path``, ``action``) matches URLs on its host and all subdomains by path prefix. The longest
    match (host plus path) determines the verdict, and ``allow`` wins ties.

    ``links_df`` (``source``, ``target``) holds redirects and canonical links. URLs in the same connected component,
    ignoring link direction, are aliases. An unmatched URL is blocked if a rule blocks any of its aliases, crawled or
    not, and that alias is reported in ``blocked_alias``. A URL's own allow rule overrides a propagated block, but does
    not propagate itself, so a site cannot bypass a block by linking to an allowed URL. All other URLs are allowed.

    A null or malformed URL has an empty host and path and no aliases. Links with a null endpoint, and rules without a
    host or a known action, are ignored; a rule without a path matches every path. All input rows are preserved,
    including duplicates. Input columns are kept unless an output column has the same name. Any input may be empty.
    """
    with scratch_tables(df.sparkSession) as stage_temp:
        links_df = stage_temp(links_df.select("source", "target"))
        urls_df = df.select("url").union(
            links_df.select(explode(array("source", "target")))
        )
        matched_df = stage(_find_best_matching_rules(urls_df, rules_df))
        blocked_df = stage(_find_blocked_resources(matched_df, links_df, stage_temp))

    url, action = col("url"), col("action")
    keyed_df = df.drop(*_OUTPUT_COLUMNS).select(
        struct("*").alias("row"), url, canonicalise_url(url).alias("resource")
    )
    # Both lookup tables are materialised, so each join shuffles both sides and AQE can split skew from a hot URL.
    joined_df = keyed_df.join(matched_df, "url", "left").join(
        blocked_df, "resource", "left"
    )
    blocked_alias = when(action.isNull(), col("blocked_alias"))
    verdict = coalesce(action, when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK))
    output_exprs = [
        extract_host(url),
        extract_path(url),
        col("rule"),
        verdict,
        blocked_alias,
    ]
    return joined_df.select(
        "row.*",
        *[
            expr.alias(name)
            for name, expr in zip(_OUTPUT_COLUMNS, output_exprs, strict=True)
        ]
    )
