"""Clustering and deduplication of near-duplicate documents by SimHash fingerprint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, struct

from tabloom.llm.components import connected_components
from tabloom.llm.simhash.fingerprints import fingerprint
from tabloom.llm.simhash.links import SHARD_FINGERPRINTS, find_near_duplicate_edges
from tabloom.operators.joins import broadcast_if_small, first_per_key
from tabloom.sources.storage import scratch_tables, stage


def group_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_FINGERPRINTS
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Exact duplicates are combined map-side before the first shuffle. Only duplicated or linked fingerprints need a
    label. Labels are joined back with both sides materialized, so adaptive query execution can split skewed keys.
    """
    with scratch_tables(fingerprints.sparkSession) as stage_temp:
        distinct = stage_temp(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("n")
            )
        )
        components = connected_components(
            find_near_duplicate_edges(distinct, radius, stage_temp, shard_size)
        ).toDF("fingerprint", "group")
        duplicates = distinct.join(components, "fingerprint", "left").filter(
            (col("n") > 1) | col("group").isNotNull()
        )
        duplicates = stage_temp(
            duplicates.withColumn("group", coalesce("group", "fingerprint"))
        )
        min_ids = stage_temp(
            duplicates.groupBy("group").agg(F.min("first_id").alias("least_id"))
        )
        labels = stage(
            duplicates.join(min_ids, "group").select("fingerprint", "least_id")
        )
    component_id = coalesce("least_id", "doc_id").alias("component_id")
    return fingerprints.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the smallest
    ``doc_id`` in the connected component, including the document's own, or null if all of its ids are null.

    Null, empty and blank texts have fingerprint 0 and therefore share a component. Long texts are never truncated.
    Duplicate rows are preserved, extra columns are ignored, and empty input yields an empty result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(stage(fingerprints), radius)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`.

    The canonical row is the one with the smallest id, nulls last. Ties are broken by fingerprint, then text.
    """

    def add_sort_key(df: DataFrame) -> DataFrame:
        """Add a ``key`` that sorts by id and differs between components even when ids are equal."""
        with_fingerprint = df.withColumn(
            "fingerprint", fingerprint(col("row.text"), shingle_words)
        )
        return with_fingerprint.withColumn(
            "key", struct(isnull("row.doc_id").alias("unnamed"), "id", "fingerprint")
        )

    # Wrap the id in a struct to make joins on it null-safe.
    rows = docs.select(struct("*").alias("row"), struct("doc_id").alias("id"))
    fingerprints = stage(
        add_sort_key(rows).select(col("key").alias("doc_id"), "fingerprint")
    )
    components = group_fingerprints(fingerprints, radius).withColumnRenamed(
        "doc_id", "key"
    )
    is_canonical = col("key") == col("component_id")
    id_stats = components.groupBy("key.id").agg(
        count("*").alias("n_rows"), bool_or(is_canonical).alias("wins")
    )
    ids_to_deduplicate = stage(id_stats.filter((col("n_rows") > 1) | ~col("wins")))
    deduplicated = rows.join(broadcast_if_small(ids_to_deduplicate), "id", "left_anti")

    # If a canonical row shares its id with other rows, recompute fingerprints for only those rows to identify it.
    ambiguous_ids = ids_to_deduplicate.filter("wins")
    if not ambiguous_ids.isEmpty():
        candidates = add_sort_key(
            rows.join(broadcast_if_small(ambiguous_ids), "id", "left_semi")
        )
        canonical_rows = first_per_key(candidates, ["key"], ["row.text"]).join(
            components.filter(is_canonical), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_rows.select(*deduplicated.columns)
        )
    return deduplicated.select("row.*")
