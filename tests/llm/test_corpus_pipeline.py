"""Per-stage and end-to-end tests for the corpus pipeline. The injected spam and password are synthetic."""

import corpus_pipeline
from tabloom.llm.jobs import read_corpus
from tabloom.sources.storage import stage
from tests.llm.plain import read_sample_rows


def test_stages_filter_deduplicate_redact_and_preserve_clean_documents(
    spark, table, small_tables
):
    text_by_id = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_tables, "documents")
    }
    high_quality_ids = [
        row["doc_id"]
        for row in read_sample_rows(small_tables, "labels")
        if row["quality"] == 1
    ]
    clean_text = max((text_by_id[doc_id] for doc_id in high_quality_ids), key=len)
    spam_id, duplicate_id, near_duplicate_id, secret_id = range(-4 + 10**6, 10**6)
    injected_rows = [
        (spam_id, "BUY!! NOW!! " * 100),
        (duplicate_id, clean_text),
        (near_duplicate_id, f"{clean_text} Extra."),
        *[(secret_id, f"{clean_text[:900]} password=Zq8x2kv7Lw {clean_text[-900:]}")]
        * 2,
        (None, None),
    ]
    docs_df = read_corpus(spark, small_tables).unionByName(
        table(injected_rows, "doc_id bigint, text string"), True
    )
    docs_df = docs_df.selectExpr(
        "*", "'x' AS score", "'y' AS fingerprint", "'z' AS row"
    )

    stage_outputs = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(run_stage(spark, docs_df, small_tables))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    filtered, deduplicated, redacted = stage_outputs

    assert spam_id not in filtered and len(
        set(high_quality_ids) - set(filtered)
    ) <= 0.02 * len(high_quality_ids)
    assert {duplicate_id, near_duplicate_id} <= set(filtered) - set(
        deduplicated
    ) and docs_df.count() == len(deduplicated)
    assert (
        redacted.keys() == deduplicated.keys()
        and "password=[REDACTED]" in redacted[secret_id]
    )
    assert all(
        text == deduplicated[doc_id] or "[REDACTED]" in text
        for doc_id, text in redacted.items()
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, small_tables)
    assert {piece.doc_id for piece in pieces_df.collect()} == set(redacted)


def test_pipeline_handles_empty_tables(spark, table, tmp_path):
    table([], "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert pieces_df.collect() == []
