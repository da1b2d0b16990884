"""CLI tests for the corpus jobs. The conversation data is synthetic."""

from tabloom.cli import build_parser, main
from tabloom.llm.jobs import JOBS
from tests.support import assert_rows_equal


def test_formatted_preferences_job_writes_examples(spark, table, tmp_path):
    answers = {"chosen": "4", "rejected": "5"}
    rows = [(1, side, 0, "user", "2+2?") for side in answers]
    rows += [(1, side, 1, "assistant", answer) for side, answer in answers.items()]
    turns_df = table(
        rows, "pair_id bigint, side string, turn int, role string, text string"
    )
    turns_df.write.parquet(str(tmp_path / "preferences.parquet"))

    main(["formatted_preferences", str(tmp_path), str(tmp_path / "out")], JOBS)
    examples_df = spark.read.parquet(
        str(tmp_path / "out/formatted_preferences.parquet")
    )
    assert_rows_equal(
        examples_df.select("n_prompt_turns", "rejected"),
        [(1, "<|im_start|>assistant\n5<|im_end|>\n")],
    )


def test_packed_documents_job_accepts_tokenizer_option():
    assert (
        build_parser(JOBS)
        .parse_args(["packed_documents", "in", "--tokenizer", "own.json"])
        .tokenizer
        == "own.json"
    )
