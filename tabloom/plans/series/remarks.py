"""Tokenise and vectorise the weather log remarks, which are Japanese text with no spaces between words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from tabloom.features.bag_of_words import BagOfWords
from tabloom.functions.text import script_runs
from tabloom.operators.words import mine_dictionary, split_words
from tabloom.plans import job
from tabloom.sources.files import load_table
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import stage
from tabloom.sources.tables import read_table

ID = "reading_id"


def _format_tokens(df: DataFrame, tokens_col: str) -> DataFrame:
    return df.select(
        ID,
        array_join(tokens_col, " ").alias("segmented"),
        array_size(tokens_col).alias("n_tokens"),
    )


@job
def remark_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each remark into space-separated tokens at Unicode script boundaries, dropping punctuation."""
    readings = read_table(spark, input_dir, "weather_log")
    return _format_tokens(
        readings.withColumn("tokens", script_runs(col("remark"))), "tokens"
    )


@job
def remark_dictionary_words(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    dictionary: str | None = None,
    min_count: int = 2,
) -> DataFrame:
    """Tokenise each remark into space-separated dictionary words.

    ``dictionary`` is the path of a table with one column, ``word``. If omitted, it is built from words that occur at
    least ``min_count`` times in the remarks and written to ``dictionary.parquet``, to be inspected or extended.
    """
    readings = read_table(spark, input_dir, "weather_log")
    if dictionary:
        dictionary_df = load_table(spark, dictionary, "word string")
    else:
        frequent_words = mine_dictionary(readings, "remark", min_count=min_count)
        dictionary_df = OutputFolder(spark, output_dir).table(
            "dictionary.parquet", frequent_words
        )
    return _format_tokens(split_words(readings, ID, "remark", dictionary_df), "words")


@job
def remark_bag_of_words(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute term counts per remark over the full sorted vocabulary, which is saved as ``remark_terms``."""
    readings = read_table(spark, input_dir, "weather_log")
    model = BagOfWords(ID, "remark", tokeniser="scripts").fit(readings)
    return (
        OutputFolder(spark, output_dir).model("remark_terms", model).transform(readings)
    )


@job
def remark_word_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    dictionary: str | None = None,
    min_count: int = 2,
) -> DataFrame:
    """Count each remark's dictionary words of two or more characters. The vocabulary is saved as ``remark_words``."""
    output = OutputFolder(spark, output_dir)
    tokenised_df = stage(
        remark_dictionary_words(
            spark, input_dir, output.root, dictionary=dictionary, min_count=min_count
        )
    )
    return output.model(
        "remark_words", BagOfWords(ID, "segmented").fit(tokenised_df)
    ).transform(tokenised_df)
