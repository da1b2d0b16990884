"""Jobs that run each operator on a full input table with production settings. Each takes ``(spark, input_dir)``.

The tables are Parquet: ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding),
``pages`` (page_id, url, html) and ``preferences`` (pair_id, side, turn, role, text). Document reports contain digests
instead of token ids and text to keep the output small.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tabloom.llm.licenses.scan import scan_licenses
from tabloom.llm.packing.pieces import chunk_documents
from tabloom.llm.packing.sequences import assemble_sequences, pack_sequences
from tabloom.llm.preferences import format_preferences
from tabloom.llm.quality.classifier import fit_quality_classifier, score_quality
from tabloom.llm.quality.rules import RuleEnsemble
from tabloom.llm.search.approximate import approximate_top_k
from tabloom.llm.search.exact import exact_top_k
from tabloom.llm.search.vectors import filter_valid_vectors
from tabloom.llm.secrets.scan import SECRET_KINDS, SECRET_PATTERNS, detect_secrets
from tabloom.llm.simhash.duplicates import find_near_duplicates
from tabloom.llm.simhash.fingerprints import to_hex
from tabloom.llm.tokens.bpe import TOKEN_ID_DTYPE, round_trip
from tabloom.llm.tokens.vocabulary import Vocabulary
from tabloom.llm.urls.links import extract_page_links
from tabloom.llm.urls.verdicts import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tabloom.sources.files import scan
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.tables import small_table

N_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# The crawl's URL rules, as (host, path, action).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_corpus(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return scan(spark, f"{input_dir}/{table_name}.parquet")


def _select_queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)


def exact_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact top 20 matches for every twentieth embedding, with components floored to multiples of 1/64.

    Integer scores make the result reproducible across machines, so it can serve as ground truth.
    """
    quantised = transform("vector", lambda x: floor(64 * x.cast("double")))
    valid_vectors = filter_valid_vectors(
        read_corpus(spark, input_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = valid_vectors.select(
        col("id").alias("vec_id"), quantised.alias("embedding")
    )
    return exact_top_k(vectors, _select_queries(vectors), N_NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth embedding, by inner product."""
    vectors = read_corpus(spark, input_dir, "embeddings")
    return approximate_top_k(vectors, _select_queries(vectors), N_NEIGHBOURS)


def build_packing_plan(
    docs: DataFrame,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each document chunk's training sequence and offset, with a checksum of its token ids.

    If ``output_dir`` is set, the assembled sequences are written there. Otherwise, token ids are never shuffled.
    """
    chunks = chunk_documents(
        docs,
        Vocabulary.load(tokenizer),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
    )
    chunks = chunks.withColumn("ids_crc32", crc32("token_ids"))
    packed = pack_sequences(
        chunks if output_dir else chunks.drop("token_ids"), SEQUENCE_TOKENS
    )
    if output_dir:
        OutputFolder(docs.sparkSession, output_dir).table(
            "sequences", assemble_sequences(packed)
        )
    return packed.drop("token_ids")


def packed_documents(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into as few 2,048-token sequences as possible, splitting only those over that length."""
    return build_packing_plan(
        read_corpus(spark, input_dir), tokenizer=tokenizer, output_dir=output_dir
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page based on its URL, or on the URLs that it is an alias of."""
    pages = read_corpus(spark, input_dir, "pages")
    verdicts = apply_url_rules(
        pages.select("page_id", "url"),
        small_table(spark, URL_RULES, RULE_SCHEMA),
        extract_page_links(pages),
    )
    return verdicts.drop("url")


def token_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of the ids and the decoded text."""
    round_trip_col = round_trip(col("text"), Vocabulary.load(tokenizer))
    docs = read_corpus(spark, input_dir).select("doc_id", round_trip_col.alias("coded"))
    return docs.select(
        "doc_id",
        (octet_length("coded.token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        sha2("coded.token_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_corpus(spark, input_dir)).withColumn(
        "fingerprint", to_hex(col("fingerprint"))
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(spark: SparkSession, input_dir: str) -> RuleEnsemble:
    """Train the rule ensemble on the labelled documents, holding out one third for evaluation."""
    return fit_quality_classifier(
        read_corpus(spark, input_dir),
        read_corpus(spark, input_dir, "labels").filter(~_is_holdout()),
    )


def quality_scores(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Learn rules from two thirds of the labels, save them as ``quality_rules.json``, and score every document."""
    model = train_quality_model(spark, input_dir)
    OutputFolder(spark, output_dir).json("quality_rules", model.to_json())
    scored = score_quality(read_corpus(spark, input_dir), model)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's best-matching licence, its Dice coefficient, and a list of all matching licences."""
    license_names = array_join("licenses.license", ",").alias("licenses")
    return scan_licenses(read_corpus(spark, input_dir)).select(
        "doc_id", "license", "dice", license_names
    )


def _format_findings(findings: Column) -> Column:
    """Format full matches as comma-separated ``kind:start:end``, sorted by start and then by ``SECRET_KINDS`` order."""

    def to_span(finding: Column) -> Column:
        kind_rank = array_position(lit(SECRET_KINDS), finding.kind).alias("turn")
        return struct(
            finding.match_start.alias("start"),
            kind_rank,
            finding.kind.alias("kind"),
            finding.end.alias("end"),
        )

    spans = sort_array(transform(findings, to_span))
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secret counts and ``kind:start:end`` spans, without exposing the secret values.

    The span of an assignment covers the full match, from the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    docs = read_corpus(spark, input_dir).select(
        "doc_id", detect_secrets(col("text")).alias("findings")
    )
    return docs.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(_format_findings(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_findings(col("findings")).alias("spans"),
    )


def formatted_preferences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each chosen/rejected conversation pair as one prompt and two masked completions."""
    return format_preferences(read_corpus(spark, input_dir, "preferences"))


JOBS = {
    job.__name__: job
    for job in (
        exact_neighbours,
        approximate_neighbours,
        packed_documents,
        url_verdicts,
        token_round_trip,
        near_duplicate_groups,
        quality_scores,
        document_licenses,
        secret_report,
        formatted_preferences,
    )
}
