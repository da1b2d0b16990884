"""Term counts per document over a sorted vocabulary."""

from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, coalesce, col, count, explode

from tabloom.features.base import DataclassEstimator, DataclassModel
from tabloom.features.categories import CategoryTable, build_vocabulary
from tabloom.functions.text import script_terms, word_terms
from tabloom.operators.columns import collect_bounded
from tabloom.operators.profile import value_counts

MAX_VECTOR_TERMS = 2**18

_TOKENISERS = {"words": word_terms, "scripts": script_terms}


@dataclass(eq=False)
class BagOfWordsModel(DataclassModel):
    """Model fitted by :class:`BagOfWords`. Transforms documents into ``(id, term, term_index, term_count)`` rows."""

    document_id: str
    text: str
    tokeniser: str
    vocabulary: CategoryTable

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = dataset.select(
            self.document_id,
            explode(_TOKENISERS[self.tokeniser](col(self.text))).alias("term"),
        )
        # Aggregate before the join. A groupBy after it would prevent AQE from splitting partitions skewed by hot terms.
        counts = terms.groupBy(self.document_id, "term").agg(
            count("*").alias("term_count")
        )
        matched = self.vocabulary.attach(
            counts, {"entry": ("term", col("term"))}
        ).filter(col("entry").isNotNull())
        return matched.select(
            self.document_id,
            "term",
            col("entry.code").alias("term_index"),
            "term_count",
        )

    def vectors(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add a column with each document's term counts as a sparse MLlib vector."""
        terms = self.vocabulary.of_column("term").select("code", "value")
        vocabulary = [
            term
            for _, term in sorted(collect_bounded(terms, "terms", MAX_VECTOR_TERMS))
        ]
        tokens = coalesce(_TOKENISERS[self.tokeniser](col(self.text)), array())
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="_terms", outputCol=output_col
        )
        return vectorizer.transform(documents.withColumn("_terms", tokens)).drop(
            "_terms"
        )


@dataclass(eq=False)
class BagOfWords(DataclassEstimator):
    """Builds a vocabulary of the terms that appear in at least ``min_documents`` documents.

    Use the ``words`` tokeniser for space-delimited text and ``scripts`` for unsegmented Japanese.
    """

    document_id: str
    text: str
    tokeniser: Literal["words", "scripts"] = "words"
    min_documents: int = 1

    def _fit(self, dataset: DataFrame) -> BagOfWordsModel:
        terms = array_distinct(_TOKENISERS[self.tokeniser](col(self.text)))
        doc_freqs = value_counts(dataset.select(explode(terms).alias("term")), ["term"])
        vocabulary = build_vocabulary(
            doc_freqs.filter(col("n_rows") >= self.min_documents)
        )
        return BagOfWordsModel(self.document_id, self.text, self.tokeniser, vocabulary)
