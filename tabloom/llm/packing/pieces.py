"""Tokenise documents and split those longer than a training sequence into chunks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tabloom.llm.batches import map_texts, sizes_to_offsets, concat_ranges
from tabloom.llm.tokens.bpe import serialize_token_ids
from tabloom.llm.tokens.vocabulary import Vocabulary

_CHUNKS_SCHEMA = (
    "array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
)


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into the fewest chunks of at most ``capacity`` tokens.

    Each output row has ``doc_id``, the chunk index ``piece``, its ``start`` token offset in the document, its
    ``length`` and its serialised ``token_ids``. Only a document's first chunk can be shorter than the capacity.

    Null or empty text produces one chunk containing only the end token. Duplicate rows and rows with a null id are
    chunked like any other, and extra columns are ignored. Empty input produces empty output.
    """

    def chunk_batch(texts: pa.Array) -> pa.Array:
        encoded = vocabulary.encode(texts)
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        n_chunks = -(-n_tokens // capacity)
        chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        end = (
            np.repeat(n_tokens - (n_chunks - 1) * capacity, n_chunks)
            + chunk_index * capacity
        )
        length = np.minimum(end, capacity)
        columns = [
            chunk_index.astype(np.int32),
            end - length,
            length,
            serialize_token_ids(ids, sizes_to_offsets(length)),
        ]
        chunks = pa.StructArray.from_arrays(
            columns, ["piece", "start", "length", "token_ids"]
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(n_chunks), chunks)

    return docs.select(
        "doc_id", inline(map_texts(col("text"), chunk_batch, _CHUNKS_SCHEMA))
    )
