"""Column functions that encode text to token ids and decode it back, without a shuffle.

Null text is treated as empty and has no tokens. Long texts are never truncated. Rows are processed independently,
so duplicate rows, extra columns and empty tables need no special handling.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tabloom.llm.batches import map_texts
from tabloom.llm.tokens.vocabulary import Vocabulary

# Training files store token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each id sequence delimited by ``offsets`` to the binary format used in training files."""
    buffers = [
        (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32),
        ids.astype(TOKEN_ID_DTYPE),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of integer token ids."""
    return map_texts(text, vocabulary.encode, "array<int>")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array yields an empty string; null and unknown ids are skipped."""

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return decode_batches(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of serialized ``token_ids`` and the text ``decoded`` from them, using a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        serialized = serialize_token_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
        return pa.StructArray.from_arrays(
            [serialized, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    return map_texts(
        text, encode_and_decode, "struct<token_ids: binary, decoded: string>"
    )
