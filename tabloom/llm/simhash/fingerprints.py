"""64-bit SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import format_string

from tabloom.llm.batches import map_texts

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words
    joined by spaces, weighted by frequency. A shorter text forms a single shingle, and null or blank text has
    fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "bigint")


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return format_string("%016x", fingerprint)
