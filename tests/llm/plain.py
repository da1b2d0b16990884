"""Naive reference implementations of the corpus operators, and edge-case texts for testing them."""

import re
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import xxhash

# Synthetic test data: null, blank and very long texts, and Unicode edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break and\u2003wide \x1c \x85 spaces  ",
    "ΟΔΟΣ İstanbul Straße e\u0301 \u212a",
    "日本語のテキスト 😀👍🏽 العربية \U00011f00",
    "it's 1,234.50 -- they'll've <|endoftext|>gone <|startoftext|>\x00",
    "x" * 30_000,
    "the quick brown fox " * 20_000,
]


def read_sample_rows(input_dir: str, name: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(Path(input_dir, f"{name}.parquet")).to_pylist()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash of 3-word shingles, one bit at a time."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    """Link all fingerprint pairs within the Hamming radius and map each ID to the smallest ID in its component."""
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)
