"""Byte-level BPE encoding and decoding for Arrow arrays."""

import json
import os
import re
from collections.abc import Mapping
from itertools import count
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabloom.llm.batches import sizes_to_offsets
from tabloom.llm.tokens.rank_array import MergeTable
from tabloom.llm.tokens.words import WordSplitter

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, and the rest to U+0100 onwards."""
    code_points = count(256)
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else chr(next(code_points))
        )
        for byte in range(256)
    ]


def _check_supported(config: Mapping[str, Any]) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[name] for token in added_tokens)
    ]
    unsupported += {
        component["type"] for component in (model, config["decoder"]) if component
    } - {"BPE", "ByteLevel"}
    if unsupported:
        raise ValueError(f"Unsupported tokenizer features: {unsupported}")


class Vocabulary:
    """Encodes and decodes like the tokenizers library, without adding, truncating, padding or skipping any token.

    Special token strings in the input text are encoded as their special token ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        model = config["model"]
        alphabet = _bytes_to_unicode()
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._split_words = WordSplitter(config, tokenizer)
        self._merges = MergeTable(
            {
                (vocab[left], vocab[right]): vocab[left + right]
                for left, right in model["merges"]
            }
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, the tokenizers library returns the raw vocabulary strings separated by spaces.
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._separator = b"" if config["decoder"] else b" "
        pieces = {
            token_id: (
                token.translate(unicode_to_byte).encode("latin-1")
                if config["decoder"]
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: token.encode() for token, token_id in self._special_ids.items()}
        self._pieces = pa.array(
            [pieces.get(token_id) for token_id in range(max(pieces) + 1)], pa.binary()
        )

    @classmethod
    def load(cls, path: str, base_dir: str | None = None) -> Self:
        """Load a ``tokenizer.json`` file on the driver. The vocabulary is shipped to executors with the job.

        Relative paths resolve against ``base_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        return cls(
            Tokenizer.from_file(
                os.path.join(
                    base_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path
                )
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Words are deduplicated across the array, so each is merged only once."""
        words = []
        text_offsets = [0]
        special_ids_by_pos = {}
        for text in texts.to_pylist():
            first, *rest = self._specials.split(text)
            words += self._split_words(first)
            for special_token, segment in zip(rest[::2], rest[1::2]):
                special_ids_by_pos[len(words)] = self._special_ids[special_token]
                words += ["?", *self._split_words(segment)]
            text_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        word_tokens = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = word_tokens.values.to_numpy().copy()
        word_offsets = word_tokens.offsets.to_numpy()
        # Replace the placeholders with special token ids. Each placeholder is one byte, so exactly one token.
        ids[word_offsets[list(special_ids_by_pos)]] = list(special_ids_by_pos.values())
        return pa.ListArray.from_arrays(word_offsets[text_offsets], ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._pieces)))
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if pieces.null_count:
            offsets = sizes_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            pieces = pieces.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)
        raw_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        byte_ids = self._byte_ids[raw_bytes]
        last_positions = offsets[1:] - 1
        byte_ids[last_positions] = self._last_byte_ids[raw_bytes[last_positions]]
        tokens, counts = self._merges.merge_words(byte_ids, sizes)
        return pa.ListArray.from_arrays(sizes_to_offsets(counts), tokens)
