"""Normalisation and pre-tokenisation: split text into words for BPE, as configured in ``tokenizer.json``."""

import re
import unicodedata
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

# The built-in word pattern of the ByteLevel pre-tokeniser.
BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Python and the tokenizers library use different Unicode versions, but behave identically on these code points.
FAST_PATH_RANGES = [
    (
        0x0000,
        0x03A2,
    ),  # Latin and Greek, stopping before capital sigma, whose lowercase is context-dependent in Python
    (0x03A4, 0x052F),  # Greek and Cyrillic
    (0x1E00, 0x208E),  # extended Latin and Greek, punctuation
    (0x20A0, 0x2BFF),  # symbols
    (0x3000, 0x30FF),  # kana
    (0x4E00, 0x9FA5),  # common ideographs
    (0xAC00, 0xD7A3),  # Hangul
    (0xFF00, 0xFFFD),  # full-width forms
    (0x1F300, 0x1FAFF),  # emoji
]
_FALLBACK_CHAR_REGEX = re.compile(
    "[^" + "".join(f"{first:c}-{last:c}" for first, last in FAST_PATH_RANGES) + "]"
)

Part = Mapping[str, Any]


def _get_pipeline_steps(component: Part | None, sequence_key: str) -> list[Part]:
    return [] if component is None else component.get(sequence_key, [component])


def _build_normaliser(step: Part) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": replacement}:
            return partial(regex.sub, pattern, replacement.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normaliser: {step}")


def _get_word_pattern(pre_tokeniser: Part | None) -> str:
    match _get_pipeline_steps(pre_tokeniser, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokeniser: {pre_tokeniser}")


class WordSplitter:
    """Normalises text and splits it into words.

    Python's string functions do this several times faster than the tokenizers library, which also tracks offsets.
    Text with any character outside ``FAST_PATH_RANGES`` falls back to the library, so the output always matches it.
    """

    def __init__(self, description: Part, tokenizer: Tokenizer):
        pattern = _get_word_pattern(description["pre_tokenizer"])
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_pipeline_steps(description["normalizer"], "normalizers")
        ]
        self._words = regex.compile(pattern)
        self._library_normaliser = tokenizer.normalizer
        self._library_split = Split(Regex(pattern), "removed", invert=True)

    def __call__(self, text: str) -> list[str]:
        if not text.isascii() and _FALLBACK_CHAR_REGEX.search(text):
            if self._library_normaliser is not None:
                text = self._library_normaliser.normalize_str(text)
            return [word for word, _ in self._library_split.pre_tokenize_str(text)]
        for normalise in self._normalisers:
            text = normalise(text)
        return self._words.findall(text, concurrent=False)
