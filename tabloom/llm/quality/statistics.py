"""Language-agnostic text statistics, computed over the full text without word lists.

The ratios are designed to be stable across text lengths. Otherwise, rules trained on typical documents would reject
very long and very short ones. Distinct words are counted per fixed-size window, and ratios that are sensitive to a
single word or line are smoothed.
"""

import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tabloom.llm.batches import map_texts

STATISTICS = [
    "n_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "symbol_share",
    "words_per_line",
    "unfinished_line_share",
    "repeated_line_share",
    "compressed_share",
]

# Sentence terminators and other punctuation common in prose.
SENTENCE_ENDS = tuple(".!?。！？।؟")
PROSE_PUNCTUATION = ",;:'\"()-‘’“”«»¿¡，、"

_SMALL, _CAPITAL, _DIGIT, _STOP, _PROSE_MARK, _SPACE, _SYMBOL = _KINDS = range(7)
# The remaining assigned Unicode planes hold ideographs, so higher code points are clipped to this one.
_MAX_LOOKUP_CODE_POINT = 0x20000
_RUN_WORDS = 200
# Pseudocounts added to the denominators of the smoothed ratios.
_SPARE_WORDS, _SPARE_LINES = 20, 5


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in SENTENCE_ENDS:
        return _STOP
    if character in PROSE_PUNCTUATION:
        return _PROSE_MARK
    if character.isupper():
        return _CAPITAL
    return {"L": _SMALL, "M": _SMALL, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _measure(text: str, char_class_lookup: np.ndarray) -> dict[str, float]:
    char_classes = char_class_lookup.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    counts = np.bincount(char_classes, minlength=len(_KINDS)).tolist()
    n_visible = len(text) - counts[_SPACE]
    n_letters = counts[_SMALL] + counts[_CAPITAL]
    words, encoded = text.split(), text.encode()
    frequencies = Counter(words)
    lines = [stripped for line in text.splitlines() if (stripped := line.strip())]
    windows = (
        words[start : start + _RUN_WORDS] for start in range(0, len(words), _RUN_WORDS)
    )
    fractions = {
        "n_words": (len(words), 1),
        "mean_word_length": (n_visible, len(words)),
        "short_word_share": (
            sum(count for word, count in frequencies.items() if len(word) <= 3),
            len(words),
        ),
        "distinct_word_share": (
            sum(len(set(window)) for window in windows),
            len(words),
        ),
        "top_word_share": (
            max(frequencies.values(), default=0),
            len(words) + _SPARE_WORDS,
        ),
        "letter_share": (n_letters, n_visible),
        "capital_share": (counts[_CAPITAL], n_letters),
        "digit_share": (counts[_DIGIT], n_visible),
        "stop_share": (counts[_STOP], n_visible),
        "symbol_share": (counts[_SYMBOL], n_visible),
        "words_per_line": (len(words), len(lines)),
        "unfinished_line_share": (
            sum(not line.endswith(SENTENCE_ENDS) for line in lines),
            len(lines) + _SPARE_LINES,
        ),
        "repeated_line_share": (len(lines) - len(set(lines)), len(lines)),
        "compressed_share": (len(zlib.compress(encoded, 1)), len(encoded)),
    }
    return {
        name: numerator / denominator if denominator else 0.0
        for name, (numerator, denominator) in fractions.items()
    }


def text_statistics(text: Column) -> Column:
    """Return a struct with a non-null field for each of ``STATISTICS``. All fields are 0 for null or empty text."""
    char_class_lookup = np.array(
        [_classify_character(chr(code)) for code in range(_MAX_LOOKUP_CODE_POINT + 1)],
        np.uint8,
    )
    struct_type = pa.struct(dict.fromkeys(STATISTICS, pa.float64()))

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_measure(text, char_class_lookup) for text in texts.to_pylist()],
            struct_type,
        )

    return map_texts(
        text,
        compute_batch_statistics,
        f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
    )
