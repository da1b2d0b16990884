"""Tokenisers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, transform

HAN = r"\p{IsHan}"
HIRAGANA = r"\p{IsHiragana}"
# The long-vowel mark is not in the Unicode Katakana script, but appears within Katakana words.
KATAKANA = r"[\p{IsKatakana}ー]"
LATIN = r"\p{IsLatin}"
DIGIT = r"\p{Nd}"

_SCRIPTS = (HAN, HIRAGANA, KATAKANA, LATIN, DIGIT)
_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def matches(text: Column, pattern: str) -> Column:
    """Extract all regex matches, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_terms(text: Column) -> Column:
    """Extract lowercased tokens of at least two Unicode letters, numbers or underscores."""
    return matches(lower(text), _TERM_PATTERN)


def script_runs(text: Column, min_length: int = 1) -> Column:
    """Split unsegmented Japanese text at script boundaries, dropping punctuation and symbols."""
    return matches(text, "|".join(f"{script}{{{min_length},}}" for script in _SCRIPTS))


def script_terms(text: Column) -> Column:
    """Extract lowercased single-script tokens of at least two characters."""
    return transform(script_runs(text, min_length=2), lambda token: lower(token))
