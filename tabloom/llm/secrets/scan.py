"""Secret detection and redaction over full texts, without a shuffle.

Three kinds are detected by regex alone: ``assign``, ``access`` and ``hex``. The fourth, ``credential``, is any
hard-to-guess value in a context where credentials typically appear. The guess cost allows the context patterns to be
broad: it distinguishes real passwords from the words and placeholders that also follow ``password is`` or
``pwd=``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length

from tabloom.llm.batches import map_texts
from tabloom.llm.secrets.guess_cost import GuessCostEstimator

# Maps each regex-only kind to a pattern that captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CREDENTIAL = "credential"
SECRET_KINDS = [*SECRET_PATTERNS, CREDENTIAL]

_CREDENTIAL_NAME_PATTERN = r"(?:pass(?:word|wd|phrase|code)|(?:\b|_)(?:pass|pwd|auth)|secret|token|(?:api|access|private|secret)[_-]?key)"
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"';&]*[^\s"';&.,)]))"""
# Credential contexts: assignments, prose, command-line options, HTTP headers and URLs. A group captures the value.
CONTEXT_PATTERNS = [
    rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_CREDENTIAL_VALUE_PATTERN}""",
    rf"pass(?:word|phrase|code) is:? +{_CREDENTIAL_VALUE_PATTERN}",
    rf"--{_CREDENTIAL_NAME_PATTERN} +{_CREDENTIAL_VALUE_PATTERN}",
    r"(?:bearer|authorization: *basic) +([A-Za-z0-9+/_.~-]*[A-Za-z0-9]=*)",
    r"://[^\s/:@]*:([^\s/@]+)@",
]
# Values that only reference a secret: variables, template placeholders, function calls and lookups.
_PLACEHOLDER_REGEX = re.compile(
    r"\$\{?[A-Z_]+\}?\Z|\$\{|\{\{|[<\[][A-Za-z_ -]+[>\]]?\Z|[a-z_.]+[(\[][a-z_\]]*\Z"
)

_FLAGS = re.ASCII | re.IGNORECASE
_COMPILED_SECRET_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SECRET_PATTERNS.items()
}
_COMPILED_CONTEXT_PATTERNS = [
    re.compile(pattern, _FLAGS) for pattern in CONTEXT_PATTERNS
]

_FINDINGS_SCHEMA = """array<struct<
    kind: string, start: bigint, end: bigint, match_start: bigint, log10_guesses: double, patterns: array<string>>>"""
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "match_start": pa.int64(),
            "log10_guesses": pa.float64(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A secret's span in code points, end exclusive. Credentials also include their guess cost and patterns.

    ``match_start`` is the offset of the key name for ``assign``, and of the secret itself for other kinds.
    """

    kind: str
    start: int
    end: int
    match_start: int
    log10_guesses: float | None = None
    patterns: list[str] | None = None


def _iter_matches(
    texts: pa.Array, pattern: re.Pattern
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering the texts with Arrow's much faster regex engine."""
    has_match = pc.match_substring_regex(
        texts, pattern.pattern, ignore_case=bool(pattern.flags & re.IGNORECASE)
    )
    for row in pc.indices_nonzero(has_match).to_pylist():
        yield from ((row, match) for match in pattern.finditer(texts[row].as_py()))


@dataclass(frozen=True)
class SecretScanner:
    """Scans texts for secrets. A credential is reported if it takes at least ``10 ** min_log10_guesses`` guesses."""

    min_log10_guesses: float = 8.0
    guesser: GuessCostEstimator = field(default_factory=GuessCostEstimator)

    def findings(self, texts: pa.Array) -> list[list[Finding]]:
        """Return each text's findings, sorted by start, then in ``SECRET_KINDS`` order. Different kinds may overlap."""
        findings_by_row = [{} for _ in texts]
        for kind, (pattern, min_length) in _COMPILED_SECRET_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) >= min_length:
                    findings_by_row[row][match.start(1), SECRET_KINDS.index(kind)] = (
                        Finding(kind, *match.span(1), match.start())
                    )
        for pattern in _COMPILED_CONTEXT_PATTERNS:
            for row, match in _iter_matches(texts, pattern):
                if finding := self._credential(match):
                    findings_by_row[row].setdefault(
                        (finding.start, SECRET_KINDS.index(CREDENTIAL)), finding
                    )
        return [
            [row_findings[key] for key in sorted(row_findings)]
            for row_findings in findings_by_row
        ]

    def _credential(self, match: re.Match) -> Finding | None:
        value = match[match.lastindex]
        if _PLACEHOLDER_REGEX.match(value):
            return None
        cost, segments = self.guesser.segment(value)
        if cost < self.min_log10_guesses:
            return None
        start, end = match.span(match.lastindex)
        return Finding(
            CREDENTIAL,
            start,
            end,
            start,
            cost,
            [segment.pattern for segment in segments],
        )


def detect_secrets(text: Column, scanner: SecretScanner = SecretScanner()) -> Column:
    """Return an array column of :class:`Finding` structs, which do not include the secret values.

    Null or empty text yields an empty array, and long texts are never truncated. Rows are processed independently,
    so duplicate rows, extra columns and empty tables need no special handling.
    """
    return map_texts(
        text,
        lambda texts: pa.array(scanner.findings(texts), _FINDINGS_ARROW_TYPE),
        _FINDINGS_SCHEMA,
    )


def _redact_text(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, position = [], 0
    for finding in findings:
        if finding.start > position or not parts:
            parts.append(text[position : finding.start])
        position = max(position, finding.end)
    return placeholder.join([*parts, text[position:]])


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping spans, and update ``n_chars`` if present.

    No rows are dropped. Rows without findings, including those with null text, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, scanner.findings(texts))
        redacted_texts = [
            _redact_text(text.as_py(), findings, placeholder) if findings else None
            for text, findings in pairs
        ]
        return pa.array(redacted_texts, pa.string())

    redacted = map_texts(col("text"), redact_batch, "string")
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )
