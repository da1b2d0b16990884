"""Password strength estimation by minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are log10 guess counts, so the costs of consecutive segments are additive. Each matcher yields a bounded number
of segments per position, and the search runs in time linear in the length of the value.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

from tabloom.llm.secrets.word_lists import (
    COMMON_WORDS,
    KEYBOARD_ROWS,
    LEET_SUBSTITUTIONS,
)

# Ten guesses per brute-forced character, and a factor of two for choosing each additional segment's pattern.
BRUTE_FORCE_COST = 1.0
SEGMENT_COST = math.log10(2)
# A pronounceable run of letters is treated as one of 100,000 words missing from the word list.
UNLISTED_WORD_COST = 5.0

_UNLISTED_WORD = re.compile(
    r"(?:(?<![A-Za-z])[a-z]|[A-Z])[a-z]{3,13}(?![a-z])|(?<![A-Za-z])[A-Z]{4,14}(?![A-Za-z])"
)
_UNPRONOUNCEABLE = re.compile(r"[^aeiouy]{5}|[aeiou]{4}", re.IGNORECASE)
_YEAR = r"(?:19|20)?\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
# Maps each date pattern to its number of possible values in a century.
_DATES = {
    re.compile(f"(?=({'[-./_]?'.join(order)}))", re.ASCII): 36_500
    for order in ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
} | {re.compile(r"(?=((?:19|20)\d\d))", re.ASCII): 100}
# Cap the repeated unit at 32 characters: a longer one with no pattern is infeasible to guess even once.
_REPEAT = re.compile(r"(.{1,32}?)\1++", re.DOTALL)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)


class Segment(NamedTuple):
    """A span of a value, the pattern it matches, and its guess cost under that pattern."""

    start: int
    end: int
    pattern: str
    cost: float


class Segmentation(NamedTuple):
    """Segments that cover a value without gaps, and their total cost."""

    cost: float
    segments: list[Segment]


def _key_step(first: str, second: str) -> tuple[int, int] | None:
    if first in _KEY_POSITIONS and second in _KEY_POSITIONS:
        step = (
            _KEY_POSITIONS[second][0] - _KEY_POSITIONS[first][0],
            _KEY_POSITIONS[second][1] - _KEY_POSITIONS[first][1],
        )
        return step if step in _ADJACENT_KEY_OFFSETS else None
    return None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 else None


def _find_sequence_segments(
    value: str, step_fn: Callable, n_starts: int, n_directions: int
) -> Iterator[Segment]:
    """Yield walks of three or more adjacent characters and their straight runs. Each direction change adds cost."""

    def make_walk_segment(start: int, end: int, n_runs: int) -> Segment:
        return Segment(
            start,
            end,
            "walk",
            math.log10(n_starts * (end - start)) + n_runs * math.log10(n_directions),
        )

    position = walk_start = n_runs = 0
    for step, run in groupby(
        chain((step_fn(*pair) for pair in pairwise(value)), [None])
    ):
        n_steps = len(list(run))
        if step is None:
            if n_runs > 1:
                yield make_walk_segment(walk_start, position + 1, n_runs)
            walk_start, n_runs = position + n_steps, 0
        else:
            n_runs += 1
            if n_steps > 1:
                yield make_walk_segment(position, position + n_steps + 1, 1)
        position += n_steps


def _find_date_segments(value: str) -> Iterator[Segment]:
    for pattern, n_dates in _DATES.items():
        yield from (
            Segment(*match.span(1), "date", math.log10(n_dates))
            for match in pattern.finditer(value)
        )


class GuessCostEstimator:
    """Finds the minimum-cost segmentation of a value, given a word list ordered from most to least likely."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys(map(str.lower, words)), start=1)
            if word
        }
        self._word_lengths = sorted(set(map(len, self._ranks)))

    def segment(self, value: str) -> Segmentation:
        """Split a value into words, dates, repeats, keyboard walks and brute-force spans, minimizing total cost."""
        segments_by_end = defaultdict(list)
        for segment in self.matches(value):
            segments_by_end[segment.end].append(segment)

        # min_cost[i] is the minimum cost of the first i characters; last_segment[i] ends that segmentation.
        min_cost = [-SEGMENT_COST]
        last_segment = [None]
        brute_start = 0
        for end in range(1, len(value) + 1):
            if (
                min_cost[end - 1]
                < min_cost[brute_start] + (end - 1 - brute_start) * BRUTE_FORCE_COST
            ):
                brute_start = end - 1
            brute_force = Segment(
                brute_start, end, "brute_force", (end - brute_start) * BRUTE_FORCE_COST
            )
            candidates = [brute_force, *segments_by_end.pop(end, ())]
            last_segment.append(
                min(
                    candidates,
                    key=lambda candidate: min_cost[candidate.start] + candidate.cost,
                )
            )
            min_cost.append(
                min_cost[last_segment[end].start]
                + last_segment[end].cost
                + SEGMENT_COST
            )

        segments, end = [], len(value)
        while end:
            segments.append(last_segment[end])
            end = last_segment[end].start
        return Segmentation(max(min_cost[-1], 0.0), segments[::-1])

    def matches(self, value: str) -> Iterator[Segment]:
        """Return the candidate segments from all pattern matchers."""
        walks = chain(
            _find_sequence_segments(
                value, _key_step, len(_KEY_POSITIONS), len(_ADJACENT_KEY_OFFSETS)
            ),
            _find_sequence_segments(value, _alphabet_step, 62, 2),
        )
        return chain(
            self._words(value), _find_date_segments(value), self._repeats(value), walks
        )

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield segments for listed words and pronounceable unlisted words.

        A listed word's guess count is its rank, doubled once if it is capitalized or all caps, and once for each
        other uppercase letter or leet substitution.
        """
        for length in self._word_lengths:
            for start in range(len(value) - length + 1):
                substring = value[start : start + length]
                lowered = substring.lower()
                word = (
                    lowered
                    if lowered in self._ranks
                    else lowered.translate(_LEET_TRANSLATION)
                )
                if word in self._ranks:
                    has_common_casing = substring in (
                        lowered.capitalize(),
                        lowered.upper(),
                    )
                    n_changes = (
                        (substring != lowered)
                        if has_common_casing
                        else sum(map(str.isupper, substring))
                    )
                    n_changes += sum(
                        expected != actual for expected, actual in zip(word, lowered)
                    )
                    yield Segment(
                        start,
                        start + length,
                        "word",
                        math.log10(self._ranks[word] * 2**n_changes),
                    )
        for match in _UNLISTED_WORD.finditer(value):
            if not _UNPRONOUNCEABLE.search(match[0]):
                yield Segment(*match.span(), "word", UNLISTED_WORD_COST)

    def _repeats(self, value: str) -> Iterator[Segment]:
        """Yield segments for repeated units, at the cost of the unit plus log10 of the repeat count."""
        for match in _REPEAT.finditer(value):
            n_repeats = len(match[0]) // len(match[1])
            yield Segment(
                *match.span(),
                "repeat",
                self.segment(match[1]).cost + math.log10(n_repeats),
            )
