"""Comparing the passages of a text with licence templates, by the Dice coefficient of their sets of word bigrams.

A licence is usually a small part of its document, so it is passages that are compared: the stretches whose bigrams
occur in some template. A passage of n bigrams can reach the coefficient t only with a template of between
``n * t / (2 - t)`` and ``n * (2 - t) / t``, and all others are passed over. It is one built-in expression per row.
"""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType

from tabloom.functions.arrays import bind
from tabloom.functions.literals import json_literal
from tabloom.llm.licenses.templates import LICENSE_NOTICES, LICENSE_TEXTS, Template

# Spellings that mean the same, and words that notices use or leave out at will.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "https": "http",
    "gplv": "gpl ",
    " v2": " 2",
    " v3": " 3",
}
STOP_WORDS = ["", "the", "a", "an", "version", "v"]

_TEMPLATES_SCHEMA = "array<struct<license: string, bigrams: array<string>>>"
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TemplateCatalogue:
    """Templates of a similar size. A passage may bridge so many foreign bigrams in a row; each of ``gaps`` is tried."""

    templates: Sequence[Template]
    gaps: Sequence[int]


CATALOGUES = (
    TemplateCatalogue(LICENSE_NOTICES, gaps=(0, 2)),
    TemplateCatalogue(LICENSE_TEXTS, gaps=(0, 3, 10)),
)


def _tokenise(text: Column) -> Column:
    """The lower-cased runs of letters and digits, in one spelling."""
    text = lower(text)
    for spelling, usual in SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(spelling), lit(usual))
    return split(text, r"[^\p{L}\p{N}]+")


def template_bigrams(text: str) -> set[tuple[str, str]]:
    """A template's word bigrams, normalised like those of a document."""
    text = text.lower()
    for spelling, usual in SPELLING_REPLACEMENTS.items():
        text = text.replace(spelling, usual)
    return set(
        pairwise(word for word in re.split(r"[\W_]+", text) if word not in STOP_WORDS)
    )


def select_prefilter_words(templates: Sequence[Template], min_dice: float) -> set[str]:
    """Words of which a text must hold one to match any template, so that most texts need no further look.

    A match shares at least ``t / (2 - t)`` of a template's bigrams. Long, and so rare, words are chosen until fewer
    than that are free of them.
    """
    anchors = set()
    for template in templates:
        bigrams = template_bigrams(template.text)
        needed = math.ceil(
            len(bigrams) * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
        )
        while (
            free := [bigram for bigram in bigrams if anchors.isdisjoint(bigram)]
        ) and len(free) >= needed:
            anchors.add(
                max(
                    (word for bigram in free for word in bigram),
                    key=lambda word: (len(word), word),
                )
            )
    return anchors


def _bigrams(words: Column) -> Column:
    """Each word joined to the next; the last entry is null."""
    return transform(
        words, lambda word, place: concat(word, lit(" "), get(words, place + 1))
    )


def _extract_passages(bigrams: Column, places: Column, gap: Column) -> Column:
    """The distinct bigrams of each stretch in which the given places are at most ``gap`` others apart."""
    firsts = F.filter(
        places,
        lambda place, i: coalesce(place - get(places, i - 1) > gap + 1, lit(True)),
    )
    lasts = F.filter(
        places,
        lambda place, i: coalesce(get(places, i + 1) - place > gap + 1, lit(True)),
    )
    return zip_with(
        firsts,
        lasts,
        lambda low, high: array_distinct(F.slice(bigrams, low + 1, high - low + 1)),
    )


def _find_best_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """``dice``, ``n_bigrams`` and ``license`` of the closest template within the size bounds; null if there is none."""
    size = F.size(passage)
    ratio = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE

    def compare(template: Column) -> Column:
        dice = (
            2
            * F.size(array_intersect(passage, template.bigrams))
            / (size + F.size(template.bigrams))
        )
        return struct(
            dice.alias("dice"),
            size.alias("n_bigrams"),
            template.license.alias("license"),
        )

    candidates = F.filter(
        templates,
        lambda template: F.size(template.bigrams).between(size * ratio, size / ratio),
    )
    return array_max(transform(candidates, compare))


def _match_passages(
    tokens: Column, catalogue: TemplateCatalogue, min_dice: float
) -> Column:
    """The best match of every passage that has one."""
    entries = [
        {
            "license": template.license,
            "bigrams": sorted(map(" ".join, template_bigrams(template.text))),
        }
        for template in catalogue.templates
    ]
    templates = json_literal(json.dumps(entries), DataType.fromDDL(_TEMPLATES_SCHEMA))
    known = sorted({bigram for entry in entries for bigram in entry["bigrams"]})
    anchors = sorted(select_prefilter_words(catalogue.templates, min_dice))

    def passages(bigrams: Column) -> Column:
        known_places = array_compact(
            transform(bigrams, lambda bigram, place: when(bigram.isin(known), place))
        )
        gaps = lit(list(catalogue.gaps))
        runs = bind(
            known_places,
            lambda places: transform(
                gaps, lambda gap: _extract_passages(bigrams, places, gap)
            ),
        )
        return array_distinct(flatten(runs))

    words = F.filter(tokens, lambda token: ~token.isin(STOP_WORDS))
    best = transform(
        bind(bind(words, _bigrams), passages),
        lambda passage: _find_best_match(passage, templates, min_dice),
    )
    close_enough = F.filter(best, lambda match: match.dice >= min_dice)
    return when(
        exists(tokens, lambda token: token.isin(anchors)), close_enough
    ).otherwise(array())


def detect_licenses(
    text: Column,
    catalogues: Sequence[TemplateCatalogue] = CATALOGUES,
    min_dice: float = 0.85,
) -> Column:
    """Each licence that some passage matches, once: an array of ``dice``, ``n_bigrams`` and ``license``, descending.

    A licence without a version, such as ``GPL``, is left out where one of its versions is found too.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(
            f"The least Dice coefficient must lie in (0, 1], not {min_dice}"
        )

    def first_of_each(matches: Column) -> Column:
        firsts = F.filter(
            matches,
            lambda match, place: array_position(matches.license, match.license)
            == place + 1,
        )
        families = transform(
            matches.license, lambda name: regexp_extract(name, r"(.*)-[0-9.]+\z", 1)
        )
        return F.filter(firsts, lambda match: ~array_contains(families, match.license))

    found = bind(
        _tokenise(text),
        lambda tokens: concat(
            *[_match_passages(tokens, each, min_dice) for each in catalogues]
        ),
    )
    return bind(sort_array(array_distinct(found), asc=False), first_of_each)


def scan_licenses(
    docs: DataFrame,
    catalogues: Sequence[TemplateCatalogue] = CATALOGUES,
    min_dice: float = 0.85,
) -> DataFrame:
    """Add ``licenses``, all that :func:`licenses_in` finds in ``text``, and the ``license`` and ``dice`` of the first.

    That is the closest match, then the longest, then the last by name. Both are null, and the array is empty, where
    nothing matches, as in a null or empty text. Texts of any length are searched whole, and nothing is shuffled. Every
    row is kept with its columns, except that those named like the results are replaced; an empty table stays empty.
    """
    best = get("licenses", 0)
    scanned = docs.withColumn(
        "licenses", detect_licenses(col("text"), catalogues, min_dice)
    )
    return scanned.withColumns({"license": best.license, "dice": best.dice})
