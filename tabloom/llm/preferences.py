"""Formatting preference pairs for training: one shared prompt, two completions, and a loss mask for each.

Everything is a built-in expression, and the texts are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tabloom.operators.joins import broadcast_if_small
from tabloom.sources.storage import stage

SIDES = ("chosen", "rejected")
TURNS_PER_CHUNK = 256

_EMPTY_SPANS_SQL = "cast(array() AS array<struct<start: bigint, end: bigint>>)"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.

    The loss covers the text and the ``turn_end`` of the turns by ``trained_roles``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """An array of ``role`` and ``text`` as one string."""
        start, middle, end = map(
            lit, (self.turn_start, self.role_end, self.turn_end + self.separator)
        )
        return array_join(
            transform(
                turns, lambda turn: concat(start, turn.role, middle, turn.text, end)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """The spans of :meth:`render` that the loss covers, in code points, end exclusive.

        They are added up from lengths, so a text that quotes the template's markers cannot move them.
        """

        def advance(so_far: Column, turn: Column) -> Column:
            start = (
                so_far.length
                + len(self.turn_start)
                + length(turn.role)
                + len(self.role_end)
            )
            end = start + length(turn.text) + len(self.turn_end)
            extended = array_append(
                so_far.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role.isin(*self.trained_roles), extended).otherwise(
                so_far.spans
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        return aggregate(
            turns, expr(f"struct(0L AS length, {_EMPTY_SPANS_SQL} AS spans)"), advance
        ).spans


def _group_turns(turns: DataFrame) -> DataFrame:
    """One row per pair and part, with each side's ``role`` and ``text`` in order."""

    def side(name: str) -> Column:
        distinct = collect_set(
            when(col("side") == name, struct("turn", "role", "text"))
        )
        return transform(
            sort_array(distinct), lambda turn: turn.dropFields("turn")
        ).alias(name)

    return turns.groupBy("pair_id", "part").agg(*map(side, SIDES))


def _with_prefix_length(turns: DataFrame) -> DataFrame:
    """The gathered parts, each with ``n_prompt_turns``: how many of its turns belong to the common prefix."""
    chosen, rejected = map(col, SIDES)
    differs = zip_with(chosen, rejected, lambda left, right: ~left.eqNullSafe(right))
    n_shared = (array_position(array_append(differs, True), True) - 1).cast("int")

    # Turns that agree again after the sides have parted are no prefix. Only pairs of several parts need telling.
    long_pairs = stage(turns.filter(col("part") != 0).select("pair_id").distinct())
    if long_pairs.isEmpty():
        return _group_turns(turns).withColumn("n_prompt_turns", n_shared)
    unequal = _group_turns(
        turns.join(broadcast_if_small(long_pairs), "pair_id", "left_semi")
    ).filter(chosen != rejected)
    forks = stage(unequal.groupBy("pair_id").agg(F.min("part").alias("fork")))
    parts = _group_turns(turns).join(broadcast_if_small(forks), "pair_id", "left")
    return parts.withColumn(
        "n_prompt_turns", when(col("part") > col("fork"), 0).otherwise(n_shared)
    )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Turn rows of ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text`` into training examples.

    The longest run of opening turns in which both sides have the same roles and texts is rendered once, as ``prompt``,
    and ``n_prompt_turns`` counts them. What follows on each side is its completion, ``chosen`` or ``rejected``, with
    the spans to train on in ``chosen_mask`` and ``rejected_mask``. Prompt and completion together are always the whole
    conversation. Equal sides have empty completions, and sides that differ at once, or a missing one, an empty prompt.

    A pair is one row, with ``part`` 0, while its turns are numbered below ``turns_per_part``. A longer one comes as
    one row per run of so many turn numbers, so that no task has to hold it. Its columns joined in the order of ``part``
    are the whole example, provided that both sides number their shared turns alike. Masks refer to their own row.

    A null text is empty and a null role is ``missing_role``. Turns are ordered by number, null first, then by role and
    text, and a repeated row counts once. Rows without a pair or a known side belong to no example. Texts are never
    cut, other columns are ignored, and an empty table gives an empty result.
    """
    turns = turns.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES)).select(
        "pair_id",
        "side",
        "turn",
        floor(zeroifnull("turn") / turns_per_part).alias("part"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    n_shared = col("n_prompt_turns")
    completions = {side: F.slice(side, n_shared + 1, size(side)) for side in SIDES}
    return _with_prefix_length(turns).select(
        "pair_id",
        "part",
        n_shared,
        template.render(F.slice("chosen", 1, n_shared)).alias("prompt"),
        *[
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ],
        *[
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ],
    )
