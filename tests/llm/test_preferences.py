"""Tests for preference pair formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from itertools import takewhile

import pytest

from tabloom.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.support import assert_rows_equal, get_final_plan

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate(
    turn_start="<",
    role_end=">",
    turn_end="|",
    separator=" ",
    trained_roles=("a",),
    missing_role="?",
)


def make_turn_rows(pair_id: int, *sides: list[tuple]) -> list[tuple]:
    return [
        (pair_id, side, i, *turn)
        for side, turns in zip(SIDES, sides)
        for i, turn in enumerate(turns)
    ]


def test_formats_single_pair(table):
    question = ("user", "2+2?")
    turns_df = table(
        make_turn_rows(
            1, [question, ("assistant", "4")], [question, ("assistant", "5 😀")]
        ),
        TURNS_SCHEMA,
    )
    examples_df = format_preferences(turns_df)
    prompt = "<|im_start|>user\n2+2?<|im_end|>\n"
    answer = "<|im_start|>assistant\n{}<|im_end|>\n"
    assert_rows_equal(
        examples_df,
        [
            (
                1,
                0,
                1,
                prompt,
                answer.format("4"),
                answer.format("5 😀"),
                [(22, 33)],
                [(22, 35)],
            )
        ],
    )
    plan = get_final_plan(examples_df)
    assert "Python" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("turns_per_part", [256, 3])
def test_random_pairs_match_reference(table, turns_per_part):
    rng, pairs = random.Random(0), {}
    for pair_id in range(150):
        chosen = [
            (rng.choice("ua"), rng.choice(["", "x", "é😀", "<a>|"]))
            for _ in range(rng.randint(1, 12))
        ]
        rejected = [turn if rng.random() < 0.85 else ("a", "other") for turn in chosen][
            : rng.randint(0, 20)
        ]
        pairs[pair_id] = (chosen, rejected) if pair_id % 2 else (rejected, chosen)
    rows = [
        row
        for pair_id, sides in pairs.items()
        for row in make_turn_rows(pair_id, *sides)
    ]
    parts_by_pair = defaultdict(list)
    for part in sorted(
        format_preferences(
            table(rows[::-1], TURNS_SCHEMA),
            SHORT_TEMPLATE,
            turns_per_part=turns_per_part,
        ).collect()
    ):
        parts_by_pair[part.pair_id].append(part)

    for pair_id, sides in pairs.items():
        parts, n_shared = parts_by_pair[pair_id], len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*sides)))
        )
        assert sum(part.n_prompt_turns for part in parts) == n_shared
        for side, turns in zip(SIDES, sides):
            rendered = [f"<{role}>{text}| " for role, text in turns]
            assert "".join(part.prompt for part in parts) == "".join(
                rendered[:n_shared]
            )
            assert "".join(part[side] for part in parts) == "".join(rendered[n_shared:])
            masked = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert masked == [
                f"{text}|" for role, text in turns[n_shared:] if role == "a"
            ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(table):
    long_text = "y" * 300_000
    rows = [(1, side, None, None, None) for side in SIDES]
    rows += [(1, "chosen", 5, "a", "z"), (1, "chosen", 5, "a", "b")] * 2
    rows += [
        (1, "rejected", 5, "a", long_text),
        (None, "chosen", 0, "a", "x"),
        (2, None, 0, "a", "x"),
    ]
    turns_df = table(rows, TURNS_SCHEMA).selectExpr(
        "*", "7 AS part", "'x' AS chosen", "'y' AS prompt"
    )
    expected = (
        1,
        0,
        1,
        "<?>| ",
        "<a>b| <a>z| ",
        f"<a>{long_text}| ",
        [(3, 5), (9, 11)],
        [(3, 300_004)],
    )
    assert_rows_equal(format_preferences(turns_df, SHORT_TEMPLATE), [expected])
    assert format_preferences(turns_df.limit(0)).collect() == []
