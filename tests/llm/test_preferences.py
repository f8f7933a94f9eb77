"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from itertools import takewhile

from tripstrata.llm.preferences import (
    TURNS_TYPE,
    ChatTemplate,
    format_parts,
    format_preferences,
    gather_parts,
    gather_turns,
)
from tripstrata.sources.scratch import materialize

PAIRS_SCHEMA = (
    f"id int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt string, turn string"
)


def tidied(turns) -> list[tuple[str, str]]:
    pairs = (turn or (None, None) for turn in turns or [])
    return [("unknown" if role is None else role, text or "") for role, text in pairs]


def render_turns(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_formats_pair_with_custom_template(spark):
    prompt = [("system", "Be brief."), ("user", "2 + 2?")]
    chosen = [*prompt, ("bot", "4"), ("user", "Sure?"), ("bot", "Yes 🚕")]
    pairs_df = spark.createDataFrame(
        [(1, chosen, [*prompt, ("bot", "5")], "old", "kept")], PAIRS_SCHEMA
    )
    template = ChatTemplate("[", "] ", "|", trained_role="bot")
    assert format_preferences(pairs_df, template).first().asDict() == {
        "id": 1,
        "turn": "kept",
        "prompt_turns": 2,
        "prompt": "[system] Be brief.|[user] 2 + 2?|",
        "chosen": "[bot] 4|[user] Sure?|[bot] Yes 🚕|",
        "chosen_mask": [(6, 8), (27, 33)],
        "rejected": "[bot] 5|",
        "rejected_mask": [(6, 8)],
        "is_trainable": True,
    }


def test_random_and_edge_case_pairs_match_reference_rendering(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None]
    texts = ["é", "🚕\n", "", None, "x" * 20_000]
    turns = [None, *((role, text) for role in roles for text in texts)]
    pairs = [(None, None), ([], turns), (turns * 40, turns * 39)]
    for _ in range(60):
        prefix, *completions = (
            rng.choices(turns, k=rng.randrange(4)) for _ in range(3)
        )
        pairs.append(tuple(prefix + completion for completion in completions))
    rows = [(pair_id, *pair, None, None) for pair_id, pair in enumerate(pairs)]
    formatted = format_preferences(
        spark.createDataFrame(rows + rows[:2], PAIRS_SCHEMA)
    ).collect()
    assert len(formatted) == len(rows) + 2
    for row in formatted:
        sides = dict(zip(["chosen", "rejected"], map(tidied, pairs[row.id])))
        prefix = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*sides.values())
                )
            )
        )
        assert (row.prompt_turns, row.prompt) == (
            prefix,
            render_turns(sides["chosen"][:prefix]),
        )
        for side, turns in sides.items():
            completion = turns[prefix:]
            responses = [
                f"{text}<|im_end|>\n"
                for role, text in completion
                if role == "assistant"
            ]
            assert row[side] == render_turns(completion)
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == responses
        assert row.is_trainable == all(
            row[s].startswith("<|im_start|>assistant\n") for s in sides
        )


def test_gather_turns_sorts_and_deduplicates(spark):
    rows = [
        (1, None, "user", "late"),
        (1, 1, "b", None),
        (1, 1, "a", "tied"),
        (None, 0, "a", ""),
    ]
    turns_df = spark.createDataFrame(
        [*rows, *[(1, 0, None, "first")] * 2],
        "conv_id int, turn int, role string, text string",
    )
    assert gather_turns(turns_df).collect() == [
        (1, [(None, "first"), ("a", "tied"), ("b", None), ("user", "late")])
    ]


def test_concatenated_parts_match_full_pair_formatting(spark):
    def make_conversation(
        conv_id: int, n_turns: int, changed_turn: int | None = None
    ) -> list[tuple]:
        texts = (
            "changed" if n == changed_turn else f"turn {n}" for n in range(n_turns)
        )
        return [
            (conv_id, 3 * n, ("user", "assistant")[n % 2], t)
            for n, t in enumerate(texts)
        ]

    edge_cases = [
        (5, None, None, None),
        (5, 3, "assistant", "tied"),
        *make_conversation(5, 6) * 2,
        (None, 0, "", ""),
    ]
    sides = {
        "chosen": [
            *make_conversation(1, 40),
            *make_conversation(2, 3),
            *make_conversation(3, 8),
            *make_conversation(4, 9),
            *edge_cases,
        ],
        "rejected": [
            *make_conversation(1, 30, 13),
            *make_conversation(2, 3, 1),
            *make_conversation(3, 14),
            *make_conversation(4, 9, 4),
            *edge_cases,
        ],
    }
    schema = "conv_id int, turn int, role string, text string"
    dfs_by_side = {
        side: spark.createDataFrame(sides[side], schema).coalesce(1) for side in sides
    }

    def join_sides(gather_fn, *join_keys: str):
        chosen_df, rejected_df = (
            gather_fn(dfs_by_side[side]).withColumnRenamed("turns", side)
            for side in sides
        )
        return chosen_df.join(rejected_df, list(join_keys), "full")

    parts_df = materialize(
        join_sides(lambda turns: gather_parts(turns, 4), "conv_id", "part")
    ).rows
    assert (
        parts_df.selectExpr("max(greatest(size(chosen), size(rejected)))").first()[0]
        == 4
    )
    formatted_parts = sorted(format_parts(parts_df).collect())
    for full_pair in format_preferences(join_sides(gather_turns, "conv_id")).collect():
        parts = [part for part in formatted_parts if part.conv_id == full_pair.conv_id]
        for text_col in ("prompt", *sides):
            assert "".join(part[text_col] for part in parts) == full_pair[text_col]
        for additive_col in ("prompt_turns", "is_trainable"):
            assert sum(part[additive_col] for part in parts) == full_pair[additive_col]
        for side in sides:
            trainable_spans = [
                part[side][a:b] for part in parts for a, b in part[f"{side}_mask"]
            ]
            assert trainable_spans == [
                full_pair[side][a:b] for a, b in full_pair[f"{side}_mask"]
            ]


def test_formatting_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, tmp_path
):
    spark.createDataFrame([], PAIRS_SCHEMA).write.parquet(str(tmp_path / "pairs"))
    formatted_df = format_preferences(spark.read.parquet(str(tmp_path / "pairs")))
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert formatted_df.isEmpty() and not re.search(
        "Python|Arrow|Pandas|Exchange", plan
    )
