"""Brute-force checks of reply trees and chat template round-trip tests. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from coverlake.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_loss_texts,
    parse,
    render,
)
from coverlake.llm.corpus import read_table
from coverlake.llm.queries import chat_round_trip
from coverlake.llm.reply_trees import format_best_branches, turns_to_reply_trees
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, evaluate, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"


def generate_adversarial_text(rng):
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "\\",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "\U0001f600",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(7)))


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1])
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def test_escapes_control_strings_and_preserves_plain_text(spark):
    rng = random.Random(1)
    plain_text = "a[i] < b \\ <b> [INSTANT]"
    texts = [plain_text, "</s>", *(generate_adversarial_text(rng) for _ in range(500))]
    escaped = evaluate(spark, escape(F.col("value")), texts)
    assert (escaped[plain_text], escaped["</s>"]) == (plain_text, "<\\/s>")
    assert not any(
        control in text for text in escaped.values() for control in CONTROL_STRINGS
    )


def test_render_and_parse_round_trip_arbitrary_turns(spark):
    rng = random.Random(2)
    roles = ["system", "user", "assistant", "assistant", "tool", "", "[TURN]"]
    rows = [
        (
            [
                (rng.choice(roles), generate_adversarial_text(rng))
                for _ in range(size % 6)
            ],
        )
        for size in range(300)
    ]
    conversations_df = create_df(
        spark, rows, "turns array<struct<role: string, text: string>>"
    ).repartition(1)
    rendered_df = conversations_df.select(
        "turns", render(F.col("turns")).alias("r")
    ).select("turns", "r.*")
    text, spans = F.col("text"), F.col("loss_spans")
    for turns, parsed_turns, loss_texts in rendered_df.select(
        "turns", parse(text), extract_loss_texts(text, spans)
    ).collect():
        assert parsed_turns == turns
        assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


def test_best_branches_match_brute_force_traversal(spread_spark):
    rng, rows, expected = random.Random(3), [], []
    for conv_id, size in enumerate([1, 2, 9, 40]):
        parents = [None, *(rng.randrange(max(0, i - 4), i) for i in range(1, size))]
        scores = [float(rng.randrange(4)) for _ in parents]
        rows += [
            (conv_id, i, parents[i], scores[i], "user", str(i)) for i in range(size)
        ]
        paths = {None: []}
        for node, parent in enumerate(parents):
            paths[node] = [*paths[parent], node]
        leaf_paths = [paths[leaf] for leaf in range(size) if leaf not in parents]
        ranked = sorted(
            (-sum(scores[i] for i in p) / len(p), -len(p), p[-1]) for p in leaf_paths
        )
        for branch, (negated_score, _, leaf) in enumerate(ranked[:3], 1):
            text = "<s>" + "".join(f"[INST]{i}[/INST]" for i in paths[leaf])
            expected.append((conv_id, branch, leaf, -negated_score, 0, text, []))
    messages_df = create_df(spread_spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS length"
    )
    assert_same_rows(format_best_branches(messages_df, branches=3), expected)


def test_treats_orphans_as_roots_drops_cycles_and_keeps_highest_scoring_duplicate(
    spark,
):
    rows = [(1, 1, 99, None, "user", "orphan"), (1, 2, 1, 1.0, "assistant", "worse")]
    rows += [(1, 2, 1, 4.0, "assistant", "better")] * 2
    rows += [
        (2, 1, 2, 9.0, "user", "a"),
        (2, 2, 1, 9.0, "user", "b"),
        (2, 3, 2, 9.0, "user", "c"),
    ]
    rows += [(None,) * 6]
    expected = [
        (1, 1, 2, 2.0, 0, "<s>[INST]orphan[/INST][ANSWER]better</s>", [(30, 36)]),
        (None, 1, None, 0.0, 0, "<s>[ROLE][TURN][/TURN]", []),
    ]
    assert_same_rows(
        format_best_branches(create_df(spark, rows, MESSAGES_SCHEMA), branches=5),
        expected,
    )


def test_splits_long_branch_into_consecutive_parts(spark):
    turns_df = create_df(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(3)], TURNS_SCHEMA
    )
    parts_df = format_best_branches(turns_to_reply_trees(turns_df), part_turns=2)
    assert_same_rows(
        parts_df.select("part", "text", "loss_spans"),
        [
            (0, "<s>[ANSWER]0</s>[ANSWER]1</s>", [(11, 12), (24, 25)]),
            (1, "[ANSWER]2</s>", [(8, 9)]),
        ],
    )


def test_round_trip_preserves_sample_and_edge_case_conversations(spark, small_folder):
    rows = read_table(spark, small_folder, "conversations").collect()
    rows += [
        (-1, 3 * i, ("user", "assistant")[i % 2], f"</s> {i}") for i in range(1100)
    ]
    rows += [(-2, 5, "assistant", "twice")] * 2 + [
        (-2, None, "assistant", "long " * 100_000)
    ]
    rows += [
        (-2, 0, None, "no role"),
        (-2, 1, "assistant", None),
        (None, 0, "user", ""),
    ]
    actual_df = chat_round_trip(
        with_clashing_columns(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(actual_df.drop("formatted_chars"), compute_expected_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(create_df(spark, [], TURNS_SCHEMA)).collect() == []
