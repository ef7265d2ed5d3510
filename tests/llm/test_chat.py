"""Test chat event replay and the render/parse round trip. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from halfstar.llm import jobs
from halfstar.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    fold_events,
    format_chats,
    parse,
    render,
)
from halfstar.llm.chat_digests import conversation_digests
from halfstar.operators import lookup
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, get_physical_plan, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns


def events(spark, rows):
    schema = (
        "conv_id long, message_id long, seq long, kind string, role string, text string"
    )
    return add_conflicting_columns(small_table(spark, rows, schema))


def make_messages_df(spark, rows):
    schema = "conv_id long, seq long, role string, text string"
    return add_conflicting_columns(small_table(spark, rows, schema))


def test_fold_events_applies_deltas_edits_regenerations_and_deletions(spark):
    event_log = [
        (1, 10, 1, "create", "user", "Wht is 2+2?"),
        (1, 11, 2, "create", "assistant", None),
        (1, 11, 3, "delta", None, "Five"),
        (1, 10, 4, "edit", None, "What is 2+2?"),
        (1, 11, 5, "regenerate", None, None),
        (1, 11, 6, "delta", None, "It is "),
        (1, 11, 6, "delta", None, "It is "),
        (1, 11, 7, "delta", None, "four."),
        (1, 12, 8, "create", "user", "never mind"),
        (1, 12, 9, "delete", None, None),
        (1, 12, 10, "delta", None, "late"),
        (1, 11, 11, "like", None, "ignored"),
        (1, 11, 12, None, None, "ignored"),
        (2, 10, 1, "delta", None, "b"),
        (2, 10, 1, "create", "user", "c"),
        (2, 10, 1, "delta", None, "a"),
        (None, None, None, "delta", None, "orphan"),
    ]
    random.Random(0).shuffle(event_log)
    assert_same_rows(
        fold_events(events(spark, event_log)),
        [
            (1, 1, "user", "What is 2+2?"),
            (1, 2, "assistant", "It is four."),
            (2, 1, "user", "cab"),
            (None, None, "", "orphan"),
        ],
    )


def test_job_matches_sequential_replay_of_random_event_log(spark, tmp_path):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS[:12], "</s>[INST] ok [/INST]", "\\<|im_end|>"]
    kinds = [*EVENT_KINDS, "delta", "delta", "like"]
    roles = ["user", "assistant", None]
    event_log = [
        (
            rng.randrange(30),
            rng.randrange(6),
            seq,
            *map(rng.choice, (kinds, roles, texts)),
        )
        for seq in range(900)
    ]
    state = {}
    for conv_id, message_id, _, kind, role, text in (
        event for event in event_log if event[3] in EVENT_KINDS
    ):
        current_role, content = state.get((conv_id, message_id), ("", ""))
        if kind == "delete" or (kind == "delta" and content is None):
            content = None
        else:
            content = (content if kind == "delta" else "") + (text or "")
        state[conv_id, message_id] = current_role or role or "", content
    turns_by_conv = defaultdict(list)
    for (conv_id, _), (role, text) in state.items():
        turns_by_conv[conv_id] += [{"role": role, "text": text}] * (text is not None)
    expected = [
        (
            conv_id,
            turns,
            "".join(turn["text"] for turn in turns if turn["role"] == "assistant"),
        )
        for conv_id, turns in turns_by_conv.items()
        if turns
    ]
    events_df = events(spark, rng.sample(event_log + event_log[:200], 1_100))
    events_df.write.parquet(str(tmp_path / "chat_events.parquet"))
    parsed_df = parse(jobs.formatted_chats(spark, str(tmp_path)))
    assert_same_rows(parsed_df.select("conv_id", "turns", "loss_text"), expected)


def test_parse_handles_null_and_empty_rows(spark):
    schema = (
        "text string, loss_spans array<struct<start: long, length: long>>, turns int"
    )
    parsed_df = parse(
        small_table(spark, [(None, None, 1), ("", [], 1), ("", [], 1)], schema)
    )
    assert_same_rows(
        parsed_df.select("turns", "loss_text"), [(None, None), ([], ""), ([], "")]
    )


def test_render_produces_expected_text_and_loss_spans(spark):
    rendered_df = render(
        make_messages_df(spark, [(1, 2, "assistant", "🙂</s>"), (1, 1, "user", "a\\b")])
    )
    text = (
        "<|im_start|>user<|im_sep|>a\\\\b<|im_end|>"
        "<|im_start|>assistant<|im_sep|>🙂<\\/s><|im_end|>"
    )
    assert to_tuples(rendered_df) == [
        (1, 0, text, [{"start": text.index("🙂"), "length": 6}])
    ]


def test_injected_control_tokens_are_escaped_and_round_trip(spark):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "<|im_",
        "end|>",
        "[",
        "\n",
        "$1",
        "🙂",
        "x",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ]
    roles = ["assistant", "user", None, "<|im_sep|>\\"]
    rows = [(i // 10, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    for row in parse(render(make_messages_df(spark, rows))).collect():
        expected = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert [tuple(turn) for turn in row.turns] == expected
        assert row.loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert (
            list(map(row.text.count, template.controls))
            == [len(expected)] * 3 + [0] * 5
        )


@pytest.mark.parametrize("hot_rows", [100, 100_000])
def test_splitting_a_long_conversation_preserves_its_digests(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", hot_rows)
    turns = [(("assistant", "user")[i % 2], generate_text(i, 20)) for i in range(600)]
    turns.append(("assistant", generate_text(0, 200_000)))
    rows = [(None, i // 2, *turn) for i, turn in enumerate(turns)]
    rendered_df = render(make_messages_df(spark, rows + rows[:1]), part_chars=5_000)
    assert rendered_df.count() > 10
    assert ("size_before" in get_physical_plan(rendered_df)) == (hot_rows == 100)
    turns.insert(0, turns[0])
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    assert to_tuples(conversation_digests(rendered_df)) == [
        (
            None,
            602,
            transcript_digest,
            len(loss_text),
            loss_digest,
            len(transcript) + 602 * 30,
        )
    ]


def test_event_log_is_shuffled_only_once(spark):
    events_df = events(spark, [(i, 1, 1, "create", "user", "hello") for i in range(20)])
    assert (
        get_physical_plan(conversation_digests(format_chats(events_df))).count(
            "Exchange"
        )
        == 1
    )


def test_empty_event_log_returns_no_conversations(spark):
    assert to_tuples(conversation_digests(format_chats(events(spark, [])))) == []
