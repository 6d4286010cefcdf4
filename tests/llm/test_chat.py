"""Tests for chat event replay and conversation rendering. All chat turns are synthetic."""

import random
import re

import pytest

from matchframe.llm import chat
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import table

EVENT_SCHEMA = "conv_id long, message_id long, seq long, kind string, role string, text string, edit_start int, edit_end int"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_event_log(spark, events):
    return table(
        spark, [(*event, None, None, None)[:8] for event in events], EVENT_SCHEMA
    )


def parse_rendered(rendered_df):
    return rendered_df.selectExpr(
        "conv_id",
        "part",
        chat.parse_turns("text"),
        chat.extract_loss_texts("text", "loss_spans"),
    )


def test_applies_deltas_edits_and_regenerations_to_messages(spark):
    events = [
        (1, 10, 1, "start", "user", "Wat is 🙂 2+2?"),
        (1, 5, 2, "start", "assistant", ""),
        (1, 5, 3, "delta", None, "Five"),
        (1, 10, 4, "edit", None, "What", 0, 3),
        (1, 10, 5, "edit", None, "3", 12, 13),
        (1, 5, 6, "regenerate", None, "It"),
        (1, 5, 8, "delta", None, " 5."),
        (1, 5, 7, "delta", None, " is"),
        (1, 5, 7, "delta", None, " is"),
        (1, 6, 9, "start", "user", "oops"),
        (1, 6, 10, "delete", None),
        (1, 6, 11, "delta", None, "late"),
        (1, 7, 12, "start", "user", "thx"),
        (1, 7, 13, "edit", None, "Thanks"),
    ]
    (row,) = chat.format_conversations(make_event_log(spark, events)).collect()
    assert row.text == (
        "<turn><role>user</role>What is 🙂 2+3?</turn>\n"
        "<turn><role>assistant</role>It is 5.</turn>\n"
        "<turn><role>user</role>Thanks</turn>\n"
    )
    assert (row.n_turns, [row.text[start:end] for start, end in row.loss_spans]) == (
        3,
        ["It is 5."],
    )


def reference_rendering(events):
    """Return each conversation's rendered text and assistant responses. Distinct events must have distinct `seq` values."""
    messages, rendered = {}, {}
    for conv_id, message_id, _, kind, role, text, start, end in sorted(
        set(events), key=lambda event: event[2]
    ):
        message = messages.setdefault(
            (conv_id, message_id), {"role": "", "text": "", "gone": False}
        )
        text = text or ""
        message["role"] = role or message["role"]
        if kind == "delta":
            message["text"] += text
        elif kind == "edit":
            suffix = "" if end is None else message["text"][max(start or 0, end) :]
            message["text"] = message["text"][: start or 0] + text + suffix
        else:
            message |= {"text": text, "gone": kind == "delete"}
    for (conv_id, _), message in messages.items():
        if not message["gone"]:
            text, responses = rendered.get(conv_id, ("", []))
            escaped_text = re.sub(r"<(?=\\*/?(turn|role)>)", r"<\\", message["text"])
            turn = f"<turn><role>{message['role']}</role>{escaped_text}</turn>\n"
            rendered[conv_id] = text + turn, responses + [escaped_text] * (
                message["role"] == "assistant"
            )
    return rendered


@pytest.mark.parametrize("conversations, more_deltas", [(60, 0), (4, 0), (4, 40)])
def test_random_event_logs_match_reference_rendering(
    spark, request, conversations, more_deltas
):
    if conversations < 60:
        request.getfixturevalue("as_if_huge")
    choice = random.Random(1).choice
    conv_ids = range(conversations)
    edit_offsets = [None, 0, 1, 3, 8, 99]
    kinds = [
        "start",
        "regenerate",
        "delete",
        *["delta", "edit"] * 3,
        *["delta"] * more_deltas,
    ]
    texts = [None, "", "ab", "é🙂c", "<", "\\", "/turn>", "<role>\n"]
    roles = [None, None, "user", "assistant"]
    events = [
        (
            choice(conv_ids),
            choice(range(5)),
            seq,
            choice(kinds),
            choice(roles),
            choice(texts),
            choice(edit_offsets),
            choice(edit_offsets),
        )
        for seq in range(2000)
    ]
    rows = chat.format_conversations(
        make_event_log(spark, events + events[::7])
    ).collect()
    actual = {
        row.conv_id: (row.text, [row.text[start:end] for start, end in row.loss_spans])
        for row in rows
    }
    assert actual == reference_rendering(events)


def test_markers_in_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn><role>",
        "$1",
        "🙂",
        "\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (
            n // 4,
            n % 4,
            "assistant" if n % 2 else make_adversarial_text(),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    rendered_df = chat.format_conversations(
        chat.turns_to_events(table(spark, turns, TURN_SCHEMA))
    )
    conversations = [[turn[2:] for turn in turns[n : n + 4]] for n in range(0, 600, 4)]
    assert collect_sorted_tuples(parse_rendered(rendered_df)) == [
        (n, 0, conv, [conv[1][1], conv[3][1]]) for n, conv in enumerate(conversations)
    ]


def test_long_conversation_is_split_into_bounded_parts(spark, as_if_huge):
    turns = [(1, n, "assistant", f"answer {n}") for n in range(2000)] + [
        (2, 0, "user", "hello")
    ]
    rendered_df = chat.format_conversations(
        chat.turns_to_events(table(spark, turns, TURN_SCHEMA)), part_chars=1000
    )
    parts = [
        row for row in collect_sorted_tuples(parse_rendered(rendered_df)) if row[0] == 1
    ]
    assert max(len(part[2]) for part in parts) < 25
    assert [text for part in parts for text in part[3]] == [
        f"answer {n}" for n in range(2000)
    ]


def test_skewed_message_events_are_preaggregated(spark, as_if_huge, monkeypatch):
    join_deltas = chat._with_joined_deltas
    captured_dfs = []

    def spy_join_deltas(*args):
        captured_dfs.append(join_deltas(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(chat, "_with_joined_deltas", spy_join_deltas)
    events = [
        (None, None, 0, "start", "assistant", "draft"),
        (None, None, 10_000, "regenerate", None, "anew "),
    ]
    events += [(None, None, seq, "edit", None, "x", 1, 2) for seq in range(1, 10_000)]
    events += [
        (None, None, seq, "delta", None, f"{seq} ") for seq in range(10_000, 20_000)
    ] * 2
    events += [
        (None, None, 15_000, "edit", None, "A", 0, 1),
        (1, 1, 1, "start", "user", "hello"),
    ]
    assert collect_sorted_tuples(chat.replay_events(make_event_log(spark, events))) == [
        (
            None,
            None,
            0,
            "assistant",
            "Anew " + "".join(f"{seq} " for seq in range(10_000, 20_000)),
        ),
        (1, 1, 1, "user", "hello"),
    ]
    assert captured_dfs[0].count() < 100


def test_handles_edge_case_turns(spark):
    long_text = "é" * 400_000
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    turns += [(1, 1, "assistant", "")] * 2
    turns_df = table(spark, turns, TURN_SCHEMA).selectExpr(
        "*", "1 AS seq", "2 AS kind", "3 AS offset"
    )
    assert collect_sorted_tuples(
        parse_rendered(chat.format_conversations(chat.turns_to_events(turns_df)))
    ) == [
        (None, 0, [("assistant", long_text)], [long_text]),
        (
            1,
            0,
            [("", ""), ("assistant", ""), ("assistant", ""), ("user", "last")],
            ["", ""],
        ),
    ]
    assert (
        chat.format_conversations(chat.turns_to_events(turns_df.limit(0))).count() == 0
    )


def test_handles_edge_case_events(spark):
    events = [
        (1, 1, 5, "delta", None, "b"),
        (1, 1, 5, "start", "user", "a"),
        (1, 1, 6, "typing", "tool", "ignored"),
        (1, 1, 7, None, None, "ignored"),
        (1, None, None, "delta", None, "no start"),
        (1, 2, 8, "delete", "assistant"),
        (1, 2, 9, "regenerate", None, "back"),
        (1, 2, 10, "edit", None, "!", 99, 3),
    ]
    messages_df = chat.replay_events(
        make_event_log(spark, events).selectExpr("*", "1 AS event", "2 AS log")
    )
    assert collect_sorted_tuples(messages_df) == [
        (1, None, None, "", "no start"),
        (1, 1, 5, "user", "ab"),
        (1, 2, 8, "assistant", "back!"),
    ]
