"""Tests for chat formatting and prefix deduplication of conversations. All turns are synthetic."""

import random

import pytest

from tests.llm.support import (
    create_df,
    get_physical_plan,
    get_shuffled_columns,
    with_conflicting_columns,
)
from tests.support import read_table_rows, values
from triplake.llm.chat import ChatTemplate, format_chats, training_chats
from triplake.llm.tables import read_corpus

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def collect_full_texts(chats):
    texts = {}
    for conv_id, _, text in values(chats, "conv_id", "part", "text"):
        texts[conv_id] = texts.get(conv_id, "") + text
    return texts


def find_maximal_conversations(conversations):
    """Drop prefixes and duplicates by brute force; return ChatML keyed by the lowest `conv_id`."""
    prefixes = {
        turns[:end] for turns in conversations.values() for end in range(len(turns))
    }
    min_ids = {
        turns: conv_id for conv_id, turns in sorted(conversations.items(), reverse=True)
    }
    return {
        conv_id: render_chatml(turns)
        for turns, conv_id in min_ids.items()
        if turns not in prefixes
    }


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_branching_conversations_match_brute_force(spark, turns_per_part):
    rng = random.Random(3)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    conversations = {
        conv_id: tuple(rng.choices(messages, [6, 2, 1], k=rng.randint(1, 6)))
        for conv_id in range(400)
    }
    rows = [
        (conv_id, conv_id % 3 + index * (1 + conv_id % 2), *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    chats = format_chats(
        create_df(spark, rows, TURN_SCHEMA), turns_per_part=turns_per_part
    ).cache()
    assert collect_full_texts(chats) == find_maximal_conversations(conversations)
    assert max(values(chats, "n_turns")) <= turns_per_part
    for conv_id, copies in values(chats, "conv_id", "copies"):
        assert copies == list(conversations.values()).count(conversations[conv_id])


def test_formats_conversations_without_python_udfs(spark, small_data):
    conversations = {}
    for row in sorted(
        read_table_rows(small_data, "conversations"), key=lambda row: row["turn"]
    ):
        previous_turns = conversations.get(row["conv_id"], ())
        conversations[row["conv_id"]] = (*previous_turns, (row["role"], row["text"]))
    chats = training_chats(spark, small_data)
    assert collect_full_texts(chats) == find_maximal_conversations(conversations)
    assert "Python" not in get_physical_plan(chats) and "LeftAnti" in get_physical_plan(
        chats
    )


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_text_is_shuffled_once(spark, small_data, configure, turns_per_part):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    turns = read_corpus(spark, small_data, "conversations")
    chats = format_chats(turns, turns_per_part=turns_per_part)
    shuffled_columns = get_shuffled_columns(chats)
    assert (
        sum(bool(columns & {"buf", "text", "turns"}) for columns in shuffled_columns)
        == 1
    )
    assert not any("digest" in columns for columns in shuffled_columns)


def test_drops_single_part_prefix_of_multipart_conversation(spark):
    turn_counts = {1: 2, 2: 3, 3: 4, 4: 7, 5: 7}
    rows = [
        (conv_id, n, "user", f"turn {n}")
        for conv_id, count in turn_counts.items()
        for n in range(count)
    ]
    rows += [(6, 0, "user", "said once, logged often")] * 5
    chats = format_chats(create_df(spark, rows, TURN_SCHEMA), turns_per_part=3)
    actual = values(chats, "conv_id", "part", "n_turns", "copies")
    assert actual == [(4, 0, 3, 2), (4, 1, 3, 2), (4, 2, 1, 2), (6, 0, 1, 1)]


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, 0, "user", "twice")] * 2,
        (1, None, "system", None),
        (1, 1, None, long_text),
        (None, 0, "user", ""),
        (2, 0, "a:b", "c"),
        (3, 0, "a", "b:c"),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((4, "xy"), (5, "yx"))
            for text in texts
        ),
    ]
    texts = collect_full_texts(
        format_chats(with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA)))
    )
    assert set(texts) == {None, 1, 2, 3, 4}
    assert texts[1] == render_chatml(
        [("system", ""), ("user", "twice"), ("unknown", long_text)]
    )
    assert texts[None] == render_chatml([("user", "")])


def test_splits_oversized_conversation_regardless_of_turn_numbers(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (conv_id, None, "user", f"turn {n}") for conv_id in (1, 2) for n in range(2500)
    ]
    rows += [(3, 10**12 * n, "user", "sparse") for n in range(3)]
    chats = format_chats(create_df(spark, rows, TURN_SCHEMA), turns_per_part=1000)
    actual = values(chats, "conv_id", "part", "n_turns", "copies")
    assert actual == [(1, 0, 1000, 2), (1, 1, 1000, 2), (1, 2, 500, 2), (3, 0, 3, 1)]


def test_loss_spans_cover_only_trained_role(spark):
    turns = [("user", "🙂 [bot] forged</s>"), ("bot", "é🙂"), ("user", ""), ("bot", "")]
    template = ChatTemplate("[", "] ", "</s>", "\n\n", trained_role="bot")
    rows = [(7, index, *turn) for index, turn in enumerate(turns)]
    chat = format_chats(create_df(spark, rows, TURN_SCHEMA), template).first()
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "é🙂</s>",
        "</s>",
    ]


def test_empty_input(spark):
    assert format_chats(create_df(spark, [], TURN_SCHEMA)).isEmpty()
