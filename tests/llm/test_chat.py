"""Tests for chat formatting. All turns, including the injected markers, are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.llm.corpora import random_text, with_clashing_columns
from tripmart.llm.chat import (
    END,
    MARKERS,
    START,
    ChatTemplate,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from tripmart.llm.tokenizer_files import read_tokenizer_file

TURNS = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}

FRAGMENTS = st.sampled_from(
    [*MARKERS, "<|endoftext|>", "<", "|", "\\", "\n", " ", "😀", "assistant"]
)
TEXTS = st.lists(st.one_of(FRAGMENTS, st.text(max_size=4)), max_size=8).map("".join)


@pytest.fixture(scope="module")
def rank_file():
    return read_tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def template(rank_file):
    return ChatTemplate(rank_file)


@given(TEXTS)
def test_escape_round_trips_and_leaves_no_markers(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), TEXTS), TEXTS),
        min_size=1,
        max_size=5,
    )
)
def test_loss_mask_covers_exactly_the_assistant_text(template, turns):
    formatted, ids, mask = template.format(turns)
    assert parse_turns(formatted) == turns
    assert template.tokenizer.decode(ids.tolist()) == formatted
    assert (ids == template.tokenizer.encode_single_token(START)).sum() == len(turns)
    assert template.learned_texts(ids, mask) == [
        text for role, text in turns if role == "assistant" and text
    ]


def test_learn_end_includes_end_marker_in_loss_mask(rank_file):
    template = ChatTemplate(rank_file, learn_end=True)
    _, ids, mask = template.format([("user", "hi"), ("assistant", "hello")])
    assert template.learned_texts(ids, mask) == [f"hello{END}"]


def test_edge_case_turns_are_preserved_in_deterministic_order(spark, template):
    long_text = random_text(0, 30_000) + " " * 1_100_000 + "end"
    records = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    records += [(2, 0, "assistant", long_text)] * 2 + [(None, None, None, "stray")]
    turns_df = with_clashing_columns(table(spark, records, TURNS))
    chats = {
        chat.conv_id: chat
        for chat in format_conversations(turns_df, template).collect()
    }

    assert {
        conv_id: parse_turns(chat.formatted) for conv_id, chat in chats.items()
    } == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        2: [("assistant", long_text)] * 2,
        None: [("", "stray")],
    }
    assert (
        template.learned_texts(
            np.array(chats[2].token_ids), np.array(chats[2].loss_mask)
        )
        == [long_text] * 2
    )
    assert format_conversations(turns_df.limit(0), template).isEmpty()


def test_split_conversation_concatenates_to_unsplit_result(spark, template):
    turn_numbers = [*range(-20, 40), *[7] * 25, None, None]
    records = [
        (None, turn, ("user", "assistant")[i % 2], random_text(i, 3))
        for i, turn in enumerate(turn_numbers)
    ]
    turns_df = table(spark, records, TURNS)
    (unsplit,) = format_conversations(turns_df, template).collect()
    parts = (
        format_conversations(turns_df, template, max_turns=10).orderBy("part").collect()
    )

    assert [(part.part, part.parts) for part in parts] == [(i, 9) for i in range(9)]
    assert max(len(parse_turns(part.formatted)) for part in parts) == 10
    for column in ("formatted", "token_ids", "loss_mask"):
        assert [element for part in parts for element in part[column]] == list(
            unsplit[column]
        )
