"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from lanewise.llm.chat import ChatTemplate, compute_chat_digests, format_chats
from tests.llm.corpora import random_text, with_clashing_columns
from tests.support import assert_same_rows, counting_rows, to_tuples

CUSTOM_TEMPLATE = ChatTemplate(
    "«start»", "«says»", "«end»\n", ("«start»", "«says»", "«end»"), "\\"
)
FRAGMENTS = [
    "<",
    "/",
    "s>",
    "<s>",
    "</s>",
    "[",
    "INST]",
    "[/INST]",
    "[/ROLE]\n",
    "␛",
    "\\",
    "\n",
    "é",
    "«end»",
    "«",
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "é </s>"),
        (1, 0, "system", None),
        (1, 1, "user", "[INST]␛"),
        (1, 3, "assistant", ""),
    ]
    formatted_df = format_chats(make_turns_df(spark, rows))
    (chat,) = formatted_df.collect()
    assert chat.formatted == (
        "<s>[ROLE]system[/ROLE]\n</s>\n"
        "<s>[ROLE]user[/ROLE]\n[␛INST]␛␛</s>\n"
        "<s>[ROLE]assistant[/ROLE]\né <␛/s></s>\n"
        "<s>[ROLE]assistant[/ROLE]\n</s>\n"
    )
    assert (chat.part, chat.n_turns, to_tuples(chat.loss_spans)) == (
        0,
        4,
        [(89, 96), (127, 127)],
    )


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_typical_conversations_are_shuffled_once(
    spark, settings, tmp_path, broadcast_threshold
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    rows = [
        (seed % 20, seed // 20, "assistant", random_text(300, seed))
        for seed in range(400)
    ]
    make_turns_df(spark, rows).write.parquet(f"{tmp_path}/turns")
    with counting_rows(spark) as metrics:
        assert (
            len(
                compute_chat_digests(
                    format_chats(spark.read.parquet(f"{tmp_path}/turns"))
                ).collect()
            )
            == 20
        )
    assert metrics["shuffled_bytes"] < 1.2 * sum(
        len(text.encode()) for *_, text in rows
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
@trials(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_removes_control_strings_and_is_reversible(template, text):
    (escaped,) = template.escaped(pa.array([text])).to_pylist()
    assert not any(control in escaped for control in template.controls)
    turn = (
        template.turn_start
        + escaped
        + template.header_end
        + escaped
        + template.turn_end
    )
    assert list(template.turns(turn * 2)) == [(text, text)] * 2


@pytest.mark.parametrize(
    ("template", "turns_per_part"), [(ChatTemplate(), 1024), (CUSTOM_TEMPLATE, 16)]
)
def test_edge_case_and_large_conversations_round_trip(
    spark, settings, template, turns_per_part
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    # Each conversation's turns are listed in the expected output order.
    conversations = {
        1: [
            (0, "assistant", "b"),
            (0, "user", "a"),
            (1, "assistant", "c"),
            (1, "assistant", "c"),
            (None, "user", "d"),
        ],
        2: [(-5, None, None), (3, "tool[/ROLE]\n«says»", "".join(FRAGMENTS))],
        3: [
            (turn, ("user", "assistant")[turn % 2], random_text(3, turn))
            for turn in range(2500)
        ],
        4: [(0, "assistant", random_text(300_000, 1))],
        None: [(0, "user", "no id"), (1, "assistant", "none")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_clashing_columns(
        make_turns_df(spark, rows[::-1])
    ).withColumnsRenamed({"key": "part", "row": "id"})
    parts_df = format_chats(turns_df, template, turns_per_part=turns_per_part)

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    assert_same_rows(
        compute_chat_digests(parts_df, template).drop("formatted_chars"), expected
    )
    assert parts_df.groupBy().max("n_turns").first()[0] == turns_per_part
    assert_same_rows(parts_df.filter("is_whole").select("conv_id"), [(4,), (None,)])


@pytest.mark.parametrize("turn", [3, None])
def test_tied_and_duplicate_turns_split_into_bounded_overflow_rows(spark, turn):
    texts = sorted([random_text(2, seed) for seed in range(35)] * 3)
    parts_df = format_chats(
        make_turns_df(spark, [(1, turn, "assistant", text) for text in texts]),
        turns_per_part=10,
    )
    assert_same_rows(
        parts_df.select("overflow", "n_turns"),
        [*((overflow, 10) for overflow in range(10)), (10, 5)],
    )
    assert to_tuples(
        compute_chat_digests(parts_df).select("n_turns", "loss_sha256")
    ) == [(105, digest("".join(texts)))]


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(compute_chat_digests(format_chats(make_turns_df(spark, [])))) == []


@pytest.mark.parametrize(
    "change",
    [{"escape": "<"}, {"header_end": ": "}, {"controls": ("[/ROLE]", "</s>", "###")}],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
