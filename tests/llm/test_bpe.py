"""Tests for the tree-concatenation BPE encoder, using the tokenizers library as the reference."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm import bpe, queries
from lanewise.llm.tables import BYTE_BPE_FILE, get_tokenizer_path
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows, to_tuples

TEXT_FRAGMENTS = [
    "a",
    "the",
    "ing",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'",
    "'ll",
    "s",
    "0",
    "1",
    "=",
    "-",
    ".",
    "é",
    "語",
    "🙂",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "|>", "\0"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module", params=[8, 300])
def encoder(request, vocabulary):
    return bpe.TreeEncoder(vocabulary, leaf_bytes=request.param)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@trials(deadline=None, max_examples=200, database=None)
@given(st.randoms(use_true_random=True), st.integers(0, 400))
def test_tree_encoding_matches_reference_tokenizer(
    encoder, library, rng, num_fragments
):
    text = "".join(
        fragment * rng.choice([1] * 12 + [2, 3, 70])
        for fragment in rng.choices(TEXT_FRAGMENTS, k=num_fragments)
    )
    assert encoder.encode(text.encode()).tolist() == reference_token_ids(library, text)


@pytest.mark.parametrize(
    "unit", ["a", "ab", "\n", " ", "0", "=", "é", "'s", "<|endoftext|>"]
)
def test_boundary_windows_expand_over_long_repeated_runs(encoder, library, unit):
    for text in (unit * 2999, f"x {unit * 3001}y"):
        assert encoder.encode(text.encode()).tolist() == reference_token_ids(
            library, text
        )


def test_round_trip_handles_edge_cases(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (None, " two  words "),
        (3, "twice"),
        (3, "twice"),
        (4, "a<|endoftext|>🙂"),
    ]
    rows += [
        (5, random_text(100_000, 1)),
        (6, random_text(30_000, 2).replace(" ", "")),
        (7, "\n" * 1_200_001 + "x"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumnRenamed(
        "key", "token_ids"
    )
    result = bpe.with_round_trip(docs, vocabulary).select(
        "doc_id", "token_ids", "decoded"
    )
    assert_same_rows(
        result,
        [
            (doc_id, reference_token_ids(library, text), text or "")
            for doc_id, text in rows
        ],
    )
    assert to_tuples(bpe.with_round_trip(documents(spark, []), vocabulary)) == []


def test_encoding_and_decoding_compose_as_column_functions(spark, vocabulary, library):
    text = random_text(300, 1)
    ids_col = bpe.encode("text", vocabulary, leaf_bytes=100, threads=3)
    result = documents(spark, [(1, text)]).select(
        ids_col.alias("ids"), bpe.decode(ids_col, vocabulary).alias("decoded")
    )
    assert to_tuples(result) == [(reference_token_ids(library, text), text)]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, library
):
    truncated_ids = reference_token_ids(library, "a🙂")[:-1]
    rows = [
        (None, ""),
        ([], ""),
        ([64, None, -1, 99_999, 65], "ab"),
        (truncated_ids, library.decode(truncated_ids)),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>, text string").select(
        bpe.decode("ids", vocabulary), "text"
    )
    assert all(actual == expected for actual, expected in decoded_df.collect())


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer_without_shuffle(spark, small_dir, library):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = reference_token_ids(library, row["text"])
        texts = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    result = queries.bpe_round_trip(spark, small_dir)
    assert_same_rows(result, expected)
    assert get_physical_plan(result).count(
        "evaluate("
    ) == 1 and "Exchange" not in get_physical_plan(result)
