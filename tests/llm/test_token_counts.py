"""Tests for unigram token counts, using the SentencePiece library as the reference."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lanewise.llm import queries
from lanewise.llm.tables import PIECES_FILE, get_tokenizer_path
from lanewise.llm.token_counts import (
    PieceScorer,
    Trie,
    UnigramModel,
    aggregate_token_counts,
    with_token_counts,
)
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows, to_tuples


def build_unigram_model_proto(scores, byte_fallback):
    """Serialize a SentencePiece unigram model with the given piece scores to protobuf."""

    def encode_length_delimited(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_length_delimited(
            1,
            encode_length_delimited(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    normalizer_spec = encode_length_delimited(3, b"\x20\x00")
    return (
        b"".join(pieces)
        + encode_length_delimited(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
        + normalizer_spec
    )


@pytest.fixture(scope="module", params=[False, True], ids=["unknown", "bytes"])
def small_model(request, tmp_path_factory):
    """Build a synthetic model whose scores are multiples of 0.25, so sums are exact and ties are common."""
    rng = random.Random(0)
    pieces = ["▁", "a", "b", "c", "▁▁", "éa"]
    pieces += [
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(2, 4)))
        for _ in range(60)
    ]
    path = tmp_path_factory.mktemp("pieces") / "small.model"
    path.write_bytes(
        build_unigram_model_proto(
            {piece: -rng.randint(3, 12) / 4 for piece in pieces}, request.param
        )
    )
    return UnigramModel.from_file(str(path))


@trials(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text("aabbccé語", min_size=1, max_size=14), max_size=30))
def test_counts_match_sentencepiece_for_words_with_shared_prefixes(small_model, words):
    tokenizer = SentencePieceProcessor(model_proto=small_model.serialized)
    counts = PieceScorer(small_model).counts(
        pa.array([f"▁{word}" for word in words], pa.string())
    )
    assert counts.tolist() == [len(tokenizer.encode(word)) for word in words]


@trials(deadline=None, database=None)
@given(st.lists(st.text("ab語\0", max_size=6), min_size=1, max_size=20))
def test_trie_stores_each_prefix_once(words):
    trie, prefixes = Trie(pa.array(words)), [""]
    for parent, code_point in zip(trie.parent[1:], trie.character[1:]):
        prefixes.append(prefixes[parent] + chr(code_point))
    assert sorted(prefixes) == sorted(
        {word[:end] for word in words for end in range(7)}
    )
    assert [prefixes[node] for node in trie.terminals] == words


def test_token_counts_and_totals_handle_edge_cases(spark, small_model):
    tokenizer = SentencePieceProcessor(model_proto=small_model.serialized)
    rows = [(1, None), (1, ""), (None, "  ab   c\n🙂 "), (2, "abc"), (2, "abc")]
    rows += [(3, random_text(9000, 1)), (4, "cab" * 70_000)]
    docs = with_clashing_columns(documents(spark, rows)).withColumnRenamed(
        "key", "n_tokens"
    )
    result = with_token_counts(docs, small_model)
    counts = [len(tokenizer.encode(text or "")) for _, text in rows]

    assert_same_rows(
        result.select("doc_id", "n_tokens"),
        [(row[0], count) for row, count in zip(rows, counts)],
    )
    expected_totals = [
        (1, 2, 0),
        (None, 1, counts[2]),
        (2, 2, 2 * counts[3]),
        (3, 1, counts[5]),
        (4, 1, counts[6]),
    ]
    assert_same_rows(aggregate_token_counts(result, ["doc_id"]), expected_totals)
    assert to_tuples(with_token_counts(documents(spark, []), small_model)) == []


def test_query_matches_sentencepiece_with_same_scores(spark, small_dir):
    model = UnigramModel.from_file(get_tokenizer_path(PIECES_FILE))
    unigram_tokenizer = SentencePieceProcessor(
        model_proto=build_unigram_model_proto(model.scores, True)
    )
    original_tokenizer = SentencePieceProcessor(model_proto=model.serialized)
    result = queries.document_token_counts(spark, small_dir)
    counts = {row.doc_id: row.n_tokens for row in result.collect()}
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }

    assert counts == {
        doc_id: len(unigram_tokenizer.encode(text)) for doc_id, text in texts.items()
    }
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, original_tokenizer.encode(list(texts.values())))), rel=0.05
    )
    assert "Exchange" not in get_physical_plan(result)
