"""Test the backtracking SentencePiece codec against the sentencepiece library."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    read_rows,
    get_tokenizer_path_or_skip,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.sentencepiece_codec import (
    Decoder,
    Encoder,
    SentencePieceCodec,
    read_vocabulary,
)

MODEL = get_tokenizer_path_or_skip(queries.SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL)
# Oversample special token IDs, non-ASCII byte tokens and the standalone space token.
TOKEN_ID_STRATEGY = (
    st.integers(0, 4)
    | st.integers(130, 280)
    | st.just(REFERENCE_TOKENIZER.piece_to_id("▁"))
    | st.integers(0, 31999)
)


@pytest.fixture(scope="module")
def coders():
    vocabulary = read_vocabulary(MODEL)
    return Encoder(vocabulary), Decoder(vocabulary)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.text("aet ▁-=.\n") | st.binary(max_size=8),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_reference(coders, texts):
    data = [text if isinstance(text, bytes) else text.encode() for text in texts]
    assert coders[0].encode(pa.array(data, pa.binary())).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in data
    ]


def test_encodes_concatenated_pieces_and_long_character_runs(coders):
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(token_id)
        for token_id in range(REFERENCE_TOKENIZER.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    texts += [
        char * length + suffix
        for char in " -=a."
        for length in (*range(70), 1000)
        for suffix in ("", "the")
    ]
    assert coders[0].encode(
        pa.array([text.encode() for text in texts])
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(TOKEN_ID_STRATEGY), min_size=1))
def test_decode_matches_reference(coders, rows):
    assert coders[1].decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in rows
    ]


def test_edge_case_rows_round_trip(spark):
    codec = SentencePieceCodec(spark, MODEL)
    texts = [*EDGE_CASE_TEXTS, "a long text. " * 250_000] * 2
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    result = codec.decode(codec.encode(documents_df)).collect()
    assert len(result) == len(texts)
    assert all(
        row.ids == REFERENCE_TOKENIZER.encode(row.text or "")
        and row.decoded == (row.text or "")
        for row in result
    )
    assert codec.round_trip(create_documents_df(spark, {})).count() == 0
    null_ids_df = spark.createDataFrame([(None,), ([None, 264],)], "ids array<long>")
    assert [row.decoded for row in codec.decode(null_ids_df).collect()] == ["", "a"]


def test_sample_documents_match_reference(spark, sample_dir):
    result = index_by_id(queries.sentencepiece_round_trip(spark, sample_dir))
    for document in read_rows(sample_dir, "documents"):
        ids = REFERENCE_TOKENIZER.encode(document["text"] or "")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        ]
        assert list(result[document["doc_id"]])[1:] == [len(ids), *digests]
