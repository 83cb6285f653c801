"""Test tokenisation against the tokenizers library, and sequence packing against naive first-fit bin packing."""

from __future__ import annotations

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_with_duplicates,
    create_documents_df,
    read_rows,
    get_tokenizer_path_or_skip,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.packing import FirstFitPacker, assemble_sequences, pack_documents
from tickloom.llm.tokenizing import TextTokenizer
from tickloom.llm.word_cache import WordCache, get_tokenizer_path

TOKENIZER = get_tokenizer_path_or_skip(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


def assert_valid_packing(chunks, texts, max_length):
    """Assert that each token is in exactly one chunk and each sequence is contiguous and fits ``max_length``.

    Return the token ids of each sequence, keyed by sequence id.
    """
    tokens_covered = defaultdict(int)
    sequences = defaultdict(list)
    tokens_by_doc = {
        doc_id: reference_token_ids(text) for doc_id, text in texts.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        chunk_tokens = tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_covered[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.length > 0 and chunk.ids_crc32 == zlib.crc32(
            np.array(chunk_tokens, "<u4").tobytes()
        )
        tokens_covered[chunk.doc_id] += chunk.length
    assert tokens_covered == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == len(sequences[chunk.sequence_id])
            <= max_length - chunk.length
        )
        sequences[chunk.sequence_id] += tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
    return sequences


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return TextTokenizer(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("aZÉßÿΣİ\u0301\u00a0's.,1 \n\x0b\x1c")
        | st.just("a<|endoftext|> B."),
        min_size=1,
    )
)
def test_tokenizer_matches_reference_library(tokenizers, texts):
    tokenizer, reference_tokenizer = tokenizers
    encoded = tokenizer.encode(pa.array([text.encode() for text in texts])).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_cache_does_not_change_results():
    cache = WordCache(capacity=4)
    words = [b"%dx" % i for i in range(20)]
    for _ in range(2):
        encoded = cache.texts(pa.array(words), np.array([0, 0, 20]), bytes.upper)
        assert encoded.to_pylist() == [b"", b"".join(words).upper()]


@given(st.lists(st.integers(1, 20)))
def test_packer_selects_first_bin_with_capacity(sizes):
    packer = FirstFitPacker(20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert packer.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_packing_is_dense_deterministic_and_preserves_token_ids(spark):
    texts = make_corpus_with_duplicates(0, 400)
    packed_df = pack_documents(
        create_documents_df(spark, texts),
        TOKENIZER,
        max_length=256,
        group_bytes=100_000,
    )
    chunks = packed_df.collect()
    sequences = assert_valid_packing(chunks, texts, 256)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert sum(map(len, sequences.values())) > 0.98 * 256 * len(sequences)
    repacked_df = pack_documents(
        create_documents_df(spark, texts, partitions=5),
        TOKENIZER,
        max_length=256,
        group_bytes=100_000,
    )
    assert sorted(repacked_df.collect()) == sorted(chunks)
    for row in assemble_sequences(packed_df, 256, pad_id=7).collect():
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == (sequences[row.sequence_id] + [7] * 256)[:256]
        )
        assert sum(row.lengths) == len(sequences[row.sequence_id])


def test_handles_edge_case_rows(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "word " * 4095, "word " * 4096, "word " * 100_000])
    )
    rows = [*texts.items(), (3, "one"), (3, "less"), (None, "lost")]
    packed_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "offset", "ids"),
        TOKENIZER,
    )
    assert_valid_packing(packed_df.collect(), texts, 4096)
    assert pack_documents(create_documents_df(spark, {}), TOKENIZER).count() == 0


def test_packs_sample_documents_densely(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    sequences = assert_valid_packing(
        queries.packing_layout(spark, sample_dir).collect(), texts, 4096
    )
    assert sum(map(len, sequences.values())) > 0.99 * 4096 * len(sequences)
