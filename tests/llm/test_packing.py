"""Tests for tokenization and the round trip of token IDs through pieces and packed sequences."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewise.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from lapsewise.llm.queries import packed_pieces
from lapsewise.llm.recipe import tokenizer_file
from lapsewise.llm.token_ids import TokenEncoder
from tests.llm.support import (
    SAMPLE,
    generate_text,
    read_sample_rows,
    make_corpus_df,
    add_conflicting_columns,
)
from tests.support import as_dicts, get_data_dir

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "'ll",
    "\x85",
    "\xa0",
    "\u2003",
    "\x1c",
    "<|endoftext|>",
    "\U0010ffff",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TokenEncoder(tokenizer.to_str())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoder_matches_tokenizer(
    tokenizer: Tokenizer, encoder: TokenEncoder, texts: list[str]
) -> None:
    encoded = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert encoded == [encode_text(tokenizer, text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.text() | st.sampled_from(EDGE_CASE_STRINGS)).map("".join)))
def test_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    assert_encoder_matches_tokenizer(tokenizer, encoder, texts)


@pytest.mark.parametrize("unit", [" ", "ab", "a  \n b\u3000 ", "字"])
def test_encoder_matches_tokenizer_on_long_texts_and_words(tokenizer, encoder, unit):
    assert_encoder_matches_tokenizer(
        tokenizer, encoder, [f"x {unit * 40_000} y", "", unit * 35_000, "x y"]
    )


def test_packed_pieces_cover_sample_corpus_without_gaps(spark, tokenizer):
    token_ids_by_doc = {
        doc["doc_id"]: [*encode_text(tokenizer, doc["text"]), 0]
        for doc in read_sample_rows("documents")
    }
    pieces = as_dicts(
        packed_pieces(spark, get_data_dir(SAMPLE)).orderBy("sequence_id", "offset")
    )
    global_offset, packed_token_counts = 0, Counter()
    for piece in pieces:
        token_ids, start, length = (
            token_ids_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert (piece["sequence_id"], piece["offset"]) == divmod(global_offset, 1024)
        assert (start, piece["doc_tokens"]) == (
            packed_token_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + length], ID_TYPE)
        )
        assert 0 < length <= 1024 - piece["offset"]
        global_offset += length
        packed_token_counts[piece["doc_id"]] += length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_edge_case_rows_across_partitions_form_one_token_stream(spark, tokenizer):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, ""),
        (None, generate_text(1, 30_000)),
        (4, "é𝄞"),
    ]
    dfs = [
        make_corpus_df(spark, "documents", batch)
        for batch in (rows[:2], [], rows[2:5], rows[5:])
    ]
    docs_df = add_conflicting_columns(
        dfs[0].union(dfs[1]).union(dfs[2]).union(dfs[3]), "part", "ids"
    )
    pieces_df = pack_documents(docs_df, tokenizer_file(), sequence_length=64, end_id=7)
    sequences = as_dicts(
        assemble_sequences(pieces_df, 64, pad_id=9).orderBy("sequence_id")
    )

    expected_tokens = [
        token for _, text in rows for token in (*encode_text(tokenizer, text), 7)
    ]
    packed_tokens = np.frombuffer(
        b"".join(row["ids"] for row in sequences), ID_TYPE
    ).tolist()
    assert packed_tokens == expected_tokens + [9] * (-len(expected_tokens) % 64)
    packed_doc_ids = [
        b["doc_id"] for row in sequences for b in row["boundaries"] if b["start"] == 0
    ]
    assert packed_doc_ids == [doc_id for doc_id, _ in rows]
    assert sum(row["n_tokens"] for row in sequences) == len(expected_tokens)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_corpus_df(spark, "documents", []), tokenizer_file()).count()
        == 0
    )
