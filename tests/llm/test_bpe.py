"""Test that streaming BPE matches the tokenizers library regardless of chunk boundaries."""

import hashlib
import random
import string
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nudgescan.llm.bpe import decode_documents, encode_documents
from nudgescan.llm.bpe_merges import MergeList, bytes_to_unicode, required_lookahead
from nudgescan.llm.bpe_stream import BpeModel, Decoder, Encoder
from nudgescan.llm.queries import BPE_FILE, bpe_digests
from nudgescan.llm.vocabularies import tokenizer_file
from tests.helpers import physical_plan, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'stmdrevlL aA1٣!<|>\n \x1cİΣß漢🙂",
    *(
        "'s",
        "'re",
        "'ll",
        "''",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "hello",
    ),
    *("e", "́", "̣", "̸", "ᄒ", "ᅡ", "ᆫ", "Å", "ཱི"),
]


@pytest.fixture(scope="module")
def model():
    return BpeModel.load(tokenizer_file(BPE_FILE))


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model.merges, model.special_ids)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(BPE_FILE)))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, chunk_size):
    chunk_ids = [
        encoder.feed([text[i : i + chunk_size]])[0]
        for i in range(0, len(text), chunk_size)
    ]
    return np.concatenate([*chunk_ids, *encoder.feed(["", ""])]).tolist()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=20, max_size=60).map(
        "".join
    ),
    st.integers(1, 30),
)
def test_chunked_encoding_matches_reference(encoder, library, text, chunk_size):
    assert encode_in_chunks(encoder, text, chunk_size) == reference_token_ids(
        library, text
    )


def test_encoding_matches_reference_across_unicode_range(encoder, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 23),
    ]
    texts = [f"a{chr(code)}{chr(code)}!{chr(code)}" for code in code_points]
    actual = [ids.tolist() for ids in encoder.feed([*texts, ""])[:-1]]
    assert actual == [reference_token_ids(library, text) for text in texts]


@pytest.mark.parametrize(
    "letters", ["a", "ab", "!'", "acgt", "é漢", string.ascii_lowercase]
)
def test_streams_long_word_with_bounded_buffer(model, encoder, library, letters):
    word = "".join(random.Random(1).choices(letters, k=20_000))
    actual = []
    for offset in range(0, len(word), 2500):
        actual += encoder.feed([word[offset : offset + 2500]])[0].tolist()
        assert len(encoder.held) < 5 * model.merges.lookahead
    assert actual + encoder.feed(["", ""])[0].tolist() == reference_token_ids(
        library, word
    )


def test_lookahead_covers_cascading_merges():
    letters = "abcdefghij"
    merges = list(zip(letters, letters[1:]))[::-1]
    vocab = [
        *bytes_to_unicode(),
        *(x + "</w>" for x in bytes_to_unicode()),
        *map("".join, merges),
    ]
    merge_list = MergeList({token: i for i, token in enumerate(vocab)}, merges, "</w>")

    def get_first_token(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return vocab[
            merge_list.apply(data, np.array([len(data)]), np.array([False]))[0]
        ]

    assert (get_first_token(letters[:-1]), get_first_token(letters)) == ("a", "ab")
    assert merge_list.lookahead == len(letters) - 1


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="before it makes it"):
        required_lookahead([("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError, match="word ends"):
        BpeModel.load(tokenizer_file("byte_bpe_50k.json"))


def test_decoder_buffers_incomplete_utf8_sequences(model, library):
    decoder = Decoder(model.text_spelling())
    ids = np.array(reference_token_ids(library, "Ἀθῆναι 𓀀"))
    chunks = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))]
    assert "" in chunks
    assert "".join(chunks) == "ἀθῆναι 𓀀 "
    assert decoder.feed(ids[:-1], last=True) == "ἀθῆναι \N{REPLACEMENT CHARACTER}"


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(library, text)
        outputs = np.array(ids, "<u4").tobytes(), library.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in outputs))
        )
    digests_df = bpe_digests(spark, sample_dir)
    assert physical_plan(digests_df).count("ArrowEvalPython") == 2
    assert sorted(collect_tuples(digests_df)) == sorted(expected)


def test_edge_case_rows_and_multi_block_text(spark, model, library):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "It's <|endoftext|>"),
        (99, "don't é " * 600_000),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(create_documents_df(spark, docs, parts=1)), model
    )
    rows = collect_tuples(
        decode_documents(encoded_df, model).select(
            "doc_id", "text", "token_ids", "decoded"
        )
    )
    assert len(rows) == len(docs)
    for doc_id, text, packed_ids, _ in rows:
        expected = (
            reference_token_ids(library, "don't é") * 600_000
            if doc_id == 99
            else reference_token_ids(library, text)
        )
        assert np.frombuffer(packed_ids, "<u4").tolist() == expected
    decoded = {row[0]: row[3] for row in rows}
    assert [decoded[i] for i in (0, 5, None)] == [
        "",
        "padded and broken",
        "it 's <|endoftext|>",
    ]


def test_empty_table(spark, model):
    assert (
        decode_documents(
            encode_documents(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )
