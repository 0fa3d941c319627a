"""WordPiece encoding and both sentiment model types. All weights are synthetic."""

import subprocess
import sys
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import BertWordPieceTokenizer, Tokenizer

from nudgescan.jobs.archive import label_archive
from nudgescan.plans import inputs, pages
from nudgescan.reports.pages import page_sentiments
from nudgescan.sentiment import transformer
from nudgescan.sentiment.loading import load_sentiment_model
from nudgescan.sentiment.pieces import WordPieceEncoder, build_wordpiece_model
from nudgescan.sources.tables import PAGE_RESPONSES, SUBWORD_PIECES
from tests import by_hand
from tests.expected import expected_for
from tests.helpers import assert_same_rows, partition_sizes, make_text_df
from tests.onnx_model import build_attention_graph, attention_logits

WORDPIECE_VOCAB = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "good",
    "bad",
    "a",
    "ab",
    "##a",
    "##b",
    "e",
    "!",
    "木",
]
CHARACTERS = (
    "aAbÉe\u0301 \t\n\x0b\x1f\x85\xa0\u200b\u2028\ufffd\u0378\u2e4f!$€木青ラ🔥\x00#"
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(CHARACTERS, max_size=25)))
def test_batch_encoding_matches_per_text_reference(texts):
    encoder = WordPieceEncoder(
        WORDPIECE_VOCAB, np.arange(len(WORDPIECE_VOCAB)), max_tokens=8
    )
    ids, truncated = encoder.encode(pa.array(texts, pa.string()))
    pieces = [by_hand.subword_pieces(text, WORDPIECE_VOCAB) for text in texts]
    assert [
        [WORDPIECE_VOCAB[token_id] for token_id in row] for row in ids.to_pylist()
    ] == [["[CLS]", *row[:6], "[SEP]"] for row in pieces]
    assert truncated.tolist() == [len(row) > 6 for row in pieces]


def test_encoder_splits_rare_ideographs_and_lowercases_final_sigma():
    vocab = [*WORDPIECE_VOCAB, "οδος"]
    texts = ["a\U0002b820a", "a\U0002ceb0a", "a\U00030000a", "ΟΔΟΣ!", "ΟΔΟ\x00Σ"]
    ids, _ = WordPieceEncoder(vocab, np.arange(len(vocab))).encode(pa.array(texts))
    decoded = [
        " ".join(vocab[token_id] for token_id in row[1:-1]) for row in ids.to_pylist()
    ]
    assert decoded == ["a [UNK] a"] * 3 + ["οδος !", "οδος"]


def test_encoder_rejects_vocabulary_missing_special_tokens():
    with pytest.raises(ValueError, match=r"lacks \[CLS\], \[SEP\]"):
        WordPieceEncoder(WORDPIECE_VOCAB[:2], np.arange(2))


def test_pickled_encoder_runs_without_nudgescan_installed():
    script = """
import pickle, sys, pyarrow
sys.modules["nudgescan"] = None
print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(["Good"]))[0].to_pylist())
"""
    pickled_encoder = cloudpickle.dumps(
        WordPieceEncoder(WORDPIECE_VOCAB, np.arange(len(WORDPIECE_VOCAB)))
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_encoder
    )
    assert stdout.strip() == b"[[2, 4, 3]]"


def test_ties_are_negative_and_input_is_truncated_to_510_tokens(spark):
    rows = [
        (n, piece, float(piece == "bad"), float(piece == "good"))
        for n, piece in enumerate(WORDPIECE_VOCAB)
    ]
    model = build_wordpiece_model(spark.createDataFrame(rows, SUBWORD_PIECES.schema))
    expected = [
        ("good", "Positive", False),
        ("bad", "Negative", False),
        ("good bad", "Negative", False),
        ("", "Negative", False),
        ("a " * 509 + "good", "Positive", False),
        ("a " * 510 + "good", "Negative", True),
    ]
    labeled_df = model.label(make_text_df(spark, [row[0] for row in expected]))
    assert_same_rows(labeled_df.select("text", "sentiment", "truncated"), expected)


@pytest.fixture
def transformer_folder(tmp_path) -> tuple[str, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(4)
    embeddings = rng.normal(size=(len(WORDPIECE_VOCAB), 2))
    salience = rng.normal(size=len(WORDPIECE_VOCAB))
    tokenizer = BertWordPieceTokenizer(
        {piece: token_id for token_id, piece in enumerate(WORDPIECE_VOCAB)}
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_attention_graph(embeddings, salience))
    return str(tmp_path), embeddings, salience


def test_batch_padding_does_not_affect_logits(spark, transformer_folder):
    folder, *weights = transformer_folder
    rng = np.random.default_rng(5)
    texts = [
        " ".join(rng.choice(["good", "bad", "abba", "?"], size))
        for size in range(0, 500, 3)
    ]
    model = load_sentiment_model(spark, folder)
    rows = model.label(make_text_df(spark, rng.permutation(texts).tolist())).collect()
    assert len(rows) == len(texts)
    for row in rows:
        pieces = by_hand.subword_pieces(row.text, WORDPIECE_VOCAB)
        ids = [
            WORDPIECE_VOCAB.index(piece) for piece in ["[CLS]", *pieces[:510], "[SEP]"]
        ]
        logits = attention_logits(*weights, ids)
        assert [row.negative_logit, row.positive_logit] == pytest.approx(
            logits, abs=1e-4
        )
        assert row.sentiment == ("Negative", "Positive")[logits.argmax()]
        assert row.truncated == (len(pieces) > 510)


def test_inference_batch_size_is_bounded_by_token_count():
    batch_shapes = []

    def fake_run(_, input_feed):
        batch_shapes.append(input_feed["attention_mask"].shape)
        return [
            input_feed["attention_mask"].sum(axis=1, keepdims=True).repeat(2, axis=1)
        ]

    mask_input = SimpleNamespace(name="attention_mask", type="tensor(int64)")
    session = SimpleNamespace(run=fake_run, get_inputs=lambda: [mask_input])
    lengths = [8, 512] * 40
    logits = transformer._logits(
        session, pa.array([[1] * length for length in lengths])
    )
    assert logits[:, 0].tolist() == lengths
    assert sorted(batch_shapes) == [(2, 512)] * 20 + [(40, 8)]


def test_partition_count_is_a_multiple_of_default_parallelism(spark, odd_dir, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "5"})
    responses_df = spark.range(400).selectExpr(
        "id AS response_id",
        "'' AS url",
        "200 AS status",
        "binary('<p>good') AS content",
    )
    sizes = partition_sizes(
        page_sentiments(responses_df, inputs.sentiment_model(spark, odd_dir))
    )
    assert (len(sizes), sum(sizes)) == (2 * spark.sparkContext.defaultParallelism, 400)


def test_responses_are_deduplicated_with_nondeterministic_model(
    spark, odd_dir, tmp_path
):
    class RandomScorer:
        def open(self):
            return lambda ids: np.random.default_rng().random((len(ids), 2))

    model = replace(inputs.sentiment_model(spark, odd_dir), scorer=RandomScorer())
    labeled_df = label_archive(
        spark, PAGE_RESPONSES.path(odd_dir), str(tmp_path), model
    )
    readable_ids = [(page.response_id,) for page in expected_for(odd_dir).readable]
    assert_same_rows(labeled_df.select("response_id"), readable_ids)


def test_rejects_model_too_large_to_broadcast(spark, transformer_folder, small_dir):
    with pytest.raises(ValueError, match="too large to broadcast"):
        load_sentiment_model(spark, transformer_folder[0], max_file_bytes=10)
    with pytest.raises(ValueError, match="more than 10 rows"):
        load_sentiment_model(spark, SUBWORD_PIECES.path(small_dir), max_pieces=10)


def test_page_logits_match_unbatched_onnx_inference(spark, small_dir):
    expected = expected_for(small_dir)
    files = {
        row.file_name: row.content for row in expected.table("sentiment_model_files")
    }
    tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
    session = onnxruntime.InferenceSession(files["model.onnx"])
    rows_by_id = {
        row.response_id: row
        for row in pages.transformer_sentiment(spark, small_dir).collect()
    }
    assert len(rows_by_id) == len(expected.readable)
    for page in expected.readable:
        row, (*leading_ids, last_id) = (
            rows_by_id[page.response_id],
            tokenizer.encode(page.text).ids,
        )
        ids = np.array([[*leading_ids[:511], last_id]])
        ((logits,),) = session.run(
            None, {"input_ids": ids, "attention_mask": np.ones_like(ids)}
        )
        assert [row.negative_logit, row.positive_logit] == pytest.approx(
            logits, abs=1e-4
        )
        assert row.truncated == (len(leading_ids) > 511)
