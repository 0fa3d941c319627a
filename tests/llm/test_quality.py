"""Test counts and fertility against Python references, and band filtering of low-quality text."""

import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from nudgescan.llm.fertility import Vocabulary
from nudgescan.llm.quality import evaluate_quality, measure
from nudgescan.llm.queries import FERTILITY_FILES, quality_verdicts
from nudgescan.llm.vocabularies import tokenizer_file
from tests.helpers import collect_tuples
from tests.llm.by_hand import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.load(tokenizer_file(name)) for name in FERTILITY_FILES]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_sample_corpus_matches_reference_counts_and_ground_truth_labels(
    spark, large_dir
):
    rows = {row.doc_id: row for row in quality_verdicts(spark, large_dir).collect()}
    for doc_id, text in read_table_rows(large_dir, "documents", "doc_id", "text"):
        assert rows[doc_id][1:7] == reference_counts(text)
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = read_table_rows(large_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, rows[i].kept) for i, quality in labels if not rows[i].base_failed
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_fertility_metrics_match_tokenizer(spark, vocabularies):
    text = "The cat and the other cat and 𓀀 the unpronounceable cat"
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].content
    )
    ids = tokenizer.encode(text)
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    totals = len(text.replace(" ", "")), sum(map(tokenizer.is_byte, ids))
    row = measure(create_documents_df(spark, [(1, text)]), vocabularies).first()
    assert [row[name] for name in vocabularies[0].columns()] == pytest.approx(
        [totals[0] / len(ids), totals[1] / len(ids), entropy / math.log2(len(ids))]
    )
    assert 0.1 < row[vocabularies[1].columns()[1]] < 0.3


def test_bands_are_per_language_with_script_fallback(spark, vocabularies, as_if_large):
    rng = random.Random(1)

    def generate_text(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(150))

    plain = "abdeiklmnorstu"
    accented = "ǎǐǒǔǖǘǚǜȁȅȉȍȑȕ"
    cyrillic = "абвгдеиклмност"
    docs = [(0, generate_text(plain), "aa") for _ in range(100)]
    docs += [(1, generate_text(accented), "bb") for _ in range(20)]
    docs += [
        (2, generate_text(cyrillic), None),
        (3, generate_text(plain), None),
        (4, generate_text(accented), "aa"),
    ]
    docs += [(5, generate_text(accented), "rare")]
    quality_df = evaluate_quality(create_df(spark, docs, SCHEMA), vocabularies)
    assert set(collect_tuples(quality_df.select("doc_id", "kept"))) == {
        (i, i < 4) for i in range(6)
    }
    assert quality_df.filter("doc_id = 2").first().script == "Cyrillic"
    assert (
        "piece_bpe_32k_byte_fallback_share"
        in quality_df.filter("doc_id = 4").first().out_of_band
    )


def test_handles_edge_case_rows(spark, vocabularies):
    texts = [*EDGE_CASE_TEXTS, "a\na\n \n \na\r\na", "a a a a", "1 2 3 " * 9]
    texts += ["x" * 300_000, "a b c d " * 600_000]
    docs = [(i, text, None) for i, text in enumerate(texts)] + [
        (None, "<no id>", "en")
    ] * 2
    quality_df = evaluate_quality(
        with_conflicting_columns(create_df(spark, docs, SCHEMA)), vocabularies
    )
    assert Counter(
        collect_tuples(quality_df.select("doc_id", *COUNTS, "kept"))
    ) == Counter((doc_id, *reference_counts(text), False) for doc_id, text, _ in docs)


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, vocabularies, docs):
    assert evaluate_quality(
        create_df(spark, docs, SCHEMA), vocabularies
    ).count() == len(docs)
