"""Example-based and property-based tests for text features and label parsing."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nudgescan.functions.keywords import BUILT_IN_LISTS, EXTENDED_LISTS
from nudgescan.functions.labels import label_index
from nudgescan.operators.corpus import clean_corpus
from nudgescan.operators.features import (
    KEYWORD_SCORES,
    TEXT_FEATURES,
    add_text_features,
)
from tests import by_hand
from tests.helpers import assert_same_rows, collect_tuples, make_text_df

WHITESPACE = [character for character in map(chr, range(0x3001)) if character.isspace()]
FRAGMENTS = st.one_of(
    st.sampled_from(
        ["NOW", " or never", "Trending", "last", "chance", "İ", "K", "Ⓐ", "🔥"]
    ),
    st.sampled_from([*WHITESPACE, "\u200b", "\u180e", "\ufeff"]),
    st.text(st.characters(max_codepoint=0x52F), max_size=4),
)


def test_keywords_count_once_per_entry_and_ignore_word_boundaries(spark):
    expected_scores = {
        "Hurry! Only 3 left in stock": (1, 3, 0),
        "Trending": (1, 0, 2),
        "NOW or never, now!": (2, 0, 0),
        "I know it is commonly operating": (1, 1, 1),
        "Limited, exclusive, popular": (2, 3, 1),
        "last chance": (1, 1, 0),
        "last\nchance": (1, 0, 0),
        "fake reviews": (0, 0, 1),
        "": (0, 0, 0),
        None: (0, 0, 0),
    }
    scores_df = add_text_features(make_text_df(spark, expected_scores)).select(
        "text", *KEYWORD_SCORES
    )
    assert_same_rows(
        scores_df, [(text, *scores) for text, scores in expected_scores.items()]
    )


def test_built_in_keyword_lists_match_reference():
    keyword_lists = {name: list(entries) for name, entries in BUILT_IN_LISTS.items()}
    assert keyword_lists == by_hand.BUILT_IN_LISTS


def test_scores_equal_list_lengths_when_all_keywords_match(spark):
    text = ", ".join(sum(by_hand.BUILT_IN_LISTS.values(), ["fake"]))
    df = make_text_df(spark, [text])
    assert collect_tuples(add_text_features(df).select(*KEYWORD_SCORES)) == [
        (16, 14, 13)
    ]
    extended_df = add_text_features(df, EXTENDED_LISTS)
    assert collect_tuples(extended_df.select(*KEYWORD_SCORES)) == [(16, 14, 14)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=30, max_size=60)
)
def test_features_follow_python_string_semantics(spark, texts):
    expected = [
        (
            text,
            re.sub(r"[^a-z0-9\s]", " ", text.lower(), flags=re.ASCII),
            *by_hand.scalar_features(text).values(),
            by_hand.tokens(text),
        )
        for text in texts
    ]
    features_df = add_text_features(make_text_df(spark, texts)).select(
        "text", *TEXT_FEATURES
    )
    assert_same_rows(features_df, expected)


def test_every_whitespace_character_delimits_words(spark):
    features_df = add_text_features(
        make_text_df(spark, [f"a{space}b" for space in WHITESPACE])
    )
    assert set(collect_tuples(features_df.select("text_length"))) == {(2,)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_label_index_truncates_decimals_and_returns_null_for_invalid_labels(
    spark, set_conf, ansi
):
    set_conf({"spark.sql.ansi.enabled": ansi})
    valid = {
        "1": 1,
        "1.9": 1,
        "+1": 1,
        "01": 1,
        " 0\n": 0,
        "-1.9": -1,
        "2.": 2,
        "0" * 40 + "7": 7,
    }
    invalid = [
        None,
        "",
        "yes",
        "true",
        "NaN",
        "1,0",
        "1e0",
        ".5",
        "1 1",
        "2147483648",
        "1\x85",
    ]
    labels_df = make_text_df(spark, [*valid, *invalid])
    actual = dict(collect_tuples(labels_df.select("text", label_index(F.col("text")))))
    assert actual == valid | dict.fromkeys(invalid)


def test_clean_corpus_accepts_numeric_labels_and_preserves_extra_columns(spark):
    records_df = spark.createDataFrame(
        [
            (1, "", 1.9, "a"),
            (2, None, 1.0, "b"),
            (3, "x", None, "c"),
            (4, "x", float("nan"), "d"),
        ],
        "page_id int, text string, label double, source string",
    )
    cleaned_df = clean_corpus(records_df)
    assert cleaned_df.columns == ["text", "label_index", "source"]
    assert collect_tuples(cleaned_df) == [("", 1, "a")]
