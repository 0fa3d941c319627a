"""Test that source mixing meets its targets using fixed-size Pareto sampling and no Python UDFs."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from nudgescan.llm.mixing import (
    MixSettings,
    count_copies,
    mix_sources,
    weights_by_source,
    cyclic_weights,
)
from nudgescan.llm.queries import source_mix
from tests.helpers import physical_plan, collect_tuples
from tests.llm.by_hand import compute_capped_targets, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def assert_meets_targets(copies_df, docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))))
    rows = copies_df.collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    )
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 3
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
    for source, source_rows in rows_by_source.items():
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_sample_corpus_meets_targets(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    assert_meets_targets(
        mix_df, read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert mix_df.where("taken != size * copies").isEmpty()
    for _, target, sampled_words in collect_tuples(
        mix_df.groupBy("source", "target").sum("taken")
    ):
        assert sampled_words == pytest.approx(target, rel=0.05)


def test_edge_case_rows_and_capped_small_sources(spark, as_if_large):
    rng = random.Random(1)
    sources = [None] * 300 + ["b"] * 200 + ["", "Z", "é", "￿", "🙂"] * 4 + ["c"] * 30
    docs = [
        (i, "word " * rng.randint(1, 60), source) for i, source in enumerate(sources)
    ]
    docs += [(1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        (None, "no id", "b"),
        docs[0],
        (2000, None, "blank"),
        (2001, "long " * 9000, None),
    ]
    input_df = with_conflicting_columns(create_df(spark, docs, SCHEMA))
    assert_meets_targets(count_copies(input_df, cyclic_weights((5, 2, 1))), docs)


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    docs = [
        (i, "w " * size, "s")
        for i, size in enumerate([1] * 3000 + [3] * 3000 + [50] * 20)
    ]
    # Inclusion probabilities of 0.2, 0.6 and 1 meet the target of 7,000 out of 13,000 words.
    for seed in (1, 2):
        settings = MixSettings(share=7 / 13, size_exponent=1, draws=1, seed=seed)
        copies_df = count_copies(
            create_df(spark, docs, SCHEMA), weights_by_source({"s": 1}), settings
        )
        copies_by_size = dict(collect_tuples(copies_df.groupBy("size").sum("copies")))
        assert copies_by_size[1] + copies_by_size[3] == 600 + 1800
        assert copies_by_size == {
            1: pytest.approx(600, abs=60),
            3: pytest.approx(1800, abs=60),
            50: 20,
        }


def test_mix_matches_copy_counts_regardless_of_partitioning(spark):
    docs = [(i, "w " * (1 + i % 17), "abcd"[i % 7 % 4]) for i in range(700)]
    weight = weights_by_source({"a": 6, "b": 1, "d": 3})
    copies_df = count_copies(create_df(spark, docs, SCHEMA, parts=1), weight)
    input_df = with_conflicting_columns(create_df(spark, docs[::-1], SCHEMA, parts=5))
    mix_df = mix_sources(input_df, weight)
    assert mix_df.columns == input_df.columns
    expected_copies = Counter(
        dict(collect_tuples(copies_df.select("doc_id", "copies")))
    )
    assert Counter(row[0] for row in collect_tuples(mix_df)) == expected_copies
    assert {source for _, _, source, *_ in collect_tuples(mix_df)} == {"a", "b", "d"}
    assert not any(
        operator in physical_plan(mix_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )


def test_empty_table(spark):
    assert (
        mix_sources(create_df(spark, [], SCHEMA), cyclic_weights([1])).collect() == []
    )
