"""Test that both substring deduplication methods exactly match a brute-force window comparison."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nudgescan.llm import anchor_dedup
from nudgescan.llm.anchor_dedup import remove_repeated_windows
from nudgescan.llm.parcels import MAX_ADDRESSES, pack, plan_shuffle_spans, unpack
from nudgescan.llm.queries import passage_dedup, substring_dedup
from nudgescan.llm.queries_sql import SUBSTRING_DEDUP_SQL
from nudgescan.llm.suffix_dedup import minimisers, remove_repeated_passages
from tests.helpers import assert_same_rows, physical_plan, collect_tuples, run_sql
from tests.llm.by_hand import reference_remove_repeats, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_overlapping_documents,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)

parametrize_removal_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_repeated_passages]
)


def assert_matches_reference(cleaned_df, docs, window_length):
    rows = collect_tuples(cleaned_df.select("doc_id", "n_words", "n_removed", "text"))
    actual = Counter((*row[:3], " ".join(split_words(row[3]))) for row in rows)
    assert actual == Counter(reference_remove_repeats(docs, window_length))


@parametrize_removal_methods
@pytest.mark.parametrize(
    ("length", "crowd", "parts"),
    [(13, 4, 1), (13, 1, 12), (50, 3, 3), (8, 50, 12), (1, 2, 2)],
)
def test_overlapping_documents_match_reference(spark, remove, length, crowd, parts):
    docs = generate_overlapping_documents(length + crowd, 300, max(length, 4))
    assert_matches_reference(
        remove(create_documents_df(spark, docs, parts), length, crowd), docs, length
    )


@parametrize_removal_methods
def test_removes_repeats_of_at_least_window_length_at_any_offset(spark, remove):
    rng, docs = random.Random(1), []
    for passage_length in (12, 13, 14):
        for first_offset in range(8):
            for second_offset in range(8):
                passage = random_words(rng, passage_length)
                for offset in (first_offset, second_offset):
                    words = (
                        random_words(rng, offset)
                        + passage
                        + random_words(rng, offset % 3)
                    )
                    docs.append((len(docs), " ".join(words)))
    cleaned_df = remove(create_documents_df(spark, docs), 13)
    assert Counter(n for (n,) in collect_tuples(cleaned_df.select("n_removed"))) == {
        0: 256,
        13: 64,
        14: 64,
    }


@parametrize_removal_methods
def test_preserves_whitespace_in_remaining_text(spark, remove):
    docs = [
        (1, " a b\tc d "),
        (2, "x\n\na b c\n y  z\nb c d"),
        (3, None),
        (4, "a b c d"),
    ]
    cleaned_df = remove(create_documents_df(spark, docs), 3).orderBy("doc_id")
    assert collect_tuples(cleaned_df.select("text", "removed_spans")) == [
        (" a b\tc d ", []),
        ("x\n\ny  z\n", [{"start": 1, "end": 4}, {"start": 6, "end": 9}]),
        (None, []),
        ("", [{"start": 0, "end": 4}]),
    ]


@parametrize_removal_methods
def test_handles_edge_case_rows_and_conflicting_columns(spark, remove, as_if_large):
    shared = "p q r s t"
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, shared),
        (None, None),
    ]
    docs += [
        (20, shared),
        (20, shared),
        (20, f"x y {shared}"),
        (21, shared),
        (21, f"z {shared}"),
    ]
    docs += [(-(2**63), "e f g h"), (2**63 - 1, "e f g h")]
    cleaned_df = remove(with_conflicting_columns(create_documents_df(spark, docs)), 3)
    assert_matches_reference(cleaned_df, docs, 3)
    assert set(collect_tuples(cleaned_df.select("key", "excerpts", "result"))) == {
        ("extra",) * 3
    }


@parametrize_removal_methods
def test_handles_very_long_texts(spark, remove):
    words = random_words(random.Random(2), 700_000)
    docs = [(1, " ".join(words)), (2, " ".join(words[-300_000:])), (3, "la " * 100_000)]
    docs += [(4, "so " + "la " * 200_000), (5, "x" * 5_000_000)]
    cleaned_df = remove(create_documents_df(spark, docs)).orderBy("doc_id")
    assert [n for (n,) in collect_tuples(cleaned_df.select("n_removed"))] == [
        0,
        300_000,
        0,
        200_000,
        0,
    ]


@parametrize_removal_methods
def test_handles_empty_input(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


def test_multi_hop_shuffle_and_mid_bucket_hot_anchors_match_reference(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr("nudgescan.llm.parcels.MAX_ADDRESSES", 4)
    monkeypatch.setattr("nudgescan.llm.parcels.LOAD_BYTES", 1000)
    monkeypatch.setattr(anchor_dedup, "_TEXT_BYTES_PER_BUCKET", 3000)
    monkeypatch.setattr(anchor_dedup, "_MAX_PROBES_PER_BUCKET", 3)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    docs = generate_overlapping_documents(5, 300, 13)
    assert len(plan_shuffle_spans(sum(len(text) for _, text in docs) // 3000)) == 3
    assert_matches_reference(
        remove_repeated_windows(create_documents_df(spark, docs, 6)), docs, 13
    )


def test_task_emits_same_parcels_regardless_of_row_order(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    docs = generate_overlapping_documents(6, 100, 13)
    captured = []

    def capture_parcels(parcels_df, _):
        captured.append(collect_tuples(parcels_df))
        return parcels_df.limit(0)

    monkeypatch.setattr(anchor_dedup, "delivered", capture_parcels)
    for ordered_docs in (docs, docs[::-1]):
        remove_repeated_windows(create_documents_df(spark, ordered_docs, parts=1))
    assert captured[0] == captured[1] != []


def test_bucket_memory_is_bounded_for_hot_anchor(monkeypatch):
    monkeypatch.setattr("nudgescan.llm.parcels.LOAD_BYTES", 2**16)
    batch_size = 10_000
    zeros = np.zeros(10_000, np.int64)
    batches = (
        pa.record_batch(
            pack(
                anchor_dedup._PROBE,
                zeros,
                [zeros, np.arange(batch_size) + offset, zeros],
            )
        )
        for offset in range(0, 200 * batch_size, batch_size)
    )
    tracemalloc.start()
    try:
        n_hits = sum(
            len(x["doc_id"])
            for x in anchor_dedup._AnchorSearch(13, 7, 4, 1).probe(batches)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_hits == 200 * batch_size
    assert peak_bytes < 4 * n_hits


@pytest.mark.parametrize(
    "buckets", [1, 8, MAX_ADDRESSES, MAX_ADDRESSES + 1, 25_000_000]
)
def test_parcel_count_is_bounded_for_any_bucket_count(buckets):
    bucket_ids = np.random.default_rng(5).integers(0, buckets, 400_000)
    spans = plan_shuffle_spans(buckets)
    assert len(spans) == 1 + (buckets > MAX_ADDRESSES)
    assert len(pack(1, bucket_ids, [bucket_ids], spans[0])["bucket"]) <= MAX_ADDRESSES


def test_passage_dedup_matches_reference_on_sample_corpus(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_matches_reference(passage_dedup(spark, sample_dir), docs, 50)


def test_substring_dedup_matches_sql_on_sample_corpus(spark, sample_dir):
    expected = collect_tuples(run_sql(SUBSTRING_DEDUP_SQL, sample_dir))
    assert_same_rows(substring_dedup(spark, sample_dir), expected)


def test_three_joins_share_one_text_shuffle(spark, small_dir, as_if_large):
    cleaned_df = substring_dedup(spark, small_dir)
    cleaned_df.collect()
    final_plan = physical_plan(cleaned_df).split("Initial Plan")[0]
    assert len(re.findall(r"ReusedExchange .*hashpartitioning\(key", final_plan)) == 2


def test_minimisers_select_leftmost_minimum_of_each_window():
    values = np.random.default_rng(3).integers(0, 9, 500).astype(np.uint64)
    for width in (1, 2, 7, 31):
        expected = [i + int(values[i : i + width].argmin()) for i in range(501 - width)]
        assert minimisers(values << 40, width).tolist() == expected


def test_pack_unpack_round_trip():
    rng = np.random.default_rng(4)
    batches = [
        [rng.integers(0, 5, 99), rng.integers(low, high, 99), np.full(99, -7)]
        for low, high in ((-(2**63), 2**63 - 1), (1000, 1100), (-5, 70_000), (0, 200))
    ]
    parcels = pa.concat_tables(
        pa.table(pack(1, fields[0], fields)) for fields in batches
    )
    assert len(parcels) == 4 * 5
    assert sorted(unpack(parcels, 1, 3).T.tolist()) == sorted(
        np.hstack(batches).T.tolist()
    )
    assert unpack(parcels, 2, 3).shape == (3, 0)
