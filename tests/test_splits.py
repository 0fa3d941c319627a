"""Train/test splits cover every row, are roughly 80/20, and do not depend on partitioning."""

import math
from collections import Counter

from pyspark.sql import functions as F

from nudgescan.operators.splits import split_at_random, with_content_ids
from nudgescan.plans import corpus
from tests.expected import group_by_key
from tests.helpers import assert_same_rows, partition_sizes, collect_tuples


def test_random_split_holds_out_about_20_percent_of_each_label(spark, sample_dir):
    split_rows = collect_tuples(corpus.split_train_test(spark, sample_dir))
    cleaned_df = corpus.clean_labeled_corpus(spark, sample_dir).select(
        "text_id", "label_index"
    )
    assert_same_rows(cleaned_df, [row[:2] for row in split_rows])
    for _, rows in [(None, split_rows), *group_by_key(split_rows, lambda row: row[1])]:
        split_counts = Counter(row[2] for row in rows)
        assert split_counts["train"] + split_counts["test"] == len(rows)
        assert abs(split_counts["test"] - 0.2 * len(rows)) <= 1 + 2 * math.sqrt(
            len(rows)
        )


def test_random_split_depends_on_seed_not_partitioning(spark):
    def collect_split(num_partitions: int, seed: int) -> set:
        return set(
            collect_tuples(
                split_at_random(spark.range(0, 500, 1, num_partitions), "id", seed=seed)
            )
        )

    assert (
        collect_split(3, seed=42)
        == collect_split(10, seed=42)
        != collect_split(10, seed=43)
    )


def test_duplicates_get_unique_stable_ids_and_spread_across_partitions(spark):
    def create_records_df(num_partitions: int):
        text_col = F.when(F.col("id") < 40_000, "again").when(
            F.col("id") % 9 > 0, F.hex("id")
        )
        return spark.range(0, 40_500, 1, num_partitions).select(text_col.alias("text"))

    with_ids_df = with_content_ids(create_records_df(2))
    rows = collect_tuples(with_ids_df)
    assert len({text_id for text_id, _ in rows}) == 40_500
    assert Counter(row[1:] for row in rows) == Counter(
        collect_tuples(create_records_df(2))
    )
    assert set(rows) == set(collect_tuples(with_content_ids(create_records_df(7))))
    assert max(partition_sizes(with_ids_df)) < 20_000
