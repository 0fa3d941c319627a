"""Deterministic train/test splits that are independent of partitioning.

Both strategies hash each row into a ``bucket`` from 0 to 99. ``side`` is 'test' for the highest
buckets and 'train' otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgescan.concurrency import task_count

SEED = 42
BUCKETS = 100
TEST_PERCENT = 20
TRAIN_FILTER = "side = 'train'"
TEST_FILTER = "side = 'test'"
DUPLICATES_PER_BLOCK = 1000


def split_at_random(
    df: DataFrame,
    id_col: str = "text_id",
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Split rows by a seeded hash of their ID; duplicate texts may land in different splits."""
    return _assign_split(df, F.xxhash64(F.lit(seed), id_col), test_percent)


def split_by_key(
    df: DataFrame, key: str = "text", test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Assign rows with equal keys to the same split, using MD5 so other tools can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return _assign_split(
        df, F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), test_percent
    )


def with_content_ids(df: DataFrame, id_col: str = "text_id") -> DataFrame:
    """Add a deterministic surrogate key, hashed from each row's values and duplicate index.

    Duplicates are counted and then re-expanded in blocks, so a heavily duplicated record is not
    numbered by a single task.
    """
    columns = df.columns
    block_starts = F.expr(f"sequence(0L, count - 1, {DUPLICATES_PER_BLOCK}L)")
    duplicate_indices = F.expr(
        f"sequence(_start, least(_start + {DUPLICATES_PER_BLOCK}, count) - 1)"
    )
    return (
        df.groupBy(*columns)
        .count()
        .withColumn("_start", F.explode(block_starts))
        .repartition(task_count(df.sparkSession), *columns, "_start")
        .withColumn("_copy", F.explode(duplicate_indices))
        .select(F.xxhash64(*columns, "_copy").alias(id_col), *columns)
    )


def _assign_split(df: DataFrame, hash_value: Column, test_percent: int) -> DataFrame:
    split = F.when(F.col("bucket") >= BUCKETS - test_percent, "test").otherwise("train")
    bucket = F.pmod(hash_value, F.lit(BUCKETS)).cast("int")
    return df.withColumn("bucket", bucket).withColumn("side", split)
