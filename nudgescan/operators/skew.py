"""Join and window operations that handle data skew."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from nudgescan.concurrency import task_count
from nudgescan.storage.scratch import reliable_checkpoint, checkpoint_with_sum

SLICE = "_slice"
# Cap the salt count, because every map task sends its salts for a hot key to the same reducer.
MAX_SALTS = 2048
# Maximum Bloom filter size in 64-bit words, enough for about 20 million keys.
BLOOM_WORDS = 2**21
# Maximum number of IDs to push down as a scan predicate.
MAX_PUSHDOWN_IDS = 512

_SALT = "_salt"
# For longer IN lists, Parquet checks only the list's min and max against row group statistics.
_IDS_PER_LIST = 10
_FIELD_OVERHEAD_BYTES = 16


def compute_per_distinct_key(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct keys and left-join the results back to ``df``.

    ``transform`` receives one row per key. It may drop rows and add columns, but must preserve its
    input columns. The join is salted with a hash of each row, so rows must be distinct. Results are
    replicated only for the salts observed with their key: hot keys are spread across many tasks,
    and keys that occur once are not replicated.
    """
    num_salts = min(task_count(df.sparkSession), MAX_SALTS)
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(*df.columns), F.lit(num_salts)))
    keys_df = (
        salted.dropna(subset=key).groupBy(key).agg(F.collect_set(_SALT).alias(_SALT))
    )
    results = transform(keys_df).withColumn(_SALT, F.explode(_SALT))
    # Spark's size estimates ignore the replication, so force a sort-merge join over a broadcast.
    return _left_join(salted, results.hint("merge"), [key, _SALT]).drop(_SALT)


def bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` with a Bloom filter built from ``keys_df``, without shuffling ``df``.

    The filter is broadcast and its size is bounded, so extra keys only raise the false positive
    rate. False positives are always possible, so an exact join must follow.
    """
    word_index = f"pmod(xxhash64(`{key}`), {BLOOM_WORDS})"
    mask = " | ".join(
        f"(1L << int(xxhash64(`{key}`) >>> {shift}))" for shift in (40, 46, 52, 58)
    )
    bloom_words = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0")
    return df.join(F.broadcast(bloom_words), might_contain, "left_semi")


def prefilter_by_ids(
    df: DataFrame, keys_df: DataFrame, key: str, max_ids: int = MAX_PUSHDOWN_IDS
) -> DataFrame:
    """Prefilter on an integer key by predicate pushdown, falling back to :func:`bloom_filter`.

    Up to ``max_ids`` IDs are pushed down to avoid a full table scan. Row groups whose min/max range
    contains none of the IDs are skipped, which is nearly all of them in a log written in ID order.
    """
    ids = sorted(
        row[0] for row in keys_df.select(key).dropna().limit(max_ids + 1).collect()
    )
    if len(ids) > max_ids:
        return bloom_filter(df, keys_df, key)
    return df.filter(_is_any_of(F.col(key), ids))


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed table with one row per key, whose size determines the join strategy."""

    rows: DataFrame
    key: str
    fits_broadcast: bool

    @classmethod
    def build(cls, df: DataFrame, key: str) -> "LookupTable":
        """Checkpoint ``df`` and compare its measured size to the session's broadcast threshold."""
        checkpointed, size_bytes = checkpoint_with_sum(df, _row_bytes(df))
        return cls(
            checkpointed, key, size_bytes <= _broadcast_threshold_bytes(df.sparkSession)
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join this table to ``df``, using a broadcast join if it fits, else a salted join.

        Rows in ``df`` must be distinct. If they have few keys, a large lookup table is filtered at
        the scan instead of being fully shuffled.
        """
        if self.fits_broadcast:
            return _left_join(df, F.broadcast(self.rows), [self.key])

        def look_up_keys(keys_df: DataFrame) -> DataFrame:
            checkpointed = reliable_checkpoint(keys_df)
            return checkpointed.join(
                bloom_filter(self.rows, checkpointed, self.key).hint("merge"), self.key
            )

        return compute_per_distinct_key(df, self.key, look_up_keys)


def with_ordered_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` into roughly equal slices and add the partition ID as ``SLICE``.

    Slice IDs follow the sort order, so one window can run within each slice and a second across a
    group's slices. Range boundaries are sampled, so the result must have only one consumer.
    """
    return df.repartitionByRange(*order_cols).withColumn(SLICE, F.spark_partition_id())


def changed_rows(
    df: DataFrame, key: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return rows where ``value_col`` differs from the previous row with the same key.

    The previous row's ``order_cols`` and ``value_col`` are added as the struct ``previous``. Rows
    are compared within range partitions; only the first and last row of each slice are shuffled to
    a single task per key.
    """
    state = F.struct(*order_cols, value_col)
    has_changed = F.col(value_col) != F.col("previous")[value_col]
    slice_window = Window.partitionBy(key, SLICE).orderBy(*order_cols)
    candidates = (
        with_ordered_slices(df, [key, *order_cols])
        .withColumns(
            {
                "previous": F.lag(state).over(slice_window),
                "_next": F.lead(SLICE).over(slice_window),
            }
        )
        .withColumn("_at_end", F.col("previous").isNull() | F.col("_next").isNull())
        .filter(F.col("_at_end") | has_changed)
        .withColumn(SLICE, F.when(~F.col("_at_end"), F.col(SLICE)))
    )
    # Boundary rows now have a null slice ID, so the same window spans all boundary rows of a key.
    return (
        candidates.withColumn(
            "previous", F.coalesce("previous", F.lag(state).over(slice_window))
        )
        .filter(has_changed)
        .drop(SLICE, "_next", "_at_end")
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the group limit before the shuffle, so a skewed group shuffles at most ``n``
    rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def _is_any_of(key: Column, ids: list[int]) -> Column:
    if len(ids) <= _IDS_PER_LIST:
        return key.isin(ids)
    mid = len(ids) // 2
    return _is_any_of(key, ids[:mid]) | _is_any_of(key, ids[mid:])


def _left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    right_cols = [column for column in right_df.columns if column not in join_keys]
    return left_df.join(right_df, join_keys, "left").select(
        *left_df.columns, *right_cols
    )


def _row_bytes(df: DataFrame) -> Column:
    row_bytes = F.lit(_FIELD_OVERHEAD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return row_bytes


def _broadcast_threshold_bytes(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
