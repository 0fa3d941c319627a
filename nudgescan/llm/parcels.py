"""Shuffle large numbers of small integer records as packed blocks.

One Spark row per word would take several times the size of the text. A packed block is a single row
holding all records that a batch sends to one bucket, with each field stored in the minimum number
of bytes for its range.

With millions of buckets, blocks would shrink to one record each. Map tasks therefore write to a
bounded number of shuffle keys, each covering a *span* of buckets. Intermediate stages group the
blocks by key and repack them into narrower spans, until each span is a single bucket.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.concurrency import task_count
from nudgescan.llm.arrays import to_arrow_strings, run_start_mask, flatten_strings
from nudgescan.llm.batches import map_partitions

# "floors" holds each field's minimum value, and "widths" its size in bytes within a record.
PACKED_BLOCK_SCHEMA = (
    "bucket int, kind tinyint, floors binary, widths binary, records binary"
)
# Above this many shuffle keys, a batch's block metadata costs more than an extra shuffle stage.
MAX_ADDRESSES = 2**15
# Approximate number of bytes that a task unpacks at a time.
LOAD_BYTES = 12 * 2**20


def plan_shuffle_spans(buckets: int) -> list[int]:
    """Return the number of buckets per shuffle key at each stage; the last is always 1."""
    num_stages = max(math.ceil(math.log(buckets, MAX_ADDRESSES)), 1)
    fan_out = math.ceil(buckets ** (1 / num_stages))
    return [
        fan_out**remaining_stages for remaining_stages in reversed(range(num_stages))
    ]


def delivered(blocks_df: DataFrame, buckets: int) -> DataFrame:
    """Shuffle blocks packed for ``plan_shuffle_spans(buckets)[0]`` to their buckets' partitions."""
    num_tasks = task_count(blocks_df.sparkSession)
    for span, next_span in pairwise(plan_shuffle_spans(buckets)):
        # Repacking needs many of a key's blocks but not all, so the key can be salted across tasks.
        num_salts = math.ceil(num_tasks * span / buckets)
        salted_key = F.col("bucket") * num_salts + F.spark_partition_id() % num_salts
        shuffled_df = blocks_df.withColumn("relay", salted_key).repartitionById(
            num_tasks, "relay"
        )
        sorted_df = shuffled_df.drop("relay").sortWithinPartitions("bucket")
        blocks_df = map_partitions(
            sorted_df, partial(_repack, next_span), PACKED_BLOCK_SCHEMA
        )
    # Hash partitioning on so few keys would cause skew, so assign buckets round-robin.
    return blocks_df.repartitionById(num_tasks, "bucket")


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches of packed blocks into tables of about ``LOAD_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= LOAD_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack(
    kind: int, buckets: np.ndarray, fields: Sequence[np.ndarray], span: int = 1
) -> dict:
    """Pack records, one 64-bit integer array per field, into ``PACKED_BLOCK_SCHEMA`` columns."""
    if not len(buckets):
        return {"bucket": buckets}
    if span > 1:
        buckets, fields = buckets // span, [*fields, buckets]
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    min_values = np.array([field.view(np.int64).min() for field in fields])
    parts = []
    for field, min_value in zip(fields, min_values, strict=True):
        deltas = (field.view(np.int64)[order] - min_value).astype("<u8")
        width = max((int(deltas.max()).bit_length() + 7) // 8, 1)
        parts.append(deltas.view(np.uint8).reshape(-1, 8)[:, :width])
    widths = bytes(part.shape[1] for part in parts)
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    return {
        "bucket": buckets[order[starts]],
        "kind": np.full(len(starts), kind),
        "floors": pa.repeat(min_values.astype("<i8").tobytes(), len(starts)),
        "widths": pa.repeat(widths, len(starts)),
        "records": to_arrow_strings(
            np.hstack(parts), np.append(starts, len(order)) * sum(widths)
        ),
    }


def unpack(blocks: pa.Table, kind: int, field_count: int) -> np.ndarray:
    """Decode the records of the given kind into a signed integer array with one row per field."""
    blocks = blocks.filter(pc.equal(blocks["kind"], kind))
    decoded = [np.zeros((field_count, 0), np.int64)]
    for widths in blocks["widths"].unique().to_pylist():
        matching_blocks = blocks.filter(pc.equal(blocks["widths"], widths))
        data, offsets = flatten_strings(matching_blocks["records"].combine_chunks())
        min_values = flatten_strings(matching_blocks["floors"].combine_chunks())[
            0
        ].view("<i8")
        parts = np.hsplit(data.reshape(-1, sum(widths)), np.cumsum(list(widths))[:-1])
        padded = np.zeros((field_count, len(parts[0]), 8), np.uint8)
        for field, part in zip(padded, parts, strict=True):
            field[:, : part.shape[1]] = part
        record_counts = np.diff(offsets) // sum(widths)
        min_values = np.repeat(
            min_values.reshape(-1, field_count).T, record_counts, axis=1
        )
        decoded.append(padded.view("<i8")[:, :, 0] + min_values)
    return np.hstack(decoded)


def _repack(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for blocks in coalesce_batches(batches):
        for kind, row in zip(
            *np.unique(blocks["kind"], return_index=True), strict=True
        ):
            *fields, buckets = unpack(blocks, kind, len(blocks["widths"][row].as_py()))
            yield pack(kind, buckets, fields, span)
