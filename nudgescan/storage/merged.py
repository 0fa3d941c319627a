"""A Parquet table that supports exactly-once merges of numbered batches."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nudgescan.storage.files import (
    OwnedFolder,
    join_path,
    list_names,
    publishing,
    size_in_bytes,
)

# Compact the table while it is small, or once pending deltas reach a size or count threshold.
ALWAYS_REWRITE_BYTES = 256 * 2**20
MAX_PENDING_SHARE = 0.25
MAX_PENDING_BATCHES = 100

_PART_NAME = re.compile(r"(snapshot|changes)-(-?\d+)")


class _Part(NamedTuple):
    batch_no: int
    is_snapshot: bool
    path: str


class MergedTable:
    """An incrementally updated table with one row per key.

    ``combine`` aggregates rows of ``schema`` into one row per key. Its result must not depend on
    how the rows were partially aggregated, which holds for sum, min and latest-record selection.

    Each merge commits one directory with an atomic rename, so the last complete table stays
    readable after an interruption. The directory holds either a full snapshot or, for a large table
    with few changes, only the batch's delta, which :meth:`read` merges on read. Merge cost
    therefore scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._written: list[OwnedFolder] = []

    def read(self) -> DataFrame:
        """Return the table as of the last merged batch."""
        parts = self._current_parts()
        df = self._scan(self._spark, parts)
        return self._combine(df) if len(parts) > 1 else df

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge a batch. IDs must increase; any ID up to the last one is skipped as a replay."""
        parts = self._current_parts()
        if parts and batch_id <= parts[-1].batch_no:
            return
        should_compact = self._needs_rewrite(parts)
        existing_df = self._scan(
            changes_df.sparkSession, parts if should_compact else []
        )
        part_name = f"{'snapshot' if should_compact else 'changes'}-{batch_id:06d}"
        with publishing(self._spark, self._folder, part_name) as part:
            self._combine(existing_df.unionByName(changes_df)).write.parquet(part.path)
        if should_compact:
            self._remove_own_parts(keep={previous.path for previous in parts})
        self._written.append(part)

    def _current_parts(self) -> list[_Part]:
        """Return the latest snapshot followed by the deltas written after it."""
        matches = map(_PART_NAME.fullmatch, list_names(self._spark, self._folder))
        parts = sorted(
            _Part(
                int(match[2]), match[1] == "snapshot", join_path(self._folder, match[0])
            )
            for match in matches
            if match
        )
        start = max(
            (index for index, part in enumerate(parts) if part.is_snapshot), default=0
        )
        return parts[start:]

    def _scan(self, spark: SparkSession, parts: list[_Part]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self._schema).limit(0)
        return spark.read.schema(self._schema).parquet(*(part.path for part in parts))

    def _needs_rewrite(self, parts: list[_Part]) -> bool:
        if not parts or len(parts) > MAX_PENDING_BATCHES:
            return True
        base_size, *delta_sizes = (
            size_in_bytes(self._spark, part.path) for part in parts
        )
        return (
            base_size <= ALWAYS_REWRITE_BYTES
            or sum(delta_sizes) >= MAX_PENDING_SHARE * base_size
        )

    def _remove_own_parts(self, keep: set[str]) -> None:
        """Delete this run's parts superseded by two snapshots; readers may still use the rest."""
        for part in [part for part in self._written if part.path not in keep]:
            part.remove()
            self._written.remove(part)
