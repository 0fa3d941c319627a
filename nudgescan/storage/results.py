"""Result tables whose interrupted writes can be retried without duplicating or deleting data.

A *keyed* table is an append-only Parquet directory that only receives rows for new keys. A
*versioned* table is a directory of numbered versions, of which the highest is current. Each table
supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from nudgescan.operators.skew import bloom_filter
from nudgescan.storage.files import (
    OwnedFolder,
    exists,
    join_path,
    list_data_names,
    list_names,
    publishing,
)

_VERSION_NAME = re.compile(r"version-(\d+)")


def append_missing_keys(
    input_df: DataFrame,
    key: str,
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform and append rows whose key is not in a keyed table, and return the full table.

    ``input_df`` must have one row per key. An interrupted write leaves only complete files, so the
    next run processes exactly the rows that are still missing.
    """
    spark = input_df.sparkSession
    if list_data_names(spark, folder):
        existing_keys_df = spark.read.schema(input_df.select(key).schema).parquet(
            folder
        )
        input_df = input_df.join(
            bloom_filter(existing_keys_df, input_df, key), key, "left_anti"
        )
    new_df = transform(input_df)
    append_rows(new_df, folder)
    return spark.read.schema(new_df.schema).parquet(folder)


def append_rows(rows: DataFrame, folder: str) -> None:
    """Append rows to a plain Parquet directory."""
    with appending(rows, folder):
        pass


@contextmanager
def appending(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Stage rows, yield the staged data, and append it to a plain Parquet directory on success.

    Spark's append mode would also commit completed task output left behind by a killed run,
    duplicating those rows. Each write therefore uses its own staging directory.
    """
    spark = rows.sparkSession
    staging_dir = OwnedFolder(spark, folder, "_staging")
    data_dir = OwnedFolder(spark, staging_dir.path, "rows")
    try:
        rows.write.parquet(data_dir.path)
        yield spark.read.schema(rows.schema).parquet(data_dir.path)
        data_dir.move_files_to(folder)
    finally:
        staging_dir.remove()


def append_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Write a micro-batch as the partition ``batch=<batch_id>``, unless it already exists."""
    spark = rows.sparkSession
    partition_name = f"batch={batch_id}"
    if not exists(spark, join_path(folder, partition_name)):
        with publishing(spark, folder, partition_name) as staging_dir:
            rows.write.parquet(staging_dir.path)


def replace_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as the current version of a versioned table and return the stored data."""
    spark = rows.sparkSession
    with next_version(spark, folder) as version_dir:
        rows.write.parquet(version_dir.path)
    return spark.read.schema(rows.schema).parquet(version_dir.path)


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a versioned table."""
    return spark.read.parquet(current_version(spark, folder))


def next_version(
    spark: SparkSession, folder: str
) -> AbstractContextManager[OwnedFolder]:
    """Provide a staging directory that is committed as the current version on context exit."""
    return publishing(spark, folder, _version_name(_last_version(spark, folder) + 1))


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version in ``folder``."""
    version = _last_version(spark, folder)
    if not version:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return join_path(folder, _version_name(version))


def resolve_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or ``folder`` if it has no versions."""
    return current_version(spark, folder) if _last_version(spark, folder) else folder


def _last_version(spark: SparkSession, folder: str) -> int:
    matches = map(_VERSION_NAME.fullmatch, list_names(spark, folder))
    return max((int(match[1]) for match in matches if match), default=0)


def _version_name(version: int) -> str:
    return f"version-{version:06d}"
