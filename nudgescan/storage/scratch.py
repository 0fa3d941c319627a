"""Storage for intermediate data that tolerates executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.session import changed_setting
from nudgescan.storage.files import OwnedFolder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave it unset, and then gets a temporary folder that goes
    when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = OwnedFolder(spark, tempfile.gettempdir(), "nudgescan")
        temp_dir.remove_at_exit()
        folder = temp_dir.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, empty subdirectory of the shared directory, deleted on application exit."""
    folder = OwnedFolder(spark, shared_folder(spark), purpose)
    folder.remove_at_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path in the shared directory and delete it recursively on context exit."""
    folder = OwnedFolder(spark, shared_folder(spark), purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows and truncate their lineage with a checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_sum(rows: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Return a :func:`reliable_checkpoint` and the sum of an integer expression in one pass."""
    observed_df = rows.observe("sum", F.coalesce(F.sum(value_col), F.lit(0)))
    checkpoint_df = reliable_checkpoint(observed_df)
    # An Observation would wait for a listener event, which a busy application may drop.
    return checkpoint_df, observed_df._jdf.queryExecution().observedMetrics().apply(
        "sum"
    ).getLong(0)


def materialize_to_parquet(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize rows as a Parquet table at a new path, by default in a scratch directory.

    Unlike a checkpoint, the table is compressed, supports pruning and gives the planner accurate
    size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    folder = folder or join_path(create_scratch_folder(spark, "rows"), "table")
    with changed_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Persist rows for the duration of the context and yield the row count.

    Lineage is preserved, so lost partitions are recomputed.
    """
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()
