"""Shared helpers for stream deduplication and query execution."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nudgescan.storage.files import join_path
from nudgescan.storage.scratch import temporary_folder

BatchHandler = Callable[[DataFrame, int], None]

# State grows with the number of distinct IDs, so store it on disk. Session config takes precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys`` across all micro-batches and runs.

    Spark's stateful deduplication shuffles every duplicate, so identical rows are first dropped
    within each Arrow batch. This prevents a frequently redelivered row from skewing one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def reading_once(handler: BatchHandler) -> BatchHandler:
    """Wrap the handler of a stateful stream so that each micro-batch is evaluated exactly once.

    State advances only when a batch is evaluated, which a handler that skips a replay would not do.
    A handler with a self-join would evaluate it twice, even if cached, so the batch is materialized
    to Parquet first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with temporary_folder(spark, "batch") as temp_dir:
            batch_df.write.parquet(temp_dir)
            handler(spark.read.schema(batch_df.schema).parquet(temp_dir), batch_id)

    return process_batch


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, poll_seconds: int | None
) -> None:
    """Run a query until all available data is processed or, if polling, until it is stopped."""
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_DEFAULTS[key])
        query = writer.option(
            "checkpointLocation", join_path(output, "_checkpoint")
        ).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
