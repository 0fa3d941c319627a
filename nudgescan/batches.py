"""Size limits for the Arrow batches processed by Python workers.

Spark batches hold up to 10,000 pages, and parsing or tokenizing one takes many times its size in
memory. A byte limit keeps worker memory usage independent of table and partition size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size to save JVM and Python memory, unless the user has set it."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        # Leave headroom: Spark closes a batch only after it exceeds the limit.
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES * 15 // 16)


def bounded_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield string or binary slices of up to ``BATCH_BYTES``; a larger value gets its own slice."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    start = 0
    while start < len(texts):
        end = max(
            np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right") - 1,
            start + 1,
        )
        yield texts[start:end]
        start = end
