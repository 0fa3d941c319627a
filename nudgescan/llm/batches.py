"""Apply Python functions to text in size-limited Arrow batches.

Intermediate arrays can take tens of times the size of a batch, so batches are limited by bytes as
well as by row count. A text that exceeds the limit gets its own batch and is never truncated.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from nudgescan.batches import BATCH_BYTES, configure_arrow_batch_size
from nudgescan.llm.arrays import run_start_mask, lengths_to_offsets


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_udf_columns(
    df: DataFrame,
    func_factory: Callable[[], Callable[..., dict]],
    input_cols: Sequence[Column | str],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only ``input_cols`` are sent to Python.

    Each task calls ``func_factory`` once to load its resources. The returned function takes one
    Arrow array per input column, the first of which must be string or binary, and returns a dict
    of the new columns.
    """
    configure_arrow_batch_size(df.sparkSession)
    struct = DataType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            parts = [
                func(*part.columns)
                for part in _split_batch_by_bytes(batch, batch.column(0))
            ]
            yield pa.concat_arrays(
                [_to_record_batch(part, fields).to_struct_array() for part in parts]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(_with_memory_cleanup(compute), struct).asNondeterministic()
    temp_col = unique_column_name(df, "result")
    result_df = df.withColumn(temp_col, udf(F.struct(*input_cols)))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in struct.names}
    ).drop(temp_col)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Map each batch, limited by the bytes in ``text_col``, to zero or more column dicts."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for part in _split_batch_by_bytes(batch, batch[text_col]):
                yield from func(part)

    return map_partitions(df, process_batches, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, casting the column dicts it yields to ``schema``."""
    configure_arrow_batch_size(df.sparkSession)
    fields = list(to_arrow_schema(DataType.fromDDL(schema)))
    arrow_func = _with_memory_cleanup(
        lambda batches: (_to_record_batch(x, fields) for x in func(batches))
    )
    return df.mapInArrow(arrow_func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``func`` with ``applyInArrow``, casting the column dicts it yields to ``schema``.

    The caller must ensure that each group fits in memory.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(x, list(arrow_schema)) for x in func(group)], arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but stream each group in batches to support groups of any size."""
    configure_arrow_batch_size(df.sparkSession)
    fields = list(to_arrow_schema(DataType.fromDDL(schema)))

    def process_group(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(x, fields) for x in func(group))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans batches. Input must be sorted by numeric ``keys``."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_group_start = np.flatnonzero(
            run_start_mask(*(buffered[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def _with_memory_cleanup(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``func`` to release unused memory when it finishes.

    Workers are reused across tasks, and their allocators would otherwise retain freed memory.
    """

    def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def _split_batch_by_bytes(
    batch: pa.RecordBatch, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        end = max(
            np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right") - 1,
            start + 1,
        )
        yield batch[start:end]
        start = end


def _to_record_batch(columns: dict, fields: list[pa.Field]) -> pa.RecordBatch:
    """Build a record batch with the given fields, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = []
    for field in fields:
        values = (
            columns[field.name]
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        is_arrow = isinstance(values, pa.Array)
        arrays.append(
            values.cast(field.type) if is_arrow else pa.array(values, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))
