"""Test helpers for comparing results and inspecting query plans."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples of Python values, with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partition_sizes(df: DataFrame) -> list[int]:
    rows = collect_tuples(df.withColumn("partition", F.spark_partition_id()))
    return list(Counter(row[-1] for row in rows).values())


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: Sequence) -> list[str]:
    def format_value(value) -> str:
        if isinstance(value, datetime):
            value = value.timestamp()
        return f"{value:.5f}" if isinstance(value, int | float) else repr(value)

    return [format_value(value) for value in row]
