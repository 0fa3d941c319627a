"""Helpers for building constant tables and evaluating expensive expressions only once."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_constant_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as keys a report lists even without data."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant_array(rows, f"struct<{schema}>"))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, even when later steps filter on it.

    Predicate pushdown inlines a projected expression into the filter, which would parse or score
    a page twice. Spark does not push down filters on a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(value)))
