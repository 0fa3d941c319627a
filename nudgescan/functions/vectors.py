"""Spark ML vector operations that run entirely in the JVM."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from nudgescan.functions.expressions import bind


def active_entries(vector: Column) -> Column:
    """Return a sparse or dense vector's stored entries as ``(place, value)`` structs, by index."""

    def to_entries(unwrapped: Column) -> Column:
        indices = unwrapped["indices"]
        return F.transform(
            unwrapped["values"],
            lambda value, i: F.struct(
                F.coalesce(indices[i], i).alias("place"), value.alias("value")
            ),
        )

    return bind(F.unwrap_udt(vector), to_entries)


def sparse_dot(vector: Column, weights: Column) -> Column:
    """Compute the dot product of a sparse vector and an array, summing in index order."""

    def dot(unwrapped: Column) -> Column:
        products = F.zip_with(
            unwrapped["indices"],
            unwrapped["values"],
            lambda index, value: value * weights[index],
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return bind(F.unwrap_udt(vector), dot)


def positive_class_score(class_scores: Column) -> Column:
    """Return a classifier's score for class 1, or 0 if that class was absent from training."""
    return F.coalesce(F.get(vector_to_array(class_scores), 1), F.lit(0.0))
