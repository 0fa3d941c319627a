"""Registry of predefined queries, keyed by name for the CLI."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from nudgescan.plans import (
    corpus,
    evaluation,
    monitoring,
    pages,
    requested_urls,
    sites,
    texts,
    training,
)
from nudgescan.storage.results import replace_table

QUERIES = {
    name: function
    for module in (
        corpus,
        evaluation,
        monitoring,
        pages,
        requested_urls,
        sites,
        texts,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query or report over a data directory.

    If ``output`` is given, write the result there as a versioned table, replacing its contents.
    """
    result = QUERIES[name](spark, data_dir)
    return result if output is None else replace_table(result, output)
