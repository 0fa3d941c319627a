"""Term frequency statistics and vocabulary ranking for a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of vocabulary terms, and the minimum number of rows a term must occur in.
VOCABULARY_SIZE = 1000
MIN_DOCUMENT_FREQUENCY = 2

STATISTICS_SCHEMA = "term string, total_count bigint, row_count bigint"


def term_statistics(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``total_count`` and ``row_count`` (document frequency) per term in ``words_array``.

    An empty sentinel term is added to every row, so its ``row_count`` equals the corpus size.
    Document frequency is counted from each row's distinct terms, so only partial sums are
    shuffled, and statistics are additive across subsets of a corpus.
    """
    return (
        df.selectExpr(
            *group_cols, "words_array", "array_union(array(''), words_array) AS held"
        )
        .selectExpr(
            *group_cols,
            "size(held) AS held_count",
            "concat(held, words_array) AS listed",
        )
        .selectExpr(
            *group_cols, "held_count", "posexplode_outer(listed) AS (place, term)"
        )
        .groupBy(*group_cols, "term")
        .agg(
            F.expr("count_if(place >= held_count) AS total_count"),
            F.expr("count_if(place < held_count) AS row_count"),
        )
    )


def add_up_statistics(statistics: DataFrame) -> DataFrame:
    """Aggregate partial corpus statistics into one row per term."""
    return statistics.groupBy("term").agg(
        F.sum("total_count").alias("total_count"), F.sum("row_count").alias("row_count")
    )


def rank_terms(
    statistics: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Return the ``size`` most frequent terms that occur in at least ``min_doc_freq`` rows.

    Adds ``term_no``, ``corpus_rows`` and ``idf``. Ties are broken by term in ascending order, so
    the result does not depend on partitioning.
    """
    # The empty sentinel term is in every row and sorts first. Collect only it and `size` terms.
    entry_expr = "struct(term != '', -total_count, term, total_count, row_count)"
    return (
        statistics.filter(F.col("row_count") >= min_doc_freq)
        .selectExpr(f"{entry_expr} AS entry")
        .orderBy("entry")
        .limit(size + 1)
        .selectExpr("sort_array(collect_list(entry)) AS entries")
        .selectExpr("get(entries, 0).row_count AS corpus_rows", "posexplode(entries)")
        .filter("pos > 0")
        .selectExpr(
            "col.term",
            "pos - 1 AS term_no",
            "col.total_count",
            "col.row_count",
            "corpus_rows",
            "ln((corpus_rows + 1) / (col.row_count + 1)) AS idf",
        )
    )
