"""Incremental vocabulary updates from a stream of annotation files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nudgescan.operators.corpus import prepare_corpus
from nudgescan.operators.terms import (
    STATISTICS_SCHEMA,
    add_up_statistics,
    rank_terms,
    term_statistics,
)
from nudgescan.sources.annotation_files import parse_batch_records, stream_lines
from nudgescan.storage.merged import MergedTable
from nudgescan.streaming.runner import run_stream


def follow_vocabulary(
    spark: SparkSession,
    corpus: str,
    output: str,
    fields: Sequence[str] | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain running counts of all terms in incoming files and return the ranked vocabulary.

    Out-of-vocabulary terms are counted too, so a term that qualifies later has complete counts.
    """
    table = term_count_table(spark, output)

    def count_terms(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            term_statistics(prepare_corpus(parse_batch_records(batch_df, fields))),
            batch_id,
        )

    lines_df = stream_lines(spark, corpus, fields)
    run_stream(
        spark, lines_df.writeStream.foreachBatch(count_terms), output, poll_seconds
    )
    return rank_terms(table.read()).select(
        "term", "term_no", "total_count", "row_count", "idf"
    )


def term_count_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the term statistics table maintained by :func:`follow_vocabulary`."""
    return MergedTable(spark, folder, STATISTICS_SCHEMA, add_up_statistics)
