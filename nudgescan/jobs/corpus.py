"""Jobs that process a directory of annotation files.

Columns are resolved by name from each file's header, unless ``fields`` names them by position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nudgescan.functions.keywords import EXTENDED_LISTS
from nudgescan.models.export import build_feature_table, node_table
from nudgescan.models.selection import compare_models
from nudgescan.models.tabular import DetectorPair
from nudgescan.models.training import (
    FeatureRows,
    Trainer,
    TrainingResult,
    logistic_regression,
    random_forest,
    train_and_select,
)
from nudgescan.operators.corpus import (
    clean_corpus,
    count_by_file,
    filter_valid_labels,
    prepare_corpus,
    with_drop_reason,
)
from nudgescan.operators.splits import TEST_FILTER, split_at_random, with_content_ids
from nudgescan.sources.annotation_files import (
    Headers,
    list_annotation_files,
    read_annotations,
)
from nudgescan.sources.tables import DETECTOR_FEATURES, DETECTOR_NODES
from nudgescan.storage.files import exists, join_path
from nudgescan.storage.results import next_version, replace_table
from nudgescan.storage.scratch import reliable_checkpoint


def audit_corpus(
    spark: SparkSession,
    corpus: str,
    quarantine: str,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Count valid and dropped records per file, and quarantine the dropped ones.

    Writes the dropped records, with file name and reason, to a versioned table in ``quarantine``.
    """
    records_df = read_annotations(spark, corpus, fields)
    replace_table(with_drop_reason(records_df).dropna(subset="reason"), quarantine)
    return count_by_file(records_df, list_annotation_files(spark, corpus))


def import_corpus(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Combine annotation files whose columns differ in order and number into one clean corpus.

    Publishes new versions of ``<output>/corpus`` and ``<output>/refused``. The latter lists each
    rejected file with its missing required column.
    """
    headers = Headers.read(spark, corpus)
    rejected_df = (
        headers.lacking(list_annotation_files(spark, corpus))
        .drop("file_path")
        .distinct()
    )
    replace_table(rejected_df, join_path(output, "refused"))
    return replace_table(
        clean_corpus(headers.records(corpus)), join_path(output, "corpus")
    )


def preprocess_corpus(
    spark: SparkSession, corpus: str, output: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Clean annotation files and add text features, using the extended social-proof list.

    Writes a versioned table to ``output``.
    """
    records_df = read_annotations(spark, corpus, fields).drop("file_name")
    return replace_table(prepare_corpus(records_df, EXTENDED_LISTS), output)


def train_from_files(
    spark: SparkSession,
    corpus: str,
    output: str,
    fit_features_on: FeatureRows = "all",
    fields: Sequence[str] | None = None,
) -> TrainingResult:
    """Fit both classifiers on annotation files, evaluate them and save the better one.

    Publishes new versions of ``<output>/detector`` and ``<output>/metrics``.
    """
    records_df = filter_valid_labels(
        clean_corpus(read_annotations(spark, corpus, fields))
    )
    detector, metrics_df = train_and_select(
        _to_keyed_examples(records_df), fit_features_on
    )
    detector.save(spark, join_path(output, "detector"))
    return TrainingResult(
        detector, replace_table(metrics_df, join_path(output, "metrics"))
    )


def train_tables(
    spark: SparkSession, corpus: str, models: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Fit both classifiers on annotation files and write them as detector tables.

    The models are binary, so every label above 0 maps to 1. Both tables are published atomically
    as a new version in ``models``, which must not contain unversioned detector tables. Returns the
    saved models' metrics on the held-out records.
    """
    for table in (DETECTOR_FEATURES, DETECTOR_NODES):
        if exists(spark, table.path(models)):
            raise FileExistsError(f"{table.path(models)} exists")
    records_df = clean_corpus(read_annotations(spark, corpus, fields))
    examples_df = _to_keyed_examples(
        records_df.selectExpr("text", "int(label_index > 0) AS label_index")
    )
    trainer = Trainer.prepare(examples_df, fit_features_on="train")
    linear, forest = trainer.fit(logistic_regression(), random_forest())
    with next_version(spark, models) as version:
        for table, df in (
            (DETECTOR_FEATURES, build_feature_table(spark, trainer.vocabulary, linear)),
            (DETECTOR_NODES, node_table(spark, trainer.vocabulary, forest)),
        ):
            df.write.parquet(table.path(version.path))
    return compare_models(
        DetectorPair.load(spark, models).scored(examples_df.filter(TEST_FILTER))
    )


def _to_keyed_examples(df: DataFrame) -> DataFrame:
    """Assign content-based IDs to unkeyed records so the random split is reproducible."""
    return split_at_random(
        reliable_checkpoint(with_content_ids(df.select("text", "label_index")))
    )
