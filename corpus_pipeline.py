"""Build a tokenized training mix from raw documents in five stages.

Each stage takes the session, the previous stage's output, and the data directory ``sf_dir``. All
but the last preserve their input columns, including extra ones. Handling of nulls, empty texts and
duplicate rows is documented on the operator each stage calls; every stage accepts an empty table.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.llm.anchor_dedup import remove_repeated_windows
from nudgescan.llm.mixing import mix_sources, cyclic_weights
from nudgescan.llm.queries import SOURCE_WEIGHTS, encode_and_decode, toxicity_model
from nudgescan.llm.simhash import drop_near_duplicates
from nudgescan.llm.tables import DOCUMENTS
from nudgescan.llm.toxicity import drop_toxic
from nudgescan.session import build_session
from nudgescan.storage.files import exists, join_path, publishing
from nudgescan.storage.scratch import create_scratch_folder, materialize_to_parquet


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each SimHash cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, dropping any document this empties."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = remove_repeated_windows(docs.select("doc_id", "text", metadata))
    has_removals = F.col("n_removed") > 0
    n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    retained_df = cleaned_df.filter(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ID."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with SHA-256 digests of the IDs and the decoded text."""
    return encode_and_decode(docs).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_substrings),
    ("source_mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is published atomically as a Parquet table in ``output``, by default a scratch
    directory. An interrupted run resumes after the last completed stage.
    """
    output = output or create_scratch_folder(spark, "pipeline")
    docs = DOCUMENTS.load(spark, sf_dir, spread=True)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        table = f"{stage_number}_{name}"
        if not exists(spark, join_path(output, table)):
            with publishing(spark, output, table) as staging:
                materialize_to_parquet(stage(spark, docs, sf_dir), staging.path)
        docs = spark.read.parquet(join_path(output, table))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output).show()
