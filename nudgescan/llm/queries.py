"""Predefined queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.llm.anchor_dedup import remove_repeated_windows
from nudgescan.llm.bpe import decode_documents, encode_documents
from nudgescan.llm.bpe_stream import BpeModel
from nudgescan.llm.embedding_dedup import cluster_embeddings
from nudgescan.llm.fertility import Vocabulary
from nudgescan.llm.main_text import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from nudgescan.llm.mixing import count_copies, cyclic_weights
from nudgescan.llm.quality import evaluate_quality
from nudgescan.llm.simhash import near_duplicate_groups
from nudgescan.llm.suffix_dedup import remove_repeated_passages
from nudgescan.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from nudgescan.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from nudgescan.llm.vocabularies import tokenizer_file
from nudgescan.llm.warc import read_archives, write_archives
from nudgescan.llm.words import normalize_whitespace
from nudgescan.sources.tables import PAGES
from nudgescan.storage.files import join_path
from nudgescan.storage.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
BPE_FILE = "word_bpe_49k.json"
FERTILITY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
FOLDS = 5


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeats."""
    copies_df = count_copies(
        _load_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    )
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    deduped_df = remove_repeated_passages(_load_documents(spark, data_dir))
    return deduped_df.select("doc_id", "n_words", "n_removed", "removed_spans", "text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in a scratch folder and read back each page's record."""
    archive_dir = join_path(create_scratch_folder(spark, "warc"), "archives")
    write_archives(PAGES.load(spark, data_dir, spread=True), archive_dir)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records_df = read_archives(spark, archive_dir, payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the first vector in its connected component."""
    return cluster_embeddings(EMBEDDINGS.load(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    weights = fit_token_weights(label_by_markup(PAGES.load(spark, data_dir)))
    texts_df = extract_main_text(PAGES.load(spark, data_dir, spread=True), weights)
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, fertility under two vocabularies, and ``kept`` flag."""
    vocabularies = [Vocabulary.load(tokenizer_file(name)) for name in FERTILITY_FILES]
    quality_df = evaluate_quality(_load_documents(spark, data_dir), vocabularies)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% holdout set are excluded from training."""
    scored_df = score_toxicity(
        _load_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return counts and a digest of the rest."""
    deduped_df = remove_repeated_windows(_load_documents(spark, data_dir))
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = LABELS.load(spark, data_dir).filter(~_is_held_out())
    return train_toxicity(DOCUMENTS.load(spark, data_dir), labels_df)


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` using the default tokenizer file."""
    model = BpeModel.load(tokenizer_file(BPE_FILE))
    return decode_documents(encode_documents(docs, model), model, token_names=True)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.load(spark, data_dir, spread=True)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
