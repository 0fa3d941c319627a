"""Input table schemas with batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from nudgescan.storage.files import is_file, join_path

# Default Parquet row group size.
ROW_GROUP_BYTES = 128 * 2**20
# Approximate micro-batch input size per core, so a backlog is committed incrementally.
STREAM_BYTES_PER_CORE = 512 * 2**20


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema.

    Pass ``spread=True`` before expensive per-row work. A row group is read by a single task
    regardless of processing cost, so this repartitions tables with fewer row groups than cores
    across all cores. It never shuffles larger tables or streamed directories, which may grow.
    """

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return join_path(data_dir, f"{self.name}.parquet")

    def load(
        self, spark: SparkSession, data_dir: str, *, spread: bool = False
    ) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read(spark, self.path(data_dir), spread=spread)

    def read(
        self, spark: SparkSession, path: str, *, spread: bool = False
    ) -> DataFrame:
        """Read the table from a Parquet file, a directory or a glob pattern."""
        df = spark.read.schema(self.schema).parquet(path)
        return repartition_if_small(df) if spread else df

    def stream(
        self, spark: SparkSession, path: str, *, spread: bool = False
    ) -> DataFrame:
        """Read a Parquet file, or the files arriving in a directory, as a stream."""
        reader = spark.readStream.schema(self.schema).options(**stream_options(spark))
        if not is_file(spark, path):
            return reader.parquet(path)
        # File streams accept only directories and globs, so match a single file with a glob.
        folder, slash, name = path.rpartition("/")
        df = reader.parquet(f"{folder}{slash}{{{name}}}")
        return (
            _repartition_round_robin(df)
            if spread and _has_too_few_row_groups(self.read(spark, path))
            else df
        )


# URLs submitted for analysis. Rows with the same request_id are duplicates.
PAGE_REQUESTS = Table(
    "page_requests",
    "request_id bigint, url string, requested_at timestamp, stored_at timestamp",
)
# Recorded HTTP exchanges, one per redirect hop. Rows with the same response_id are duplicates.
PAGE_RESPONSES = Table(
    "page_responses",
    "response_id bigint, url string, host string, status int, redirect_url string, "
    "content_type string, content binary, transport_error string, fetched_at timestamp, "
    "stored_at timestamp",
)
# Annotated snippets of page text, exactly as entered.
LABELED_TEXTS = Table(
    "labeled_texts",
    "text_id bigint, page_id bigint, text string, label string, category string",
)
# Raw lines of TSV annotation files.
CORPUS_LINES = Table(
    "corpus_lines", "line_id bigint, file_name string, line_no int, raw_line string"
)
# User-defined keyword lists.
KEYWORD_LISTS = Table("keyword_lists", "entry_id bigint, list_name string, term string")
# A saved vocabulary with IDF values and linear model weights.
DETECTOR_FEATURES = Table(
    "detector_features",
    "feature string, feature_no int, kind string, idf double, weight double",
)
# A saved forest model over the same features. Node n has children 2n and 2n + 1.
DETECTOR_NODES = Table(
    "detector_nodes",
    "node_id bigint, tree_no int, node_no int, is_leaf boolean, feature string, "
    "threshold double, flagged_share double",
)
# The subword vocabulary and weights of a small binary classifier.
SUBWORD_PIECES = Table(
    "subword_pieces",
    "token_id bigint, piece string, negative_weight double, positive_weight double",
)
# Simulated endpoint behavior per URL: response, latency, connection resets and cookies.
WEB_ENDPOINTS = Table(
    "web_endpoints",
    "endpoint_id bigint, url string, host string, status int, redirect_url string, content binary, "
    "delay_ms int, resets int, sets_cookie boolean, consent_url string",
)
# Model and tokenizer files for a transformer binary classifier, one file per row.
SENTIMENT_MODEL_FILES = Table(
    "sentiment_model_files", "file_id bigint, file_name string, content binary"
)
# Pages whose HTML is already decoded.
PAGES = Table("pages", "page_id bigint, url string, html string")
# Plain-text documents of any length and language.
DOCUMENTS = Table("documents", "doc_id bigint, text string")


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few row groups to keep them busy."""
    return _repartition_round_robin(scan) if _has_too_few_row_groups(scan) else scan


def stream_options(spark: SparkSession) -> dict[str, int | str]:
    """Return file stream options that size micro-batches to the cluster and include late files."""
    return {
        "maxBytesPerTrigger": STREAM_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        # By default, Spark ignores files more than a week older than the newest file.
        "maxFileAge": "36500d",
    }


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a model table that every task needs in full, raising if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows:,} rows, too many to send to every task"
        )
    return rows


def _has_too_few_row_groups(scan: DataFrame) -> bool:
    """Estimate from its file listing whether a scan has fewer row groups than there are cores."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = (
        scan._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    return (
        size_bytes < num_cores * ROW_GROUP_BYTES and len(scan.inputFiles()) < num_cores
    )


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
