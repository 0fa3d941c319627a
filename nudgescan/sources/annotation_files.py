"""Read and write TSV annotation files with a header: ``page_id``, ``text``, ``label``, ``category``.

Blank lines are skipped, missing and empty fields are null, and extra fields are ignored. A field
that starts with a double quote may contain tabs and backslash-escaped quotes or backslashes.
An unclosed quote extends only to the end of its line. Long or malformed lines never fail a job.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.concurrency import task_count
from nudgescan.functions.expressions import with_column_no_pushdown
from nudgescan.operators.skew import LookupTable
from nudgescan.sources.tables import stream_options
from nudgescan.storage.files import join_path
from nudgescan.storage.scratch import materialize_to_parquet

FIELDS = ("page_id", "text", "label", "category")
REQUIRED_FIELDS = ("text", "label")
MIN_LINES_PER_CHUNK = 5000
MAX_LINES_PER_PIECE = 1_000_000

# Only the CSV source can skip a header. Line terminators as delimiter and quote keep lines intact.
_LINE_READ_OPTIONS = {
    "schema": "value string",
    "header": True,
    "sep": "\r",
    "quote": "\n",
}
_NOT_BLANK = r"[^\x00-\x20]"
_QUOTED = r'"((?:[^"\\]++|\\["\\]?+)*+)'
_FIELD = rf"\G\t((?:{_QUOTED})?+[^\t]*+)"
_HEADER_PATTERN = rf"(?i)(?:\A|\t)\W*+(?:{'|'.join(REQUIRED_FIELDS)})[ \"]*+(?:\t|\z)"
_CHUNK = "piece"
_NAMES_TABLE = "_pieces/names"


def read_annotations(
    spark: SparkSession, folder: str, fields: Sequence[str] | None = FIELDS
) -> DataFrame:
    """Read a directory of annotation files into ``file_name`` and ``fields``, mapped by position.

    With ``fields=None``, ``FIELDS`` are mapped by each file's header, which must include
    ``REQUIRED_FIELDS``.
    """
    if fields is None:
        return Headers.read(spark, folder).checked().records(folder)
    return split_by_position(_read_lines(spark, folder), fields, "file_name")


def stream_lines(
    spark: SparkSession, folder: str, fields: Sequence[str] | None
) -> DataFrame:
    """Stream raw lines from files arriving in a directory, for :func:`parse_batch_records`."""
    reader = spark.readStream.options(**stream_options(spark))
    lines = (
        reader.text(folder)
        if fields is None
        else reader.csv(folder, **_LINE_READ_OPTIONS)
    )
    return lines.select("value", "_metadata.file_path", "_metadata.file_block_start")


def parse_batch_records(lines: DataFrame, fields: Sequence[str] | None) -> DataFrame:
    """Parse a micro-batch from :func:`stream_lines`, which includes headers if ``fields=None``."""
    if fields is None:
        return Headers.among(lines).checked().split(lines)
    return split_by_position(lines, fields)


def split_by_position(
    lines: DataFrame, fields: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Split the ``value`` column into ``fields`` by position, passing ``keep_cols`` through."""
    return _parse_records(
        lines, {field: F.lit(pos) for pos, field in enumerate(fields, 1)}, *keep_cols
    )


def list_annotation_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_path`` and ``file_name`` of each file in a directory, even empty ones."""
    files = spark.read.format("binaryFile").load(folder)
    return _with_file_names(files, folder).select("file_path", "file_name")


@dataclass(frozen=True)
class Headers:
    """The 1-based header position of each of ``FIELDS`` per ``file_path``, or null if absent."""

    places: LookupTable

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Headers":
        """Read the header of each file in a directory."""
        lines = spark.read.text(folder)
        return cls.among(
            lines.select("value", "_metadata.file_path", "_metadata.file_block_start")
        )

    @classmethod
    def among(cls, lines: DataFrame) -> "Headers":
        """Parse each file's first non-blank line as its header, ignoring case and padding."""
        # Lines without a required field name aggregate to one row per file before the shuffle.
        candidate = F.when(
            F.col("value").rlike(_HEADER_PATTERN), F.col("value")
        ).otherwise("")
        first_lines = (
            lines.filter(
                (F.col("file_block_start") == 0) & F.col("value").rlike(_NOT_BLANK)
            )
            .select(
                "file_path",
                candidate.alias("line"),
                F.monotonically_increasing_id().alias("n"),
            )
            .groupBy("file_path", "line")
            .agg(F.min("n").alias("n"))
            .groupBy("file_path")
            .agg(F.min_by("line", "n").alias("line"))
        )
        names = F.transform(
            _split_fields(F.col("line")), lambda name: F.lower(F.trim(_unquote(name)))
        )
        positions = (
            F.nullif(F.array_position(names, name), F.lit(0)).alias(name)
            for name in FIELDS
        )
        return cls(
            LookupTable.build(first_lines.select("file_path", *positions), "file_path")
        )

    def lacking(self, files: DataFrame) -> DataFrame:
        """Join ``files`` on ``file_path`` and return one row per required ``missing_column``."""
        missing = F.array(
            *(F.when(F.col(name).isNull(), name) for name in REQUIRED_FIELDS)
        )
        return self.places.attach(files).select(
            *files.columns, F.explode(F.array_compact(missing)).alias("missing_column")
        )

    def checked(self) -> "Headers":
        """Return ``self``, or raise ``ValueError`` if any header is missing a required column."""
        if violation := self.lacking(self.places.rows.select("file_path")).first():
            raise ValueError(
                f"the header of {violation.file_path} names no column '{violation.missing_column}'; "
                "state the fields to read the files by position"
            )
        return self

    def records(self, folder: str) -> DataFrame:
        """Read all records as ``file_name`` and ``FIELDS``, with nulls for missing columns."""
        return self.split(
            _read_lines(self.places.rows.sparkSession, folder), "file_name"
        )

    def split(self, lines: DataFrame, *keep_cols: str) -> DataFrame:
        """Split each line into ``FIELDS`` using the header of its source file."""
        positions = {name: F.col(name).cast("int") for name in FIELDS}
        return _parse_records(self.places.attach(lines), positions, *keep_cols)


def format_line(*values: Column) -> Column:
    """Serialize values as a TSV line that round-trips. Values must not contain line breaks."""
    fields = []
    for value in (F.coalesce(value.cast("string"), F.lit("")) for value in values):
        quoted = F.format_string('"%s"', F.regexp_replace(value, r'["\\]', r"\\$0"))
        fields.append(F.when(value.rlike(r'\A"|\t'), quoted).otherwise(value))
    return F.concat_ws("\t", *fields)


def write_annotation_files(lines: DataFrame, folder: str) -> None:
    """Rebuild annotation files from a table of ``file_name``, ``line_no`` and ``raw_line``.

    Large files are split into chunks, each repeating line 1 as its header, so no single task has
    to write an entire file. Chunks are named by hash, and this module's readers look up the
    original file name in a hidden mapping table.
    """
    num_tasks = task_count(lines.sparkSession)
    target_chunk_size = lines.count() // (2 * num_tasks)
    lines_per_chunk = min(
        max(target_chunk_size, MIN_LINES_PER_CHUNK), MAX_LINES_PER_PIECE
    )
    chunk_index = F.greatest(
        F.floor((F.col("line_no") - 1) / lines_per_chunk), F.lit(0)
    )
    chunked_lines = lines.select(
        "file_name", chunk_index.alias("piece_no"), "line_no", "raw_line"
    )
    chunk_id = F.concat_ws("_", "piece_no", F.md5("file_name")).alias(_CHUNK)

    first_lines = lines.filter(
        (F.col("line_no") == 1) & F.col("raw_line").rlike(_NOT_BLANK)
    )
    header = F.coalesce("raw_line", F.lit("\t".join(FIELDS))).alias("raw_line")
    chunks = chunked_lines.select("file_name", "piece_no").distinct()
    chunks = chunks.join(first_lines, "file_name", "left").select(
        chunk_id, "file_name", header
    )
    headers = materialize_to_parquet(chunks, join_path(folder, _NAMES_TABLE)).drop(
        "file_name"
    )
    (
        chunked_lines.filter("line_no != 1")
        .select(chunk_id, "line_no", "raw_line")
        .unionByName(headers, allowMissingColumns=True)
        .repartition(num_tasks, _CHUNK)
        .sortWithinPartitions(_CHUNK, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(_CHUNK)
        .option(
            "maxRecordsPerFile", 0
        )  # Files split off by Spark would have no header.
        .mode("append")
        .text(folder)
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _with_file_names(spark.read.csv(folder, **_LINE_READ_OPTIONS), folder)


def _with_file_names(df: DataFrame, folder: str) -> DataFrame:
    with_metadata = df.select("*", "_metadata.file_path", "_metadata.file_name")
    if _CHUNK not in df.columns:
        # Spark reports the name URI-encoded, so a plus sign is literal rather than a space.
        encoded = F.replace("file_name", F.lit("+"), F.lit("%2B"))
        return with_metadata.withColumn("file_name", F.url_decode(encoded))
    reader = df.sparkSession.read.schema(f"{_CHUNK} string, file_name string")
    # Deduplicating on the join key lets Spark eliminate the join when file_name is unused.
    file_names = reader.parquet(join_path(folder, _NAMES_TABLE)).dropDuplicates(
        [_CHUNK]
    )
    return with_metadata.drop("file_name").join(file_names, _CHUNK, "left")


def _parse_records(
    lines: DataFrame, positions: Mapping[str, Column], *keep_cols: str
) -> DataFrame:
    """Parse fields as strings first, so a bad value becomes null without failing the row or job."""
    values = {
        name: _unquote(F.try_element_at("_fields", pos))
        for name, pos in positions.items()
    }
    if "page_id" in values:
        digits = F.regexp_extract(values["page_id"], r"\A[+-]?[0-9]+\z", 0)
        values["page_id"] = digits.try_cast("bigint")
    split_lines = with_column_no_pushdown(
        lines, "_fields", _split_fields(F.col("value"))
    )
    return split_lines.select(
        *keep_cols, *(value.alias(name) for name, value in values.items())
    )


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), line), F.lit(_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, "\t"))


def _unquote(field: Column) -> Column:
    unescaped = F.regexp_replace(
        F.regexp_extract(field, _QUOTED, 1), r'\\(["\\])', "$1"
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )
