"""Streaming jobs that score pages from incoming crawler responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.functions.dates import utc_hour
from nudgescan.models.detector import Detector
from nudgescan.operators.pages import extract_readable_pages, with_text
from nudgescan.operators.skew import top_n_per_group
from nudgescan.operators.verdicts import RESULT_COLUMNS, analyze_texts
from nudgescan.sentiment.model import SentimentModel
from nudgescan.sources.tables import PAGE_RESPONSES
from nudgescan.storage.merged import MergedTable
from nudgescan.streaming.runner import deduplicate_stream, reading_once, run_stream

ALERT_URLS = 3

_HOUR_SCHEMA = "hour_start timestamp, responses bigint, failed bigint, flagged bigint"
_ALERT_SCHEMA = "host string, flagged_urls bigint, earliest array<struct<fetched_at: timestamp, url: string>>"


def follow_responses(
    spark: SparkSession,
    responses: str,
    output: str,
    detector: Detector,
    sentiment_model: SentimentModel | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append a prediction and a sentiment label for each incoming response."""
    pages_df = with_text(_read_response_stream(spark, responses))
    results_df = analyze_texts(pages_df, detector, sentiment_model).select(
        "response_id", "url", *RESULT_COLUMNS
    )
    writer = deduplicate_stream(results_df, "response_id").writeStream.format("parquet")
    run_stream(spark, writer.option("path", output), output, poll_seconds)
    return spark.read.schema(results_df.schema).parquet(output)


def follow_hourly_counts(
    spark: SparkSession,
    responses: str,
    output: str,
    detector: Detector,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of fetched, failed and flagged pages; late data updates past hours."""
    table = hourly_table(spark, output)
    scored_df = analyze_texts(
        with_text(_read_response_stream(spark, responses)), detector
    ).select(
        "response_id", utc_hour(F.col("fetched_at")).alias("hour_start"), "prediction"
    )
    increments_df = deduplicate_stream(scored_df, "response_id").selectExpr(
        "hour_start",
        "1 AS responses",
        "int(prediction IS NULL) AS failed",
        "int(prediction IS TRUE) AS flagged",
    )
    writer = increments_df.writeStream.foreachBatch(reading_once(table.merge))
    run_stream(spark, writer, output, poll_seconds)
    return table.read()


def follow_site_alerts(
    spark: SparkSession,
    responses: str,
    output: str,
    detector: Detector,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain one row per host with a flagged page, including when its third URL was flagged."""
    table = _alert_table(spark, output)
    pages_df = extract_readable_pages(_read_response_stream(spark, responses))
    # The state store holds one entry per flagged URL. current_timestamp() is constant within a
    # micro-batch, so a URL is new if and only if its min and max batch times are equal.
    flagged_urls_df = (
        detector.classify(pages_df)
        .filter("prediction")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("host", "url")
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    @reading_once
    def update_hosts(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(_host_changes(batch_df), batch_id)

    writer = flagged_urls_df.writeStream.outputMode("update").foreachBatch(update_hosts)
    run_stream(spark, writer, output, poll_seconds)
    return read_site_alerts(spark, output)


def hourly_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table maintained by :func:`follow_hourly_counts`."""
    return MergedTable(spark, folder, _HOUR_SCHEMA, _sum_hourly_counts)


def read_site_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`follow_site_alerts`; ``alert_at`` is null until an alert fires."""
    fetch_times = F.col("earliest.fetched_at")
    return (
        _alert_table(spark, folder)
        .read()
        .select(
            "host",
            "flagged_urls",
            F.get(fetch_times, 0).alias("first_flagged_at"),
            F.get(fetch_times, ALERT_URLS - 1).alias("alert_at"),
        )
    )


def _read_response_stream(spark: SparkSession, path: str) -> DataFrame:
    return PAGE_RESPONSES.stream(spark, path, spread=True)


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    count_cols = ("responses", "failed", "flagged")
    return rows.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _alert_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, folder, _ALERT_SCHEMA, _merge_host_alerts)


def _host_changes(urls_df: DataFrame) -> DataFrame:
    """Return a new-URL count row and one row per earliest URL for each host in a batch."""
    new_counts_df = (
        urls_df.filter("is_new").groupBy("host").agg(F.count("*").alias("flagged_urls"))
    )
    earliest_df = top_n_per_group(
        urls_df, "host", [F.col("fetched_at"), F.col("url")], ALERT_URLS
    )
    return earliest_df.selectExpr(
        "host", "0 AS flagged_urls", "array(struct(fetched_at, url)) AS earliest"
    ).unionByName(new_counts_df, allowMissingColumns=True)


def _merge_host_alerts(rows: DataFrame) -> DataFrame:
    """Sum the flagged URL counts per host and retain only its earliest distinct URLs.

    Other URLs are safe to drop: they can rank among the earliest only if a new record arrives.
    """
    fetches = F.col("earliest")
    first_per_url = F.filter(
        fetches, lambda x, i: F.array_position(fetches.url, x.url) == i + 1
    )
    return (
        rows.groupBy("host")
        .agg(
            F.sum("flagged_urls").alias("flagged_urls"),
            F.sort_array(F.flatten(F.collect_list("earliest"))).alias("earliest"),
        )
        .withColumn("earliest", F.slice(first_per_url, 1, ALERT_URLS))
    )
