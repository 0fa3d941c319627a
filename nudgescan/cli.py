"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nudgescan.jobs import archive, corpus, requested_urls, sites
from nudgescan.models.detector import LOGISTIC_REGRESSION, MODEL_NAMES
from nudgescan.models.loading import load_detector
from nudgescan.models.training import TrainingResult
from nudgescan.plans.catalog import QUERIES, run_query
from nudgescan.sentiment.loading import load_sentiment_model
from nudgescan.session import build_session
from nudgescan.sources.http_client import FetchSettings
from nudgescan.streaming.requested_urls import follow_live_requests, follow_requests
from nudgescan.streaming.responses import (
    follow_hourly_counts,
    follow_responses,
    follow_site_alerts,
)
from nudgescan.streaming.vocabulary import follow_vocabulary

JOBS: dict[str, Callable[..., DataFrame | TrainingResult]] = {
    "audit": corpus.audit_corpus,
    "import": corpus.import_corpus,
    "preprocess": corpus.preprocess_corpus,
    "train": corpus.train_from_files,
    "train-tables": corpus.train_tables,
    "crawl": requested_urls.crawl_requests,
    "rehearse": requested_urls.rehearse_crawl,
    "fetch": requested_urls.fetch_requests,
    "scrape": requested_urls.scrape_requests,
    "analyze": requested_urls.analyze_requests,
    "train-and-analyze": requested_urls.train_and_analyze,
    "report": requested_urls.report_patterns,
    "scan": sites.scan_sites,
    "rescore": archive.rescore_archive,
    "refresh": archive.refresh_verdicts,
    "label": archive.label_archive,
    "follow-requests": follow_requests,
    "follow-live-requests": follow_live_requests,
    "follow-responses": follow_responses,
    "follow-hours": follow_hourly_counts,
    "follow-alerts": follow_site_alerts,
    "follow-vocabulary": follow_vocabulary,
    "query": run_query,
}

_OPTIONS = {
    "corpus": {"help": "folder of tab-separated annotation files"},
    "fields": {
        "type": lambda names: names.split(","),
        "help": "columns by position, with commas",
    },
    "annotations": {"help": "Parquet table of annotated texts"},
    "requests": {"help": "Parquet table of requested URLs"},
    "responses": {"help": "Parquet log of HTTP exchanges"},
    "endpoints": {
        "help": "Parquet table of how servers answer, in place of the real web"
    },
    "max_depth": {
        "type": int,
        "help": "follow at most this many links from a requested URL",
    },
    "max_categories": {
        "type": int,
        "help": "refuse annotations with more kinds of wording",
    },
    "models": {"help": "folder with the tables detector_features and detector_nodes"},
    "detector": {
        "help": "folder that a training run saved, or one with detector tables"
    },
    "sentiment_model": {
        "help": "ONNX transformer as a folder or a table, or a table of pieces"
    },
    "output": {"help": "folder for the result"},
    "quarantine": {"help": "folder for the dropped records"},
    "fit_features_on": {
        "choices": ("all", "train"),
        "help": "rows for vocabulary and IDF",
    },
    "batches": {"type": int, "help": "number of commits to do the work in"},
    "poll_seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    },
    "refetch_before": {
        "type": datetime.fromisoformat,
        "help": "fetch older responses anew",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with the tables under their standard names"},
}
_FETCH_OPTION_FIELDS = [
    field for field in fields(FetchSettings) if field.type in (int, float, bool)
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and print the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = spark or build_session(f"nudgescan {command}")
    result = JOBS[command](spark, **_resolve_arguments(spark, arguments))
    (result.metrics if isinstance(result, TrainingResult) else result).show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "nudgescan", description="Find manipulative wording."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_options(subparser, parameter)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "settings":
        for field in _FETCH_OPTION_FIELDS:
            type_kwargs = (
                {"action": "store_true"} if field.type is bool else {"type": field.type}
            )
            subparser.add_argument(
                _flag(field.name),
                default=field.default,
                help="default: %(default)s",
                **type_kwargs,
            )
        return
    required = parameter.default is parameter.empty
    option_kwargs = {"required": True} if required else {"default": parameter.default}
    subparser.add_argument(
        _flag(parameter.name), **option_kwargs, **_OPTIONS[parameter.name]
    )
    if parameter.name == "detector":
        subparser.add_argument(
            "--model",
            choices=MODEL_NAMES,
            default=LOGISTIC_REGRESSION,
            help="which model of the detector tables to use",
        )


def _resolve_arguments(spark: SparkSession, arguments: dict) -> dict:
    """Replace model paths with loaded models and collect fetch options into ``FetchSettings``."""
    values = dict(arguments)
    if "detector" in values:
        values["detector"] = load_detector(
            spark, values["detector"], values.pop("model")
        )
    if values.get("sentiment_model"):
        values["sentiment_model"] = load_sentiment_model(
            spark, values["sentiment_model"]
        )
    if fetch_options := {
        f.name: values.pop(f.name) for f in _FETCH_OPTION_FIELDS if f.name in values
    }:
        values["settings"] = FetchSettings(**fetch_options)
    return values


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
