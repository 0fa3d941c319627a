"""Tests for the command-line interface."""

import pytest

from nudgescan.cli import JOBS, main
from nudgescan.models.loading import load_detector
from nudgescan.plans import inputs
from nudgescan.storage.results import read_current
from tests.expected import expected_for, expected_predictions
from tests.helpers import assert_same_rows
from tests.odd_tables import START, write_table


def run(spark, command: str, **options) -> None:
    flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
    main([command, *flags], spark)


@pytest.mark.parametrize("command", JOBS)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"nudgescan {command}" in capsys.readouterr().out


def test_analyze_uses_detector_saved_by_train(spark, small_dir, tmp_path, capsys):
    run(spark, "train", corpus=inputs.corpus_folder(spark, small_dir), output=tmp_path)
    assert "random_forest" in capsys.readouterr().out
    for _ in range(2):
        run(
            spark,
            "analyze",
            requests=f"{small_dir}/page_requests.parquet",
            responses=f"{small_dir}/page_responses.parquet",
            detector=tmp_path / "detector",
            sentiment_model=f"{small_dir}/subword_pieces.parquet",
            output=tmp_path / "answers",
        )
    result_df = spark.read.parquet(str(tmp_path / "answers"))
    expected = expected_for(small_dir).analyze_requested_pages()
    assert_same_rows(
        result_df.drop("prediction"), [row[:2] + row[3:] for row in expected]
    )
    predictions = expected_predictions(
        spark, load_detector(spark, str(tmp_path / "detector")), small_dir
    )
    assert {prediction for _, prediction in predictions} == {True, False, None}
    assert_same_rows(result_df.select("request_id", "prediction"), predictions)


def test_preprocess_accepts_custom_fields(spark, tmp_path):
    corpus = tmp_path / "one.tsv"
    output = tmp_path / "prepared"
    corpus.write_text("class\twho\twording\n1\tann\tFake reviews\nx\tbob\tdropped\n")
    run(
        spark, "preprocess", corpus=corpus, output=output, fields="label,annotator,text"
    )
    preprocessed_df = read_current(spark, str(output))
    assert_same_rows(
        preprocessed_df.select("annotator", "social_proof_score"), [("ann", 2)]
    )


def test_train_tables_does_not_overwrite_existing_tables(spark, odd_dir, tmp_path):
    with pytest.raises(FileExistsError, match="detector_features"):
        run(spark, "train-tables", corpus=tmp_path, models=odd_dir)


def test_follow_responses_loads_random_forest_from_detector_tables(
    spark, odd_dir, tmp_path
):
    run(
        spark,
        "follow-responses",
        responses=f"{odd_dir}/page_responses.parquet",
        detector=odd_dir,
        model="random_forest",
        sentiment_model=f"{odd_dir}/subword_pieces.parquet",
        output=tmp_path,
    )
    expected = expected_for(odd_dir).analyze_response_stream()
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_crawl_records_private_address_as_transport_error(spark, tmp_path):
    requests_path = tmp_path / "requests.parquet"
    log_path = tmp_path / "log"
    write_table(
        requests_path, "page_requests", [(1, "http://127.0.0.1/", START, START)]
    )
    run(
        spark,
        "crawl",
        requests=requests_path,
        responses=log_path,
        connections_per_host=1,
    )
    assert (
        spark.read.parquet(str(log_path)).first().transport_error == "private_address"
    )


def test_query_writes_result_of_named_query(spark, odd_dir, tmp_path):
    run(spark, "query", name="site_report", data_dir=odd_dir, output=tmp_path)
    assert_same_rows(
        read_current(spark, str(tmp_path)), expected_for(odd_dir).site_report()
    )
