"""Test reading and restoring annotation files. The malformed lines are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from nudgescan.jobs.corpus import audit_corpus, import_corpus
from nudgescan.plans.corpus_sql import ANNOTATION_RECORDS
from nudgescan.sources.annotation_files import (
    format_line,
    read_annotations,
    write_annotation_files,
)
from nudgescan.sources.tables import CORPUS_LINES
from nudgescan.storage.results import read_current
from tests.helpers import assert_same_rows, collect_tuples, run_sql, make_text_df
from tests.odd_tables import HEADER, write_table


def test_reads_plain_directory_by_column_position(spark, tmp_path):
    (tmp_path / "a b+c%20.tsv").write_bytes(
        b"id\twords\tclass\r\n1\tOnly 2 left\t1\r\n\r\nx\t\t0"
    )
    (tmp_path / "other.txt").write_text(
        f'{HEADER}\n2\t"open quote\t1\tnone\n3\tfine\t0\tnone\n'
    )
    assert_same_rows(
        read_annotations(spark, str(tmp_path)),
        [
            ("a b+c%20.tsv", 1, "Only 2 left", "1", None),
            ("a b+c%20.tsv", None, None, "0", None),
            ("other.txt", 2, "open quote\t1\tnone", None, None),
            ("other.txt", 3, "fine", "0", "none"),
        ],
    )


def test_handles_very_long_lines(spark, tmp_path):
    long_text = "word " * 500_000
    lines = [HEADER, f"1\t{long_text}\t1\tnone", "2\ttabs\t0\tnone" + "\tx" * 50_000]
    lines += ["3\tplain\t1" + "\t" * 1_000_000, f'4\t"{long_text}"' + "\t" * 1_000_000]
    (tmp_path / "huge.tsv").write_text("\n".join(lines))
    assert_same_rows(
        read_annotations(spark, str(tmp_path)).drop("file_name"),
        [
            (1, long_text, "1", "none"),
            (2, "tabs", "0", "none"),
            (3, "plain", "1", None),
            (4, long_text, None, None),
        ],
    )


def test_restoring_to_multiple_part_files_preserves_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("nudgescan.sources.annotation_files.MAX_LINES_PER_PIECE", 1000)
    fields = [
        "",
        " ",
        "7",
        "#7",
        "a b",
        "é\x00",
        'a"b',
        "a\\",
        '""',
        '" "',
        '"a\tb"',
        '"\\"a\\""',
    ]
    fields += [
        ' "a"',
        'a"',
        '"a, b "',
        "\u2028\x85",
        "\x1f",
        "-0",
        "null",
        "'",
        '"\\""',
        "\x00a",
    ]
    trailing_fields = [
        [],
        [],
        ['"open\t1'],
        ['"'],
        ['"open \t '],
        ['"open \\"a\\"'],
        ['"\\"a\\" b\t1'],
    ]
    rng = random.Random(1)
    lines = [
        "\t".join(rng.choices(fields, k=rng.randrange(7)) + rng.choice(trailing_fields))
        for _ in range(3000)
    ]
    rows = [(0, "f.tsv", 1, HEADER), (1, "", 1, HEADER), (2, "", 9, "1\tnameless\t1")]
    rows += [
        (line_id, "f.tsv", 2 * line_id, line) for line_id, line in enumerate(lines, 3)
    ]
    write_table(tmp_path / "corpus_lines.parquet", "corpus_lines", rows)
    output_dir = tmp_path / "files"
    write_annotation_files(CORPUS_LINES.load(spark, str(tmp_path)), str(output_dir))
    assert len(list(output_dir.glob("*/part-*"))) == 8
    expected = collect_tuples(run_sql(ANNOTATION_RECORDS, str(tmp_path)))
    assert_same_rows(read_annotations(spark, str(output_dir)), expected)


def test_restores_short_file_as_single_part_in_line_order(spark, tmp_path, set_conf):
    set_conf({"spark.sql.files.maxRecordsPerFile": "2"})
    lines = [HEADER, "2\tb\t0", "", "1\ta\t1"]
    rows = [("f.tsv", line_no, line) for line_no, line in enumerate(lines, 1)]
    lines_df = spark.createDataFrame(
        rows[::-1], "file_name string, line_no int, raw_line string"
    )
    write_annotation_files(lines_df, str(tmp_path / "files"))
    (part_file,) = tmp_path.glob("files/*/part-*")
    assert part_file.read_text().splitlines() == lines


def test_audit_quarantines_dropped_records_with_reason(spark, tmp_path):
    corpus_dir = tmp_path / "corpus"
    quarantine_dir = str(tmp_path / "quarantine")
    corpus_dir.mkdir()
    (corpus_dir / "a.tsv").write_text(
        f"{HEADER}\n1\t\t\n2\tb\n3\tc\tyes\n4\td\t2\n5\te\t1\n"
    )
    (corpus_dir / "bare.tsv").write_text(f"{HEADER}\n")
    for _ in range(2):
        counts_df = audit_corpus(spark, str(corpus_dir), quarantine_dir)
    assert_same_rows(
        counts_df, [("a.tsv", 5, 1, 1, 1, 2, 1), ("bare.tsv", 0, 0, 0, 0, 0, 0)]
    )
    assert_same_rows(
        read_current(spark, quarantine_dir).select("file_name", "page_id", "reason"),
        [("a.tsv", 1, "no_text"), ("a.tsv", 2, "no_label"), ("a.tsv", 3, "bad_label")],
    )


def test_255_byte_file_name_and_quote_only_last_field_round_trip(spark, tmp_path):
    name = "разметка" * 15 + "_тексты.v"
    rows = [(name, 1, HEADER), (name, 2, '1\t"\\""')]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no int, raw_line string"
    )
    write_annotation_files(lines_df, str(tmp_path / "files"))
    assert len(name.encode()) == 255
    assert_same_rows(
        read_annotations(spark, str(tmp_path / "files")), [(name, 1, '"', None, None)]
    )


def test_formatted_values_round_trip(spark, tmp_path):
    texts = ["plain", '"', 'a"b', "tab\there\\", '"\\"\t\\\\', " ", "\\", None]
    lines_df = make_text_df(spark, texts).select(format_line(F.lit(1), F.col("text")))
    (tmp_path / "a.tsv").write_text(
        "\n".join([HEADER, *(line for (line,) in collect_tuples(lines_df))])
    )
    assert_same_rows(read_annotations(spark, str(tmp_path)).select("text"), zip(texts))


def test_resolves_columns_by_name_and_reports_files_with_missing_columns(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "100"})
    corpus_dir = tmp_path / "corpus"
    output_dir = tmp_path / "output"
    corpus_dir.mkdir()
    (corpus_dir / "a.tsv").write_text(
        "text\tlabel\tpage_id\n" + "Only 2 left\t1\t7\nlabel\ttext\n" * 20
    )
    (corpus_dir / "b.tsv").write_text(
        '\n"Category"\t LABEL\tnote\tText\nnone\t0\t\t"a\tb"\nnone\tno\t\tc'
    )
    assert_same_rows(
        read_annotations(spark, str(corpus_dir), fields=None)
        .filter("page_id = 7")
        .distinct(),
        [("a.tsv", 7, "Only 2 left", "1", None)],
    )
    (corpus_dir / "c.tsv").write_text("page_id\ttext\n1\t1\n")
    (corpus_dir / "d.tsv").write_text("1\t1\ntext\tlabel\nlate header\t1\n")
    with pytest.raises(ValueError, match="names no column"):
        read_annotations(spark, str(corpus_dir), fields=None)
    assert_same_rows(
        import_corpus(spark, str(corpus_dir), str(output_dir)),
        [("a.tsv", "Only 2 left", 1, None)] * 20 + [("b.tsv", "a\tb", 0, "none")],
    )
    rejected_df = read_current(spark, str(output_dir / "refused"))
    assert_same_rows(
        rejected_df, [("c.tsv", "label"), ("d.tsv", "text"), ("d.tsv", "label")]
    )
