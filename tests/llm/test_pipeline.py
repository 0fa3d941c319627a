"""Test that each pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from nudgescan.llm.queries import BPE_FILE
from nudgescan.llm.tables import DOCUMENTS
from nudgescan.llm.vocabularies import tokenizer_file
from tests.helpers import collect_tuples
from tests.llm.by_hand import (
    reference_simhash_groups,
    reference_remove_repeats,
    split_words,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)


def test_sample_corpus_stage_outputs_and_idempotent_rerun(spark, sample_dir, tmp_path):
    token_counts = collect_tuples(
        run(spark, sample_dir, str(tmp_path)).select("doc_id", "n_tokens")
    )
    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted(tmp_path.iterdir())[:-1]
    ]
    assert all(
        df.dtypes == DOCUMENTS.load(spark, sample_dir).dtypes for df in stage_dfs
    )
    non_toxic, deduplicated, trimmed, mixed = (
        collect_tuples(df.select("doc_id", "text")) for df in stage_dfs
    )

    labels = read_table_rows(sample_dir, "labels", "doc_id", "toxic")
    outcomes = Counter((toxic, doc_id in dict(non_toxic)) for doc_id, toxic in labels)
    assert outcomes[1, True] < 0.2 * outcomes[1, False]
    assert outcomes[0, False] < 0.01 * outcomes[0, True]
    assert sorted(i for i, _ in deduplicated) == sorted(
        {row[2] for row in reference_simhash_groups(non_toxic)}
    )
    expected_texts = {
        doc_id: text
        for doc_id, _, _, text in reference_remove_repeats(deduplicated, 13)
        if text
    }
    assert {
        doc_id: " ".join(split_words(text)) for doc_id, text in trimmed
    } == expected_texts
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(trimmed)
    assert max(Counter(mixed).values()) in (2, 3)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BPE_FILE)))
    assert sorted(token_counts) == sorted(
        (i, len(tokenizer.encode(text).ids)) for i, text in mixed
    )

    files = sorted(tmp_path.rglob("*"))
    assert run(spark, sample_dir, str(tmp_path)).count() == len(token_counts)
    assert sorted(tmp_path.rglob("*")) == files


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, small_dir, name, stage
):
    docs = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [(None, "no id", "en", "web", 5)] + [
        (20, "la " * 50_000, "en", "web", 150_000)
    ] * 2
    input_df = with_conflicting_columns(create_df(spark, docs, DOCUMENTS.schema))
    result_df = stage(spark, input_df, small_dir)
    rows = collect_tuples(result_df)
    assert rows
    if name != STAGES[-1][0]:
        assert result_df.dtypes == input_df.dtypes
        assert set(rows) <= set(collect_tuples(input_df))
    assert stage(spark, input_df.limit(0), small_dir).collect() == []
