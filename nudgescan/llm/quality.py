"""Quality rules: basic count checks, then tokenizer fertility bands per language or script.

A vocabulary fits some languages far better than others, so fixed thresholds do not work. Each band
(accepted range) is set around the median over a language's documents that pass the basic rules.
Medians come from histograms aggregated before the shuffle, so a dominant language is not a hot key.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgescan.llm.arrays import segment_sums
from nudgescan.llm.batches import unique_column_name, with_udf_columns
from nudgescan.llm.fertility import MEASURES, FertilityMeter, Vocabulary
from nudgescan.llm.words import WordBatch
from nudgescan.operators.skew import LookupTable
from nudgescan.storage.scratch import materialize_to_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# A language with fewer documents in a script falls back to the script-level bands.
MIN_LANGUAGE_DOCUMENTS = 20
SCRIPTS = (
    "Latin Cyrillic Han Arabic Hiragana Katakana Hangul Devanagari Greek Hebrew Thai Bengali Tamil"
).split()

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# A band extends this many interquartile ranges from the median, or the metric's margin if larger.
_BAND_IQR_MULTIPLIER = 3
_RELATIVE_MARGINS = {"chars_per_token": 0.15, "token_entropy": 0.08}
_BYTE_SHARE_MARGIN = 0.05
_HISTOGRAM_DIGITS = 3


def evaluate_quality(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id``, ``lang``, metrics and filter results, using bands fitted on ``docs``.

    Null or blank text has zero counts and no fertility, and fails the basic rules. A null ``lang``
    falls back to the script-level bands. Duplicate rows are each counted and evaluated. Texts are
    not truncated, ``doc_id`` may be null, and other columns are ignored.
    """
    metrics_df = materialize_to_parquet(
        measure(docs.select("doc_id", "lang", "text"), vocabularies).drop("text")
    )
    return apply_bands(metrics_df, fit_bands(metrics_df, vocabularies), vocabularies)


def measure(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add counts, ``base_failed``, ``script`` and fertility metrics computed from ``text``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the occurrences of ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    the words covered by trigrams that occur more than once in the text.
    """

    def create_metrics_fn() -> Callable[[pa.Array], dict]:
        meters = [FertilityMeter(vocabulary) for vocabulary in vocabularies]
        return lambda texts: _compute_metrics(texts, meters)

    fields = [f"{name} bigint" for name in _COUNT_COLUMNS] + ["script string"]
    fields += [f"`{name}` double" for name, _ in _metric_columns(vocabularies)]
    word_count = F.col("n_words")
    repeat_count = F.col("n_repeat_words")
    failed = (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEAT_PERCENT * word_count
    )
    return with_udf_columns(
        docs, create_metrics_fn, ["text"], ", ".join(fields)
    ).withColumn("base_failed", failed)


def fit_bands(metrics_df: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Compute a ``struct<low, high>`` for each metric per ``group`` ("script" or "script/lang")."""
    metric_names = [name for name, _ in _metric_columns(vocabularies)]
    unpivoted_df = (
        metrics_df.where(~F.col("base_failed"))
        .select(
            F.explode(F.array_compact(F.array(*_group_keys()))).alias("group"),
            *metric_names,
        )
        .unpivot("group", metric_names, "measure", "value")
    )
    value_bin = F.round("value", _HISTOGRAM_DIGITS).alias("value")
    window = Window.partitionBy("group", "measure")
    running_window = window.orderBy("value")
    counts = {
        "total": F.sum("count").over(window),
        "so_far": F.sum("count").over(running_window),
    }
    histograms_df = (
        unpivoted_df.groupBy("group", "measure", value_bin).count().withColumns(counts)
    )
    has_enough_docs = ~F.col("group").contains("/") | (
        F.col("total") >= MIN_LANGUAGE_DOCUMENTS
    )
    band_aggs = [
        _band_bounds(name, kind).alias(name)
        for name, kind in _metric_columns(vocabularies)
    ]
    return histograms_df.where(has_enough_docs).groupBy("group").agg(*band_aggs)


def apply_bands(
    metrics_df: DataFrame, bands_df: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Add ``out_of_band`` (the names of metrics outside their bands) and the ``kept`` flag.

    Only the basic rules apply to a document whose script has no bands.
    """
    key_col, match_col, band_col = (
        unique_column_name(metrics_df, name) for name in ("group", "found", "band")
    )
    lookup_df = bands_df.select(
        F.col("group").alias(key_col), F.struct(*bands_df.columns[1:]).alias(match_col)
    )
    lookup = LookupTable.build(lookup_df, key_col)

    def fill_missing_bands(df: DataFrame, join_key: Column) -> DataFrame:
        joined_df = lookup.attach(df.withColumn(key_col, join_key))
        return joined_df.withColumn(band_col, F.coalesce(band_col, match_col)).drop(
            key_col, match_col
        )

    banded_df = reduce(
        fill_missing_bands, _group_keys(), metrics_df.withColumn(band_col, F.lit(None))
    )
    violations = [
        F.when(
            ~F.col(name).between(F.col(band_col)[name].low, F.col(band_col)[name].high),
            name,
        )
        for name, _ in _metric_columns(vocabularies)
    ]
    checked_df = banded_df.withColumn(
        "out_of_band", F.array_compact(F.array(*violations))
    ).drop(band_col)
    return checked_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_band") == 0)
    )


def _metric_columns(vocabularies: Sequence[Vocabulary]) -> list[tuple[str, str]]:
    """Return the column name and kind of every metric."""
    return [
        pair
        for vocab in vocabularies
        for pair in zip(vocab.columns(), MEASURES, strict=True)
    ]


def _group_keys() -> list[Column]:
    """Return the grouping keys, most specific first; the first is null when ``lang`` is null."""
    return [F.concat("script", F.lit("/"), "lang"), F.col("script")]


def _band_bounds(name: str, kind: str) -> Column:
    def quantile(q: float) -> Column:
        at_or_above = (F.col("measure") == name) & (
            F.col("so_far") >= q * F.col("total")
        )
        return F.min(F.when(at_or_above, F.col("value")))

    median = quantile(0.5)
    relative_margin = _RELATIVE_MARGINS.get(kind)
    margin = median * relative_margin if relative_margin else F.lit(_BYTE_SHARE_MARGIN)
    half_width = F.greatest(
        _BAND_IQR_MULTIPLIER * (quantile(0.75) - quantile(0.25)), margin
    )
    # A low byte fallback share or a high token entropy never fails a document.
    low = F.lit(0.0) if kind == "byte_fallback_share" else median - half_width
    high = F.lit(1.0) if kind == "token_entropy" else median + half_width
    return F.struct(low.alias("low"), high.alias("high"))


def _compute_metrics(texts: pa.Array, meters: Sequence[FertilityMeter]) -> dict:
    words = WordBatch(texts)
    word_ids, unique_words = words.encode()
    unique_words = unique_words.view(pa.large_string())
    lengths = pc.utf8_length(unique_words).to_numpy()[word_ids]
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    columns = {
        "n_words": words.counts,
        "word_chars": segment_sums(lengths, words.first),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in raw_texts],
        "n_repeat_words": _count_repeated_words(words, word_ids, len(unique_words)),
        "script": _detect_dominant_scripts(
            words, _detect_word_scripts(unique_words)[word_ids], lengths
        ),
    }
    word_strings = unique_words.to_numpy(zero_copy_only=False).tolist()
    for meter in meters:
        columns |= meter.measure(
            word_strings, word_ids, words.first, columns["word_chars"]
        )
    return columns


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    words: WordBatch, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    rows, starts = words.windows(3)
    bigram_ids, _ = pd.factorize(
        (rows * vocab_size + word_ids[starts]) * vocab_size + word_ids[starts + 1]
    )
    starts = starts[
        pd.Index(bigram_ids * vocab_size + word_ids[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return segment_sums(is_repeated, words.first)


def _detect_word_scripts(words: pa.Array) -> np.ndarray:
    """Return the 1-based ``SCRIPTS`` index of each word's first letter, or 0 if none matches."""
    script_ids = np.zeros(len(words), np.int64)
    for script_id, script in enumerate(SCRIPTS, 1):
        unmatched = np.flatnonzero(script_ids == 0)
        matches = pc.match_substring_regex(
            words.take(unmatched), rf"^\PL*\p{{{script}}}"
        )
        script_ids[unmatched[matches.to_numpy(zero_copy_only=False)]] = script_id
    return script_ids


def _detect_dominant_scripts(
    words: WordBatch, script_ids: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the ``SCRIPTS`` entry with the most characters in each text, or "Other" if none."""
    width = len(SCRIPTS) + 1
    totals = np.bincount(
        words.owners() * width + script_ids, lengths, len(words.counts) * width
    )
    totals = totals.reshape(-1, width)
    totals[:, 0] = 0
    return pa.array(["Other", *SCRIPTS]).take(totals.argmax(axis=1))
