"""Verify and remove candidate repeats found by an anchor or suffix array search.

A search produces *hits*. A hit means that words ``start`` to ``end`` of a document may duplicate
the same range, offset by ``shift``, in the earlier document ``source_id``. Only that excerpt of the
source is fetched, and the match is extended by comparing the actual words, so a fingerprint
collision never causes text to be removed.

A phrase that occurs in many different contexts, such as a license line, would produce a quadratic
number of pairs. A search reports such a *skewed* span once, with a null source. Each window in the
span is then matched only to its first occurrence, which is linear and misses no repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nudgescan.concurrency import task_count
from nudgescan.llm.arrays import (
    to_arrow_strings,
    run_start_mask,
    coverage_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_lengths,
    segment_sums,
)
from nudgescan.llm.batches import map_texts, unique_column_name, with_udf_columns
from nudgescan.llm.words import ODD_MULTIPLIER, Fingerprints, WordBatch

HIT_SCHEMA = "doc_id bigint, start int, end int, source_id bigint, shift int"

_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start:int,end:int>>"
# Hits with the same source and shift are fetched as one excerpt per bucket of this many words.
_EXCERPT_WORDS = 1024
_EXCERPTS_PER_BATCH = 2048


def select_searchable_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").dropna()


def sort_partitions_deterministically(texts: DataFrame) -> DataFrame:
    """Sort each partition so that a retried task sees its rows in the same order.

    A record's shuffle partition may depend on the other rows in its batch. After an executor is
    lost, some reducers have read the first attempt's output and others read the retry's, so a
    record that changed partitions between attempts could be lost.
    """
    return texts.sortWithinPartitions("doc_id", "text")


def merge_overlapping_hits(hits: dict) -> dict:
    """Merge consecutive hits whose ranges overlap and whose other columns are equal."""
    start, end = hits["start"], hits["end"]
    is_run_start = run_start_mask(
        *(values for name, values in hits.items() if name not in ("start", "end"))
    )
    is_run_start[1:] |= (start[1:] > end[:-1]) | (start[1:] < start[:-1])
    merged = {name: values[is_run_start] for name, values in hits.items()}
    return merged | {"end": np.maximum.reduceat(end, np.flatnonzero(is_run_start))}


def remove_repeats(docs: DataFrame, hits: DataFrame, min_words: int) -> DataFrame:
    """Extend materialized hits to maximal exact matches; remove those of at least ``min_words``."""
    key_col = unique_column_name(docs, "key")
    excerpts_col = unique_column_name(docs, "excerpts")
    # A non-null join key avoids skew from rows with a null id, and lets all three joins against
    # the texts reuse the same shuffle.
    keyed_docs = docs.withColumn(
        key_col, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    )
    texts = keyed_docs.select("doc_id", "text", key_col)

    resolved_hits = _match_skewed_windows(
        hits.filter("source_id IS NULL"), texts, key_col, min_words
    )
    excerpts = _fetch_excerpts(
        hits.dropna(subset="source_id").unionByName(resolved_hits), texts, key_col
    )
    excerpts_by_doc = excerpts.groupBy(F.col("doc_id").alias(key_col)).agg(
        F.collect_list(F.struct("start", "text")).alias(excerpts_col)
    )
    joined = keyed_docs.join(excerpts_by_doc.hint("merge"), key_col, "left")
    inputs = ["text", F.when(F.col("doc_id").isNotNull(), F.col(excerpts_col))]
    cleaned = with_udf_columns(
        joined,
        lambda: partial(_remove_duplicate_spans, min_words),
        inputs,
        _CLEANED_SCHEMA,
    )
    return cleaned.drop(key_col, excerpts_col)


def _match_skewed_windows(
    skewed_hits: DataFrame, texts: DataFrame, key_col: str, length: int
) -> DataFrame:
    """Return hits matching each window in a skewed span to an earlier document containing it."""
    spans_by_doc = skewed_hits.groupBy(F.col("doc_id").alias(key_col)).agg(
        F.collect_list(F.struct("start", "end")).alias("places")
    )
    windows = map_texts(
        sort_partitions_deterministically(
            texts.join(spans_by_doc.hint("merge"), key_col)
        ),
        partial(_match_within_batch, length),
        f"{HIT_SCHEMA}, fingerprint bigint",
    )
    first_occurrence = F.min(F.struct("doc_id", "start")).over(
        Window.partitionBy("fingerprint")
    )
    source_cols = {
        "source_id": F.coalesce("source_id", F.col("first.doc_id")),
        "shift": F.coalesce("shift", F.col("first.start") - F.col("start")),
    }
    matched = windows.withColumn("first", first_occurrence).withColumns(source_cols)
    return matched.filter("source_id < doc_id").drop("first", "fingerprint")


def _match_within_batch(length: int, batch: pa.RecordBatch) -> Iterator[dict]:
    """Match windows map-side, so only the first occurrence per batch needs a global lookup."""
    batch = batch.drop_null()
    words = WordBatch(batch["text"])
    row, spans = _flatten_struct_lists(batch["places"])
    starts, ends = (
        _to_batch_word_indices(words, row, spans[bound]) for bound in ("start", "end")
    )
    window_starts = np.flatnonzero(coverage_mask(starts, ends - length + 1, len(words)))
    row = words.owners()[window_starts]
    doc_id = batch["doc_id"].to_numpy().astype(np.int64)[row]
    start = window_starts - words.first[row]
    hashes = (
        Fingerprints(*words.encode())
        .of(window_starts, window_starts + length)
        .view(np.int64)
    )

    order = np.lexsort((doc_id, hashes))
    is_new_window = run_start_mask(hashes[order])
    first_idx = np.empty_like(order)
    is_first_in_row = np.empty(len(order), bool)
    first_idx[order] = np.repeat(order[is_new_window], run_lengths(is_new_window))
    is_first_in_row[order] = is_new_window | run_start_mask(row[order])

    def select_windows(mask: np.ndarray, **extra_columns: np.ndarray) -> dict:
        columns = {
            "doc_id": doc_id,
            "start": start,
            "end": start + length,
        } | extra_columns
        return {
            name: values[mask & is_first_in_row] for name, values in columns.items()
        }

    is_matched = doc_id[first_idx] < doc_id
    yield select_windows(~is_matched, fingerprint=hashes)
    merged_hits = merge_overlapping_hits(
        select_windows(
            is_matched, source_id=doc_id[first_idx], shift=start[first_idx] - start
        )
    )
    # Matched hits only pass through the shuffle, so give them keys that distribute them evenly.
    shuffle_keys = (merged_hits["doc_id"].view(np.uint64) * ODD_MULTIPLIER).view(
        np.int64
    )
    yield merged_hits | {"fingerprint": shuffle_keys + merged_hits["start"]}


def _fetch_excerpts(hits: DataFrame, texts: DataFrame, key_col: str) -> DataFrame:
    """Return the source excerpts referenced by the hits, as ``(doc_id, start, text)``."""
    grouped = hits.groupBy(
        "source_id", "doc_id", "shift", F.floor(F.col("start") / _EXCERPT_WORDS)
    )
    merged = grouped.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    # Salt the key so a frequently quoted source gets many short request lists, not one long one.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(task_count(hits.sparkSession))).alias(
        "salt"
    )
    requests = merged.groupBy(F.col("source_id").alias(key_col), salt).agg(
        F.collect_list(F.struct("doc_id", "start", "end", "shift")).alias("orders")
    )
    sources = texts.join(requests.hint("merge"), key_col)
    return map_texts(
        sources, _extract_excerpts, "doc_id bigint, start int, text binary"
    )


def _extract_excerpts(batch: pa.RecordBatch) -> Iterator[dict]:
    batch = batch.drop_null()
    words = WordBatch(batch["text"])
    row, requests = _flatten_struct_lists(batch["orders"])
    starts, ends = (
        _to_batch_word_indices(words, row, requests[bound] + requests["shift"])
        for bound in ("start", "end")
    )
    nonempty_idx = np.flatnonzero(starts < ends)
    data = words.data.tobytes()
    for chunk in np.array_split(
        nonempty_idx, len(nonempty_idx) // _EXCERPTS_PER_BATCH + 1
    ):
        byte_ranges = zip(
            words.starts[starts[chunk]].tolist(), words.ends[ends[chunk] - 1].tolist()
        )
        yield {
            "doc_id": requests["doc_id"][chunk],
            "start": starts[chunk] - words.first[row[chunk]] - requests["shift"][chunk],
            "text": [data[low:high] for low, high in byte_ranges],
        }


def _remove_duplicate_spans(length: int, texts: pa.Array, excerpts: pa.Array) -> dict:
    """Remove spans that match a source excerpt and return the ``_CLEANED_SCHEMA`` columns."""
    texts = texts.cast(pa.large_binary())
    candidates = pc.if_else(excerpts.is_valid(), texts, None)
    row, start = _find_duplicate_windows(candidates, excerpts, length)
    spans = merge_overlapping_hits({"row": row, "start": start, "end": start + length})
    row = spans["row"]
    start = spans["start"]
    end = spans["end"]
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))

    # Remove each span with its trailing whitespace, plus the space WordBatch appends to each text.
    words = WordBatch(texts)
    text_ends = words.bounds[1:] - 1
    span_byte_starts = words.starts[words.first[row] + start]
    next_word_starts = np.append(words.starts, len(words.data))[words.first[row] + end]
    span_byte_lengths = np.minimum(next_word_starts, text_ends[row]) - span_byte_starts
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(span_byte_starts, span_byte_lengths)] = keep_mask[
        text_ends
    ] = False
    sizes = np.diff(words.bounds) - 1 - segment_sums(span_byte_lengths, span_offsets)
    cleaned_texts = to_arrow_strings(words.data[keep_mask], lengths_to_offsets(sizes))

    span_structs = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None).view(
            pa.large_string()
        ),
        "n_words": words.counts,
        "n_removed": segment_sums(end - start, span_offsets),
        "removed_spans": pa.LargeListArray.from_arrays(span_offsets, span_structs),
    }


def _find_duplicate_windows(
    texts: pa.Array, excerpts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word offset of each window that matches an excerpt, in order."""
    flat_excerpts = excerpts.flatten()
    if not len(flat_excerpts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = WordBatch(
        pa.concat_arrays([texts, flat_excerpts.field("text").cast(pa.large_binary())])
    )
    word_ids, vocabulary = words.encode()

    # Align each excerpt with its text. A hit extends in both directions while the words match.
    row = pc.list_parent_indices(excerpts).to_numpy()
    starts = _to_batch_word_indices(words, row, flat_excerpts.field("start").to_numpy())
    sizes = np.minimum(words.counts[len(texts) :], words.first[row + 1] - starts)
    text_idx = concat_ranges(starts, sizes)
    excerpt_idx = concat_ranges(words.first[len(texts) : -1], sizes)
    is_match = word_ids[text_idx] == word_ids[excerpt_idx]
    is_run_start = run_start_mask(is_match, lengths_to_segment_ids(sizes))
    repeat_starts = text_idx[is_run_start & is_match]
    repeat_sizes = run_lengths(is_run_start)[is_match[is_run_start]]
    is_duplicate = coverage_mask(
        repeat_starts, repeat_starts + repeat_sizes - length + 1, len(words)
    )

    # If a window occurs several times in a text, only one occurrence has an excerpt. Find the rest.
    row, window_starts = words.windows(length)
    row, window_starts = row[row < len(texts)], window_starts[row < len(texts)]
    hashes = Fingerprints(word_ids, vocabulary).of(
        window_starts, window_starts + length
    ) + row.view(np.uint64)
    is_verified = is_duplicate[window_starts]
    match_idx = (
        pc.index_in(hashes[~is_verified], pa.array(hashes[is_verified]))
        .fill_null(-1)
        .to_numpy()
    )
    candidate_starts = window_starts[~is_verified][match_idx >= 0]
    verified_starts = window_starts[is_verified][match_idx[match_idx >= 0]]
    for offset in range(length):
        is_equal = (
            word_ids[candidate_starts + offset] == word_ids[verified_starts + offset]
        )
        candidate_starts = candidate_starts[is_equal]
        verified_starts = verified_starts[is_equal]
    is_duplicate[candidate_starts] = True
    return (
        row[is_duplicate[window_starts]],
        (window_starts - words.first[row])[is_duplicate[window_starts]],
    )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-struct column into parent row indices and one array per field."""
    structs = lists.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }
    return pc.list_parent_indices(lists).to_numpy(), fields


def _to_batch_word_indices(
    words: WordBatch, row: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert per-text word offsets to batch-wide indices, clamped to each text's bounds."""
    return words.first[row] + np.clip(offsets, 0, words.counts[row])
