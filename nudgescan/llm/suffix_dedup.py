"""Deduplicate long passages using a sparse suffix array.

Of the suffixes that start in a passage-sized window, only the *minimiser* is kept: the one whose
prefix (the ``head`` column) has the smallest fingerprint. The choice depends only on the words, so
all occurrences of a passage select the same suffix, and about one suffix in sixteen is retained.

Spark sorts these suffixes globally across the corpus. Each suffix is compared over the span of its
windows, using fingerprints instead of words: first the prefix, then the words after it, then the
words before it. Suffixes with a common prefix end up adjacent, as in lexicographic order, without
sorting any text. The ``repeats`` module then extends the matches in both directions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nudgescan.llm.arrays import run_start_mask, run_lengths
from nudgescan.llm.batches import map_partitions, map_texts
from nudgescan.llm.repeats import HIT_SCHEMA, remove_repeats, select_searchable_docs
from nudgescan.llm.words import ODD_MULTIPLIER, Fingerprints, WordBatch
from nudgescan.storage.scratch import materialize_to_parquet, temporary_folder

PASSAGE_WORDS = 50
MAX_NEIGHBOURS = 3

# "place" is the suffix's word offset; "start" to "end" spans the windows that selected it.
_SUFFIX_SCHEMA = "head bigint, after bigint, before bigint, doc_id bigint, place int, start int, end int"
_SORT_KEYS = ["head", "after", "before", "doc_id"]


def remove_repeated_passages(
    docs: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    max_neighbours: int = MAX_NEIGHBOURS,
) -> DataFrame:
    """Remove passages of at least ``passage_words`` words that appear in an earlier document.

    Earlier means a smaller ``doc_id``, so the first occurrence is kept. Updates ``text`` and adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based, half-open word
    ranges). Repeats within a document are ignored. Text of any length without repeats is unchanged.

    Null text stays null and has zero words. Rows sharing a ``doc_id`` are not deduplicated against
    each other. Rows with a null ``doc_id`` are left unchanged and never used as a source.

    A suffix that shares its prefix with more than ``max_neighbours`` distinct suffixes is treated
    as skewed (see ``repeats``). This affects performance only, not the result.
    """
    if passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    suffixes = map_texts(
        select_searchable_docs(docs),
        partial(_extract_sparse_suffixes, passage_words),
        _SUFFIX_SCHEMA,
    )
    with temporary_folder(docs.sparkSession, "suffixes") as folder:
        # doc_id is the last sort key, so range partitioning can split even a very common passage.
        suffix_array = materialize_to_parquet(suffixes, folder).orderBy(_SORT_KEYS)
        hits = materialize_to_parquet(
            map_partitions(
                suffix_array, partial(_compare_neighbours, max_neighbours), HIT_SCHEMA
            )
        )
    return remove_repeats(docs, hits, passage_words)


def minimisers(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` fingerprints.

    Only the upper 32 bits of a fingerprint are compared; the lower 32 are used to store its index.
    """
    minima = fingerprints >> 32 << 32 | np.arange(len(fingerprints), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_sparse_suffixes(length: int, batch: pa.RecordBatch) -> Iterator[dict]:
    # Trade-off: a longer prefix matches fewer unrelated suffixes; a shorter one samples fewer.
    prefix_words = max(2 * length // 5, 1)
    words = WordBatch(batch["text"])
    fingerprints = Fingerprints(*words.encode())
    prefix_starts = np.arange(len(words) - prefix_words + 1)
    prefix_hashes = fingerprints.of(prefix_starts, prefix_starts + prefix_words)

    row, window_starts = words.windows(length)
    minimiser_idx = minimisers(prefix_hashes, length - prefix_words + 1)[window_starts]
    is_run_start = run_start_mask(minimiser_idx)
    row, suffix_starts, start = (
        row[is_run_start],
        minimiser_idx[is_run_start],
        window_starts[is_run_start],
    )
    end = start + run_lengths(is_run_start) - 1 + length
    after = fingerprints.of(suffix_starts + prefix_words, end)
    before = fingerprints.of(start, suffix_starts)

    # Deduplicate suffixes within each text, since each only needs to be sorted once.
    dedup_key = (
        fingerprints.of(start, end) + row.view(np.uint64)
    ) * ODD_MULTIPLIER + before
    unique_idx = np.unique(dedup_key, return_index=True)[1]
    hash_columns = {
        "head": prefix_hashes[suffix_starts],
        "after": after,
        "before": before,
    }
    offset_columns = {"place": suffix_starts, "start": start, "end": end}
    unique_idx.sort()
    yield (
        {
            name: values[unique_idx].view(np.int64)
            for name, values in hash_columns.items()
        }
        | {
            name: (values - words.first[row])[unique_idx]
            for name, values in offset_columns.items()
        }
        | {"doc_id": batch["doc_id"].to_numpy()[row[unique_idx]]}
    )


def _compare_neighbours(
    max_neighbours: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        suffixes = {name: batch[name].to_numpy() for name in batch.column_names}
        prefix_hashes = suffixes["head"]
        doc_id = suffixes["doc_id"]

        # A suffix equal to its predecessor from an earlier document needs no further comparisons.
        is_duplicate = ~run_start_mask(
            prefix_hashes, suffixes["after"], suffixes["before"]
        ) & run_start_mask(doc_id)
        duplicate_idx = np.flatnonzero(is_duplicate)
        remaining_idx = np.flatnonzero(~is_duplicate)
        yield _build_hits(suffixes, duplicate_idx, duplicate_idx - 1)

        # The first and last prefix groups may continue in another batch, so treat them as skewed.
        group_sizes = run_lengths(run_start_mask(prefix_hashes[remaining_idx]))
        is_skewed_group = group_sizes > max_neighbours + 1
        is_skewed_group[[0, -1]] = True
        is_skewed = np.repeat(is_skewed_group, group_sizes)
        yield _build_hits(suffixes, remaining_idx[is_skewed])

        remaining_idx = remaining_idx[~is_skewed]
        for distance in range(1, max_neighbours + 1):
            left = remaining_idx[:-distance]
            right = remaining_idx[distance:]
            is_match = (prefix_hashes[left] == prefix_hashes[right]) & (
                doc_id[left] != doc_id[right]
            )
            left, right = left[is_match], right[is_match]
            left_is_later = doc_id[left] > doc_id[right]
            yield _build_hits(
                suffixes,
                np.where(left_is_later, left, right),
                np.where(left_is_later, right, left),
            )


def _build_hits(
    suffixes: dict, repeat_idx: np.ndarray, source_idx: np.ndarray | None = None
) -> dict:
    hits = {name: suffixes[name][repeat_idx] for name in ("doc_id", "start", "end")}
    if source_idx is not None:
        hits["source_id"] = suffixes["doc_id"][source_idx]
        hits["shift"] = suffixes["place"][source_idx] - suffixes["place"][repeat_idx]
    return hits
