"""Deduplicate word windows across documents using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window. Every window contains a full
block, so it is enough to index the blocks and probe the index with the block-sized n-gram at each
position. The index is partitioned into buckets by fingerprint. The bucket count scales with the
corpus, which keeps memory per task roughly constant. ``repeats`` extends the hits by comparing the
actual words.

A frequent anchor would still skew its bucket, so it is marked as *hot*, either by a batch in which
it occurs often or by the bucket, which counts occurrences as it reads. Positions of a hot anchor
are emitted as crowded instead of being buffered.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.concurrency import task_count
from nudgescan.llm.arrays import run_start_mask, concat_ranges, run_lengths
from nudgescan.llm.batches import map_texts, stream_groups
from nudgescan.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    delivered,
    coalesce_batches,
    pack,
    plan_shuffle_spans,
    unpack,
)
from nudgescan.llm.repeats import (
    HIT_SCHEMA,
    merge_overlapping_hits,
    sort_partitions_deterministically,
    remove_repeats,
    select_searchable_docs,
)
from nudgescan.llm.words import Fingerprints, WordBatch
from nudgescan.storage.scratch import materialize_to_parquet

WINDOW_WORDS = 13
MAX_VARIANTS = 4

# An anchor above this count in one batch is hot: the batch emits a marker instead of its probes.
_MAX_PROBES_PER_BATCH = 8
# An anchor is also hot above this count in its bucket, summed over all batches.
_MAX_PROBES_PER_BUCKET = 4096
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_BLOCK, _PROBE, _HOT_ANCHOR, _CROWDED_PLACE = range(4)


def remove_repeated_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove word windows from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (half-open ranges of
    zero-based word indices). Windows are matched against the original input, and repeats within a
    document are ignored. Whitespace in the remaining text is preserved, so a text without repeats
    is unchanged regardless of its length.

    A null text stays null and has zero words. Rows with the same ``doc_id`` are not deduplicated
    against each other. Rows with a null ``doc_id`` are unchanged and never used as a match source.

    An anchor that occurs in more than ``max_variants`` distinct contexts is treated as crowded
    (see ``repeats``). This affects performance only, never the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    texts = select_searchable_docs(docs)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_tasks = task_count(docs.sparkSession)
    num_buckets = num_tasks * (text_bytes // (num_tasks * _TEXT_BYTES_PER_BUCKET) + 1)
    search = _AnchorSearch(
        window_words, (window_words + 1) // 2, max_variants, num_buckets
    )
    shuffled = delivered(
        map_texts(
            sort_partitions_deterministically(texts), search.post, PACKED_BLOCK_SCHEMA
        ),
        num_buckets,
    )
    hits = stream_groups(shuffled, ["bucket"], search.probe, HIT_SCHEMA)
    return remove_repeats(docs, materialize_to_parquet(hits), window_words)


@dataclass(frozen=True)
class _AnchorSearch:
    """Map and reduce sides of the shuffle that co-locates blocks and probes."""

    window_words: int
    block_words: int
    max_variants: int
    buckets: int

    def post(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield packed shuffle records for a document batch. Each block also acts as a probe."""
        words = WordBatch(batch["text"])
        fingerprints = Fingerprints(*words.encode())
        row, starts = words.windows(self.block_words)
        doc_id = batch["doc_id"].to_numpy()[row]
        place = starts - words.first[row]
        hashes = fingerprints.of(starts, starts + self.block_words)
        # The high 32 bits select the bucket, so only the low 32 bits need to be shuffled.
        bucket = (hashes >> 32) * np.uint64(self.buckets) >> 32
        anchor = hashes & 0xFFFFFFFF

        pack_records = partial(pack, span=plan_shuffle_spans(self.buckets)[0])
        is_hot = _is_in(hashes, _find_frequent_values(hashes, _MAX_PROBES_PER_BATCH))
        marker_idx = np.flatnonzero(is_hot)[
            np.unique(hashes[is_hot], return_index=True)[1]
        ]
        yield pack_records(_HOT_ANCHOR, bucket[marker_idx], [anchor[marker_idx]])
        crowded = merge_overlapping_hits(self._reach(doc_id[is_hot], place[is_hot]))
        yield pack_records(
            _CROWDED_PLACE, crowded["doc_id"] % self.buckets, list(crowded.values())
        )

        is_aligned = place % self.block_words == 0
        is_probe = ~is_hot & ~is_aligned
        is_block = ~is_hot & is_aligned
        yield pack_records(
            _PROBE,
            bucket[is_probe],
            [anchor[is_probe], doc_id[is_probe], place[is_probe]],
        )
        spans = self._reach(doc_id[is_block], starts[is_block])
        contexts = fingerprints.of(
            np.maximum(spans["start"], words.first[row[is_block]]),
            np.minimum(spans["end"], words.first[row[is_block] + 1]),
        )
        # Distinguish a document's first block: even with identical context words, its offset
        # within the context differs.
        contexts += place[is_block] == 0
        yield pack_records(
            _BLOCK,
            bucket[is_block],
            [anchor[is_block], doc_id[is_block], place[is_block], contexts],
        )

    def probe(self, bucket: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield the hits for a bucket, buffering only non-hot anchors until it is fully read."""
        blocks = np.zeros((4, 0), np.int64)
        probes = np.zeros((3, 0), np.int64)
        hot_keys = np.zeros(0, np.int64)
        for batch in coalesce_batches(bucket):
            crowded_spans = unpack(batch, _CROWDED_PLACE, 3)
            yield dict(zip(("doc_id", "start", "end"), crowded_spans, strict=True))
            new_blocks = unpack(batch, _BLOCK, 4)
            blocks = np.hstack([blocks, new_blocks])
            probes = np.hstack([probes, unpack(batch, _PROBE, 3), new_blocks[:3]])
            hot_keys = np.union1d(hot_keys, unpack(batch, _HOT_ANCHOR, 1))
            hot_keys = np.union1d(
                hot_keys, _find_frequent_values(probes[0], _MAX_PROBES_PER_BUCKET)
            )
            is_crowded = _is_in(probes[0], hot_keys)
            yield self._reach(*probes[1:].compress(is_crowded, axis=1))
            probes = probes.compress(~is_crowded, axis=1)
            blocks = blocks.compress(~_is_in(blocks[0], hot_keys), axis=1)
        yield from self._look_up(blocks, probes)

    def _look_up(self, blocks: np.ndarray, probes: np.ndarray) -> Iterator[dict]:
        """Index the blocks by anchor and yield the hits for each probe."""
        anchor, doc_id, place = probes

        # Deduplicate blocks by anchor and context; the earliest covers all matches of the others.
        block_anchor, source_id, _, contexts = blocks
        order = np.lexsort((source_id, contexts, block_anchor))
        earliest = order[run_start_mask(block_anchor[order], contexts[order])]
        block_anchor, source_id, source_pos, _ = blocks[:, earliest]
        is_start = run_start_mask(block_anchor)
        entry = (
            pc.index_in(anchor, pa.array(block_anchor[is_start]))
            .fill_null(-1)
            .to_numpy()
        )
        num_variants = np.append(run_lengths(is_start), 0)[entry]

        is_crowded = num_variants > self.max_variants
        yield self._reach(doc_id[is_crowded], place[is_crowded])

        matched = np.flatnonzero(~is_crowded & (num_variants > 0))
        block_idx = concat_ranges(
            np.flatnonzero(is_start)[entry[matched]], num_variants[matched]
        )
        probe_idx = np.repeat(matched, num_variants[matched])
        is_earlier = source_id[block_idx] < doc_id[probe_idx]
        block_idx = block_idx[is_earlier]
        probe_idx = probe_idx[is_earlier]
        sources = {
            "source_id": source_id[block_idx],
            "shift": source_pos[block_idx] - place[probe_idx],
        }
        yield self._reach(doc_id[probe_idx], place[probe_idx]) | sources

    def _reach(self, doc_id: np.ndarray, place: np.ndarray) -> dict:
        """Return the word span of all windows containing the block-sized n-gram at ``place``."""
        start = np.maximum(place + self.block_words - self.window_words, 0)
        return {"doc_id": doc_id, "start": start, "end": place + self.window_words}


def _find_frequent_values(values: np.ndarray, threshold: int) -> np.ndarray:
    """Return the distinct values that occur more than ``threshold`` times."""
    sorted_values = np.sort(values)
    shifted = sorted_values[threshold:]
    return np.unique(shifted[shifted == sorted_values[: len(shifted)]])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
