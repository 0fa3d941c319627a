"""Near-duplicate detection using SimHash and a self-join of binary tries.

Texts are scanned once and only fingerprints are shuffled. Fingerprints are deduplicated before the
search, so a group of exact duplicates costs the same as one document.

A single trie of all fingerprints would not fit in one task. By the pigeonhole principle, two
fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` disjoint bit blocks.
Each of ``d + 1`` tries therefore uses a different block as its prefix, and each prefix's subtrie is
joined independently. Oversized subtries (e.g. many near-duplicates) split again on remaining bits.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nudgescan.functions.expressions import constant_array
from nudgescan.llm.arrays import run_start_mask
from nudgescan.llm.batches import (
    map_partitions,
    unique_column_name,
    rebatch_by_group,
    with_udf_columns,
)
from nudgescan.llm.components import UnionFind, connected_components
from nudgescan.llm.hamming_trie import Tries
from nudgescan.operators.skew import compute_per_distinct_key
from nudgescan.storage.scratch import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
MAX_SUBTRIE_SIZE = 2**18

# A subtrie is keyed by the positions (mask) and values (path) of its prefix bits.
_SUBTRIE_KEYS = ["mask", "path"]
_SHINGLES_PER_STEP = 2**15


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of ``text``.

    Each bit is a strict majority vote over the XXH64 hashes of all word shingles (ASCII-lowercased,
    duplicates included). Text shorter than a shingle is one shingle. Null or blank text gets zero.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "fingerprint": [_compute_simhash(text, shingle_words) for text in values]
        }

    return with_udf_columns(
        docs, lambda: compute_fingerprints, ["text"], "fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_size: int = MAX_SUBTRIE_SIZE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    each connected component is identified by its smallest ``doc_id``. Texts with no words get no
    special treatment. Duplicate rows get identical results. Rows with a null ``doc_id`` add no
    edges and have a null ``component_id``. ``max_subtrie_size`` limits how many fingerprints a task
    must hold in memory at once and does not affect the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    hashed_docs = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialize_to_parquet(
        hashed_docs.select(F.col("doc_id").cast("bigint"), "fingerprint")
    )
    nodes = materialize_to_parquet(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    subtries = _partition_into_subtries(
        nodes, max_distance, max(max_subtrie_size, 2**max_distance)
    )
    sorted_subtries = subtries.repartition(*_SUBTRIE_KEYS).sortWithinPartitions(
        *_SUBTRIE_KEYS, "fingerprint"
    )
    edges = map_partitions(
        sorted_subtries,
        partial(_find_spanning_edges, max_distance),
        "node bigint, parent bigint",
    )

    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("parent", "node").alias("component_id")
    )
    grouped = compute_per_distinct_key(
        fingerprints, "fingerprint", lambda df: df.join(components, "fingerprint")
    )
    return grouped.withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, preserving all columns.

    If several rows share that ``doc_id``, the one whose text sorts first is kept. Rows with a null
    ``doc_id`` are always kept.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = materialize_to_parquet(
        groups.filter("component_id < doc_id").select(F.col("doc_id").alias(key_col))
    )
    # Rows with a null id are keyed by a hash of their text to avoid skew, and bypass both filters.
    keyed_docs = docs.withColumn(key_col, F.coalesce("doc_id", F.xxhash64("text")))
    has_id = F.col("doc_id").isNotNull()
    canonical_docs = keyed_docs.join(
        duplicate_ids,
        (keyed_docs[key_col] == duplicate_ids[key_col]) & has_id,
        "left_anti",
    )
    id_window = Window.partitionBy(key_col).orderBy("text")
    ranked = canonical_docs.withColumn(row_number_col, F.row_number().over(id_window))
    return ranked.filter((F.col(row_number_col) == 1) | ~has_id).drop(
        key_col, row_number_col
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Replicate fingerprints into subtries of up to ``max_size``, co-locating every close pair."""
    pending, masks, completed = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while True:
        child_masks = [_extend_mask(mask, max_distance + 1) for mask in masks]
        children_by_mask = F.map_from_arrays(
            constant_array(masks, "bigint"),
            constant_array(child_masks, "array<bigint>"),
        )
        assigned = pending.withColumn(
            "mask", F.explode(children_by_mask[F.col("mask")])
        )
        assigned = assigned.withColumn(
            "path", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize_to_parquet(
            assigned.groupBy(_SUBTRIE_KEYS).count().filter(F.col("count") > max_size)
        )
        # The collect is bounded: at most (max_distance + 1) ** depth masks, regardless of the data.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, completed, assigned)
        completed.append(assigned.join(oversized, _SUBTRIE_KEYS, "left_anti"))
        pending = materialize_to_parquet(
            assigned.join(oversized, _SUBTRIE_KEYS, "left_semi")
        )


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits into ``num_blocks`` disjoint blocks; return ``mask`` ORed with each."""
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    unset_bits = bits[bits & mask == 0]
    return [
        mask | int(np.bitwise_or.reduce(block))
        for block in np.array_split(unset_bits, num_blocks)
    ]


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield at most one edge per row, preserving the components formed by all close pairs."""
    for batch in rebatch_by_group(batches, _SUBTRIE_KEYS):
        is_subtrie_start = run_start_mask(
            *(batch[name].to_numpy() for name in _SUBTRIE_KEYS)
        )
        tries = Tries(batch["fingerprint"].to_numpy().view(np.uint64), is_subtrie_start)
        union_find = UnionFind(len(batch))
        for left, right in tries.close_pairs(max_distance):
            union_find.link(left, right)
        nodes = batch["node"].to_numpy()
        parents = union_find.smallest(nodes)
        yield {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
