"""Byte-pair encoding (BPE) and decoding of a corpus as narrow transformations (no shuffle).

Each task streams its documents through one ``bpe_stream`` encoder or decoder in fixed-size chunks,
so apart from the row itself, a long document needs no more memory than many short ones. Token ids
are stored in the format trainers read: little-endian uint32 values packed into one binary value.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nudgescan.llm.batches import BATCH_BYTES, with_udf_columns
from nudgescan.llm.bpe_stream import BpeModel, Decoder, Encoder

TOKEN_ID = np.dtype("<u4")

_BLOCK_CHARACTERS = BATCH_BYTES
_BLOCK_IDS = 2**16


def encode_documents(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens``, matching the tokenizers library.

    No tokens are inserted and no truncation or padding is applied. Special tokens that appear in
    the text map to their ids. Null and blank texts produce no tokens. Each row is encoded
    independently, regardless of its other columns.
    """
    merges = model.merges
    special_ids = model.special_ids

    def make_encode_func() -> Callable[[pa.Array], dict]:
        encoder = Encoder(merges, special_ids)

        def encode(texts: pa.Array) -> dict:
            packed = [bytearray()]
            for fragments in _chunk_texts(texts.fill_null("").to_pylist()):
                continuation, *rest = (
                    ids.astype(TOKEN_ID).data for ids in encoder.feed(fragments)
                )
                packed[-1] += continuation
                packed += map(bytearray, rest)
            packed.pop()
            return {
                "token_ids": packed,
                "n_tokens": [len(x) // TOKEN_ID.itemsize for x in packed],
            }

        return encode

    return with_udf_columns(
        docs, make_encode_func, ["text"], "token_ids binary, n_tokens bigint"
    )


def decode_documents(
    df: DataFrame, model: BpeModel, *, token_names: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of normalized, space-separated words.

    If ``token_names`` is set, output space-separated token names instead, matching the tokenizers
    library when no decoder is configured. Null decodes to an empty string, and an out-of-vocabulary
    id raises an error.
    """
    id_to_bytes = model.name_spelling() if token_names else model.text_spelling()

    def make_decode_func() -> Callable[[pa.Array], dict]:
        decoder = Decoder(id_to_bytes)

        def decode(packed: bytes | None) -> str:
            ids = np.frombuffer(packed or b"", TOKEN_ID)
            offsets = range(0, len(ids), _BLOCK_IDS)
            parts = (
                decoder.feed(ids[i : i + _BLOCK_IDS], last=i == offsets[-1])
                for i in offsets
            )
            return "".join(parts).removesuffix(" ")

        return lambda column: {
            "decoded": [decode(packed) for packed in column.to_pylist()]
        }

    return with_udf_columns(df, make_decode_func, ["token_ids"], "decoded string")


def _chunk_texts(texts: list[str]) -> Iterator[list[str]]:
    """Yield fragment lists for ``Encoder.feed``, each at most ``_BLOCK_CHARACTERS`` characters."""
    fragments, remaining = [], _BLOCK_CHARACTERS
    for text in texts:
        start = 0
        while len(text) - start > remaining:
            yield [*fragments, text[start : start + remaining]]
            fragments = []
            start = start + remaining
            remaining = _BLOCK_CHARACTERS
        fragments.append(text[start:])
        remaining -= len(text) - start
    yield [*fragments, ""]
