"""Tokenization and binary sentiment inference over Arrow batches of text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.batches import configure_arrow_batch_size, bounded_parts
from nudgescan.functions.expressions import with_column_no_pushdown

# Maximum sequence length, including special tokens.
MAX_TOKENS = 512


class Encoder(Protocol):
    """Encodes texts as token IDs."""

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return token IDs (with special tokens) and truncation flags. Texts must be non-null."""


class Scorer(Protocol):
    """Computes negative and positive logits from token IDs."""

    def open(self) -> Callable[[pa.ListArray], np.ndarray]:
        """Load the model, once per task, and return a function mapping ID lists to logit pairs."""


@dataclass(frozen=True)
class SentimentModel:
    """Combines an encoder with its scorer. Null texts are treated as empty strings."""

    encoder: Encoder
    scorer: Scorer

    def encode(self, df: DataFrame) -> DataFrame:
        """Tokenize ``text``, adding ``input_ids``, ``attention_mask`` and ``truncated``."""
        configure_arrow_batch_size(df.sparkSession)
        encoder = self.encoder

        @F.arrow_udf("input_ids array<bigint>, truncated boolean")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chain.from_iterable(map(bounded_parts, batches)):
                ids, truncated = encoder.encode(texts.fill_null(""))
                yield pa.StructArray.from_arrays(
                    [ids, truncated], ["input_ids", "truncated"]
                )

        return (
            with_column_no_pushdown(df, "_encoded", encode_texts("text"))
            .select(*df.columns, "_encoded.*")
            .withColumn("attention_mask", F.expr("array_repeat(1, size(input_ids))"))
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``negative_logit``, ``positive_logit``, ``truncated`` and ``sentiment`` for ``text``.

        Ties are labeled 'Negative'. Token IDs stay in the Python worker.
        """
        configure_arrow_batch_size(df.sparkSession)
        encoder, scorer = self.encoder, self.scorer

        @F.arrow_udf("negative_logit double, positive_logit double, truncated boolean")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_logits = scorer.open()
            for texts in chain.from_iterable(map(bounded_parts, batches)):
                ids, truncated = encoder.encode(texts.fill_null(""))
                yield pa.StructArray.from_arrays(
                    [*compute_logits(ids).astype(np.float64).T, truncated],
                    ["negative_logit", "positive_logit", "truncated"],
                )

        sentiment = F.expr(
            "if(positive_logit > negative_logit, 'Positive', 'Negative')"
        )
        return (
            with_column_no_pushdown(df, "_scored", score_texts("text"))
            .select(*df.columns, "_scored.*")
            .withColumn("sentiment", sentiment)
        )
