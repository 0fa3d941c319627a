"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Labelled pages are used to estimate the probability ``p`` that a token of a given zone and kind (see
``page_tokens``) belongs to the article. A word scores ``-log(1 - p)``, which is always positive,
and a tag scores ``log(p)``, which is always negative. A single pass finds the span with the highest
sum (following Pasternack and Roth, 2009). Fitting is one small aggregation, and extraction is a
narrow transformation with no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.llm.batches import map_texts, with_udf_columns
from nudgescan.llm.page_tokens import BOILERPLATE_ZONES, Token, page_tokens

MAX_TRAINING_PAGES = 4000

# Prior article probability for each zone, weighted by a pseudocount of _PRIOR_TOKENS.
_PRIORS = {
    "article": 0.9,
    "dense": 0.9,
    "headline": 0.9,
    "inset": 0.9,
    "sparse": 0.1,
    "outside": 0.02,
    "furniture": 0.01,
}
_PRIOR_TOKENS = 20
_MIN_PROBABILITY = 0.001


@dataclass(frozen=True)
class TokenWeights:
    """Word and tag scores keyed by ``(zone, kind)``. Unseen keys fall back to the zone prior."""

    scores: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return the score of a tag, or the total score of the words in a text run."""
        score = self.scores.get(token[:2]) or _score(token.zone, token.kind, 0, 0)
        return score * token.words if token.text else score


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Derive training labels from pages that contain an ``<article>`` element.

    Returns ``html`` and ``main_text`` for a sample of at most ``max_pages`` distinct pages.
    """
    articles_df = pages.select("html").filter(F.col("html").rlike("<(?i)article"))
    hashed_df = articles_df.withColumn("lot", F.xxhash64("html"))
    sample_hashes_df = (
        hashed_df.select("lot").distinct().orderBy("lot").limit(max_pages)
    )
    cutoff_hash = sample_hashes_df.agg(F.max("lot")).first()[0]
    sample_df = (
        hashed_df.filter(F.col("lot") <= F.lit(cutoff_hash)).select("html").distinct()
    )

    def label_batch(html: pa.Array) -> dict:
        parsed = map(page_tokens, html.to_pylist())
        return {
            "main_text": [
                _tokens_to_text(x for x in page if x.zone == "article")
                for page in parsed
            ]
        }

    labelled_df = with_udf_columns(
        sample_df, lambda: label_batch, ["html"], "main_text string"
    )
    return labelled_df.filter("main_text != ''")


def fit_token_weights(labelled_df: DataFrame) -> TokenWeights:
    """Fit weights on ``html`` and ``main_text`` (one line per block), skipping rows with nulls.

    Each page is also counted with its ``<article>`` tags replaced by ``<div>``, so the weights
    generalize to pages without article markup.
    """
    schema = "zone string, kind string, in_article boolean, tokens bigint"
    counts_df = map_texts(
        labelled_df.select("html", "main_text").dropna(), _count_tokens, schema, "html"
    )
    # Zones and kinds come from fixed lists, so this is at most about a thousand rows.
    totals_df = counts_df.groupBy("zone", "kind").agg(
        F.sum(F.col("tokens") * F.col("in_article").cast("int")), F.sum("tokens")
    )
    return TokenWeights(
        {(row.zone, row.kind): _score(*row) for row in totals_df.collect()}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a ``text`` column with the top-scoring region of the full ``html``, one line per block.

    Character references are decoded, whitespace within a block is collapsed, and boilerplate inside
    the region is removed. Null, empty and boilerplate-only pages produce an empty string. Each row
    is processed independently, regardless of its other columns.
    """

    def extract_batch(html: pa.Array) -> dict:
        return {"text": [main_text(page or "", weights) for page in html.to_pylist()]}

    return with_udf_columns(pages, lambda: extract_batch, ["html"], "text string")


def main_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text of a single page."""
    tokens = page_tokens(html)
    start, end = max_sum_subarray(map(weights.score, tokens))
    blocks = (
        range(tokens[start].block, tokens[end - 1].block + 1) if start < end else ()
    )
    return _tokens_to_text(
        x for x in tokens if x.block in blocks and x.zone not in BOILERPLATE_ZONES
    )


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open range with the highest sum, or the first on a tie. It may be empty."""
    best_sum = 0.0
    best_range = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, best_range = running_sum, (start, end)
        elif running_sum <= 0:
            running_sum, start = 0.0, end
    return best_range


def _score(zone: str, kind: str, n_article: int, n_total: int) -> float:
    probability = (n_article + _PRIOR_TOKENS * _PRIORS[zone]) / (
        n_total + _PRIOR_TOKENS
    )
    probability = min(max(probability, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
    return math.log(probability) if kind.startswith("<") else -math.log1p(-probability)


def _text_by_block(tokens: Iterable[Token]) -> dict[int, str]:
    """Map each non-empty block to its whitespace-normalized text."""
    blocks = groupby((token for token in tokens if token.text), attrgetter("block"))
    lines = {
        block: " ".join("".join(run.text for run in runs).split())
        for block, runs in blocks
    }
    return {block: line for block, line in lines.items() if line}


def _tokens_to_text(tokens: Iterable[Token]) -> str:
    return "\n".join(_text_by_block(tokens).values())


def _count_tokens(batch: pa.RecordBatch) -> Iterator[dict]:
    counts = Counter()
    for html, label in zip(*batch.to_pydict().values(), strict=True):
        label_lines = set(label.split("\n"))
        for page in (
            html,
            html.replace("<article", "<div").replace("</article", "</div"),
        ):
            tokens = page_tokens(page)
            lines = _text_by_block(
                token for token in tokens if token.zone not in BOILERPLATE_ZONES
            )
            article_blocks = {
                block for block, line in lines.items() if line in label_lines
            }
            article_indices = [
                i
                for i, token in enumerate(tokens)
                if token.words and token.block in article_blocks
            ]
            for i, token in enumerate(tokens):
                if token.text:
                    counts[
                        token.zone, token.kind, token.block in article_blocks
                    ] += token.words
                else:
                    counts[
                        token.zone,
                        token.kind,
                        bool(article_indices)
                        and article_indices[0] < i < article_indices[-1],
                    ] += 1
    if counts:
        yield dict(zip(("zone", "kind", "in_article"), zip(*counts))) | {
            "tokens": [*counts.values()]
        }
