"""Text scoring against a table of user-defined keyword lists.

Substring search would scan each text once per term. An Aho-Corasick automaton finds all matches
in a single scan, regardless of the number of terms.
"""

import math
from collections import Counter, defaultdict
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nudgescan.storage.scratch import reliable_checkpoint

# Limits the size of each automaton, since every task holds a copy in memory.
CHARACTERS_PER_PASS = 2_000_000

_SCORES = pa.list_(pa.struct([("list_name", pa.string()), ("score", pa.int32())]))


def score_keyword_lists(
    df: DataFrame,
    key: str,
    keyword_lists: DataFrame,
    characters_per_pass: int = CHARACTERS_PER_PASS,
) -> DataFrame:
    """Count the list entries found in ``text`` as ``score``, per ``key`` and matching list.

    Terms are matched as case-insensitive literal substrings. Rows that share a key must be
    duplicates. Lists too large for one automaton are matched in multiple passes and their scores
    are summed.
    """
    keywords = keyword_lists.where("term != ''").selectExpr(
        "list_name", "lower(term) AS term"
    )
    total_chars = (
        keywords.selectExpr("sum(length(term) + length(list_name))").first()[0] or 0
    )
    num_passes = math.ceil(total_chars / characters_per_pass)
    texts = df.select(key, F.lower("text").alias("text"))
    if num_passes <= 1:
        return _score(texts, key, keywords)
    texts = reliable_checkpoint(texts)
    pass_index = F.pmod(F.xxhash64("list_name", "term"), F.lit(num_passes))
    partial_scores = (
        reliable_checkpoint(_score(texts, key, keywords.where(pass_index == i)))
        for i in range(num_passes)
    )
    return (
        reduce(DataFrame.union, partial_scores)
        .groupBy(key, "list_name")
        .agg(F.sum("score").cast("int").alias("score"))
    )


def _score(texts: DataFrame, key: str, keywords: DataFrame) -> DataFrame:
    automaton = ahocorasick.Automaton()
    term_weights = defaultdict(dict)
    for list_name, term, entry_count in (
        keywords.groupBy("list_name", "term").count().collect()
    ):
        automaton.add_word(term, term)
        term_weights[term][list_name] = entry_count
    automaton.make_automaton()

    def score_text(text: str | None) -> list[tuple[str, int]]:
        scores = Counter()
        if text and term_weights:
            for term in {term for _, term in automaton.iter(text)}:
                scores.update(term_weights[term])
        return list(scores.items())

    @F.arrow_udf(from_arrow_type(_SCORES))
    def match_terms(batch: pa.Array) -> pa.Array:
        return pa.array(map(score_text, batch.to_pylist()), _SCORES)

    return texts.select(key, F.inline(match_terms("text"))).distinct()
