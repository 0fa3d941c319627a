"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

Each document first gets one copy for every full pass over its source that fits in the target. The
remaining word budget is allocated as inclusion probabilities for one extra copy, which increase
with document size. A probability of one guarantees the copy, and the other probabilities sum to the
sample size. Documents are ranked by random odds divided by inclusion odds, and exactly that many of
the lowest-ranked are selected (Rosén, 1997).

No source is fully sorted. A histogram of the ranks locates the cutoff bin, and only that bin is
sorted. The resulting sampling plan has one row per source, from which each document's copy count is
computed locally.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgescan.functions.expressions import constant_array
from nudgescan.llm.batches import unique_column_name
from nudgescan.llm.words import count_words
from nudgescan.operators.skew import LookupTable
from nudgescan.storage.scratch import materialize_to_parquet


@dataclass(frozen=True)
class MixSettings:
    """Output size and sampling parameters for a mix."""

    # Target word count of the mix, as a fraction of the total input word count.
    share: float = 1.0
    # Maximum copies per document. A source's shortfall is redistributed to the others by weight.
    max_copies: int = 3
    # Inclusion probability scales with size to this power: 0 is uniform, 1 is proportional to size.
    size_exponent: float = 0.5
    # Number of independent samples per source. A sample's document count is fixed but its word
    # count varies, so the one closest to the target is used.
    draws: int = 32
    seed: int = 42


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(
        constant_array(weights.keys(), "string"),
        constant_array(weights.values(), "double"),
    )
    return F.coalesce(weight_map[F.col("source")], F.lit(default))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources ordered by code point, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return constant_array(weights, "double")[source_idx % len(weights)]


def count_copies(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the copy count in the mix for each row of ``doc_id``, ``source`` and ``text``.

    ``weight`` is a non-negative expression evaluated on one row per source, with the columns
    ``source`` and ``source_size``. The result contains only ``doc_id``, ``source``, ``size`` (word
    count), ``source_size``, ``target`` (the source's target word count) and ``copies``.

    Null is treated as its own source. Null or blank text has size 0 and gets no copies. Random
    values are hashes of the seed, ``doc_id`` and size, so results are deterministic under any
    partitioning, and rows that match on these, such as duplicates, are sampled together.
    ``doc_id`` may be null.
    """
    sizes_df = materialize_to_parquet(_compute_doc_sizes(docs))
    copy_counts_df = _with_copy_counts(
        _build_sampling_plan(sizes_df, weight, settings).attach(sizes_df), settings
    )
    return copy_counts_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each input row unchanged, repeated the number of times given by ``count_copies``."""
    plan = _build_sampling_plan(
        materialize_to_parquet(_compute_doc_sizes(docs)), weight, settings
    )
    copy_counts_df = _with_copy_counts(
        plan.attach(_compute_doc_sizes(docs, F.struct("*").alias("row"))), settings
    )
    copy_col = F.explode(F.array_repeat(F.lit(True), "copies")).alias(
        unique_column_name(docs, "copy")
    )
    return copy_counts_df.select("row", copy_col).select("row.*")


def _compute_doc_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    # Use a non-null join key so that joins do not drop rows with a null source.
    join_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    return docs.select(
        "doc_id",
        "source",
        join_key,
        count_words(F.col("text")).alias("size"),
        *extra_cols
    )


def _build_sampling_plan(
    sizes_df: DataFrame, weight: Column, settings: MixSettings
) -> LookupTable:
    """Build a lookup table of each source's sampling design, selected draw and cutoff rank."""
    design = LookupTable.build(
        _build_sampling_design(sizes_df, weight, settings), "key"
    )
    candidates_df = design.attach(sizes_df).filter(
        (_inclusion_probability(settings) > 0) & (_inclusion_probability(settings) < 1)
    )
    cutoff_bins = LookupTable.build(_find_cutoff_bins(candidates_df, settings), "key")

    ranked_df = cutoff_bins.attach(candidates_df).withColumn(
        "rank", _pareto_rank(settings)
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("rank"))
    cutoffs_df = (
        ranked_df.filter(_rank_bin(F.col("rank")) == F.col("bin"))
        .withColumn("place", row_number)
        .filter("place = missing")
        .select("key", "draw", F.col("rank").alias("last_rank"))
    )
    return LookupTable.build(design.rows.join(cutoffs_df, "key", "left"), "key")


def _build_sampling_design(
    sizes_df: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute each source's non-random sampling parameters from its document size histogram."""
    counts_df = materialize_to_parquet(
        sizes_df.groupBy("key", "source", "size").count()
    )
    n_words = F.col("count") * F.col("size")

    sources_df = counts_df.groupBy("key", "source").agg(
        F.sum(n_words).alias("source_size")
    )
    sources_df = sources_df.withColumn("weight", weight.cast("double"))
    capacity = settings.max_copies * F.col("source_size")
    word_budget = settings.share * F.sum("source_size").over(Window.partitionBy())
    targets_df = _with_water_filling_level(
        sources_df, [], word_budget, F.col("weight"), capacity
    ).select(
        "key",
        "source_size",
        F.least(
            F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)), capacity
        ).alias("target"),
    )
    base_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets_df = targets_df.withColumn("whole", base_copies)
    targets_df = targets_df.withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )

    size_weight = n_words * F.pow("size", settings.size_exponent)
    joined_df = counts_df.join(targets_df.hint("merge"), "key")
    levels_df = _with_water_filling_level(
        joined_df, ["key"], F.col("rest"), size_weight, n_words
    )
    always_included = _inclusion_probability(settings) == 1
    return levels_df.groupBy("key", "source_size", "target", "whole", "level").agg(
        F.sum("count").alias("documents"),
        F.round(
            F.sum(
                F.when(
                    ~always_included, F.col("count") * _inclusion_probability(settings)
                )
            )
        ).alias("sample_size"),
        (F.max("rest") - F.sum(F.when(always_included, n_words).otherwise(0))).alias(
            "sample_words"
        ),
    )


def _with_water_filling_level(
    df: DataFrame, keys: list[str], total: Column, weight: Column, capacity: Column
) -> DataFrame:
    """Add the ``level`` at which ``least(level * weight, capacity)`` sums to ``total`` per group.

    Each row computes a candidate level, assuming that exactly the rows that saturate before it are
    at capacity. No candidate exceeds the true level and one equals it, so the maximum is correct.
    """
    group_window = Window.partitionBy(*keys)
    unsaturated_window = group_window.orderBy(F.try_divide(weight, capacity))
    allocated = F.sum(capacity).over(group_window) - F.sum(capacity).over(
        unsaturated_window
    )
    candidate_level = F.try_divide(
        total - allocated, F.sum(F.when(capacity > 0, weight)).over(unsaturated_window)
    )
    candidates_df = df.withColumn("level", candidate_level)
    return candidates_df.withColumn(
        "level", F.coalesce(F.max("level").over(group_window), F.lit(0.0))
    )


def _find_cutoff_bins(candidates_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each source's best ``draw``, cutoff ``bin`` and rows needed from it (``missing``)."""
    draws_df = candidates_df.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(settings.draws)))
    )
    histogram_df = draws_df.groupBy(
        "key",
        "sample_size",
        "sample_words",
        "draw",
        _rank_bin(_pareto_rank(settings)).alias("bin"),
    ).agg(F.count("*").alias("count"), F.sum("size").alias("words"))

    cumulative_window = Window.partitionBy("key", "draw").orderBy("bin")
    docs_needed = (
        F.col("sample_size") - F.sum("count").over(cumulative_window) + F.col("count")
    )
    words_before = F.sum("words").over(cumulative_window) - F.col("words")
    cutoffs_df = histogram_df.withColumns(
        {"missing": docs_needed, "words_before": words_before}
    )
    cutoffs_df = cutoffs_df.filter(F.col("missing").between(1, F.col("count")))
    estimated_words = F.col("words_before") + F.col("words") * F.col("missing") / F.col(
        "count"
    )
    error = F.abs(estimated_words - F.col("sample_words"))
    best_df = cutoffs_df.groupBy("key").agg(
        F.min(F.struct(error, "draw", "bin", "missing")).alias("best")
    )
    return best_df.select("key", "best.draw", "best.bin", "best.missing")


def _with_copy_counts(df: DataFrame, settings: MixSettings) -> DataFrame:
    has_extra_copy = (_inclusion_probability(settings) == 1) | (
        _pareto_rank(settings) <= F.col("last_rank")
    )
    copies = F.col("whole") + F.when(has_extra_copy, 1).otherwise(0)
    return df.withColumn(
        "copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("int")
    )


def _inclusion_probability(settings: MixSettings) -> Column:
    probability = F.least(
        F.col("level") * F.pow("size", settings.size_exponent), F.lit(1.0)
    )
    return F.when(F.col("size") > 0, probability).otherwise(0.0)


def _pareto_rank(settings: MixSettings) -> Column:
    """Return log(random odds / inclusion odds), or null if the inclusion probability is 0 or 1."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "draw", "doc_id", "size"), 12
    )
    return _log_odds((random_bits + 0.5) / 2**52) - _log_odds(
        _inclusion_probability(settings)
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _rank_bin(rank: Column) -> Column:
    """Bin ranks so that bin count and rows per bin grow as the square root of the document count."""
    return F.floor(rank * (32 + F.sqrt("documents") / 8))
