"""Weighted mixing of data sources, with a cap on the number of epochs per source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import array_literal, map_literal
from crashlens.llm.text import words
from crashlens.operators.joins import lookup_join
from crashlens.operators.ranking import add_running_totals
from crashlens.runtime import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeightFn = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> SourceWeightFn:
    """Weight sources by name. Unlisted sources and the null source get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.try_element_at(map_literal(weights, "string", "double"), "source")
        return sources.withColumn("weight", F.coalesce(weight, F.lit(default)))

    return add_weights


def cycled_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_counter = sources.withColumn("one", F.lit(1))
        ranked = add_running_totals(with_counter, [F.asc_nulls_last("source")], ["one"])
        weight = array_literal(list(weights), "array<double>")[
            F.col("one_before") % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated by weight. A source that would exceed
    ``max_epochs`` times its size is capped and the excess is redistributed, until no source exceeds
    its cap. If all sources are capped, the mix stays below the budget. Each iteration is a single
    aggregation, so this scales to any number of sources.
    """
    sources = materialize(sources)
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def mix_sources(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns the row as the struct ``document``, with its ``size`` in words, its source's
    ``source_size`` and ``target``, and its number of ``copies``. Every document gets one copy per
    full epoch of its source. For the remaining partial epoch, documents are sampled in a seeded
    order while they fit, followed by the one that brings the total closest to the target. Texts
    are never truncated.

    Null is treated as a separate source. Null text or text without words has size 0 and no copies.
    Rows with the same id and text get the same number of copies. Results are deterministic
    regardless of partitioning. Other columns pass through inside ``document``, and empty input
    produces an empty result.
    """
    sized_docs = docs.select(
        F.struct("*").alias("document"),
        F.struct("source").alias("key"),
        F.size(words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    sampling_units = materialize(
        sized_docs.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    )
    sources = sampling_units.groupBy("key").agg(F.sum("size").alias("source_size"))
    weighted = weight_fn(sources.withColumn("source", F.col("key.source"))).drop(
        "source"
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = allocate_source_targets(weighted, budget, max_epochs).withColumn(
        "epochs", epochs
    )

    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = _compute_sampling_cutoffs(
        sampling_units, targets.select("key", remainder.alias("fraction"))
    )
    joined = lookup_join(sized_docs, targets.join(cutoffs, "key", "left"), ["key"])
    is_sampled = (F.col("draw") <= F.col("last_draw")) | (
        F.col("draw") == F.col("closing_draw")
    )
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + F.zeroifnull(is_sampled.cast("int"))
    )
    return joined.select(
        "document",
        "size",
        "source_size",
        "target",
        F.zeroifnull(copies).alias("copies"),
    )


def _compute_sampling_cutoffs(
    sampling_units: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Compute the sampling cutoffs for each source's partial epoch.

    ``last_draw`` is the largest sampling hash whose running total fits within the remainder.
    ``closing_draw`` identifies the extra unit, if any, that brings the total closest to it.
    """
    size = F.col("size")
    running_totals = add_running_totals(
        sampling_units.filter(size > 0), ["draw"], ["size"], by=["key"]
    )
    within_budget = F.col("size_before") + size <= F.col("fraction")
    cutoffs = materialize(
        lookup_join(running_totals, remainders, ["key"])
        .groupBy("key")
        .agg(
            F.max(F.when(within_budget, F.col("draw"))).alias("last_draw"),
            (F.max("fraction") - F.sum(F.when(within_budget, size).otherwise(0))).alias(
                "gap"
            ),
        )
    )
    is_unsampled = F.col("last_draw").isNull() | (F.col("draw") > F.col("last_draw"))
    best_fit_order = F.struct(F.abs(F.col("gap") - size), "draw")
    best_fits = (
        lookup_join(sampling_units, cutoffs, ["key"])
        .filter(is_unsampled & (size > 0) & (size < 2 * F.col("gap")))
        .groupBy("key")
        .agg(F.min_by("draw", best_fit_order).alias("closing_draw"))
    )
    return cutoffs.drop("gap").join(best_fits, "key", "left")


def repeat_documents(mix: DataFrame) -> DataFrame:
    """Explode the mix into one row per copy, numbered from 1 in ``repetition``.

    An existing ``repetition`` column is overwritten. All other document columns are preserved.
    """
    copies = mix.filter(F.col("copies") > 0).select(
        "document", F.explode(F.sequence(F.lit(1), "copies")).alias("repetition")
    )
    numbered = F.col("document").withField("repetition", F.col("repetition"))
    return copies.select(numbered.alias("document")).select("document.*")
