"""Detect benchmark contamination in training documents using spaced seeds.

A seed hashes only the positions set to 1 in its mask, so it tolerates word substitutions elsewhere
(Ma, Tromp and Li, "PatternHunter", 2002). Implemented entirely with built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.text import join_document_results, row_key
from crashlens.operators.joins import lookup_join_materialized
from crashlens.runtime import materialize

_SEPARATORS = r"[^a-z\p{L}\p{M}\p{N}]+"

# The seed bitmap filter is capped at 2^20 64-bit cells, regardless of benchmark size.
_FILTER_CELL_BITS = 20


@dataclass(frozen=True)
class OverlapConfig:
    """Configuration for benchmark overlap detection.

    An overlap matches ``window`` consecutive words of a benchmark item with at most
    ``substitutions`` mismatches, ignoring case and punctuation. To rule out false negatives,
    ``masks`` must be lossless: for any set of substituted positions, at least one mask must fit in
    the window without reading any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self):
        if {len(mask) for mask in self.masks} != {self.span}:
            raise ValueError("The masks must be equally long.")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - self.span + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"The masks miss substitutions at positions {mismatch_positions}."
                )

    @property
    def span(self) -> int:
        """The mask length in words."""
        return len(self.masks[0])

    @property
    def offsets(self) -> list[list[int]]:
        """The positions set to 1 in each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and full-text overlap statistics for each row.

    ``n_overlaps`` counts distinct overlap start positions. ``first_word`` and ``last_word`` span
    all overlaps, and ``item_id`` is the smallest matching item ID; these three are null for clean
    rows. Null or empty text is never flagged, and an empty benchmark flags nothing. Duplicate rows
    get identical results, extra columns are ignored, and empty input produces empty output.
    """
    return join_document_results(
        docs.select("doc_id", "text"), _summarize_overlaps(docs, benchmark, config)
    ).select(
        "document.doc_id",
        F.col("n_overlaps").isNotNull().alias("contaminated"),
        F.zeroifnull("n_overlaps").alias("n_overlaps"),
        "first_word",
        "last_word",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    overlaps = _summarize_overlaps(docs, benchmark, config).select(
        "row_key", "first_word"
    )
    return (
        join_document_results(docs, overlaps)
        .filter(F.col("first_word").isNull())
        .select("document.*")
    )


def _summarize_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    return (
        find_overlaps(docs, benchmark, config)
        .groupBy("row_key")
        .agg(
            F.count_distinct("first_word").alias("n_overlaps"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.min("item_id").alias("item_id"),
        )
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlap between a document and the benchmark.

    Output columns are ``row_key``, ``first_word``, ``last_word``, ``item_id`` and
    ``substitutions``. Word positions are zero-based. A window shared by several items is attributed
    to the smallest item ID. Items shorter than the window must match exactly and in full. Items
    shorter than a mask are too short to indicate leakage and never match.
    """
    seed_index = materialize(_build_seed_index(benchmark, config))
    candidates = lookup_join_materialized(
        _find_candidate_seeds(docs, seed_index, config), seed_index, ["seed"]
    )

    first_word = F.col("place") - F.col("shift")
    window_size = F.size("window")
    context_offset = F.greatest(first_word - F.col("context_start"), F.lit(0))
    doc_window = F.slice("context", context_offset + 1, window_size)
    mismatches = F.zip_with(
        doc_window, "window", lambda actual, expected: actual != expected
    )
    max_substitutions = F.when(
        window_size == config.window, config.substitutions
    ).otherwise(0)
    return (
        candidates.filter((first_word >= 0) & (F.size(doc_window) == window_size))
        .withColumn("substitutions", F.size(F.array_remove(mismatches, False)))
        .filter(F.col("substitutions") <= max_substitutions)
        .select(
            "row_key",
            first_word.cast("long").alias("first_word"),
            (first_word + window_size - 1).cast("long").alias("last_word"),
            "item_id",
            "substitutions",
        )
        .distinct()
    )


def _word_hashes() -> Column:
    words = F.array_remove(F.split(F.lower("text"), _SEPARATORS), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _explode_seed_hashes(
    hashes_col: str, start_col: str, config: OverlapConfig
) -> Column:
    """Emit one row per mask with the seed hash of the words starting at ``start_col``."""
    seeds = (
        F.xxhash64(
            F.lit(mask_id),
            *(F.get(hashes_col, F.col(start_col) + offset) for offset in offsets),
        )
        for mask_id, offsets in enumerate(config.offsets)
    )
    return F.explode(F.array(*seeds)).alias("seed")


def _build_seed_index(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Index each distinct benchmark ``window`` by the ``seed`` hashes at every ``shift``."""
    items = benchmark.select("item_id", _word_hashes().alias("hashes"))
    last_start = F.greatest(F.size("hashes") - config.window, F.lit(0)) + 1
    return (
        items.filter(F.size("hashes") >= config.span)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.slice("hashes", "start", config.window).alias("window"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.size("window") - config.span))
        )
        .select("*", _explode_seed_hashes("window", "shift", config))
    )


def _find_candidate_seeds(
    docs: DataFrame, seed_index: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return document seeds that may be in the index, along with their surrounding context.

    A fixed-size broadcast bitmap filter rejects nearly all seeds map-side.
    """
    cell_index = F.shiftrightunsigned("seed", 64 - _FILTER_CELL_BITS)
    bit_mask = F.expr("shiftleft(1L, int(seed & 63))")
    bitmap = seed_index.groupBy(cell_index.alias("cell")).agg(
        F.bit_or(bit_mask).alias("bits")
    )

    max_shift = config.window - config.span
    context_start = F.greatest(F.col("place") - max_shift, F.lit(0))
    return (
        docs.select(row_key().alias("row_key"), _word_hashes().alias("hashes"))
        .select("*", F.posexplode_outer("hashes").alias("place", "hash"))
        .select("*", _explode_seed_hashes("hashes", "place", config))
        .join(
            F.broadcast(bitmap),
            (cell_index == F.col("cell")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        )
        .select(
            "row_key",
            "seed",
            "place",
            context_start.alias("context_start"),
            F.slice("hashes", context_start + 1, config.window + max_shift).alias(
                "context"
            ),
        )
    )
