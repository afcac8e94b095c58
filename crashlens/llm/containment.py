"""An exact set-containment join with prefix, length and positional filters.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
adapted to an overlap threshold that depends only on the template.
"""

from __future__ import annotations

from collections.abc import Sequence, Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import array_literal
from crashlens.runtime import collect_bounded, create_literal_df

# Caps the broadcast index size. Templates are configuration and do not grow with the corpus.
MAX_TEMPLATE_TOKENS = 500_000


def containment_join(
    df: DataFrame, templates: Sequence[Set[int]], min_percent: int
) -> DataFrame:
    """Join each row to every template for which it contains at least ``min_percent`` of the tokens.

    Token IDs are zero-based. The ``tokens`` column holds a row's distinct tokens; tokens absent
    from all templates cannot affect the result and must be filtered out beforehand. The output
    replaces ``tokens`` with ``template`` (an index into ``templates``) and ``containment``.
    """
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"The templates hold more than {MAX_TEMPLATE_TOKENS:,} tokens."
        )
    ranks = _rank_tokens_by_frequency(df, max(map(max, templates), default=-1) + 1)
    ranked_templates = [
        sorted(ranks[token] for token in template) for template in templates
    ]
    min_overlaps = [-(-min_percent * len(template) // 100) for template in templates]

    # Prefix filter: a row containing none of these tokens cannot reach the overlap threshold.
    prefixes = [
        (token, template_id, min_overlap)
        for template_id, (tokens, min_overlap) in enumerate(
            zip(ranked_templates, min_overlaps)
        )
        for token in tokens[: len(tokens) - min_overlap + 1]
    ]
    spark = df.sparkSession
    prefix_index = create_literal_df(
        spark, prefixes, "token int, template int, need int"
    )
    templates_df = create_literal_df(
        spark, enumerate(ranked_templates), "template int, wanted array<int>"
    )

    rank_lookup = array_literal(ranks, "array<int>")
    set_size = F.size("tokens")
    min_overlap = F.col("need")
    intersection = F.col("common")
    eligible_df = df.filter(set_size >= min(min_overlaps, default=1))
    ranked_tokens = F.sort_array(
        F.transform("tokens", lambda token: rank_lookup[token])
    )
    candidates = (
        eligible_df.withColumn("tokens", ranked_tokens)
        .select("*", F.posexplode("tokens").alias("place", "token"))
        .join(F.broadcast(prefix_index), "token")
        # Length and positional filter: enough tokens must remain, starting at the first shared one.
        .filter(set_size - F.col("place") >= min_overlap)
    )
    # Accept each pair only on its first shared token, so no deduplication is needed.
    return (
        candidates.join(F.broadcast(templates_df), "template")
        .withColumn("common", F.array_intersect("tokens", "wanted"))
        .filter(
            (F.size(intersection) >= min_overlap)
            & (F.array_min(intersection) == F.col("token"))
        )
        .select(
            *(name for name in df.columns if name != "tokens"),
            "template",
            (F.size(intersection) / F.size("wanted")).alias("containment"),
        )
    )


def _rank_tokens_by_frequency(df: DataFrame, n_tokens: int) -> list[int]:
    """Return each token's rank by ascending document frequency."""
    tokens = df.select(F.explode("tokens").alias("token"))
    doc_freqs = dict(
        collect_bounded(tokens.groupBy("token").count(), n_tokens, "template tokens")
    )
    sorted_tokens = sorted(range(n_tokens), key=lambda token: doc_freqs.get(token, 0))
    return sorted(range(n_tokens), key=sorted_tokens.__getitem__)
