"""Near-duplicate clustering using MinHash LSH with tensored banding and exact Jaccard verification.

1. Collapse texts with identical shingle sets into one node, so exact duplicates add no more work.
2. Treat nodes that share an LSH bucket as candidates. Pair each only with its bucket's pivot, the
   node with the fewest shingles.
3. Compare each node with the pivots it collides with most often and the other nodes assigned to
   them. This connects even a very large cluster of near-duplicates in linear time.
4. Where a bucket still spans several components, use an exact prefix filter to find nodes that
   could match, and compare those in tiles of bounded size. No candidate is missed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import apply_text_udf, sanitize_text
from crashlens.llm.components import (
    STAR_SCHEMA,
    connected_components,
    compute_star_edges,
    with_component_root,
)
from crashlens.llm.minhash import SKETCH_SCHEMA, MinHashConfig
from crashlens.llm.text import join_document_results, row_key
from crashlens.operators.joins import lookup_join_materialized, lookup_join
from crashlens.operators.ranking import top_k_per_group
from crashlens.runtime import materialize

# Approximate shingles per block. Short texts have a minimum cost, which also bounds the row count.
BLOCK_SHINGLES = 2**18
_LEAST_LOAD = 2**10

# These only affect how the work is split between steps 3 and 4.
_PIVOTS_PER_NODE = 2
_LEAST_MEETINGS = 4


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are compared by their distinct word shingles, with A-Z lower-cased; a text shorter than
    one shingle counts as a single shingle. ``component_id`` is the smallest id in the row's
    connected component, and ``kept`` is true if that is the row's own id.

    Null text or text without words matches nothing. Rows are handled individually, even with
    duplicate ids. ``component_id`` is null only if all ids in the component are null. Texts are not
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    doc_id = F.col("row_key.doc_id")
    component_id = F.col("keeper.doc_id")
    return _assign_canonical_rows(docs, config).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated to one.
    """
    keep_flags = (
        _assign_canonical_rows(docs, config)
        .groupBy("row_key", (F.col("row_key") == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    flagged = join_document_results(docs, keep_flags.drop("count"))
    deduplicated = flagged.filter("stays").dropDuplicates(["row_key"])
    return (
        flagged.filter(F.col("stays").isNull())
        .unionByName(deduplicated)
        .select("document.*")
    )


def _assign_canonical_rows(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles`` and canonical row key (``keeper``)."""
    sketch = apply_text_udf(F.col("text"), config.sketch, SKETCH_SCHEMA)
    sketched = docs.select(row_key().alias("row_key"), sketch.alias("sketch"))
    sketches = materialize(sketched.select("row_key", "sketch.*"))
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            _min_row_key().alias("row_key"),
            F.first("halves").alias("halves"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    clustered = _with_component(
        nodes.drop("halves"), _find_duplicate_components(docs, nodes, config)
    )
    clusters = (
        clustered.groupBy("component")
        .agg(_min_row_key().alias("keeper"), F.sum("copies").alias("members"))
        .filter(F.col("members") > 1)
    )
    duplicates = lookup_join(clustered, clusters, ["component"]).dropna(
        subset="members"
    )
    rows = sketches.drop("halves")
    return lookup_join(
        rows, duplicates.select("fingerprint", "keeper"), ["fingerprint"]
    ).select("row_key", "n_shingles", F.coalesce("keeper", "row_key").alias("keeper"))


def _min_row_key() -> Column:
    return F.min_by("row_key", F.struct(F.isnull("row_key.doc_id"), "row_key"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    candidates = materialize(_find_candidate_pairs(nodes, config.halves))
    endpoints = candidates.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_nodes = nodes.select("node", "row_key", "n_shingles").join(
        endpoints, "node"
    )
    texts = materialize(
        join_document_results(docs.select("doc_id", "text"), candidate_nodes)
        .filter(F.col("node").isNotNull())
        .select(
            "node", "n_shingles", sanitize_text(F.col("document.text")).alias("text")
        )
        .dropDuplicates(["node"])
    )
    components = connected_components(
        _verify_candidates(_build_pivot_tiles(candidates), texts, config)
    )

    unresolved = _find_unresolved_texts(candidates, texts, components)
    postings = materialize(_build_candidate_postings(unresolved, config))
    if postings.isEmpty():
        return components
    return connected_components(
        components.union(
            _verify_candidates(_build_block_tiles(postings), texts, config)
        )
    )


def _find_candidate_pairs(nodes: DataFrame, n_half_keys: int) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of each of its buckets and count their collisions."""
    # An LSH key can collide only if both its halves do, so most nodes need no key at all.
    singleton_masks = (
        nodes.select("node", F.posexplode("halves").alias("number", "half"))
        .groupBy("half")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("number").alias("number"),
        )
        .filter(F.col("n") == 1)
        .groupBy("node")
        .agg(F.expr("bit_or(shiftleft(1L, number))").alias("lonely"))
    )

    def get_shared_keys(offset: int) -> Column:
        half_keys = F.slice("halves", offset + 1, n_half_keys)
        return F.filter(
            half_keys, lambda _, i: F.getbit(F.zeroifnull("lonely"), offset + i) == 0
        )

    shared_keys = materialize(
        nodes.join(singleton_masks, "node", "left")
        .select(
            "node",
            "n_shingles",
            get_shared_keys(0).alias("lefts"),
            get_shared_keys(n_half_keys).alias("rights"),
        )
        .filter((F.size("lefts") > 0) & (F.size("rights") > 0))
    )
    bucket_members = (
        shared_keys.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", "n_shingles", F.xxhash64("left", "right").alias("bucket"))
    )
    size_then_hash = F.shiftleft("n_shingles", 32) + F.hash("node")
    pivots = (
        bucket_members.groupBy("bucket")
        .agg(F.min_by("node", size_then_hash).alias("pivot"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    return (
        lookup_join(bucket_members, pivots.drop("n"), ["bucket"])
        .filter(F.col("node") != F.col("pivot"))
        .groupBy("node", "n_shingles", "pivot")
        .agg(F.count("*").alias("meetings"))
    )


def _node_cost() -> Column:
    """Return the block capacity a node uses: its shingle count, but at least ``_LEAST_LOAD``."""
    return F.greatest("n_shingles", F.lit(_LEAST_LOAD))


def _blocks(cost: Column) -> Column:
    return F.ceil(cost / BLOCK_SHINGLES)


def _build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Hash-partition each pivot's nodes into tiles sized by cost, adding the pivot to each tile."""
    likely_pairs = candidates.filter(F.col("meetings") >= _LEAST_MEETINGS)
    top_pairs = top_k_per_group(
        likely_pairs, ["node"], [F.desc("meetings"), "pivot"], _PIVOTS_PER_NODE
    )
    tile_counts = top_pairs.groupBy("pivot").agg(
        _blocks(F.sum(_node_cost())).alias("slices")
    )
    tile = F.struct("pivot", F.pmod(F.xxhash64("pivot", "node"), "slices"))
    return (
        lookup_join(top_pairs, tile_counts, ["pivot"])
        .select(tile.alias("tile"), F.explode(F.array("node", "pivot")).alias("node"))
        .distinct()
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Find matches within each tile by exact Jaccard, reduced to at most one edge per node."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        left, right = config.links(tile["text"].combine_chunks())
        return compute_star_edges(nodes[left], nodes[right])

    # Never broadcast texts. The pivot of a very large cluster is in many tiles, so it is a hot key.
    tile_texts = lookup_join_materialized(
        materialize(tiles), texts.select("node", "text"), ["node"], limit_bytes=0
    )
    # Materialize so that each task does not hold a second Python worker for the next step.
    return materialize(
        tile_texts.groupBy("tile").applyInArrow(verify_tile, STAR_SCHEMA)
    )


def _find_unresolved_texts(
    candidates: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the texts, with their ``component``, whose component shares a bucket with another."""
    pairs = with_component_root(
        candidates.select("node", "pivot"), components, "node", "node"
    )
    cross_pairs = with_component_root(pairs, components, "pivot", "pivot").filter(
        F.col("node") != F.col("pivot")
    )
    unresolved = cross_pairs.select(
        F.explode(F.array("node", "pivot")).alias("component")
    ).distinct()
    labelled = with_component_root(texts, components, "node", "component")
    flagged = lookup_join(
        labelled, unresolved.withColumn("touches", F.lit(True)), ["component"]
    )
    return flagged.filter("touches").drop("touches")


def _build_candidate_postings(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Build a prefix-filtered inverted index of ``shingle`` and ``node`` postings.

    Matching nodes in different components share at least one indexed shingle. Only shingles that
    occur in several components are considered, ordered by ascending document frequency. ``room``
    is the length of the suffix starting at a shingle, so its value at the first common shingle of
    two sets is an upper bound on their overlap. Widely quoted passages sort last, where that bound
    is too low to match.
    """
    percent = config.percent
    size = F.col("n_shingles")
    shingle_sets = apply_text_udf(
        F.col("text"), config.shingle_lists, "shingles array<long>"
    )
    node_cols = ["node", "component", "n_shingles"]
    postings = texts.select(*node_cols, shingle_sets.alias("set")).select(
        *node_cols, F.explode("set.shingles").alias("shingle")
    )
    doc_freqs = _find_cross_component_shingles(postings, F.count("*").alias("holders"))
    prefix_length = F.greatest(
        F.size("ranked") - F.ceil(size * percent / 100) + 1, F.lit(0)
    )
    prefixes = materialize(
        lookup_join(postings, doc_freqs, ["shingle"])
        .dropna(subset="holders")
        .groupBy(*node_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
        )
        .select(
            *node_cols,
            F.size("ranked").cast("long").alias("n_crossing"),
            F.posexplode(F.slice("ranked.shingle", 1, prefix_length)).alias(
                "place", "shingle"
            ),
        )
        .select(
            *node_cols, "shingle", (F.col("n_crossing") - F.col("place")).alias("room")
        )
    )
    min_sizes = _find_cross_component_shingles(prefixes, F.min(size).alias("smallest"))
    can_match = F.col("room") * (100 + percent) >= percent * (size + F.col("smallest"))
    return (
        lookup_join(prefixes, min_sizes, ["shingle"])
        .filter(can_match)
        .select(*node_cols, "shingle")
    )


def _find_cross_component_shingles(postings: DataFrame, agg_expr: Column) -> DataFrame:
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    return (
        postings.groupBy("shingle")
        .agg(agg_expr, spans_components)
        .filter("crosses")
        .drop("crosses")
    )


def _build_block_tiles(postings: DataFrame) -> DataFrame:
    """Build tiles covering every cross-component pair of nodes that share an indexed shingle.

    Nodes connected by postings form an ``area``, which is hash-partitioned into blocks. A tile is a
    pair of blocks. The area's largest component gets dedicated blocks, which do not need to be
    compared with each other.
    """
    hubs = _find_cross_component_shingles(postings, F.min("node").alias("hub"))
    hub_edges = materialize(
        lookup_join(postings, hubs, ["shingle"])
        .dropna(subset="hub")
        .drop("shingle")
        .distinct()
    )
    areas = connected_components(hub_edges.select("node", "hub"))
    members = with_component_root(
        hub_edges.drop("hub").distinct(), areas, "node", "area"
    )
    block_counts = (
        members.groupBy("area", "component")
        .agg(F.sum(_node_cost()).alias("load"))
        .groupBy("area")
        .agg(
            F.max_by("component", "load").alias("largest"),
            _blocks(F.max("load")).alias("inner"),
            _blocks(F.sum("load") - F.max("load")).alias("outer"),
        )
    )
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tile = F.struct("area", F.least("block", "other"), F.greatest("block", "other"))
    return (
        lookup_join(members, block_counts, ["area"])
        .select(
            "area", "node", block.alias("block"), F.explode(other_blocks).alias("other")
        )
        .filter(F.col("block") != F.col("other"))
        .select(tile.alias("tile"), "node")
    )
