"""A Gini decision tree on polynomial terms."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.literals import array_literal, map_literal
from crashlens.models.encoding import FeatureEncoding, InputFeature, level_position
from crashlens.models.persistence import load_document, save_document
from crashlens.models.polynomial import Term
from crashlens.models.settings import DEFAULTS, Settings
from crashlens.models.term_layout import Shape, TermLayout
from crashlens.operators.counting import sum_by_level
from crashlens.operators.evaluation import apply_threshold
from crashlens.runtime import collect_bounded, materialize, compute_num_tasks

ROOT_ID = 1

# Numeric features are times of day, so each has at most 1,440 distinct values.
MAX_NUMERIC_VALUES = 100_000

# Minimum and maximum values per task. MLlib stores one integer per cell and term, so the maximum
# corresponds to 128 MB.
_VALUES_PER_TASK = (4_000_000, 32_000_000)


class Split(NamedTuple):
    """A split rule: rows go left if the term is at most the threshold, and right otherwise."""

    term: Term
    threshold: float


class Node(NamedTuple):
    """Counts and total weights of the training rows that reach a node."""

    rows: int
    injury_rows: int
    weight: float
    injury_weight: float

    @property
    def probability(self) -> float:
        """The weighted fraction of rows with label 1."""
        return self.injury_weight / self.weight

    @property
    def prediction(self) -> int:
        """The weighted majority label, or 0 on a tie."""
        return int(self.probability > 0.5)

    @property
    def impurity_mass(self) -> float:
        """The Gini impurity multiplied by the node's weight."""
        return 2 * self.injury_weight * (1 - self.probability)


@dataclass(frozen=True)
class Tree:
    """A fitted tree with nodes keyed by id. The root is 1, and node k splits into 2k and 2k + 1."""

    nodes: Mapping[int, Node]
    splits: Mapping[int, Split]
    encoding: FeatureEncoding
    settings: Settings

    @property
    def leaves(self) -> list[int]:
        """The ids of the leaf nodes."""
        return [node_id for node_id in self.nodes if node_id not in self.splits]

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's ``leaf``, and that leaf's ``probability`` and ``prediction``."""
        probabilities = {leaf: self.nodes[leaf].probability for leaf in self.leaves}
        probability_map = map_literal(probabilities, "int", "double")
        scored_df = _with_leaf(df, self.splits).withColumn(
            "probability",
            F.coalesce(F.try_element_at(probability_map, "leaf"), F.lit(0.0)),
        )
        return apply_threshold(scored_df, 0.5)

    def truncated(self, max_depth: int) -> Tree:
        """Return a copy pruned to ``max_depth``.

        This is equivalent to refitting at that depth, since splits are chosen top down.
        """
        splits = {
            node_id: split
            for node_id, split in self.splits.items()
            if node_id < 2**max_depth
        }
        for node_id in sorted(splits, reverse=True):
            left, right = 2 * node_id, 2 * node_id + 1
            are_leaves = left not in splits and right not in splits
            if (
                are_leaves
                and self.nodes[left].prediction == self.nodes[right].prediction
            ):
                del splits[node_id]
        nodes = {
            i: node
            for i, node in self.nodes.items()
            if i == ROOT_ID or i // 2 in splits
        }
        return Tree(
            nodes, splits, self.encoding, replace(self.settings, max_depth=max_depth)
        )

    def worth_by_column(self) -> dict[str, list[float]]:
        """List impurity gains by column, dividing each split's gain equally among its columns."""
        gains_by_column = {}
        for node_id, split in self.splits.items():
            left = self.nodes[2 * node_id]
            right = self.nodes[2 * node_id + 1]
            gain = (
                self.nodes[node_id].impurity_mass
                - left.impurity_mass
                - right.impurity_mass
            )
            columns = {factor.column for factor in split.term}
            for column in columns:
                gains_by_column.setdefault(column, []).append(gain / len(columns))
        return gains_by_column

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the tree with its encoding and settings, overwriting any existing tree."""
        save_document(spark, folder, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Tree:
        """Load the latest tree saved in ``folder``."""
        saved = load_document(spark, folder)
        nodes = {
            int(node_id): Node(*counts) for node_id, counts in saved["nodes"].items()
        }
        splits = {
            int(node_id): Split(
                tuple(InputFeature(*factor) for factor in term), threshold
            )
            for node_id, (term, threshold) in saved["splits"].items()
        }
        return cls(
            nodes,
            splits,
            FeatureEncoding(**saved["encoding"]),
            Settings(**saved["settings"]),
        )


def _with_leaf(df: DataFrame, splits: Mapping[int, Split]) -> DataFrame:
    """Add ``leaf`` by evaluating the tree as one nested SQL conditional on indexed levels.

    A term has at most one numeric factor, so it exceeds its threshold when all of its levels match
    and that factor, if any, exceeds the threshold.
    """
    used_factors = sorted(
        {factor for split in splits.values() for factor in split.term}
    )
    levels = defaultdict(list)
    for column, level in used_factors:
        if level is not None:
            levels[column].append(level)

    def build_node_sql(node_id: int) -> str:
        if node_id not in splits:
            return str(node_id)
        condition = " AND ".join(
            (
                f"`{column}` > {splits[node_id].threshold!r}D"
                if level is None
                else f"`_at_{column}` = {levels[column].index(level) + 1}"
            )
            for column, level in splits[node_id].term
        )
        return f"if({condition}, {build_node_sql(2 * node_id + 1)}, {build_node_sql(2 * node_id)})"

    positions = {
        f"_at_{column}": level_position(column, levels[column]) for column in levels
    }
    return (
        df.withColumns(positions)
        .withColumn("leaf", F.expr(build_node_sql(ROOT_ID)))
        .drop(*positions)
    )


def fit_tree(
    cells: DataFrame,
    encoding: FeatureEncoding,
    settings: Settings = DEFAULTS,
    weighted: bool = False,
) -> Tree:
    """Fit a tree to cells, each representing ``count`` rows with one 0/1 ``label`` and ``weight``.

    Splits depend only on a value's bin, so numeric features are binned first and the cells are
    re-aggregated. This bounds MLlib's input size by levels times bins, regardless of the row
    count. Numeric features must be non-negative.
    """
    cuts = _cut_points(cells, encoding.numeric, settings.max_bins)
    cell_weight = F.col("count") * (F.col("weight") if weighted else 1.0)
    cells = cells.withColumn("mass", cell_weight)
    binned_df = materialize(
        cells.withColumns({column: _bin_index(column, cuts[column]) for column in cuts})
        .groupBy(*encoding.columns, "label")
        .agg(F.sum("mass").alias("mass"))
    )
    layout = TermLayout(
        binned_df, encoding, settings.degree, partial(_is_nonredundant_shape, encoding)
    )
    candidates = [
        tuple(encoding.inputs[position] for position in term) for term in layout.terms
    ]
    splits = {}
    if candidates and (num_cells := binned_df.count()) > 1:
        num_partitions = compute_num_tasks(
            cells.sparkSession, num_cells * len(candidates), *_VALUES_PER_TASK
        )
        keys = [*encoding.columns, "label"]
        sorted_df = binned_df.repartition(num_partitions, *keys).sortWithinPartitions(
            *keys
        )
        train_df = materialize(_examples(layout.expand(sorted_df), candidates))
        # MLlib picks thresholds from a sample of maxBins**2 rows. Raise maxBins so the sample
        # covers all cells and every cut point is found regardless of partitioning.
        effective_max_bins = max(settings.max_bins, math.isqrt(num_cells) + 1)
        model = DecisionTreeClassifier(
            weightCol="mass",
            maxDepth=settings.max_depth,
            maxBins=effective_max_bins,
            seed=settings.seed,
        ).fit(train_df)
        splits = _read_splits(model._java_obj.rootNode(), candidates, cuts)
    return Tree(_count_nodes(cells, splits), splits, encoding, settings)


def _is_nonredundant_shape(encoding: FeatureEncoding, shape: Shape) -> bool:
    """Return whether terms of this shape can split rows in a way that no simpler term can.

    The product of two indicators of one column is 0 or duplicates one of them. A product of time
    inputs increases with the time of day, so splitting on it is the same as splitting on just one.
    """
    return len(
        {column if column in encoding.levels else None for column in shape}
    ) == len(shape)


def _cut_points(
    cells: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Return up to ``max_bins - 1`` midpoints per column that give roughly equal-frequency bins."""
    if not columns:
        return {}
    histogram_df = sum_by_level(cells, columns, ["count"])
    histogram = collect_bounded(
        histogram_df, MAX_NUMERIC_VALUES, "values of numeric features"
    )
    cuts = {}
    for column in columns:
        pairs = sorted(
            (float(level), count) for name, level, count in histogram if name == column
        )
        values, counts = np.array(pairs).reshape(-1, 2).T
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > max_bins:
            quantiles = np.arange(1, max_bins) * counts.sum() / max_bins
            cut_indices = np.searchsorted(counts.cumsum(), quantiles).clip(
                max=len(midpoints) - 1
            )
            midpoints = midpoints[np.unique(cut_indices)]
        cuts[column] = midpoints.tolist()
    return cuts


def _bin_index(column: str, cuts: Sequence[float]) -> Column:
    cuts_below = F.filter(
        array_literal(list(cuts), "array<double>"), lambda cut: cut < F.col(column)
    )
    return F.array_size(cuts_below)


def _examples(expanded_df: DataFrame, candidates: Sequence[Term]) -> DataFrame:
    """Build MLlib's training data, marking indicator products binary to skip threshold search."""
    attributes = defaultdict(list)
    for index, term in enumerate(candidates):
        attributes["binary" if _get_numeric_column(term) is None else "numeric"].append(
            {"idx": index}
        )
    feature_metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(candidates)}}
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return expanded_df.select(
        F.col("terms").alias("features", metadata=feature_metadata),
        F.col("label").alias("label", metadata=label_metadata),
        "mass",
    )


def _get_numeric_column(term: Term) -> str | None:
    return next((column for column, level in term if level is None), None)


def _read_splits(
    java_node,
    terms: Sequence[Term],
    cuts: Mapping[str, Sequence[float]],
    node_id: int = ROOT_ID,
) -> dict[int, Split]:
    """Extract the splits of an MLlib subtree, converting thresholds to the original units."""
    if java_node.numDescendants() == 0:
        return {}
    java_split = java_node.split()
    left = java_node.leftChild()
    right = java_node.rightChild()
    term = terms[java_split.featureIndex()]
    if (numeric_col := _get_numeric_column(term)) is not None:
        threshold = cuts[numeric_col][math.floor(java_split.threshold())]
    else:
        threshold = 0.5
        if java_split.leftCategories()[0] == 1:
            left, right = right, left
    return {
        node_id: Split(term, threshold),
        **_read_splits(left, terms, cuts, 2 * node_id),
        **_read_splits(right, terms, cuts, 2 * node_id + 1),
    }


def _count_nodes(cells: DataFrame, splits: Mapping[int, Split]) -> dict[int, Node]:
    count = F.col("count")
    cell_weight = F.col("mass")
    label = F.col("label")
    agg_exprs = map(F.sum, (count, count * label, cell_weight, cell_weight * label))
    leaf_totals_df = _with_leaf(cells, splits).groupBy("leaf").agg(*agg_exprs)
    nodes = {}
    for node_id, *sums in sorted(
        collect_bounded(leaf_totals_df, len(splits) + 1, "leaves")
    ):
        while node_id >= ROOT_ID:
            nodes[node_id] = Node(
                *map(operator.add, sums, nodes.get(node_id, (0, 0, 0.0, 0.0)))
            )
            node_id //= 2
    return dict(sorted(nodes.items()))
