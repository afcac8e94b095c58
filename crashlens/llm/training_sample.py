"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import map_literal
from crashlens.llm.batches import sanitize_text
from crashlens.runtime import collect_bounded, create_literal_df, materialize

MAX_LABELS = 1_000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes for a training sample.

    Texts are deduplicated and never truncated. Sampling is balanced across labels as far as the
    data allows, so rare labels are represented. The sample depends only on the texts and ``seed``.
    """

    rows: int = 8_000
    bytes: int = 32 * 2**20
    seed: int = 0


def sample_by_column(docs: DataFrame, label: Column, limits: SampleLimits) -> pa.Table:
    """Return a sample of ``text`` and ``label``, excluding rows where either is null."""
    return _collect_sample(
        docs, docs.select(*_text_keys(), label.alias("label")), limits
    )


def sample_by_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> pa.Table:
    """Sample ``text`` and ``label`` from documents with a 0 or 1 in ``labels[label_col]``.

    Conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    return _collect_sample(
        docs, docs.select("doc_id", *_text_keys()).join(doc_labels, "doc_id"), limits
    )


def _text_keys() -> tuple[Column, Column]:
    return F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("bytes")


def _collect_sample(
    docs: DataFrame, examples: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Sample on hashes and lengths first, so only the selected texts are shuffled and collected."""
    selected = _select_examples(examples, limits)
    hashes = pa.array([text_hash for text_hash, _ in selected], pa.int64())
    hashes_df = create_literal_df(
        docs.sparkSession, zip(hashes.to_pylist()), "text_hash bigint"
    )
    matched = (
        docs.select(_text_keys()[0], "text")
        .join(F.broadcast(hashes_df), "text_hash", "left_semi")
        .groupBy("text_hash")
        .agg(sanitize_text(F.min("text")).alias("text"))
        .toArrow()
    )
    texts = matched["text"].take(
        pc.index_in(hashes, matched["text_hash"].combine_chunks())
    )
    return pa.table({"text": texts, "label": [label for _, label in selected]})


def _select_examples(examples: DataFrame, limits: SampleLimits) -> list[tuple]:
    is_eligible = F.col("label").isNotNull() & (F.col("bytes") <= limits.bytes)
    examples = materialize(
        examples.filter(is_eligible).select("text_hash", "bytes", "label").distinct()
    )
    counts = dict(
        collect_bounded(examples.groupBy("label").count(), MAX_LABELS, "labels")
    )
    label_count = map_literal(counts, dict(examples.dtypes)["label"], "double")[
        F.col("label")
    ]
    uniform_hash = F.xxhash64(F.lit(limits.seed), "text_hash") / 2.0**64 + 0.5
    # Estimate each text's rank within its label to prune rows far beyond the limit map-side.
    approx_rank = uniform_hash * label_count
    candidates = examples.filter(approx_rank <= 2 * limits.rows + 100)
    ranked = candidates.orderBy(approx_rank, "text_hash", "label").limit(limits.rows)

    selected, remaining_bytes = [], limits.bytes
    for text_hash, n_bytes, label in ranked.collect():
        if n_bytes <= remaining_bytes:
            selected.append((text_hash, label))
            remaining_bytes -= n_bytes
    return selected
