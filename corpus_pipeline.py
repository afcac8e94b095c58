"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. ``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark``
tables. See each operator for how it handles null, empty and duplicate rows. An empty corpus
produces an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.decontamination import drop_contaminated
from crashlens.llm.jobs import read_corpus_table, standard_mix
from crashlens.llm.mixing import repeat_documents
from crashlens.llm.near_duplicates import drop_near_duplicates
from crashlens.llm.quality_classifier import drop_low_quality, fit_quality_model
from crashlens.llm.toxicity import drop_toxic, fit_toxicity_model
from crashlens.runtime import get_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity_model(*_load_labelled_corpus(spark, sf_dir)))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled corpus and drop low-quality documents."""
    return drop_low_quality(
        docs, fit_quality_model(*_load_labelled_corpus(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, indexed by ``repetition``."""
    return repeat_documents(standard_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is checkpointed as Parquet under ``folder``, so losing an executor only
    recomputes part of one stage. ``folder`` defaults to a new directory in shared scratch storage.
    """
    folder = folder or get_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _load_labelled_corpus(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw documents and labels for training; labels refer to the unfiltered corpus."""
    return read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(
        spark, sf_dir, "labels"
    )
