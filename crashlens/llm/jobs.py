"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import flag_contaminated
from crashlens.llm.html_extraction import extract_main_text, fit_extractor
from crashlens.llm.language_id import fit_language_model, identify_languages
from crashlens.llm.licenses import scan_licenses
from crashlens.llm.lm_scoring import load_piece_model, score_documents
from crashlens.llm.mixing import cycled_weights, mix_sources
from crashlens.llm.near_duplicates import find_near_duplicates
from crashlens.llm.quality_classifier import fit_quality_model
from crashlens.llm.quality_rules import apply_quality_rules
from crashlens.llm.text import in_fold
from crashlens.llm.toxicity import fit_toxicity_model
from crashlens.sources.tables import table_path

PIECES_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a 1.5x corpus budget and at most 2 epochs each."""
    return mix_sources(docs, cycled_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return standard_mix(docs).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "document.source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of 4 folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    return _with_held_out_flag(
        identify_languages(docs, fit_language_model(docs.filter(~held_out))), held_out
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_extractor(pages))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, diversity and similarity to its language."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("n_matches", F.size("matches").cast("long")).drop(
        "matches"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one of 5 folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return _with_held_out_flag(
        fit_toxicity_model(docs, labels).classify(docs), held_out
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark text and locate the overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out one of 3 folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return _with_held_out_flag(fit_quality_model(docs, labels).classify(docs), held_out)


def likelihood_scores(
    spark: SparkSession, data_dir: str, pieces_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, holding out one of 7 folds from training.

    ``pieces_path`` is a SentencePiece file and defaults to ``PIECES_FILE`` in ``$TOKENIZER_DIR``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = load_piece_model(
        pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    )
    return _with_held_out_flag(score_documents(docs, model, ~held_out), held_out)


def _with_held_out_flag(result: DataFrame, held_out: Column) -> DataFrame:
    return result.select("doc_id", held_out.alias("held_out"), *result.columns[1:])
