"""Language-model scoring of documents: subword lattice likelihood and a word unigram baseline.

Pieces never span whitespace, so a document's marginal probability is the product of its word
probabilities and the end-of-text probability. Each distinct word's lattice is therefore evaluated
only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import (
    TokenizedTexts,
    iter_text_chunks,
    hash_strings,
    to_list_array,
    apply_text_udf,
    sanitize_text,
)
from crashlens.llm.lattice import END, Lattice, PieceModel
from crashlens.runtime import materialize

# Maximum number of words sent to every task. Each remaining word accounts for under a millionth of
# all tokens, so the rare-word join has no hot key.
FREQUENT_WORDS = 2**20

_COUNTING_CHUNK_BYTES = 16 * 2**20
_PRIOR_PIECES = 10_000
_SUMS = ("n_known", "log_counts", "log_probability")


@dataclass(frozen=True)
class CorpusModel:
    """Piece model and word statistics fitted on the training documents.

    ``words`` holds every ``word`` in the corpus with its training count, ``n_train``, and its total
    count, ``n_all``. ``n_tokens`` and ``n_distinct`` include the training end-of-text tokens.
    """

    pieces: PieceModel
    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    n_all_words: int


def load_piece_model(path: str) -> PieceModel:
    """Load the vocabulary and scores from a SentencePiece model file.

    A unigram model stores log-probabilities, which are used as is. A BPE model stores integer merge
    ranks, which are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, np.rint(scores)):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in ids]
    return PieceModel.from_scores(dict(zip(pieces, scores)))


def score_documents(
    docs: DataFrame,
    piece_model: PieceModel,
    is_training: Column | None = None,
    em_steps: int = 1,
) -> DataFrame:
    """Return ``doc_id``, token counts and two log10 probabilities for each row's full text.

    Tokens are the words, with A-Z lower-cased, plus one end-of-text token. ``base_score`` comes
    from a word unigram model with add-one smoothing, and ``n_known`` counts its in-vocabulary
    tokens. ``score`` marginalizes over all segmentations under ``piece_model``, after ``em_steps``
    expectation-maximization steps have updated its probabilities; its vocabulary stays fixed. Both
    models are trained on the rows where ``is_training`` is true (all rows by default).

    Null text is treated as empty and has only the end-of-text token. Duplicate rows are each
    counted and get identical results. With no training rows, ``base_score`` is 0 and the pieces
    keep their initial scores. Other columns are ignored, and empty input produces an empty result.
    """
    training_flag = F.lit(True) if is_training is None else is_training.eqNullSafe(True)
    texts = docs.select("doc_id", "text", training_flag.alias("is_training"))
    model = _fit_corpus_model(texts, piece_model, em_steps)
    sums = _sum_over_words(texts, materialize(_build_lexicon(model)), model.n_all_words)

    n_tokens = F.col("n_words") + 1
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    end_log_prob = float(model.pieces.log_probabilities[END]) / math.log(10)
    return sums.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known").cast("long") + int(model.n_texts > 0)).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") + math.log10(model.n_texts + 1) - n_tokens * log_total
        ).alias("base_score"),
        (F.col("log_probability") + end_log_prob).alias("score"),
    )


def _fit_corpus_model(
    texts: DataFrame, piece_model: PieceModel, em_steps: int
) -> CorpusModel:
    word_counts = materialize(
        texts.select(sanitize_text(F.col("text")).alias("text"), "is_training")
        .mapInArrow(_count_words, "word string, n_train long, n_all long")
        .groupBy("word")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))
    )
    n_texts = texts.filter("is_training").count()
    is_known = F.col("n_train") > 0
    totals = word_counts.agg(
        F.sum("n_train"), F.count_if(is_known), F.sum("n_all")
    ).first()
    n_train, n_distinct, n_all = (total or 0 for total in totals)
    fitted_model = piece_model
    for _ in range(em_steps):
        counts = _expected_counts(word_counts.filter(is_known), fitted_model)
        counts[END] = n_texts
        fitted_model = piece_model.reweighted(counts, _PRIOR_PIECES)
    n_distinct += n_texts > 0
    return CorpusModel(
        fitted_model, word_counts, n_texts, n_train + n_texts, n_distinct, n_all
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_training in (True, False):
            texts = batch["text"].filter(pc.equal(batch["is_training"], is_training))
            for chunk in iter_text_chunks(texts, _COUNTING_CHUNK_BYTES):
                words = TokenizedTexts.split(pc.ascii_lower(chunk))
                counts = np.bincount(words.ids)
                columns = [words.vocabulary, counts * is_training, counts]
                yield pa.record_batch(columns, ["word", "n_train", "n_all"])


def _expected_counts(word_counts: DataFrame, piece_model: PieceModel) -> np.ndarray:
    """Compute expected piece counts over all training words. Each task emits one sum per piece."""
    n_pieces = len(piece_model.log_probabilities)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_pieces)
        for batch in batches:
            weights = batch["n_train"].to_numpy()
            for chunk in iter_text_chunks(batch["word"]):
                chunk_weights, weights = np.split(weights, [len(chunk)])
                counts += Lattice(piece_model, chunk).expected_counts(chunk_weights)
        used_ids = np.flatnonzero(counts)
        yield pa.record_batch({"piece": used_ids, "n": counts[used_ids]})

    partial_counts = word_counts.select("word", "n_train").mapInArrow(
        count_pieces, "piece long, n double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["piece"].to_numpy(), totals["n"].to_numpy(), n_pieces)


def _build_lexicon(model: CorpusModel) -> DataFrame:
    """Build a lookup table of each word's contribution to ``_SUMS``, keyed by its 64-bit hash."""
    piece_model = model.pieces

    def score_words(words: pa.Array) -> list[np.ndarray]:
        log_probs = Lattice(piece_model, words).log_probabilities()
        return [hash_strings(words).view(np.int64), log_probs / math.log(10)]

    word_scores = apply_text_udf(
        F.col("word"), score_words, "hash long, log_probability double"
    )
    return model.words.withColumn("spelt", word_scores).select(
        "spelt.*",
        (F.col("n_train") > 0).cast("double").alias("n_known"),
        F.log10(F.col("n_train") + 1).alias("log_counts"),
        "n_all",
    )


def _sum_over_words(
    texts: DataFrame, lexicon: DataFrame, n_all_words: int
) -> DataFrame:
    """Sum lexicon values per row. Frequent words use a map-side lookup; only rare ones shuffle."""
    is_frequent = F.col("n_all") > n_all_words // FREQUENT_WORDS
    frequent = (
        lexicon.filter(is_frequent).select("hash", *_SUMS).toArrow().sort_by("hash")
    )
    frequent_hashes, *values = (column.to_numpy() for column in frequent.columns)

    def sum_frequent_words(chunk: pa.Array) -> list:
        words = TokenizedTexts.split(pc.ascii_lower(chunk))
        vocab_hashes = hash_strings(words.vocabulary).view(np.int64)
        positions = np.searchsorted(frequent_hashes, vocab_hashes)
        vocab_hits = positions < len(frequent_hashes)
        vocab_hits[vocab_hits] = (
            frequent_hashes[positions[vocab_hits]] == vocab_hashes[vocab_hits]
        )
        is_hit = vocab_hits[words.ids]
        text_indices = words.owners()
        hit_text_indices = text_indices[is_hit]
        hit_positions = positions[words.ids[is_hit]]
        sums = [
            np.bincount(hit_text_indices, value[hit_positions], len(chunk))
            for value in values
        ]
        n_rare = np.bincount(text_indices[~is_hit], minlength=len(chunk))
        return [
            words.lengths,
            to_list_array(n_rare, vocab_hashes[words.ids[~is_hit]]),
            *sums,
        ]

    schema = ", ".join(
        ["n_words long", "rare array<long>", *(f"{name} double" for name in _SUMS)]
    )
    frequent_sums = texts.select(
        "doc_id",
        apply_text_udf(F.col("text"), sum_frequent_words, schema).alias("read"),
    )
    row_id = F.monotonically_increasing_id().alias("row")
    rows = materialize(frequent_sums.select(row_id, "doc_id", "read.*"))
    rare_sums = (
        rows.select("row", F.explode("rare").alias("hash"))
        .join(lexicon.filter(~is_frequent), "hash")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUMS))
    )
    totals = {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUMS}
    return rows.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
