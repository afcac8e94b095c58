"""Document quality filters based on histogram distance from a per-language reference.

Uses only built-in Spark expressions and never shuffles document text. The text is scanned twice:
for each language's common words and for per-document statistics. A third scan is needed if a long
word might be among the common words. Word n-grams are compared by hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import array_literal
from crashlens.llm.text import bind, words
from crashlens.operators.joins import lookup_join_materialized, lookup_join
from crashlens.operators.ranking import top_k_per_group
from crashlens.runtime import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Character classes: the five below, plus whitespace and lowercase or caseless letters.
SYMBOLS = r"#*$%&|<>"
_PUNCTUATION = r".,;:'\"()\-"
_CONTROL_SPACES = r"\x09-\x0D"
_OTHER = rf"[^{SYMBOLS}{_PUNCTUATION}{_CONTROL_SPACES}\p{{L}}\p{{M}}\p{{N}}]"
_MARKED_CLASSES = (SYMBOLS, r"\p{Lu}", r"\p{N}", _PUNCTUATION, _OTHER)

# Round proportions to thousandths to bound the size of the histogram used for the exact median.
_SHARE_STEPS = 1000

# Frequent words tend to fit within this length, while most distinct words are longer.
_SHORT_WORD_CHARS = 5

# By Zipf's law, the word of rank k has a frequency near 1 / (10 k); buckets should be far below it.
_BUCKETS_PER_COMMON_WORD = 64
_NO_BUCKET = -1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams of ``repeat_window`` words.
    ``max_char_distance`` and ``max_word_distance`` limit its histograms' distance from the
    reference, with a length-dependent allowance for sampling noise. The word distance check applies
    only to documents with at least ``min_words_to_compare`` words. A language needs at least
    ``min_reference_documents`` documents to get its own reference.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    common_words: int = 16
    max_char_distance: float = 0.18
    max_word_distance: float = 0.28
    min_words_to_compare: int = 50
    min_reference_documents: int = 10

    def __post_init__(self):
        if not 1 <= self.common_words <= 255:
            raise ValueError("common_words must be from 1 to 255.")


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    reference_docs: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, base counts, ``base_failed``, ``kept`` and both distances for each row.

    Each language's references are computed from all its ``reference_docs`` (default: ``docs``).
    The character reference is the median proportion of each class, which is robust to outliers.
    The word reference holds the counts of the ``common_words``, plus one bin for all other words.

    Null text is treated as empty, fails the base rules and has null distances. A document whose
    language is null or has no reference falls back to the corpus-wide character reference and gets
    a null ``word_distance``. A distance equal to its threshold passes. Text is never truncated,
    duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    reference_docs = docs if reference_docs is None else reference_docs
    common_words_df = materialize(common_words(reference_docs, rules.common_words))
    doc_stats = _compute_document_stats(docs, common_words_df, rules)
    reference_stats = (
        doc_stats
        if reference_docs is docs
        else _compute_document_stats(reference_docs, common_words_df, rules)
    )
    distances = {
        "char_distance": js_distance(F.col("classes"), F.col("char_reference")),
        "word_distance": js_distance(F.col("word_counts"), F.col("word_reference")),
    }
    distances_df = _with_references(doc_stats, reference_stats, rules).withColumns(
        distances
    )

    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    char_threshold = _distance_threshold(
        rules.max_char_distance, F.size("classes"), F.col("word_chars")
    )
    word_threshold = _distance_threshold(
        rules.max_word_distance, F.size("word_counts"), n_words
    )
    is_outlier = (F.col("char_distance") > char_threshold) | (
        (n_words >= rules.min_words_to_compare)
        & (F.col("word_distance") > word_threshold)
    )
    passes_rules = ~base_failed & ~is_outlier.eqNullSafe(True)
    return distances_df.select(
        "doc_id",
        *BASE_COUNTS,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        *distances,
    )


def common_words(docs: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most frequent alphabetic words per ``lang`` in the ``common`` column.

    Ties are broken by code point order. The result is exact but avoids shuffling most of the
    vocabulary: long words are first counted by hash bucket. A bucket's count is an upper bound for
    its words, so they are counted individually only if it reaches the ``count``-th short word's.
    """
    is_alphabetic = F.col("word").rlike(r"^[\p{L}\p{M}]+\z")
    # Sort on the regex: a filter would be pushed below the aggregation and run on every token.
    sort_order = [is_alphabetic.desc(), F.desc("count"), "word"]
    n_buckets = count * _BUCKETS_PER_COMMON_WORD
    is_short = F.col("bucket") == _NO_BUCKET

    short_word = F.when(is_short, F.col("word")).otherwise("").alias("word")
    tokens = _bucketed_words(docs.select("lang", "text"), n_buckets)
    totals = materialize(tokens.groupBy("lang", "bucket", short_word).count())
    top_short_words = materialize(
        top_k_per_group(totals.filter(is_short), ["lang"], sort_order, count)
    )
    cutoff_words = top_short_words.filter(is_alphabetic & (F.col("position") == count))
    candidate_buckets = materialize(
        _find_candidate_buckets(totals.filter(~is_short), cutoff_words)
    )

    word_counts = top_short_words.select("lang", "word", "count")
    if not candidate_buckets.isEmpty():
        word_counts = word_counts.unionByName(
            _count_long_words(docs, candidate_buckets, n_buckets)
        )
    ranked = top_k_per_group(word_counts, ["lang"], sort_order, count)
    entries = F.sort_array(
        F.collect_list(F.when(is_alphabetic, F.struct("position", "word")))
    )
    return ranked.groupBy("lang").agg(entries["word"].alias("common"))


def _bucketed_words(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Explode ``text`` into one row per ``word``, assigning long words a hash ``bucket``."""
    bucket = F.when(
        F.length("word") > _SHORT_WORD_CHARS, F.pmod(F.hash("word"), n_buckets)
    )
    tokens = docs.withColumn("word", F.explode(words(F.col("text")))).drop("text")
    return tokens.withColumn("bucket", bucket.otherwise(_NO_BUCKET))


def _lang_key() -> Column:
    """Return a null-safe join key for ``lang``; structs compare null fields as equal."""
    return F.struct("lang").alias("lang_key")


def _find_candidate_buckets(
    bucket_counts: DataFrame, cutoff_words: DataFrame
) -> DataFrame:
    """Return each language's ``buckets`` that meet its cutoff count, or all if it has no cutoff."""
    min_counts = cutoff_words.select(_lang_key(), F.col("count").alias("needed"))
    joined = lookup_join_materialized(
        bucket_counts.select(_lang_key(), "bucket", "count"), min_counts, ["lang_key"]
    )
    candidates = joined.filter(F.col("count") >= F.zeroifnull("needed"))
    return candidates.groupBy("lang_key").agg(F.collect_list("bucket").alias("buckets"))


def _count_long_words(
    docs: DataFrame, candidate_buckets: DataFrame, n_buckets: int
) -> DataFrame:
    """Count the words in each language's candidate buckets; other languages are not tokenized."""
    joined = lookup_join_materialized(
        docs.select(_lang_key(), "lang", "text"), candidate_buckets, ["lang_key"]
    )
    tokens = _bucketed_words(joined.filter(F.col("buckets").isNotNull()), n_buckets)
    candidate_tokens = tokens.filter(F.array_contains("buckets", F.col("bucket")))
    return candidate_tokens.groupBy("lang", "word").count()


def _compute_document_stats(
    docs: DataFrame, common_words_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute and materialize the per-document counts used by all downstream steps."""
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    word_lists = common_words_df.withColumn("common", F.concat_ws(",", "common"))
    tokenized = lookup_join_materialized(texts, word_lists, ["lang"]).withColumn(
        "words", words(F.col("text"))
    )
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    count_exprs = (
        F.size("words"),
        F.col("word_chars"),
        F.col("classes")[0],
        bind(lines, _count_duplicates),
        _count_repeated_words(F.col("words"), rules.repeat_window),
    )
    doc_stats = _with_character_classes(tokenized).select(
        *("doc_id", "lang", "chars", "classes"),
        *(
            expr.cast("long").alias(name)
            for name, expr in zip(BASE_COUNTS, count_exprs, strict=True)
        ),
        _word_histogram(rules.common_words).alias("word_counts"),
    )
    return materialize(doc_stats)


def _with_references(
    doc_stats: DataFrame, reference_stats: DataFrame, rules: QualityRules
) -> DataFrame:
    reference_stats = reference_stats.filter(F.col("chars") > 0)
    class_counts = reference_stats.select(
        "lang", "chars", F.posexplode("classes").alias("class", "n")
    )
    share = F.round(F.col("n") / F.col("chars") * _SHARE_STEPS).alias("share")
    share_counts = materialize(class_counts.groupBy("lang", "class", share).count())
    median = F.percentile("share", 0.5, F.col("count")).alias("median")
    medians = F.sort_array(F.collect_list(F.struct("class", "median")))["median"]
    (global_medians,) = share_counts.groupBy("class").agg(median).agg(medians).first()
    by_language = share_counts.groupBy("lang", "class").agg(median).groupBy("lang")

    word_totals = F.array(
        *(F.sum(F.col("word_counts")[i]) for i in range(rules.common_words + 1))
    )
    references = (
        reference_stats.groupBy("lang")
        .agg(word_totals.alias("word_reference"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= rules.min_reference_documents)
        .join(by_language.agg(medians.alias("char_reference")), "lang")
    )
    char_reference = F.coalesce(
        "char_reference", array_literal(global_medians, "array<double>")
    )
    return lookup_join(doc_stats, references, ["lang"]).withColumn(
        "char_reference", char_reference
    )


def js_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) of two histograms, or null if either is empty."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)) / 2)

    terms = F.zip_with(
        _normalize_histogram(left),
        _normalize_histogram(right),
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.sqrt(F.abs(_total(terms)))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_histogram(histogram: Column) -> Column:
    def normalize(counts: Column) -> Column:
        return bind(
            _total(counts), lambda n: F.transform(counts, lambda c: F.try_divide(c, n))
        )

    return bind(histogram, normalize)


def _distance_threshold(max_distance: float, n_bins: Column, n: Column) -> Column:
    """Add 3 times the sampling noise, about ``n_bins / (5.5 n)``, to the squared threshold."""
    return F.sqrt(max_distance**2 + F.try_divide(3 * n_bins / 5.5, n))


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return bind(
        counts.cast("array<double>"), lambda c: F.array_append(c, total - _total(c))
    )


def _with_character_classes(docs: DataFrame) -> DataFrame:
    """Add the ``chars``, ``word_chars`` and ``classes`` columns.

    A cheap regex strips spaces and a-z first, so the Unicode patterns scan only the remainder.
    """

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("marks", f"[^{char_class}]+", ""))

    remaining_chars = F.regexp_replace("text", f"[ {ascii_lowercase}]+", "")
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    class_counts = _append_remainder_bin(
        F.array(*map(count_chars, _MARKED_CLASSES), "spaces"), F.col("chars")
    )
    return (
        docs.withColumns({"chars": F.length("text"), "marks": remaining_chars})
        .withColumn("spaces", n_spaces + count_chars(_CONTROL_SPACES))
        .withColumns(
            {"word_chars": F.col("chars") - F.col("spaces"), "classes": class_counts}
        )
    )


def _word_histogram(n_bins: int) -> Column:
    """Count occurrences of each word in ``common``, with a final bin for all other words.

    Each common word is encoded as one character, as Spark counts much faster in strings than arrays.
    """
    positions = F.transform(
        "words", lambda word: F.find_in_set(word, F.coalesce("common", F.lit("")))
    )
    encoded_words = F.concat_ws(
        "", F.transform(F.array_remove(positions, 0), lambda pos: F.char(pos))
    )

    def count_occurrences(encoded: Column) -> Column:
        remainders = (
            F.replace(encoded, F.lit(chr(pos))) for pos in range(1, n_bins + 1)
        )
        return F.array(
            *(F.length(encoded) - F.length(remainder) for remainder in remainders)
        )

    return _append_remainder_bin(
        bind(encoded_words, count_occurrences), F.size("words")
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(tokens: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words by recursively combining half-window hashes."""
    if width == 1:
        return F.transform(tokens, lambda word: F.xxhash64(word))
    step = width // 2

    def merge_hashes(left: Column, right: Column) -> Column:
        # Shift-XOR is cheaper than rehashing, but loses information if halves overlap or are long.
        if width in (2, 4, 8):
            return left.bitwiseXOR(F.shiftleft(right, step))
        return F.xxhash64(left, right)

    def combine_halves(hashes: Column) -> Column:
        left, right = (
            F.slice(hashes, start, F.size(hashes) - step) for start in (1, step + 1)
        )
        return F.zip_with(left, right, merge_hashes)

    return bind(_window_hashes(tokens, width - step), combine_halves)


def _count_repeated_words(tokens: Column, width: int) -> Column:
    """Count the words covered by any window of ``width`` words that occurs more than once."""

    def count_from_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes))
        sorted_windows = F.sort_array(
            F.arrays_zip(hashes.alias("hash"), starts.alias("start"))
        )
        n_repeated = bind(
            bind(sorted_windows, find_repeated_starts), count_covered_words
        )
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(n_repeated)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(F.get(sorted_windows, i + offset)["hash"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(width))
        )
        return _total(increments)

    window_hashes = _window_hashes(tokens, width)
    return F.when(F.size(tokens) <= width, 0).otherwise(
        bind(window_hashes, count_from_hashes)
    )
