"""Quality filters for documents that are too short, repetitive, or atypical of their language.

Each document's character-class and common-word distributions are compared with its language profile
using Jensen-Shannon distance, from 0 (identical) to 1 (disjoint). Profiles are built from the full
corpus. Everything runs as native Spark expressions, and document text is not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    rint,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    unique_column_name,
    with_fields,
    words,
)
from tallyhouse.session import materialize

# Character classes, most frequent first. Unmatched characters form one additional class.
_CHAR_CLASSES = {
    "lower": r"\p{Ll}+",
    "space": r"[\x20\x09-\x0D]+",
    "stop": r"[.,]+",
    "upper": r"\p{Lu}+",
    "symbol": r"[#*$%&|<>]+",
    "digit": r"\p{N}+",
    "uncased": r"[\p{L}\p{M}]+",
}

_WINDOW_WORDS = 8
_BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filters.

    Attributes:
        min_words: base rule; minimum word count.
        max_repeat_percent: base rule; maximum percentage of words in repeated n-grams.
        max_char_distance: maximum character-class distance from the language profile.
        odd_chars: relaxes that threshold by the divergence this many atypical characters would
            add, so that a short text is not rejected for containing a phone number.
        max_word_fraction: maximum common-word distance from the language profile, as a fraction
            of the distance of a text with no common words.
        odd_words: relaxes the word threshold in the same way, so it tightens as the text gets
            longer and sampling noise decreases.
        common_shortfall: regardless of the distance threshold, a text fails if the expected
            common-word count for its length is at least this multiple of the observed count.
            A count of zero is treated as one, so texts rarely fail by chance.
        min_chars_to_compare, min_words_to_compare: minimum lengths for the respective distance
            checks. Distributions of shorter texts are dominated by sampling noise.
        min_reference_docs: profiles built from fewer documents are not used to reject documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.16
    odd_chars: int = 40
    max_word_fraction: float = 0.7
    odd_words: int = 7
    common_shortfall: int = 8
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 40
    min_reference_docs: int = 10


def build_language_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    n_common_words: int = 24,
) -> DataFrame:
    """Compute each language's character-class and common-word distributions over all its documents.

    Class shares are medians across documents, which makes them robust to junk in the corpus. The
    last word share covers all other words. Documents with a null language or no words are ignored.
    """
    texts = docs.select(
        col(language).alias("language"), col(text).alias("text")
    ).dropna()
    return materialize(
        _class_medians(texts).join(_common_words(texts, n_common_words), "language")
    )


def _class_medians(texts: DataFrame) -> DataFrame:
    shares = texts.filter(col("text").rlike(WORD_PATTERN)).select(
        "language", _normalize_counts(_class_counts(col("text"))).alias("shares")
    )
    # Rounding limits the number of distinct values the exact median holds in memory.
    medians = [
        median(rint(col("shares")[i] * 2000)) for i in range(len(_CHAR_CLASSES) + 1)
    ]
    profiles = shares.groupBy("language").agg(
        count("*").alias("n_docs"), array(*medians).alias("class_shares")
    )
    return profiles.withColumn("class_shares", _normalize_counts(col("class_shares")))


def _common_words(texts: DataFrame, n_common: int) -> DataFrame:
    counts = (
        texts.select("language", explode(words(col("text"))).alias("word"))
        .groupBy("language", "word")
        .agg(count("*").alias("n"))
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    # Spark applies the rank limit within each task before shuffling by language for this window.
    rank = row_number().over(Window.partitionBy("language").orderBy(desc("n"), "word"))
    top_words = (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= n_common)
        .groupBy("language")
        .agg(sort_array(collect_list(struct("rank", "word", "n"))).alias("top"))
    )
    return top_words.join(totals, "language").select(
        "language",
        col("top.word").alias("common_words"),
        _normalize_counts(_append_remainder(col("top.n"), col("total"))).alias(
            "word_shares"
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add quality metrics and pass/fail flags, overwriting any columns with the same names.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``n_common``: occurrences of the language's common words; null without a usable profile;
    - ``base_failed``: whether the document is too short or too repetitive;
    - ``char_distance`` and ``word_distance``: null if the text is too short to compare, or if its
      language is null or has no usable profile;
    - ``kept``: true unless the document fails the base rules, exceeds a distance threshold, or has
      far too few common words for its length.

    Null text is treated as empty and fails. Each row is evaluated independently and in full, so
    duplicate rows get the same result.
    """
    profile_col = unique_column_name(docs, "reference")
    valid_profiles = profiles.filter(col("n_docs") >= thresholds.min_reference_docs)
    valid_profiles = _with_no_overlap_distance(valid_profiles).select(
        struct("*").alias(profile_col)
    )
    n_bytes = (
        valid_profiles.agg(F.sum(octet_length(to_json(profile_col)))).first()[0] or 0
    )
    lookup = (
        broadcast(valid_profiles) if n_bytes <= _BROADCAST_BYTES else valid_profiles
    )
    joined = docs.join(lookup, col(language) == col(profile_col)["language"], "left")
    metrics = _compute_metrics(null_to_empty(text), col(profile_col), thresholds)
    verdict = let(
        metrics, lambda m: _with_verdict(m, length(text), col(profile_col), thresholds)
    )
    return with_fields(joined, verdict).drop(profile_col)


def _with_no_overlap_distance(profiles: DataFrame) -> DataFrame:
    """Add the total share of common words and the distance of a text with no common words."""
    other_share = element_at("word_shares", -1)
    distance = jensen_shannon_distance(
        lit([0.0, 1.0]), array(1 - other_share, other_share)
    )
    return profiles.withColumns(
        {"common_share": 1 - other_share, "foreign_distance": distance}
    )


def _compute_metrics(
    text: Column, profile: Column, thresholds: QualityThresholds
) -> Column:
    def build_metrics(
        tokens: Column, class_counts: Column, common_counts: Column
    ) -> Column:
        n_words = size(tokens).cast("long")
        n_chars = _array_sum(class_counts)
        count_by_class = {name: class_counts[i] for i, name in enumerate(_CHAR_CLASSES)}
        char_distance = jensen_shannon_distance(
            _normalize_counts(class_counts), profile.class_shares
        )
        word_shares = _normalize_counts(_append_remainder(common_counts, n_words))
        word_distance = jensen_shannon_distance(word_shares, profile.word_shares)
        return struct(
            n_words.alias("n_words"),
            (n_chars - count_by_class["space"]).cast("long").alias("word_chars"),
            count_by_class["symbol"].cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(tokens).cast("long").alias("n_repeat_words"),
            _array_sum(common_counts).cast("long").alias("n_common"),
            when(n_chars >= thresholds.min_chars_to_compare, char_distance).alias(
                "char_distance"
            ),
            when(n_words >= thresholds.min_words_to_compare, word_distance).alias(
                "word_distance"
            ),
        )

    def compute_from_tokens(tokens: Column, class_counts: Column) -> Column:
        common_counts = _count_occurrences(profile.common_words, tokens).cast(
            "array<long>"
        )
        return let(
            common_counts, lambda counts: build_metrics(tokens, class_counts, counts)
        )

    return let(
        words(text),
        lambda w: let(_class_counts(text), lambda c: compute_from_tokens(w, c)),
    )


def _with_verdict(
    metrics: Column, n_chars: Column, profile: Column, thresholds: QualityThresholds
) -> Column:
    base_failed = (metrics.n_words < thresholds.min_words) | (
        100 * metrics.n_repeat_words > thresholds.max_repeat_percent * metrics.n_words
    )
    tolerance = try_divide(lit(thresholds.odd_chars / 2), n_chars)
    chars_diverge = metrics.char_distance > sqrt(
        thresholds.max_char_distance**2 + tolerance
    )
    diverges = chars_diverge | _words_diverge(metrics, profile, thresholds)
    passed = ~base_failed & ~coalesce(diverges, lit(False))
    return metrics.withField("base_failed", base_failed).withField("kept", passed)


def _words_diverge(
    metrics: Column, profile: Column, thresholds: QualityThresholds
) -> Column:
    tolerance = try_divide(lit(thresholds.odd_words / 2), metrics.n_words)
    max_distance = sqrt(
        (thresholds.max_word_fraction * profile.foreign_distance) ** 2 + tolerance
    )
    n_expected = metrics.n_words * profile.common_share
    too_few_common = (
        thresholds.common_shortfall * greatest(metrics.n_common, lit(1)) <= n_expected
    )
    return metrics.word_distance.isNotNull() & (
        (metrics.word_distance > max_distance) | too_few_common
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance of two distributions; null if either is null."""

    def kl_term(share: Column, other: Column) -> Column:
        return when(share == 0, 0.0).otherwise(
            share * log2(2 * share / (share + other))
        )

    terms = zip_with(p, q, lambda a, b: (kl_term(a, b) + kl_term(b, a)) / 2)
    return sqrt(F.abs(_array_sum(terms)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(bins: Column) -> Column:
        return let(
            _array_sum(bins),
            lambda total: transform(bins, lambda n: try_divide(n, total)),
        )

    return let(counts, divide_by_total)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts, lambda bins: array_append(bins, total - _array_sum(bins).cast("long"))
    )


def _class_counts(
    text: Column, patterns: Sequence[str] = tuple(_CHAR_CLASSES.values())
) -> Column:
    """Count code points per class, removing each class in turn so later patterns scan less text."""
    if not patterns:
        return array(length(text))
    return let(
        regexp_replace(text, patterns[0], ""),
        lambda remaining: concat(
            array(length(text) - length(remaining)),
            _class_counts(remaining, patterns[1:]),
        ),
    )


def _count_occurrences(vocabulary: Column, tokens: Column) -> Column:
    """Count the occurrences of each vocabulary word in ``tokens``.

    Searching one joined string is faster than comparing each token.
    """

    def join_short_tokens(max_bytes: Column) -> Column:
        short_tokens = F.filter(tokens, lambda token: octet_length(token) <= max_bytes)
        return _pad_with_spaces(array_join(short_tokens, "  "))

    def count_word(word: Column, text: Column) -> Column:
        removed_bytes = octet_length(text) - octet_length(
            replace(text, _pad_with_spaces(word))
        )
        return removed_bytes / (octet_length(word) + 2)

    joined = let(array_max(transform(vocabulary, octet_length)), join_short_tokens)
    return let(
        joined, lambda text: transform(vocabulary, lambda word: count_word(word, text))
    )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _count_duplicate_lines(text: Column) -> Column:
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams. Candidates are found by hash and verified by exact match."""
    n_ngrams = size(tokens) - (_WINDOW_WORDS - 1)

    def hash_pairs(ngrams: Column, offset: int) -> Column:
        return let(
            ngrams, lambda g: zip_with(g, F.slice(g, offset + 1, size(g)), _pair_hash)
        )

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *(tokens[start + i] for i in range(_WINDOW_WORDS)))
        return struct(ngram.alias("words"), start.alias("start"))

    def verify_and_count(hashes: Column) -> Column:
        # Pack 32 hash bits and the position into one long, which sorts much faster than a struct.
        packed = transform(hashes, lambda value, start: shiftleft(value, 32) + start)
        candidates = _filter_duplicates_by_key(packed, lambda x: shiftright(x, 32))
        ngrams = transform(
            candidates, lambda x: build_ngram(x.bitwiseAND(2**32 - 1).cast("int"))
        )
        starts = sort_array(
            _filter_duplicates_by_key(ngrams, lambda ngram: ngram.words).start
        )
        all_distinct = size(array_distinct(hashes)) == n_ngrams
        return when(all_distinct, 0).otherwise(let(starts, _count_covered_words))

    ngram_hashes = F.slice(
        hash_pairs(hash_pairs(hash_pairs(tokens, 1), 2), 4), 1, n_ngrams
    )
    return when(n_ngrams < 2, 0).otherwise(let(ngram_hashes, verify_and_count))


def _pair_hash(left: Column, right: Column) -> Column:
    return xxhash64(left, right)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep values whose ``key`` occurs more than once. Values must sort in key order."""

    def keep_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin([key(get(sorted_values, i + d)) for d in (-1, 1)]),
        )

    return let(sort_array(values), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(_WINDOW_WORDS))

    return _array_sum(transform(starts, count_newly_covered))
