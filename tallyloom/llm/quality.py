"""Score document quality by comparing character and word histograms to language profiles, using only SQL functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import with_pushdown_barrier, let
from tallyloom.llm.rows import pack_row, column, text_or_empty, unpack_row
from tallyloom.llm.words import NOT_SPACE, tokenize
from tallyloom.session import spread

# Lowercase and caseless letters, whitespace, uppercase letters, digits and sentence punctuation. The rest are symbols.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\s\p{Z}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    ".,;:?!'\"()’“”«»¿¡、。，-",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class LanguageProfile:
    """Typical relative frequencies of a language's character classes and common words (without normalizing words)."""

    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated n-grams.
    ``class_distance`` and ``word_distance`` are the maximum Jensen-Shannon distances, from 0 to 1. Short texts have
    more sampling noise, so ``noise`` divided by the word count is added to the square of each limit, and neither
    limit applies below ``min_judged_words``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    class_distance: float = 0.15
    word_distance: float = 0.23
    noise: float = 4.0
    min_judged_words: int = 25


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _char_class_frequencies(text: Column) -> Column:
    """Return the relative frequency of each character class in a non-empty text.

    Each class is counted by removing it from the remaining text. Most characters are a-z or plain spaces, so these are
    stripped first in a single pass, leaving little input for the slower Unicode patterns.
    """

    def remaining_lengths(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return F.array(F.lit(0))
        stripped = F.regexp_replace(remaining, f"[{classes[0]}]+", "")
        return let(
            stripped,
            lambda remaining: F.concat(
                F.array(F.length(remaining)), remaining_lengths(remaining, classes[1:])
            ),
        )

    def to_frequencies(counts: Column) -> Column:
        total, spaces, *remaining = (
            counts[index] for index in range(len(CHARACTER_CLASSES) + 3)
        )
        return F.array(
            *[
                (before - after) / total
                for before, after in pairwise(
                    [total, remaining[0] + spaces, *remaining[1:]]
                )
            ]
        )

    base_counts = F.array(F.length(text), F.size(F.split(text, " ")) - 1)
    return let(
        F.concat(
            base_counts,
            remaining_lengths(F.regexp_replace(text, "[a-z ]+", ""), CHARACTER_CLASSES),
        ),
        to_frequencies,
    )


def jensen_shannon_distance(observed: Column, expected: Sequence[float]) -> Column:
    """Return the Jensen-Shannon distance between two normalized histograms: 0 if they are equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        observed,
        F.lit([float(freq) for freq in expected]),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.greatest(_sum(terms) / 2, F.lit(0.0)))


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    common_words: int = 20,
    min_documents: int = 10,
    max_languages: int = 256,
) -> dict[str, LanguageProfile]:
    """Fit a ``LanguageProfile`` on all documents of each language with at least ``min_documents`` non-empty texts.

    Character class frequencies are medians across documents, to three decimal places, so they are robust to junk in the
    corpus. Rows with a NULL language are ignored. Raises ``ValueError`` if more than ``max_languages`` qualify.
    """
    texts = spread(docs).select(
        column(language_col).alias("language"), text_or_empty(text_col).alias("text")
    )
    texts = texts.filter("language IS NOT NULL AND text != ''")
    class_freqs = texts.select(
        "language",
        with_pushdown_barrier(_char_class_frequencies(F.col("text"))).alias("shares"),
    )
    # Round first so that the exact median has at most 1,001 distinct values to count.
    medians = F.array(
        *[
            F.median(F.round(F.col("shares")[index], 3))
            for index in range(len(CHARACTER_CLASSES) + 1)
        ]
    )
    language_stats = class_freqs.groupBy("language").agg(
        medians.alias("shares"), F.count("*").alias("n")
    )
    language_stats = language_stats.filter(F.col("n") >= min_documents).take(
        max_languages + 1
    )
    if len(language_stats) > max_languages:
        raise ValueError(f"more than {max_languages} languages")

    texts = texts.filter(
        F.col("language").isin([row.language for row in language_stats])
    )
    word_counts = texts.select(
        "language", F.explode(tokenize(F.col("text"))).alias("word")
    )
    word_counts = word_counts.groupBy("language", "word").count()
    # Spark keeps only each task's top words per language before shuffling by language for this window.
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    top_words = word_counts.withColumn("rank", rank).filter(
        F.col("rank") <= common_words
    )
    totals = word_counts.groupBy("language").agg(F.sum("count").alias("total"))
    word_freqs = sorted(
        top_words.join(totals, "language")
        .selectExpr("language", "rank", "word", "count / total")
        .collect()
    )
    return {
        row.language: LanguageProfile(
            [freq / (sum(row.shares) or 1) for freq in row.shares],
            {
                word: freq
                for language, _, word, freq in word_freqs
                if language == row.language
            },
        )
        for row in sorted(language_stats)
    }


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: key(value).isin(
                [key(F.get(sorted_values, index + offset)) for offset in (-1, 1)]
            ),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once.

    Hashing the first two and last two words rules out nearly all n-grams. The remaining candidates are compared exactly.
    """

    def ngram_at(position: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, position + 1, REPEAT_WINDOW), " ").alias(
                "window"
            ),
            position.alias("at"),
        )

    def sum_span_lengths(starts: Column) -> Column:
        # LEAST ignores the NULL returned past the last start position.
        return _sum(
            F.transform(
                starts,
                lambda start, index: F.least(
                    F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_covered_words(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda value, position: F.shiftleft(value, 31) + position
        )
        candidates = _filter_duplicate_keys(
            packed, lambda value: F.shiftright(value, 31)
        )
        ngrams = F.transform(
            candidates, lambda value: ngram_at(value.bitwiseAND(2**31 - 1).cast("int"))
        )
        return let(
            F.sort_array(
                _filter_duplicate_keys(ngrams, lambda ngram: ngram["window"])["at"]
            ),
            sum_span_lengths,
        )

    def hash_pairs(values: Column, offset: int) -> Column:
        count = F.greatest(F.size(values) - offset, F.lit(0))
        left = F.slice(values, 1, count)
        right = F.slice(values, 1 + offset, count)
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    ngram_hashes = let(
        hash_pairs(words, 1),
        lambda bigram_hashes: hash_pairs(bigram_hashes, REPEAT_WINDOW - 2),
    )
    return let(
        ngram_hashes,
        lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            count_covered_words(hashes),
        ).otherwise(0),
    )


def _compute_base_metrics(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *[value.cast("bigint").alias(name) for name, value in metrics.items()]
    )


def _compute_profile_distances(
    text: Column, words: Column, label: Column, profiles: Mapping[str, LanguageProfile]
) -> Column:
    """Return the language with the most distinct common words in the text, and both distances to its profile."""

    def distances_to(
        language: str, matched_words: Column, class_freqs: Column
    ) -> Column:
        profile = profiles[language]
        n_matched = F.size(matched_words)
        n_words = F.size(words)
        common_words = F.lit(list(profile.word_shares)).cast("array<string>")
        expected = profile.word_shares.values()
        word_freqs = F.transform(
            common_words,
            lambda word: (n_matched - F.size(F.array_remove(matched_words, word)))
            / n_words,
        )
        word_freqs = let(
            word_freqs,
            lambda freqs: F.array_append(
                freqs, F.greatest(1 - _sum(freqs), F.lit(0.0))
            ),
        )
        return F.struct(
            F.lit(language).alias("reference"),
            jensen_shannon_distance(class_freqs, profile.class_shares).alias(
                "class_distance"
            ),
            jensen_shannon_distance(
                word_freqs, [*expected, max(1 - sum(expected), 0)]
            ).alias("word_distance"),
        )

    def distances_to_best_match(features: Column) -> Column:
        scores = [
            F.size(
                F.array_intersect(
                    features["found"], F.lit(list(profiles[name].word_shares))
                )
            )
            for name in languages
        ]
        scores = [
            2 * count + label.eqNullSafe(name).cast("int")
            for count, name in zip(scores, languages)
        ]
        candidates = [
            distances_to(name, features["found"], features["classes"])
            for name in languages
        ]
        best_position = let(
            F.array(*scores),
            lambda scores: F.array_position(scores, F.array_max(scores)),
        )
        return let(
            best_position,
            lambda position: F.coalesce(
                *[
                    F.when(position == i, candidate)
                    for i, candidate in enumerate(candidates, 1)
                ]
            ),
        )

    if not (languages := sorted(profiles)):
        return F.lit(None).cast(
            "struct<reference: string, class_distance: double, word_distance: double>"
        )
    vocabulary = sorted(
        {word for profile in profiles.values() for word in profile.word_shares}
    )
    matched_words = F.filter(words, lambda word: word.isin(vocabulary))
    return let(
        F.struct(
            matched_words.alias("found"), _char_class_frequencies(text).alias("classes")
        ),
        distances_to_best_match,
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Compute quality metrics and flag passing documents as ``kept``. Requires no shuffle and supports streaming.

    Adds the base metrics ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in 5-grams that occur
    more than once) and ``base_failed``. Also adds the ``reference`` language and the ``class_distance`` and
    ``word_distance`` to its profile. The reference is the language with the most common words in the text, so a wrong
    or missing language label is harmless. Ties are broken by the label, then by language name.

    The distances are NULL, and do not count against a document, if it failed the base rules, is too short to score or
    is labelled with a language that has no profile. A NULL or empty text has no words and fails. Rows are evaluated
    independently, so duplicate rows get the same result.
    """
    text = text_or_empty(text_col)
    language = column(language_col)
    is_comparable = language.isNull() | language.isin(list(profiles))

    def fails_base_rules(base: Column) -> Column:
        is_repetitive = (
            100 * base["n_repeat_words"]
            > thresholds.max_repeat_percent * base["n_words"]
        )
        return (base["n_words"] < thresholds.min_words) | is_repetitive

    def build_metrics(words: Column, base: Column) -> Column:
        should_score = (
            ~fails_base_rules(base)
            & is_comparable
            & (base["n_words"] >= max(thresholds.min_judged_words, 1))
        )
        distances = F.when(
            should_score, _compute_profile_distances(text, words, language, profiles)
        )
        return F.struct(base.alias("base"), distances.alias("nearest"))

    def is_within_limit(name: str, limit: float) -> Column:
        max_squared_distance = limit**2 + F.try_divide(
            F.lit(thresholds.noise), "found.base.n_words"
        )
        return F.coalesce(
            F.col(f"found.nearest.{name}") ** 2 <= max_squared_distance, F.lit(True)
        )

    metrics = let(
        tokenize(text),
        lambda words: let(
            _compute_base_metrics(text, words), lambda base: build_metrics(words, base)
        ),
    )
    rows = pack_row(spread(docs), with_pushdown_barrier(metrics).alias("found"))
    base_failed = fails_base_rules(F.col("found.base"))
    passed = (
        ~base_failed
        & is_within_limit("class_distance", thresholds.class_distance)
        & is_within_limit("word_distance", thresholds.word_distance)
    )
    profile_cols = [
        f"found.nearest.{name}"
        for name in ("reference", "class_distance", "word_distance")
    ]
    return unpack_row(
        rows,
        "found.base.*",
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        *profile_cols,
    )
