"""Text tokenization, term counts and sentiment scoring. Documents must have unique ids.

A lexicon has one row per ``word``, with ``is_stop``, ``lemma``, ``polarity``, ``intensity`` and ``is_negator``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.missing import nan_to_null
from tallyloom.functions.text import extract_words, terms, words
from tallyloom.operators.encoding import label_encode
from tallyloom.operators.joins import skew_aware_join, estimate_size
from tallyloom.sources.workspace import stage_to_parquet

# Negation flips a word's polarity and halves its magnitude: "not good" is milder than "bad".
NEGATION_FACTOR = -0.5


def normalize_tokens(
    docs: DataFrame, id_col: str, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Return one row per non-stop-word token, with its ``position`` in the text and its lemma as ``term``.

    The text is lowercased, stripped of periods and split on whitespace.
    """
    word_array = words(F.replace(F.lower(text_col), F.lit(".")))
    tokens = docs.select(id_col, F.posexplode(word_array).alias("position", "word"))
    joined = skew_aware_join(
        tokens, lexicon.select("word", "is_stop", "lemma"), ["word"], "left"
    )
    return joined.filter("is_stop IS NOT TRUE").select(
        id_col, "position", F.coalesce("lemma", "word").alias("term")
    )


def word_frequencies(tokens: DataFrame, id_col: str) -> DataFrame:
    """Return the total count (``n_occurrences``) and document frequency (``n_documents``) of each ``term``."""
    grouped = tokens.groupBy("term")
    return grouped.agg(
        F.count("*").alias("n_occurrences"),
        F.count_distinct(id_col).alias("n_documents"),
    )


def term_counts(docs: DataFrame, keep_cols: Sequence[str], text_col: str) -> DataFrame:
    """Return ``n_occurrences`` per document and ``term``. A document with no terms gets one row with a NULL term.

    Each document's terms are sorted and run-length encoded within its own row to avoid a shuffle.
    """
    run_starts = "filter(transform(_terms, (term, i) -> if(term <=> get(_terms, i - 1), -1, i)), i -> i >= 0)"
    run_length = "bigint(coalesce(get(_starts, i + 1), size(_terms)) - start)"
    runs = f"transform(_starts, (start, i) -> struct(_terms[start] AS term, {run_length} AS n_occurrences))"
    tokenized = docs.select(
        *keep_cols, F.sort_array(terms(text_col)).alias("_terms")
    ).withColumn("_starts", F.expr(run_starts))
    return tokenized.select(*keep_cols, F.inline_outer(F.expr(runs)))


def bag_of_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Build a sparse document-term matrix with ``term``, its alphabetical ``term_index`` and ``n_occurrences``."""
    counts = stage_to_parquet(
        term_counts(docs, [id_col], text_col).filter("term IS NOT NULL")
    )
    return label_encode(counts, {"term": "term_index"}).select(
        id_col, "term", "term_index", "n_occurrences"
    )


def build_trigrams(tokens: Column, pad_token: str = "") -> Column:
    """Convert a token array to trigram structs: each ``word`` with its preceding tokens ``word1`` and ``word2``."""
    padded = F.concat(F.lit([pad_token, pad_token]), tokens)
    preceding = [
        F.slice(padded, start, F.array_size(tokens)).alias(f"word{start}")
        for start in (1, 2)
    ]
    return F.arrays_zip(*preceding, tokens.alias("word"))


def score_sentiment(
    docs: DataFrame, keep_cols: Sequence[str], text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Compute each document's ``polarity`` in [-1, 1] as the mean over its ``n_scored`` scored words, or 0 if none.

    An intensifier scales the score of the next word. A negator before the word, or before its intensifier,
    multiplies the score by ``NEGATION_FACTOR``.
    """
    lookup = nan_to_null(lexicon.select("word", "polarity", "intensity", "is_negator"))
    lookup_size = estimate_size(lookup)
    fields_by_join_key = {
        "word": ["polarity"],
        "word2": ["intensity", "is_negator AS _negated"],
        "word1": ["is_negator AS _negated_earlier"],
    }
    tokenized = docs.select(*keep_cols, extract_words(text_col).alias("_tokens"))
    tokens = tokenized.select(
        *keep_cols, F.inline_outer(build_trigrams(F.col("_tokens")))
    )
    for join_key, fields in fields_by_join_key.items():
        tokens = skew_aware_join(
            tokens,
            lookup.selectExpr(f"word AS {join_key}", *fields),
            [join_key],
            "left",
            lookup_size,
        )

    scaled_polarity = F.expr(
        "greatest(-1D, least(1D, polarity * coalesce(intensity, 1D)))"
    )
    is_negated = F.expr("_negated OR (_negated_earlier AND intensity IS NOT NULL)")
    score = F.when(
        F.col("polarity").isNotNull(),
        scaled_polarity * F.when(is_negated, NEGATION_FACTOR).otherwise(1.0),
    )
    agg_exprs = [
        F.count(score).alias("n_scored"),
        F.coalesce(F.avg(score), F.lit(0.0)).alias("polarity"),
    ]
    return tokens.groupBy(*keep_cols).agg(*agg_exprs)
