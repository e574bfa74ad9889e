"""Language identification for web pages, combining text, markup and URL evidence with Bayes' rule."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import let
from tallyloom.llm.exchange import Batches, map_arrow_columns, sum_partition_arrays
from tallyloom.llm.rows import pack_row, column, text_or_empty, unpack_row
from tallyloom.llm.web import (
    extract_attribute,
    find_first_tag,
    extract_host,
    extract_visible_text,
)
from tallyloom.llm.words import get_bytes_and_offsets, iter_text_chunks
from tallyloom.operators.batches import as_vectors
from tallyloom.operators.joins import checkpoint_and_join
from tallyloom.session import spread
from tallyloom.sources.workspace import checkpoint_df, staging

# Country-code TLDs, keyed by the language most of their sites use.
SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_HOST_LEVELS = ["suffix", "domain", "host"]
_PAGE_KEY = ["url_print", "html_print"]


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigrams for each language in ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each byte trigram centred on a letter.

    Texts are lowercased, and non-letter ASCII characters are treated as spaces.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    letters = np.where((data >= 128) | (data >= ord("a")) & (data <= ord("z")), data, 0)
    padded = np.insert(letters, offsets, 0).astype(np.uint32)
    buckets = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
    is_letter = padded[1:-1] != 0
    return np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)[:-1][
        is_letter
    ], buckets[is_letter].astype(np.intp)


def fit_text_model(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    max_languages: int = 256,
) -> TextModel:
    """Fit a trigram model on all labelled documents. Raise ``ValueError`` if distinct labels exceed ``max_languages``."""
    labelled = docs.select(
        column(language_col).alias("language"), text_or_empty(text_col).alias("text")
    ).dropna()
    languages = sorted(
        row.language
        for row in labelled.select("language").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    size = len(languages) << _BUCKET_BITS

    def count_trigrams(batches: Batches) -> Iterator[np.ndarray]:
        counts = np.zeros(size, np.int64)
        for batch in iter_text_chunks(batches):
            text_indices, buckets = _hash_trigrams(batch["text"])
            labels = (
                pc.index_in(batch["language"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            np.add.at(counts, (labels << _BUCKET_BITS)[text_indices] + buckets, 1)
        yield counts

    counts = sum_partition_arrays(
        spread(labelled), count_trigrams, size, np.int64
    ).reshape(-1, 2**_BUCKET_BITS)
    # Smooth with a uniform distribution so unseen trigrams get the same probability regardless of training set size.
    probs = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / 2**_BUCKET_BITS
    )
    return TextModel(tuple(languages), np.log(probs).astype(np.float32))


def _compute_log_likelihoods(batches: Batches, model: TextModel) -> Iterator[Sequence]:
    for batch in iter_text_chunks(batches):
        text_indices, buckets = _hash_trigrams(batch["text"])
        sums = [
            np.bincount(text_indices, log_probs[buckets], len(batch))
            for log_probs in model.log_probabilities
        ]
        # Each letter appears in three trigrams, so divide by 3 to count its evidence only once.
        yield *batch.drop_columns("text").columns, as_vectors(
            np.stack(sums, axis=1) / 3
        )


def _extract_declared_language(html: Column) -> Column:
    """Extract the primary language subtag from the ``html`` element, falling back to a content-language ``meta`` tag."""
    root_lang = extract_attribute(find_first_tag(html, "html"), "(?:xml:)?lang")
    meta_lang = extract_attribute(
        find_first_tag(html, "meta", ("http-equiv", "content-language")), "content"
    )
    return F.lower(
        F.regexp_extract(
            F.coalesce(F.nullif(root_lang, F.lit("")), meta_lang), "^[A-Za-z]*", 0
        )
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise_weights(weights: Column) -> Column:
    return let(
        weights,
        lambda arr: let(
            _total(arr), lambda total: F.transform(arr, lambda weight: weight / total)
        ),
    )


def _posterior(log_likelihoods: Column, prior: Column) -> Column:
    """Compute posterior probabilities from log likelihoods and a prior using Bayes' rule."""
    scaled = let(
        F.array_max(log_likelihoods),
        lambda max_ll: F.transform(log_likelihoods, lambda ll: F.exp(ll - max_ll)),
    )
    return _normalise_weights(
        F.zip_with(scaled, prior, lambda likelihood, prob: likelihood * prob)
    )


def _aggregate_host_votes(
    pages: DataFrame, n_languages: int
) -> tuple[DataFrame, list[float]]:
    """Return the ``vote`` totals of each host, its domain and its suffix, along with the global totals."""

    def elementwise_sum(col_name: str) -> Column:
        return F.array(
            *[
                F.coalesce(F.sum(F.col(col_name)[index]), F.lit(0.0))
                for index in range(n_languages)
            ]
        )

    hosts = checkpoint_df(
        pages.groupBy(*_HOST_LEVELS).agg(elementwise_sum("vote").alias("host_votes"))
    )
    result = hosts.filter("host != ''")
    for level in _HOST_LEVELS[:-1]:
        result = checkpoint_and_join(
            result,
            hosts.groupBy(level).agg(
                elementwise_sum("host_votes").alias(f"{level}_votes")
            ),
            [level],
        )
    return (
        result.drop(*_HOST_LEVELS[:-1]),
        hosts.agg(elementwise_sum("host_votes")).first()[0],
    )


def _smooth_votes(votes: Column, parent_prior: Column, strength: float) -> Column:
    """Return a group's leave-one-out language distribution, smoothed with ``strength`` pseudo-counts of the prior."""
    other_votes = F.zip_with(
        F.coalesce(votes, "vote"),
        "vote",
        lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
    )
    return _normalise_weights(
        F.zip_with(
            other_votes, parent_prior, lambda count, prob: count + strength * prob
        )
    )


def _apply_hint(prior: Column, hints: Sequence[Column], accuracy: float) -> Column:
    """Update the prior with a language hint of the given accuracy. A hint that matches no language has no effect."""
    mismatch_log_prob = log((1 - accuracy) / max(len(hints) - 1, 1))
    return _posterior(
        F.array(
            *[
                F.when(hint, log(accuracy)).otherwise(mismatch_log_prob)
                for hint in hints
            ]
        ),
        prior,
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    url_col: str = "url",
    html_col: str = "html",
    markup_accuracy: float = 0.9,
    suffix_accuracy: float = 0.7,
    strength: float = 5.0,
    suffixes: Mapping[str, Sequence[str]] = SUFFIXES,
) -> DataFrame:
    """Add each page's most probable ``language``, its ``confidence`` and the text-only prediction ``text_language``.

    Each distinct page casts a soft vote based on its text alone. A page's prior comes from the votes of the other
    pages on its host, smoothed hierarchically towards those of its domain (the last two labels), its suffix and the
    whole crawl. The country-code suffix and the declared language act as hints with the given accuracies. The prior is
    then combined with the text likelihood, so long texts outweigh the hints while short texts rely on them.

    NULL, empty or unknown values contribute no evidence, and ``text_language`` is NULL when the text favours no
    language. Ties are broken alphabetically. Duplicate rows vote once and get the same result. If the model has no
    languages, all results are NULL.
    """
    language_names = F.lit(list(model.languages)).cast("array<string>")
    output_cols = ["language", "confidence", "text_language"]
    if not model.languages:
        null_cols = [
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in zip(output_cols, ("string", "double", "string"))
        ]
        return unpack_row(pack_row(pages), *null_cols)

    url = text_or_empty(url_col)
    html = text_or_empty(html_col)
    key_cols = [
        F.xxhash64(url).alias("url_print"),
        F.xxhash64(html).alias("html_print"),
    ]
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(:\d*)?\z", "").alias("host")
    declared = _extract_declared_language(html).alias("declared")
    texts = spread(pages).select(
        *key_cols, host, declared, extract_visible_text(html).alias("text")
    )
    schema = "url_print bigint, html_print bigint, host string, declared string, likelihoods array<double>"
    uniform = F.lit([1 / len(model.languages)] * len(model.languages))
    evidence = map_arrow_columns(
        texts, partial(_compute_log_likelihoods, model=model), schema
    ).dropDuplicates(_PAGE_KEY)
    evidence = evidence.withColumns(
        {
            "domain": F.substring_index("host", ".", -2),
            "suffix": F.substring_index("host", ".", -1),
            "vote": _posterior(F.col("likelihoods"), uniform),
        }
    )

    def argmax_language(probs_col: str) -> Column:
        return F.element_at(
            language_names,
            F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
        )

    with staging(pages.sparkSession) as stage:
        evidence = stage(evidence)
        host_votes, global_votes = _aggregate_host_votes(evidence, len(model.languages))
        suffix_hints = [
            F.col("suffix").isin(*suffixes.get(name, ())) for name in model.languages
        ]
        prior = _apply_hint(
            _smooth_votes(F.lit(global_votes), uniform, strength),
            suffix_hints,
            suffix_accuracy,
        )
        for level in _HOST_LEVELS:
            prior = _smooth_votes(F.col(f"{level}_votes"), prior, strength)
        prior = _apply_hint(
            prior,
            [F.col("declared") == name for name in model.languages],
            markup_accuracy,
        )
        predictions = checkpoint_and_join(evidence, host_votes, ["host"], "left")
        predictions = predictions.withColumn(
            "posterior", _posterior(F.col("likelihoods"), prior)
        ).select(
            *_PAGE_KEY,
            argmax_language("posterior").alias("language"),
            F.array_max("posterior").alias("confidence"),
            F.when(
                F.array_max("vote") > F.array_min("vote"), argmax_language("vote")
            ).alias("text_language"),
        )
        predictions = checkpoint_df(predictions)
    return unpack_row(
        pack_row(pages, *key_cols).join(predictions, _PAGE_KEY, "left"), *output_cols
    )
