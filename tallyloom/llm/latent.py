"""TF-IDF passage vectors and latent semantic analysis using a distributed randomised SVD."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.exchange import Batches, sum_partition_arrays
from tallyloom.llm.words import (
    HashedWords,
    flag_run_starts,
    hashed_terms,
    positions_within_runs,
    iter_text_chunks,
)

# Terms are hashed into this many buckets, which bounds array sizes regardless of vocabulary size.
NUM_BUCKETS = 2**17

_OVERSAMPLING = 16
_PASSAGE_BATCH_SIZE = 32


class PassageMatrix(NamedTuple):
    """A sparse matrix with one row per passage, where ``weights[i, j]`` is the value in column ``columns[i, j]``."""

    owners: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        product = np.empty((len(self.weights), 1, matrix.shape[1]), np.float32)
        for start in range(0, len(product), _PASSAGE_BATCH_SIZE):
            rows = slice(start, start + _PASSAGE_BATCH_SIZE)
            np.matmul(
                self.weights[rows, None],
                matrix.take(self.columns[rows], axis=0),
                out=product[rows],
            )
        return product[:, 0]

    def add_transposed_product(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Multiply this matrix's transpose by a dense matrix and add the result to ``total`` in place."""
        entries = np.flatnonzero(self.weights)
        sorted_keys = np.sort(
            self.columns.ravel()[entries] * self.weights.size + entries
        )
        columns, entries = np.divmod(sorted_keys, self.weights.size)
        weights = self.weights.ravel()[entries]
        rows = entries // self.weights.shape[1]
        starts = np.flatnonzero(flag_run_starts(columns)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(entries)]):
            total[columns[start]] += weights[start:stop] @ matrix.take(
                rows[start:stop], axis=0
            )


@dataclass(frozen=True)
class TermWeighting:
    """The inverse document frequency and matrix column of each hash bucket, and the passage ``width`` in terms.

    Only query terms get their own columns. Other terms contribute to a passage's norm but can never match a query, so
    they map to column zero with zero weight.
    """

    idf: np.ndarray
    column_of: np.ndarray
    width: int

    @property
    def n_columns(self) -> int:
        """The number of columns, including the placeholder column zero."""
        return int(self.column_of.max()) + 1

    def passages(self, terms: HashedWords, stride: int) -> PassageMatrix:
        """Cover each text with passages starting every ``stride`` terms, as L2-normalised sublinear TF-IDF vectors."""
        lengths = np.diff(terms.offsets)
        counts = (lengths > 0) * (1 + -(-np.maximum(lengths - self.width, 0) // stride))
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = positions_within_runs(counts) * stride
        # Pad each text with one passage width of a zero-weight sentinel bucket.
        padded = np.full(
            len(terms.hashes) + self.width * (len(counts) + 1), NUM_BUCKETS, np.int32
        )
        padded[
            np.arange(len(terms.hashes))
            + np.repeat(self.width * np.arange(len(counts)), lengths)
        ] = (terms.hashes % NUM_BUCKETS)
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.width)
        buckets = np.sort(
            windows[terms.offsets[text_indices] + self.width * text_indices + starts],
            axis=1,
        )

        is_run_start = flag_run_starts(buckets.ravel())
        is_run_start[:: self.width] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = np.zeros(buckets.size, np.float32)
        term_freqs = np.diff(run_starts, append=buckets.size).astype(np.float32)
        weights[run_starts] = (1 + np.log(term_freqs)) * self.idf[
            buckets.ravel()[run_starts]
        ]
        weights = weights.reshape(buckets.shape)
        columns = self.column_of[buckets]
        return PassageMatrix(
            text_indices,
            starts,
            columns,
            weights * (columns > 0) / np.linalg.norm(weights, axis=1)[:, None],
        )


def _count_terms(batches: Batches) -> Iterator[np.ndarray]:
    """Yield per-bucket document frequencies, the text count and the term count, separately for corpus and queries."""
    counts = np.zeros((2, NUM_BUCKETS + 2), np.int64)
    for batch in iter_text_chunks(batches):
        terms = hashed_terms(batch["text"])
        side = batch["side"].to_numpy()
        lengths = np.diff(terms.offsets)
        pairs = np.sort(
            np.repeat(np.arange(len(batch)) * NUM_BUCKETS, lengths)
            + (terms.hashes % NUM_BUCKETS).view(np.int64)
        )
        text_indices, buckets = np.divmod(pairs[flag_run_starts(pairs)], NUM_BUCKETS)
        np.add.at(counts.ravel(), side[text_indices] * counts.shape[1] + buckets, 1)
        np.add.at(counts[:, -2], side, 1)
        np.add.at(counts[:, -1], side, lengths)
    yield counts


def _gram_product(
    batches: Batches, weighting: TermWeighting, basis: np.ndarray, scales: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one partition's contribution to ``A.T @ A @ basis``, where ``A`` has one row per passage."""
    total = np.zeros_like(basis)
    for batch in iter_text_chunks(batches):
        passages = weighting.passages(hashed_terms(batch["text"]), weighting.width)
        scale = scales[batch["side"].to_numpy()[passages.owners], None]
        passages.add_transposed_product(passages.times(basis) * scale, total)
    yield total


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, rank: int, width: int, passes: int, seed: int
) -> tuple[TermWeighting, np.ndarray]:
    """Return the term weighting and a matrix whose columns are the top right singular vectors of the passage matrix.

    Passages come from the ``text`` column of both inputs. The queries get the same total weight as the corpus, which
    would otherwise dominate their rare terms. Starting from a random basis, each of the ``passes`` power iterations
    multiplies the basis by the passages' Gram matrix in a single scan. The vectors come from the Nystrom factorisation
    of the final product (Halko, Martinsson and Tropp 2011). Only the product is collected to the driver.
    """
    tagged_dfs = [
        df.select("text", F.lit(side).alias("side"))
        for side, df in enumerate((corpus, queries))
    ]
    texts = tagged_dfs[0].union(tagged_dfs[1])
    counts = sum_partition_arrays(
        texts, _count_terms, 2 * (NUM_BUCKETS + 2), np.int64
    ).reshape(2, -1)
    doc_freqs = counts[:, :NUM_BUCKETS]
    n_texts = counts[:, -2].sum()
    n_terms = counts[:, -1]
    idf = np.append(np.log((n_texts + 2) / (doc_freqs.sum(axis=0) + 1)), 0).astype(
        np.float32
    )
    is_query_term = np.append(doc_freqs[1] > 0, False)
    weighting = TermWeighting(idf, np.cumsum(is_query_term) * is_query_term, width)

    shape = (weighting.n_columns, min(rank + _OVERSAMPLING, weighting.n_columns))
    scales = (width / np.maximum(n_terms, 1)).astype(np.float32)
    product = np.random.default_rng(seed).normal(size=shape)
    for _ in range(passes):
        basis = np.ascontiguousarray(np.linalg.qr(product).Q, np.float32)
        multiply_fn = partial(
            _gram_product, weighting=weighting, basis=basis, scales=scales
        )
        product = sum_partition_arrays(
            texts, multiply_fn, basis.size, np.float32
        ).reshape(shape)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    above_tol = eigvals > 1e-6 * eigvals[-1]
    components = np.linalg.svd(
        product @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])),
        full_matrices=False,
    ).U
    return weighting, np.ascontiguousarray(components[:, :rank], np.float32)
