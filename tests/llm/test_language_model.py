import math
import zlib
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tallyloom.llm import recurrent
from tallyloom.llm.jobs import recurrent_scores
from tallyloom.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from tallyloom.llm.recurrent import END, Network
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import to_sorted_pandas, load

SMALL_SETTINGS = LanguageModelConfig(
    common_words=40, named_words=20, classes=4, rounds=2, replica_tokens=4000, steps=64
)


@pytest.fixture
def network():
    untrained = Network.from_frequencies(
        np.arange(9.0, 0, -1), classes=3, hidden=4, seed=0
    )
    return untrained.like(
        np.random.default_rng(0).normal(0, 0.5, len(untrained.weights))
    )


def reference_unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*words(text, lower=True), None]]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )


def test_gradient_matches_finite_differences(network):
    sequences = [
        np.array(tokens) for tokens in ([3, 8, 3, END], [5, END], [1, 2, 7, 4, 6, END])
    ]
    token_stream = np.concatenate(sequences)
    inputs, targets = (
        tokens.reshape(2, 6).T for tokens in (np.roll(token_stream, 1), token_stream)
    )
    gradient, _ = network.gradient(inputs, targets, np.zeros((4, 2)))
    perturbations = 1e-6 * np.eye(len(gradient))
    log_likelihoods = [
        [
            network.like(network.weights + delta).log_likelihoods(sequences).sum()
            for delta in (-eps, eps)
        ]
        for eps in perturbations
    ]
    assert_allclose(gradient, -np.diff(log_likelihoods).ravel() / 2e-6, atol=1e-6)


def test_factored_softmax_sums_to_one(network):
    hidden_states = np.tile([0.3, -0.2, 0.9, 0.1], (9, 1))
    assert np.exp(
        network._log_probabilities(hidden_states, np.arange(9))
    ).sum() == pytest.approx(1)


def test_scores_are_independent_of_windowing_and_batching(network, monkeypatch):
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 9, length), END) for length in (0, 70, 5, 300, 5)
    ]
    unbatched_scores = [
        network.log_likelihoods([sequence])[0] for sequence in sequences
    ]
    monkeypatch.setattr(recurrent, "_SCORED_AT_ONCE", 7)
    monkeypatch.setattr(recurrent, "_SCORED_LANES", 3)
    assert_allclose(network.log_likelihoods(sequences), unbatched_scores)


def test_learns_word_order_regardless_of_partitioning(spark):
    cycle = "one two three four five six".split() * 12
    docs_df = documents(spark, [(i, " ".join(cycle[i % 6 :])) for i in range(400)])
    model, repartitioned_model = (
        fit_language_model(docs_df.repartition(n), SMALL_SETTINGS) for n in (1, 7)
    )
    assert_allclose(
        model.network.weights, repartitioned_model.network.weights, atol=1e-4
    )
    eval_df = documents(spark, [(1, " ".join(cycle)), (2, " ".join(reversed(cycle)))])
    scores_pdf = to_sorted_pandas(score_documents(eval_df, model), "doc_id")
    assert scores_pdf.base_score[0] == pytest.approx(scores_pdf.base_score[1])
    assert scores_pdf.perplexity[0] < 1.5 < 20 < scores_pdf.perplexity[1]


def test_untrained_network_matches_unigram_baseline_on_edge_cases(spark):
    train_rows = [
        (1, None),
        (2, ""),
        (None, "É é A a " + "x" * 99),
        (3, generate_text(1, 20_000)),
        *[(4, generate_text(2, 30))] * 2,
    ]
    model = fit_language_model(
        documents(spark, train_rows),
        LanguageModelConfig(common_words=40, rounds=1, learning_rate=0),
    )
    result_df = score_documents(
        add_conflicting_columns(
            documents(spark, [*train_rows, (5, "unseen\xa0word the")]), "score"
        ),
        model,
    )
    actual = result_df.collect()
    assert len(actual) == 7
    expected = list(
        reference_unigram_scores(
            [text for _, text in train_rows], [row.text for row in actual]
        )
    )
    assert_allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in actual],
        expected,
        rtol=1e-10,
    )
    assert_allclose(
        [row.score for row in actual], [row.base_score for row in actual], rtol=1e-5
    )
    assert_conflicting_columns_preserved(result_df, actual)


def test_job_matches_reference_counts_and_beats_baseline_on_held_out_documents(
    spark, sample_dir
):
    docs_pdf = load(sample_dir, "documents").sort_values("doc_id")
    result_pdf = to_sorted_pandas(recurrent_scores(spark, sample_dir), "doc_id")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs_pdf.doc_id]
    )
    assert list(result_pdf.held_out) == list(held_out)
    expected = list(reference_unigram_scores(docs_pdf.text[~held_out], docs_pdf.text))
    assert_allclose(result_pdf[["n_tokens", "n_known", "base_score"]], expected)
    assert set(result_pdf.train_tokens) == {result_pdf.n_tokens[~held_out].sum()}
    assert (result_pdf.score > result_pdf.base_score)[held_out].mean() > 0.9
