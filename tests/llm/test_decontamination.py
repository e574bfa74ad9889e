"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from tallyloom.llm.decontamination import (
    ItemIndex,
    SearchConfig,
    lcs_length,
    find_leaks,
)
from tallyloom.llm.jobs import benchmark_leaks
from tallyloom.llm.latent import fit_latent_space
from tallyloom.llm.words import hashed_terms
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_sorted_pandas, load

ITEMS = "item_id bigint, text string, answer string"


def build_dense_vectors(weighting, texts, stride):
    passages = weighting.passages(hashed_terms(pa.array(texts)), stride)
    return passages.owners, passages.times(
        np.eye(weighting.n_columns, dtype=np.float32)
    )


def surround_with_text(seed, text):
    return f"{generate_text(1000 + seed, 40 + seed % 50)} {text} {generate_text(5000 + seed, 60)}"


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_lcs_length_matches_recursive_definition(a, b):
    @cache
    def reference_lcs(i, j):
        if i < 0 or j < 0:
            return 0
        return (
            reference_lcs(i - 1, j - 1) + 1
            if a[i] == b[j]
            else max(reference_lcs(i - 1, j), reference_lcs(i, j - 1))
        )

    assert lcs_length(a, b) == reference_lcs(len(a) - 1, len(b) - 1)


def test_randomised_svd_approximates_exact_svd(spark):
    corpus = [generate_text(seed, 96) for seed in range(60)]
    queries = [generate_text(seed, 32) for seed in range(100, 130)]
    dfs = (
        documents(spark, list(zip(texts)), "text string") for texts in (corpus, queries)
    )
    weighting, components = fit_latent_space(*dfs, rank=10, width=32, passes=3, seed=0)
    matrix = np.vstack(
        [
            build_dense_vectors(weighting, corpus, 32)[1] / np.sqrt(180),
            build_dense_vectors(weighting, queries, 32)[1] / np.sqrt(30),
        ]
    )
    assert_allclose(components.T @ components, np.eye(10), atol=1e-4)
    assert np.linalg.norm(matrix @ components) > 0.97 * np.linalg.norm(
        np.linalg.svdvals(matrix)[:10]
    )


def test_search_has_high_recall_with_more_items_than_dimensions(spark):
    rng = random.Random(0)
    items = [generate_text(seed, 15 + seed % 60) for seed in range(400)]
    paraphrases = [
        replace_words(
            item, rng.sample(range(len(item.split())), len(item.split()) // 5)
        )
        for item in items
    ]
    corpus = [
        surround_with_text(seed, text) for seed, text in enumerate(paraphrases[:200])
    ]
    dfs = (
        documents(spark, list(zip(texts)), "text string") for texts in (corpus, items)
    )
    weighting, components = fit_latent_space(*dfs, rank=128, width=32, passes=1, seed=0)
    items_table = pa.table({"item_id": range(400), "text": items, "answer": [""] * 400})
    index = ItemIndex(items_table, weighting, components, SearchConfig())
    candidate_pairs = {
        (doc_idx, item_idx)
        for doc_idx, item_idx, _, _ in index.candidates(hashed_terms(pa.array(corpus)))
    }
    (doc_indices, doc_vectors), (item_indices, item_vectors) = build_dense_vectors(
        weighting, corpus, 16
    ), build_dense_vectors(weighting, items, 16)
    exact_pairs = {
        (doc_indices[row], item_indices[column])
        for row, column in np.argwhere(
            doc_vectors @ item_vectors.T >= SearchConfig().cosine
        )
    }
    assert len(candidate_pairs & exact_pairs) >= 0.95 * len(exact_pairs) >= 190
    assert len(candidate_pairs) < 0.05 * 200 * 400


def test_find_leaks_handles_copies_paraphrases_answers_and_edge_cases(spark):
    first_item = generate_text(1, 40)
    second_item = generate_text(2, 30)
    long_item = generate_text(3, 400)
    half_replaced = replace_words(second_item, range(1, 30, 2))
    items = [
        *[(1, first_item, None)] * 2,
        (2, second_item, "Forty-two!"),
        (None, long_item, ""),
        (3, None, "x"),
        (4, "", ""),
    ]
    expected = [
        (1, surround_with_text(1, first_item.upper().replace(" ", ", ")), [1]),
        (2, surround_with_text(2, replace_words(first_item, range(0, 40, 4))), [1]),
        (3, surround_with_text(3, f"{half_replaced} so forty-two"), [2]),
        (4, surround_with_text(3, half_replaced), []),
        (5, surround_with_text(5, " ".join(sorted(first_item.split()))), []),
        (6, surround_with_text(6, " ".join(first_item.split()[:6])), []),
        (7, surround_with_text(7, " ".join(long_item.split()[200:240])), [None]),
        (None, f"{second_item} {generate_text(8, 40_000)} {first_item}", [1, 2]),
        *[(9, first_item, [1])] * 2,
        (10, None, []),
        (11, "... !", []),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, expected, "doc_id bigint, text string, truth array<bigint>"),
        "leaks",
    )
    result_df = find_leaks(
        docs_df,
        documents(spark, items, ITEMS),
        SearchConfig(block_bytes=1000),
        answer_col="answer",
    )
    actual = result_df.collect()
    assert len(actual) == len(expected)
    assert [
        (row.contaminated, [leak.item_id for leak in row.leaks]) for row in actual
    ] == [(bool(row.truth), row.truth) for row in actual]
    assert_conflicting_columns_preserved(result_df, actual)


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = find_leaks(
        documents(spark, [(1, generate_text(1, 50))]), documents(spark, [], ITEMS)
    ).collect()
    assert (row.contaminated, row.leaks) == (False, [])


def test_job_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalise, load(sample_dir, "benchmark").text))
    docs_pdf = load(sample_dir, "documents")
    expected = [
        any(item in text for item in items)
        for text in map(normalise, docs_pdf.sort_values("doc_id").text)
    ]
    assert (
        list(
            to_sorted_pandas(benchmark_leaks(spark, sample_dir), "doc_id").contaminated
        )
        == expected
    )
