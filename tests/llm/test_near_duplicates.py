import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm import signature_tree
from tallyloom.llm.jobs import near_duplicate_classes
from tallyloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyloom.llm.signature_tree import SignatureTrees
from tallyloom.llm.sql import NEAR_DUPLICATE_CLASSES
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_clusters(rows, width=5, threshold=Fraction(3, 4)):
    token_lists = [words(row.text, lower=True) for row in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    neighbours = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if a and b and len(a & b) >= threshold * len(a | b)
        }
        for a in shingle_sets
    ]
    for index, shingles in enumerate(shingle_sets):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        doc_ids = [
            rows[node].doc_id for node in visited if rows[node].doc_id is not None
        ]
        yield len(shingles), min(doc_ids, default=None), len(
            neighbours[index] - {index}
        )


@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12),
    st.sampled_from([1, 16 * 5040]),
)
def test_traversal_finds_all_similar_pairs_despite_bit_collisions(
    token_sets, multiplier
):
    trees = SignatureTrees(
        [np.array(sorted(tokens)) * multiplier for tokens in token_sets], Fraction(1, 2)
    )
    root = trees.tree(0, len(token_sets))
    pairs = combinations(enumerate(token_sets), 2)
    assert sorted(trees.links(root, root)) == [
        (i, j) for (i, a), (j, b) in pairs if 2 * len(a & b) >= len(a | b)
    ]


def test_two_dense_clusters_need_few_comparisons(monkeypatch):
    rng = np.random.default_rng(0)
    original_overlap = signature_tree.greatest_overlap
    calls = []
    monkeypatch.setattr(
        signature_tree,
        "greatest_overlap",
        lambda a, b: calls.append(1) or original_overlap(a, b),
    )
    base_sets = rng.integers(2**62, size=(2, 300))
    token_sets = [
        np.sort(np.append(base[2:], rng.integers(2**62, size=2)))
        for base in base_sets
        for _ in range(100)
    ]
    trees = SignatureTrees(token_sets, Fraction(3, 4))
    root = trees.tree(0, 200)
    assert len(list(trees.spanning_links(root, root, np.arange(200)))) == 198
    assert len(calls) < 5 * 200


def test_clustering_handles_edge_cases_chains_and_dense_clusters(spark):
    rng = random.Random(0)
    base_text = generate_text(1, 100)
    boundary_text = generate_text(2, 20)
    long_text = generate_text(3, 40_000)
    texts = [
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
        long_text,
        replace_words(long_text, [5]),
    ]
    texts += [
        boundary_text,
        " ".join(boundary_text.split()[:16]),
        " ".join(boundary_text.split()[5:]),
    ]
    texts += [
        replace_words(base_text, rng.sample(range(100), rng.randint(0, 4)), tag)
        for tag in range(120)
    ]
    texts += [
        " ".join(generate_text(4, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        f"{generate_text(5, 60)} {generate_text(seed, 30)}" for seed in range(10, 40)
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [
        (None, base_text),
        (None, generate_text(6, 9)),
        (None, None),
        rows[0],
        rows[3],
        (rows[3][0], generate_text(7, 9)),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "component_id")
    result_df = cluster_near_duplicates(docs_df, count_links=True, tree_shingles=2**13)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    assert [(row.n_shingles, row.component_id, row.n_links) for row in actual] == list(
        brute_force_clusters(actual)
    )
    assert_conflicting_columns_preserved(result_df, actual)


def test_clustering_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("abcdefgh", k=rng.randint(1, 9)))) for i in range(400)
    ]
    actual = cluster_near_duplicates(
        documents(spark, rows), 0.5, width=2, tree_shingles=2**12
    ).collect()
    expected = [stats[:2] for stats in brute_force_clusters(actual, 2, Fraction(1, 2))]
    assert [(row.n_shingles, row.component_id) for row in actual] == expected


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [(3, replace_words(text, [50])), (None, other_text), (8, None), (9, "")]
    rows = [*expected, *expected, (5, text), (None, text)]
    assert_rows_equal(drop_near_duplicates(documents(spark, rows)), expected)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_classes(spark, sample_dir), sample_dir, NEAR_DUPLICATE_CLASSES
    )
