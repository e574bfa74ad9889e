from collections import Counter

import pytest

from tallyloom.llm.jobs import source_mix
from tallyloom.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tallyloom.session import setting, create_small_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, table_to_rows

SCHEMA = "doc_id bigint, text string, source string"


def reference_mix_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        rate = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            w for n, w in weights.items() if n not in capped
        )
        newly_capped = {
            n: 3 * source_sizes[n]
            for n, w in weights.items()
            if n not in capped and w * rate > 3 * source_sizes[n]
        }
        if not newly_capped:
            return {name: weight * rate for name, weight in weights.items()} | capped
        capped |= newly_capped


def assert_exact_mix(rows):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_mix_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        epochs = sampled_sizes[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert (
        max(
            Counter(
                row.source for row in rows if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_plan_mix_handles_edge_cases(spark):
    sources = ["hot"] * 5 + ["Z", "é", "\U0001f600", "\uffff", None]
    rows = [(i, generate_text(i, i % 40), sources[i % 10]) for i in range(300)]
    rows += [
        (None, None, "bare"),
        (None, "a b", ""),
        (300, generate_text(0, 30_000), "hot"),
        *[(7, "x y z", None)] * 9,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows, SCHEMA), "size", "taken")
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    actual = plan_df.collect()
    assert len(actual) == len(rows)
    assert all(row.size == len(words(row.text)) for row in actual)
    assert_exact_mix(actual)
    assert_conflicting_columns_preserved(plan_df, actual)


def test_high_cardinality_sources_stay_distributed_across_partitions(
    spark, no_broadcast
):
    docs_df = documents(
        spark, [(i, "a " * (2000 // (i + 1)), f"host{i}") for i in range(1500)], SCHEMA
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
        partition_sizes = Counter(
            row.task
            for row in weights_df.selectExpr(
                "*", "spark_partition_id() AS task"
            ).collect()
        )
    assert max(partition_sizes.values()) < 750
    actual = plan_mix(docs_df, weights_df).collect()
    targets = reference_mix_targets({row.source: row.size for row in actual})
    assert {row.source: row.target for row in actual} == pytest.approx(targets)


def test_oversized_mix_caps_every_source_at_max_epochs(spark):
    docs_df = documents(
        spark, [(1, "a b", "x"), (2, "c d e", "y"), (3, None, "z")], SCHEMA
    )
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), share=10)
    assert_rows_equal(plan_df.select("doc_id", "taken"), [(1, 6), (2, 9), (3, 0)])


def test_apply_mix_repeats_epochs_and_truncates_last_document(spark):
    docs_df = documents(
        spark, [(1, " a\tb\n c d", "rare"), (2, "e f g h i j k", "unwanted")], SCHEMA
    )
    weights_df = create_small_df(
        spark,
        [("rare", 1.0), ("absent", 9.0), ("unwanted", None)],
        "source string, weight double",
    )
    mix_df = apply_mix(plan_mix(docs_df, weights_df)).select(
        "doc_id", "epoch", "taken", "text"
    )
    assert_rows_equal(
        mix_df,
        [(1, 0, 4, " a\tb\n c d"), (1, 1, 4, " a\tb\n c d"), (1, 2, 3, " a\tb\n c")],
    )


def test_job_meets_targets_and_is_deterministic_across_partition_counts(
    spark, sample_dir
):
    plan_df = source_mix(spark, sample_dir)
    assert_exact_mix(plan_df.collect())
    with setting(spark, "spark.sql.shuffle.partitions", "37"):
        rerun_rows = table_to_rows(source_mix(spark, sample_dir))
    assert_rows_equal(plan_df, rerun_rows, tolerance=0)
