import pytest

import corpus_pipeline
from tallyloom.llm import jobs
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    add_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import table_to_rows

JOBS = [
    jobs.recurrent_scores,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.url_verdicts,
    jobs.text_languages,
    jobs.near_duplicate_classes,
    jobs.archive_round_trip,
    jobs.quality_verdicts,
    jobs.benchmark_leaks,
    corpus_pipeline.run,
]


def make_document_rows(texts):
    return [
        (i, text, "en", f"source{i % 3}", text and len(text) or 0)
        for i, text in enumerate(texts)
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_text(100, 60)
    benchmark_item = generate_text(101, 25)
    texts = [generate_text(seed, 200) for seed in range(20)]
    texts += [
        generate_text(20, 200).upper(),
        None,
        texts[0],
        replace_words(texts[1], [9]),
    ]
    texts += [
        f"{generate_text(24, 200)}.{passage}",
        f"{passage},{generate_text(25, 200)}",
        f"{generate_text(26, 200)} {benchmark_item}",
    ]
    data_dir = write_corpus(
        tmp_path, documents=make_document_rows(texts), benchmark=[(1, benchmark_item)]
    )
    mix_rows = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == jobs.read_corpus_table(spark, data_dir, "documents").dtypes
        for df in stage_dfs
    )
    retained_ids = [[22, 23, 24, 25, 26], [24, 25, 26], [24, 25, 26], [24, 25]]
    assert [sorted(row[0] for row in table_to_rows(df)) for df in stage_dfs] == [
        [*range(20), *ids] for ids in retained_ids
    ]
    texts[24:26] = [text.replace(passage, "") for text in texts[24:26]]
    clean_rows = [make_document_rows(texts)[i] for i in [*range(20), 24, 25]]
    assert sorted(table_to_rows(stage_dfs[-1])) == clean_rows

    total_words = sum(len(words(row[1])) for row in clean_rows)
    for source_idx, weight in enumerate(jobs.SOURCE_WEIGHTS):
        sampled_words = sum(
            len(words(row.text))
            for row in mix_rows
            if row.source == f"source{source_idx}"
        )
        assert sampled_words == pytest.approx(total_words * weight / 8, abs=0.5)


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_good_quality, {2, 3}),
        (corpus_pipeline.keep_one_of_each_class, {None, 1, 2, 3}),
        (corpus_pipeline.cut_repeated_passages, {None, 1, 3}),
        (corpus_pipeline.drop_contaminated, {None, 1, 2, 3}),
        (corpus_pipeline.mix_sources, {2, 3}),
    ],
)
def test_each_stage_handles_edge_cases(spark, tmp_path, stage, ids):
    rows = [
        (None,) * 5,
        (1, "", "", "", 0),
        *[(2, generate_text(1, 90), "en", "a", 1)] * 2,
        (3, generate_text(2, 20_000), *[None] * 3),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows, jobs.SCHEMAS["documents"]),
        "kept",
        "size",
        "contaminated",
    )
    result_df = stage(spark, docs_df, write_corpus(tmp_path))
    assert result_df.columns[:5] == corpus_pipeline.COLUMNS
    assert {row.doc_id for row in result_df.collect()} == ids


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
