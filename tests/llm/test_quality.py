import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.jobs import quality_verdicts
from tallyloom.llm.quality import (
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpora import (
    LANGUAGES,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, to_sorted_pandas, load

SCHEMA = "text string, lang string"
BASE = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_by_brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (generate_text(seed, 300, lang), lang)
        for seed in range(12)
        for lang in LANGUAGES
    ]
    rows += [
        ("### 123 ###", "en"),
        (None, "en"),
        ("", "de"),
        ("too rare", "fr"),
        ("unlabelled", None),
    ]
    return fit_language_profiles(documents(spark, rows, SCHEMA), common_words=8)


def test_language_profiles_contain_common_words_and_ignore_noise(references):
    assert {lang: set(profile.word_shares) for lang, profile in references.items()} == {
        lang: set(common_words) for lang, (common_words, _) in LANGUAGES.items()
    }
    assert sum(references["en"].word_shares.values()) == pytest.approx(0.3, abs=0.03)
    assert references["en"].class_shares[2:] == [0, 0, 0, 0]


def test_jensen_shannon_distance_matches_known_values(spark):
    distances = [
        jensen_shannon_distance(F.lit([1.0, 0.0]), distribution)
        for distribution in ([1, 0], [0, 1], [0.5, 0.5])
    ]
    assert_rows_equal(spark.range(1).select(*distances), [(0.0, 1.0, 0.5579230453)])


def test_base_metrics_match_brute_force_on_edge_cases(spark, references):
    repeated_ngram = "a b c d e"
    texts = [
        None,
        None,
        "",
        " \n\n ",
        "😀 <b>\xa0|",
        "x " * 6,
        "a\n\na\n \n \na \na\r\n",
        f"{repeated_ngram} A b c d e",
    ]
    texts += [
        f"{repeated_ngram} {generate_text(1, length)} {repeated_ngram}"
        for length in (39, 40)
    ] + [generate_text(2, 30_000) + " la" * 9000]
    result_df = evaluate_quality(
        add_conflicting_columns(
            documents(spark, [(text, "en") for text in texts], SCHEMA), "kept"
        ),
        references,
    )
    actual = result_df.collect()
    assert len(actual) == len(texts)
    assert [tuple(row[name] for name in BASE) for row in actual] == [
        base_by_brute_force(row.text) for row in actual
    ]
    assert not any(row.kept for row in actual if row.base_failed)
    assert_conflicting_columns_preserved(result_df, actual)


def test_rejects_divergent_documents_unless_they_cannot_be_scored(spark, references):
    text = generate_text(50, 300)
    keywords = " ".join(word for word in text.split() if word not in LANGUAGES["en"][0])
    expected = [
        (text, "en", "en", True),
        (text, "de", "en", True),
        (generate_text(50, 300, "de"), None, "de", True),
        (text.upper(), "en", "en", False),
        (text.replace(" ", "$$$ "), "en", "en", False),
        (keywords, "fr", None, True),
        (generate_text(50, 12).upper(), "en", None, True),
    ]
    result_df = evaluate_quality(
        documents(spark, [*(row[:2] for row in expected), (keywords, "en")], SCHEMA),
        references,
    )
    actual = {
        (row.text, row.lang): (row.reference, row.kept) for row in result_df.collect()
    }
    assert [(*row[:2], *actual[row[:2]]) for row in expected] == expected
    assert not actual[keywords, "en"][1]


def test_job_uses_no_python_udfs_and_matches_labels(spark, sample_dir, capsys):
    result_df = quality_verdicts(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    result_pdf = to_sorted_pandas(result_df, "doc_id")
    docs_pdf = load(sample_dir, "documents").sort_values("doc_id")
    assert list(result_pdf[BASE].itertuples(index=False)) == list(
        map(base_by_brute_force, docs_pdf.text)
    )
    pass_rates = (
        result_pdf[~result_pdf.base_failed]
        .merge(load(sample_dir, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[0] < 0.2 and pass_rates[1] > 0.99
