import json
import re
from collections import Counter

import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tallyloom.models.text_classifiers import fit_linear_svm, linear_svm, naive_bayes
from tallyloom.operators import markov
from tallyloom.plans.reviews import jobs
from tallyloom.plans.reviews.sql import MARKOV_TRANSITIONS
from tallyloom.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    to_sorted_pandas,
    load,
    table_to_rows,
    run_sql,
)


def test_svm_classifies_all_reviews(spark, data_dir):
    reviews = (
        load(data_dir, "reviews")
        .drop_duplicates()
        .sort_values("review_id", ignore_index=True)
    )
    actual = to_sorted_pandas(jobs.review_linear_svm(spark, data_dir), "review_id")
    assert list(actual.review_id) == list(reviews.review_id)
    assert list(actual.predicted) == list(actual.decision_value > 0)
    assert (actual.predicted == actual.liked)[actual.liked.notna()].mean() > 0.85
    assert actual.groupby(reviews.body.fillna("")).decision_value.nunique().max() == 1


def test_svm_beats_majority_baseline_on_held_out_reviews(spark, sample_dir):
    reviews = read_table(spark, sample_dir, "reviews", ["liked"]).distinct()
    masked_df = reviews.withColumn(
        "shown", F.expr("if(review_id % 5 = 0, NULL, liked)")
    )
    holdout_df = linear_svm(masked_df, "review_id", "body", "shown").where(
        "shown IS NULL"
    )
    actual = to_sorted_pandas(holdout_df.join(reviews, "review_id"))
    assert (actual.predicted == actual.liked).mean() > actual.liked.value_counts(
        normalize=True
    ).max() + 0.05


@pytest.mark.parametrize("max_examples", [1000, 50])
def test_unseen_terms_leave_the_svm_score_unchanged(spark, max_examples, caplog):
    docs = spark.range(400).selectExpr(
        "id", "concat(if(id % 2 = 0, 'bad', 'good'), ' own', id) AS text", "id % 2 AS y"
    )
    model = fit_linear_svm(docs, "id", "text", "y", max_examples=max_examples)
    assert model.weights.count() == pytest.approx(2 + min(400, max_examples), abs=20)
    assert "not settled" not in caplog.text
    test_df = spark.createDataFrame(
        enumerate(["", "never seen", "good", "good novelty"]), "id int, text string"
    )
    empty, unseen, good, good_and_unseen = to_sorted_pandas(
        model.classify(test_df, ["id"], "text", "score"), "id"
    ).score
    assert empty == unseen < good == good_and_unseen


def test_saved_models_score_new_reviews_and_report_accuracy(
    spark, sample_dir, tmp_path
):
    reviews = read_table(spark, sample_dir, "reviews").distinct()
    scored_df = jobs.review_model_scoring(spark, sample_dir, str(tmp_path))
    actual = to_sorted_pandas(scored_df, "review_id")
    test_set = actual[actual.role == "test"]
    assert len(actual) == reviews.count() and len(test_set) == -(
        -actual.liked.count() // 5
    )
    assert list(actual.role == "new") == list(actual.liked.isna())
    (report,) = json.loads((tmp_path / "test_accuracy.json").read_text())
    assert (
        0.65
        < report["svm_accuracy"]
        == pytest.approx((test_set.svm_predicted == test_set.liked).mean())
    )

    masked_df = scored_df.selectExpr(
        "review_id", "if(role = 'train', liked, NULL) AS shown"
    ).join(reviews, "review_id")
    assert_allclose(
        actual.log_odds,
        to_sorted_pandas(
            naive_bayes(masked_df, "review_id", "body", "shown"), "review_id"
        ).log_odds,
    )
    rescored = to_sorted_pandas(
        jobs.score_reviews(
            reviews.select("review_id", "body"), str(tmp_path / "models")
        ),
        "review_id",
    )
    assert list(rescored.decision_value) == list(actual.decision_value)


@pytest.mark.parametrize("classify", [naive_bayes, linear_svm])
def test_single_class_training_data_yields_null_predictions(spark, classify):
    docs = spark.createDataFrame(
        [(1, "aa bb", 1), (2, "aa", None)], "id int, text string, y int"
    )
    assert_rows_equal(
        classify(docs, "id", "text", "y"), [(1, 1, None, None), (2, None, None, None)]
    )


@pytest.mark.parametrize("classify", [naive_bayes, linear_svm])
def test_empty_vocabulary_predicts_majority_class(spark, classify):
    docs = spark.createDataFrame(
        [(1, "a", 1), (2, None, 1), (3, "", 0), (4, "unseen", None)],
        "id int, text string, y int",
    )
    assert (
        list(to_sorted_pandas(classify(docs, "id", "text", "y")).predicted) == [1] * 4
    )


def test_generated_sentences_use_known_transitions_and_are_not_in_corpus(
    spark, data_dir
):
    trigrams = {row[:3] for row in table_to_rows(run_sql(data_dir, MARKOV_TRANSITIONS))}
    bodies = [
        " ".join(body.split()) for body in load(data_dir, "reviews").body.dropna()
    ]
    corpus_sentences = {
        sentence for body in bodies for sentence in re.split(r"(?<=[.!?]) ", body)
    }
    actual = to_sorted_pandas(jobs.markov_sentences(spark, data_dir), "sentence_no")
    assert list(actual.sentence_no) == list(range(1, 1001))
    assert actual.sentence.notna().mean() > 0.5
    for sentence in actual.sentence.dropna():
        words = ["", "", *sentence.split(" "), ""]
        assert len(sentence) <= 50
        assert sentence not in corpus_sentences
        assert set(zip(words, words[1:], words[2:])) <= trigrams


@pytest.mark.parametrize("copies", [1, 1000], ids=["rare states", "common states"])
def test_words_are_sampled_in_proportion_to_their_counts(spark, copies):
    corpus = spark.range(10 * copies).selectExpr(
        "elt(1 + int(id % 10 > 5) + int(id % 10 > 8), 'a m n x', 'b m n y', 'c m n z')"
    )
    sentence_counts = Counter(
        to_sorted_pandas(
            markov.markov_sentences(corpus.toDF("sentence"), 5000, tries=1)
        ).sentence
    )
    expected_probs = {
        None: 0.46,
        "a m n y": 0.18,
        "b m n x": 0.18,
        "a m n z": 0.06,
        "c m n x": 0.06,
        "b m n z": 0.03,
        "c m n y": 0.03,
    }
    assert {
        sentence: count / 5000 for sentence, count in sentence_counts.items()
    } == pytest.approx(expected_probs, abs=0.025)


def test_random_walk_step_reads_only_required_shards(spark, monkeypatch):
    corpus = spark.range(600).selectExpr(
        "concat_ws(' ', id % 30, id % 100, 'n', id) AS sentence"
    )
    expected = table_to_rows(markov.markov_sentences(corpus, 2, tries=1))
    original_advance = markov._advance
    row_counts = []
    monkeypatch.setattr(
        markov,
        "_advance",
        lambda *args: row_counts.append(args[1].count()) or original_advance(*args),
    )
    assert_rows_equal(
        markov.markov_sentences(corpus, 2, tries=1, moves_per_shard=30), expected
    )
    assert 0 < max(row_counts) < 4 * 2 * 30
