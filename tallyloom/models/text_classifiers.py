"""Binary linear classifiers over term counts, trained on documents labelled 0 or 1. Document ids must be unique."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.missing import sum_or_zero
from tallyloom.functions.text import terms
from tallyloom.operators.joins import skew_aware_join
from tallyloom.operators.sampling import dealt, sample_at_most
from tallyloom.operators.series import FLOAT_TOLERANCE
from tallyloom.operators.text import term_counts
from tallyloom.session import create_small_df
from tallyloom.sources.files import read_parquet, write_parquet
from tallyloom.sources.workspace import checkpoint_df, checkpoint_with_metrics

log = logging.getLogger(__name__)

CLASSES = [0, 1]

_WEIGHTS_SCHEMA = "term string, weight double"
_CONSTANTS_SCHEMA = "intercept double, threshold double"


@dataclass(frozen=True)
class TermModel:
    """A linear text classifier with a ``(term, weight)`` table of any size, an intercept and a decision threshold.

    Scores above ``threshold`` predict class 1. A model that was not trained on both classes has no ``intercept`` and
    returns NULL scores.
    """

    weights: DataFrame
    intercept: float | None
    threshold: float = 0.0

    def classify(
        self, docs: DataFrame, key_cols: Sequence[str], text: str, score_col: str
    ) -> DataFrame:
        """Return each document's identifying ``key_cols``, ``score_col`` and ``predicted``. Unseen terms add 0."""
        weighted_terms = skew_aware_join(
            term_counts(docs, key_cols, text), self.weights, ["term"], "left"
        )
        # Decimal sums are order-independent, so identical term counts produce identical scores.
        weighted_sum = sum_or_zero(
            F.expr("cast(n_occurrences * weight AS decimal(28, 15))")
        ).cast("double")
        scored = weighted_terms.groupBy(*key_cols).agg(
            (weighted_sum + F.lit(self.intercept)).alias(score_col)
        )
        return scored.withColumn(
            "predicted", (F.col(score_col) > self.threshold).cast("int")
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        write_parquet(self.weights, f"{path}/weights")
        constants = create_small_df(
            self.weights.sparkSession,
            [(self.intercept, self.threshold)],
            _CONSTANTS_SCHEMA,
        )
        write_parquet(constants, f"{path}/constants")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermModel":
        """Load a saved model from ``path``."""
        constants = read_parquet(spark, f"{path}/constants", _CONSTANTS_SCHEMA).first()
        return cls(read_parquet(spark, f"{path}/weights", _WEIGHTS_SCHEMA), *constants)


def _count_classes(docs: DataFrame, label: str) -> tuple[int, int]:
    return docs.agg(*[F.count_if(F.col(label) == value) for value in CLASSES]).first()


def fit_naive_bayes(docs: DataFrame, text: str, label: str) -> TermModel:
    """Fit multinomial naive Bayes with add-one smoothing on all labelled documents. Scores are class 1 log odds."""
    n_negative, n_positive = _count_classes(docs, label)
    if not (n_negative and n_positive):
        return TermModel(create_small_df(docs.sparkSession, [], _WEIGHTS_SCHEMA), None)
    occurrences = docs.filter(F.col(label).isin(CLASSES)).select(
        label, F.explode(terms(text)).alias("term")
    )
    counts = occurrences.groupBy("term").agg(
        *[F.count_if(F.col(label) == c).alias(f"in{c}") for c in CLASSES]
    )
    counts, (n_terms, total0, total1) = checkpoint_with_metrics(
        counts, F.count("*"), sum_or_zero("in0"), sum_or_zero("in1")
    )
    weight = F.log(
        (F.col("in1") + 1)
        / (F.col("in0") + 1)
        * ((total0 + n_terms) / max(total1 + n_terms, 1))
    )
    return TermModel(
        counts.select("term", weight.alias("weight")),
        math.log(n_positive / n_negative),
        FLOAT_TOLERANCE,
    )


def fit_linear_svm(
    docs: DataFrame,
    id_col: str,
    text: str,
    label: str,
    c: float = 1.0,
    max_examples: int = 1_000_000,
    tolerance: float = 1e-3,
    max_iterations: int = 5000,
) -> TermModel:
    """Fit a linear SVM on unscaled counts, minimising ``c`` times the summed hinge loss plus half the squared weights.

    Trains on the labelled documents, sampled by id down to about ``max_examples`` if there are more. Every term in the
    training set gets its own weight. Training stops when the objective converges to within ``tolerance``, relative to
    its initial value. Logs a warning if ``max_iterations`` is reached first.
    """
    spark, (n_negative, n_positive) = docs.sparkSession, _count_classes(docs, label)
    if not (n_negative and n_positive):
        return TermModel(create_small_df(spark, [], _WEIGHTS_SCHEMA), None)
    train_df = sample_at_most(
        docs.filter(F.col(label).isin(CLASSES)),
        id_col,
        max_examples,
        n_negative + n_positive,
    )
    # Append an empty placeholder term to every document so the vocabulary is never empty. It gets no weight.
    tokens = F.array_append(F.coalesce(terms(text), F.array()), "").alias("terms")
    train_df = dealt(
        train_df, [id_col], min(n_negative + n_positive, max_examples)
    ).select(label, tokens)
    train_df, (n_examples,) = checkpoint_with_metrics(train_df, F.count("*"))
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    ).fit(train_df)

    stopping_params = {"tol": tolerance, "maxIter": max_iterations}
    classifier = LinearSVC(
        labelCol=label,
        regParam=1 / (c * n_examples),
        standardization=False,
        **stopping_params,
    )
    # Every iteration runs a Spark job, so checkpoint the examples to drop the vocabulary from their lineage.
    svm_model = classifier.fit(
        checkpoint_df(vectorizer.transform(train_df).select(label, "features"))
    )
    if svm_model.summary().totalIterations >= max_iterations:
        log.warning(
            "the support vector classifier had not settled after %d iterations",
            max_iterations,
        )
    weights = pa.table(
        {"term": vectorizer.vocabulary, "weight": svm_model.coefficients.toArray()}
    )
    return TermModel(
        spark.createDataFrame(weights).filter("term != ''"), svm_model.intercept
    )


def naive_bayes(docs: DataFrame, id_col: str, text: str, label: str) -> DataFrame:
    """Fit naive Bayes and return each document's ``log_odds`` of class 1 and ``predicted`` class."""
    return fit_naive_bayes(docs, text, label).classify(
        docs, [id_col, label], text, "log_odds"
    )


def linear_svm(
    docs: DataFrame, id_col: str, text: str, label: str, **options
) -> DataFrame:
    """Run ``fit_linear_svm`` with ``options`` and return each document's ``decision_value`` and ``predicted`` class."""
    return fit_linear_svm(docs, id_col, text, label, **options).classify(
        docs, [id_col, label], text, "decision_value"
    )
