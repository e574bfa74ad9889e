"""Text analytics jobs. Redelivered reviews are deduplicated; identical texts with different IDs are all kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models.text_classifiers import (
    CLASSES,
    TermModel,
    fit_linear_svm,
    fit_naive_bayes,
    linear_svm,
    naive_bayes,
)
from tallyloom.operators import markov, text
from tallyloom.operators.cleaning import dedup_first, normalize_labels
from tallyloom.operators.sampling import train_test_split
from tallyloom.operators.series import FLOAT_TOLERANCE
from tallyloom.plans.retail.cleaning import VALID_RATING_RANGE
from tallyloom.session import run_concurrently, spread
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobOutput, staging


def _load_reviews(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "reviews")
        .select("review_id", "body", *cols)
        .distinct(),
        "review_id",
    )


def word_frequencies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write lemmatized review tokens without stop words, and return occurrence and review counts per term."""
    lexicon = read_table(spark, data_dir, "lexicon")
    tokens = text.normalize_tokens(
        _load_reviews(spark, data_dir), "review_id", "body", lexicon
    )
    saved_tokens = JobOutput(spark, "reviews", out_dir).table("review_tokens", tokens)
    return text.word_frequencies(saved_tokens, "review_id").withColumnRenamed(
        "n_documents", "n_reviews"
    )


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse document-term count matrix over an alphabetically sorted vocabulary."""
    return text.bag_of_words(
        spread(read_table(spark, data_dir, "documents", ["text"]), "doc_id"),
        "doc_id",
        "text",
    )


def review_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes classifier on the labeled reviews and classify all reviews."""
    return naive_bayes(
        _load_reviews(spark, data_dir, "liked"), "review_id", "body", "liked"
    )


def review_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM on the labeled reviews and classify all reviews."""
    return linear_svm(
        _load_reviews(spark, data_dir, "liked"), "review_id", "body", "liked"
    )


def train_review_models(reviews: DataFrame, model_dir: str) -> None:
    """Fit both classifiers on deduplicated reviews and save each with its vocabulary, overwriting existing models."""
    run_concurrently(
        reviews.sparkSession,
        lambda: fit_naive_bayes(reviews, "body", "liked").save(f"{model_dir}/bayes"),
        lambda: fit_linear_svm(reviews, "review_id", "body", "liked").save(
            f"{model_dir}/svm"
        ),
    )


def score_reviews(reviews: DataFrame, model_dir: str) -> DataFrame:
    """Add scores and predictions from both saved models to deduplicated reviews."""
    scored = reviews
    for model_name, score_col in (("bayes", "log_odds"), ("svm", "decision_value")):
        model = TermModel.load(reviews.sparkSession, f"{model_dir}/{model_name}")
        predictions = model.classify(reviews, ["review_id"], "body", score_col)
        scored = scored.join(
            predictions.withColumnRenamed("predicted", f"{model_name}_predicted"),
            "review_id",
        )
    return scored


def review_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save both classifiers, reload them to score all reviews, and report accuracy on a 20% test split."""
    output = JobOutput(spark, "reviews", out_dir)
    is_labeled = F.coalesce(F.col("liked").isin(CLASSES), F.lit(False))
    with staging(spark) as stage:
        reviews = stage(_load_reviews(spark, data_dir, "liked"))
        split = train_test_split(reviews.filter(is_labeled), "review_id")
        with_role = split.selectExpr(
            *reviews.columns, "if(is_test, 'test', 'train') AS role"
        )
        with_role = with_role.union(
            reviews.filter(~is_labeled).withColumn("role", F.lit("new"))
        )
        train_review_models(split.filter("NOT is_test"), output.path("models"))
        scored = output.table(
            "scored_reviews",
            score_reviews(with_role, output.path("models")).drop("body"),
        )
    accuracy_exprs = [
        f"avg(int({name}_predicted = liked)) AS {name}_accuracy"
        for name in ("bayes", "svm")
    ]
    output.report(
        "test_accuracy",
        scored.filter("role = 'test'").selectExpr(
            "count(*) AS n_reviews", *accuracy_exprs
        ),
    )
    return scored


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score for each review, accounting for intensifiers and negation."""
    return text.score_sentiment(
        _load_reviews(spark, data_dir),
        ["review_id"],
        "body",
        read_table(spark, data_dir, "lexicon"),
    )


def product_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's review sentiment with the ratings of the reviewed orders.

    Both sides are reduced to one row per order before the join, so an order with many reviews cannot cause skew.
    """
    reviews = _load_reviews(spark, data_dir, "order_id").filter("order_id IS NOT NULL")
    scored = text.score_sentiment(
        reviews,
        ["review_id", "order_id"],
        "body",
        read_table(spark, data_dir, "lexicon"),
    )
    order_sentiment = scored.groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("polarity") > FLOAT_TOLERANCE).alias("positive"),
        F.count_if(F.col("polarity") < -FLOAT_TOLERANCE).alias("negative"),
        F.sum("polarity").alias("polarity"),
    )
    orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", "row_id", "product", "rating"
    )
    deduped_orders = dedup_first(
        normalize_labels(orders, ["product"]), ["order_id"], ["row_id"]
    )
    rating_weight = F.when(F.col("rating").between(*VALID_RATING_RANGE), F.col("n"))
    by_product = (
        deduped_orders.filter("product IS NOT NULL")
        .join(order_sentiment, "order_id")
        .groupBy("product")
    )
    return by_product.agg(
        F.sum("n").alias("n_reviews"),
        F.sum("positive").alias("n_positive"),
        F.sum("negative").alias("n_negative"),
        (F.sum("polarity") / F.sum("n")).alias("mean_polarity"),
        (F.sum(rating_weight * F.col("rating")) / F.sum(rating_weight)).alias(
            "mean_rating"
        ),
    )


def markov_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a second-order Markov model of the reviews by counting how often each word follows each bigram."""
    return markov.markov_transitions(
        markov.split_sentences(_load_reviews(spark, data_dir), "body")
    )


def markov_sentences(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Generate short new sentences from a Markov model of the reviews."""
    return markov.markov_sentences(
        markov.split_sentences(_load_reviews(spark, data_dir), "body"), n
    )
