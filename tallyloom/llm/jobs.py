"""Predefined corpus jobs over a directory of Parquet tables. Each job takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.decontamination import find_leaks
from tallyloom.llm.language_id import fit_text_model, identify_languages
from tallyloom.llm.language_model import fit_language_model, score_documents
from tallyloom.llm.mixing import assign_cyclic_weights, plan_mix
from tallyloom.llm.near_duplicates import cluster_near_duplicates
from tallyloom.llm.quality import fit_language_profiles, evaluate_quality
from tallyloom.llm.repeats import remove_repeats
from tallyloom.llm.url_filter import extract_alias_links, apply_url_rules
from tallyloom.llm.warc import read_warc, resolve_revisits, write_warc
from tallyloom.session import create_small_df
from tallyloom.sources.tables import table_path
from tallyloom.sources.workspace import JobOutput, checkpoint_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SOURCE_WEIGHTS = (5, 2, 1)

# Default URL filter rules, as (action, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Placeholder, because the pages table has no fetch timestamp.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def recurrent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent language model on an 80% split of the documents, then score all documents."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and report what was removed and kept per document."""
    docs = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with each source capped at three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, propagating blocks to aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = create_small_df(spark, URL_RULES, "action string, host string, path string")
    verdicts = apply_url_rules(
        pages.select("page_id", "url"), rules, extract_alias_links(pages)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias", "n_aliases"
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and predict the language of every page and document.

    Each row has either a ``doc_id`` or a ``page_id``. A document is treated as a page with no markup and its source as
    the host, so its prediction can be used to fill in a missing label or detect an incorrect one.
    """
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    doc_pages = docs.selectExpr(
        "doc_id", "'source://' || source AS url", "replace(text, '<', ' ') AS html"
    )
    predictions = identify_languages(
        doc_pages.unionByName(pages, allowMissingColumns=True), fit_text_model(docs)
    )
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", "text_language"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs that share at least 75% of their 5-word shingles."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = JobOutput(spark, "archive_round_trip", out_dir).path("archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir, UNKNOWN_DATE)
    records = (
        read_warc(spark, archive_dir)
        .filter("record_type IN ('response', 'revisit')")
        .drop("file", "url", "payload")
    )
    records = resolve_revisits(checkpoint_df(records), ["payload_bytes"])
    digest_value = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest_value, "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-language histogram profiles on the corpus and evaluate each document's quality against them."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items and return each document's best-matching item."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.expr(
        "get(leaks, int(array_position(leaks.common_share, array_max(leaks.common_share))) - 1)"
    )
    return (
        find_leaks(*tables)
        .withColumn("best", best_match)
        .select("doc_id", "contaminated", "best.*")
    )
