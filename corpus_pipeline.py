"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage is a function of ``(spark, docs, data_dir)`` that processes the full output of the previous stage. Every
result is written to Parquet and read back, so losing an executor recomputes at most part of one stage.

Run it as ``python corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import with_pushdown_barrier
from tallyloom.llm.decontamination import find_leaks
from tallyloom.llm.jobs import SOURCE_WEIGHTS, read_corpus_table
from tallyloom.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tallyloom.llm.near_duplicates import drop_near_duplicates
from tallyloom.llm.quality import fit_language_profiles, evaluate_quality
from tallyloom.llm.repeats import remove_repeats
from tallyloom.llm.words import NOT_SPACE
from tallyloom.session import build_session
from tallyloom.sources.workspace import JobOutput

# Every stage reads these columns and ignores any others. Empty input produces empty output.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all NULL and empty texts."""
    docs = docs.select(COLUMNS)
    return (
        evaluate_quality(docs, fit_language_profiles(docs))
        .filter("kept")
        .select(COLUMNS)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact or near duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left without words as a result.

    Documents with nothing to remove, including NULL and empty ones, pass through unchanged.
    """
    deduped = remove_repeats(docs.select(COLUMNS)).withColumn(
        "untouched", F.size("removed_spans") == 0
    )
    text = F.when(F.col("untouched"), F.col("text")).otherwise(F.col("kept_text"))
    deduped = deduped.withColumn("text", with_pushdown_barrier(text)).filter(
        F.col("untouched") | F.col("text").rlike(NOT_SPACE)
    )
    n_chars = F.when(F.col("untouched"), F.col("n_chars")).otherwise(F.length("text"))
    return deduped.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. NULL and empty texts never match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return (
        find_leaks(docs.select(COLUMNS), benchmark)
        .filter("NOT contaminated")
        .select(COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights: one row per document and ``epoch``, with the word count in ``taken``.

    NULL is treated as a regular source. Documents without words contribute nothing to the mix and are omitted.
    """
    docs = docs.select(COLUMNS)
    mix = apply_mix(plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))
    return mix.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS, "epoch", "taken"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the mix. Each stage's output is written to ``out_dir``."""
    output = JobOutput(spark, "corpus_pipeline", out_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a table of documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="the folder for the table of each stage")
    run(build_session(), **vars(parser.parse_args())).show()
