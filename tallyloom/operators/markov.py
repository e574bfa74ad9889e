"""Second-order Markov model of sentences. The state is the last two words; the empty string marks start and end."""

import json
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED, SeededRandom
from tallyloom.functions.text import extract_sentences
from tallyloom.operators.joins import skew_aware_join
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.text import build_trigrams
from tallyloom.sources.files import read_parquet
from tallyloom.sources.workspace import (
    checkpoint_with_metrics,
    scratch_directory,
    stage_to_parquet,
)

STATE_COLS = ["word1", "word2"]

# States that occur more often than this have their transitions indexed by _NUM_SLICES slices of the unit interval.
_HOT_STATE_THRESHOLD = 2048
_NUM_SLICES = 256
# Transitions are joined on a single hash instead of a composite key of two words and a slice.
_ENTRY_HASH_EXPR = "xxhash64(word1, word2, {slice})"
_WALKS_PER_TASK = 2**18


def split_sentences(docs: DataFrame, text: str) -> DataFrame:
    """Split the ``text`` column into one row per ``sentence``."""
    return docs.select(F.explode(extract_sentences(text)).alias("sentence"))


def _count_transitions(corpus: DataFrame) -> DataFrame:
    tokenized = corpus.select(
        F.array_append(F.split("sentence", " "), "").alias("_words")
    )
    trigrams = tokenized.select(
        F.inline(build_trigrams(F.col("_words")))
    ).withColumnRenamed("word", "next_word")
    return stage_to_parquet(
        trigrams.groupBy(*STATE_COLS, "next_word").agg(
            F.count("*").alias("n_occurrences")
        )
    )


def _build_cumulative_counts(corpus: DataFrame) -> tuple[DataFrame, int]:
    """Return the transitions with ``running`` and ``total`` counts per state, and the number of transitions."""
    counts = _count_transitions(corpus)
    successors = Ordered.long(
        counts, ["next_word"], STATE_COLS, n_rows := counts.count()
    )
    return (
        successors.running_sum(F.col("n_occurrences"), "running", "total").table(),
        n_rows,
    )


def markov_transitions(corpus: DataFrame) -> DataFrame:
    """Return the count and ``probability`` of each ``next_word`` given ``word1`` and ``word2``."""
    transitions, _ = _build_cumulative_counts(corpus)
    return transitions.selectExpr(
        *STATE_COLS,
        "next_word",
        "n_occurrences",
        "n_occurrences / total AS probability",
    )


def _write_transition_shards(
    corpus: DataFrame, path: str, moves_per_shard: int
) -> tuple[DataFrame, int]:
    """Write the transition lookup table partitioned by ``shard``, and return it with the number of shards.

    Each transition covers the cumulative probability interval ``[low, high)`` within its state. Transitions of hot
    states are indexed under every slice they overlap, which limits join fan-out per walk. All others use slice -1.
    """
    transitions, n_rows = _build_cumulative_counts(corpus)
    intervals = transitions.selectExpr(
        "*", "(running - n_occurrences) / total AS low", "running / total AS high"
    )
    slices = f"if(total > {_HOT_STATE_THRESHOLD}, sequence(int(low * {_NUM_SLICES}), int(high * {_NUM_SLICES})), array(-1))"
    entries = intervals.selectExpr("*", f"explode({slices}) AS slice")
    n_shards = n_rows // moves_per_shard + 1
    entries = entries.selectExpr(
        f"{_ENTRY_HASH_EXPR.format(slice='slice')} AS entry", "next_word", "low", "high"
    )
    entries = entries.selectExpr("*", f"int(pmod(entry, {n_shards})) AS shard")
    entries.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
    return read_parquet(corpus.sparkSession, path, entries.schema), n_shards


def _advance(
    walks: DataFrame, moves: DataFrame, max_chars: int, size: int
) -> DataFrame:
    """Sample the next word for every active walk, dropping walks that exceed ``max_chars``."""
    lookups = walks.select("*", F.explode("entries").alias("entry"))
    advanced = skew_aware_join(moves, lookups, ["entry"], table_bytes=2 * size).filter(
        "lot >= low AND lot < high"
    )
    advanced = advanced.selectExpr(
        "walk",
        "concat_ws(' ', sentence, nullif(next_word, '')) AS sentence",
        "word2 AS word1",
        "next_word AS word2",
        "next_word != '' AS live",
    )
    return advanced.filter(f"char_length(sentence) <= {max_chars}").union(
        walks.filter("NOT live").select(advanced.columns)
    )


def markov_sentences(
    corpus: DataFrame,
    n: int,
    max_chars: int = 50,
    tries: int = 10,
    seed: int = DEFAULT_SEED,
    moves_per_shard: int = 2**18,
) -> DataFrame:
    """Generate ``n`` sentences from a Markov model of the corpus, with ``sentence_no`` from 1 to ``n``.

    Each ``sentence`` is the first of ``tries`` random walks that has at most ``max_chars`` characters and does not
    appear in the corpus, or NULL if none qualifies. Each step reads at most two shards of about ``moves_per_shard``
    transitions per active walk, regardless of model size. Sharding does not affect the result.
    """
    spark = corpus.sparkSession
    rng = SeededRandom("walk", seed)
    init_exprs = (
        "id AS walk",
        "string(NULL) AS sentence",
        "'' AS word1",
        "'' AS word2",
        "true AS live",
    )
    walks = spark.range(n * tries).selectExpr(*init_exprs)
    n_tasks = n * tries // _WALKS_PER_TASK + 1
    # Each walk stores its sentence and two of its words, at up to four bytes per character.
    walks_bytes = n * tries * (96 + 8 * max_chars)
    key_exprs = ", ".join(
        _ENTRY_HASH_EXPR.format(slice=expr)
        for expr in ("-1", f"int(lot * {_NUM_SLICES})")
    )
    with scratch_directory(spark) as scratch_dir:
        transitions, n_shards = _write_transition_shards(
            corpus, f"{scratch_dir}/moves", moves_per_shard
        )
        shard_aggs = [
            F.expr(f"collect_set(pmod(get(entries, {i}), {n_shards}))") for i in (0, 1)
        ]
        for step in count(1):
            walks = walks.withColumn("lot", rng.uniform(f"word{step}"))
            walks = walks.selectExpr(
                "*", f"if(live, array({key_exprs}), NULL) AS entries"
            ).coalesce(max(n_tasks, n_shards))
            walks, (shards_json,) = checkpoint_with_metrics(
                walks, F.to_json(F.array_union(*shard_aggs))
            )
            if not (shard_ids := json.loads(shards_json)):
                break
            walks = _advance(
                walks,
                transitions.filter(F.col("shard").isin(shard_ids)),
                max_chars,
                walks_bytes,
            )

    in_corpus = skew_aware_join(
        corpus,
        walks.select("sentence").distinct(),
        ["sentence"],
        "left_semi",
        walks_bytes,
    ).distinct()
    novel_walks = walks.join(in_corpus, "sentence", "left_anti")
    attempts = novel_walks.groupBy(F.expr(f"int(walk DIV {tries} + 1) AS sentence_no"))
    accepted = attempts.agg(F.min_by("sentence", "walk").alias("sentence"))
    return (
        spark.range(1, n + 1)
        .selectExpr("int(id) AS sentence_no")
        .join(accepted, "sentence_no", "left")
    )
