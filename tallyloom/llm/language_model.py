"""Train a gated recurrent language model on a full corpus and use it to score entire documents.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The network's vocabulary holds the
most frequent words. All other words map to ``RARE_TOKEN`` and share its probability in proportion to their smoothed
counts. Like the unigram baseline, the model is therefore a proper distribution over all training words plus one
unknown word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from math import ceil, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.exchange import Batches, map_arrow_columns, sum_partition_arrays
from tallyloom.llm.recurrent import END, Network
from tallyloom.llm.rows import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    unpack_row,
    join_results,
)
from tallyloom.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    iter_text_chunks,
)
from tallyloom.sources.workspace import checkpoint_df, staging

RARE_TOKEN = 1
SMOOTHING = 0.5

_MAX_COMMON_WORD_LENGTH = 64
_CHUNK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters, all independent of cluster size.

    Counts for up to ``common_words`` words are broadcast, and the rest stay in a DataFrame. The top ``named_words``
    common words form the network's vocabulary. Training runs for one epoch, with the documents split across
    ``rounds`` rounds. In each round, every replica takes ``steps`` steps on about ``replica_tokens`` tokens, with
    backpropagation truncated to ``window`` tokens, and the replicas' weights are then averaged.
    """

    common_words: int = 2**18
    named_words: int = 4094
    classes: int = 40
    hidden: int = 16
    rounds: int = 4
    replica_tokens: int = 2**20
    steps: int = 128
    window: int = 16
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its word counts: ``common`` words by descending count, and a DataFrame of the ``rest``."""

    network: Network
    common: pa.Table
    rest: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    @property
    def total_mass(self) -> float:
        """The sum of the smoothed counts of all tokens plus one unknown word."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)


def _count_words(batches: Batches) -> Iterator[Sequence]:
    for batch in iter_text_chunks(batches, size=_CHUNK_BYTES):
        words = split_words(batch["text"])
        yield words.vocabulary, np.bincount(
            words.codes, minlength=len(words.vocabulary)
        )
        # Words are never empty, so the empty string is a safe sentinel for the end token.
        yield [""], [len(batch)]


def _smoothed_token_counts(
    common: pa.Table, named_words: int, n_documents: int, total_mass: float
) -> np.ndarray:
    """Return the smoothed count of each token in the network's vocabulary."""
    counts = (
        np.concatenate(
            [[n_documents, -SMOOTHING], common["n"][:named_words].to_numpy()]
        )
        + SMOOTHING
    )
    counts[RARE_TOKEN] = max(total_mass - counts.sum(), SMOOTHING)
    return counts


def _lookup_word_ranks(words: TokenizedTexts, common: pa.Table) -> np.ndarray:
    """Return each word's index in ``common``, or ``len(common)`` if it is not found."""
    return (
        pc.index_in(words.vocabulary, common["word"])
        .fill_null(len(common))
        .to_numpy()[words.codes]
    )


def _encode_words(
    words: TokenizedTexts, ranks: np.ndarray, named_words: int
) -> list[np.ndarray]:
    """Encode each text as an array of token IDs."""
    tokens = np.insert(
        np.where(ranks < named_words, ranks + 2, RARE_TOKEN).astype(np.uint16),
        words.offsets[1:],
        END,
    )
    return np.split(tokens, lengths_to_offsets(words.lengths + 1)[1:-1])


def _encode_texts(batches: Batches, named: pa.Table) -> Iterator[Sequence]:
    for batch in iter_text_chunks(batches):
        words = split_words(batch["text"])
        yield batch["lot"], [
            tokens.tobytes()
            for tokens in _encode_words(
                words, _lookup_word_ranks(words, named), len(named)
            )
        ]


def _iter_replica_tokens(batches: Batches, max_tokens: int) -> Iterator[np.ndarray]:
    """Yield each replica's token stream. An oversized replica, caused by skew from duplicate rows, is split up."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["replica"].to_pylist(), batch["tokens"].to_pylist())
    )
    for _, replica_rows in groupby(rows, itemgetter(0)):
        buffer = bytearray()
        for _, tokens in replica_rows:
            if len(buffer) > 2 * max_tokens:
                yield np.frombuffer(buffer, np.uint16)
                buffer = bytearray()
            buffer += tokens
        yield np.frombuffer(buffer, np.uint16)


def _train_replicas(
    batches: Batches, network: Network, settings: LanguageModelConfig, rate: float
) -> Iterator[np.ndarray]:
    """Train each replica and yield its weight delta scaled by its token count, with that count appended."""
    for stream in _iter_replica_tokens(batches, 2 * settings.replica_tokens):
        delta = (
            network.trained(stream, settings.window, settings.steps, rate).weights
            - network.weights
        )
        yield np.append(delta, 1) * len(stream)


def _train_network(
    network: Network,
    texts: DataFrame,
    named: pa.Table,
    n_tokens: int,
    settings: LanguageModelConfig,
) -> Network:
    n_replicas = max(1, ceil(n_tokens / (settings.rounds * settings.replica_tokens)))
    hashed = texts.select(F.xxhash64(F.lit(settings.seed), *KEY).alias("lot"), "text")
    with staging(texts.sparkSession) as stage:
        encoded = stage(
            map_arrow_columns(
                hashed, partial(_encode_texts, named=named), "lot bigint, tokens binary"
            )
        )
        encoded = encoded.withColumn(
            "replica", F.pmod(F.xxhash64("lot"), F.lit(n_replicas))
        )
        for round_index in range(settings.rounds):
            round_df = encoded.filter(
                F.pmod("lot", F.lit(settings.rounds)) == round_index
            )
            round_df = round_df.repartition(
                2 * n_replicas, "replica"
            ).sortWithinPartitions("replica", "lot")
            rate = settings.learning_rate * (1 - round_index / settings.rounds)
            train_fn = partial(
                _train_replicas, network=network, settings=settings, rate=rate
            )
            sums = sum_partition_arrays(
                round_df, train_fn, len(network.weights) + 1, np.float32
            )
            network = network.like(
                (network.weights + sums[:-1] / max(sums[-1], 1)).astype(np.float32)
            )
    return network


def fit_language_model(
    docs: DataFrame,
    settings: LanguageModelConfig = LanguageModelConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Compute word counts and train the network on all documents.

    A NULL or empty text contributes only the end token, and duplicate rows are counted each time they occur. If there
    are no documents, the network is left untrained.
    """
    if settings.named_words > 2**16 - 2:
        raise ValueError("the network can name at most 65,534 words")
    texts = select_keyed_texts(docs, id_col, text_col)
    counts = (
        map_arrow_columns(texts, _count_words, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Select common words by whole log-frequency buckets (levels), a few hundred at most, to avoid a global sort.
    within_max_length = F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    level = (
        F.when(F.col("word") == "", -2)
        .when(within_max_length, F.floor(8 * F.log2("n")))
        .otherwise(-1)
    )
    counts = checkpoint_df(counts).withColumn("level", level)
    levels = sorted(
        counts.groupBy("level")
        .agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        .collect()
    )
    cum_words = np.cumsum([row.words for row in reversed(levels)])[::-1]
    min_level = max(
        [
            0,
            *(
                row.level + 1
                for row, n_words in zip(levels, cum_words)
                if n_words > settings.common_words
            ),
        ]
    )

    common = counts.filter(F.col("level") >= min_level).select("word", "n").toArrow()
    common = common.sort_by([("n", "descending"), ("word", "ascending")])
    n_documents = sum(row.n for row in levels if row.level == -2)
    n_tokens = sum(row.n for row in levels)
    n_distinct = sum(row.words for row in levels)
    token_counts = _smoothed_token_counts(
        common,
        settings.named_words,
        n_documents,
        n_tokens + SMOOTHING * (n_distinct + 1),
    )
    network = Network.from_frequencies(
        token_counts, settings.classes, settings.hidden, settings.seed
    )
    network = _train_network(
        network,
        texts,
        common.take(np.arange(len(token_counts) - 2)),
        n_tokens,
        settings,
    )
    tail_counts = counts.filter(F.col("level") < min_level).select("word", "n")
    return LanguageModel(
        network, common, tail_counts, n_documents, n_tokens, n_distinct
    )


def _score_texts(
    batches: Batches,
    network: Network,
    common: Broadcast,
    n_documents: int,
    total_mass: float,
) -> Iterator[Sequence]:
    """Score texts using only the common word counts, and emit the remaining words as ``others`` for a later lookup."""
    table = common.value
    named_words = len(network.embedding) - 2
    log_counts = np.log10(np.append(table["n"].to_numpy(), 0) + SMOOTHING)
    log_end_count, log_rare_count = np.log10(
        _smoothed_token_counts(table, named_words, n_documents, total_mass)[
            [END, RARE_TOKEN]
        ]
    )

    def encode_and_score_unigrams(chunk: pa.RecordBatch) -> tuple:
        words = split_words(chunk["text"])
        ranks = _lookup_word_ranks(words, table)
        sum_by_text = partial(np.bincount, words.owners, minlength=len(chunk))
        is_tail = ranks == len(table)
        n_tail = sum_by_text(is_tail).astype(np.int64)
        tail_words = pa.LargeListArray.from_arrays(
            lengths_to_offsets(n_tail), words.vocabulary.take(words.codes[is_tail])
        )
        n_tokens = words.lengths + 1
        n_known = words.lengths - n_tail + (n_documents > 0)
        base_scores = (
            sum_by_text(log_counts[ranks])
            + log_end_count
            - n_tokens * np.log10(total_mass)
        )
        rare_log_probs = sum_by_text(
            (log_counts[ranks] - log_rare_count) * (ranks >= named_words)
        )
        columns = *chunk.select(KEY).columns, n_tokens, n_known, tail_words, base_scores
        return _encode_words(words, ranks, named_words), columns, rare_log_probs

    for batch in batches:
        # The network runs one step per token of the longest text, so pass it the whole batch at once.
        sequences, columns, rare_log_probs = zip(
            *map(
                encode_and_score_unigrams, iter_text_chunks([batch], size=_CHUNK_BYTES)
            )
        )
        scores = network.log_likelihoods(list(chain(*sequences))) / log(
            10
        ) + np.concatenate(rare_log_probs)
        for chunk_columns, (start, stop) in zip(
            columns, pairwise(lengths_to_offsets(list(map(len, sequences))))
        ):
            yield *chunk_columns, scores[start:stop]


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute the log10 probability of each document's full text under the model.

    Adds ``n_tokens``, ``n_known`` (the number of tokens seen in training), ``base_score`` (the smoothed unigram
    baseline), ``score`` and per-token ``perplexity``. A NULL or empty text is scored as a single end token. Duplicate
    rows get the same result.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, id_col, text_col)
    common = spark.sparkContext.broadcast(model.common)
    corpus_stats = {"n_documents": model.n_documents, "total_mass": model.total_mass}
    score_fn = partial(
        _score_texts, network=model.network, common=common, **corpus_stats
    )
    schema = f"{KEY_SCHEMA}, n_tokens bigint, n_known bigint, others array<string>, base_score double, score double"
    with staging(spark) as stage:
        scored = stage(
            map_arrow_columns(texts, score_fn, schema).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        # Common words were already resolved map-side, so this join has no hot keys.
        tail_matches = scored.select("serial", F.explode("others").alias("word")).join(
            model.rest, "word"
        )
        gain = F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain")
        scored = scored.join(
            tail_matches.groupBy("serial").agg(gain, F.count("*").alias("found")),
            "serial",
            "left",
        )
        results = scored.fillna(0, ["gain", "found"]).selectExpr(
            *KEY,
            "n_tokens",
            "n_known + found AS n_known",
            "base_score + gain AS base_score",
            "score + gain AS score",
        )
        results = checkpoint_df(results.dropDuplicates(KEY))
    common.unpersist()
    perplexity = F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")).alias(
        "perplexity"
    )
    joined = join_results(docs, results, id_col, text_col)
    return unpack_row(joined, "n_tokens", "n_known", "base_score", "score", perplexity)
