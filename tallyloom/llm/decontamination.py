"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Every corpus passage is compared with the benchmark passages in a latent space. The few similar candidates are then
verified against their item using the longest common subsequence of terms and the item's answer.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.exchange import Batches, map_arrow_columns
from tallyloom.llm.latent import TermWeighting, fit_latent_space
from tallyloom.llm.rows import (
    KEY,
    KEY_SCHEMA,
    column,
    select_keyed_texts,
    text_or_empty,
    unpack_row,
    join_results,
)
from tallyloom.llm.words import HashedWords, hashed_terms, iter_text_chunks
from tallyloom.sources.workspace import checkpoint_df

_COSINE_BATCH_SIZE = 2**20
_TRAILING_TERMS = 4
# Per-item overhead added to the text size, since even the shortest item needs a latent vector.
_ITEM_BYTES = 128


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate generation and verification.

    Passages are ``width`` terms long with a stride of half the width. The latent space has ``rank`` dimensions and is
    fitted in ``passes`` scans. A passage is a candidate if its similarity is at least ``cosine``. The benchmark is sent
    to tasks in blocks of about ``block_bytes``.

    A candidate is a leak if the surrounding text contains at least ``share`` of the item's terms in order, at least
    ``share_with_answer`` of them plus the answer, or ``verbatim`` consecutive terms of the item. A match of fewer than
    ``min_terms`` terms could be coincidental, so it only counts if it covers the whole item.
    """

    width: int = 32
    rank: int = 128
    passes: int = 1
    seed: int = 0
    cosine: float = 0.25
    block_bytes: int = 2**23
    share: float = 0.6
    share_with_answer: float = 0.4
    verbatim: int = 13
    min_terms: int = 10


def lcs_length(a: Sequence[int], b: Sequence[int]) -> int:
    """Return the longest common subsequence length. Bit-parallel, with one bit per element of ``a`` (Hyyrö 2004)."""
    match_masks = dict.fromkeys(b, 0)
    for index in compress(range(len(a)), map(match_masks.__contains__, a)):
        match_masks[a[index]] |= 1 << index
    unmatched = full_mask = (1 << len(a)) - 1
    for mask in filter(None, map(match_masks.get, b)):
        matches = unmatched & mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(a) - unmatched.bit_count()


def _runs(terms: Sequence[int], length: int) -> Iterator[tuple]:
    return zip(*(terms[offset:] for offset in range(length)))


class ItemIndex:
    """An index over a block of benchmark items (``item_id``, ``text``, ``answer``) and their passage embeddings."""

    def __init__(
        self,
        items: pa.Table,
        weighting: TermWeighting,
        components: np.ndarray,
        config: SearchConfig,
    ):
        self.weighting = weighting
        self.directions = components
        self.search = config
        self.ids = items["item_id"].to_pylist()
        self.texts, self.answers = (
            hashed_terms(items[name].combine_chunks()) for name in ("text", "answer")
        )
        passages = weighting.passages(self.texts, config.width // 2)
        self.items = passages.owners
        self.starts = passages.starts
        embeddings = passages.times(components)
        # The dot product with a probe is a passage's cosine similarity to the item's low-rank projection, divided by
        # the item's own similarity to it. An exact copy thus scores 1, however little of the item the space retains.
        self.probes = (
            embeddings
            / np.maximum((embeddings * embeddings).sum(axis=1, keepdims=True), 1e-6)
        ).T

    def candidates(self, terms: HashedWords) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, estimated item start in the text, cosine) for each similar passage pair."""
        passages = self.weighting.passages(terms, self.search.width // 2)
        embeddings = passages.times(self.directions)
        batch_size = _COSINE_BATCH_SIZE // max(len(self.items), 1) + 1
        for offset in range(0, len(embeddings), batch_size):
            cosines = embeddings[offset : offset + batch_size] @ self.probes
            rows, probes = np.divmod(
                np.flatnonzero(cosines >= self.search.cosine), len(self.items)
            )
            starts = passages.starts[offset + rows] - self.starts[probes]
            columns = (
                passages.owners[offset + rows],
                self.items[probes],
                starts,
                cosines[rows, probes],
            )
            yield from zip(*(values.tolist() for values in columns))

    def examine(
        self, text_terms: np.ndarray, item_idx: int, start: int
    ) -> tuple[float, bool] | None:
        """Verify a candidate near ``start``. Return (fraction of item terms matched, answer found), or None if clean."""
        config = self.search
        item_terms = tuple(self.texts.of(item_idx).tolist())
        answer = (
            tuple(self.answers.of(item_idx).tolist()) or item_terms[-_TRAILING_TERMS:]
        )
        margin = config.width + len(item_terms) // 4
        region = text_terms[
            max(start - margin, 0) : start + len(item_terms) + len(answer) + margin
        ].tolist()
        n_common = lcs_length(item_terms, region)
        if n_common < min(config.min_terms, len(item_terms)):
            return None
        overlap = n_common / len(item_terms)
        has_answer = answer in _runs(region, len(answer))
        is_verbatim = not set(_runs(item_terms, config.verbatim)).isdisjoint(
            _runs(region, config.verbatim)
        )
        min_overlap = config.share_with_answer if has_answer else config.share
        return (overlap, has_answer) if is_verbatim or overlap >= min_overlap else None


def _search_texts(batches: Batches, index: ItemIndex) -> Iterator[Sequence]:
    for batch in iter_text_chunks(batches):
        terms = hashed_terms(batch["text"])
        max_cosines = defaultdict(float)
        leaks = []
        for text_idx, item_idx, start, cosine in index.candidates(terms):
            max_cosines[text_idx, item_idx, start] = max(
                max_cosines[text_idx, item_idx, start], cosine
            )
        for (text_idx, item_idx, start), cosine in max_cosines.items():
            if match := index.examine(terms.of(text_idx), item_idx, start):
                leaks.append(
                    (
                        *(batch[name][text_idx].as_py() for name in KEY),
                        index.ids[item_idx],
                        cosine,
                        *match,
                    )
                )
        yield list(zip(*leaks))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Flag documents that contain a benchmark item as ``contaminated``, ignoring case and punctuation.

    Also adds ``leaks``, sorted by ``item_id``, each with its highest ``cosine``, its ``common_share`` and an
    ``answered`` flag. An item with no answer is treated as a completion task, with its last four terms as the answer.

    NULL and empty texts never match on either side, and an empty benchmark flags no documents. Items with the same
    id, including NULL, are reported as one. Duplicate documents get the same result.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    items = benchmark.select(
        column(item_col).cast("bigint").alias("item_id"),
        text_or_empty(item_text_col).alias("text"),
        (text_or_empty(answer_col) if answer_col else F.lit("")).alias("answer"),
    )
    items = checkpoint_df(items.distinct())
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("text") + F.octet_length("answer") + _ITEM_BYTES)
        ).first()[0]
        or 1
    )
    space = fit_latent_space(
        texts, items, config.rank, config.width, config.passes, config.seed
    )

    def search_block(block: int, n_blocks: int) -> DataFrame:
        index = ItemIndex(
            items.filter(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block).toArrow(),
            *space,
            config,
        )
        schema = f"{KEY_SCHEMA}, item_id bigint, cosine double, common_share double, answered boolean"
        return checkpoint_df(
            map_arrow_columns(texts, partial(_search_texts, index=index), schema)
        )

    n_blocks = ceil(total_bytes / config.block_bytes)
    metrics = ["cosine", "common_share", "answered"]
    matches = reduce(
        lambda a, b: a.union(b),
        (search_block(block, n_blocks) for block in range(n_blocks)),
    )
    matches = matches.groupBy(*KEY, "item_id").agg(
        *[F.max(name).alias(name) for name in metrics]
    )
    matches = matches.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("item_id", *metrics))).alias("leaks")
    )
    contaminated = F.col("leaks").isNotNull()
    leaks = F.coalesce("leaks", F.array())
    joined_df = join_results(docs, matches, id_col, text_col)
    return unpack_row(
        joined_df, contaminated.alias("contaminated"), leaks.alias("leaks")
    )
