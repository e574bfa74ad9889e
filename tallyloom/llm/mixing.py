"""Mix corpus sources according to target weights, with exact word budgets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.missing import sum_or_zero
from tallyloom.llm.rows import pack_row, column, text_or_empty, unpack_row
from tallyloom.llm.words import truncate_words, tokenize
from tallyloom.operators.joins import checkpoint_and_join
from tallyloom.operators.ordering import Ordered
from tallyloom.session import get_shuffle_partitions, spread
from tallyloom.sources.workspace import checkpoint_df, checkpoint_with_metrics


def _source_key(source: Column) -> Column:
    """Build a null-safe join key from the source name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias(
        "source_key"
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` by cycling through ``pattern`` in name order, with NULL last."""
    source = column(source_col)
    sources = docs.select(
        source.isNull().alias("unnamed"), source.alias("source")
    ).distinct()
    sources, (n_sources,) = checkpoint_with_metrics(sources, F.count("*"))
    numbered = (
        Ordered.long(sources, ["unnamed", "source"], n_rows=n_sources)
        .numbered("place")
        .table()
    )
    weight_array = F.lit([float(weight) for weight in pattern])
    return numbered.select(
        "source", weight_array[F.col("place") % len(pattern)].alias("weight")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` word count: its weight times a global rate, capped at ``max_epochs`` epochs.

    The shortfall from capped sources is redistributed among the others until the rate stops increasing. Each iteration
    is a single aggregation and only a few are needed, so this scales to as many sources as there are documents.
    """
    weights = weights.groupBy(_source_key(F.col("source"))).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.join(
        weights.filter("weight > 0 AND NOT isnan(weight)"), "source_key", "left"
    ).fillna(0, ["weight"])
    sources, (total_words, uncapped_weight) = checkpoint_with_metrics(
        sources, sum_or_zero("source_size"), sum_or_zero("weight")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    rate = capped_words = 0.0
    while (
        uncapped_weight
        and (new_rate := (share * total_words - capped_words) / uncapped_weight) > rate
    ):
        rate = new_rate
        is_capped = weight * new_rate > cap
        capped_words, uncapped_weight = sources.agg(
            sum_or_zero(F.when(is_capped, cap)), sum_or_zero(F.when(~is_capped, weight))
        ).first()
    return sources.select(
        "source_key", "source_size", F.least(cap, weight * rate).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many words to sample from each document, given a table of ``source`` and ``weight``.

    The total budget, ``share`` times the corpus word count, is split across sources by weight. Each source is capped
    at ``max_epochs`` times its own word count, and any shortfall is redistributed to the others, also by weight. A
    source contributes full epochs first. The remainder comes from its documents in a random order determined by
    ``seed``, and the last of them is truncated to meet the target, rounded to the nearest word.

    Adds ``size`` (the document's word count), ``source_size``, the source's ``target`` and ``taken`` (words sampled,
    including repeats). NULL is treated as a regular source, and sources without a positive weight contribute nothing.
    A NULL text has zero words. Duplicate rows are adjacent in the sampling order. Results are deterministic regardless
    of partitioning.
    """
    sample_hash = F.xxhash64(F.lit(seed), column(id_col), text_or_empty(text_col))
    # Hashes are uniform, so their leading bits range-partition even the largest source evenly without a sampling pass.
    range_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    rows = pack_row(
        spread(docs),
        _source_key(column(source_col)),
        F.shiftright(sample_hash, 64 - range_bits).alias("range"),
        sample_hash.alias("draw"),
        F.size(tokenize(text_or_empty(text_col))).cast("bigint").alias("size"),
    )
    ranges = checkpoint_df(
        rows.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
    )
    sizes = ranges.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    range_offset = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("range")
    ) - F.col("words")
    targets = _compute_source_targets(sizes, weights, share, max_epochs)
    ranges = checkpoint_and_join(
        ranges.withColumn("earlier", range_offset), targets, ["source_key"]
    )

    range_window = Window.partitionBy("source_key", "range").orderBy(
        "draw", F.col("row")[id_col]
    )
    doc_offset = (
        F.col("earlier")
        + F.sum("size").over(range_window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size")
    )
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        "size", F.greatest(budget % epoch_size - doc_offset, F.lit(0))
    )
    n_sampled = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    return unpack_row(
        rows.join(ranges, ["source_key", "range"]),
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
    )


def apply_mix(plan: DataFrame, text_col: str = "text") -> DataFrame:
    """Expand a ``plan_mix`` plan into one row per document and zero-based ``epoch`` in which it is sampled.

    ``taken`` becomes the word count of that row. If it is less than the document's size, the text is truncated to match.
    """
    epochs = F.explode(F.expr("sequence(0L, (taken - 1) DIV size)")).alias("epoch")
    rows = pack_row(plan.filter("taken > 0"), F.col("size"), F.col("taken"), epochs)
    n_sampled = F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    text = F.col("row")[text_col]
    text = F.when(n_sampled < F.col("size"), truncate_words(text, n_sampled)).otherwise(
        text
    )
    return unpack_row(rows, text.alias(text_col), "epoch", n_sampled.alias("taken"))
