"""Near-duplicate clustering of documents using an exact Jaccard similarity self-join on word shingles.

Signature trees find every similar pair. The rest of this module decides which sets to compare in the same task:

1. Filter out documents that share too few shingles with other documents to have a match. Deduplicate identical
   shingle sets into a single *node*.
2. Apply prefix filtering (Bayardo, Ma and Srikant 2007): with each set's shingles ordered from rare to common, two
   similar sets must share a prefix shingle. Boilerplate is common, so it does not generate candidates.
3. Group nodes into blocks (the ``gathering`` column) by the lowest node that contains one of their prefix shingles.
   Self-join each block in trees of bounded size, which connects a large group of near duplicates in linear time.
4. Join the trees of any clusters that still share a prefix shingle, so that no match is missed.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.exchange import (
    Batches,
    flag_local_duplicates,
    map_arrow_columns,
    find_duplicate_fingerprints,
    limit_arrow_batch_size,
)
from tallyloom.llm.rows import (
    KEY,
    KEY_SCHEMA,
    NULL_ID_SENTINEL,
    select_keyed_texts,
    unpack_row,
    join_results,
)
from tallyloom.llm.signature_tree import SignatureTrees
from tallyloom.llm.words import (
    HASH_MULTIPLIER,
    flag_run_starts,
    hashed_words,
    lengths_to_offsets,
    positions_within_runs,
    iter_text_chunks,
)
from tallyloom.operators.batches import as_ragged, hash_ids
from tallyloom.operators.graph import component_labels
from tallyloom.operators.joins import skew_aware_join, checkpoint_and_join
from tallyloom.sources.workspace import Stage, checkpoint_df, staging

# Each set counts as at least this many shingles, which bounds the number of sets in a tree as well as their total size.
_MIN_SET_WEIGHT = 512


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the shingle count per text."""
    words = hashed_words(texts)
    word_counts = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    # Zero-pad each text so that shingles never cross text boundaries and a short text still yields one full shingle.
    padded = np.zeros(len(text_indices) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_indices)) + width * text_indices] = words.hashes
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes = hashes * HASH_MULTIPLIER + padded[shift : shift - width]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingles = hash_ids(
        hashes[
            words.offsets[text_indices]
            + width * text_indices
            + positions_within_runs(shingle_counts)
        ],
        0,
    ).view(np.int64)
    for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:stop].sort()
    is_distinct = flag_run_starts(shingles, text_indices)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to match, which is also the minimum size of a matching set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _prefix_extension_length(sizes: np.ndarray) -> np.ndarray:
    """Return the number of prefix shingles beyond those a matching set may lack. Any increasing function is valid."""
    return sizes // 16 + 1


def _emit_prefix_shingles(
    batches: Batches, width: int, threshold: Fraction
) -> Iterator[Sequence]:
    """Yield each set's lowest hashes. Two similar sets share at least the smaller set's prefix extension length."""
    for batch in iter_text_chunks(batches):
        shingles, sizes = shingle_sets(batch["text"], width)
        in_prefix = positions_within_runs(sizes) < np.repeat(
            sizes - _min_overlap(sizes, threshold) + _prefix_extension_length(sizes),
            sizes,
        )
        fingerprints = shingles[in_prefix]
        owner_ids = np.repeat(batch["owner"].to_numpy(), sizes)[in_prefix]
        row_indices, is_duplicate, salt = flag_local_duplicates(fingerprints, owner_ids)
        yield owner_ids[row_indices], fingerprints[row_indices], is_duplicate, salt


def _filter_candidates(
    batches: Batches, width: int, threshold: Fraction
) -> Iterator[Sequence]:
    for batch in iter_text_chunks(batches):
        shingles, sizes = shingle_sets(batch["text"], width)
        is_candidate = (sizes > 0) & (
            batch["count"].to_numpy()
            >= _prefix_extension_length(_min_overlap(sizes, threshold))
        )
        sets = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sizes * is_candidate),
            shingles[np.repeat(is_candidate, sizes)],
        )
        digests = [
            blake2b(hashes, digest_size=16).digest() if len(hashes) else None
            for hashes in as_ragged(sets)
        ]
        yield *batch.select(KEY).columns, sizes, digests, sets


def _build_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Compute the set ``size`` for every document, plus ``shingles`` and ``digest`` for those that may have a match."""
    # Documents with the same owner key have their counts summed, which can only admit extra candidates.
    texts = texts.withColumn(
        "owner", F.coalesce(F.nullif("row_id", F.lit(NULL_ID_SENTINEL)), "row_print")
    )
    emit_prefixes = partial(_emit_prefix_shingles, width=width, threshold=threshold)
    shared_shingles = find_duplicate_fingerprints(
        texts, emit_prefixes, "owner bigint, mark bigint"
    )
    # The counts have a row for nearly every document, so avoid a broadcast join regardless of size.
    shared_counts = stage(shared_shingles.groupBy("owner").count()).hint("shuffle_hash")
    texts_with_counts = texts.join(shared_counts, "owner", "left").fillna(0, ["count"])
    candidate_filter = partial(_filter_candidates, width=width, threshold=threshold)
    return map_arrow_columns(
        texts_with_counts,
        candidate_filter,
        f"{KEY_SCHEMA}, size bigint, digest binary, shingles array<bigint>",
    )


def _build_rows_and_nodes(
    texts: DataFrame, width: int, threshold: Fraction, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return one row per ``KEY`` with its ``n_rows`` and set digest, and one node per distinct candidate set."""
    with staging(texts.sparkSession) as temp_stage:
        sets = temp_stage(_build_shingle_sets(texts, width, threshold, temp_stage))
        rows = sets.groupBy(*KEY, "size", "digest").agg(F.count("*").alias("n_rows"))
        nodes = (
            sets.filter("digest IS NOT NULL")
            .groupBy("digest", "size")
            .agg(
                F.min(F.struct(*KEY)).alias("first"),
                F.count("*").alias("copies"),
                F.first("shingles").alias("shingles"),
            )
        )
        return stage(rows), stage(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )


def _build_prefixes(nodes: DataFrame, threshold: Fraction, stage: Stage) -> DataFrame:
    """For each node that can still match, compute its probe prefix of shared shingles (``probes``), the prefix length
    sufficient for matches of equal or larger size (``n_indexed``), and the lowest node containing a probe (``hub``).
    """

    def prefix_length(min_overlap_ratio: Fraction) -> Column:
        overlap = F.expr(
            f"(size * {min_overlap_ratio.numerator} - 1) DIV {min_overlap_ratio.denominator} + 1"
        )
        return F.greatest(F.size("shared") - overlap + 1, F.lit(0)).cast("int")

    node_shingles = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("hub")
    )
    shared_shingles = skew_aware_join(
        node_shingles, stage(shingle_stats.filter("holders > 1")), ["shingle"]
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle", "hub")))
    sorted_shingles = (
        shared_shingles.repartition("node")
        .groupBy("node", "size")
        .agg(by_frequency.alias("shared"))
    )
    prefixes = sorted_shingles.select(
        "node",
        F.slice("shared", 1, prefix_length(threshold)).alias("prefix"),
        prefix_length(2 * threshold / (1 + threshold)).alias("n_indexed"),
    )
    probes = F.col("prefix.shingle").alias("probes")
    hub = F.array_min("prefix.hub").alias("hub")
    return prefixes.filter("size(prefix) > 0").select("node", probes, "n_indexed", hub)


def _partition_into_trees(
    members: DataFrame, tree_shingles: int, overlapping: bool = False
) -> DataFrame:
    """Hash-partition each block (``gathering``) into ``n_trees`` rows of bounded weight, each a list of ``sets``.

    If ``overlapping``, also assign every set to the next tree, so that matches within trees can connect the block.
    """
    total_weight = F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT)))
    oversized_blocks = (
        members.groupBy("gathering")
        .agg(F.ceil(total_weight / tree_shingles).alias("n_trees"))
        .filter("n_trees > 1")
    )
    members = checkpoint_and_join(
        members, oversized_blocks, ["gathering"], "left"
    ).fillna(1, ["n_trees"])
    bucket = F.pmod(F.xxhash64("node"), F.col("n_trees"))
    tree_id = (
        F.explode(F.array_distinct(F.array(bucket, (bucket + 1) % F.col("n_trees"))))
        if overlapping
        else bucket
    )
    partitioned = members.withColumn("tree", tree_id).repartition("gathering", "tree")
    sets = F.sort_array(
        F.collect_list(F.struct("size", "node", "label", "copies", "shingles"))
    )
    return partitioned.groupBy("gathering", "tree", "n_trees").agg(sets.alias("sets"))


def _join_tree_pairs(
    left_members: DataFrame, right_members: DataFrame, tree_shingles: int, stage: Stage
) -> DataFrame:
    """Pair every left tree (``sets``) with every right tree (``others``) in the same block."""
    left, right = (
        stage(_partition_into_trees(side, tree_shingles))
        for side in (left_members, right_members)
    )

    def replicate_trees(trees: DataFrame, other_trees: DataFrame) -> DataFrame:
        with_counts = trees.drop("n_trees").join(
            other_trees.select("gathering", "n_trees").distinct(), "gathering"
        )
        return with_counts.select(
            "gathering",
            "tree",
            F.explode(F.sequence(F.lit(0), F.col("n_trees") - 1)),
            "sets",
        )

    join_keys = ["gathering", "host_tree", "guest_tree"]
    right_trees = replicate_trees(right, left).toDF(
        "gathering", "guest_tree", "host_tree", "others"
    )
    return (
        replicate_trees(left, right)
        .toDF(*join_keys, "sets")
        .join(right_trees, join_keys)
        .select("sets", "others")
    )


def _build_signature_trees(batches: Batches, threshold: Fraction) -> Iterator[tuple]:
    """For each row of one or two set lists, yield the combined sets, their trees, and the first and last root."""
    for batch in batches:
        for set_lists in zip(*batch.columns):
            sets = pa.concat_arrays([side.values for side in set_lists])
            trees = SignatureTrees(as_ragged(sets.field("shingles")), threshold)
            roots = [
                trees.tree(*span)
                for span in pairwise(
                    lengths_to_offsets([len(side) for side in set_lists]).tolist()
                )
            ]
            yield sets, trees, roots[0], roots[-1]


def _find_spanning_edges(trees: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges that connect the ``label`` values of any two similar sets compared in the same row."""

    def emit_edges(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            edges = []
            for sets, forest, left_root, right_root in _build_signature_trees(
                [batch], threshold
            ):
                labels = sets.field("label").to_numpy()
                edges += [
                    (labels[left], labels[right])
                    for left, right in forest.spanning_links(
                        left_root, right_root, labels
                    )
                ]
            yield list(zip(*edges))

    return map_arrow_columns(trees, emit_edges, "src bigint, dst bigint")


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the labels in each connected component of ``edges`` with a single representative label."""
    if edges.isEmpty():
        return labels
    joined = skew_aware_join(
        labels, component_labels(edges).toDF("label", "merged"), ["label"], "left"
    )
    return checkpoint_df(
        joined.select("node", F.coalesce("merged", "label").alias("label"))
    )


def _find_candidate_cluster_pairs(prefixes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return cluster pairs that may contain a match, with the larger as ``gathering`` and the smaller as ``label``."""
    probes = prefixes.join(labels, "node").select(
        "label", "n_indexed", F.posexplode("probes").alias("rank", "shingle")
    )
    probes = probes.groupBy("shingle", "label").agg(
        F.bool_or(F.col("rank") < F.col("n_indexed")).alias("indexed")
    )
    pairs = (
        probes.filter("indexed")
        .selectExpr("shingle", "label AS other")
        .join(probes, "shingle")
    )
    pairs = pairs.filter("label != other").select("label", "other").distinct()
    cluster_sizes = labels.groupBy("label").count()
    pairs_with_sizes = pairs.join(cluster_sizes, "label").join(
        cluster_sizes.toDF("other", "other_count"), "other"
    )
    sorted_pair = F.expr(
        "sort_array(array(struct(count, label), struct(other_count AS count, other AS label)))"
    )
    return pairs_with_sizes.select(
        sorted_pair[1]["label"].alias("gathering"),
        sorted_pair[0]["label"].alias("label"),
    ).distinct()


def _cluster_nodes(
    nodes: DataFrame, threshold: Fraction, tree_shingles: int, stage: Stage
) -> DataFrame:
    """Assign each ``node`` the ``label`` of its connected component in the similarity graph."""
    prefixes = stage(_build_prefixes(nodes, threshold, stage))
    block_members = nodes.join(
        prefixes.selectExpr("node", "node AS label", "hub AS gathering"), "node"
    )
    edges = _find_spanning_edges(
        _partition_into_trees(block_members, tree_shingles, overlapping=True).select(
            "sets"
        ),
        threshold,
    )
    labels = _merge_labels(nodes.selectExpr("node", "node AS label"), stage(edges))

    candidate_pairs = stage(_find_candidate_cluster_pairs(prefixes, labels))
    if candidate_pairs.isEmpty():
        return labels
    self_pairs = candidate_pairs.selectExpr(
        "gathering", "gathering AS label"
    ).distinct()
    members = stage(
        skew_aware_join(labels, candidate_pairs.union(self_pairs), ["label"]).join(
            nodes, "node"
        )
    )
    larger_side = members.filter("gathering = label")
    smaller_side = members.filter("gathering != label")
    return _merge_labels(
        labels,
        stage(
            _find_spanning_edges(
                _join_tree_pairs(larger_side, smaller_side, tree_shingles, stage),
                threshold,
            )
        ),
    )


def _count_links(
    members: DataFrame, threshold: Fraction, tree_shingles: int, stage: Stage
) -> DataFrame:
    """For each ``node``, count the other documents that are similar to any one of its documents."""

    def count_matches(batches: Batches) -> Iterator[Sequence]:
        for sets, forest, left_root, right_root in _build_signature_trees(
            batches, threshold
        ):
            copies = sets.field("copies").to_pylist()
            match_counts = [0] * left_root.stop
            for left, right in forest.links(left_root, right_root):
                match_counts[left] += copies[right]
            yield sets.field("node")[: left_root.stop], match_counts

    members = members.withColumn("gathering", F.col("label"))
    counts = map_arrow_columns(
        _join_tree_pairs(members, members, tree_shingles, stage),
        count_matches,
        "node bigint, partners bigint",
    )
    return counts.groupBy("node").agg((F.sum("partners") - 1).alias("n_links"))


def _compute_cluster_results(
    texts: DataFrame,
    min_similarity: float,
    width: int,
    count_links: bool,
    tree_shingles: int,
) -> DataFrame:
    """Compute the results per ``KEY``, including ``n_rows`` and whether it represents its cluster (``leads``)."""
    if not 0 < min_similarity <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    with staging(texts.sparkSession) as stage, limit_arrow_batch_size(
        texts.sparkSession
    ):
        rows, nodes = _build_rows_and_nodes(texts, width, threshold, stage)
        members = nodes.join(
            _cluster_nodes(nodes, threshold, tree_shingles, stage), "node"
        )
        if count_links:
            members = members.join(
                stage(_count_links(members, threshold, tree_shingles, stage)), "node"
            )
        members = checkpoint_df(members.drop("size", "shingles"))
        clusters = checkpoint_and_join(
            members,
            members.groupBy("label").agg(F.min("first").alias("leader")),
            ["label"],
        )
        clustered_rows = checkpoint_and_join(
            rows.filter("digest IS NOT NULL"), clusters, ["digest"]
        )
        representative = F.coalesce("leader", F.struct(*KEY))
        results = clustered_rows.unionByName(
            rows.filter("digest IS NULL"), allowMissingColumns=True
        ).select(
            *KEY,
            "n_rows",
            (representative == F.struct(*KEY)).alias("leads"),
            F.col("size").alias("n_shingles"),
            F.nullif(representative["row_id"], F.lit(NULL_ID_SENTINEL)).alias(
                "component_id"
            ),
            *(
                [F.coalesce("n_links", F.lit(0)).alias("n_links")]
                if count_links
                else []
            ),
        )
        return checkpoint_df(results)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
    tree_shingles: int = 2**17,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words with A-Z lowercased, compared by a 64-bit hash. A shorter text is a single
    shingle; a NULL or wordless text has no shingles and matches nothing. Duplicate rows match like any other copies.

    Adds ``n_shingles`` and ``component_id``, the smallest id in the document's connected component, including its own;
    it is NULL only if no member has an id. ``count_links`` also adds ``n_links``, the number of similar documents.
    Unlike the clustering itself, this takes time quadratic in the number of distinct texts in a cluster.
    ``tree_shingles`` sets the size of the trees that a task holds, and does not affect the result.
    """
    result_cols = ["n_shingles", "component_id", *(["n_links"] if count_links else [])]
    results = _compute_cluster_results(
        select_keyed_texts(docs, id_col, text_col),
        threshold,
        width,
        count_links,
        tree_shingles,
    )
    return unpack_row(join_results(docs, results, id_col, text_col), *result_cols)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    tree_shingles: int = 2**17,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``, ordering NULL ids last.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    results = _compute_cluster_results(
        select_keyed_texts(docs, id_col, text_col),
        threshold,
        width,
        False,
        tree_shingles,
    )
    representatives = join_results(docs, results, id_col, text_col).filter("leads")
    deduplicated = representatives.filter("n_rows > 1").dropDuplicates(KEY)
    return unpack_row(representatives.filter("n_rows = 1").unionByName(deduplicated))
