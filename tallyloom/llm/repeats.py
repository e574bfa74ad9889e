"""Exact substring deduplication: remove every byte string of a given length that occurs more than once in a corpus.

A single suffix array over a large corpus would be many times its size, so suffixes are first partitioned into
independent shards. A *window* is a substring of the given length. Its *fingerprint* (the ``mark`` column) is the
minimum hash of its q-grams, as in winnowing (Schleimer, Wilkerson and Aiken 2003), so equal windows have equal
fingerprints. Adjacent windows usually share a fingerprint and are shuffled together as one *segment*. Segments whose
fingerprint occurs only once are not shuffled at all. Within a shard, bucket-pointer refinement finds equal windows by
comparing bytes: hashes are only used for partitioning, so collisions cannot cause false matches.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import let
from tallyloom.llm.exchange import (
    Batches,
    flag_local_duplicates,
    map_arrow_columns,
    find_duplicate_fingerprints,
)
from tallyloom.llm.rows import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    unpack_row,
    join_results,
)
from tallyloom.llm.suffix_buckets import SuffixBuckets
from tallyloom.llm.words import (
    HASH_MULTIPLIER,
    get_bytes_and_offsets,
    flag_run_starts,
    iter_text_chunks,
)
from tallyloom.operators.joins import skew_aware_join, estimate_size
from tallyloom.sources.workspace import Stage, checkpoint_df, staging

# Windows are fingerprinted in blocks that fit in the CPU cache. The block size also bounds the segment length.
_BLOCK = 2**15
_SORT_BYTES = 2**17

# ``bytes`` is NULL when the entire segment is already known to be a duplicate.
_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, mark bigint, start int, stop int, bytes binary"
_EMPTY_SPANS = "cast(array() AS array<struct<start: int, stop: int>>)"


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * HASH_MULTIPLIER + right) * HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


def _compute_fingerprint_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> list[np.ndarray]:
    """Split texts into runs of windows that share a fingerprint. Return arrays of the text index, the fingerprint,
    the start and stop byte offsets within the text, and whether the fingerprint occurs more than once in the run.
    """
    boundaries = np.unique(np.concatenate([offsets, offsets - length + 1]))
    position_mask = np.uint64(2 ** (_BLOCK + length).bit_length() - 1)
    runs = [np.zeros((5, 0), np.int64)]
    for base in range(0, len(data) - length + 1, _BLOCK):
        hashes = _sliding_reduce(
            data[base : base + _BLOCK + length - 1] * HASH_MULTIPLIER, gram, _hash_pair
        )
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        min_pos = _sliding_reduce(packed, length - gram + 1, np.minimum) & position_mask
        fingerprints = hashes.view(np.int64)[min_pos.view(np.int64)]
        is_start = flag_run_starts(fingerprints)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(is_start)]))
            ]
            - base
        ] = True
        first = np.flatnonzero(is_start)
        last = np.append(first[1:], len(is_start)) - 1
        text_idx = np.searchsorted(offsets, base + first, "right") - 1
        shift = base - offsets[text_idx]
        block = np.stack(
            [
                text_idx,
                fingerprints[first],
                first + shift,
                last + length + shift,
                min_pos[first] != min_pos[last],
            ]
        )
        runs.append(block[:, base + last + length <= offsets[text_idx + 1]])
    return list(np.concatenate(runs, axis=1))


def _take_key_columns(batch: pa.RecordBatch, indices: np.ndarray) -> list[np.ndarray]:
    return [batch[name].to_numpy()[indices] for name in KEY]


def _fingerprint_texts(batches: Batches, length: int, gram: int) -> Iterator[Sequence]:
    for batch in iter_text_chunks(batches, size=2**24):
        text_idx, fingerprints, starts, stops, periodic = _compute_fingerprint_runs(
            *get_bytes_and_offsets(batch["text"]), length, gram
        )
        row_ids, text_hashes = _take_key_columns(batch, text_idx)
        indices, is_duplicate, salt = flag_local_duplicates(
            fingerprints, row_ids ^ text_hashes
        )
        columns = (row_ids, text_hashes, fingerprints, starts, stops)
        yield *(values[indices] for values in columns), is_duplicate | (
            periodic[indices] > 0
        ), salt


def _pieces(
    keys: list[np.ndarray],
    fingerprints: np.ndarray,
    starts: np.ndarray,
    contents: list[bytes],
) -> Iterator[Sequence]:
    """Yield ``_SEGMENT_SCHEMA`` batches. Local duplicates get NULL bytes, plus one copy with bytes for the shuffle."""
    contents = pa.array(contents, pa.large_binary())
    codes = pc.dictionary_encode(contents).indices.to_numpy()
    _, unique_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    duplicate_idx = np.flatnonzero(counts[codes] > 1)
    columns = (
        *keys,
        fingerprints,
        starts,
        starts + pc.binary_length(contents).to_numpy(),
    )
    yield *(values[unique_idx] for values in columns), contents.take(unique_idx)
    yield *(values[duplicate_idx] for values in columns), pa.nulls(len(duplicate_idx))


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]


def _extract_segments(batches: Batches) -> Iterator[Sequence]:
    for batch in iter_text_chunks(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        text_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        fingerprints, starts, stops = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        contents = _slice_bytes(
            data, offsets[text_idx] + starts, offsets[text_idx] + stops
        )
        yield from _pieces(
            _take_key_columns(batch, text_idx), fingerprints, starts, contents
        )


def _resplit_segments(batches: Batches, length: int, gram: int) -> Iterator[Sequence]:
    for batch in iter_text_chunks(batches, "bytes", _SORT_BYTES):
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        row_idx, fingerprints, starts, stops, _ = _compute_fingerprint_runs(
            data, offsets, length, gram
        )
        contents = _slice_bytes(
            data, offsets[row_idx] + starts, offsets[row_idx] + stops
        )
        yield from _pieces(
            _take_key_columns(batch, row_idx),
            fingerprints,
            batch["start"].to_numpy()[row_idx] + starts,
            contents,
        )


def _find_candidate_segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the segments covering all windows whose fingerprint occurs more than once."""
    schema = f"{KEY_SCHEMA}, mark bigint, start int, stop int"
    runs = find_duplicate_fingerprints(
        texts, partial(_fingerprint_texts, length=length, gram=gram), schema
    )
    runs_by_doc = runs.groupBy(*KEY).agg(
        F.collect_set(F.struct("mark", "start", "stop")).alias("runs")
    )
    return map_arrow_columns(
        texts.join(runs_by_doc, KEY), _extract_segments, _SEGMENT_SCHEMA
    )


def _split_oversized_shards(
    segments: DataFrame, length: int, gram: int, shard_bytes: int, stage: Stage
) -> DataFrame:
    """Re-fingerprint oversized shards with longer q-grams until each is small enough or holds only equal windows."""
    if gram == length:
        return segments
    shard_sizes = segments.groupBy("mark").agg(F.sum(F.length("bytes")).alias("load"))
    hot_keys = stage(shard_sizes.filter(F.col("load") > shard_bytes).select("mark"))
    if not (size := estimate_size(hot_keys)):
        return segments
    unresolved = segments.filter("bytes IS NOT NULL")
    next_gram = length - (length - gram) // 4
    skewed, rest = (
        skew_aware_join(unresolved, hot_keys, ["mark"], how, size)
        for how in ("left_semi", "left_anti")
    )
    resplit = stage(
        map_arrow_columns(
            skewed,
            partial(_resplit_segments, length=length, gram=next_gram),
            _SEGMENT_SCHEMA,
        )
    )
    return (
        segments.filter("bytes IS NULL")
        .union(rest)
        .union(_split_oversized_shards(resplit, length, next_gram, shard_bytes, stage))
    )


def _find_spans_in_shards(batches: Batches, length: int) -> Iterator[Sequence]:
    """Yield the spans of repeated windows in segments sorted by fingerprint. Small shards share one suffix sort."""
    carryover = []
    for chunk in iter_text_chunks(batches, "bytes", _SORT_BYTES):
        batch = pa.concat_batches([*carryover, chunk])
        encoded = pc.dictionary_encode(batch["bytes"])
        codes = encoded.indices.to_numpy()
        fingerprints = batch["mark"].to_numpy()
        starts = batch["start"].to_numpy()
        _, unique_idx, counts = np.unique(codes, return_index=True, return_counts=True)
        duplicate_idx = np.flatnonzero(counts[codes] > 1)
        yield *_take_key_columns(batch, duplicate_idx), starts[duplicate_idx], batch[
            "stop"
        ].take(duplicate_idx)

        data, offsets = get_bytes_and_offsets(encoded.dictionary)
        windows = np.sort(SuffixBuckets(data, offsets, length).repeated())
        segment_idx = np.searchsorted(offsets, windows, "right") - 1
        is_start = flag_run_starts(windows - np.arange(len(windows)), segment_idx)
        row_idx = unique_idx[segment_idx[is_start]]
        shift = starts[row_idx] - offsets[segment_idx[is_start]]
        yield *_take_key_columns(batch, row_idx), windows[is_start] + shift, windows[
            np.roll(is_start, -1)
        ] + length + shift
        # Carry the last shard over, since it may continue in the next chunk.
        carryover = [
            batch.take(unique_idx[fingerprints[unique_idx] == fingerprints[-1]])
        ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping spans into one ``spans`` array per document."""
    bounds = spans.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("found")
    )
    bounds = bounds.select(
        *KEY,
        F.sort_array("found.start").alias("starts"),
        F.sort_array("found.stop").alias("stops"),
    )
    # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    start = F.expr("filter(starts, (at, i) -> i = 0 OR at > stops[i - 1])").alias(
        "start"
    )
    stop = F.expr(
        "filter(stops, (at, i) -> i = size(stops) - 1 OR at < starts[i + 1])"
    ).alias("stop")
    return bounds.select(*KEY, F.arrays_zip(start, stop).alias("spans"))


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    gram = (length + 2) // 3
    with staging(texts.sparkSession) as stage:
        segments = _split_oversized_shards(
            stage(_find_candidate_segments(texts, length, gram)),
            length,
            gram,
            shard_bytes,
            stage,
        )
        shards = (
            segments.filter("bytes IS NOT NULL")
            .repartition("mark")
            .sortWithinPartitions("mark")
        )
        spans = map_arrow_columns(
            shards,
            partial(_find_spans_in_shards, length=length),
            f"{KEY_SCHEMA}, start int, stop int",
        )
        return checkpoint_df(
            _merge_spans(
                spans.union(segments.filter("bytes IS NULL").select(spans.columns))
            )
        )


def _align_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary, searching from ``offset`` in the direction of ``step``."""
    boundary = offset + 3 * step
    for candidate in (offset + 2 * step, offset + step, offset):
        boundary = F.when(
            F.substring(data, candidate + 1, 1).between(b"\x80", b"\xbf"), boundary
        ).otherwise(candidate)
    return boundary


def _remove_spans(data: Column, spans: Column, align_to_chars: bool) -> Column:
    """Concatenate the bytes outside the spans into a string."""

    def extract_range(start: Column, stop: Column) -> Column:
        if align_to_chars:
            start = _align_to_char_boundary(data, start, 1)
            stop = _align_to_char_boundary(data, stop, -1)
        return F.substring(data, start + 1, stop - start).cast("string")

    gaps = F.zip_with(
        F.array_prepend(spans["stop"], 0),
        F.array_append(spans["start"], F.length(data)),
        extract_range,
    )
    return F.array_join(gaps, "")


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary. Adds ``removed_spans`` (the maximal removed ranges, as ``start`` and ``stop`` byte offsets),
    ``kept_bytes`` (the exact remaining bytes) and ``kept_text`` (the same without partially removed characters).

    Nothing is removed from NULL, empty or short texts, and NULL is treated as empty. Duplicate rows count as repeats.
    ``shard_bytes`` limits how much text is sorted at once and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    repeated_spans = _find_repeated_spans(
        select_keyed_texts(docs, id_col, text_col), length, shard_bytes
    )
    spans = F.coalesce("spans", F.expr(_EMPTY_SPANS))
    data = F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary")
    return unpack_row(
        join_results(docs, repeated_spans, id_col, text_col),
        spans.alias("removed_spans"),
        let(data, lambda data: _remove_spans(data, spans, False))
        .cast("binary")
        .alias("kept_bytes"),
        let(data, lambda data: _remove_spans(data, spans, True)).alias("kept_text"),
    )
