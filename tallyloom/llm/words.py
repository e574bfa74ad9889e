"""Word tokenization and hashing, as Spark column expressions and as NumPy operations on Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.operators.batches import hash_ids

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Keep chunks small: intermediate arrays use tens of times more memory than the input text.
CHUNK_BYTES = 2**21

# An odd multiplier with evenly distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def tokenize(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    # Replacing and splitting on single characters avoids a regular expression and is twice as fast.
    for separator in "\t\n\v\f\r":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def truncate_words(text: Column, max_words: Column) -> Column:
    """Truncate text to its first ``max_words`` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, max_words.cast("int")
        ),
        "",
    )


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always flagged."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``size`` bytes in ``text_col``, not counting the last row of each slice."""
    for batch in filter(len, batches):
        row_offsets = lengths_to_offsets(pc.binary_length(batch[text_col]))[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(flag_run_starts(row_offsets // size)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words, lowercasing ASCII letters only."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(token_lists.flatten())
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty tokens, which must be dropped.
    empty_idx = np.flatnonzero(codes == pc.index(vocabulary, "").as_py())
    offsets = lengths_to_offsets(token_lists.value_lengths())
    return TokenizedTexts(
        vocabulary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


class HashedWords(NamedTuple):
    """64-bit word hashes for a batch of texts. The hashes are deterministic across tasks."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of the text at ``text_index``."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def _hash_byte_runs(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> HashedWords:
    """Hash each run of bytes that satisfy ``is_word_byte``, in 8-byte blocks."""
    empty, padding = (pa.scalar(text, texts.type) for text in ("", 8 * " "))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts, empty, padding)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_blocks(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return hash_ids(
            (blocks[pos] & _BYTE_MASKS[np.minimum(n_left, 8)])
            + n_left.view(np.uint64) * HASH_MULTIPLIER,
            0,
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * positions_within_runs(n_extra_blocks) + 8
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    return HashedWords(hashes, np.searchsorted(starts, offsets))


def hashed_words(texts: pa.Array) -> HashedWords:
    """Hash the whitespace-delimited words of non-null texts, lowercasing ASCII letters only."""
    return _hash_byte_runs(
        pc.ascii_lower(texts), lambda byte: (byte != ord(" ")) & (byte - ord("\t") >= 5)
    )


def hashed_terms(texts: pa.Array) -> HashedWords:
    """Hash the lowercased alphanumeric tokens of non-null texts."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _hash_byte_runs(
        normalized,
        lambda byte: (byte > 127) | (byte - ord("a") < 26) | (byte - ord("0") < 10),
    )
