import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.jobs import repeated_passages
from tallyloom.llm.repeats import remove_repeats
from tallyloom.llm.suffix_buckets import SuffixBuckets
from tallyloom.llm.words import lengths_to_offsets
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, load


def brute_force_remove_repeats(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[i : i + length])
        for text in encoded_texts
        for i in range(len(text) - length + 1)
    )
    for text in encoded_texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        yield [run.span() for run in re.finditer(b"\1+", repeat_mask)], bytes(
            b for b, is_repeat in zip(text, repeat_mask) if not is_repeat
        )


def assert_matches_brute_force(rows, length):
    for row, (spans, kept_bytes) in zip(
        rows,
        brute_force_remove_repeats([row.text for row in rows], length),
        strict=True,
    ):
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == (
            spans,
            kept_bytes,
        )


@given(
    st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5),
    st.integers(1, 24),
)
def test_suffixes_share_bucket_iff_prefixes_match_to_depth(strings, depth):
    data = np.frombuffer(b"".join(strings), np.uint8)
    buckets = SuffixBuckets(
        data, lengths_to_offsets([len(string) for string in strings]), depth
    )
    prefixes = [string[i : i + depth] for string in strings for i in range(len(string))]
    assert sorted(buckets.repeated()) == [
        i
        for i, prefix in enumerate(prefixes)
        if len(prefix) == depth and prefixes.count(prefix) > 1
    ]
    full_prefixes = [prefixes[i] for i in buckets.suffixes if len(prefixes[i]) == depth]
    assert full_prefixes == sorted(full_prefixes)


def test_remove_repeats_handles_edge_cases(spark):
    passage = generate_text(1, 80)
    long_text = generate_text(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 200),
        (4, "b" * 201),
        (5, f"x{passage[:200]}y"),
        (None, f"z{passage[:200]}z"),
        (None, f"w{passage[:199]}w"),
        (6, generate_text(3, 50)),
        (6, generate_text(3, 50)),
        (6, generate_text(4, 50)),
        (7, f"{long_text} {long_text[70_000:71_000]}"),
        (8, "ha " * 30_000),
        (9, passage[200:320]),
        (10, passage[320:]),
        (11, passage[200:]),
    ]
    result_df = remove_repeats(
        add_conflicting_columns(documents(spark, rows), "KEPT_TEXT")
    )
    actual = result_df.collect()
    assert len(actual) == len(rows)
    assert_matches_brute_force(actual, 200)
    assert_conflicting_columns_preserved(result_df, actual)


@pytest.mark.parametrize(("length", "shard_bytes"), [(1, 2**20), (24, 400)])
def test_splits_oversized_shards_without_missing_repeats(spark, length, shard_bytes):
    rng = random.Random(0)
    noise = ["".join(rng.choices("abé", k=rng.randint(0, 40))) for _ in range(600)]
    rows = [
        (i, f"{noise[i]}a common line{noise[-i]}{chr(0x400 + i)}") for i in range(300)
    ]
    result_df = remove_repeats(documents(spark, rows), length, shard_bytes=shard_bytes)
    assert_matches_brute_force(result_df.collect(), length)


def test_kept_text_drops_partial_utf8_characters(spark):
    result_df = remove_repeats(
        documents(spark, [(1, "ü 0123456789ä!"), (2, "ß-0123456789ö?")]), 10
    )
    expected = [("ü ".encode() + b"\xa4!", "ü !"), ("ß-".encode() + b"\xb6?", "ß-?")]
    assert_rows_equal(result_df.select("kept_bytes", "kept_text"), expected)


def test_job_matches_brute_force(spark, sample_dir):
    docs_pdf = load(sample_dir, "documents")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            docs_pdf.doc_id,
            docs_pdf.text,
            brute_force_remove_repeats(docs_pdf.text, 200),
        )
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)
