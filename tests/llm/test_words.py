import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.words import (
    hashed_terms,
    hashed_words,
    split_words,
    iter_text_chunks,
)
from tests.llm.corpora import words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    "7",
    "longish",
    "\0",
    "\x1c",
    "\xa0",
    "“",
    "-",
    " ",
    "\t",
    "\r",
    "\x0e",
    "\x08",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=6
)


@pytest.mark.parametrize(
    ("hashed", "split"),
    [
        (hashed_words, lambda text: words(text, True)),
        (hashed_terms, lambda text: re.findall(r"\w+", text.lower())),
    ],
)
@given(TEXTS)
def test_hashes_map_one_to_one_to_words(hashed, split, texts):
    hashes = hashed(pa.array(["skipped", *texts])[1:])
    pairs = {
        pair
        for i, text in enumerate(texts)
        for pair in zip(split(text), hashes.of(i), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS)
def test_split_words_matches_reference_tokenizer(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [
        (i, word) for i, text in enumerate(texts) for word in words(text, lower=True)
    ]
    assert (
        list(zip(actual.owners, actual.vocabulary.take(actual.codes).to_pylist()))
        == expected
    )


def test_chunks_split_on_text_boundaries():
    chunks = iter_text_chunks(
        [pa.record_batch({"text": ["aaa", "", "bb", "c" * 20, "d"]})], size=4
    )
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        ["aaa", "", "bb"],
        ["c" * 20],
        ["d"],
    ]
