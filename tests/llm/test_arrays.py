import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wikisift.llm.arrays import KeyIndex, hash_words
from wikisift.llm.batches import chunks

KEYS = st.integers(0, 2**64 - 1) | st.integers(0, 20)


@settings(deadline=None)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_key_index_matches_list_lookup(keys, extra_keys):
    lookup_keys = keys + extra_keys
    indices = KeyIndex(np.array(keys, np.uint64)).find(np.array(lookup_keys, np.uint64))
    assert indices.tolist() == [
        keys.index(key) if key in keys else len(keys) for key in lookup_keys
    ]


@settings(deadline=None)
@given(st.lists(st.text("aaaabé1#! \n", max_size=60), min_size=1), st.booleans())
def test_word_hashes_are_equal_iff_words_are_equal(texts, include_symbols):
    words = [
        re.findall(r"\w+|[#!]+" if include_symbols else r"\w+", text) for text in texts
    ]
    hashes, offsets = hash_words(
        pa.array(["skipped", *texts]).slice(1), include_symbols
    )
    assert np.diff(offsets).tolist() == list(map(len, words))
    flat_words = sum(words, [])
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["x" * size for size in (0, 900, 10, 5000, 0, 400, 400, 400)]
    text_chunks = [
        chunk["text"].to_pylist()
        for chunk in chunks([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(text_chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) <= 1000 for chunk in text_chunks)
