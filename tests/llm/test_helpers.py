"""Test the array, word and DataFrame helpers used by the corpus operators."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.arrays import (
    pack_binary,
    slice_batches,
    unpack_binary,
    rebatch_by_key,
)
from clickloom.llm.frames import add_row_numbers, exclude_doc_ids
from clickloom.llm.words import hash_words
from tests.support import collect_sorted_rows

TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([*"aBé中 .\n—«", "longword" * 3])).map("".join)
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_map_one_to_one(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    expected_words = [re.findall(r"\w+", text.lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected_words))
    word_hash_pairs = set(zip(sum(expected_words, []), hashes.tolist()))
    assert (
        len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 2000))
def test_slice_batches_yields_each_row_once(texts, slice_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        pack_binary(*unpack_binary(part["text"])).to_pylist()
        for part in slice_batches([batch], "text", slice_size)
    ]
    assert sum(slices, []) == [text.encode() for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    batch_keys = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(batch_keys, []) == keys
    assert all(
        prev_keys[-1] != next_keys[0] for prev_keys, next_keys in pairwise(batch_keys)
    )


def test_row_numbers_are_consecutive_across_partitions(frame):
    rows = [("big", value) for value in range(90)] + [
        (None, 7),
        (None, 3),
        ("small", 1),
    ]
    df = frame(rows, "name string, value int").select("name", "value")
    expected = [
        (None, 3, 0),
        (None, 7, 1),
        *(("big", i, i) for i in range(90)),
        ("small", 1, 0),
    ]
    assert (
        collect_sorted_rows(add_row_numbers(df, ["name"], ["value"], "number"))
        == expected
    )


def test_exclude_doc_ids_preserves_columns_and_is_null_safe(documents):
    docs_df = documents([(1, "a"), (1, "b"), (2, None), (None, "c")])
    filtered_df = exclude_doc_ids(docs_df, documents([(1, ""), (None, "")]))
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(2,)]
