"""Round-trip tests for the token store, using full-text tokenization as the reference."""

import functools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm import jobs
from clickloom.llm.encoding import Encoder
from clickloom.llm.token_store import TokenStore
from tests.llm.corpus import generate_text, read_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir

TEXT_FRAGMENTS = [
    *"aé Я中1.,!'\n\t\r\0\x1c\x85\xa0\u2003\u3000😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


def get_tokenizer_path(name=jobs.TOKENIZER):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@functools.cache
def both_encoders(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json, "<u2")


def get_reference_token_ids(text, name=jobs.TOKENIZER):
    return both_encoders(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoded = both_encoders(name)[1].encode(pa.array(texts, pa.string()))
    expected = [get_reference_token_ids(text, name) for text in texts]
    assert [
        np.frombuffer(token_ids, "<u2").tolist() for token_ids in encoded
    ] == expected


def test_token_files_job_round_trips_token_ids_in_order(spark):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows("sf0.001", "documents", "doc_id", "text")
    ):
        token_ids = np.array([*get_reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        collect_sorted_rows(jobs.token_files(spark, get_sample_dir("sf0.001")))
        == expected
    )


def test_round_trips_edge_case_rows_and_token_ids_over_16_bits(
    spark, documents, tmp_path
):
    rows = [
        (9, generate_text(9, 60_000)),
        (3, None),
        (2, ""),
        *[(5, "twice")] * 2,
        (5, "b"),
        (None, "c"),
    ]
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(documents(rows), get_tokenizer_path(), end_id=70_000)
    stored_rows = sorted(
        collect_sorted_rows(store.read(), "start", "n_tokens", "doc_id", "ids")
    )
    offsets, token_counts, doc_ids, token_ids = zip(*stored_rows)
    assert doc_ids == (None, 2, 3, 5, 5, 5, 9) and offsets == (
        0,
        *np.cumsum(token_counts)[:-1],
    )
    expected = [
        (doc_id, np.array([*get_reference_token_ids(text), 70_000], "<u4").tobytes())
        for doc_id, text in rows
    ]
    assert_same_rows(zip(doc_ids, token_ids), expected)


def test_dictionary_compresses_short_documents_and_is_validated_on_read(
    spark, documents, tmp_path
):
    texts = [f"{generate_text(i % 7, 25)} {generate_text(i, 5)}" for i in range(600)]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(enumerate(texts)), get_tokenizer_path(), end_id=2)
    [(compressed_bytes, token_count)] = collect_sorted_rows(
        store.index().select(F.sum("size"), F.sum("n_tokens"))
    )
    assert compressed_bytes < 0.5 * 2 * token_count
    [(token_ids,)] = collect_sorted_rows(store.read(F.col("doc_id") == 77), "ids")
    assert np.frombuffer(token_ids, "<u4").tolist() == [
        *get_reference_token_ids(texts[77]),
        2,
    ]
    with pytest.raises(FileExistsError):
        store.write(documents([]), get_tokenizer_path(), end_id=2)

    # Simulate two faults: an orphaned file from a failed attempt, and a shard from another store.
    (tmp_path / "shard-00000000-lost.frames").write_bytes(b"half a file")
    assert store.read().count() == 600
    shard_path = tmp_path / store.index().first()["file"]
    shard_path.write_bytes(bytes(32) + shard_path.read_bytes()[32:])
    with pytest.raises(PythonException, match="another dictionary"):
        store.read().count()


def test_empty_input_returns_no_rows(documents):
    assert jobs.store_and_audit(documents([])).isEmpty()
