"""Test URL rules against hand-computed cases and SQL, and the digest array with hash collisions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom.llm import jobs
from clickloom.llm.digest_array import (
    NOT_FOUND,
    DigestArray,
    probe_shard,
    stored_size,
    write_shard,
)
from clickloom.llm.urls import classify_urls
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    get_sample_dir,
)

PAGES = "page_id long, url string"
RULES = "entry string, action string"
LONG_PATH = "/de/" + "x" * 100_000
# Each case is a synthetic URL and its expected host, path, rule, verdict and blocklist entry.
CASES = [
    (
        "https://A.Example.NET/en/1?q=/x",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        None,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block", None),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block", None),
    ("http://example.net", "example.net", "", None, "allow", None),
    ("http://example.net#/en/", "example.net", "", None, "allow", None),
    ("http://example.net:80/", "example.net:80", "/", None, "allow", None),
    ("http://net/", "net", "/", "net/", "block", None),
    ("x://É.org/fr/é#y://z", "É.org", "/fr/é", "org/fr/", "allow", None),
    (
        f"http://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/de/",
        "block",
        None,
    ),
    (
        "http://m.bad.example.org",
        "m.bad.example.org",
        "",
        None,
        "block",
        "bad.example.org",
    ),
    ("http://bad.example.org/fr/", "bad.example.org", "/fr/", "org/fr/", "allow", None),
    ("example.net/", "", "", None, "allow", None),
    ("", "", "", None, "allow", None),
    (None, "", "", None, "allow", None),
]


@pytest.mark.parametrize("max_shipped_bytes", [1 << 30, 0])
def test_classify_urls_matches_expected_results(frame, max_shipped_bytes):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = frame([(page_id, case[0]) for page_id, case in cases], PAGES)
    rules_df = frame(
        [*jobs.URL_RULES, (None, "block"), ("", "block"), ("org", None)], RULES
    )
    blocklist_df = frame(
        [("BAD.example.org",), ("bad.example.org",), (None,)], "entry string"
    )
    classified_df = classify_urls(pages_df, rules_df, blocklist_df, max_shipped_bytes)
    assert_same_rows(
        collect_sorted_rows(classified_df),
        [(page_id, *case[1:]) for page_id, case in cases],
    )


def test_block_rule_takes_precedence_on_tie(frame):
    rules_df = frame(
        [("a.b/", "allow"), ("b/xy", "block"), ("c/", "allow"), ("c/", "block")], RULES
    )
    classified_df = classify_urls(
        frame([(1, "x://a.b/xy"), (2, "x://c/")], PAGES), rules_df
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [
        ("b/xy", "block"),
        ("c/", "block"),
    ]


def test_handles_empty_pages_or_rules(frame):
    assert classify_urls(frame([], PAGES), frame(jobs.URL_RULES, RULES)).isEmpty()
    classified_df = classify_urls(frame([(1, "x://a/b")], PAGES), frame([], RULES))
    assert collect_sorted_rows(classified_df) == [(1, "a", "/b", None, "allow", None)]


def test_digest_collisions_are_resolved_by_key_comparison(tmp_path):
    values = pa.array([1, 2, 3], pa.int8())
    entries = pa.record_batch(
        {"key": ["a", "bb", "é"], "value": values, "digest": [-5, 7, 7]}
    )
    with pa.OSFile(str(tmp_path / "shard"), "wb") as file:
        write_shard(file, entries)
    keys = pa.array(["é", "bb", "other", "a", "a"])
    digests = np.array([7, 7, 7, -5, 9])
    assert probe_shard(str(tmp_path / "shard"), keys, digests).tolist() == [
        3,
        2,
        NOT_FOUND,
        1,
        NOT_FOUND,
    ]


def test_multi_shard_digest_array_finds_exactly_the_stored_keys(spark):
    keys_df = spark.range(4000).selectExpr(
        "concat('host-', id) as key", "id % 100 as value", "id"
    )
    entries_df = keys_df.filter("id % 2 = 0")
    digest_array = DigestArray.build(
        entries_df, stored_size(entries_df), shard_bytes=20_000
    )
    probe_batch = (
        keys_df.select("key", F.xxhash64("key"))
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    actual = digest_array.probe(probe_batch[0], probe_batch[1].to_numpy())
    assert len(digest_array.files) == 3
    assert actual.tolist() == [NOT_FOUND if i % 2 else i % 100 for i in range(4000)]


def test_url_filter_job_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    with connect_duckdb(sample_dir) as connection:
        connection.execute(f"create view pages as from '{sample_dir}/pages.parquet'")
        expected = connection.execute(jobs.URL_FILTER_SQL).fetchall()
    assert_same_rows(collect_sorted_rows(jobs.url_filter(spark, sample_dir)), expected)
