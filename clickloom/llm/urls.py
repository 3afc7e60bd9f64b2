"""URL filtering with allow/block rules and blocklists of any size.

An entry is a host with an optional path prefix, such as ``example.net/en/``. It matches URLs on
that host or a subdomain whose path starts with the prefix. Entries have few distinct combinations
of host label count and path length, so each URL generates one candidate key per combination, and
the keys are looked up in a sorted digest array. This lookup never shuffles the pages.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import Batches, counts_to_offsets
from clickloom.llm.digest_array import NOT_FOUND, DigestArray, stored_size
from clickloom.llm.frames import Columns, checkpoint, map_batches
from clickloom.operators.joins import skew_join

# Entry types, in increasing order of precedence.
_LISTED, _ALLOW, _BLOCK = range(3)
_URL_PARTS = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    max_broadcast_bytes: int = 4 << 30,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has an ``entry`` and an ``action``, ``allow`` or ``block``. The longest matching rule
    applies; ties prefer ``block``, then the last entry in code-point order. If no rule matches,
    ``rule`` is null and the URL is blocked if it matches an ``entry`` of ``blocklist``, which is
    returned in ``listed``. Null or empty entries and unknown actions are ignored.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    the path from there to ``?``, ``#`` or the end. A null URL or one without ``://`` has an empty
    host and path and is allowed. Each input row produces one output row, including duplicates and
    null ids. URLs may have any length. Other columns are ignored, and empty input returns no rows.

    If the entries exceed ``max_broadcast_bytes``, they are joined to the keys instead of being
    copied to every executor's disk. The result is the same.
    """
    entries = checkpoint(_entries(rules, blocklist))
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS, n) for n in (1, 2)
    )
    urls = pages.select(
        F.col("page_id").cast("long"),
        _lower_ascii(host).alias("host"),
        path.alias("path"),
    ).withColumn("keys", _candidate_keys(entries))
    if (size := stored_size(entries)) <= max_broadcast_bytes:
        matches = _match_by_probe(urls, DigestArray.build(entries, size))
    else:
        matches = _match_by_join(urls, entries)
    key = F.col("best.key")
    value = F.col("best.value")
    return matches.select(
        "page_id",
        "host",
        "path",
        F.when(value != _LISTED, key).alias("rule"),
        F.when(value != _ALLOW, "block").otherwise("allow").alias("verdict"),
        F.when(value == _LISTED, key).alias("listed"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return one row per distinct ``key``, with its ``value``, ``labels`` and ``path_length``."""
    action = F.when(F.col("action") == "allow", _ALLOW).when(
        F.col("action") == "block", _BLOCK
    )
    entries = rules.select("entry", action.alias("value"))
    if blocklist is not None:
        entries = entries.union(blocklist.select("entry", F.lit(_LISTED)))
    host = F.substring_index("entry", "/", 1)
    path = F.substr("entry", F.length(host) + 1)
    return (
        entries.filter((host != "") & F.col("value").isNotNull())
        .groupBy(
            F.concat(_lower_ascii(host), path).alias("key"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.max("value").alias("value"))
    )


def _candidate_keys(entries: DataFrame) -> Column:
    """Build a URL's lookup keys from the host label counts and path lengths in ``entries``."""
    sizes = entries.select(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in sizes
    )
    path_lengths = F.filter(path_lengths, lambda n: n <= F.length("path"))

    def get_host_suffix(count: Column) -> Column:
        return F.call_function("substring_index", "host", F.lit("."), -count)

    def append_path_prefixes(host: Column) -> Column:
        return F.transform(path_lengths, lambda n: F.concat(host, F.left("path", n)))

    return F.flatten(
        F.transform(
            F.array_distinct(F.transform(label_counts, get_host_suffix)),
            append_path_prefixes,
        )
    )


def _rank_match(key: Column, value: Column) -> Column:
    """Return a struct that sorts matches by increasing precedence, or null if there is no match."""
    sort_keys = [(value != _LISTED).alias("is_rule"), F.length(key).alias("length")]
    return F.when(
        value != NOT_FOUND, F.struct(*sort_keys, value.alias("value"), key.alias("key"))
    )


def _match_by_probe(urls: DataFrame, array: DigestArray) -> DataFrame:
    hashed = urls.withColumn(
        "digests", F.transform("keys", lambda key: F.xxhash64(key))
    )
    schema = (
        "page_id long, host string, path string, keys array<string>, values array<byte>"
    )
    probed = map_batches(hashed, _probe_keys, schema, array)
    return probed.withColumn(
        "best", F.array_max(F.zip_with("keys", "values", _rank_match))
    )


def _probe_keys(batches: Batches, array: DigestArray) -> Iterator[Columns]:
    for batch in batches:
        values = array.probe(
            batch["keys"].flatten(), batch["digests"].flatten().to_numpy()
        )
        offsets = counts_to_offsets(np.asarray(batch["keys"].value_lengths()))
        passthrough = {
            name: batch[name] for name in ("page_id", "host", "path", "keys")
        }
        yield passthrough | {"values": pa.ListArray.from_arrays(offsets, values)}


def _match_by_join(urls: DataFrame, entries: DataFrame) -> DataFrame:
    keys = urls.select("host", "path", F.explode("keys").alias("key"))
    best_matches = (
        skew_join(keys, entries, ["key"])
        .groupBy("host", "path")
        .agg(F.max(_rank_match(F.col("key"), F.col("value"))).alias("best"))
    )
    return skew_join(urls, best_matches, ["host", "path"], "left")
