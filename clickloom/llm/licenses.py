"""License detection in documents, using only Spark built-in functions.

Matching units are the full text and each paragraph, line and sentence. Units and templates are
normalised identically and compared by the Dice coefficient of their word bigram sets,
2 |A ∩ B| / (|A| + |B|). Two filters prune candidates with no false negatives at threshold t:

- Size filter: a unit must have between t / (2 - t) and (2 - t) / t times the template's bigrams.
- Prefix filter: a unit must share at least t / (2 - t) of the template's bigrams. If it may miss k,
  it must contain one of any k + 1. A single regex finds these key bigrams in the raw text.
"""

import math
import re
from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.license_templates import TEMPLATES
from clickloom.sources.literals import create_literal_df

# Maximum number of template bigrams to broadcast. Above this, Spark chooses the join strategy.
_BROADCAST_BIGRAMS = 1_000_000
# Paragraph, line and sentence boundaries.
_UNIT_DELIMITERS = (r"\n[\s#*/;>-]*\n", r"\n", r"\n|(?<=[.!?])\s")
_URL_PATTERN = r"https?://[^ \t\r\n]+"
_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{N}]"
# Raw-text patterns for the space in a normalised bigram and for the "s" in "license".
_VARIANTS = {" ": f"(?:{_URL_PATTERN}|{_SEPARATOR_PATTERN})++", "S": "[cs]"}
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match every ``text`` against ``templates``, a sequence of (license, template text) pairs.

    Returns one row per ``doc_id``: the best ``license``, its ``dice`` score, and the sorted
    ``licenses`` that are the best match for at least one unit. If no match reaches ``threshold``,
    as with null or empty text, the first two are null and the list is empty. Ties go to the earlier
    template. Rows with the same id, including null, are treated as one document. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_overlap_ratio = threshold / (2 - threshold) - _EPSILON
    bigram_sets = [set(pairwise(tokenize_template(text))) for _, text in templates]
    keys = {
        key
        for bigrams in bigram_sets
        for key in _select_key_bigrams(bigrams, min_overlap_ratio)
    }
    postings = [
        (f"{first} {second}", template_id, templates[template_id][0], len(bigrams))
        for template_id, bigrams in enumerate(bigram_sets)
        for first, second in bigrams
    ]
    ddl = "bigram string, template int, license string, template_size int"
    inverted_index = create_literal_df(documents.sparkSession, postings, ddl)
    if len(postings) <= _BROADCAST_BIGRAMS:
        inverted_index = F.broadcast(inverted_index)

    unit_size = F.col("size")
    template_size = F.col("template_size")
    match = F.struct("dice", (-F.col("template")).alias("precedence"), "license")
    matches = (
        _extract_unit_bigrams(documents, keys)
        .join(inverted_index, "bigram")
        .filter(
            unit_size.between(
                template_size * min_overlap_ratio, template_size / min_overlap_ratio
            )
        )
        .groupBy("doc_id", "unit", "size", "template", "license", "template_size")
        .agg(
            (2 * F.count_distinct("bigram") / (unit_size + template_size)).alias("dice")
        )
        .filter(F.col("dice") >= threshold - _EPSILON)
        .groupBy("doc_id", "unit")
        .agg(F.max(match).alias("match"))
    )
    return (
        matches.unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("match").alias("best"), F.collect_set("match.license").alias("found")
        )
        .select(
            "doc_id",
            "best.license",
            "best.dice",
            F.array_sort("found").alias("licenses"),
        )
    )


def tokenize_template(text: str) -> list[str]:
    """Return lowercase alphanumeric tokens, dropping URLs and normalising "licence" to "license"."""
    return re.findall(
        r"[^\W_]+", re.sub(_URL_PATTERN, " ", text.lower()).replace("licenc", "licens")
    )


def _tokenize_column(column: str) -> Column:
    """Tokenize a Spark column using the same rules as ``tokenize_template``."""
    without_urls = F.regexp_replace(F.lower(column), _URL_PATTERN, " ")
    normalised = F.replace(without_urls, F.lit("licenc"), F.lit("licens"))
    return F.array_remove(F.split(normalised, f"{_SEPARATOR_PATTERN}+"), "")


def _select_key_bigrams(
    bigrams: set[tuple[str, str]], min_overlap_ratio: float
) -> list[str]:
    """Select enough bigrams that every match contains one, longest first as they tend to be rare."""
    longest_first = sorted(
        map(" ".join, bigrams), key=lambda bigram: (-len(bigram), bigram)
    )
    return longest_first[
        : len(bigrams) - math.ceil(len(bigrams) * min_overlap_ratio) + 1
    ]


def _build_trie_regex(texts: list[str]) -> str:
    """Build a trie-structured regex from sorted strings so each character is tested only once."""
    if "" in texts[:1]:
        return ""
    branches = [
        _VARIANTS.get(first_char, first_char)
        + _build_trie_regex([text[1:] for text in group])
        for first_char, group in groupby(texts, key=lambda text: text[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _extract_unit_bigrams(documents: DataFrame, keys: set[str]) -> DataFrame:
    """Explode each ``unit`` containing a key into distinct ``bigram`` rows, with its ``size``."""
    key_patterns = sorted(key.replace("licens", "licenS") for key in keys)
    has_key = F.col("text").rlike(f"(?<![a-z])(?iu){_build_trie_regex(key_patterns)}")
    units = F.concat(
        F.array("text"), *(F.split("text", delimiter) for delimiter in _UNIT_DELIMITERS)
    )
    num_bigrams = F.size("words") - 1
    bigrams = F.zip_with(
        F.slice("words", 1, num_bigrams),
        F.slice("words", 2, num_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return (
        documents.filter(has_key)
        .select("doc_id", F.explode(F.array_distinct(units)).alias("text"))
        .filter(has_key)
        .select("doc_id", _tokenize_column("text").alias("words"))
        .select(
            "doc_id",
            F.xxhash64("words").alias("unit"),
            F.array_distinct(bigrams).alias("set"),
        )
        .withColumn("size", F.size("set"))
        .select("doc_id", "unit", "size", F.explode_outer("set").alias("bigram"))
    )
