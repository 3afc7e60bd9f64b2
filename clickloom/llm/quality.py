"""Select documents that resemble a target corpus by importance resampling (DSIR).

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their
weights (Xie, Santurkar, Ma and Liang, NeurIPS 2023).

Both models are conditioned on a stratum, by default the language. Otherwise a language that is
underrepresented in the target would be scored as low quality.

Hash collisions would dilute the signal from a few toxic words in otherwise fluent text, so words
that discriminate negative examples from the target can be assigned a dedicated bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    counts_to_parent_indices,
    mix64,
    slice_batches,
)
from clickloom.llm.frames import (
    Columns,
    checkpoint,
    map_batches,
    add_row_numbers,
    sum_vectors,
    as_valid_utf8,
    uniform,
)
from clickloom.llm.words import hash_words
from clickloom.sources.scratch import release

# Strata are hashed into this many models. Colliding strata share a model.
_NUM_STRATA = 64
_NO_WORDS = np.empty(0, np.uint64)
# Word counts are pre-aggregated in Python over batches of this many bytes of text.
_COUNT_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class ImportanceModel:
    """log(target probability / raw probability) by stratum and n-gram bucket.

    ``marked`` holds sorted word hashes. The last bucket is reserved for n-grams with those words.
    """

    log_ratios: np.ndarray
    stratum: str | None
    marked: np.ndarray = field(default_factory=_NO_WORDS.copy)


def select_target_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 200_000
) -> DataFrame:
    """Return documents with a label where ``quality`` is 1 and ``toxic``, if present, is not 1.

    If more than ``max_documents`` labels qualify, a deterministic random sample of that size is
    used, which keeps the ids small enough to broadcast. Null labels and null ids select nothing.
    """
    positive_labels = labels.filter((F.col("quality") == 1) & ~_is_toxic(labels))
    return _sample_labelled_documents(documents, positive_labels, max_documents)


def select_toxic_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> DataFrame:
    """Return documents whose ``toxic`` label is 1, sampled like the target. The column is optional."""
    return _sample_labelled_documents(
        documents, labels.filter(_is_toxic(labels)), max_documents
    )


def find_discriminative_words(
    negatives: DataFrame,
    target: DataFrame,
    min_contexts: int = 5,
    min_lift: float = 50.0,
    max_words: int = 10_000,
) -> np.ndarray:
    """Return sorted hashes of words that distinguish the ``text`` of ``negatives`` from the target.

    A word qualifies if it has at least ``min_contexts`` distinct contexts (previous and next word)
    in ``negatives`` and a lift of at least ``min_lift``. Lift is its share of all contexts divided
    by its share of the target's words, with add-one smoothing of the target count. Counting
    contexts instead of occurrences keeps duplicate examples from inflating the lift. The top
    ``max_words`` by lift are returned.
    """
    contexts = map_batches(
        negatives.select(as_valid_utf8()), _list_contexts, "word long, context long"
    )
    contexts = contexts.distinct().selectExpr("word", "1 as contexts", "0 as uses")
    target_counts = map_batches(
        target.select(as_valid_utf8()), _count_words, "word long, uses long"
    )
    sums = [F.sum(name).alias(name) for name in ("contexts", "uses")]
    word_stats = contexts.unionByName(target_counts.withColumn("contexts", F.lit(0)))
    word_stats = checkpoint(word_stats.groupBy("word").agg(*sums))
    total_contexts, total_target_words = word_stats.agg(*sums).first()
    lift = (
        F.col("contexts")
        / (F.col("uses") + 1)
        * ((total_target_words or 0) / (total_contexts or 1))
    )
    candidates = word_stats.filter(
        (F.col("contexts") >= min_contexts) & (lift >= min_lift)
    )
    top_words = candidates.orderBy(lift.desc(), "word").limit(max_words).toArrow()
    release(word_stats)
    return np.sort(top_words["word"].to_numpy().view(np.uint64))


def fit_importance_model(
    raw: DataFrame,
    target: DataFrame,
    stratum: str | None = "lang",
    num_buckets: int = 4096,
    smoothing: float = 16.0,
    marked: np.ndarray = _NO_WORDS,
) -> ImportanceModel:
    """Fit n-gram models on the untruncated ``text`` of both inputs and return their log ratio.

    The target model is smoothed towards the raw model with ``smoothing`` pseudo-counts per bucket,
    so a stratum with no target text has ratio 1 everywhere. Null is treated as a regular stratum.
    ``marked`` is the output of ``find_discriminative_words``. The bucket for those words is known
    to differ between the models, so it is smoothed with a single pseudo-count.

    The n-gram being scored is included in the raw counts but usually not in the target counts. In a
    small stratum, that bias alone would reject good documents. It is therefore left out of the raw
    count, and one occurrence is added to both models in proportion to their sizes.
    """
    columns = as_valid_utf8(), _stratum_model_index(stratum)
    raw_counts, target_counts = (
        sum_vectors(
            corpus.select(*columns), _count_ngrams, (_NUM_STRATA, num_buckets), marked
        )
        for corpus in (raw, target)
    )
    raw_counts = raw_counts.clip(1)
    raw_size, target_size = (
        counts.sum(1, keepdims=True) for counts in (raw_counts, target_counts)
    )
    raw_probs = raw_counts / raw_size
    prior = smoothing * num_buckets
    smoothed = target_counts + target_size / raw_size + prior * raw_probs
    ratios = smoothed / (target_size + prior) / raw_probs
    if len(marked):
        ratios[:, -1] = ((target_counts + 1) / (target_size * raw_probs + 1))[:, -1]
    return ImportanceModel(np.log(ratios), stratum, marked)


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    size: int | None = None,
    margin: float = 5.0,
    margin_per_token: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Compute importance weights and sample ``size`` documents by Gumbel top-k.

    If ``size`` is omitted, sampling acts as a filter: the sample size is the number of documents
    with a log weight of at least ``-margin``, i.e. those not clearly unlike the target. Model noise
    accumulates over long texts, so this mode adds ``margin_per_token`` for each token.

    Returns one row per ``doc_id`` with ``n_tokens``, ``log_weight``, the perturbed ``sample_key``,
    a 1-based ``rank`` and a ``kept`` flag. Texts are scored without truncation; null or empty text
    has log weight 0. Rows with the same or a null id are deduplicated, keeping the lowest weight.
    Ties are broken by id. Other columns are ignored. Empty input returns no rows.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        as_valid_utf8(),
        _stratum_model_index(model.stratum),
    )
    schema = "doc_id long, n_tokens long, log_weight double"
    weights = checkpoint(
        map_batches(texts, _weigh, schema, model)
        .groupBy("doc_id")
        .agg(F.min_by("n_tokens", "log_weight"), F.min("log_weight"))
        .toDF("doc_id", "n_tokens", "log_weight")
    )
    log_weight = F.col("log_weight")
    if size is None:
        log_weight += margin_per_token * F.col("n_tokens")
        size = weights.filter(log_weight >= -margin).count()
    gumbel = -F.log(-F.log(uniform(F.lit(seed), "doc_id")))
    keyed = weights.withColumn("sample_key", log_weight + gumbel)
    ranked = add_row_numbers(keyed, [], [F.desc("sample_key"), "doc_id"], "rank")
    release(weights)
    return ranked.withColumns({"rank": F.col("rank") + 1, "kept": F.col("rank") < size})


def ngram_buckets(
    texts: pa.Array, num_buckets: int, marked: np.ndarray = _NO_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each token, and per-text token counts.

    All bigrams of a repeated token share bucket 0, so repetition is learned as a single feature.
    Per-word features would be diluted by hash collisions. If ``marked`` is not empty, the last
    bucket is reserved for n-grams that contain a marked word.
    """
    tokens, offsets = hash_words(texts, punctuation=True)
    prev_tokens = _lag_tokens(tokens, offsets)
    bigrams = mix64(prev_tokens * GOLDEN_RATIO_64 + ~tokens)
    bigrams[prev_tokens == tokens] = 0
    bucket_ids = (np.stack([tokens, bigrams]) >> 32) * (
        num_buckets - bool(len(marked))
    ) >> 32
    if len(marked):
        is_marked = marked.take(marked.searchsorted(tokens), mode="clip") == tokens
        bucket_ids[
            np.stack([is_marked, is_marked | _lag_tokens(is_marked, offsets)])
        ] = (num_buckets - 1)
    return bucket_ids.view(np.int64), np.diff(offsets)


def _lag_tokens(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous token's value for each token, or zero at the start of a text."""
    shifted = np.insert(values, 0, 0)
    shifted[offsets] = 0
    return shifted[:-1]


def _is_toxic(labels: DataFrame) -> Column:
    return F.col("toxic").eqNullSafe(1) if "toxic" in labels.columns else F.lit(False)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    ids = labels.select("doc_id").dropna()
    candidate_ids = ids.filter(uniform("doc_id") * ids.count() < 1.1 * size)
    sampled_ids = candidate_ids.orderBy(uniform("doc_id"), "doc_id").limit(size)
    return documents.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def _list_contexts(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        words, offsets = hash_words(batch["text"])
        next_words = _lag_tokens(words[::-1], len(words) - offsets)[::-1]
        contexts = _lag_tokens(words, offsets) * GOLDEN_RATIO_64 + next_words
        yield {"word": words.view(np.int64), "context": contexts.view(np.int64)}


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
        words, counts = np.unique(hash_words(batch["text"])[0], return_counts=True)
        yield {"word": words.view(np.int64), "uses": counts}


def _stratum_model_index(stratum: str | None) -> Column:
    return (F.pmod(F.xxhash64(stratum), _NUM_STRATA) if stratum else F.lit(0)).alias(
        "model"
    )


def _flat_ngram_indices(
    batch: pa.RecordBatch, num_buckets: int, marked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram indices into the flattened (stratum, bucket) table, and per-text token counts."""
    bucket_ids, token_counts = ngram_buckets(batch["text"], num_buckets, marked)
    return (
        bucket_ids + np.repeat(batch["model"].to_numpy() * num_buckets, token_counts),
        token_counts,
    )


def _count_ngrams(counts: np.ndarray, batches: Batches, marked: np.ndarray) -> None:
    for batch in slice_batches(batches, "text"):
        np.add.at(
            counts.reshape(-1),
            _flat_ngram_indices(batch, counts.shape[1], marked)[0].ravel(),
            1.0,
        )


def _weigh(batches: Batches, model: ImportanceModel) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        indices, token_counts = _flat_ngram_indices(
            batch, model.log_ratios.shape[1], model.marked
        )
        token_log_ratios = model.log_ratios.take(indices).sum(axis=0)
        log_weights = np.bincount(
            counts_to_parent_indices(token_counts), token_log_ratios, batch.num_rows
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": token_counts,
            "log_weight": log_weights,
        }
