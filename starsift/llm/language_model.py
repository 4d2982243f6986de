"""Score documents with an n-gram language model smoothed by deleted interpolation.

Based on Jelinek and Mercer, *Interpolated Estimation of Markov Source Parameters* (1980). A token's
probability interpolates the uniform distribution and the maximum-likelihood estimate of each order.
Mixture weights are fitted per bucket, defined by the length of the longest context seen in training
and the binary exponent of its count. They are learned by expectation-maximisation on leave-one-out
estimates, where each training document is predicted from the counts of all the others.

Every n-gram in the corpus is counted, keyed by its 64-bit hash. Only the weights are collected to
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starsift.llm.batches import Columns, to_utf8_bytes
from starsift.llm.storage import stored
from starsift.llm.tallies import BlockStore, KeyAggregates, BlockTotals
from starsift.llm.words import (
    Words,
    group_offsets,
    argsort_and_group,
    inverse_indices,
    group_sums,
    ngram_hashes,
    occurrences_in_group,
    mix64,
)

MAX_ORDER = 4

# Sentinel hashes: the end token, and the key that holds the total token count.
_END, _ANY_TOKEN = mix64(np.array([1, 2], np.uint64))
_COUNT_BUCKETS = 64
_SHARE_LEVELS = 32
_MAX_EM_STEPS = 500
_EM_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Tokens:
    """A tokenized block: n-gram keys per order, plus token count and training flag per document."""

    keys: list[np.ndarray]
    sizes: np.ndarray
    trains: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch, order: int) -> _Tokens:
        words = Words(docs["text"].to_pylist(), lower_case=True)
        tokens = np.insert(words.hashes(), group_offsets(words.counts)[1:], _END)
        ngrams = ngram_hashes(tokens, words.counts + 1, order)
        is_train = ~docs["held_out"].to_numpy(zero_copy_only=False)
        return cls(
            [np.append(hashes, _ANY_TOKEN) for hashes in ngrams],
            words.counts + 1,
            is_train,
        )

    def counts(self, totals: tuple[BlockTotals, ...]) -> tuple[list[np.ndarray], int]:
        """Return each token's n-gram training count per order, and the total training tokens."""
        by_order = [lookup.of(keys)[0] for lookup, keys in zip(totals, self.keys)]
        return [counts[:-1] for counts in by_order], int(by_order[0][-1])


def _training_counts(
    order: int, docs: pa.RecordBatch
) -> tuple[np.ndarray, list[np.ndarray]]:
    tokens = _Tokens.of(docs, order)
    is_train = np.repeat(tokens.trains, tokens.sizes)
    return tokens.keys[-1], [np.append(is_train, is_train.sum())]


def _estimate_probabilities(
    counts: list[np.ndarray],
    sizes: np.ndarray,
    n_train_tokens: np.ndarray,
    n_kinds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket, and one row of probabilities per model (uniform, then by order).

    A context's count is that of the shorter n-gram ending just before the token. The start-of-text
    context occurs once per training document, so it has the same count as the end token.
    """
    offsets = group_offsets(sizes)
    estimates = np.empty((len(counts) + 1, offsets[-1]))
    estimates[0] = 1 / (n_kinds + 1)
    estimates[1] = counts[0] / np.repeat(np.maximum(n_train_tokens, 1), sizes)
    buckets = np.zeros(offsets[-1], np.int64)
    for length in range(1, len(counts)):
        contexts = np.roll(counts[length - 1], 1)
        contexts[offsets[:-1]] = counts[0][offsets[1:] - 1]
        estimates[length + 1] = counts[length] / np.maximum(contexts, 1)
        buckets = np.where(
            contexts > 0, length * _COUNT_BUCKETS + np.frexp(contexts)[1], buckets
        )
    return buckets, estimates


def _leave_one_out_estimates(
    tokens: _Tokens, counts: list[np.ndarray], n_train_tokens: int, n_kinds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`_estimate_probabilities` on training tokens, excluding each one's own document."""
    is_train = np.repeat(tokens.trains, tokens.sizes)
    sizes = tokens.sizes[tokens.trains]
    loo_counts = [
        corpus_counts[is_train] - occurrences_in_group(keys[:-1][is_train], sizes)
        for corpus_counts, keys in zip(counts, tokens.keys)
    ]
    return _estimate_probabilities(loo_counts, sizes, n_train_tokens - sizes, n_kinds)


def _leave_one_out_events(
    n_kinds: int, docs: pa.RecordBatch, *totals: BlockTotals
) -> Columns:
    """Compute leave-one-out estimates for the training tokens and aggregate similar ones.

    The weights depend only on each model's share of a token's summed probabilities. Shares are
    quantised to powers of two and grouped into cells, which bounds the number of cells per bucket.
    """
    tokens = _Tokens.of(docs, len(totals))
    buckets, shares = _leave_one_out_estimates(tokens, *tokens.counts(totals), n_kinds)
    shares /= shares.sum(axis=0)
    cells = buckets
    for share in shares:
        level = 1 - np.frexp(np.maximum(share, 2.0 ** (1 - _SHARE_LEVELS)))[1]
        cells = cells * _SHARE_LEVELS + level
    sort_order, starts = argsort_and_group(cells.view(np.uint64))
    cells = cells[sort_order[starts]]
    cell_indices = inverse_indices(sort_order, starts)
    return {
        "bucket": cells // _SHARE_LEVELS ** len(shares),
        "cell": cells,
        **{
            f"share_{n}": np.bincount(cell_indices, share)
            for n, share in enumerate(shares)
        },
    }


def fit_mixture(likelihoods: np.ndarray, n_events: np.ndarray) -> np.ndarray:
    """Fit mixture weights to the events by expectation-maximisation.

    ``likelihoods`` has one row per model and one column per event type. Every model with a nonzero
    likelihood for any event gets a pseudocount of one, which keeps its weight above zero.
    """
    prior = likelihoods.any(axis=1).astype(float)
    weights = prior / prior.sum()
    for _ in range(_MAX_EM_STEPS):
        expected_counts = prior + weights * (
            likelihoods @ (n_events / (weights @ likelihoods))
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _fit_bucket(cells: pa.Table) -> pa.Table:
    sums = np.array(
        [column.to_numpy() for column in cells.drop_columns("bucket").columns]
    )
    n_events = sums.sum(axis=0)
    weights = fit_mixture(sums / n_events, n_events)
    return pa.table({"bucket": cells["bucket"][:1], "weights": [weights]})


def _learn_weights(
    blocks: BlockStore, aggregates: list[KeyAggregates], n_kinds: int
) -> np.ndarray:
    """Fit one row of weights per bucket. Buckets with no events weight usable models equally."""
    order = len(aggregates)
    share_cols = [f"share_{n}" for n in range(order + 1)]
    schema = ", ".join(
        ["bucket bigint, cell bigint", *(f"{name} double" for name in share_cols)]
    )
    weights_df = (
        blocks.map(partial(_leave_one_out_events, n_kinds), aggregates, schema)
        .groupBy("bucket", "cell")
        .agg(*(F.sum(name).alias(name) for name in share_cols))
        .drop("cell")
        .groupBy("bucket")
        .applyInArrow(_fit_bucket, "bucket bigint, weights array<double>")
    )
    model_mask = np.repeat(np.tri(order, order + 1, 1), _COUNT_BUCKETS, axis=0)
    model_mask[:, 1] = n_kinds > 0
    weights = model_mask / model_mask.sum(axis=1, keepdims=True)
    for bucket, bucket_weights in stored(weights_df, "mixture-weights").collect():
        weights[bucket] = bucket_weights
    return weights


def _log_probabilities(
    weights: np.ndarray, buckets: np.ndarray, estimates: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each document's log10 probability, using the weights of each token's bucket."""
    token_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    return np.add.reduceat(np.log10(token_probs), group_offsets(sizes)[:-1])


def _score(
    weights: np.ndarray, n_kinds: int, docs: pa.RecordBatch, *totals: BlockTotals
) -> Columns:
    tokens = _Tokens.of(docs, len(totals))
    counts, n_train_tokens = tokens.counts(totals)
    train_tokens = np.full(len(docs), n_train_tokens)
    full_estimates = _estimate_probabilities(
        counts, tokens.sizes, train_tokens, n_kinds
    )
    scores = _log_probabilities(weights, *full_estimates, tokens.sizes)
    loo_estimates = _leave_one_out_estimates(tokens, counts, n_train_tokens, n_kinds)
    loo_scores = scores.copy()
    train_sizes = tokens.sizes[tokens.trains]
    loo_scores[tokens.trains] = _log_probabilities(weights, *loo_estimates, train_sizes)
    add_one_probs = (counts[0] + 1) / (n_train_tokens + n_kinds + 1)
    starts = group_offsets(tokens.sizes)[:-1]
    return {
        "doc_id": docs["doc_id"],
        "held_out": docs["held_out"],
        "n_tokens": tokens.sizes,
        "n_known": group_sums(counts[0] > 0, tokens.sizes),
        "train_tokens": train_tokens,
        "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
        "score": scores,
        "unseen_score": loo_scores,
    }


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Each text is tokenized into words, with A-Z lowercased, plus one end token. Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams), ``score`` (under
    the interpolated model), ``unseen_score`` and ``perplexity``. A training document's ``score``
    mostly reflects memorisation. ``unseen_score`` is the leave-one-out score: it excludes the
    document's own counts but uses the same weights and vocabulary size, so it equals ``score`` for
    held-out documents. ``perplexity`` is derived from it and is comparable across all documents.

    Null or empty text yields only the end token. Rows where ``held_out`` is null are used for
    training. Rows are not deduplicated. With no training data, all scores are 0. Other columns are
    ignored, and empty input gives an empty result. Long texts are counted and scored without
    truncation.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
    input_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        to_utf8_bytes("text"),
    )
    blocks = BlockStore.store(input_df, sized_by="text")
    # The highest order has the largest shuffle, so count it first, while disk usage is lowest.
    aggregates = [
        blocks.tally(partial(_training_counts, n)) for n in range(order, 0, -1)
    ][::-1]
    vocab_size = max(aggregates[0].n_nonzero_keys() - 1, 0)  # Exclude _ANY_TOKEN.
    scores = blocks.map(
        partial(_score, _learn_weights(blocks, aggregates, vocab_size), vocab_size),
        aggregates,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double, unseen_score double",
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -col("unseen_score") / col("n_tokens"))
    )
