"""Extract a page's main text as its maximum-scoring subsequence of tokens.

Based on Pasternack and Roth, *Extracting Article Text from the Web with Maximum Subsequence
Segmentation* (2009). A word's weight is its probability of being content, estimated from labelled
pages. A tag incurs a penalty that grows as that probability falls. One linear scan finds the best
contiguous region. Words in that region with negligible weight, such as an advert between two
paragraphs, are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from starsift.llm.batches import Columns, map_batches, to_utf8_bytes
from starsift.llm.html_tokens import (
    CONTAINER,
    FURNITURE_NAME,
    FURNITURE_TAG,
    INLINE,
    LANDMARK,
    LINKS,
    LOOSE,
    MENTION,
    NO_HINT,
    PROSE,
    TEXT_TAG,
    WORD,
    Token,
    tokens_to_text,
    tokenize,
)

Feature = tuple[str, str, int]
Weights = Mapping[Feature, float]

# The minimum word weight based on shape alone, and the weight below which a word is skipped.
_LEAST_FOR_SHAPE, _NEGLIGIBLE = 0.02, 0.005
# For a block that is never content, the tag penalties only slightly exceed the word weights.
_LEAST_TAG_COST = 0.005
_MOST_TAG_COST = {INLINE: 0.04, TEXT_TAG: 0.3, CONTAINER: 0.3}
# Labels are derived from the article element, so the penalty for crossing one cannot be learned.
_LANDMARK_PENALTY = 50.0

# Prior probabilities that a token is content, and the pseudocount used for smoothing.
_PRIOR_BY_SHAPE = {PROSE: 0.95, LOOSE: 0.6, LINKS: 0.2}
_PRIOR_BY_HINT = {MENTION: 0.5, FURNITURE_NAME: 1e-5, FURNITURE_TAG: 1e-5}
_PRIOR_TOKENS = 20


def _label_content_blocks(tokens: list[Token], main_text: str) -> list[bool]:
    """Label the blocks that match ``main_text`` in order, and the tags between them, as content."""
    target_text = f" {' '.join(main_text.split())} "
    text_offset = 0
    start = 0
    content_start, content_end, matched_indices = len(tokens), 0, set()
    for _, block in groupby(tokens, key=lambda token: token.kind in (WORD, INLINE)):
        block = list(block)
        text = tokens_to_text(block)
        if text and target_text.startswith(f" {text} ", text_offset):
            text_offset += len(text) + 1
            content_start, content_end = min(content_start, start), start + len(block)
            matched_indices.update(range(start, content_end))
        start += len(block)
    return [
        index in matched_indices
        or (token.kind != WORD and content_start <= index < content_end)
        for index, token in enumerate(tokens)
    ]


def _iter_labelled_tokens(
    html: str, main_text: str | None
) -> Iterator[tuple[Token, bool]]:
    """Yield (token, label) for each token with a known label.

    Without ``main_text``, tokens inside the article that have a boilerplate hint are skipped,
    because markup alone cannot label them.
    """
    tokens = tokenize(html)
    if main_text is not None:
        labels = _label_content_blocks(tokens, main_text)
    else:
        tokens = [token for token in tokens if not (token.in_article and token.hint)]
        labels = [token.in_article for token in tokens]
    if any(
        label and token.kind == WORD and token.size
        for token, label in zip(tokens, labels)
    ):
        yield from zip(tokens, labels)


def _count_features(pages: pa.RecordBatch) -> Columns:
    counts: Counter[tuple[str, str, int, bool]] = Counter()
    for html, main_text in zip(
        pages["html"].to_pylist(), pages["main_text"].to_pylist()
    ):
        for token, label in _iter_labelled_tokens(
            html.decode(errors="replace"), main_text
        ):
            counts[token.kind, token.shape, token.hint, label] += token.size
    key_names = ("kind", "shape", "hint", "label")
    key_columns = {name: [key[i] for key in counts] for i, name in enumerate(key_names)}
    return {**key_columns, "n": list(counts.values())}


def weights_from_counts(counts: Mapping[tuple[str, str, int, bool], int]) -> Weights:
    """Compute the weight of every (kind, shape, hint) feature from its label counts.

    Shape and hint probabilities are estimated separately and multiplied, so that shape estimates
    generalize to pages without hints.
    """
    totals = Counter()
    for (kind, shape, hint, label), n in counts.items():
        totals[(kind, shape), label] += n
        totals[hint, label] += n * (kind == WORD)

    def estimate_prob(feature: object, prior: float) -> float:
        n_content = totals[feature, True]
        n_other = totals[feature, False]
        return (n_content + prior * _PRIOR_TOKENS) / (
            n_content + n_other + _PRIOR_TOKENS
        )

    factors = {NO_HINT: 1.0} | {
        hint: estimate_prob(hint, prior) for hint, prior in _PRIOR_BY_HINT.items()
    }
    weights = {}
    for (shape, prior), (hint, factor) in product(
        _PRIOR_BY_SHAPE.items(), factors.items()
    ):
        weights[WORD, shape, hint] = factor * max(
            estimate_prob((WORD, shape), prior), _LEAST_FOR_SHAPE
        )
        costs = {
            kind: max_cost * (1 - estimate_prob((kind, shape), prior))
            for kind, max_cost in _MOST_TAG_COST.items()
        }
        # Scale boilerplate penalties like its word weights, so that it does not split an article.
        for kind, cost in {**costs, LANDMARK: _LANDMARK_PENALTY}.items():
            weights[kind, shape, hint] = -max(factor * cost, _LEAST_TAG_COST)
    return weights


def fit_weights(pages: DataFrame, main_text: str | None = None) -> Weights:
    """Fit weights on all labelled pages, collecting only a few dozen totals to the driver.

    ``main_text`` names a column with the ground-truth text of manually labelled pages. Other pages
    are labelled from their markup if they have exactly one titled article, and ignored otherwise.
    If no page is labelled, the weights fall back to the priors.
    """
    main_text_col = make_valid_utf8(
        lit(None).cast("string") if main_text is None else col(main_text)
    )
    counts = map_batches(
        pages.select(to_utf8_bytes("html"), main_text_col.alias("main_text")),
        _count_features,
        "kind string, shape string, hint int, label boolean, n bigint",
        sized_by="html",
    )
    totals = counts.groupBy("kind", "shape", "hint", "label").sum("n").collect()
    return weights_from_counts({tuple(key): n for *key, n in totals})


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int, float]:
    """Return (start, end, sum) of the first maximum-sum subarray, empty if no sum is positive."""
    best, start, running_sum = (0, 0, 0.0), 0, 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum > best[2]:
            best = start, end, running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best


def extract_page_text(html: str, weights: Weights) -> tuple[str, float]:
    """Return the text and score of a page's highest-scoring region."""
    tokens = tokenize(html)
    weighted_tokens = [
        (token, weights[token.kind, token.shape, token.hint]) for token in tokens
    ]
    start, end, score = max_sum_subarray(
        weight * token.size for token, weight in weighted_tokens
    )
    content = (
        token
        for token, weight in weighted_tokens[start:end]
        if not 0 < weight < _NEGLIGIBLE
    )
    return tokens_to_text(content), score


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``score``, without a shuffle.

    Null, empty and wordless pages yield an empty string. Malformed markup is parsed on a
    best-effort basis. Very long pages are processed in full, in linear time. Ties go to the first
    region. Rows are processed independently, so null ids, null URLs and duplicate rows need no
    special handling. Other columns are ignored, and empty input produces empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        htmls = (html.decode(errors="replace") for html in batch["html"].to_pylist())
        texts, scores = zip(*(extract_page_text(html, weights) for html in htmls))
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "score": scores,
        }

    input_df = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("url"),
        to_utf8_bytes("html"),
    )
    schema = "page_id bigint, url string, text string, score double"
    return map_batches(input_df, extract_batch, schema, sized_by="html")
