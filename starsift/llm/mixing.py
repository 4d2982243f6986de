"""Mix sources to target weights with hierarchical token budgets, using native Spark expressions.

The token budget is allocated top-down by domain, language and source. Each node splits its budget
among its children by weight. A child's shortfall is redistributed to its siblings, and moves up a
level only when the whole subtree is at capacity. Each leaf then samples documents epoch by epoch,
in a seeded order for each epoch, until it meets its budget. Document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from starsift.llm.batches import text_or_empty
from starsift.llm.storage import stored
from starsift.operators.joins import join_lookup

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    Weights at each level are relative to the siblings present in the data. Unlisted names default
    to weight 1, and a weight of 0 excludes the subtree. Null names are treated as empty strings.
    The target size is ``token_budget`` if set, otherwise ``corpus_share`` of the corpus's tokens.
    Each document is sampled at most ``max_epochs`` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    token_budget: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in LEVELS for weight in self._weights(level).values()
        ]
        if (
            min([*weights, self.token_budget or 0, self.corpus_share]) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and budget cannot be negative, and an epoch must be allowed"
            )

    def _weights(self, level: str) -> Mapping[str, float]:
        return (self.domain_weights, self.lang_weights, self.source_weights)[
            LEVELS.index(level)
        ]

    def weight(self, level: str) -> Column:
        """Return the weight for the value in the ``level`` column."""
        weights = {name: float(weight) for name, weight in self._weights(level).items()}
        return _look_up(weights, col(level), 1.0)

    def leaf(self) -> list[Column]:
        """Return the ``LEVELS`` columns that identify a document's leaf."""
        lang = text_or_empty("lang")
        source = text_or_empty("source")
        domain = _look_up(self.domain_of_source, source, self.default_domain)
        return [
            column.alias(level) for column, level in zip((domain, lang, source), LEVELS)
        ]


def _look_up(mapping: Mapping[str, object], key: Column, default: object) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(lookup_map, key), lit(default))


def _allocate_budget(
    nodes: DataFrame, path: tuple[str, ...], weight: Column
) -> DataFrame:
    """Replace the parent's ``budget`` with each node's share, capped at its ``capacity``.

    Uses weighted water-filling: each node gets ``min(capacity, weight * level)``, where siblings
    share one level. Nodes saturate in order of capacity per unit weight, and the level is the
    maximum over all splits into saturated and unsaturated nodes. Cumulative rounding ensures the
    shares still sum to the budget.
    """
    sibling_window = Window.partitionBy(*path[:-1]).orderBy(
        col("capacity") / weight, path[-1]
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(running_window) + col("capacity")
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    share = least("capacity", weight * F.max("level").over(full_window))
    rounded_share = col("handed_out") - lag("handed_out", 1, 0).over(sibling_window)
    return (
        nodes.withColumn("level", remaining_budget / remaining_weight)
        .withColumn("share", share)
        .withColumn(
            "handed_out", F.round(F.sum("share").over(running_window)).cast("bigint")
        )
        .select(*path, least("capacity", rounded_share).alias("budget"))
    )


def plan_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``budget`` to each leaf from its ``LEVELS`` and available token count (``supply``)."""
    is_included = reduce(and_, (config.weight(level) > 0 for level in LEVELS))
    capacity = when(is_included, col("supply") * config.max_epochs).otherwise(0)
    total_tokens, total_capacity = leaves.agg(F.sum("supply"), F.sum(capacity)).first()
    default_budget = round(config.corpus_share * (total_tokens or 0))
    total_budget = min(
        total_capacity or 0,
        default_budget if config.token_budget is None else config.token_budget,
    )

    budgets = None
    for depth, level in enumerate(LEVELS, start=1):
        path = LEVELS[:depth]
        nodes = (
            leaves.where(capacity > 0)
            .groupBy(*path)
            .agg(F.sum(capacity).alias("capacity"))
        )
        if budgets is None:
            nodes = nodes.withColumn("budget", lit(total_budget).cast("bigint"))
        else:
            nodes = nodes.join(budgets, list(path[:-1]))
        budgets = _allocate_budget(nodes, path, config.weight(level))
    return leaves.join(budgets, list(LEVELS), "left").fillna(0, ["budget"])


def _rank(seed: int) -> Column:
    """Return a non-negative hash that orders documents in their leaf's final, partial epoch."""
    return shiftrightunsigned(xxhash64(lit(seed), "n_full_epochs", "identity"), 1)


def _find_cutoff_ranks(doc_sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Find the rank at which each leaf's final epoch reaches ``remainder`` tokens.

    The ranks of a leaf with n documents are split into about sqrt(n) bins. Running totals over the
    bins locate the cutoff bin, and only that bin is sorted, which avoids sorting the whole leaf.
    """
    leaf_keys = list(LEVELS)
    ranked = join_lookup(
        doc_sizes, leaves.where("remainder > 0"), leaf_keys, ["identity"], "inner"
    )
    ranked = ranked.withColumn("rank", _rank(seed))
    ranked = ranked.withColumn("bin", floor(col("rank") / 2.0**63 * sqrt("n_docs")))
    running_bin_tokens = F.sum("bin_tokens").over(
        Window.partitionBy(leaf_keys).orderBy("bin")
    )
    cutoff_bins = (
        ranked.groupBy(*leaf_keys, "remainder", "bin")
        .agg(F.sum("n_tokens").alias("bin_tokens"))
        .withColumn(
            "missing", col("remainder") - running_bin_tokens + col("bin_tokens")
        )
        .where(col("missing").between(1, col("bin_tokens")))
        .select(*leaf_keys, "bin", "missing")
    )
    running_rank_tokens = F.sum("rank_tokens").over(
        Window.partitionBy(leaf_keys).orderBy("rank")
    )
    return (
        join_lookup(ranked, cutoff_bins, [*leaf_keys, "bin"], ["identity"], "inner")
        .groupBy(*leaf_keys, "missing", "rank")
        .agg(F.sum("n_tokens").alias("rank_tokens"))
        .withColumn("suffices", running_rank_tokens >= col("missing"))
        .groupBy(leaf_keys)
        .agg(F.min(when(col("suffices"), col("rank"))).alias("last_rank"))
    )


def sample_mix(
    docs: DataFrame, config: MixConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to ``config``, returning one row per sampled document and epoch.

    Each row has the ``LEVELS`` columns, ``n_tokens``, a zero-based ``epoch`` and the leaf's
    ``budget``. The input columns are nested in the ``document`` struct to avoid name collisions.

    ``n_tokens`` gives the document size and defaults to the word count. Documents are never
    truncated, so each leaf ends with the document that reaches its budget. Sampling is
    deterministic given the IDs, texts and seed.

    Documents with no tokens, such as null or empty texts, are never sampled. Null IDs are sampled
    like any other ID. Duplicate rows always tie, so they are included or excluded together. If the
    corpus cannot fill the budget, all of it is used ``max_epochs`` times. Empty input produces
    empty output. Long texts are counted and included in full, even if that exceeds the leaf's
    budget.
    """
    if n_tokens is None:
        n_tokens = regexp_count(text_or_empty("text"), lit(r"\S+"))
    candidates = docs.select(
        *config.leaf(),
        xxhash64("doc_id", "text").alias("identity"),
        struct("*").alias("document"),
        # Use explode to stop the filter below from evaluating the token count a second time.
        explode(array(n_tokens.cast("bigint"))).alias("n_tokens"),
    ).where("n_tokens > 0")
    doc_sizes = stored(candidates.drop("document"), "document-sizes")
    leaf_totals = doc_sizes.groupBy(*LEVELS).agg(
        F.sum("n_tokens").alias("supply"), count("*").alias("n_docs")
    )
    budgets = plan_budgets(stored(leaf_totals, "supplies"), config).selectExpr(
        "*", "budget DIV supply AS n_full_epochs", "budget % supply AS remainder"
    )
    leaves = stored(budgets, "budgets")
    plan = leaves.join(
        _find_cutoff_ranks(doc_sizes, leaves, config.seed), list(LEVELS), "left"
    )

    in_last_epoch = when(_rank(config.seed) <= col("last_rank"), 1).otherwise(0)
    n_epochs = (col("n_full_epochs") + in_last_epoch).cast("int")
    return (
        join_lookup(candidates, plan, LEVELS, ["identity"], "inner")
        .where(n_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .select(*LEVELS, "n_tokens", "epoch", "budget", "document")
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` once for every time :func:`sample_mix` samples it."""
    return sample_mix(docs, config, n_tokens).select("document.*")
