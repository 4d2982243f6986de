"""Format and parse text reports. Reports are built from top-k lists, so line length is bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from starsift.functions.formats import fixed_point
from starsift.functions.text import join_tokens, trim_white_space
from starsift.operators.layout import union_tables
from starsift.operators.term_counts import UNUSED

# Prefix for dictionary lines in the ranked report.
DICTIONARY_TAG = "DICT"


def _concat_in_order(item: Column, order_by: str) -> Column:
    items = sort_array(
        collect_set(struct(col(order_by).alias("order"), item.alias("item")))
    )
    return join_tokens(items["item"])


def _format_scored_term(decimals: int) -> Column:
    return concat("term", lit(":"), fixed_point("chi2", decimals))


def format_term_scores(ranked: DataFrame, decimals: int = 4) -> DataFrame:
    """Return ``term_count`` and ``term_scores`` (``term:score`` pairs by rank) per category."""
    return ranked.groupBy("category").agg(
        count("*").cast("int").alias("term_count"),
        _concat_in_order(_format_scored_term(decimals), "term_rank").alias(
            "term_scores"
        ),
    )


def category_lines(term_scores: DataFrame) -> DataFrame:
    """Format the output of :func:`format_term_scores` as ``(category, line)`` rows."""
    line = concat_ws("\t", "category", "term_scores")
    return term_scores.select("category", line.alias("line"))


def terms_line(terms: DataFrame, order_by: str = "term") -> DataFrame:
    """Concatenate ``terms``, sorted by ``order_by``, into one ``line``; empty if there are none."""
    return terms.agg(_concat_in_order(col("term"), order_by).alias("line"))


def term_report_lines(ranked: DataFrame, decimals: int = 4) -> DataFrame:
    """Return ``(category, line)`` per category, plus the merged dictionary with a null category."""

    def build_entry(category: Column, position: Column, item: Column) -> Column:
        return struct(
            category.alias("category"), position.alias("place"), item.alias("item")
        )

    category_entry = build_entry(
        col("category"), col("term_rank"), _format_scored_term(decimals)
    )
    dictionary_entry = build_entry(lit(None), lit(0), col("term"))
    entries = ranked.select(inline(array(category_entry, dictionary_entry)))
    # A placeholder with no item ensures the dictionary line exists even when there are no terms.
    placeholder = ranked.sparkSession.range(0, 1, 1, 1).select(lit(0).alias("place"))
    items = _concat_in_order(col("item"), "place").alias("term_scores")
    return category_lines(
        union_tables(entries, placeholder).groupBy("category").agg(items)
    )


def ranked_report_lines(ranked: DataFrame, decimals: int = 6) -> DataFrame:
    """Return a ``line`` (category, rank, term, score) per row, plus a dictionary line per term."""
    score_line = concat_ws(
        "\t", "category", "term_rank", "term", fixed_point("score", decimals)
    )
    dictionary_line = concat_ws("\t", lit(DICTIONARY_TAG), "term")
    return ranked.select(
        explode(array(score_line, dictionary_line)).alias("line")
    ).distinct()


def parse_term_report(lines: DataFrame) -> DataFrame:
    """Parse :func:`term_report_lines` output into ``(section, category, term, term_no, score)``.

    The category is everything before a line's last tab. The line without a tab is the dictionary.
    """
    line = col("line")
    item = col("item")
    is_scored = col("category").isNotNull()
    items = substring_index(line, "\t", -1)
    category = when(line.contains("\t"), left(line, length(line) - length(items) - 1))
    exploded_items = posexplode(split(trim_white_space(items), " ")).alias(
        "place", "item"
    )
    return (
        lines.select(category.alias("category"), exploded_items)
        .where(item != "")
        .select(
            when(is_scored, "score").otherwise("dictionary").alias("section"),
            coalesce("category", lit(UNUSED)).alias("category"),
            substring_index(item, ":", 1).alias("term"),
            (col("place") + 1).alias("term_no"),
            when(is_scored, substring_index(item, ":", -1).cast("double")).alias(
                "score"
            ),
        )
    )
