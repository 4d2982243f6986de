"""Match preprocessed reviews against a profanity list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_union,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    sort_array,
    struct,
)

from starsift.functions.arrays import let
from starsift.functions.text import character_class, join_tokens
from starsift.operators.layout import with_computed
from starsift.operators.lexicon import DEFAULT_INLINE_LIMITS, InlineLimits, Lexicon

_WORD_CHARACTERS = r"\p{L}\p{N}_"
_WORD = f"({character_class(_WORD_CHARACTERS)}+) ?"


def _contains_entry(entry: Column, text: Column) -> Column:
    escaped = regexp_replace(entry, r"\p{Punct}", r"\\$0")
    left_boundary = rf"(?:\A|[^{_WORD_CHARACTERS}])"
    right_boundary = f"(?![{_WORD_CHARACTERS}])"
    return text.contains(entry) & rlike(
        text, concat(lit(left_boundary), escaped, lit(right_boundary))
    )


def filter_relevant_lemmas(lemmas: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the lemma table rows that can affect whether any of ``entries`` matches.

    An alphanumeric token can only be part of a match if it is one of the entry's words. If neither
    a form nor its lemma is such a word, lemmatizing it cannot change the result.
    """
    entry_words = entries.select(explode(regexp_extract_all("word", lit(_WORD), 1)))
    listed_words = entry_words.toDF("side").withColumn("is_listed", lit(True))
    is_single_word = col("side").rlike(rf"\A[{_WORD_CHARACTERS}]+\z")
    return (
        lemmas.withColumn("side", explode(array("form", "lemma")))
        .join(listed_words, "side", "left")
        .where(col("is_listed") | ~is_single_word)
        .select("form", "lemma")
        .distinct()
    )


class ProfanityFilter:
    """Match ``entries``, a table of lowercase words and phrases in the column ``word``.

    A match must not be adjacent to a letter, number or underscore. Its first word is therefore a
    whole word in the text, so entries are indexed by first word and only those indexed under the
    text's words are checked. The cost per review does not grow with the list.
    """

    def __init__(
        self, entries: DataFrame, limits: InlineLimits = DEFAULT_INLINE_LIMITS
    ) -> None:
        entries_by_first_word = (
            entries.select(col("word").alias("entry"))
            .groupBy(regexp_extract("entry", _WORD, 1).alias("word"))
            .agg(sort_array(collect_set("entry")).alias("value"))
        )
        self._lexicon = Lexicon(entries_by_first_word, limits)

    def flag(self, processed: DataFrame) -> DataFrame:
        """Add ``in_summary``, ``in_text``, ``is_profane`` and the array ``matched_entries``.

        ``summary_tokens`` and ``text_tokens`` are each joined with spaces and searched separately.
        """
        summary, text = col("_summary"), col("_text")
        texts = processed.withColumns(
            {
                "_summary": join_tokens("summary_tokens"),
                "_text": join_tokens("text_tokens"),
            }
        )
        words = regexp_extract_all(concat_ws(" ", summary, text), lit(_WORD), 1)
        # Symbol-only entries are indexed under the empty string and checked against every text.
        lookup_keys = array_append(words, "")

        def match_candidates(candidates: Column) -> Column:
            def find_matches(field: Column) -> Column:
                return F.filter(candidates, lambda entry: _contains_entry(entry, field))

            return struct(
                let(summary, find_matches).alias("summary"),
                let(text, find_matches).alias("text"),
            )

        matches = let(
            array_distinct(flatten(array_compact("_filed"))), match_candidates
        )
        matched = with_computed(
            self._lexicon.look_up(texts, lookup_keys, "_filed"), "_found", matches
        )
        in_summary = size("_found.summary") > 0
        in_text = size("_found.text") > 0
        return matched.select(
            *processed.columns,
            in_summary.alias("in_summary"),
            in_text.alias("in_text"),
            (in_summary | in_text).alias("is_profane"),
            array_union("_found.summary", "_found.text").alias("matched_entries"),
        )
