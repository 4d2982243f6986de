"""The three review moderation stages, shared by batch and streaming jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame

from starsift.functions.text import join_tokens, word_tokens
from starsift.operators.lemmas import build_lemma_table
from starsift.operators.lexicon import DEFAULT_INLINE_LIMITS, InlineLimits
from starsift.operators.profanity import ProfanityFilter, filter_relevant_lemmas
from starsift.operators.sentiment import SentimentScorer
from starsift.operators.tokens import TokenRewriter
from starsift.operators.wordlists import WordLists

TOKEN_COLUMNS = ("summary_tokens", "text_tokens")


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Tokenize ``summary`` and ``review_text`` into the ``TOKEN_COLUMNS``."""
    return reviews.withColumns(
        {
            "summary_tokens": word_tokens("summary"),
            "text_tokens": word_tokens("review_text"),
        }
    )


def joined_token_columns() -> list[Column]:
    """Return the ``TOKEN_COLUMNS`` as strings for output."""
    return [join_tokens(column).alias(column) for column in TOKEN_COLUMNS]


class Moderator:
    """Preprocess, flag profanity and score sentiment for rows with ``summary`` and ``review_text``.

    Each stage adds columns and keeps all rows. Word lists are prepared lazily and cached, so a
    stream prepares them once rather than once per micro-batch.
    """

    def __init__(
        self, lists: WordLists, limits: InlineLimits = DEFAULT_INLINE_LIMITS
    ) -> None:
        self._lists = lists
        self._limits = limits

    @cached_property
    def _lemmas(self) -> DataFrame:
        return build_lemma_table(self._lists.nouns, self._lists.noun_exceptions)

    @cached_property
    def _rewriter(self) -> TokenRewriter:
        return TokenRewriter(self._lists.stopwords, self._lemmas, self._limits)

    @cached_property
    def _profanity_rewriter(self) -> TokenRewriter:
        lemmas = filter_relevant_lemmas(self._lemmas, self._lists.profanity)
        return TokenRewriter(self._lists.stopwords, lemmas, self._limits)

    @cached_property
    def _filter(self) -> ProfanityFilter:
        return ProfanityFilter(self._lists.profanity, self._limits)

    @cached_property
    def _scorer(self) -> SentimentScorer:
        return SentimentScorer(
            self._lists.valences, self._lists.modifiers, limits=self._limits
        )

    def preprocess(self, reviews: DataFrame) -> DataFrame:
        """Add the ``TOKEN_COLUMNS`` by tokenizing, removing stopwords and lemmatizing."""
        return self._rewriter.apply(tokenize_reviews(reviews), *TOKEN_COLUMNS)

    def flag_processed(self, processed: DataFrame) -> DataFrame:
        """Add the profanity flags to reviews that are already preprocessed."""
        return self._filter.flag(processed)

    def flag_profanity(self, reviews: DataFrame) -> DataFrame:
        """Add the profanity flags that raw reviews would get after :meth:`preprocess`.

        Only the few lemmas that can affect a flag are applied, so the tokens are not returned.
        """
        tokenized = self._profanity_rewriter.apply(
            tokenize_reviews(reviews), *TOKEN_COLUMNS
        )
        return self.flag_processed(tokenized).drop(*TOKEN_COLUMNS)

    def score_sentiment(self, reviews: DataFrame) -> DataFrame:
        """Add the sentiment label and scores of the raw text."""
        return self._scorer.score(reviews)

    def explain_sentiment(self, reviews: DataFrame) -> DataFrame:
        """Return one row per sentiment-bearing word in each review."""
        return self._scorer.explain(reviews)
