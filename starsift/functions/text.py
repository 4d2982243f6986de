"""Tokenizers. Each processes the full text in a single regex pass and treats null as empty.

=====================  =====================================  ==================================
Tokenizer              Splits on                              Used for
=====================  =====================================  ==================================
``term_tokens``        delimiters, any whitespace or digit    chi-square on term presence
``feature_tokens``     delimiters, ASCII whitespace, 0-9      TF-IDF features
``occurrence_tokens``  delimiters, space, tab, CR, LF, digit  chi-square on occurrences
``word_tokens``        word boundaries; keeps punctuation     lemmas and profanity
``sentiment_words``    whitespace; keeps case and emoticons   sentiment
=====================  =====================================  ==================================
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

# Punctuation characters that separate terms.
DELIMITERS = "()[]{}.!?,;:+=-_\"'`~#@&*%€$§\\/"
# English contraction suffixes that become separate tokens.
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")
# All Unicode whitespace, for use inside a regex character class.
WHITE_SPACE = r" \t-\r\x1c-\x1f\x85\p{Z}"


def character_class(members: str) -> str:
    """Build a regex character class from ``members``, which must include a-z.

    Listing a-z first avoids most Unicode lookups.
    """
    return f"[a-z[{members}]]"


def _word_token_pattern() -> str:
    word_char = character_class(r"\p{L}\p{M}\p{N}_")
    joiner = rf"[-'](?={word_char})|(?<=[0-9])[.,:](?=[0-9])"
    clitic = f"(?:{'|'.join(CLITICS)})"
    final_clitic = f"{clitic}(?![-']?{word_char})"
    alternatives = [
        f"{word_char}++(?![-'.,:]{word_char})",
        f"{word_char}(?:(?!{final_clitic})(?:{word_char}|{joiner}))*+",
        # Look behind up to two code units to match letters encoded as UTF-16 surrogate pairs.
        f"(?<={word_char}{{1,2}}){clitic}",
        r"\.\.\.",
        f"[^{WHITE_SPACE}]",
    ]
    return f"({'|'.join(alternatives)}) ?"


def _sentiment_word_pattern() -> str:
    non_space = character_class(f"^{WHITE_SPACE}")
    word_char = character_class(rf"^\p{{Punct}}{WHITE_SPACE}")
    word = f"{word_char}{non_space}+{word_char}"
    return rf"(?:\p{{Punct}}++(?={word}))?({word}|{non_space}+)\p{{Punct}}*+ ?"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of a single ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character), lit("")))


def _extract_tokens(
    text: Column, delimiters: str, separators: str, min_length: int
) -> Column:
    members = f"^{re.escape(delimiters)}{separators}"
    token_char = (
        f"[{members}]" if re.search("[a-z]", delimiters) else character_class(members)
    )
    return regexp_extract_all(text, lit(f"({token_char}{{{min_length},}}) ?"), 1)


def term_tokens(
    text: Column | str, delimiters: str = DELIMITERS, min_length: int = 2
) -> Column:
    """Extract lowercase tokens of at least ``min_length`` code points, in text order."""
    return _extract_tokens(
        lower(null_to_empty(text)), delimiters, WHITE_SPACE + r"\p{Nd}", min_length
    )


def feature_tokens(text: Column | str, delimiters: str = DELIMITERS) -> Column:
    """Extract lowercase tokens of any length, keeping non-ASCII whitespace and digits in them."""
    return _extract_tokens(lower(null_to_empty(text)), delimiters, r" \t-\r0-9", 1)


def occurrence_tokens(text: Column | str, delimiters: str = DELIMITERS) -> Column:
    """Extract tokens of any length, then lowercase each one.

    Whitespace other than space, tab, CR and LF does not split tokens.
    """
    tokens = _extract_tokens(null_to_empty(text), delimiters, r" \t\r\n\p{Nd}", 1)
    return transform(tokens, lambda token: lower(token))


def word_tokens(text: Column | str) -> Column:
    """Split text into lowercase Penn Treebank-style word, number and punctuation tokens.

    Hyphenated words, decimals and ``...`` remain single tokens, and a trailing clitic is split off:
    ``Don't pay $3.50...`` gives ``do``, ``n't``, ``pay``, ``$``, ``3.50`` and ``...``.
    """
    return regexp_extract_all(lower(null_to_empty(text)), lit(_word_token_pattern()), 1)


def sentiment_words(text: Column | str) -> Column:
    """Split on whitespace and strip surrounding ASCII punctuation from words, preserving case.

    To preserve emoticons, punctuation is kept if fewer than three code points would remain.
    """
    return regexp_extract_all(null_to_empty(text), lit(_sentiment_word_pattern()), 1)


def full_text(
    summary: Column | str = "summary", body: Column | str = "review_text"
) -> Column:
    """Concatenate a review's summary and body."""
    return concat(null_to_empty(summary), lit(". "), null_to_empty(body))


def join_tokens(tokens: Column | str) -> Column:
    """Join tokens into a space-separated string."""
    return concat_ws(" ", tokens)
