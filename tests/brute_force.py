"""Naive reference implementations of the text rules, processing one character or word at a time."""

from __future__ import annotations

import json
import math
import string
import unicodedata
from collections.abc import Callable
from itertools import groupby

from starsift.functions.text import CLITICS, DELIMITERS


def is_space(character: str) -> bool:
    return character.isspace() or unicodedata.category(character)[0] == "Z"


def split_at(text: str | None, is_separator: Callable[[str], bool]) -> list[str]:
    return [
        "".join(run) for is_sep, run in groupby(text or "", is_separator) if not is_sep
    ]


def term_tokens(text: str | None) -> list[str]:
    lowered = (text or "").lower()
    tokens = split_at(
        lowered, lambda c: is_space(c) or c.isdecimal() or c in DELIMITERS
    )
    return [token for token in tokens if len(token) > 1]


def feature_tokens(text: str | None) -> list[str]:
    separators = string.whitespace + string.digits + DELIMITERS
    return split_at((text or "").lower(), lambda c: c in separators)


def occurrence_tokens(text: str | None) -> list[str]:
    tokens = split_at(text, lambda c: c in " \t\r\n" + DELIMITERS or c.isdecimal())
    return [token.lower() for token in tokens]


def word_tokens(text: str | None) -> list[str]:
    text = (text or "").lower() + "  "

    def is_word_character(pos: int) -> bool:
        return text[pos] == "_" or unicodedata.category(text[pos])[0] in "LMN"

    def continues_token(pos: int) -> bool:
        between_digits = (
            text[pos - 1] in string.digits and text[pos + 1] in string.digits
        )
        joins_letters = text[pos] in "-'" and is_word_character(pos + 1)
        return (
            is_word_character(pos)
            or joins_letters
            or (text[pos] in ".,:" and between_digits)
        )

    tokens, start = [], 0
    while start < len(text):
        end = start + (3 if text.startswith("...", start) else 1)
        if is_word_character(start):
            while continues_token(end):
                end += 1
        token = text[start:end]
        clitic = next(
            (
                suffix
                for suffix in CLITICS
                if token.endswith(suffix) and token != suffix
            ),
            None,
        )
        if clitic:
            tokens += [token.removesuffix(clitic), clitic]
        elif not is_space(token[0]):
            tokens.append(token)
        start = end
    return tokens


def sentiment_words(text: str | None) -> list[str]:
    words = split_at(text, is_space)
    return [
        word if len(stripped := word.strip(string.punctuation)) < 3 else stripped
        for word in words
    ]


def occurs_as_whole_word(entry: str, text: str) -> bool:
    def is_word_character(character: str) -> bool:
        return character == "_" or unicodedata.category(character)[0] in "LN"

    padded = f" {text} "
    return any(
        padded.startswith(entry, pos)
        and not is_word_character(padded[pos - 1])
        and not is_word_character(padded[pos + len(entry)])
        for pos in range(1, len(text) - len(entry) + 2)
    )


def sentiment(
    text: str, valences: dict[str, float], modifiers: dict[str, str]
) -> tuple[float, ...]:
    """Return the compound score and the negative, neutral and positive proportions."""
    words = sentiment_words(text)
    keys = [word.lower() for word in words]
    categories = [
        {unicodedata.category(character) for character in word} for word in words
    ]
    is_all_caps = [
        "Lu" in word_categories and "Ll" not in word_categories
        for word_categories in categories
    ]
    scores = []
    for pos, key in enumerate(keys):
        score = (
            0 if modifiers.get(key) in ("booster", "dampener") else valences.get(key, 0)
        )
        sign = (score > 0) - (score < 0)
        preceding = [
            modifiers.get(word) for word in reversed(keys[max(pos - 3, 0) : pos])
        ]
        score += sign * 0.733 * (is_all_caps[pos] and not all(is_all_caps))
        for modifier, scale in zip(preceding, (1, 0.95, 0.9)):
            score += (
                sign * 0.293 * scale * {"booster": 1, "dampener": -1}.get(modifier, 0)
            )
        score *= (-0.74) ** preceding.count("negation")
        if "but" in keys and pos != keys.index("but"):
            score *= 0.5 if pos < keys.index("but") else 1.5
        scores.append(score)

    question_marks = text.count("?")
    emphasis = 0.292 * min(text.count("!"), 4)
    emphasis += (
        0.96 if question_marks > 3 else 0.18 * question_marks * (question_marks > 1)
    )
    total = sum(scores)
    total = math.copysign(abs(total) + emphasis, total) if abs(total) >= 1e-9 else 0
    positive = sum(score + 1 for score in scores if score > 0)
    negative = sum(1 - score for score in scores if score < 0)
    margin = positive - negative
    positive += emphasis * (margin > 1e-9)
    negative += emphasis * (margin < -1e-9)
    parts = (negative, scores.count(0), positive)
    return round(total / math.sqrt(total * total + 15), 4), *(
        part / sum(parts) for part in parts
    )


def json_object(text: str) -> dict | None:
    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def review_fields(document: dict) -> tuple:
    def get_string(name: str) -> str | None:
        return document[name] if isinstance(document.get(name), str) else None

    def as_bigint(value: object) -> int | None:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    votes = document["helpful"] if isinstance(document.get("helpful"), list) else []
    helpful, total = [*votes, None, None][:2]
    rating = document.get("overall")
    return (
        *map(get_string, ("reviewerID", "asin", "reviewerName")),
        *map(as_bigint, (helpful, total)),
        get_string("reviewText"),
        float(rating) if type(rating) in (int, float) else None,
        get_string("summary"),
        as_bigint(document.get("unixReviewTime")),
        *map(get_string, ("reviewTime", "category")),
    )


def weighted_f1(pairs: list[tuple[str, str]]) -> float:
    """Compute the support-weighted F1 score from ``(label, prediction)`` pairs."""
    labels = [label for label, _ in pairs]
    return sum(f1(pairs, label) * labels.count(label) for label in set(labels)) / len(
        pairs
    )


def f1(pairs: list[tuple[str, str]], label: str) -> float:
    return 2 * pairs.count((label, label)) / sum(pair.count(label) for pair in pairs)
