"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The queries define the expected results that tests compare with Spark's output, and are not tuned
for performance. Each table must be registered as a view of the same name. Query builders take a
table name or a parenthesized subquery and return a parenthesized subquery.
"""

from __future__ import annotations

WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
DELIMITERS = r"""()\[\]{}.!?,;:+=\-_"''`~#@&*%€$§\\/"""
TERM_SEPARATORS = WHITE_SPACE + r"\p{Nd}"
LABEL_OF_STARS = "CASE WHEN overall > 3 THEN 'positive' WHEN overall < 3 THEN 'negative' ELSE 'neutral' END"


def trim_sql(text: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def pieces(text: str, separators: str) -> str:
    """Build an expression that splits ``text`` on ``DELIMITERS`` and ``separators``."""
    return f"regexp_split_to_array(coalesce({text}, ''), '[{DELIMITERS}{separators}]+')"


def random_draw_sql(key: str, salt: str) -> str:
    """Build an expression that hashes the salted ``key`` to a deterministic value in [0, 1)."""
    return f"(('0x' || md5('{salt}:42:' || {key})[:13])::BIGINT / pow(16, 13))"


STOPWORDS = f"(SELECT {trim_sql('entry')} AS word FROM stopword_lines)"
NO_STOPWORDS = "(SELECT '' AS word)"
VERSION_WORDS = f"""(
    SELECT version_id, {trim_sql('line')} AS word
    FROM stopword_versions, unnest(string_split(file_text, chr(10))) AS lines(line))"""
REVIEWS = "(SELECT review_no AS id, * FROM reviews)"


def is_object(text: str) -> str:
    """Build a predicate that checks whether ``text`` is a single, strictly valid JSON object.

    DuckDB's ``json_valid`` alone would accept NaN and trailing commas.
    """
    masked_json = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""(json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf'))"""


def top_level_fields(documents: str) -> str:
    """Explode valid ``(id, json)`` rows into ``(id, key, type, value)`` per top-level field.

    For duplicate keys, only the last occurrence is kept.
    """
    return f"""(
        SELECT documents.id, field.key, field.type, field.value
        FROM (SELECT id, if({is_object('json')}, json, '{{}}') AS json FROM {documents}) documents,
            json_each(documents.json) field
        QUALIFY row_number() OVER (
            PARTITION BY documents.id, field.key ORDER BY field.id DESC) = 1)"""


def parse_reviews_sql(documents: str) -> str:
    """Filter ``(id, json, ...)`` rows to valid JSON objects and add the review schema columns."""

    def get_str(field: str) -> str:
        return f"max(value ->> '$') FILTER (key = '{field}' AND type = 'VARCHAR')"

    def get_int(field: str, path: str) -> str:
        return f"""max(try_cast(value ->> '{path}' AS BIGINT))
            FILTER (key = '{field}' AND json_type(value, '{path}') IN ('BIGINT', 'UBIGINT'))"""

    return f"""(
        SELECT * FROM (SELECT * FROM {documents} WHERE {is_object('json')}) LEFT JOIN (
            SELECT id, {get_str('reviewerID')} AS reviewer_id, {get_str('asin')} AS asin,
                {get_str('reviewerName')} AS reviewer_name,
                {get_int('helpful', '$[0]')} AS helpful_votes,
                {get_int('helpful', '$[1]')} AS total_votes, {get_str('reviewText')} AS review_text,
                max(try_cast(value ->> '$' AS DOUBLE))
                    FILTER (key = 'overall' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS overall,
                {get_str('summary')} AS summary, {get_int('unixReviewTime', '$')} AS unix_review_time,
                {get_str('reviewTime')} AS review_time, {get_str('category')} AS category
            FROM {top_level_fields(documents)} GROUP BY id) USING (id))"""


LINES = "(SELECT line_id AS id, raw_line AS json FROM review_lines)"
DUMP_REVIEWS = parse_reviews_sql(LINES)
UPLOADS = """(
    SELECT DISTINCT upload_id AS id, object_key AS review_id, uploaded_at, body AS json
    FROM review_uploads)"""
GOOD_UPLOADS = parse_reviews_sql(UPLOADS)


def latest_uploads_sql(uploads: str) -> str:
    """Select the latest upload for each ``review_id``."""
    return f"""(
        SELECT * FROM {uploads}
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY uploaded_at DESC, id DESC) = 1)"""


CURRENT_UPLOADS = latest_uploads_sql(GOOD_UPLOADS)


def tokenize_sql(reviews: str, stopwords: str = STOPWORDS) -> str:
    """Add a ``tokens`` list to each review and replace null categories with an empty string."""
    return f"""(
        SELECT reviews.* REPLACE (coalesce(category, '') AS category),
            list_filter({pieces('lower(review_text)', TERM_SEPARATORS)},
                lambda piece: length(piece) > 1 AND NOT list_contains(stopped, piece)) AS tokens
        FROM (SELECT *, (SELECT coalesce(list(word), []) FROM {stopwords}) AS stopped
            FROM {reviews}) reviews)"""


def chi_square_sql(documents: str, corpus: str = "''") -> str:
    """Compute the 2x2 contingency table and ``chi2`` per category and term in each ``corpus``."""
    return f"""(
        WITH counted AS (SELECT {corpus} AS corpus, category, tokens FROM {documents}),
        sizes AS (
            SELECT corpus, category, count(*) AS in_category,
                sum(count(*)) OVER (PARTITION BY corpus) AS n
            FROM counted GROUP BY corpus, category),
        pairs AS (
            SELECT corpus, category, term, count(*) AS a,
                sum(count(*)) OVER (PARTITION BY corpus, term) AS with_term
            FROM (SELECT corpus, category, unnest(list_distinct(tokens)) AS term FROM counted)
            GROUP BY corpus, category, term),
        cells AS (
            SELECT *, with_term - a AS b, in_category - a AS c, n - with_term - in_category + a AS d
            FROM pairs JOIN sizes USING (corpus, category))
        SELECT corpus, category, term, a, b::BIGINT AS b, c, d::BIGINT AS d,
            coalesce((n * (a * d - b * c) * (a * d - b * c))::DOUBLE
                / nullif((a + b) * (a + c) * (b + d) * (c + d), 0)::DOUBLE, 0) AS chi2
        FROM cells)"""


def top_terms_sql(
    scores: str, partition_by: str = "category", score: str = "chi2"
) -> str:
    """Select the top 75 rows by ``score`` in each partition, with their ``term_rank``."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {score} DESC, term DESC))::INT
            AS term_rank
        FROM {scores} QUALIFY term_rank <= 75)"""


def occurrence_scores_sql(reviews: str) -> str:
    """Compute observed and expected counts and a chi-square score per category and term."""
    tokens = pieces("review_text", r" \t\r\n\p{Nd}")
    return f"""(
        SELECT * EXCLUDE (n), term_total::DOUBLE * category_total / n AS expected,
            (observed - expected) * (observed - expected) / expected AS score
        FROM (
            SELECT category, term, count(*) AS observed,
                (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS term_total,
                (sum(count(*)) OVER (PARTITION BY category))::BIGINT AS category_total,
                (sum(count(*)) OVER ())::BIGINT AS n
            FROM (SELECT coalesce(category, '') AS category, lower(unnest({tokens})) AS term
                FROM {reviews})
            WHERE term <> '' AND term NOT IN {STOPWORDS} GROUP BY category, term))"""


def lemmas(tokens: str) -> str:
    """Build a ``(token, lemma)`` lookup with one row per distinct ``token``."""
    return f"""(
        WITH forms AS (SELECT DISTINCT token FROM {tokens}),
        endings(plural, singular) AS (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'),
            ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
        candidates AS (
            SELECT token, token AS lemma FROM forms
            UNION ALL SELECT token, unnest(lemmas) FROM forms JOIN noun_exceptions ON token = form
            UNION ALL SELECT token, left(token, length(token) - length(plural)) || singular
            FROM forms JOIN endings ON ends_with(token, plural)
            WHERE token NOT IN (SELECT form FROM noun_exceptions))
        SELECT token, coalesce(first(lemma ORDER BY length(lemma), lemma <> token, lemma)
            FILTER (lemma IN (SELECT lemma FROM noun_index)), token) AS lemma
        FROM candidates GROUP BY token)"""


def word_tokens(text: str) -> str:
    """Build an expression that splits ``text`` into a list of lowercase word tokens."""
    word_pattern = r"(?:[0-9](?:[.,:][0-9])+|[\p{L}\p{M}\p{N}_])+"
    token_pattern = rf"{word_pattern}(?:[-'']{word_pattern})*|\.\.\.|[^{WHITE_SPACE}]"
    clitic_pattern = "^(.+)(n''t|''s|''m|''d|''ll|''re|''ve)$"
    return rf"""flatten(list_transform(regexp_extract_all(lower(coalesce({text}, '')), '{token_pattern}'),
        lambda word: string_split(regexp_replace(word, '{clitic_pattern}', '\1 \2'), ' ')))"""


def preprocess_sql(reviews: str, is_stopword: str = f"token IN {STOPWORDS}") -> str:
    """Add ``summary_tokens`` and ``text_tokens``: space-separated lemmas without stopwords."""
    return f"""(
        WITH raw AS (SELECT * FROM {reviews}),
        fields AS (
            SELECT *, true AS is_summary, {word_tokens('summary')} AS words FROM raw
            UNION ALL SELECT *, false, {word_tokens('review_text')} FROM raw),
        kept AS (
            SELECT id, is_summary, token, place
            FROM (SELECT *, unnest(words) AS token, generate_subscripts(words, 1) AS place
                FROM fields) placed
            WHERE NOT ({is_stopword})),
        texts AS (
            SELECT id, string_agg(lemma, ' ' ORDER BY place) FILTER (is_summary) AS of_summary,
                string_agg(lemma, ' ' ORDER BY place) FILTER (NOT is_summary) AS of_text
            FROM kept JOIN {lemmas('kept')} USING (token) GROUP BY id)
        SELECT raw.*, coalesce(of_summary, '') AS summary_tokens,
            coalesce(of_text, '') AS text_tokens
        FROM raw LEFT JOIN texts USING (id))"""


PROFANITY_ENTRIES = f"""(
    SELECT DISTINCT lower({trim_sql('entry')}) AS entry FROM profanity_words
    WHERE {trim_sql('entry')} <> '')"""


def flagged(reviews: str, is_stopword: str = f"token IN {STOPWORDS}") -> str:
    """Preprocess reviews and add profanity flags and the list of matching ``entries``."""

    def matches_entry(text: str) -> str:
        boundary = r"[^\p{L}\p{N}_]"
        pattern = f"'(^|{boundary})' || regexp_escape(entry) || '({boundary}|$)'"
        return f"if(contains({text}, entry), regexp_matches({text}, {pattern}), false)"

    return f"""(
        WITH processed AS (SELECT * FROM {preprocess_sql(reviews, is_stopword)}),
        hits AS (
            SELECT id, bool_or(hit_summary) AS hit_summary, bool_or(hit_text) AS hit_text,
                list(entry) AS entries
            FROM (SELECT id, entry, {matches_entry('summary_tokens')} AS hit_summary,
                    {matches_entry('text_tokens')} AS hit_text
                FROM processed JOIN {PROFANITY_ENTRIES}
                ON contains(summary_tokens, entry) OR contains(text_tokens, entry))
            WHERE hit_summary OR hit_text GROUP BY id)
        SELECT processed.*, coalesce(hit_summary, false) AS in_summary,
            coalesce(hit_text, false) AS in_text, entries IS NOT NULL AS is_profane, entries
        FROM processed LEFT JOIN hits USING (id))"""


def reviewer_status_sql(strikes: str) -> str:
    """Aggregate one row per strike into each reviewer's strike count and ban status."""
    return f"""(
        SELECT reviewer_id, count(*) AS unpolite_count, if(count(*) > 3, 'banned', 'ok') AS status
        FROM {strikes} GROUP BY reviewer_id)"""


def strikes(reviews: str) -> str:
    """Select profane reviews with a non-empty ``reviewer_id``."""
    return f"(SELECT * FROM {flagged(reviews)} WHERE is_profane AND reviewer_id <> '')"


UPLOAD_STRIKES = f"""(
    SELECT * FROM {strikes(GOOD_UPLOADS)}
    QUALIFY row_number() OVER (PARTITION BY reviewer_id, review_id ORDER BY uploaded_at, id) = 1)"""
BAN_EVENTS = f"""(
    SELECT reviewer_id, id AS upload_id, review_id, uploaded_at AS banned_at FROM {UPLOAD_STRIKES}
    QUALIFY row_number() OVER (PARTITION BY reviewer_id ORDER BY uploaded_at, id) = 4)"""
_FULL_TEXT = "coalesce(summary, '') || '. ' || coalesce(review_text, '')"


def valences(reviews: str) -> str:
    """Compute the ``base_valence`` and context-adjusted ``valence`` of each word in each review."""
    return rf"""(
        WITH written AS (
            SELECT id, unnest(words) AS written, generate_subscripts(words, 1)::INT AS word_no
            FROM (SELECT id, regexp_extract_all({_FULL_TEXT}, '[^{WHITE_SPACE}]+') AS words
                FROM {reviews})),
        stripped AS (
            SELECT id, word_no,
                regexp_replace(written, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
                if(length(core) < 3, written, core) AS word
            FROM written),
        lexicon AS (
            SELECT word, arg_max(valence, entry_no) AS valence
            FROM sentiment_lexicon GROUP BY word),
        known AS (
            SELECT id, word_no, stripped.word,
                CASE kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END AS degree,
                if(degree = 0, coalesce(valence, 0), 0) AS base_valence,
                if(kind = 'negation', -0.74e0, 1) AS negation,
                regexp_matches(stripped.word, '\p{{Lu}}')
                    AND NOT regexp_matches(stripped.word, '\p{{Ll}}') AS in_capitals
            FROM stripped LEFT JOIN lexicon ON lower(stripped.word) = lexicon.word
                LEFT JOIN sentiment_modifiers modifiers ON lower(stripped.word) = modifiers.word)
        SELECT id, word_no, word, base_valence,
            (base_valence + sign(base_valence) * (
                if(in_capitals AND NOT bool_and(in_capitals) OVER review, 0.733e0, 0)
                + 0.293e0 * (lag(degree, 1, 0) OVER ordered
                    + 0.95e0 * lag(degree, 2, 0) OVER ordered
                    + 0.9e0 * lag(degree, 3, 0) OVER ordered)))
            * lag(negation, 1, 1) OVER ordered * lag(negation, 2, 1) OVER ordered
            * lag(negation, 3, 1) OVER ordered
            * CASE sign(word_no - min(if(lower(word) = 'but', word_no, NULL)) OVER review)
                WHEN -1 THEN 0.5e0 WHEN 1 THEN 1.5e0 ELSE 1 END AS valence
        FROM known
        WINDOW review AS (PARTITION BY id), ordered AS (PARTITION BY id ORDER BY word_no))"""


def sentiment_scores_sql(reviews: str) -> str:
    """Add the ``sentiment`` label, ``compound`` score and negative/neutral/positive shares."""
    return f"""(
        WITH texts AS (
            SELECT *, len(string_split({_FULL_TEXT}, '?')) - 1 AS questions,
                0.292e0 * least(len(string_split({_FULL_TEXT}, '!')) - 1, 4)
                + CASE WHEN questions > 3 THEN 0.96e0 WHEN questions > 1 THEN 0.18e0 * questions
                    ELSE 0 END AS emphasis
            FROM {reviews}),
        sums AS (
            SELECT id, sum(valence) AS total, sum(if(valence >= 1e-9, valence + 1, 0)) AS p,
                sum(if(valence <= -1e-9, 1 - valence, 0)) AS q, count_if(abs(valence) < 1e-9) AS z
            FROM {valences('texts')} GROUP BY id),
        emphasized AS (
            SELECT *, if(abs(total) < 1e-9, 0, total + sign(total) * emphasis) AS s,
                p + if(p - q >= 1e-9, emphasis, 0) AS positive,
                q + if(q - p >= 1e-9, emphasis, 0) AS negative, positive + negative + z AS whole
            FROM texts JOIN sums USING (id))
        SELECT *, round(s / sqrt(s * s + 15), 4) AS compound,
            CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative'
                ELSE 'neutral' END AS sentiment,
            negative / whole AS negative_share, z / whole AS neutral_share,
            positive / whole AS positive_share
        FROM emphasized)"""
