"""The results of :mod:`starsift.plans.moderation`, stated in DuckDB SQL."""

from starsift.plans.shared_sql import (
    BAN_EVENTS,
    GOOD_UPLOADS,
    PROFANITY_ENTRIES,
    REVIEWS,
    flagged,
    lemmas,
    preprocess_sql,
    top_terms_sql,
    chi_square_sql,
    sentiment_scores_sql,
    reviewer_status_sql,
    strikes,
    tokenize_sql,
    word_tokens,
)

WORD_TOKENS = f"""
SELECT review_no, coalesce(array_to_string({word_tokens('summary')}, ' '), '') AS summary_tokens,
    coalesce(array_to_string({word_tokens('review_text')}, ' '), '') AS text_tokens
FROM reviews"""

TOKEN_LEMMAS = f"""
WITH used AS (
    SELECT token, count(*) AS occurrences
    FROM (SELECT unnest({word_tokens('summary')} || {word_tokens('review_text')}) AS token
        FROM reviews)
    GROUP BY token)
SELECT token, lemma, occurrences FROM used JOIN {lemmas('used')} USING (token)"""

PREPROCESS_REVIEWS = (
    f"SELECT review_no, summary_tokens, text_tokens FROM {preprocess_sql(REVIEWS)}"
)

PROFANITY_FLAGS = (
    f"SELECT review_no, in_summary, in_text, is_profane FROM {flagged(REVIEWS)}"
)

REVIEWER_STATUS = f"SELECT * FROM {reviewer_status_sql(strikes(REVIEWS))}"

_BANNED = f"(SELECT reviewer_id FROM ({REVIEWER_STATUS}) WHERE status = 'banned')"

PROFANITY_ENTRY_HITS = f"""
SELECT entry, count(id) AS review_count, count(DISTINCT nullif(reviewer_id, '')) AS reviewer_count,
    count(*) FILTER (matches = 1) AS sole_count
FROM {PROFANITY_ENTRIES} LEFT JOIN (
    SELECT id, reviewer_id, len(entries) AS matches, unnest(entries) AS entry
    FROM {flagged(REVIEWS)}) USING (entry)
GROUP BY entry"""

_BY_PROFANITY = (
    f"(SELECT is_profane::VARCHAR AS category, review_text FROM {flagged(REVIEWS)})"
)

PROFANITY_TERM_CANDIDATES = f"""
WITH leaning AS (
    SELECT *, term AS token FROM {chi_square_sql(tokenize_sql(_BY_PROFANITY))}
    WHERE category = 'true' AND a * (b + d) > b * (a + c)),
unlisted AS (
    SELECT * FROM leaning JOIN {lemmas('leaning')} USING (token)
    WHERE term NOT IN {PROFANITY_ENTRIES} AND lemma NOT IN {PROFANITY_ENTRIES})
SELECT term, term_rank, a AS profane_count, b AS clean_count, chi2 FROM {top_terms_sql('unlisted')}"""

_NOT_BY_BANNED = f"(SELECT * FROM reviews ANTI JOIN {_BANNED} USING (reviewer_id))"

TOP_TERMS_WITHOUT_BANNED = f"""
SELECT category, term, term_rank, chi2 FROM {top_terms_sql(chi_square_sql(tokenize_sql(_NOT_BY_BANNED)))}"""

CATEGORY_MODERATION_SUMMARY = f"""
SELECT coalesce(category, '') AS category, count(*) AS review_count,
    count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count, avg(compound) AS mean_compound,
    count(*) FILTER (is_profane) AS profane_count,
    count(*) FILTER (reviewer_id IN {_BANNED}) AS banned_author_count
FROM {sentiment_scores_sql(flagged(REVIEWS))} GROUP BY 1"""

UPLOADS_AFTER_BAN = f"""
SELECT id AS upload_id, uploads.review_id, reviewer_id, bans.upload_id AS ban_upload_id, is_profane
FROM {flagged(GOOD_UPLOADS)} uploads JOIN {BAN_EVENTS} bans USING (reviewer_id)
WHERE uploaded_at > banned_at OR uploaded_at = banned_at AND id > bans.upload_id"""
