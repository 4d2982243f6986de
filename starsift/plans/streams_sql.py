"""What the services of :mod:`starsift.plans.streams` end up with, stated in DuckDB SQL."""

from starsift.plans.shared_sql import (
    BAN_EVENTS,
    CURRENT_UPLOADS,
    DUMP_REVIEWS,
    GOOD_UPLOADS,
    STOPWORDS,
    UPLOAD_STRIKES,
    UPLOADS,
    VERSION_WORDS,
    flagged,
    is_object,
    preprocess_sql,
    top_terms_sql,
    chi_square_sql,
    sentiment_scores_sql,
    reviewer_status_sql,
    strikes,
    tokenize_sql,
)

MODERATION_STREAM_JOB = f"""
SELECT review_id, id AS upload_id, reviewer_id, summary_tokens, text_tokens, sentiment, compound,
    is_profane, unpolite_count, status
FROM {sentiment_scores_sql(flagged(CURRENT_UPLOADS))}
    LEFT JOIN {reviewer_status_sql(UPLOAD_STRIKES)} USING (reviewer_id)"""

STREAM_PREPROCESS_JOB = f"""
SELECT review_id, id AS upload_id, json AS original_review, summary_tokens, text_tokens
FROM {preprocess_sql(CURRENT_UPLOADS)}"""

STREAM_SENTIMENT_JOB = f"""
SELECT review_id, reviewer_id, sentiment, compound, negative_share, neutral_share, positive_share
FROM {sentiment_scores_sql(CURRENT_UPLOADS)}"""

STREAM_BANS_JOB = f"SELECT * FROM {reviewer_status_sql(UPLOAD_STRIKES)}"

STREAM_REJECTS = f"""
SELECT id AS upload_id, unnest(['preprocessing', 'sentiment']) AS stage, review_id,
    'the body is not exactly one JSON object' AS reason
FROM {UPLOADS} WHERE NOT {is_object('json')}
UNION ALL
SELECT id, 'profanity', review_id, 'the review has no reviewerID' FROM {GOOD_UPLOADS}
WHERE coalesce(reviewer_id, '') = ''"""


def _with_version(uploads: str) -> str:
    return f"""(
    SELECT *, (
        SELECT version_id FROM stopword_versions versions
        WHERE versions.uploaded_at <= uploads.uploaded_at
        ORDER BY versions.uploaded_at DESC, version_id DESC LIMIT 1) AS version_id
    FROM {uploads} uploads)"""


_IS_STOPWORD_IN_VERSION = f"""if(version_id IS NULL, token IN {STOPWORDS},
    version_id || ' ' || token IN (SELECT version_id || ' ' || word FROM {VERSION_WORDS}))"""

STREAM_STOPWORD_REFRESH = f"""
SELECT review_id, version_id, summary_tokens, text_tokens
FROM {preprocess_sql(_with_version(CURRENT_UPLOADS), _IS_STOPWORD_IN_VERSION)}"""

_LIVE_STOPWORD_STRIKES = """(
    SELECT DISTINCT reviewer_id, review_id FROM judged WHERE is_profane AND reviewer_id <> '')"""

MODERATION_LIVE_STOPWORDS_JOB = f"""
WITH judged AS MATERIALIZED (FROM {flagged(_with_version(GOOD_UPLOADS), _IS_STOPWORD_IN_VERSION)})
SELECT review_id, id AS upload_id, reviewer_id, version_id, summary_tokens, text_tokens, sentiment,
    is_profane, unpolite_count, status
FROM judged JOIN (SELECT id, sentiment FROM {sentiment_scores_sql(CURRENT_UPLOADS)}) USING (id)
    LEFT JOIN {reviewer_status_sql(_LIVE_STOPWORD_STRIKES)} USING (reviewer_id)"""

_RESULTS = (
    "id AS source_id, reviewer_id, summary_tokens, text_tokens, sentiment, is_profane"
)
_ALL_STRIKES = f"""(
    SELECT reviewer_id FROM {strikes(DUMP_REVIEWS)}
    UNION ALL SELECT reviewer_id FROM {UPLOAD_STRIKES})"""

BACKFILL_HANDOVER_JOB = f"""
SELECT * FROM (
    SELECT 'dump' AS source, {_RESULTS} FROM {sentiment_scores_sql(flagged(DUMP_REVIEWS))}
    UNION ALL SELECT 'upload', {_RESULTS} FROM {sentiment_scores_sql(flagged(CURRENT_UPLOADS))})
    LEFT JOIN {reviewer_status_sql(_ALL_STRIKES)} USING (reviewer_id)"""

STREAM_BAN_EVENTS = f"SELECT * FROM {BAN_EVENTS}"

STREAM_HOURLY_MODERATION = f"""
SELECT to_timestamp(floor(epoch(uploads.uploaded_at) / 3600) * 3600) AS hour_start,
    count(*) AS upload_count, count(*) FILTER (sentiment IS NULL) AS bad_count,
    count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count,
    count(*) FILTER (is_profane) AS profane_count
FROM {UPLOADS} uploads LEFT JOIN {sentiment_scores_sql(flagged(GOOD_UPLOADS))} USING (id) GROUP BY 1"""

STREAM_TOP_TERMS = f"""
SELECT category, term, term_rank, chi2 FROM {top_terms_sql(chi_square_sql(tokenize_sql(CURRENT_UPLOADS)))}"""
