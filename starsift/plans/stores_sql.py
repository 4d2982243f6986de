"""The results of :mod:`starsift.plans.stores`, stated in DuckDB SQL."""

from starsift.plans.moderation_sql import REVIEWER_STATUS
from starsift.plans.shared_sql import (
    CURRENT_UPLOADS,
    DUMP_REVIEWS,
    UPLOAD_STRIKES,
    UPLOADS,
    flagged,
    latest_uploads_sql,
    preprocess_sql,
    sentiment_scores_sql,
    reviewer_status_sql,
    strikes,
)

MODERATION_BACKFILL_JOB = f"""
SELECT line_id,
    CASE WHEN id IS NULL THEN 'rejected' WHEN reviewer_id <> '' THEN 'moderated'
        ELSE 'no_reviewer' END AS outcome,
    reviewer_id, sentiment, is_profane, unpolite_count, status
FROM review_lines LEFT JOIN {sentiment_scores_sql(flagged(DUMP_REVIEWS))} ON line_id = id
    LEFT JOIN {reviewer_status_sql(strikes(DUMP_REVIEWS))} USING (reviewer_id)"""

LIST_STORED_REVIEWS = f"""
SELECT object_name, row_number() OVER (ORDER BY modified DESC, object_name) AS listing_no, modified,
    size_bytes
FROM (
    SELECT review_id AS object_name, strlen(json) AS size_bytes,
        strftime(make_timestamp(epoch_us(uploaded_at)), '%Y-%m-%dT%H:%M:%S+00:00') AS modified
    FROM {latest_uploads_sql(UPLOADS)})"""

STORE_SUMMARY = f"""
SELECT 'reviews' AS store_name, count(*) AS entry_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM ({LIST_STORED_REVIEWS})
UNION ALL SELECT unnest(['processed', 'sentiment']), count(*), NULL FROM {CURRENT_UPLOADS}
UNION ALL SELECT 'profanity', count(*), NULL FROM {reviewer_status_sql(UPLOAD_STRIKES)}"""

NON_NEUTRAL_REVIEWS = f"""
SELECT review_id, reviewer_id, sentiment, compound FROM {sentiment_scores_sql(CURRENT_UPLOADS)}
WHERE sentiment <> 'neutral'"""

LOOKUP_RESULTS = f"""
WITH entries(store_name, lookup_key, answer, unpolite_count) AS (
    SELECT 'profanity', reviewer_id, status, unpolite_count FROM {reviewer_status_sql(UPLOAD_STRIKES)}
    UNION ALL SELECT 'sentiment', review_id, sentiment, NULL FROM {sentiment_scores_sql(CURRENT_UPLOADS)}
    UNION ALL SELECT 'reviews', review_id, json, NULL FROM {latest_uploads_sql(UPLOADS)})
SELECT request_id, answer IS NOT NULL AS is_found, answer, unpolite_count
FROM lookup_requests LEFT JOIN entries USING (store_name, lookup_key)"""

TRACE_REVIEWS_JOB = f"""
SELECT review_id,
    CASE WHEN results.id IS NOT NULL THEN 'moderated' WHEN objects.id IS NOT NULL THEN 'unprocessed'
        ELSE 'absent' END AS finding,
    objects.json AS body, summary_tokens, text_tokens, reviewer_id, sentiment, compound,
    negative_share, neutral_share, positive_share, unpolite_count, status
FROM (
    SELECT DISTINCT lookup_key AS review_id FROM lookup_requests
    WHERE store_name IN ('reviews', 'sentiment') AND lookup_key IS NOT NULL)
    LEFT JOIN {latest_uploads_sql(UPLOADS)} objects USING (review_id)
    LEFT JOIN {sentiment_scores_sql(preprocess_sql(CURRENT_UPLOADS))} results USING (review_id)
    LEFT JOIN {reviewer_status_sql(UPLOAD_STRIKES)} USING (reviewer_id)"""

RESIZED_STORES_JOB = f"""
SELECT review_id, reviewer_id, sentiment, is_profane, unpolite_count, status
FROM {sentiment_scores_sql(flagged(CURRENT_UPLOADS))}
    LEFT JOIN {reviewer_status_sql(UPLOAD_STRIKES)} USING (reviewer_id)"""

MERGE_REVIEWER_STRIKES = f"""
SELECT reviewer_id, earlier_count, total AS unpolite_count, if(total > 3, 'banned', 'ok') AS status,
    total > 3 AND earlier_count <= 3 AS is_newly_banned
FROM (
    SELECT reviewer_id, coalesce(earlier.unpolite_count, 0) AS earlier_count,
        earlier_count + coalesce(added.unpolite_count, 0) AS total
    FROM ({REVIEWER_STATUS}) earlier
        FULL JOIN {reviewer_status_sql(UPLOAD_STRIKES)} added USING (reviewer_id))"""
