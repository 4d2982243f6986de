"""The results of :mod:`starsift.plans.ingestion`, stated in DuckDB SQL."""

from starsift.plans.shared_sql import (
    DUMP_REVIEWS,
    GOOD_UPLOADS,
    LINES,
    random_draw_sql,
    is_object,
    latest_uploads_sql,
    top_level_fields,
)

PARSE_REVIEW_LINES = f"SELECT id AS line_id, * EXCLUDE (id, json) FROM {DUMP_REVIEWS}"

REJECTED_DUMP_LINES = f"SELECT * FROM review_lines WHERE NOT {is_object('raw_line')}"

DUMP_ERROR_COUNTS = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (is_good) AS processed_count,
    count(*) FILTER (NOT is_good) AS error_count,
    min(line_id) FILTER (NOT is_good) AS first_error_line
FROM (SELECT *, {is_object('raw_line')} AS is_good FROM review_lines) GROUP BY file_name"""

INFER_DUMP_SCHEMA = f"""
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(type) END AS json_type,
    count(*) AS line_count,
    ((SELECT count(*) FROM review_lines WHERE {is_object('raw_line')})
        - sum(count(*)) OVER (PARTITION BY key))::BIGINT AS missing_count
FROM {top_level_fields(LINES)} GROUP BY key, json_type"""

_COUNTED_UPLOADS = f"""(
    SELECT *, count(*) OVER (PARTITION BY review_id) AS version_count FROM {GOOD_UPLOADS})"""

CURRENT_REVIEWS = f"""
SELECT review_id, id AS upload_id, version_count, reviewer_id, asin, category, overall, summary,
    review_text
FROM {latest_uploads_sql(_COUNTED_UPLOADS)}"""

LATEST_REVIEW_PER_KEY = """
SELECT concat(reviewer_id, '_', asin) AS review_key,
    count(*) OVER (PARTITION BY review_key) AS review_count, review_no, category, overall
FROM reviews
QUALIFY row_number() OVER (
    PARTITION BY review_key ORDER BY unix_review_time DESC NULLS LAST, review_no DESC) = 1"""

SLICE_REVIEWS = """
SELECT review_no, if(row_index < 10, 'preview', 'replay') AS slice_name, row_index, reviewer_id,
    asin, category, review_text
FROM (SELECT *, row_number() OVER (ORDER BY review_no) - 1 AS row_index FROM reviews)
WHERE row_index < 10 OR row_index BETWEEN 1000 AND 10000"""

SAMPLE_REVIEWS = f"""
SELECT review_no, category, review_text FROM reviews WHERE {random_draw_sql('review_no', 'sample')} < 0.05"""

SPLIT_REVIEWS = f"""
SELECT review_no, category,
    CASE WHEN draw < 0.7 THEN 'train' WHEN draw < 0.85 THEN 'validation' ELSE 'test' END
        AS split_name
FROM (SELECT *, {random_draw_sql('review_no', 'split_name')} AS draw FROM reviews)"""
