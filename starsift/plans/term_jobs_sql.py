"""The results of :mod:`starsift.plans.term_jobs`, stated in DuckDB SQL."""

from starsift.plans.shared_sql import (
    DUMP_REVIEWS,
    occurrence_scores_sql,
    top_terms_sql,
    chi_square_sql,
    tokenize_sql,
)
from starsift.plans.terms_sql import MERGED_DICTIONARY, TOP_TERMS, build_term_counts_sql

_DUMP_DOCUMENTS = tokenize_sql(DUMP_REVIEWS)
_DUMP_TOP_TERMS = top_terms_sql(chi_square_sql(_DUMP_DOCUMENTS))
_TERM_SCORES = "string_agg(printf('%s:%.4f', term, chi2), ' ' ORDER BY term_rank)"

TERM_REPORT_JOB = f"""
WITH listed AS {_DUMP_TOP_TERMS},
lines AS (
    SELECT category, category || chr(9) || {_TERM_SCORES} AS line FROM listed GROUP BY category
    UNION ALL SELECT NULL, coalesce(string_agg(DISTINCT term, ' ' ORDER BY term), '') FROM listed)
SELECT row_number() OVER (ORDER BY category NULLS LAST) AS line_no, line FROM lines"""

CORPUS_COUNTS_JOB = build_term_counts_sql(_DUMP_DOCUMENTS)

SCORE_COUNT_FILES_JOB = f"""
SELECT category, count(*)::INT AS term_count, {_TERM_SCORES} AS term_scores
FROM ({TOP_TERMS}) GROUP BY category"""

TOKENIZE_DUMP_JOB = f"""
SELECT concat(reviewer_id, '_', asin) AS review_key, category,
    coalesce(array_to_string(tokens, ' '), '') AS tokens
FROM {_DUMP_DOCUMENTS}"""

RESUMABLE_TERM_SCORING_JOB = f"""
SELECT 'top' AS section, category, term, term_rank, chi2 FROM {_DUMP_TOP_TERMS}
UNION ALL
SELECT DISTINCT 'dictionary', 'MERGED_DICT', unnest(tokens), NULL, NULL FROM {_DUMP_DOCUMENTS}"""

OCCURRENCE_REPORT_JOB = f"""
WITH listed AS {top_terms_sql(occurrence_scores_sql(DUMP_REVIEWS), score='score')}
SELECT concat_ws(chr(9), category, term_rank, term, printf('%.6f', score)) AS line FROM listed
UNION ALL SELECT DISTINCT 'DICT' || chr(9) || term FROM listed"""

READ_TERM_REPORT = f"""
SELECT 'score' AS section, category, term, term_rank AS term_no,
    printf('%.4f', chi2)::DOUBLE AS score
FROM ({TOP_TERMS})
UNION ALL SELECT 'dictionary', '*', term, term_no, NULL FROM ({MERGED_DICTIONARY})"""

_ALL_REVIEWS = f"""(
    SELECT category, review_text FROM reviews
    UNION ALL SELECT category, review_text FROM {DUMP_REVIEWS})"""

MERGE_TERM_COUNTS = build_term_counts_sql(tokenize_sql(_ALL_REVIEWS))
