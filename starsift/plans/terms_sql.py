"""The exact results of :mod:`starsift.plans.terms`, stated in DuckDB SQL."""

from starsift.plans.ingestion_sql import SAMPLE_REVIEWS
from starsift.plans.shared_sql import (
    NO_STOPWORDS,
    REVIEWS,
    STOPWORDS,
    VERSION_WORDS,
    lemmas,
    occurrence_scores_sql,
    top_terms_sql,
    chi_square_sql,
    tokenize_sql,
)

_DOCUMENTS = tokenize_sql(REVIEWS)
_SCORES = chi_square_sql(_DOCUMENTS)

REVIEW_TOKENS = f"""
SELECT review_no, coalesce(array_to_string(tokens, ' '), '') AS tokens,
    len(tokens)::INT AS token_count
FROM {_DOCUMENTS}"""


def build_term_counts_sql(documents: str) -> str:
    """Build a query that unions the total, per-category, per-term and per-pair review counts."""
    return f"""
    WITH counted AS (SELECT category, tokens FROM {documents}),
    pairs AS (SELECT category, unnest(list_distinct(tokens)) AS term FROM counted)
    SELECT 'total' AS kind, '*' AS category, '*' AS term, count(*) AS review_count FROM counted
    UNION ALL SELECT 'category', category, '*', count(*) FROM counted GROUP BY category
    UNION ALL SELECT 'term', '*', term, count(*) FROM pairs GROUP BY term
    UNION ALL SELECT 'pair', category, term, count(*) FROM pairs GROUP BY category, term"""


CORPUS_COUNTS = build_term_counts_sql(_DOCUMENTS)

CHI_SQUARE_SCORES = f"SELECT * EXCLUDE (corpus) FROM {_SCORES}"

TOP_TERMS = f"SELECT category, term, term_rank, chi2 FROM {top_terms_sql(_SCORES)}"

TOP_TERMS_IN_CATEGORY = f"""
SELECT term, term_rank, chi2 FROM ({TOP_TERMS})
WHERE category = 'Yard_and_Orchard' AND term_rank <= 10"""

MERGED_DICTIONARY = f"""
SELECT term, (row_number() OVER (ORDER BY term))::INT AS term_no, count(*)::INT AS category_count,
    max(chi2) AS best_chi2
FROM ({TOP_TERMS}) GROUP BY term"""

FULL_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) AS term_no, count(DISTINCT id) AS review_count,
    count(*) AS occurrences
FROM (SELECT id, unnest(tokens) AS term FROM {_DOCUMENTS}) GROUP BY term"""

OCCURRENCE_CHI_SQUARE = f"SELECT * FROM {occurrence_scores_sql(REVIEWS)}"

_BY_LANGUAGE = "(SELECT lang AS category, text AS review_text FROM documents)"

DOCUMENT_TOP_TERMS = f"""
SELECT category, term, term_rank, chi2
FROM {top_terms_sql(chi_square_sql(tokenize_sql(_BY_LANGUAGE, NO_STOPWORDS)))}"""

TOP_LEMMAS = f"""
WITH tokens AS (SELECT id, unnest(tokens) AS token FROM {_DOCUMENTS}),
lemmatized AS (
    SELECT coalesce(category, '') AS category, tokens FROM {REVIEWS} LEFT JOIN (
        SELECT id, list(lemma) AS tokens FROM tokens JOIN {lemmas('tokens')} USING (token)
        GROUP BY id) USING (id))
SELECT category, term AS lemma, term_rank, chi2 FROM {top_terms_sql(chi_square_sql('lemmatized'))}"""

SAMPLED_TOP_TERMS = f"""
SELECT category, term, term_rank, a AS sample_count, chi2
FROM {top_terms_sql(chi_square_sql(tokenize_sql(f'({SAMPLE_REVIEWS})')))}"""

STOPWORD_CANDIDATES = f"""
SELECT term, (row_number() OVER (ORDER BY max(chi2), term DESC))::INT AS term_rank,
    sum(a)::BIGINT AS review_count, max(chi2) AS best_chi2
FROM {_SCORES} GROUP BY term HAVING sum(a) * 100 >= (SELECT count(*) FROM reviews)
QUALIFY term_rank <= 75"""

_LATEST_STOPWORDS = f"""(
    SELECT word FROM {VERSION_WORDS} WHERE version_id = (
        SELECT version_id FROM stopword_versions ORDER BY uploaded_at DESC, version_id DESC LIMIT 1)
    UNION ALL SELECT word FROM {STOPWORDS} WHERE NOT EXISTS (SELECT * FROM stopword_versions))"""

STOPWORD_CHANGE_IMPACT = f"""
WITH old_lists AS (SELECT category, term, term_rank AS old_rank FROM ({TOP_TERMS})),
new_lists AS (
    SELECT category, term, term_rank AS new_rank
    FROM {top_terms_sql(chi_square_sql(tokenize_sql(REVIEWS, _LATEST_STOPWORDS)))})
SELECT category, term, old_rank, new_rank,
    CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END
        AS movement
FROM old_lists FULL JOIN new_lists USING (category, term)"""

DICTIONARY_COVERAGE = f"""
WITH listed AS ({TOP_TERMS}), counted AS (SELECT id, category, tokens FROM {_DOCUMENTS}),
reached AS (
    SELECT id, bool_or(used.category = listed.category) AS is_own
    FROM (SELECT id, category, unnest(tokens) AS term FROM counted) used JOIN listed USING (term)
    GROUP BY id)
SELECT category, count(*) AS review_count, count(*) FILTER (is_own) AS own_count,
    count(is_own) AS dictionary_count, count(*) FILTER (len(tokens) = 0) AS termless_count
FROM counted LEFT JOIN reached USING (id) GROUP BY category"""
