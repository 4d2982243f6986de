"""The exact results of :mod:`starsift.plans.sentiment`, stated in DuckDB SQL."""

from starsift.plans.shared_sql import (
    LABEL_OF_STARS,
    REVIEWS,
    top_terms_sql,
    chi_square_sql,
    sentiment_scores_sql,
    tokenize_sql,
    valences,
)

SENTIMENT_WORD_VALENCES = f"""
SELECT id AS review_no, word_no, word, base_valence, valence FROM {valences(REVIEWS)}
WHERE base_valence <> 0"""

SENTIMENT_SCORES = f"""
SELECT review_no, sentiment, compound, negative_share, neutral_share, positive_share
FROM {sentiment_scores_sql(REVIEWS)}"""

SENTIMENT_RATING_F1 = f"""
WITH rated AS (
    SELECT {LABEL_OF_STARS} AS truth, sentiment FROM {sentiment_scores_sql(REVIEWS)}
    WHERE overall BETWEEN 1 AND 5),
counts AS (
    SELECT label, (SELECT count(*) FROM rated WHERE truth = label) AS true_count,
        (SELECT count(*) FROM rated WHERE sentiment = label) AS predicted_count,
        (SELECT count(*) FROM rated WHERE truth = label AND sentiment = label) AS correct_count
    FROM unnest(['positive', 'neutral', 'negative']) AS names(label)),
scores AS (
    SELECT *, coalesce(2 * correct_count / nullif(true_count + predicted_count, 0), 0) AS f1
    FROM counts)
SELECT *, coalesce(sum(f1 * true_count) OVER () / nullif(sum(true_count) OVER (), 0), 0)
    AS weighted_f1
FROM scores"""

PRODUCT_SENTIMENT_SUMMARY = f"""
SELECT asin, count(*) AS review_count, count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count,
    avg(overall) FILTER (overall BETWEEN 1 AND 5) AS mean_overall, min(compound) AS lowest_compound,
    first(review_no ORDER BY compound, review_no) AS lowest_review_no
FROM {sentiment_scores_sql(REVIEWS)} WHERE asin IS NOT NULL GROUP BY asin"""

_BY_SENTIMENT = f"""(
    SELECT coalesce(category, '') AS product_category, sentiment AS category, review_text
    FROM {sentiment_scores_sql(REVIEWS)})"""

TOP_TERMS_BY_SENTIMENT = f"""
SELECT corpus AS category, listed.category AS sentiment, term, term_rank, chi2
FROM {top_terms_sql(chi_square_sql(tokenize_sql(_BY_SENTIMENT), 'product_category'), 'corpus, category')} listed"""
