"""The results of :mod:`starsift.plans.features`, stated in DuckDB SQL."""

from starsift.plans.shared_sql import DUMP_REVIEWS, REVIEWS, STOPWORDS, pieces
from starsift.plans.terms_sql import MERGED_DICTIONARY


def _term_counts(reviews: str) -> str:
    tokens = pieces("lower(review_text)", r" \t-\r0-9")
    return f"""(
        SELECT id, category, term, count(*)::INT AS tf
        FROM (SELECT id, category, unnest({tokens}) AS term FROM {reviews})
        WHERE term <> '' AND term NOT IN (SELECT lower(word) FROM {STOPWORDS}) GROUP BY ALL)"""


LABEL_INDEX = """
SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS label,
    count(*) AS review_count
FROM reviews WHERE category IS NOT NULL GROUP BY category"""

# The chi-square upper-tail probability is a finite sum. Odd degrees of freedom add an erfc term,
# approximated here with Craig's integral.
_P_VALUE = """if(degrees_of_freedom = 0 OR statistic = 0, 1,
    coalesce(list_sum(list_transform(range(degrees_of_freedom - 2, -1, -2),
        lambda k: exp(k / 2 * ln(statistic / 2) - statistic / 2 - lgamma(k / 2 + 1)))), 0)
    + degrees_of_freedom % 2 * list_avg(list_transform(range(400),
        lambda step: exp(-statistic / 2 / pow(sin((step + 0.5) * pi() / 800), 2)))))"""


def _model_ctes(
    max_terms: int = 20_000, min_reviews: int = 5, selected: int = 2_000
) -> str:
    """Build the CTEs that fit a feature model on the reviews."""
    return f"""
    WITH counts AS {_term_counts(REVIEWS)}, classes AS ({LABEL_INDEX}),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_index,
            sum(tf)::BIGINT AS occurrences, count(*) AS review_count,
            ln(((SELECT count(*) FROM reviews) + 1) / (count(*) + 1)) AS idf
        FROM counts GROUP BY term HAVING count(*) >= {min_reviews}
        QUALIFY term_index < {max_terms}),
    weights AS (SELECT id, category, term, tf, tf * idf AS weight
        FROM counts JOIN vocabulary USING (term)),
    present AS (SELECT term, weight, category, count(*) AS observed FROM weights
        WHERE category IS NOT NULL AND weight <> 0 GROUP BY ALL),
    cells AS (
        SELECT term, weight, category, review_count AS in_category, if(weight = 0,
            review_count - coalesce(sum(observed) OVER (PARTITION BY term, category), 0),
            coalesce(observed, 0)) AS observed
        FROM (SELECT term, weight, unnest((SELECT list(category) FROM classes)) AS category
            FROM (SELECT term, weight FROM present UNION SELECT term, 0 FROM vocabulary))
            JOIN classes USING (category) LEFT JOIN present USING (term, weight, category)),
    expectations AS (
        SELECT *, sum(observed) OVER (PARTITION BY term, weight) * in_category
            / sum(observed) OVER (PARTITION BY term) AS expected
        FROM cells QUALIFY expected > 0),
    tests AS (
        SELECT term, term_index, idf, review_count,
            (greatest(count(DISTINCT weight) - 1, 0) * (count(DISTINCT category) - 1))::INT
                AS degrees_of_freedom,
            if(degrees_of_freedom = 0, 0, sum(pow(observed - expected, 2) / expected)) AS statistic
        FROM vocabulary LEFT JOIN expectations USING (term)
        GROUP BY term, term_index, idf, review_count),
    selection AS (
        SELECT *, row_number() OVER (ORDER BY round({_P_VALUE}, 12), term_index) <= {selected}
            AS is_selected
        FROM tests),
    variances AS (
        SELECT term, term_index, idf,
            (sum(pow(weight - mean, 2)) + (n - count(*)) * mean * mean) / (n - 1) AS weight_variance
        FROM weights JOIN (
            SELECT *, occurrences * idf / n AS mean
            FROM (SELECT *, (SELECT count(*) FROM reviews) AS n FROM vocabulary)) USING (term)
        GROUP BY term, term_index, idf, n, mean)"""


_L2_NORMALIZED_WEIGHT = "weight / sqrt(sum(weight * weight) OVER (PARTITION BY id))"

FEATURE_VOCABULARY = f"{_model_ctes()} SELECT * EXCLUDE (idf) FROM vocabulary"

TF_IDF_WEIGHTS = (
    f"{_model_ctes()} SELECT id AS review_no, term, tf, weight FROM weights"
)

FEATURE_CHI_SQUARE = f"""{_model_ctes()}
SELECT term, term_index, statistic, degrees_of_freedom, is_selected FROM selection"""

VARIANCE_SELECTION = f"""{_model_ctes()}
SELECT term, term_index, weight_variance, weight_variance > 0 AS is_kept FROM variances"""

NORMALIZED_VECTORS = f"""{_model_ctes()}
SELECT id AS review_no, term, label, {_L2_NORMALIZED_WEIGHT} AS weight
FROM weights JOIN selection USING (term) JOIN classes USING (category)
WHERE is_selected AND weight <> 0"""

REUSE_FEATURE_MODEL = f"""{_model_ctes()}
SELECT id AS line_id, term, label, {_L2_NORMALIZED_WEIGHT} AS weight
FROM (SELECT id, term, label, tf * idf AS weight
    FROM {_term_counts(DUMP_REVIEWS)} JOIN variances USING (term) JOIN classes USING (category)
    WHERE weight_variance > 0)"""

FEATURE_MODEL_JOB = f"""{_model_ctes()}
SELECT term, (row_number() OVER (ORDER BY term_index) - 1)::INT AS feature_no, term_index, idf
FROM selection WHERE is_selected"""

ACTIVE_TERMS_JOB = f"""{_model_ctes(max_terms=262_144, min_reviews=1, selected=75)}
SELECT term, (row_number() OVER (ORDER BY term))::INT AS term_no, review_count
FROM selection WHERE is_selected"""

DUMP_ACTIVE_TERMS = f"""{_model_ctes()}
SELECT term, count(*) AS review_count FROM {_term_counts(DUMP_REVIEWS)}
WHERE term IN (SELECT term FROM selection WHERE is_selected) GROUP BY term"""

VOCABULARY_COMPARISON_JOB = f"""
SELECT term, CASE WHEN term_index IS NULL THEN 'report_only'
    WHEN term_no IS NULL THEN 'features_only' ELSE 'both' END AS found_in
FROM ({MERGED_DICTIONARY}) FULL JOIN ({FEATURE_MODEL_JOB}) USING (term)"""
