"""Review sentiment scoring and analysis by product, category and term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.functions.sentiment import LABELS, is_rating, rating_label
from starsift.functions.text import null_to_empty
from starsift.ml.evaluation import scorecard
from starsift.operators.moderation import Moderator
from starsift.operators.sentiment import SCORE_COLUMNS
from starsift.operators.sketches import estimate_percentiles
from starsift.operators.summaries import summarize_products
from starsift.operators.term_counts import as_documents, count_terms_in_one_pass
from starsift.operators.term_scores import rank_terms
from starsift.sources.tables import Tables


def _scored_reviews(tables: Tables) -> DataFrame:
    reviews = tables.texts("reviews").withColumn("category", null_to_empty("category"))
    return Moderator(tables.word_lists()).score_sentiment(reviews)


def sentiment_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base and context-adjusted valence of each review's sentiment-bearing words."""
    tables = Tables(spark, data_dir)
    words = Moderator(tables.word_lists()).explain_sentiment(tables.texts("reviews"))
    return words.select("review_no", "word_no", "word", "base_valence", "valence")


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment label, compound score and negative/neutral/positive shares."""
    return _scored_reviews(Tables(spark, data_dir)).select("review_no", *SCORE_COLUMNS)


def sentiment_rating_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 scores for the sentiment labels, using star ratings as ground truth."""
    rating = col("overall")
    predictions = (
        _scored_reviews(Tables(spark, data_dir))
        .where(is_rating(rating))
        .select(
            rating_label(rating).alias("truth"), col("sentiment").alias("prediction")
        )
    )
    labels = spark.tvf.explode(lit(list(LABELS)))
    metrics = scorecard(predictions, labels).withColumnRenamed("class", "label")
    return metrics.drop("class_precision", "class_recall")


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's text sentiment, mean star rating and most negative review."""
    return summarize_products(_scored_reviews(Tables(spark, data_dir)))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms by chi-square for each sentiment label within each category."""
    tables = Tables(spark, data_dir)
    scored = _scored_reviews(tables).withColumnRenamed("category", "corpus")
    documents = as_documents(scored, category="sentiment")
    counts = count_terms_in_one_pass(documents, tables.stopwords(), within=["corpus"])
    return rank_terms(counts).toDF("category", "sentiment", "term", "term_rank", "chi2")


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate compound score percentiles per category to help evaluate the label thresholds."""
    return estimate_percentiles(_scored_reviews(Tables(spark, data_dir)), "compound")
