"""Recommended Spark settings for the corpus operators, which never modify a session themselves."""

from __future__ import annotations

from pyspark.sql import SparkSession

CORPUS_SETTINGS = {
    # Cap Arrow batch size: the default is 10,000 texts, and a task holds several copies of them.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    # Shuffle files are as large as the corpus, so clean them up as soon as their query finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def apply_settings(spark: SparkSession) -> None:
    """Apply any ``CORPUS_SETTINGS`` not already set on the session. Call at the start of a job.

    These settings limit memory and disk usage and do not affect results.
    """
    for key, value in CORPUS_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
