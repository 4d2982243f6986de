"""Predict the category of incoming reviews with a saved classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.filesystem import join_path
from starsift.ml.text_classifier import TextClassifier
from starsift.operators.uploads import good_uploads
from starsift.sources.change_log import Batch, ChangeLog
from starsift.sources.inbox import Inbox
from starsift.sources.result_stores import review_table
from starsift.streaming.service import Service


def prediction_table(spark: SparkSession, output_folder: str) -> ChangeLog:
    """Return the table of each review's declared and predicted category."""
    columns = "category string, predicted_category string"
    return review_table(spark, join_path(output_folder, "predictions"), columns)


def prediction_service(
    spark: SparkSession,
    inbox: Inbox,
    model_path: str,
    output_folder: str,
    checkpoint_folder: str,
) -> Service:
    """Build the service that maintains the :func:`prediction_table`. It never updates the model."""
    classifier = TextClassifier.load(spark, model_path)
    table = prediction_table(spark, output_folder)

    def predict_batch(uploads: DataFrame, batch: Batch) -> None:
        predictions = classifier.predict(
            good_uploads(uploads, "category", "review_text")
        )
        table.write(
            predictions.withColumnRenamed("prediction", "predicted_category"), batch
        )

    return Service(inbox, predict_batch, checkpoint_folder)
