"""Tests for the partitioning of training data, which the solver scans hundreds of times."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from starsift.plans.streams import stream_category_predictions
from tests.support import at_minute, rows_of, stages_run, write_tables

ROWS = [
    (
        "ab"[n % 2],
        Vectors.sparse(6, {n % 2 + 2 * k: 1 + n / 50 for k in range(1 + n % 3)}),
    )
    for n in range(120)
]


@pytest.fixture
def many_files(configure):
    """Configure Spark to write even small tables as multiple files."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.minPartitionNum", "8")


@pytest.fixture
def vectors(spark, many_files):
    return spark.createDataFrame(ROWS, ["category", "features"]).coalesce(1)


def solver_stages(stages):
    loss_stages = [stage for stage in stages if "RDDLossFunction" in stage.name()]
    assert loss_stages
    return loss_stages


def assert_light_solver_passes(stages):
    metrics = {
        (stage.numTasks(), stage.shuffleWriteBytes()) for stage in solver_stages(stages)
    }
    assert metrics == {(1, 0)}


@pytest.fixture
def tables_dir(tmp_path, many_files):
    # Synthetic reviews and one synthetic upload.
    examples = [*6 * [("apple pear", "fruit"), ("sky rain", "weather")], ("rain", None)]
    reviews = [
        (n, "r", "p", "", [], text, 5.0, "", 0, "", category)
        for n, (text, category) in enumerate(examples)
    ]
    uploads = [
        (1, "new.json", at_minute(0), '{"reviewText": "pear", "category": "weather"}')
    ]
    tables = {
        "reviews": reviews,
        "review_uploads": uploads,
        "stopword_lines": [("the",)],
    }
    write_tables(tmp_path, tables)
    return str(tmp_path)


def test_stream_model_trains_in_single_task_stages_without_shuffle(spark, tables_dir):
    with stages_run(spark) as stages:
        predictions_df = stream_category_predictions(spark, tables_dir)
    assert [row[1:] for row in rows_of(predictions_df)] == [("weather", "fruit")]
    assert_light_solver_passes(stages)
