"""Run the corpus operator tests with the same Spark settings as the corpus jobs."""

import pytest

from starsift.llm.settings import CORPUS_SETTINGS, apply_settings


@pytest.fixture(scope="module", autouse=True)
def corpus_settings(spark):
    apply_settings(spark)
    yield
    for name in CORPUS_SETTINGS:
        spark.conf.unset(name)
