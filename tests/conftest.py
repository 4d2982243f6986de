"""Fixtures for the shared Spark session and the test data folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.operators.wordlists import WordLists
from starsift.session import build_session
from starsift.sources.wordlist_files import read_word_lists
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "starsift-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour offset with daylight saving time exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark setting for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(medium_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(medium_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def lists_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a folder of small synthetic word lists."""
    folder = tmp_path_factory.mktemp("lists")
    files = {
        "stopwords.txt": "the\r\n  book\n\nthe\ni\nin\nThis\n",
        "nouns.txt": "  1 a header\nbook n 1\nleaf\nleave\ndarn\nbox\nman\nglass\nglasses\n",
        "noun_exceptions.txt": "leaves leaf leave\n\nmice mouse\n",
        "profanity.txt": "Darn\ndog gone\nf***\n@!\n\\\n",
        "valences.tsv": (
            "good\t0.1\ngood\t1.9\t0.9\t[2, 1]\nbad\t-2.5\nlove\t3.2\r\nterrible\t-2.1\n"
            "awful\t-2.0\nawesome\t3.1\ndarn\t-2.5\n:)\t2.0\nvery\t1.0\nnot\t-0.2\n"
        ),
        "modifiers.tsv": "very\tbooster\nabsolutely\tbooster\nbarely\tdampener\nnot\tnegation\n",
    }
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture(scope="session")
def lists(spark: SparkSession, lists_dir: str) -> WordLists:
    return read_word_lists(spark, lists_dir)
