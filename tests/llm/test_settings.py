"""Tests that only top-level jobs modify the session config and that user settings are preserved."""

from pyspark.sql.conf import RuntimeConfig

from starsift.llm.batches import select_id_and_bytes
from starsift.llm.quality import compute_quality_metrics
from starsift.llm.settings import CORPUS_SETTINGS, apply_settings
from starsift.llm.tallies import BlockStore
from tests.llm.corpus import documents


def test_operators_do_not_modify_session_config(spark, monkeypatch):
    for key in CORPUS_SETTINGS:
        spark.conf.unset(key)
    changed_keys = []
    docs = documents(spark, [(1, "some text")])
    monkeypatch.setattr(
        RuntimeConfig, "set", lambda _conf, key, _value: changed_keys.append(key)
    )
    assert (
        compute_quality_metrics(docs).count()
        == BlockStore.store(select_id_and_bytes(docs), "text").table.count()
        == 1
    )
    assert changed_keys == []


def test_apply_settings_sets_only_missing_keys(spark, configure):
    unset_key, user_key = CORPUS_SETTINGS
    spark.conf.unset(unset_key)
    configure(user_key, "false")
    apply_settings(spark)
    assert (spark.conf.get(unset_key), spark.conf.get(user_key)) == (
        CORPUS_SETTINGS[unset_key],
        "false",
    )
