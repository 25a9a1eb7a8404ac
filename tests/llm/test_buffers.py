"""Test that buffer defaults are applied without overriding existing session config."""

import pytest

from gridwear.llm.buffers import DEFAULTS, apply_buffer_defaults
from gridwear.llm.tables import stored

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


@pytest.fixture
def session(spark):
    """Yield the Spark session, unsetting the buffer config before and after each test."""

    def unset_buffer_config():
        for key in (*DEFAULTS, f"spark.hadoop.{VECTORED_READS}"):
            spark.conf.unset(key)

    unset_buffer_config()
    yield spark
    unset_buffer_config()


def test_applies_defaults_to_unconfigured_session(session):
    stored(session.range(1))
    assert {key: session.conf.get(key) for key in DEFAULTS} == DEFAULTS


@pytest.mark.parametrize("name", [VECTORED_READS, f"spark.hadoop.{VECTORED_READS}"])
def test_preserves_existing_session_config(session, name):
    session.conf.set(name, "true")
    apply_buffer_defaults(session)
    assert session.conf.get(VECTORED_READS, "true") == "true"
