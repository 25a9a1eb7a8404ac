"""Tests for ensembling the scores delivered by other models."""

import re
from datetime import datetime

import pytest

from gridwear.operators import ensemble
from gridwear.sources.scratch import materialize

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
_MAX_JIT_METHOD_BYTES = 8000
_RUNS_SCHEMA = (
    "asset_id string, model_name string, scored_at timestamp_ntz, "
    "pof_12m double, pof_36m double, pof_60m double"
)


def test_ensemble_uses_one_shuffle_and_stays_within_jit_method_limit(
    spark, frame, capsys
):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 2, 1)
    runs = [
        ("A", "cox", earlier, 0.9, 0.5, None),
        (" a", "cox", later, 0.1, 7.0, None),
        ("a", "cox", later, 0.2, None, None),
        ("a", "boost_a", earlier, 0.3, None, None),
        ("a", "boost_b", earlier, 0.5, None, None),
    ]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ensemble_df = ensemble.build_hazard_ensemble(
            ensemble.get_latest_scores(
                materialize(frame(_RUNS_SCHEMA, runs)), ensemble.HORIZON_MONTHS
            )
        )
        ensemble_df.explain()
        plan = capsys.readouterr().out
        ensemble_df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        (row,) = ensemble_df.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert row[1:4] == pytest.approx((1 - 0.8**0.1 * 0.6**0.5, 1 - 0.5**0.1, None))
    assert plan.count("Exchange") == 1
    assert max(map(int, method_sizes)) <= _MAX_JIT_METHOD_BYTES
