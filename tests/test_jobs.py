"""End-to-end tests of job outputs, idempotency and behaviour on failure."""

import logging
import os
import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, month
from gridwear.errors import MissingTableError, InsufficientHistoryError
from gridwear.plans import (
    intake,
    modelling,
    preparation,
    refresh,
    tables,
)
from gridwear.plans.fleet import Fleet
from gridwear.queries import data
from gridwear.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, run_reference_query


def make_failing_stub(error: Exception):
    def fail(*_args, **_kwargs):
        raise error

    return fail


def read_stage_statuses(warehouse: Warehouse) -> list[str]:
    return [row.status for row in sorted(warehouse.read(tables.STAGE_LOG).collect())]


def test_insufficient_history_fails_preparation_before_any_write(
    spark, small_dir, warehouse
):
    one_year_df = data.raw_faults(spark, small_dir).filter(
        col("started_at").contains("2024")
    )
    with pytest.raises(InsufficientHistoryError):
        preparation.prepare_data(
            warehouse, Fleet(one_year_df, data.raw_register(spark, small_dir), ())
        )
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    "stage",
    [
        modelling.build_features,
        modelling.fit_ensemble,
    ],
)
def test_stage_fails_when_input_tables_are_missing(warehouse, stage):
    with pytest.raises(MissingTableError):
        stage(warehouse)


def test_reloading_extracts_adds_no_duplicates(spark, rough_dir, warehouse):
    lines = spark.read.parquet(data.path(rough_dir, data.EXTRACT_LINES))
    intake.load_extracts(warehouse, lines.filter("file_id >= 9000"), "faults")
    result_df = intake.load_extracts(warehouse, lines, "faults")
    loaded_df = result_df.filter("status = 'loaded'").drop("status")
    assert_same_rows(warehouse.read("extracts/faults").toArrow(), loaded_df.toArrow())
    quarantine_df = warehouse.read("extracts/faults_quarantine")
    matched_df = quarantine_df.join(lines, ["file_id", "line_no", "line_text"])
    assert matched_df.count() == result_df.count() - loaded_df.count()


def test_applying_scoring_runs_is_idempotent_and_order_independent(
    spark, rough_dir, warehouse
):
    runs = data.read_scoring_runs(spark, rough_dir)
    is_recent = month("scored_at") == 12
    for batch_filter in (is_recent, ~is_recent, is_recent):
        stored_df = intake.apply_scoring_runs(warehouse, runs.filter(batch_filter))
    assert_same_rows(
        stored_df.toArrow(), run_reference_query("current_model_scores", rough_dir)
    )


def test_changes_are_persisted_when_state_write_fails(
    spark, small_dir, warehouse, monkeypatch
):
    raw_dfs = data.raw_faults(spark, small_dir), data.raw_register(spark, small_dir)
    original_write = warehouse.write

    def fail_on_state_write(name, *args):
        if name == refresh.CHRONIC_STATE:
            raise OSError("stopped")
        return original_write(name, *args)

    monkeypatch.setattr(warehouse, "write", fail_on_state_write)
    with pytest.raises(OSError):
        refresh.merge_delivery(warehouse, *raw_dfs)
    assert warehouse.read(refresh.CHRONIC_CHANGES).first().change_kind == "inserted"


def test_diff_states_marks_removed_asset_as_deleted(frame):
    old_df = frame(
        "asset_id string, chronic_level string", [("gone", "ORTA"), ("blank", None)]
    )
    assert sorted(
        refresh.diff_states(old_df, old_df.filter("asset_id = 'blank'")).collect()
    ) == [
        ("blank", "unchanged", None, None),
        ("gone", "deleted", "ORTA", None),
    ]
