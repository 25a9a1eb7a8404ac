"""Tests for physical plan properties that the jobs rely on at scale."""

import pickle
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from gridwear.operators import chronic, cleaning, consequence, ordering, quantiles
from gridwear.queries import data, evaluation, streams
from gridwear.sources import inputs
from gridwear.streaming import alerts, intake


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_unused_columns_are_pruned(spark, small_dir, capsys):
    plan = capture_plan(data.load_fleet(spark, small_dir, ["brand"]).rollup, capsys)
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "brand" in read_schemas
    assert not re.search("cause|latitude|voltage_text", read_schemas)


def test_cleaning_uses_no_python_udfs_or_shuffles(spark, small_dir, capsys):
    plan = capture_plan(
        cleaning.parse_faults(data.raw_faults(spark, small_dir)), capsys
    )
    assert not re.search("Python|Exchange", plan)
    events_plan = capture_plan(data.load_fault_log(spark, small_dir).events, capsys)
    assert "IsNull(rejected_by)" in events_plan and "Exchange" not in events_plan


def test_filtering_reports_does_not_repeat_parsing(spark, small_dir, capsys):
    plan = capture_plan(
        intake.filter_accepted_reports(data.raw_faults(spark, small_dir)), capsys
    )
    assert plan.count("regexp_replace(started_at") == 1


def test_scores_are_aggregated_without_sorting(spark, small_dir, capsys):
    plan = capture_plan(data.scores(spark, small_dir, [12]), capsys)
    assert "Sort" not in plan and "pof_60m" not in plan


def test_ranked_rows_are_not_reshuffled(spark, capsys):
    ranked = ordering.with_rank(
        spark.range(99).selectExpr("id", "id % 3 AS k"), "n", ["id"], ["k"]
    )
    assert not re.search("hashpartitioning|Sort|Window", capture_plan(ranked, capsys))


def test_top_n_applies_limit_before_shuffle(spark, small_dir, capsys):
    reports = intake.filter_accepted_reports(data.raw_faults(spark, small_dir))
    assert "TakeOrderedAndProject" in capture_plan(
        ordering.top_n(reports, 5, "n", ["row_no"]), capsys
    )


def test_reports_are_pruned_before_shuffle_to_stateful_operator(
    spark, small_dir, capsys
):
    reports = inputs.read_fault_stream(spark, data.path(small_dir, data.FAULTS))
    plan = capture_plan(
        alerts.detect_alert_changes(intake.filter_accepted_reports(reports)), capsys
    )
    assert plan.index("WithState") < plan.index("Exchange") < plan.index("MapInArrow")


def test_rolling_counts_are_not_reshuffled_after_block_partitioning(
    spark, small_dir, capsys
):
    plan = capture_plan(
        chronic.run_rolling_rate_test(data.load_fault_log(spark, small_dir).events),
        capsys,
    )
    assert not re.search("hashpartitioning|rangepartitioning", plan)
    assert "EqualTo(_closing,true)" in plan


@pytest.mark.parametrize("types", [3, quantiles.MAX_DRIVER_GROUPS + 20])
def test_repair_times_use_one_scan_and_join_only_for_many_types(
    spark, capsys, monkeypatch, types
):
    scans, original_fetch = [], quantiles._fetched
    monkeypatch.setattr(
        quantiles, "_fetched", lambda df: scans.append(df) or original_fetch(df)
    )
    events = spark.range(3 * types).selectExpr(
        f"string(id % {types}) AS asset_type", "double(id) AS outage_minutes"
    )
    master = spark.range(types + 1).selectExpr(
        "id AS asset_id",
        "string(id) AS asset_type",
        "1 AS customers",
        "0 AS urban_mv",
        "'1 kV' AS voltage_text",
    )
    factors = consequence.compute_consequence_factors(
        master, consequence.compute_median_repair_times(events)
    )
    repair_minutes = dict(factors.select("asset_id", "repair_minutes").collect())
    assert repair_minutes == {i: i + types for i in range(types)} | {
        types: (3 * types - 1) / 2
    }
    assert len(scans) == 1
    assert ("Join" in capture_plan(factors, capsys)) == (
        types > quantiles.MAX_DRIVER_GROUPS
    )


@pytest.mark.parametrize(
    "query", [evaluation.importance_comparison, streams.stream_chronic_alerts]
)
def test_tasks_unpickle_without_package_installed(spark, small_dir, monkeypatch, query):
    payloads, original_dumps = [], cloudpickle.dumps

    def spy_dumps(*args):
        payloads.append(pickled := original_dumps(*args))
        return pickled

    monkeypatch.setattr(cloudpickle, "dumps", spy_dumps)
    query(spark, small_dir)
    executor_script = (
        "import pickle, sys; sys.modules['gridwear'] = None; "
        "assert list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    )
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=pickle.dumps(payloads),
        check=True,
    )
