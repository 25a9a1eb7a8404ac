"""Tests for DataFrame operators and their options, using hand-computed boundary cases."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridwear.models.design import encode
from gridwear.models.lifetimes import kaplan_meier
from gridwear.operators import (
    assets,
    categories,
    chronic,
    cleaning,
    ensemble,
    histograms,
    history,
    imputation,
    localization,
    outside_risk,
    risk,
    validation,
)
from gridwear.plans.fleet import Fleet
from gridwear.queries import intake
from gridwear.queries import risk as risk_queries
from gridwear.sources import schemas
from tests.compare import run_reference_query
from tests.rough_data import make_fault

START = datetime(2024, 5, 1, 12)


@pytest.fixture
def fleet_of(frame):
    def make_df(schema, rows):
        numbered = [row | {"row_no": index} for index, row in enumerate(rows)]
        return frame(
            schemas.to_ddl(schema),
            [[row.get(name) for name in schema] for row in numbered],
        )

    def make_fleet(faults, register=()):
        return Fleet(
            make_df(schemas.RAW_FAULTS, faults),
            make_df(schemas.RAW_REGISTER, register),
            (),
        )

    return make_fleet


@pytest.mark.parametrize(
    ("durations", "units"),
    [
        ([60_000, 120_000, 5], 60_000),
        ([10_000], 1),
        ([1, 19_999], 1),
        ([2, 19_999], 60_000),
        ([], 1),
    ],
)
def test_duration_unit_is_inferred_from_exact_median(frame, durations, units):
    rows = [("a", float(value)) for value in durations] + [(None, 1e9), ("a", None)]
    assert (
        cleaning.infer_units_per_minute(
            frame("asset_id string, duration_raw double", rows)
        )
        == units
    )


def test_any_longer_fault_is_an_outlier_when_mad_is_zero(fleet_of):
    faults = [make_fault("a", START, m, duration_raw=str(m)) for m in (10, 10, 10, 11)]
    (outlier,) = fleet_of(faults).screen.outliers().collect()
    assert (outlier.outage_minutes, outlier.median_minutes) == pytest.approx((11, 10))


def test_fault_gaps_are_floored_before_averaging(frame):
    starts = [("a", START + timedelta(hours=hours)) for hours in (96, 0, 36)]
    gaps = history.compute_mean_fault_gaps(
        frame("asset_id string, started_at timestamp_ntz", starts), ["asset_id"]
    )
    assert gaps.first().mtbf_days == 1.5


def test_future_faults_do_not_leak_into_snapshot_features(frame):
    master = frame(
        "asset_id string, asset_type string, installed_at timestamp_ntz",
        [("a", "Hat", datetime(2020, 1, 1))],
    )
    past_starts = [datetime(2021, 1, 1), datetime(2021, 1, 11, 5), datetime(2022, 1, 1)]

    def build_snapshot(starts):
        events = frame(
            "asset_id string, started_at timestamp_ntz", [("a", s) for s in starts]
        )
        return history.build_point_in_time_snapshots(
            master, events, [date(2022, 1, 1)]
        ).first()

    before = build_snapshot(past_starts)
    after = build_snapshot([*past_starts, datetime(2022, 1, 1, 0, 0, 1)])
    assert before[:-1] == after[:-1]
    assert (before.past_faults, before.label, after.label) == (3, 0, 1)


def test_age_at_last_fault_and_quiet_rate_options(fleet_of):
    faults = [make_fault("old", START - timedelta(days=900)), make_fault("new", START)]
    fleet = fleet_of(faults, [{"asset_id": "quiet", "installed_at": "1.1.2010"}])
    master = assets.build_asset_master(
        fleet.rollup, fleet.log_end, age_at_last_fault=False
    )
    assert master.select("age_days").distinct().count() == 1
    chronic_df = chronic.build_chronic_master(
        master, fleet.events, fleet.as_of, quiet_rate=0.2
    )
    fault_probs = dict(chronic_df.select("asset_id", "p_any").collect())
    quiet_prob = 1 - math.exp(-0.2)
    assert fault_probs == pytest.approx(
        {"new": 1 - math.exp(-1), "old": quiet_prob, "quiet": quiet_prob}
    )


def test_categories_below_min_count_are_grouped_as_other(frame):
    df = frame("t string", [("rare",)] * 29 + [("common",)] * 30 + [(None,)])
    counts_df = categories.group_rare_categories(df, "t", 30).groupBy("t").count()
    assert dict(counts_df.collect()) == {"Other": 29, "common": 30, None: 1}


def test_encode_groups_rare_categories_by_frequency_and_drops_constant_columns(frame):
    kinds = ["A"] * 92 + ["b"] * 2 + ["Other"] * 5 + ["rare"] + [None] * 50
    df = frame(
        "kind string, same double, odd double",
        [(k, 1.0, math.inf if k else 5e9) for k in kinds],
    )
    design = encode(df, ["same", "odd"], ["kind"], unsafe=["odd"])
    totals = design.rows.agg(*map(F.sum, design.columns)).first()
    assert dict(zip(design.names, totals)) == {
        "odd": 50e9,
        "kind=Other": 6,
        "kind=b": 2,
    }
    assert design.safe().names == ["kind=Other", "kind=b"]


def test_impute_and_drop_constant_columns(frame):
    df = frame(
        "a double, b double, c int",
        [(1.0, None, 7), (4.0, None, 7), (None, None, None)],
    )
    imputed_df = imputation.impute(df, {"a": "median", "b": "mean", "absent": 1})
    assert imputed_df.select("a", "b", "filled_count").collect() == [
        (1, 0, 1),
        (4, 0, 1),
        (2.5, 0, 2),
    ]
    assert imputation.drop_constant_columns(df).columns == ["a", "b"]


def test_validation_reports_missing_and_constant_columns(frame):
    df = frame("a int, b int", [(1, None), (1, None), (2, None)])
    checks = [
        validation.column_exists("a"),
        validation.accepted_values("absent", ["x"]),
        validation.not_constant("a"),
        validation.not_constant("b"),
        validation.unique("b"),
    ]
    actual = validation.validate(df, checks).select("violations", "passed").collect()
    assert actual == [(0, True), (None, False), (0, True), (1, False), (2, False)]


def test_kaplan_meier(frame):
    rows = [
        ("t", *observation) for observation in [(1, 1), (2, 0), (3, 1), (3, 1), (4, 1)]
    ]
    curve = kaplan_meier(
        frame("t string, duration_days bigint, event int", rows), ["t"]
    )
    assert [row.survival for row in sorted(curve.collect())] == pytest.approx(
        [0.8, 0.8, 0.8 / 3, 0]
    )


def test_blend_hazards_options(frame):
    pof = 1 - math.exp(-0.2)
    df = frame(
        "a_1m double, b_1m double, a_2m double, b_2m double", [(pof, pof, None, pof)]
    )

    def blend(**options):
        return ensemble.blend_hazards(
            df, [1, 2], {"a": 0.5, "b": 0.5}, **options
        ).first()[-2:]

    assert blend() == pytest.approx((0.181269, 0.095163), abs=1e-6)
    assert blend(renormalize=True) == pytest.approx((pof, pof))
    assert blend(monotone=True) == pytest.approx((pof, pof))


@pytest.mark.parametrize(
    ("pofs", "expected"),
    [
        ([0.1, 0.1, None], [(0.2, "Critical"), (0.2, "Critical"), (None, "Low")]),
        ([None, None], [(0, "Unknown"), (0, "Unknown")]),
    ],
)
def test_risk_classes_for_tied_or_null_scores(frame, pofs, expected):
    scored_df = frame("asset_id int, pof_12m double", enumerate(pofs))
    risk_df = risk.build_risk_table(
        scored_df, scored_df.select("asset_id", lit(2.0).alias("cof"))
    )
    assert (
        risk_df.orderBy("asset_id").select("risk_score", "risk_class").collect()
        == expected
    )


def test_equal_health_scores_share_one_bin(frame):
    scores = frame("health_score double", [(70.0,), (70.0,), (None,)])
    assert histograms.build_health_histogram(scores).collect() == [(1, 70, 70, 2, None)]
    assert histograms.build_health_histogram(scores.limit(0)).collect() == []


def test_duplicate_join_keys_in_external_scores_fan_out(frame):
    pof = frame("asset_id string, score double", [("a", 0.5)] * 150)
    cof = frame("asset_id string, score double", [("a", 3.0)] * 150 + [("a", 3.5)])
    band_counts = (
        outside_risk.classify_by_risk_matrix(pof, cof).groupBy("cof_band").count()
    )
    assert dict(band_counts.collect()) == {"High": 22_500, "Critical": 150}


def test_translation_rejects_column_name_collisions(frame):
    df = frame("risk_class string, matrix_class string", [("Low", "unheard of")])
    assert localization.translate_labels(df).collect() == [("Düşük", "unheard of")]
    with pytest.raises(ValueError, match="Risk_Kategorisi"):
        localization.translate_columns(df)


def assert_near_rank(estimate, values, quantile):
    values = np.asarray(values)
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values > estimate + 1e-9).sum() <= (1.001 - quantile) * len(values) + 1


def test_approx_repair_times_are_within_rank_tolerance(spark, rough_dir):
    events = run_reference_query("clean_fault_events", rough_dir).to_pandas()
    actual = risk_queries.approx_repair_time(spark, rough_dir).collect()
    assert len(actual) == events.asset_type.nunique() + 1
    for row in actual:
        group = (
            events
            if row.scope == "all"
            else events[events.asset_type == row.asset_type]
        )
        assert row.faults == len(group)
        assert_near_rank(row.median_minutes, group.outage_minutes, 0.5)


def test_approx_outlier_cutoff_is_within_rank_tolerance(spark, rough_dir):
    faults = (
        run_reference_query("fault_outcomes", rough_dir).to_pandas().dropna(subset="x")
    )
    actual = intake.approx_outlier_cutoff(spark, rough_dir).first()
    assert_near_rank(actual.log_median, faults.x, 0.5)
    assert_near_rank(actual.log_mad, abs(faults.x - actual.log_median), 0.5)
    assert actual.faults == len(faults)
    assert actual.outliers == (faults.outage_minutes > actual.cutoff_minutes).sum() > 0
