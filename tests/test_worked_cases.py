"""Operator tests on small synthetic fleets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from gridwear.operators import (
    assets,
    chronic,
    consequence,
    features,
    histograms,
    history,
    observation,
    outside_risk,
    reports,
)
from gridwear.sources import schemas

AS_OF = date(2025, 3, 1)
MIDNIGHT = datetime(2025, 3, 1)
EVENTS_SCHEMA = "asset_id string, started_at timestamp_ntz, cause string, row_no bigint"
REPAIR_SCHEMA = "scope string, asset_type string, median_minutes double"
NAMEPLATES_SCHEMA = "asset_id string, asset_type string, voltage_text string, customers long, urban_mv double"
MASTER_SCHEMA = {
    **dict.fromkeys(
        ("asset_id", "asset_type", "city", "district", "neighborhood"), "string"
    ),
    **dict.fromkeys(("voltage_text", "brand"), "string"),
    **dict.fromkeys(
        ("installed_at", "first_fault_at", "last_fault_at"), "timestamp_ntz"
    ),
    **dict.fromkeys(("age_days", "fault_count", "customers"), "bigint"),
    **dict.fromkeys(("latitude", "longitude", "maintenance_count", "kva"), "double"),
    **dict.fromkeys(schemas.ENVIRONMENT_COLUMNS, "double"),
    "has_failed": "int",
}


def days_ago(days: float) -> datetime:
    return MIDNIGHT - timedelta(days=days)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return [tuple(row) for row in df.sort(*columns).select(*columns).collect()]


@pytest.fixture(scope="module")
def events(frame):
    """Faults for asset "a" at 500, 365, 100, 20 and 0.5 days before MIDNIGHT and 6 hours after."""
    causes = ["UNKNOWN", "WIND", "UNKNOWN", "BIRD", "UNKNOWN", None]
    faults = zip((500, 365, 100, 20, 0.5, -0.25), causes, range(6))
    return frame(
        EVENTS_SCHEMA,
        [("a", days_ago(days), cause, row_no) for days, cause, row_no in faults],
    )


@pytest.fixture(scope="module")
def master(frame):
    failed = {
        "asset_id": "a",
        "installed_at": days_ago(1461),
        "fault_count": 6,
        "has_failed": 1,
    }
    failed |= {
        "first_fault_at": days_ago(500),
        "last_fault_at": days_ago(-0.25),
        "customers": 99,
    }
    failed |= {
        "asset_type": "Hat",
        "urban_mv": 2.0,
        "suburban_lv": 4.0,
        "rural_lv": 5.0,
    }
    healthy = {
        "asset_id": "b",
        "installed_at": days_ago(30_000),
        "fault_count": 0,
        "has_failed": 0,
    }
    healthy |= {"asset_type": "Pano", "customers": -1}
    return frame(
        schemas.to_ddl(MASTER_SCHEMA),
        [tuple(map(asset.get, MASTER_SCHEMA)) for asset in (failed, healthy)],
    )


@pytest.fixture(scope="module")
def risks(frame):
    schema = (
        "asset_id string, asset_type string, chronic_level string, risk_class string, "
        "customers long, pof_12m double, cof double, health_score double, latitude double"
    )
    base_df = frame(
        schema,
        [
            ("a", "Trafo", "KRITIK", "Critical", 1, 0.5, 80.0, 10.0, 38.0),
            ("b", "Hat", "YUKSEK", "Critical", 2, 0.9, 50.0, 20.0, 0.0),
            ("c", "Hat", "ORTA", "Critical", None, 0.8, 50.0, 30.0, None),
            ("d", "Trafo", "KRITIK", "High", 0, 0.3, 60.0, 40.0, 38.0),
            ("e", "Trafo", "NORMAL", "Medium", 9, 0.1, 60.0, 50.0, 38.0),
            ("f", "Pano", "NORMAL", "Low", 9, 0.2, 1.0, None, 38.0),
            ("g", "Pano", "IZLEME", "Medium", 9, 0.15, 30.0, 90.0, 38.0),
        ],
    )
    derived_exprs = (
        "pof_12m * cof AS risk_score",
        "27D AS longitude",
        "'' AS health_class",
    )
    return base_df.selectExpr("*", *derived_exprs)


def test_features(master, events):
    failed, healthy = (
        features.build_feature_table(master, events, AS_OF).sort("asset_id").collect()
    )
    assert (failed.faults_365d, failed.chronic_level) == (5, "KRITIK")
    assert failed.days_since_fault == 0
    assert failed.decayed_index == approx(0.006738 + 0.025991 + 0.367879 + 0.818731 + 1)
    assert (failed.stress, failed.log_customers) == approx((14, math.log(100)))
    assert (failed.season_sin, failed.season_cos) == approx((1, 0))
    assert (healthy.decayed_index, healthy.stress, healthy.log_customers) == (0, 0, 0)
    assert (healthy.chronic_level, healthy.days_since_fault) == ("NORMAL", None)


def test_survival_duration_ends_at_first_fault_and_is_capped(master):
    survival_df = assets.build_survival_base(master, MIDNIGHT)
    actual = collect_sorted_rows(
        survival_df, "asset_id", "duration_days", "event", "capped"
    )
    assert actual == [("a", 961, 1, False), ("b", 21_900, 0, True)]


def test_chronic_master_and_asset_filter(master, events):
    chronic_df = chronic.build_chronic_master(master, events, AS_OF)
    actual = collect_sorted_rows(
        chronic_df, "asset_id", "annual_rate", "dominant_cause", "p_critical", "p_any"
    )
    assert actual[0] == ("a", 1.5, "BIRD", approx(0.734974), approx(0.993262))
    assert actual[1] == ("b", 0, "No Faults", 0, None)
    assert collect_sorted_rows(
        chronic.filter_chronic_assets(chronic_df), "asset_id"
    ) == [("a",)]


def test_fault_trend_and_mtbf(master, events):
    trend = (
        history.fault_trend(master, events, days_ago(-0.25)).sort("asset_id").first()
    )
    assert (trend.last_year, trend.year_before, trend.fault_trend) == (4, 2, 2)
    assert (trend.rate_30d, trend.rate_90d, trend.rate_365d) == approx(
        (3 / 30, 3 / 90, 4 / 365)
    )
    mtbf_df = history.compute_mtbf(master, events, AS_OF)
    actual = collect_sorted_rows(
        mtbf_df, "asset_id", "mtbf_days", "operating_mtbf_days"
    )
    assert actual == [("a", (135 + 265 + 80 + 19 + 0) / 5, 243.5), ("b", None, None)]


def test_rolling_rate_and_short_window_flags(master, events):
    rolling_rows = chronic.run_rolling_rate_test(events).sort("row_no").collect()
    assert [row.faults_in_year for row in rolling_rows] == [1, 2, 2, 3, 4, 4]
    assert (rolling_rows[-1].p_value, rolling_rows[-1].is_chronic) == (
        approx(0.0656425),
        False,
    )
    flags_df = chronic.compute_short_window_flags(master, events, AS_OF)
    assert collect_sorted_rows(flags_df, *flags_df.columns) == [
        ("a", 3, days_ago(-0.25), True, True, True),
        ("b", 0, None, False, False, False),
    ]


def test_cause_history_and_observation_window(events):
    assert history.build_cause_history(events).first() == (
        "a",
        3,
        "UNKNOWN, WIND, BIRD",
    )
    window_df = observation.compute_observation_window(events)
    actual = window_df.first()
    assert (actual.span_days, actual.span_ok, actual.training_cutoff) == (
        500,
        False,
        date(2024, 3, 1),
    )
    values = [row.value for row in observation.build_run_metadata(window_df).collect()]
    assert values == ["2023-10-18", "2025-03-01", "500", "1.37"]


def test_median_repair_times(frame):
    outages = [
        ("Hat", 10.0),
        ("Hat", 30.0),
        ("Trafo", 100.0),
        (None, 40.0),
        (None, 50.0),
    ]
    result_df = consequence.compute_median_repair_times(
        frame("asset_type string, outage_minutes double", outages)
    )
    expected = [
        ("all", "ALL", 5, 40),
        ("type", "Hat", 2, 20),
        ("type", "Trafo", 1, 100),
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("approximate", [False, True])
def test_asset_types_do_not_collide_with_fleet_aggregate(frame, approximate):
    rows = [("", 1.0), (":", 2.0), ("ALL", 9.0)]
    outages_df = frame("asset_type string, outage_minutes double", rows)
    actual = consequence.compute_median_repair_times(
        outages_df, approximate=approximate
    ).collect()
    assert sorted(actual) == [
        ("all", "ALL", 3, 2),
        *(("type", name, 1, minutes) for name, minutes in rows),
    ]
    empty_input_result = consequence.compute_median_repair_times(
        outages_df.limit(0), approximate=approximate
    )
    assert empty_input_result.collect() == [("all", "ALL", 0, None)]


def test_consequence_scores_are_normalized_across_fleet(frame):
    fleet = [("a", "Trafo", "34,5 kV", 500, 1.0), ("b", "Ayırıcı", "30kV", 20, 0.0)]
    fleet += [("c", "Sigorta", None, -1, None)]
    repair_times = [
        ("all", "ALL", 30.0),
        ("type", "Trafo", 120.0),
        ("type", "Ayırıcı", 60.0),
    ]
    scores_df = consequence.compute_consequence_scores(
        frame(NAMEPLATES_SCHEMA, fleet), frame(REPAIR_SCHEMA, repair_times)
    )
    assert collect_sorted_rows(
        scores_df, "asset_id", "cof_operational", "cof_financial", "cof"
    ) == [
        ("a", 90_000, 100_000, 100),
        ("b", 1200, 22_500, approx(38.254073)),
        ("c", 30, 5000, 1),
    ]


def test_work_lists(risks):
    assert collect_sorted_rows(
        reports.build_work_lists(risks, risks), "list_name", "list_rank", "asset_id"
    ) == [
        ("capex", 1, "a"),
        ("capex", 2, "d"),
        ("data_audit", None, "a"),
        ("data_audit", None, "c"),
        ("inspection", 1, "f"),
        ("inspection", 2, "g"),
        ("urgent", 1, "b"),
        ("urgent", 2, "a"),
    ]


def test_fleet_reports(risks):
    assert collect_sorted_rows(
        reports.get_top_risk_assets(risks, 3), "risk_rank", "asset_id"
    ) == [*enumerate("bac", 1)]
    assert reports.summarize_risk(risks).first() == (7, 3, 3 / 7, 2, 5, 40)
    counts_df = reports.compute_asset_distributions(risks, types=2).filter(
        "dimension != 'chronic_level'"
    )
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            counts_df, "dimension", "sort_order", "category", "assets"
        )
    ]
    assert actual[:2] == [("Trafo", 3), ("Hat", 2)]
    assert actual[2:] == [("Critical", 3), ("High", 1), ("Medium", 2), ("Low", 1)]
    assert collect_sorted_rows(
        reports.build_map_points(risks, risks), "asset_id", "quadrant", "on_map"
    )[:5] == [
        ("a", "likely_severe", True),
        ("b", "likely_mild", False),
        ("c", "likely_mild", False),
        ("d", "likely_severe", True),
        ("e", "unlikely_severe", True),
    ]


def test_external_risk_assessment_and_summary_by_type(frame, master):
    score_schema = "asset_id string, score double"
    pof_df = frame(
        score_schema,
        [("a", 0.5), ("a", 0.25), ("b", 0.5), ("x", 1.0), ("y", None), ("z", 1.0)],
    )
    cof_df = frame(score_schema, [("a", 4.0), ("b", 6.0), ("x", 8.0), ("y", 1.0)])
    risk_df = outside_risk.assess_risk(pof_df, cof_df, None, master)
    assert collect_sorted_rows(risk_df, "asset_id", "risk_score", "risk_class") == [
        ("a", 1, "Düşük"),
        ("a", 2, "Düşük"),
        ("b", 3, "Orta"),
        ("x", 8, "Kritik"),
        ("y", None, "Bilinmiyor"),
    ]
    by_type = sorted(outside_risk.summarize_by_type(risk_df).collect())
    assert by_type == [("Hat", 2, 1.5, 1.5, 1, 2), ("Pano", 1, 3, 3, 3, 3)]


@pytest.fixture(scope="module")
def scores(frame):
    rows = [
        ("a", "cox", 3, 0.0),
        ("b", "cox", 3, 0.25),
        ("y", "cox", 3, 0.5),
        ("z", "cox", 3, 1.0),
    ]
    rows += [("a", "boost_b", 24, 0.7), ("a", "trial", 6, 0.9), ("a", "cox", 60, 0.9)]
    return frame(
        "asset_id string, model_name string, horizon_months int, pof double", rows
    )


def test_prediction_matrix_excludes_unknown_assets_models_and_horizons(
    frame, master, scores
):
    ensemble_df = frame("asset_id string, pof_12m double", [("a", 0.4), ("z", 0.6)])
    rows = (
        reports.build_prediction_matrix(master, scores, ensemble_df)
        .sort("asset_id")
        .collect()
    )
    assert len(rows[0]) == 22
    assert [
        {k: v for k, v in row.asDict().items() if v is not None} for row in rows
    ] == [
        {"asset_id": "a", "cox_3m": 0, "boost_b_24m": 0.7, "ensemble_12m": 0.4},
        {"asset_id": "b", "cox_3m": 0.25},
    ]


def test_pof_histogram_assigns_boundary_values_to_upper_bin(frame, scores):
    ensemble_df = frame("pof_12m double", [(0.4,), (0.4,), (None,)])
    histogram_df = histograms.build_pof_histogram(scores, ensemble_df, bins=4)
    assert sorted(histogram_df.collect()) == [
        *((3, n, "cox", (n - 1) / 4, n / 4, 1, 0.375) for n in (1, 2, 3, 4)),
        (12, 1, "ensemble", 0.4, 0.4, 2, 0.4),
    ]


def test_top_pof_ranking_ignores_floating_point_error(frame, master):
    pof_df = frame(
        "asset_id string, pof_12m double", zip("abcd", (None, 0.3, 0.1 + 0.2, 0.31))
    )
    passthrough_columns = ("asset_type", "chronic_level", "faults_365d", "annual_rate")
    input_df = pof_df.selectExpr(
        "*", *(f"NULL AS {name}" for name in passthrough_columns)
    )
    result_df = reports.get_top_pof_assets(input_df, master, count=3)
    assert collect_sorted_rows(result_df, "pof_rank", "asset_id") == [
        (1, "d"),
        (2, "b"),
        (3, "c"),
    ]


def test_full_outage_is_attributed_to_fault_start_period(frame):
    faults = [
        ("a", datetime(2023, 12, 31, 23, 59), 600.0),
        ("a", datetime(2024, 1, 1), 1.0),
    ]
    faults += [
        ("a", datetime(2024, 2, 29), 2.0),
        *[("b", datetime(2024, 2, 1), 4.0)] * 2,
    ]
    events_df = frame(
        "asset_id string, started_at timestamp_ntz, outage_minutes double", faults
    )
    assert sorted(reports.aggregate_faults_by_period(events_df).collect()) == [
        ("month", date(2023, 12, 1), 1, 1, 600),
        ("month", date(2024, 1, 1), 1, 1, 1),
        ("month", date(2024, 2, 1), 3, 2, 10),
        ("year", date(2023, 1, 1), 1, 1, 600),
        ("year", date(2024, 1, 1), 4, 2, 11),
    ]


def test_fleet_kpis_interpolate_median_age_for_even_asset_count(frame, risks):
    ages_df = frame("age_days long", [(days,) for days in (900, 10, 41, 20, 200, 29)])
    survival_df = frame("event int", [(1,), (0,), (1,), (1,), (0,)])
    (kpis,) = reports.compute_fleet_kpis(
        risks.filter("asset_id != 'g'"), ages_df, survival_df
    ).collect()
    assert kpis.asDict() == {
        "assets": 6,
        "critical_assets": 3,
        "critical_share": 0.5,
        "urgent_assets": 2,
        "chronic_assets": 4,
        "mean_health": 30,
        "mean_age_days": 200,
        "median_age_days": 35,
        "event_rate": 0.6,
    }


def test_fleet_kpis_are_zero_or_null_for_empty_input(frame, risks):
    kpis_df = reports.compute_fleet_kpis(
        risks.limit(0), frame("age_days long", []), frame("event int", [])
    )
    assert kpis_df.collect() == [(0, 0, None, 0, 0, None, None, None, None)]
