"""End-to-end tests of model guarantees on a full run with the default settings."""

import numpy as np
import pandas as pd
import pytest

from gridwear.errors import MissingTableError
from gridwear.plans import modelling, tables
from gridwear.plans.job import should_use_fitted_scores
from gridwear.queries import stages
from gridwear.sources.warehouse import Warehouse
from tests import brute_force


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fitted"))
    stages.fitted_deliverables_run(spark, str(data_root / "sf0.01"), root)
    return Warehouse(spark, root)


@pytest.fixture(scope="module")
def assets(run):
    """Return the outcome and all scores for each modelled asset."""
    ensemble_df = run.read(tables.ENSEMBLE).select(
        "asset_id", "pof_12m", "pof_36m", "pof_60m"
    )
    scores = run.read(tables.FITTED_SCORES).join(ensemble_df, "asset_id")
    return (
        run.read(tables.SURVIVAL_BASE)
        .join(scores, "asset_id")
        .toPandas()
        .set_index("asset_id")
    )


def add_horizon_labels(assets: pd.DataFrame, months: int) -> pd.DataFrame:
    within_horizon = assets.duration_days <= 30 * months
    return assets.assign(label=within_horizon.astype(int))[
        ~within_horizon | (assets.event == 1)
    ]


def test_survival_models_are_monotonic_and_forest_is_calibrated(assets):
    for model in ("cox", "weibull", "forest"):
        curve = assets[[f"{model}_{months}m" for months in (3, 6, 12, 24)]]
        assert (np.diff(curve, prepend=0, append=1) >= 0).all()
    for months in (3, 6, 12, 24):
        survival = brute_force.survival_at(
            assets.duration_days, assets.event, 30 * months
        )
        assert assets[f"forest_{months}m"].mean() == pytest.approx(
            1 - survival, abs=0.03
        )


@pytest.mark.parametrize("months", [3, 6, 12, 24, 36, 60])
def test_ensemble_auc_is_at_least_asset_type_baseline(assets, months):
    pdf = add_horizon_labels(assets, months)
    baseline_pof = pdf.groupby("asset_type", dropna=False).label.transform("mean")
    ensemble_pof = pdf[f"ensemble_{months}m" if months < 36 else f"pof_{months}m"]
    assert brute_force.auc(pdf.label, ensemble_pof) >= brute_force.auc(
        pdf.label, baseline_pof
    )


def test_boosters_are_calibrated_and_holdout_auc_is_stored(run):
    stored_auc = {row[:2]: row.auc for row in run.read("holdout_auc").collect()}
    for months, pdf in (
        run.read("classifier_scores").dropna().toPandas().groupby("horizon_months")
    ):
        train, test = pdf[~pdf.is_test], pdf[pdf.is_test]
        for name in ("pof_a", "pof_b"):
            assert train[name].mean() == pytest.approx(train.label.mean(), abs=0.01)
            assert stored_auc[months, name] == pytest.approx(
                brute_force.auc(test.label, test[name])
            )


def test_concordance_and_backtests_are_stored(run, assets):
    transformers = assets[assets.asset_type == "Trafo"]
    by_type = run.read("model_concordance_by_type").where("asset_type = 'Trafo'")
    for table, pdf in (
        (run.read("model_concordance"), assets),
        (by_type, transformers),
    ):
        expected = brute_force.concordance(pdf.duration_days, pdf.event, pdf.pof_12m)
        assert table.where("model = 'pof_12m'").first().concordance == pytest.approx(
            expected
        )
    assert {row.horizon_months for row in run.read("horizon_backtest").collect()} == {
        12,
        36,
        60,
    }


def test_stored_models_score_changed_fleet_without_refitting(run, assets, warehouse):
    features = run.read(tables.FEATURES)
    template_df = features.where(features.asset_id == assets.index[0]).drop(
        "asset_id", "city"
    )
    new_assets = (
        template_df.selectExpr("*", f"'{n}' AS asset_id", f"'{n}' AS city")
        for n in "xy"
    )
    for new_asset in new_assets:
        features = features.unionByName(new_asset)
    warehouse.write(tables.FEATURES, features)
    for predicate in (
        None,
        "part != 'description'",
        "part != 'training'",
        "nvl(tree_no, 0) < 9",
    ):
        if predicate:
            warehouse.write(tables.MODELS, run.read(tables.MODELS).where(predicate))
        with pytest.raises(MissingTableError):
            modelling.score_fleet(warehouse)

    warehouse.write(tables.MODELS, run.read(tables.MODELS))
    scores = modelling.score_fleet(warehouse).toPandas().set_index("asset_id")
    assert set(scores.index[scores.in_training]) == set(assets.index)
    columns = ["cox_12m", "weibull_12m", "forest_12m", "boost_12m", "pof_60m"]
    np.testing.assert_allclose(
        scores.loc[assets.index, columns], assets[columns], rtol=1e-12
    )
    assert scores.loc["x"].notna().all() and scores.loc["x"].equals(scores.loc["y"])


def test_scores_fitted_on_stale_inputs_are_not_used(run, warehouse, caplog):
    names = tables.ENSEMBLE, tables.FIT_INPUTS, tables.PREPARED_INPUTS
    prepared = warehouse.write_all({name: run.read(name) for name in names})[names[-1]]
    assert should_use_fitted_scores(warehouse, delivered=False)
    warehouse.write(
        tables.PREPARED_INPUTS, prepared.selectExpr("'newer' AS inputs", "versions")
    )
    assert (
        not should_use_fitted_scores(warehouse, delivered=False)
        and "fit again" in caplog.text
    )


def test_stored_model_scoring_leaves_existing_run_unchanged(
    spark, run, data_root, monkeypatch
):
    def fake_fit_ensemble(target: Warehouse) -> None:
        target.write(tables.MODELS, run.read(tables.MODELS))

    monkeypatch.setattr(modelling, "fit_ensemble", fake_fit_ensemble)
    names = (
        tables.ENSEMBLE,
        tables.FITTED_SCORES,
        tables.CHRONIC_MASTER,
        tables.MODEL_COMPARISON,
    )
    before = list(map(run.version, names))
    scored = stages.stored_model_scoring(spark, str(data_root / "sf0.01"), run.root)
    assert scored.count() == run.read(tables.ASSET_MASTER).count()
    assert list(map(run.version, names)) == before and should_use_fitted_scores(
        run, delivered=False
    )


def test_insufficient_history_gives_null_forecast(run, warehouse, caplog):
    warehouse.write_all(
        {n: run.read(n) for n in (tables.ASSET_MASTER, tables.RUN_METADATA)}
    )
    warehouse.write(
        tables.EVENTS, run.read(tables.EVENTS).where("year(started_at) >= 2024")
    )
    forecast = modelling.forecast_faults(warehouse)
    assert forecast.select("past_pof", "next_pof").distinct().collect() == [
        (None, None)
    ]
    assert "under two years" in caplog.text
