"""Queries for model evaluation and explainability."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridwear.errors import FitError
from gridwear.models import backtests, forest, importance, metrics, shap
from gridwear.models.concordance import concordance
from gridwear.models.design import Design
from gridwear.operators import history
from gridwear.plans.job import job, write_report, handle_fit_error
from gridwear.queries import data
from gridwear.session import run_in_parallel
from gridwear.sources.warehouse import Warehouse


@job
def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact AUC and average precision per delivered model and horizon."""
    survival = data.load_fleet(spark, data_dir).survival
    comparison = metrics.compare_models(data.scores(spark, data_dir), survival)
    return Warehouse(spark, output_dir).write("model_comparison", comparison)


def auc_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC by asset type for each delivered model and horizon."""
    survival = data.load_fleet(spark, data_dir).survival
    labelled_scores = metrics.join_labels(data.scores(spark, data_dir), survival)
    return metrics.auc_by_type(labelled_scores, ["model_name", "horizon_months"])


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivered model's C-index for time to first fault, over all asset pairs."""
    survival = data.load_fleet(spark, data_dir).survival
    return concordance(
        data.scores(spark, data_dir, [12]).join(survival, "asset_id"), ["model_name"]
    )


def _build_snapshot(
    spark: SparkSession, data_dir: str, shift_days: int = 0
) -> DataFrame:
    fleet = data.load_fleet(spark, data_dir)
    cutoff = history.training_cutoff(fleet.as_of, shift_days)
    return history.build_point_in_time_snapshots(fleet.master, fleet.events, [cutoff])


def temporal_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest a gradient-boosted next-year forecast on three expanding-window folds."""
    backtest = backtests.expanding_backtest(_build_snapshot(spark, data_dir))
    write_report(Warehouse(spark, output_dir), "backtest_folds", backtest.summary)
    return backtest.scores


def horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each horizon's classifier on older assets and evaluate its ranking of newer ones."""
    return backtests.horizon_backtest(data.build_leakage_free_design(spark, data_dir))


def second_window_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check robustness with a next-year forecast made 180 days before the main cutoff."""
    snapshot = _build_snapshot(spark, data_dir, history.SECOND_CUTOFF_SHIFT_DAYS)
    backtest = backtests.holdout_backtest(snapshot)
    write_report(
        Warehouse(spark, output_dir), "second_window_summary", backtest.summary
    )
    return backtest.scores


def shap_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-feature SHAP values for each asset's 12-month failure score."""
    try:
        explanation = shap.explain_failure(
            data.build_leakage_free_design(spark, data_dir)
        )
    except FitError as error:
        return handle_fit_error(spark, error, shap.ATTRIBUTION_SCHEMA)
    Warehouse(spark, output_dir).write("shap_importance", explanation.importance())
    return explanation.attributions()


def _compute_forest_importance(spark: SparkSession, design: Design) -> DataFrame:
    try:
        return importance.permutation_importance(forest.fit_forest(design))
    except FitError as error:
        return handle_fit_error(spark, error, importance.IMPORTANCE_SCHEMA)


def _compute_shap_importance(spark: SparkSession, design: Design) -> DataFrame:
    try:
        return shap.explain_failure(design).importance()
    except FitError as error:
        return handle_fit_error(spark, error, "feature string, mean_abs_shap double")


@job
def forest_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the leakage-free features by permutation importance in the survival forest."""
    importances = _compute_forest_importance(
        spark, data.build_leakage_free_design(spark, data_dir)
    )
    return Warehouse(spark, output_dir).write("forest_importance", importances)


@job
def importance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top features of the survival forest and boosted classifier on a common scale."""
    design = data.build_leakage_free_design(spark, data_dir)
    tasks = [
        partial(importance_fn, spark, design)
        for importance_fn in (_compute_forest_importance, _compute_shap_importance)
    ]
    return importance.compare_importances(*run_in_parallel(spark, tasks))
