"""Pipeline stages 2 and 3: feature engineering and training an ensemble of four failure models."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit

from gridwear.errors import FitError
from gridwear.models import backtests, horizons, planning
from gridwear.models.collinearity import correlation_table
from gridwear.models.concordance import concordance
from gridwear.models.consensus import feature_consensus
from gridwear.models.cox import fit_cox
from gridwear.models.design import Design, build_full_design
from gridwear.models.estimators import fit_together
from gridwear.models.fitted import PART, FittedModels, ProportionalHazards
from gridwear.models.forecast import forecast_next_year
from gridwear.models.forest import fit_forest
from gridwear.models.walk_forward import run_walk_forward_backtest
from gridwear.models.weibull import fit_weibull
from gridwear.operators import ensemble, features, history, observation, profiling
from gridwear.plans import tables
from gridwear.plans.job import job, record_fit_inputs, write_report, read_as_of_date
from gridwear.session import run_in_parallel
from gridwear.sources.schemas import SCORE_HORIZONS
from gridwear.sources.scratch import materialize
from gridwear.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ONE_YEAR_SCORE_COLUMNS = [f"{kind}_12m" for kind in ensemble.MODEL_WEIGHTS]
_MAIN_FEATURES = ("age_days", "fault_count", "decayed_index", "stress")


@job
def build_features(warehouse: Warehouse) -> DataFrame:
    """Write and return the feature table. Also logs sanity checks and writes summary statistics."""
    master = warehouse.read(tables.ASSET_MASTER)
    events = warehouse.read(tables.EVENTS)
    feature_table = features.build_feature_table(
        master, events, read_as_of_date(warehouse)
    )
    persisted = warehouse.write(tables.FEATURES, feature_table)
    invalid_counts = persisted.agg(
        count_if(col("age_days") < 0).alias("negative_ages"),
        count_if(isnull("asset_id")).alias("null_ids"),
    ).first()
    level = logging.WARNING if any(invalid_counts) else logging.INFO
    log.log(level, "features: %s", invalid_counts.asDict())
    write_report(
        warehouse,
        "feature_summary",
        profiling.summarize_numbers(persisted, _MAIN_FEATURES),
    )
    return persisted


def load_design(warehouse: Warehouse) -> Design:
    """Load the full design matrix for the survival base, including leakage-prone features."""
    asset_features = warehouse.read(tables.FEATURES)
    events = warehouse.read(tables.EVENTS)
    trend = history.fault_trend(
        asset_features, events, observation.get_latest_fault_start(events)
    )
    return build_full_design(
        warehouse.read(tables.SURVIVAL_BASE), asset_features, trend
    )


def store_classifier_scores(
    warehouse: Warehouse, classifiers: horizons.HorizonClassifiers
) -> DataFrame:
    """Write the boosted classifiers' scores and holdout metrics, and return the scores."""
    scores = warehouse.write("classifier_scores", classifiers.score())

    def write_overall_auc() -> None:
        write_report(warehouse, "holdout_auc", horizons.holdout_quality(scores))

    def write_auc_by_type() -> None:
        metrics = horizons.holdout_quality_by_type(scores, classifiers.design.rows)
        write_report(warehouse, "holdout_auc_by_type", metrics)

    run_in_parallel(warehouse.spark, [write_overall_auc, write_auc_by_type])
    return scores


def _try_fit(kind: str, fit: Callable):
    try:
        return fit()
    except FitError as error:
        log.warning("going on without the %s model: %s", kind, error)
        return None


def _fit_boosters(
    warehouse: Warehouse, design: Design, trees: int
) -> tuple[dict, list[Callable]]:
    """Fit the classifiers for each horizon and return them with the tasks that write their reports.

    The backtest models are fitted in the same passes over the data.
    """
    boosters = horizons.default_boosters(trees)
    planning_tasks = [
        partial(horizons.plan_horizons, design, SCORE_HORIZONS, boosters),
        partial(backtests.plan_horizon_backtest, design, estimator=boosters["pof_a"]),
    ]
    get_classifiers, summarize_backtest = fit_together(
        *run_in_parallel(warehouse.spark, planning_tasks)
    )
    classifiers = get_classifiers()
    report_tasks = [
        lambda: store_classifier_scores(warehouse, classifiers),
        lambda: write_report(warehouse, "horizon_backtest", summarize_backtest()),
    ]
    return {
        months: list(models.values()) for months, models in classifiers.fitted.items()
    }, report_tasks


def _fit_all_models(
    warehouse: Warehouse, design: Design, trees: int
) -> tuple[FittedModels, list]:
    def train_cox() -> ProportionalHazards:
        if not (model := fit_cox(design)).life.failures.any():
            raise FitError("a Cox model needs at least one failure")
        return ProportionalHazards.of_cox(model, SCORE_HORIZONS)

    def train_weibull() -> ProportionalHazards:
        return ProportionalHazards.of_weibull(fit_weibull(design), SCORE_HORIZONS)

    train_boosters = partial(_fit_boosters, warehouse, design, trees)
    train_forest = partial(fit_forest, design, SCORE_HORIZONS, trees=trees)
    trainers = {
        "cox": train_cox,
        "weibull": train_weibull,
        "forest": train_forest,
        "boost": train_boosters,
    }
    results = run_in_parallel(
        warehouse.spark, [partial(_try_fit, *item) for item in trainers.items()]
    )
    fitted = {
        kind: model for kind, model in zip(trainers, results, strict=True) if model
    }
    (classifiers, report_tasks), forest = fitted.pop("boost"), fitted.pop(
        "forest", None
    )
    forest_nodes = forest and forest.table
    training_ids = design.rows.select("asset_id")
    return (
        FittedModels(
            design.features,
            SCORE_HORIZONS,
            fitted,
            classifiers,
            forest_nodes,
            training_ids,
        ),
        report_tasks,
    )


def _load_selected_design(warehouse: Warehouse) -> Design:
    design = load_design(warehouse)
    consensus, _ = run_in_parallel(
        warehouse.spark,
        [
            lambda: warehouse.write(
                "feature_consensus", feature_consensus(design.safe())
            ),
            lambda: warehouse.write("feature_correlations", correlation_table(design)),
        ],
    )
    selected_design = design.only(
        [row.feature for row in consensus.filter("kept").collect()]
    )
    log.info("keeping the features %s", ", ".join(selected_design.names))
    return selected_design


@job
def fit_ensemble(warehouse: Warehouse, trees: int = 100) -> DataFrame:
    """Select features, fit the four models, and write and return each asset's ensemble scores.

    Also persists the models, their scores at the planning horizons, their concordance and the
    classifiers' backtests. A model that cannot be fitted on the data (`FitError`) is logged and
    skipped; any other error fails the job.
    """
    spark = warehouse.spark
    design = _load_selected_design(warehouse)
    models, report_tasks = _fit_all_models(warehouse, design, trees)
    outcome_cols = ["asset_type", "duration_days", "event"]
    passthrough_cols = ["asset_id", "fault_trend", *outcome_cols]
    scored, *_ = run_in_parallel(
        spark,
        [lambda: materialize(models.score(design, passthrough_cols)), *report_tasks],
    )
    long_scores = scored.unpivot(
        outcome_cols, [*_ONE_YEAR_SCORE_COLUMNS, "pof_12m"], "model", "pof"
    )

    def write_concordance(name: str, *group_cols: str) -> None:
        write_report(warehouse, name, concordance(long_scores, group_cols))

    planning_scores = planning.side_by_side(scored)
    ensemble_scores = scored.select(
        "asset_id", "fault_trend", *_ONE_YEAR_SCORE_COLUMNS, *ensemble.ENSEMBLE_COLUMNS
    )
    write_tasks = [
        partial(warehouse.write, tables.ENSEMBLE, ensemble_scores),
        lambda: warehouse.write(tables.MODELS, models.as_table(), [PART]),
        partial(warehouse.write, tables.FITTED_SCORES, planning_scores),
        partial(
            warehouse.write,
            "pof_by_model",
            planning.by_model(planning_scores),
            planning.MODEL_KEY,
        ),
        partial(write_concordance, "model_concordance", "model"),
        partial(write_concordance, "model_concordance_by_type", "model", "asset_type"),
    ]
    persisted = run_in_parallel(spark, write_tasks)[0]
    record_fit_inputs(warehouse)
    return persisted


@job
def score_fleet(warehouse: Warehouse) -> DataFrame:
    """Score every asset in the feature table with the persisted models, without retraining.

    `in_training` flags assets that were in the training set. Raises `MissingTableError` unless
    a complete set of models has been persisted.
    """
    models = FittedModels.from_table(warehouse.read(tables.MODELS))
    scored = models.score(
        Design.of(warehouse.read(tables.FEATURES), models.features), ["asset_id"]
    )
    training_assets = models.training.withColumn("in_training", lit(True))
    flagged = scored.join(training_assets, "asset_id", "left").fillna(
        False, "in_training"
    )
    fleet_scores = flagged.select(
        "asset_id", "in_training", *_ONE_YEAR_SCORE_COLUMNS, *ensemble.ENSEMBLE_COLUMNS
    )
    return warehouse.write("fleet_scores", fleet_scores)


@job
def forecast_faults(warehouse: Warehouse) -> DataFrame:
    """Write each asset's fault probability for next year, from a model trained on the past year."""
    master = warehouse.read(tables.ASSET_MASTER)
    events = warehouse.read(tables.EVENTS)
    forecast = forecast_next_year(master, events, read_as_of_date(warehouse))
    write_report(warehouse, "forecast_holdout_auc", forecast.quality)
    return warehouse.write("next_year_forecast", forecast.assets)


@job
def validate_forecasts(
    warehouse: Warehouse, estimators: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Run a walk-forward backtest over the last three years and write each classifier's metrics.

    Returns the persisted scores. Skipped cutoffs are written with the reason for skipping them.
    """
    master = warehouse.read(tables.ASSET_MASTER)
    events = warehouse.read(tables.EVENTS)
    backtest = run_walk_forward_backtest(master, events, estimators)
    write_report(warehouse, "walk_forward_summary", backtest.summary)
    write_report(warehouse, "walk_forward_skipped", backtest.skipped)
    return warehouse.write("walk_forward_scores", backtest.scores)
