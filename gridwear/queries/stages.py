"""Pipeline stages and other end-to-end jobs. Each first writes the upstream tables it depends on.

Jobs that do not fit a model use the delivered model scores.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridwear.models import planning
from gridwear.models.fitted import PART
from gridwear.operators import outside_risk, reports, risk
from gridwear.operators.consequence import CONSEQUENCE_ATTRIBUTES
from gridwear.operators.features import FEATURE_ATTRIBUTES
from gridwear.plans import (
    assessment,
    full_run,
    handover,
    intake,
    modelling,
    outside,
    preparation,
    refresh,
    reporting,
    tables,
)
from gridwear.plans.fleet import Fleet
from gridwear.plans.job import job
from gridwear.queries import data
from gridwear.session import run_in_parallel
from gridwear.sources.warehouse import Warehouse


def _input_paths(data_dir: str) -> tuple[str, str]:
    return data.path(data_dir, data.FAULTS), data.path(data_dir, data.REGISTER)


@job
def _prepare_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    attributes: Collection[str],
    *extra_tables: str,
) -> Warehouse:
    """Return a warehouse populated with the core tables and `extra_tables`.

    Other jobs may read `output_dir`, so its tables always include all columns. Only a temporary
    warehouse is pruned to the `attributes` this job needs.
    """
    warehouse = Warehouse(spark, output_dir)

    def write_fleet_tables() -> None:
        if output_dir:
            preparation.ensure_shared_tables(warehouse, *_input_paths(data_dir))
            return
        fleet = data.load_fleet(spark, data_dir, attributes)
        preparation.store_core_tables(warehouse, fleet)
        if tables.SURVIVAL_BASE in extra_tables:
            warehouse.write(tables.SURVIVAL_BASE, fleet.survival)

    def write_score_tables() -> None:
        if tables.CURRENT_SCORES in extra_tables:
            intake.apply_scoring_runs(
                warehouse, data.read_scoring_runs(spark, data_dir)
            )
            intake.blend_delivered_scores(warehouse)
        elif tables.DELIVERED_ENSEMBLE in extra_tables:
            warehouse.write(
                tables.DELIVERED_ENSEMBLE,
                data.build_delivered_ensemble(spark, data_dir),
            )

    run_in_parallel(spark, [write_fleet_tables, write_score_tables])
    return warehouse


def _prepare_feature_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = _prepare_warehouse(
        spark, data_dir, output_dir, FEATURE_ATTRIBUTES, tables.SURVIVAL_BASE
    )
    modelling.build_features(warehouse)
    return warehouse


def _prepare_risk_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    attributes: Collection[str],
    *extra_tables: str,
) -> Warehouse:
    attributes = (*CONSEQUENCE_ATTRIBUTES, *attributes)
    extra_tables = (tables.DELIVERED_ENSEMBLE, *extra_tables)
    warehouse = _prepare_warehouse(
        spark, data_dir, output_dir, attributes, *extra_tables
    )
    assessment.analyse_chronic(warehouse, delivered=True)
    assessment.score_risk(warehouse)
    return warehouse


def data_preparation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data preparation stage and return the size of each table written."""
    return preparation.prepare_files(
        Warehouse(spark, output_dir), *_input_paths(data_dir)
    )


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build history, recency, seasonality, customer and environment features for each asset."""
    return modelling.build_features(
        _prepare_warehouse(spark, data_dir, output_dir, FEATURE_ATTRIBUTES)
    )


def survival_ensemble_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the four-model ensemble and return failure probabilities and a health score per asset."""
    return modelling.fit_ensemble(
        _prepare_feature_warehouse(spark, data_dir, output_dir)
    )


def pof_by_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return failure probabilities at 3, 6, 12 and 24 months per fitted model and the ensemble."""
    warehouse = _prepare_feature_warehouse(spark, data_dir, output_dir)
    modelling.fit_ensemble(warehouse)
    scores, survival = map(warehouse.read, (tables.FITTED_SCORES, tables.SURVIVAL_BASE))
    return planning.by_horizon(scores, survival)


@job
def stored_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the full fleet with persisted models fitted on data from before the latest delivery.

    Scores and risks from an existing run in the same `output_dir` are left unchanged.
    """

    def fit_on_earlier_deliveries() -> DataFrame:
        faults = data.read_repartitioned_faults(spark, data_dir)
        training_warehouse = Warehouse(spark)
        latest_delivery_date = (
            data.raw_faults(spark, data_dir).agg(F.max("delivered_on")).first()[0]
        )
        training_faults = faults.filter(
            ~col("delivered_on").eqNullSafe(latest_delivery_date)
        )
        fleet = Fleet(
            training_faults, data.raw_register(spark, data_dir), FEATURE_ATTRIBUTES
        )
        preparation.store_core_tables(training_warehouse, fleet)
        training_warehouse.write(tables.SURVIVAL_BASE, fleet.survival)
        modelling.build_features(training_warehouse)
        modelling.fit_ensemble(training_warehouse)
        return training_warehouse.read(tables.MODELS)

    fitted_models, warehouse = run_in_parallel(
        spark,
        [
            fit_on_earlier_deliveries,
            lambda: _prepare_feature_warehouse(spark, data_dir, output_dir),
        ],
    )
    warehouse.write(tables.MODELS, fitted_models, [PART])
    return modelling.score_fleet(warehouse)


def next_year_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each asset's probability of a fault in the next year from its fault history."""
    return modelling.forecast_faults(
        _prepare_warehouse(spark, data_dir, output_dir, ())
    )


def walk_forward_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate three classifiers on each of the last three years, training only on prior data."""
    return modelling.validate_forecasts(
        _prepare_warehouse(spark, data_dir, output_dir, ())
    )


def chronic_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each asset's chronic status, fault causes and probability of four faults next year."""
    warehouse = _prepare_warehouse(
        spark, data_dir, output_dir, (), tables.DELIVERED_ENSEMBLE
    )
    return assessment.analyse_chronic(warehouse, delivered=True)


def risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score asset risk as failure probability times consequence, classified by fleet percentile."""
    warehouse = _prepare_risk_warehouse(spark, data_dir, output_dir, ())
    return warehouse.read(tables.CHRONIC_MASTER).select(*risk.DISPLAY_COLUMNS)


def maintenance_work_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the urgent, capital expenditure, inspection and data audit work lists."""
    return reporting.publish_work_lists(
        _prepare_risk_warehouse(spark, data_dir, output_dir, reports.COORDINATE_COLUMNS)
    )


def customer_handover_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both risk tables, the chronic list and the work lists in Turkish and read them back."""
    attributes = (
        *reports.COORDINATE_COLUMNS,
        *outside_risk.FACT_ATTRIBUTES,
        *handover.EXTRA_FACTS,
    )
    warehouse = _prepare_risk_warehouse(spark, data_dir, output_dir, attributes)

    def assess_external_risk() -> None:
        score_lists = data.load_external_score_lists(spark, data_dir)
        master = warehouse.read(tables.ASSET_MASTER)
        outside.assess_outside_risk(warehouse, score_lists, master)

    run_in_parallel(
        spark, [assess_external_risk, lambda: reporting.publish_work_lists(warehouse)]
    )
    return handover.hand_over(warehouse)


def deliverables_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the management report tables and return the executive summary."""
    extra_tables = tables.SURVIVAL_BASE, tables.CURRENT_SCORES
    warehouse = _prepare_risk_warehouse(
        spark, data_dir, output_dir, reports.NAMEPLATE_COLUMNS, *extra_tables
    )
    return reporting.export_deliverables(warehouse, delivered=True)


def full_risk_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, from raw inputs through model fitting to risk classes and work lists.

    An interrupted run resumes where it left off when restarted with the same `output_dir`.
    """
    return full_run.run_all(
        Warehouse(spark, output_dir), *_input_paths(data_dir)
    ).select(
        "asset_id",
        "asset_type",
        "chronic_level",
        "cof",
        "pof_12m",
        "health_score",
        "risk_score",
        "risk_class",
        reports.is_urgent().alias("urgent"),
    )


def fitted_deliverables_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, export reports from its scores and return the model comparison."""
    warehouse = Warehouse(spark, output_dir)
    full_run.run_all(warehouse, *_input_paths(data_dir))
    reporting.export_deliverables(warehouse)
    return warehouse.read(tables.MODEL_COMPARISON)


def monthly_refresh_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest fault delivery into the chronic state and return the changes per asset."""
    raw_inputs = data.read_repartitioned_faults(spark, data_dir), data.raw_register(
        spark, data_dir
    )
    return refresh.merge_latest_delivery(Warehouse(spark, output_dir), *raw_inputs)
