"""Consequence and risk queries using fleet-relative scales, fixed scales or external scores."""

from pyspark.sql import DataFrame, SparkSession

from gridwear.operators import consequence, outside_risk, risk
from gridwear.operators.consequence import CONSEQUENCE_ATTRIBUTES
from gridwear.plans import assessment, outside
from gridwear.plans.job import job
from gridwear.queries import data
from gridwear.sources.warehouse import Warehouse


def repair_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median outage duration per asset type and fleet-wide."""
    return consequence.compute_median_repair_times(
        data.load_fault_log(spark, data_dir).events
    )


def approx_repair_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median outage duration per asset type and fleet-wide."""
    return consequence.compute_median_repair_times(
        data.load_fault_log(spark, data_dir).events, approximate=True
    )


def consequence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's consequence of failure score (1 to 100) and its contributing factors."""
    return data.consequences(data.load_fleet(spark, data_dir, CONSEQUENCE_ATTRIBUTES))


def approx_risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each asset's risk using approximate fleet percentiles."""
    consequences = consequence_scores(spark, data_dir)
    return risk.classify_by_approximate_percentiles(
        consequences, data.build_delivered_ensemble(spark, data_dir)
    )


@job
def fixed_scale_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each asset's risk on a fixed, fleet-independent scale and build the action lists."""
    fleet = data.load_fleet(spark, data_dir, CONSEQUENCE_ATTRIBUTES)
    warehouse = Warehouse(spark, output_dir)
    ensemble_scores = data.build_delivered_ensemble(spark, data_dir)
    return assessment.score_fixed_scale(
        warehouse, fleet.master, fleet.events, ensemble_scores
    )


@job
def outside_risk_assessment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify risk from external probability and consequence scores and asset attributes."""
    score_lists = data.load_external_score_lists(spark, data_dir)
    master = data.load_fleet(spark, data_dir, outside_risk.FACT_ATTRIBUTES).master
    return outside.assess_outside_risk(
        Warehouse(spark, output_dir), score_lists, master
    )


@job
def outside_risk_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the risk derived from external scores by asset type."""
    score_lists = data.load_external_score_lists(spark, data_dir)
    master = data.load_fleet(spark, data_dir, outside_risk.FACT_ATTRIBUTES).master
    risks = outside_risk.assess_risk(
        score_lists.pof, score_lists.cof, score_lists.static, master
    )
    summary = outside_risk.summarize_by_type(risks)
    return Warehouse(spark, output_dir).write("outside_risk_by_type", summary)


def risk_matrix_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify external probability and consequence scores using a fixed 4x4 risk matrix."""
    score_lists = data.load_external_score_lists(spark, data_dir, ("pof", "cof"))
    return outside_risk.classify_by_risk_matrix(score_lists.pof, score_lists.cof)


@job
def localized_risk_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the risk matrix classes to a Turkish-localised CSV and read it back."""
    risk_classes = risk_matrix_classes(spark, data_dir)
    return outside.export_localized(
        Warehouse(spark, output_dir), "exports/risk_matrix", risk_classes
    )
