"""Reporting queries for asset lists, charts and KPIs."""

from pyspark.sql import DataFrame, SparkSession

from gridwear.operators import chronic, histograms, reports
from gridwear.plans import tables
from gridwear.plans.job import job
from gridwear.queries import data
from gridwear.sources.warehouse import Warehouse


@job
def chronic_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write assets with two or more faults in the last year, with their main cause and forecast."""
    fleet = data.load_fleet(spark, data_dir)
    chronic_master = chronic.build_chronic_master(
        fleet.master, fleet.events, fleet.as_of
    )
    return Warehouse(spark, output_dir).write(
        tables.CHRONIC_LIST, chronic.filter_chronic_assets(chronic_master)
    )


def top_risk_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 highest-risk assets."""
    _, risks = data.load_fleet_and_risks(spark, data_dir)
    return reports.get_top_risk_assets(risks)


def top_pof_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 assets by 12-month failure probability, with history and nameplate data."""
    fleet = data.load_fleet(spark, data_dir, reports.NAMEPLATE_COLUMNS)
    ensemble_scores = data.build_delivered_ensemble(spark, data_dir)
    chronic_master = chronic.build_chronic_master(
        fleet.master, fleet.events, fleet.as_of, ensemble_scores
    )
    return reports.get_top_pof_assets(chronic_master, fleet.master)


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for fleet size, critical and chronic assets, health, age and failures."""
    fleet, risks = data.load_fleet_and_risks(spark, data_dir)
    return reports.compute_fleet_kpis(risks, fleet.master, fleet.survival)


def fleet_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets by chronic level, by risk class and for the ten most common asset types."""
    _, risks = data.load_fleet_and_risks(spark, data_dir)
    return reports.compute_asset_distributions(risks)


def risk_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the risk distribution by asset type, for replacement planning."""
    fleet, risks = data.load_fleet_and_risks(spark, data_dir)
    return reports.build_risk_breakdown(risks, fleet.master, ["asset_type"])


def risk_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise risk by city and district, for dispatching field crews."""
    group_columns = ("city", "district")
    fleet, risks = data.load_fleet_and_risks(spark, data_dir, group_columns)
    return reports.build_risk_breakdown(risks, fleet.master, group_columns)


def health_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of the fleet's health scores, with a smoothed density curve."""
    asset_ids = data.load_fleet(spark, data_dir).asset_ids
    fleet_scores = data.build_delivered_ensemble(spark, data_dir).join(
        asset_ids, "asset_id", "semi"
    )
    return histograms.build_health_histogram(fleet_scores)


def pof_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and median of failure probability at 3, 6, 12 and 24 months."""
    scores = data.scores(spark, data_dir, histograms.COX_HORIZONS)
    return histograms.build_pof_histogram(
        scores, data.build_delivered_ensemble(spark, data_dir)
    )


def risk_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's risk quadrant and, where available, its health map coordinates."""
    fleet, risks = data.load_fleet_and_risks(
        spark, data_dir, reports.COORDINATE_COLUMNS
    )
    return reports.build_map_points(risks, fleet.master)


def prediction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot delivered probabilities by model and reporting horizon into one row per asset."""
    asset_ids = data.load_fleet(spark, data_dir).asset_ids
    scores = data.scores(spark, data_dir, reports.REPORT_HORIZONS)
    return reports.build_prediction_matrix(
        asset_ids, scores, data.build_delivered_ensemble(spark, data_dir)
    )


def faults_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faults by year and by month for trend reports."""
    return reports.aggregate_faults_by_period(
        data.load_fault_log(spark, data_dir).events
    )
