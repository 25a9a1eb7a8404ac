"""Training data preparation and feature selection for the failure models."""

from pyspark.sql import DataFrame, SparkSession

from gridwear.models import collinearity, consensus, elimination, lasso, leakage, splits
from gridwear.operators import history, imputation
from gridwear.plans.job import job
from gridwear.queries import data
from gridwear.sources.warehouse import Warehouse


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's raw and standardised feature values, with leaky features flagged."""
    return data.full_design(spark, data_dir).long_form()


def impute_asset_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute three numeric asset attributes with the median, mean and zero, respectively."""
    strategies = {
        "kva": "median",
        "days_since_maintenance": "mean",
        "maintenance_count": 0,
    }
    master_df = data.load_fleet(spark, data_dir, strategies).master
    return imputation.impute(master_df.select("asset_id", *strategies), strategies)


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each asset failed within 12, 36 and 60 months, dropping unknown outcomes."""
    labelled_df = splits.label_by_horizon(data.load_fleet(spark, data_dir).survival)
    return labelled_df.dropna(subset="label").select(
        "horizon_months", "asset_id", "asset_type", "label"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each horizon's labelled assets 70/30, stratified by label."""
    labelled_df = horizon_labels(spark, data_dir).drop("asset_type")
    return splits.stratified_split(labelled_df, by=["horizon_months"])


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign assets, oldest first, to three folds that each train on all earlier assets."""
    fleet = data.load_fleet(spark, data_dir)
    snapshots_df = history.build_point_in_time_snapshots(
        fleet.master, fleet.events, [history.training_cutoff(fleet.as_of)]
    )
    return splits.assign_expanding_window_folds(
        snapshots_df.select("asset_id", "installed_at", "label")
    )


@job
def correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write Pearson correlations among numeric features, lifetime and failure flag."""
    correlations_df = collinearity.correlation_table(data.full_design(spark, data_dir))
    return Warehouse(spark, output_dir).write("feature_correlations", correlations_df)


@job
def vif_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the leakage-free features for collinearity using variance inflation factors."""
    return collinearity.vif_screen(data.build_leakage_free_design(spark, data_dir))


@job
def lasso_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the leakage-free features with a lasso tuned by five-fold cross-validation."""
    return lasso.lasso_screen(data.build_leakage_free_design(spark, data_dir))


@job
def rfe_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 15 leakage-free features by recursive feature elimination with logistic regression."""
    return elimination.elimination_screen(
        data.build_leakage_free_design(spark, data_dir)
    )


@job
def feature_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model features by a weighted vote of the VIF, lasso and RFE screens."""
    return consensus.feature_consensus(data.build_leakage_free_design(spark, data_dir))


@job
def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all features for target leakage."""
    return leakage.audit_leakage(data.full_design(spark, data_dir))
