"""Input table readers and intermediate results shared across queries."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridwear.models import design
from gridwear.operators import chronic, consequence, ensemble, features, history, risk
from gridwear.plans.fleet import FaultLog, Fleet
from gridwear.plans.outside import OutsideLists
from gridwear.session import run_in_parallel
from gridwear.sources import inputs
from gridwear.sources.scratch import materialize

FAULTS = "raw_faults"
REGISTER = "raw_assets"
EXTRACT_LINES = "extract_lines"
MODEL_SCORES = "model_scores"
SCORE_LISTS = {"pof": "outside_pof", "cof": "outside_cof", "static": "static_scores"}


def path(data_dir: str, table: str, extension: str = "parquet") -> str:
    """Return the path of a table, which may be a file or a directory."""
    return f"{data_dir}/{table}.{extension}"


def raw_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fault log."""
    return inputs.read_faults(spark, path(data_dir, FAULTS))


def read_repartitioned_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fault log, repartitioned to use all cores."""
    return inputs.spread(raw_faults(spark, data_dir), path(data_dir, FAULTS))


def raw_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw asset register."""
    return inputs.read_register(spark, path(data_dir, REGISTER))


def load_fault_log(spark: SparkSession, data_dir: str) -> FaultLog:
    """Load the fault log without asset attribute columns."""
    return FaultLog(read_repartitioned_faults(spark, data_dir), attributes=())


def load_fleet(
    spark: SparkSession, data_dir: str, attributes: Collection[str] = ()
) -> Fleet:
    """Load the fault log and asset register with only the given attribute columns."""
    return Fleet.read(
        spark, path(data_dir, FAULTS), path(data_dir, REGISTER), attributes
    )


def read_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw model scores."""
    return inputs.read_model_scores(spark, path(data_dir, MODEL_SCORES))


def scores(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = ensemble.HORIZON_MONTHS,
) -> DataFrame:
    """Return the latest delivered scores for the given horizons."""
    return ensemble.get_latest_scores(read_scoring_runs(spark, data_dir), horizons)


def build_delivered_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ensemble from the latest delivered scores."""
    return ensemble.build_hazard_ensemble(scores(spark, data_dir))


def load_external_score_lists(
    spark: SparkSession, data_dir: str, kinds=tuple(SCORE_LISTS)
) -> OutsideLists:
    """Load each external score list from Parquet, falling back to CSV."""
    candidate_paths = {
        kind: [
            path(data_dir, SCORE_LISTS[kind], extension)
            for extension in ("parquet", "csv")
        ]
        for kind in kinds
    }
    return OutsideLists.read(spark, **candidate_paths)


def build_asset_features(fleet: Fleet) -> DataFrame:
    """Build the feature table for a fleet loaded with `FEATURE_ATTRIBUTES`."""
    return features.build_feature_table(fleet.master, fleet.events, fleet.as_of)


def load_fleet_and_design(
    spark: SparkSession, data_dir: str
) -> tuple[Fleet, design.Design]:
    """Return the fleet and its leakage-free design matrix for the failure models."""
    fleet = load_fleet(spark, data_dir, features.FEATURE_ATTRIBUTES)
    return fleet, design.build_safe_design(fleet.survival, build_asset_features(fleet))


def build_leakage_free_design(spark: SparkSession, data_dir: str) -> design.Design:
    """Build the design matrix for the failure models, excluding features that leak the label."""
    return load_fleet_and_design(spark, data_dir)[1]


def full_design(spark: SparkSession, data_dir: str) -> design.Design:
    """Build the design matrix with all features, including those that may leak the label."""
    fleet = load_fleet(spark, data_dir, features.FEATURE_ATTRIBUTES)
    trend = history.fault_trend(fleet.master, fleet.events, fleet.log_end)
    return design.build_full_design(fleet.survival, build_asset_features(fleet), trend)


def consequences(fleet: Fleet) -> DataFrame:
    """Compute consequence scores for a fleet loaded with `CONSEQUENCE_ATTRIBUTES`."""
    events = fleet.events
    tasks = [
        lambda: fleet.master,
        lambda: consequence.compute_median_repair_times(events),
    ]
    return consequence.compute_consequence_scores(
        *run_in_parallel(events.sparkSession, tasks)
    )


def load_fleet_and_risks(
    spark: SparkSession, data_dir: str, attributes: Collection[str] = ()
) -> tuple[Fleet, DataFrame]:
    """Return the fleet and its risk table (reporting columns only), based on delivered scores."""
    fleet = load_fleet(
        spark, data_dir, (*consequence.CONSEQUENCE_ATTRIBUTES, *attributes)
    )
    cof_scores, ensemble_scores = run_in_parallel(
        spark,
        [
            lambda: consequences(fleet),
            lambda: materialize(build_delivered_ensemble(spark, data_dir)),
        ],
    )
    chronic_master = chronic.build_chronic_master(
        fleet.master, fleet.events, fleet.as_of, ensemble_scores
    ).select(
        "asset_id",
        "asset_type",
        "chronic_level",
        "pof_12m",
        "health_score",
        "health_class",
    )
    return fleet, risk.build_risk_table(
        chronic_master, cof_scores.select("asset_id", "cof")
    )
