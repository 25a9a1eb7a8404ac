"""Data quality queries covering the completeness and validity of the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gridwear.operators import (
    assets,
    cleaning,
    features,
    joins,
    observation,
    profiling,
    validation,
)
from gridwear.operators.reshaping import union_with_label
from gridwear.plans import tables
from gridwear.plans.job import job
from gridwear.queries import data
from gridwear.sources import inputs
from gridwear.sources.scratch import materialize
from gridwear.sources.warehouse import Warehouse


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule in both inputs, with the retention rate."""
    faults = data.load_fault_log(spark, data_dir).screen.outcomes()
    register = cleaning.parse_columns(data.raw_register(spark, data_dir))
    register = register.withColumn("outcome", cleaning.register_outcome())
    funnels = {
        "faults": profiling.funnel(faults, cleaning.FAULT_OUTCOMES),
        "register": profiling.funnel(register, cleaning.REGISTER_OUTCOMES),
    }
    return union_with_label("origin", funnels)


def observation_window(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the clean fault log's date range and whether it is long enough for training."""
    window = materialize(
        observation.compute_observation_window(
            data.load_fault_log(spark, data_dir).events
        )
    )
    Warehouse(spark, output_dir).write(
        tables.RUN_METADATA, observation.build_run_metadata(window)
    )
    return window


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault log's date range as parameter/value rows for downstream stages."""
    events = data.load_fault_log(spark, data_dir).events
    return observation.build_run_metadata(
        observation.compute_observation_window(events)
    )


def _write_report_per_input(
    warehouse: Warehouse, name: str, report: DataFrame
) -> DataFrame:
    origins = ("faults", "register")
    outputs = {
        f"{name}_{origin}": report.filter(col("origin") == origin) for origin in origins
    }
    faults, register = warehouse.write_all(outputs).values()
    return faults.unionByName(register)


def missingness_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values per column in both raw inputs, before parsing."""
    raw_inputs = data.raw_faults(spark, data_dir), data.raw_register(spark, data_dir)
    report = profiling.NullCounts.of(*raw_inputs).by_column()
    return _write_report_per_input(Warehouse(spark, output_dir), "missingness", report)


def missingness_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing installation dates, start times and durations per raw asset type."""
    raw_inputs = data.raw_faults(spark, data_dir), data.raw_register(spark, data_dir)
    report = profiling.NullCounts.of(*raw_inputs).by_type()
    return _write_report_per_input(
        Warehouse(spark, output_dir), "missingness_by_type", report
    )


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure completeness of maintenance and nameplate attributes, overall and by asset type."""
    fleet = data.load_fleet(spark, data_dir, profiling.MAINTENANCE_ATTRIBUTES)
    clean_inputs = {"faults": fleet.screen.kept(), "register": fleet.register}
    return union_with_label(
        "origin", {k: profiling.completeness(v) for k, v in clean_inputs.items()}
    )


def register_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null, uniqueness, range and allowed-value checks on the asset register."""
    register = cleaning.parse_columns(data.raw_register(spark, data_dir))
    return validation.validate(register, validation.build_register_checks())


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each input table's size, missing values and exact duplicate rows."""
    table_names = (
        data.FAULTS,
        data.REGISTER,
        data.MODEL_SCORES,
        *data.SCORE_LISTS.values(),
    )
    raw_inputs = {
        name: inputs.read_table(spark, data.path(data_dir, name))
        for name in table_names
    }
    return union_with_label(
        "table_name", {k: profiling.table_summary(v) for k, v in raw_inputs.items()}
    )


@job
def feature_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each numeric feature's distribution, flagging constant and all-null features."""
    feature_table = data.build_asset_features(
        data.load_fleet(spark, data_dir, features.FEATURE_ATTRIBUTES)
    )
    profile = profiling.describe_numbers(materialize(feature_table))
    return Warehouse(spark, output_dir).write("feature_profile", profile)


def checked_fault_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean faults to their register attributes, validating many-to-one cardinality."""
    shared_columns = ("asset_id", "asset_type", "installed_at")
    attribute_columns = ("brand", "work_order_types")
    events = data.load_fault_log(spark, data_dir).events
    register = cleaning.clean_register(
        data.raw_register(spark, data_dir).select(*shared_columns, *attribute_columns)
    )
    register_rollup = assets.roll_up_assets(events.limit(0), register)
    joined = joins.validated_join(
        events.select("row_no", "started_at", *shared_columns),
        register_rollup.select("origin", *shared_columns, *attribute_columns),
        ["asset_id"],
        "many_to_one",
    )
    return joined.select(
        "row_no",
        "asset_id",
        "started_at",
        isnotnull("origin").alias("in_register"),
        "asset_type_x",
        "asset_type_y",
        "installed_at_x",
        "installed_at_y",
        *attribute_columns,
    )
