"""Queries for assets and their fault histories."""

from pyspark.sql import DataFrame, SparkSession

from gridwear.operators import assets, chronic, history
from gridwear.plans import tables
from gridwear.plans.job import job
from gridwear.queries import data
from gridwear.sources.schemas import ATTRIBUTES
from gridwear.sources.warehouse import Warehouse


def asset_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per asset and source, with attribute conflicts resolved."""
    return data.load_fleet(spark, data_dir, ATTRIBUTES).rollup


@job
def asset_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master table of all assets, including age and failure history."""
    master = data.load_fleet(spark, data_dir, ATTRIBUTES).master
    return Warehouse(spark, output_dir).write(tables.ASSET_MASTER, master)


@job
def survival_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each asset's time to first fault; also write an extreme lifetimes report."""
    warehouse = Warehouse(spark, output_dir)
    survival = warehouse.write(
        tables.SURVIVAL_BASE, data.load_fleet(spark, data_dir).survival
    )
    warehouse.write(tables.EXTREME_LIFETIMES, survival.filter("capped"))
    return survival


def extreme_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets with a lifetime over 60 years, which suggests a bad installation date."""
    return data.load_fleet(spark, data_dir).survival.filter("capped")


def nameplate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each asset's free-text voltage into a number, using both lenient and strict rules."""
    return assets.parse_nameplate_ratings(
        data.load_fleet(spark, data_dir, ("kva", "voltage_text")).master
    )


def cause_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each asset's distinct fault causes in order of first occurrence."""
    return history.build_cause_history(data.load_fault_log(spark, data_dir).events)


def fault_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's recent fault rates and whether it fails more often than a year ago."""
    fleet = data.load_fleet(spark, data_dir)
    return history.fault_trend(fleet.asset_ids, fleet.events, fleet.log_end)


def asset_mtbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures per asset, from fault intervals and time in service."""
    fleet = data.load_fleet(spark, data_dir)
    return history.compute_mtbf(fleet.master, fleet.events, fleet.as_of)


def rolling_chronic(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each fault, test the asset's trailing one-year fault count against a baseline rate."""
    return chronic.run_rolling_rate_test(data.load_fault_log(spark, data_dir).events)


def short_window_chronic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag assets with three faults in 90 days, three in the last year, or a high lifetime rate."""
    fleet = data.load_fleet(spark, data_dir)
    return chronic.compute_short_window_flags(fleet.master, fleet.events, fleet.as_of)


def point_in_time_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's fault history and next-year failure label as of two cutoff dates."""
    fleet = data.load_fleet(spark, data_dir)
    shifts = (0, history.SECOND_CUTOFF_SHIFT_DAYS)
    cutoffs = [history.training_cutoff(fleet.as_of, shift) for shift in shifts]
    return history.build_point_in_time_snapshots(fleet.master, fleet.events, cutoffs)
