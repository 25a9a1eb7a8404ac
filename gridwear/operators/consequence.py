"""Compute each asset's consequence of failure (CoF), i.e. the cost incurred when it fails."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    log10,
    log1p,
    percentile_approx,
    substr,
    when,
)

from gridwear.functions.numbers import double_lit, map_lookup, rescale
from gridwear.functions.text import parse_voltage_lenient
from gridwear.operators.joins import join_lookup
from gridwear.operators.quantiles import MAX_DRIVER_GROUPS, medians_by_group
from gridwear.sources.scratch import materialize, create_local_df

CONSEQUENCE_ATTRIBUTES = ("customers", "urban_mv", "voltage_text")

# Replacement cost by asset type, in currency units and on a relative scale.
REPLACEMENT_COSTS = {
    "Trafo": 50_000,
    "Pano": 25_000,
    "Ayırıcı": 15_000,
    "Hat": 10_000,
    "Direk": 3_000,
}
DEFAULT_REPLACEMENT_COST = 5_000
RELATIVE_COSTS = {"Trafo": 8, "Kesici": 7, "Kablo": 6, "Ayırıcı": 5, "Sigorta": 3}
DEFAULT_RELATIVE_COST = 5

URBAN_FACTOR = 1.5
OPERATIONAL_WEIGHT = 0.7
FINANCIAL_WEIGHT = 0.3
MINUTES_PER_DAY = 1440


def compute_median_repair_times(
    events_df: DataFrame, *, approximate: bool = False
) -> DataFrame:
    """Compute the median outage per asset type (scope "type") and overall (scope "all").

    `approximate` uses a single scan and a quantile sketch with at most 0.01% rank error.
    """
    # Put each fault in the fleet group ("") and its type group (":<type>") to compute both at once.
    group_key = explode(array(lit(""), concat(lit(":"), "asset_type")))
    outages_df = events_df.select(group_key.alias("name"), "outage_minutes").dropna(
        subset="name"
    )
    if approximate:
        approx_median = percentile_approx("outage_minutes", 0.5).alias("median")
        medians_df = materialize(
            outages_df.groupBy("name").agg(count("*").alias("values"), approx_median)
        )
    else:
        medians_df = medians_by_group(outages_df, "name", "outage_minutes")
    if medians_df.isEmpty():
        medians_df = create_local_df(
            events_df.sparkSession, [("", 0, None)], medians_df.schema.toDDL()
        )
    is_fleet = col("name") == ""
    return medians_df.select(
        when(is_fleet, "all").otherwise("type").alias("scope"),
        when(is_fleet, "ALL").otherwise(substr("name", lit(2))).alias("asset_type"),
        col("values").alias("faults"),
        col("median").alias("median_minutes"),
    )


def _with_repair_minutes(master_df: DataFrame, repair_times_df: DataFrame) -> DataFrame:
    """Add the median repair time of each asset's type, falling back to the fleet median.

    With few asset types, the medians are inlined into the plan as literals to avoid a join.
    """
    (fleet_median,) = (
        repair_times_df.filter(col("scope") == "all").select("median_minutes").first()
    )
    type_medians_df = (
        repair_times_df.filter(col("scope") == "type")
        .select("asset_type", "median_minutes")
        .dropna()
    )
    if (
        len(median_rows := type_medians_df.take(MAX_DRIVER_GROUPS + 1))
        <= MAX_DRIVER_GROUPS
    ):
        minutes = map_lookup(
            col("asset_type"), dict(median_rows), double_lit(fleet_median)
        )
        return master_df.withColumn("repair_minutes", minutes)
    minutes = coalesce("median_minutes", double_lit(fleet_median))
    return join_lookup(master_df, type_medians_df, ["asset_type"]).withColumn(
        "repair_minutes", minutes
    )


def _voltage_factor() -> Column:
    kilovolts = parse_voltage_lenient(col("voltage_text"))
    return when(kilovolts > 30, 2.0).when(kilovolts > 1, 1.5).otherwise(1.0)


def compute_consequence_factors(
    master_df: DataFrame,
    repair_times_df: DataFrame,
    costs: Mapping[str, float] = REPLACEMENT_COSTS,
) -> DataFrame:
    """Compute each asset's unscaled financial and operational CoF and their input factors.

    The financial component is the asset's replacement cost. The operational component is the
    customer minutes lost during repair, which is log-transformed when scored.
    `repair_times_df` is the output of `compute_median_repair_times`.
    """
    base_cost = map_lookup(col("asset_type"), costs, DEFAULT_REPLACEMENT_COST).cast(
        "double"
    )
    customers = greatest("customers", lit(1))
    env_factor = when(col("urban_mv") > 0, URBAN_FACTOR).otherwise(1.0)
    return _with_repair_minutes(master_df, repair_times_df).select(
        "asset_id",
        "asset_type",
        base_cost.alias("base_cost"),
        _voltage_factor().alias("voltage_factor"),
        (base_cost * _voltage_factor()).alias("cof_financial"),
        customers.alias("customers"),
        "repair_minutes",
        env_factor.alias("env_factor"),
        (customers * col("repair_minutes") * env_factor).alias("cof_operational"),
    )


def _sides() -> dict[str, Column]:
    return {
        "financial_score": col("cof_financial"),
        "operational_score": log1p("cof_operational"),
    }


def min_max_aggregates() -> list[Column]:
    """Return min and max aggregates for each component from `compute_consequence_factors`."""
    return [
        agg_func(component)
        for component in _sides().values()
        for agg_func in (F.min, F.max)
    ]


def with_scaled_scores(
    factors_df: DataFrame, min_max_values: Sequence[float | None]
) -> DataFrame:
    """Add each component's score, min-max scaled from 1 to 100, and their weighted sum `cof`.

    `min_max_values` holds the results of `min_max_aggregates`.
    """
    ranges = zip(
        _sides().items(), min_max_values[::2], min_max_values[1::2], strict=True
    )
    scores_df = factors_df.withColumns(
        {name: rescale(component, *bounds) for (name, component), *bounds in ranges}
    )
    operational = col("operational_score")
    financial = col("financial_score")
    return scores_df.withColumn(
        "cof", OPERATIONAL_WEIGHT * operational + FINANCIAL_WEIGHT * financial
    )


def compute_consequence_scores(
    master_df: DataFrame,
    repair_times_df: DataFrame,
    costs: Mapping[str, float] = REPLACEMENT_COSTS,
) -> DataFrame:
    """Compute each asset's CoF from 1 to 100, relative to the fleet, with its input factors."""
    factors_df = compute_consequence_factors(master_df, repair_times_df, costs)
    return with_scaled_scores(factors_df, factors_df.agg(*min_max_aggregates()).first())


def compute_fixed_scale_consequence(
    master_df: DataFrame,
    repair_times_df: DataFrame,
    costs: Mapping[str, float] = RELATIVE_COSTS,
) -> DataFrame:
    """Compute each asset's CoF as a product of cost, voltage, customer and repair factors.

    The result is not min-max scaled across the fleet, so it is comparable between runs.
    """
    cost = map_lookup(col("asset_type"), costs, DEFAULT_RELATIVE_COST)
    customer_factor = least(
        1 + log10(greatest("customers", lit(0)) + 1.0) / 4, lit(2.0)
    )
    repair_factor = 1 + col("repair_minutes") / MINUTES_PER_DAY
    cof = cost * _voltage_factor() * customer_factor * repair_factor
    return _with_repair_minutes(master_df, repair_times_df).select(
        "asset_id", "asset_type", cof.alias("cof")
    )
