"""Work lists for the maintenance planners, and the tables behind management reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from gridwear.functions.numbers import double_lit
from gridwear.operators import chronic
from gridwear.operators.ensemble import side_by_side
from gridwear.operators.joins import add_missing_columns
from gridwear.operators.ordering import order_by_score_desc, top_n, with_rank
from gridwear.operators.quantiles import median
from gridwear.operators.reshaping import union_with_label
from gridwear.operators.risk import RISK_CLASSES
from gridwear.sources.scratch import materialize

REPORT_HORIZONS = (3, 6, 12, 24)
WORK_LIST_NAMES = ("urgent", "capex", "inspection", "data_audit")
COORDINATE_COLUMNS = ("latitude", "longitude")
NAMEPLATE_COLUMNS = ("voltage_text", "brand")

TRANSFORMER_TYPE = "Trafo"
HIGH_POF_THRESHOLD = 0.10
HIGH_COF_THRESHOLD = 50


def is_urgent() -> Column:
    """Return a predicate for critical-risk assets with a critical or high chronic level."""
    return (col("risk_class") == "Critical") & col("chronic_level").isin(
        "KRITIK", "YUKSEK"
    )


def is_chronic() -> Column:
    """Return a predicate for assets whose chronic level is above normal."""
    return col("chronic_level") != chronic.NORMAL


def build_work_lists(risks: DataFrame, master: DataFrame) -> DataFrame:
    """Return one ranked row per work list and asset. An asset may appear on several lists.

    - urgent: critical assets with recurring faults, ranked by risk score.
    - capex: critical- or high-risk transformers to replace, ranked by risk score.
    - inspection: low- or medium-risk assets with a high probability of failure, ranked by PoF.
    - data_audit: critical assets with a missing or implausible customer count, unranked.
    """
    risk_class = col("risk_class")
    list_name_col = col("list_name")
    rules = {
        "urgent": is_urgent(),
        "capex": (col("asset_type") == TRANSFORMER_TYPE)
        & risk_class.isin("Critical", "High"),
        "inspection": (col("pof_12m") > HIGH_POF_THRESHOLD)
        & risk_class.isin("Low", "Medium"),
        "data_audit": (risk_class == "Critical") & (coalesce("customers", lit(0)) <= 1),
    }
    matched_lists = array(
        *(when(rules[list_name], list_name) for list_name in WORK_LIST_NAMES)
    )
    output_cols = (
        "asset_type",
        "chronic_level",
        "customers",
        "pof_12m",
        "risk_score",
        "risk_class",
    )
    priority = when(list_name_col == "inspection", col("pof_12m")).otherwise(
        col("risk_score")
    )
    entries = materialize(
        add_missing_columns(risks, master, (*COORDINATE_COLUMNS, "customers"))
        .select(
            explode(matched_lists).alias("list_name"),
            "asset_id",
            *output_cols,
            *COORDINATE_COLUMNS,
        )
        .dropna(subset="list_name")
        .withColumn("priority", priority)
    )
    ranked = with_rank(
        entries, "list_rank", order_by_score_desc("priority"), by=["list_name"]
    )
    rank = when(list_name_col != "data_audit", col("list_rank")).alias("list_rank")
    return ranked.select(
        list_name_col, "asset_id", rank, *output_cols, *COORDINATE_COLUMNS
    )


def get_top_risk_assets(risks: DataFrame, count: int = 1000) -> DataFrame:
    """Return the top `count` assets by risk score."""
    return top_n(risks, count, "risk_rank", order_by_score_desc("risk_score")).select(
        "asset_id",
        "risk_rank",
        "asset_type",
        "chronic_level",
        "pof_12m",
        "cof",
        "risk_score",
        "risk_class",
    )


def get_top_pof_assets(
    assets: DataFrame, master: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top `count` assets by 12-month PoF, with fault history and nameplate data."""
    enriched = add_missing_columns(assets, master, ("age_days", *NAMEPLATE_COLUMNS))
    return top_n(enriched, count, "pof_rank", order_by_score_desc("pof_12m")).select(
        "asset_id",
        "pof_rank",
        "asset_type",
        "pof_12m",
        "chronic_level",
        "faults_365d",
        "annual_rate",
        "age_days",
        *NAMEPLATE_COLUMNS,
    )


def summarize_risk(risks: DataFrame) -> DataFrame:
    """Return one row with total, critical, urgent and chronic asset counts and mean health."""
    critical_count = count_if(col("risk_class") == "Critical")
    return risks.agg(
        F.count("*").alias("assets"),
        critical_count.alias("critical_assets"),
        try_divide(critical_count, F.count("*")).alias("critical_share"),
        count_if(is_urgent()).alias("urgent_assets"),
        count_if(is_chronic()).alias("chronic_assets"),
        avg("health_score").alias("mean_health"),
    )


def compute_fleet_kpis(
    risks: DataFrame, master: DataFrame, survival: DataFrame
) -> DataFrame:
    """Extend `summarize_risk` with mean and median asset age and the share of failed assets."""
    return summarize_risk(risks).withColumns(
        {
            "mean_age_days": master.agg(avg("age_days")).scalar(),
            "median_age_days": double_lit(median(master, col("age_days"))),
            "event_rate": survival.agg(avg("event")).scalar(),
        }
    )


def summarize_chronic_levels(assets: DataFrame) -> DataFrame:
    """Return one row counting chronic assets and those that reach each of the top three levels."""
    chronic_pct = try_divide(100.0 * count_if(is_chronic()), F.count("*"))
    return assets.agg(
        F.count("*").alias("assets"),
        count_if(is_chronic()).alias("chronic_assets"),
        coalesce(chronic_pct, lit(0.0)).alias("chronic_pct"),
        *(
            count_if(col(f"flag_{level}") == 1).alias(f"{level}_assets")
            for level in ("critical", "high", "medium")
        ),
    )


def compute_asset_distributions(risks: DataFrame, types: int = 10) -> DataFrame:
    """Count assets by chronic level, by risk class and for the most common asset types."""

    def count_by(column: str) -> DataFrame:
        by_category = risks.dropna(subset=column).groupBy(col(column).alias("category"))
        return by_category.agg(F.count("*").alias("assets"))

    def count_by_severity(column: str, order: list[str]) -> DataFrame:
        position = array_position(lit(order), col("category"))
        return count_by(column).withColumn("sort_order", position.cast("int"))

    top_types = top_n(
        count_by("asset_type"), types, "sort_order", [desc("assets"), "category"]
    )
    return union_with_label(
        "dimension",
        {
            "asset_type": top_types,
            "chronic_level": count_by_severity(
                "chronic_level", [*chronic.LEVEL_THRESHOLDS, chronic.NORMAL]
            ),
            "risk_class": count_by_severity("risk_class", list(RISK_CLASSES)),
        },
    )


def build_risk_breakdown(
    risks: DataFrame, master: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate risk class counts and total risk per group, such as asset type or district.

    Assets with a null grouping key form their own group.
    """
    class_counts = [
        count_if(col("risk_class") == name).alias(f"{name.lower()}_assets")
        for name in RISK_CLASSES
    ]
    grouped = add_missing_columns(risks, master, group_cols).groupBy(*group_cols)
    return grouped.agg(
        F.count("*").alias("assets"),
        *class_counts,
        count_if(is_urgent()).alias("urgent_assets"),
        F.sum("risk_score").alias("total_risk"),
        avg("health_score").alias("mean_health"),
    )


def build_map_points(risks: DataFrame, master: DataFrame) -> DataFrame:
    """Return each asset's PoF/CoF quadrant, with its coordinates where available."""

    def binary_label(condition: Column, true_label: str, false_label: str) -> Column:
        return when(condition, true_label).when(~condition, false_label)

    quadrant = concat(
        binary_label(col("pof_12m") > HIGH_POF_THRESHOLD, "likely_", "unlikely_"),
        binary_label(col("cof") > HIGH_COF_THRESHOLD, "severe", "mild"),
    )
    has_coordinates = coalesce(
        (col("latitude") != 0) & (col("longitude") != 0), lit(False)
    )
    return add_missing_columns(risks, master, COORDINATE_COLUMNS).select(
        "asset_id",
        "pof_12m",
        "cof",
        "risk_class",
        "health_class",
        quadrant.alias("quadrant"),
        has_coordinates.alias("on_map"),
        *(when(has_coordinates, col(name)).alias(name) for name in COORDINATE_COLUMNS),
    )


def build_prediction_matrix(
    assets: DataFrame, scores: DataFrame, ensemble: DataFrame
) -> DataFrame:
    """Return one row per asset with each delivered model's PoF at every reporting horizon."""
    ensemble_pof = ensemble.select("asset_id", col("pof_12m").alias("ensemble_12m"))
    return (
        assets.select("asset_id")
        .join(side_by_side(scores, REPORT_HORIZONS), "asset_id", "left")
        .join(ensemble_pof, "asset_id", "left")
    )


def aggregate_faults_by_period(
    events: DataFrame, grains=("year", "month")
) -> DataFrame:
    """Aggregate faults, failed assets and outage minutes by calendar period of the fault start."""
    start_date = col("started_at").cast("date")
    periods = [
        struct(
            lit(grain).alias("grain"), trunc(start_date, grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        events.select("asset_id", "outage_minutes", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("faults"),
            count_distinct("asset_id").alias("failed_assets"),
            F.sum("outage_minutes").alias("outage_minutes"),
        )
    )
