"""Risk scoring (probability of failure times consequence of failure) and classification."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gridwear.functions.numbers import bin_by_lower_bounds, double_lit
from gridwear.operators.consequence import min_max_aggregates, with_scaled_scores
from gridwear.operators.quantiles import approximate_quantiles, quantiles
from gridwear.sources.scratch import materialize

RISK_CLASSES = ("Critical", "High", "Medium", "Low", "Unknown")
# User-facing columns of the risk table.
DISPLAY_COLUMNS = (
    "asset_id",
    "asset_type",
    "customers",
    "chronic_level",
    "pof_12m",
    "health_score",
    "health_class",
    "cof",
    "risk_score",
    "risk_class",
)
# Lower bound of each risk class, as a fleet percentile.
CLASS_PERCENTILES = {"Critical": 0.9, "High": 0.7, "Medium": 0.4}
# Minimum risk score for each class of the fixed scale (critical, high, medium; otherwise low).
FIXED_CLASS_THRESHOLDS = {"KRİTİK": 7, "YÜKSEK": 5, "ORTA": 3}
LOWEST_FIXED_CLASS = "DÜŞÜK"


def _with_risk_score(df: DataFrame) -> DataFrame:
    return df.withColumn("risk_score", col("pof_12m") * col("cof"))


def _join_pof(consequence: DataFrame, ensemble: DataFrame) -> DataFrame:
    return consequence.join(ensemble.select("asset_id", "pof_12m"), "asset_id", "left")


def _replace_consequence_columns(
    chronic_master: DataFrame, consequence: DataFrame
) -> DataFrame:
    """Join new consequence columns to the chronic master, dropping any from an earlier run."""
    new_values = consequence.drop("asset_type")
    derived_cols = (
        "financial_score",
        "operational_score",
        "cof",
        "risk_score",
        "risk_class",
    )
    stale_cols = [
        name for name in (*new_values.columns, *derived_cols) if name != "asset_id"
    ]
    return chronic_master.drop(*stale_cols).join(new_values, "asset_id", "left")


def _with_risk_class(
    df: DataFrame,
    scores: DataFrame,
    percentiles: Mapping[str, float],
    unscored_class: str,
) -> DataFrame:
    """Add `risk_class` to `df`. `scores` holds its materialized `risk_score` values."""
    risk = col("risk_score")
    thresholds = dict(
        zip(
            percentiles,
            quantiles(scores, risk, list(percentiles.values())),
            strict=True,
        )
    )
    if None in thresholds.values() and df.dropna(subset="pof_12m").isEmpty():
        return df.withColumns({"risk_score": lit(0.0), "risk_class": lit("Unknown")})
    risk_class = when(risk.isNull(), unscored_class).otherwise(
        bin_by_lower_bounds(risk, thresholds, "Low")
    )
    return df.withColumn("risk_class", risk_class)


def build_risk_table(
    chronic_master: DataFrame,
    consequence: DataFrame,
    percentiles: Mapping[str, float] = CLASS_PERCENTILES,
    *,
    unscored_class: str = "Low",
) -> DataFrame:
    """Add the consequence columns, `risk_score` and `risk_class` to the chronic master.

    Class thresholds are exact fleet percentiles, so tied scores always get the same class. If no
    asset has a PoF, every asset gets score 0 and class Unknown. Columns from an earlier scoring
    run are replaced.
    """
    scored = materialize(
        _with_risk_score(_replace_consequence_columns(chronic_master, consequence))
    )
    return _with_risk_class(scored, scored, percentiles, unscored_class)


def build_risk_table_from_factors(
    chronic_master: DataFrame,
    factors: DataFrame,
    percentiles: Mapping[str, float] = CLASS_PERCENTILES,
    *,
    unscored_class: str = "Low",
) -> DataFrame:
    """Build the same table as `build_risk_table` from the output of `compute_consequence_factors`.

    The chronic master and the assets behind `factors` should already be persisted. Only three
    numeric columns are materialized, to compute the min/max bounds for scaling the consequence
    and then the class thresholds. The wide table is left for the caller to write.
    """
    risk_inputs = _join_pof(factors, chronic_master).select(
        "pof_12m", "cof_financial", "cof_operational"
    )
    risk_inputs = materialize(risk_inputs)
    # An `Observation` would save this scan, but in Spark 4.1 using one leaves the session unable
    # to apply MLlib's linear models.
    bounds = risk_inputs.agg(*min_max_aggregates()).first()
    scored = _with_risk_score(
        with_scaled_scores(
            _replace_consequence_columns(chronic_master, factors), bounds
        )
    )
    return _with_risk_class(
        scored,
        _with_risk_score(with_scaled_scores(risk_inputs, bounds)),
        percentiles,
        unscored_class,
    )


def classify_by_approximate_percentiles(
    consequence: DataFrame, ensemble: DataFrame
) -> DataFrame:
    """Classify risk by approximate percentiles (one scan), adding the thresholds as columns."""
    risks = _with_risk_score(_join_pof(consequence, ensemble))
    scored = materialize(risks.select("asset_id", "risk_score"))
    risk = col("risk_score")
    quantile_values = approximate_quantiles(
        scored, risk, list(CLASS_PERCENTILES.values())
    )
    thresholds = dict(zip(CLASS_PERCENTILES, quantile_values, strict=True))
    threshold_cols = {
        f"cut_{100 * CLASS_PERCENTILES[name]:.0f}": double_lit(thresholds[name])
        for name in reversed(thresholds)
    }
    return scored.withColumns(
        {**threshold_cols, "risk_class": bin_by_lower_bounds(risk, thresholds, "Low")}
    )


def classify_by_fixed_thresholds(
    consequence: DataFrame, ensemble: DataFrame
) -> DataFrame:
    """Classify risk by fixed thresholds and add the urgent, capex and maintenance flags."""
    risk_class = bin_by_lower_bounds(
        col("risk_score"), FIXED_CLASS_THRESHOLDS, LOWEST_FIXED_CLASS
    )
    critical, high, medium = FIXED_CLASS_THRESHOLDS
    return _with_risk_score(_join_pof(consequence, ensemble)).select(
        "asset_id",
        "asset_type",
        "pof_12m",
        "cof",
        "risk_score",
        risk_class.alias("risk_class"),
        (risk_class == critical).alias("urgent"),
        risk_class.isin(critical, high).alias("capex"),
        (risk_class == medium).alias("maintenance"),
    )
