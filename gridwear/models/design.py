"""Encoding of asset features into numeric design matrices."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode, stddev_pop

from gridwear.operators.imputation import sanitize_numeric
from gridwear.sources.scratch import materialize, create_local_df

SAFE_NUMERIC_COLUMNS = ("voltage_kv", "kva", "maintenance_count", "stress")
SAFE_CATEGORICAL_COLUMNS = ("asset_type", "city", "district", "neighborhood")
# These are known only because an asset failed, so they would leak the label to a failure model.
LEAKY_NUMERIC_COLUMNS = (
    "age_days",
    "has_failed",
    "fault_count",
    "faults_365d",
    "decayed_index",
    "days_since_fault",
    "log_customers",
    "latitude",
    "longitude",
    "fault_trend",
)
LEAKY_CATEGORICAL_COLUMNS = ("chronic_level",)

RARE_LEVEL_THRESHOLD = 0.02
OTHER_LEVEL = "Other"


@dataclass(frozen=True)
class Feature:
    """A model input. Its name may contain any characters, so `column` is a generated plain name.

    An indicator feature is 1 where its `source` column equals `level`. The "Other" level matches
    every non-null value that is not in `common`.
    """

    source: str
    level: str | None
    common: Sequence[str]
    column: str
    is_safe: bool
    mean: float
    deviation: float

    @property
    def is_indicator(self) -> bool:
        """Whether this feature encodes one level of a categorical column."""
        return self.level is not None

    @property
    def name(self) -> str:
        """The source column name, formatted as `source=level` for indicators."""
        return f"{self.source}={self.level}" if self.is_indicator else self.source

    def value(self) -> Column:
        """Return the expression that encodes the source column, for training or unseen rows."""
        source = col(self.source)
        if not self.is_indicator:
            return sanitize_numeric(source).cast("double")
        if self.level == OTHER_LEVEL:
            return (source.isNotNull() & ~source.isin(list(self.common))).cast("double")
        return source.eqNullSafe(self.level).cast("double")


@dataclass(frozen=True)
class Design:
    """A design matrix of `size` rows, with one double column per feature plus the input columns."""

    rows: DataFrame
    features: tuple[Feature, ...]
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[Feature], size: int | None = None
    ) -> "Design":
        """Encode a DataFrame using existing features, which may have been fitted on other data."""
        encoded_df = df.withColumns(
            {feature.column: feature.value() for feature in features}
        )
        return cls(encoded_df, tuple(features), df.count() if size is None else size)

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        """The encoded column names, in feature order."""
        return [feature.column for feature in self.features]

    def only(self, names: Collection[str]) -> "Design":
        """Return a copy restricted to the named features."""
        return replace(
            self, features=tuple(f for f in self.features if f.name in names)
        )

    def safe(self) -> "Design":
        """Return a copy without the features that may leak the label."""
        return self.only([feature.name for feature in self.features if feature.is_safe])

    def values(self) -> Column:
        """Assemble the features into an array column."""
        return array(*self.columns).cast("array<double>")

    def padded_values(self) -> Column:
        """Return `values`, padded with a constant if empty, for learners that require a feature."""
        return self.values() if self.features else array(lit(0.0))

    def standardized(self) -> list[Column]:
        """Return the features scaled to mean 0 and population standard deviation 1."""
        return [(col(f.column) - f.mean) / f.deviation for f in self.features]

    def linear(self, weights: Sequence[float]) -> Column:
        """Return the weighted sum of the standardized features."""
        terms = (
            z * float(weight)
            for z, weight in zip(self.standardized(), weights, strict=True)
        )
        return sum(terms, lit(0.0))

    def table(self, schema: str, *values: Sequence) -> DataFrame:
        """Build a DataFrame with one row per `feature` and one `schema` column per sequence."""
        rows = zip(self.names, *values, strict=True)
        return create_local_df(
            self.rows.sparkSession, rows, f"feature string, {schema}"
        )

    def describe(self, index: Column, attribute: str, dtype: str) -> Column:
        """Look up an attribute of the feature at `index` in `values`."""
        return lit([getattr(f, attribute) for f in self.features]).cast(
            f"array<{dtype}>"
        )[index]

    def long_form(self) -> DataFrame:
        """Unpivot to one row per asset and feature, with value `x` and standardized value `z`."""
        feature_idx, x = col("slot"), col("x")
        mean, stddev = (
            self.describe(feature_idx, name, "double") for name in ("mean", "deviation")
        )
        return self.rows.select(
            "asset_id", posexplode(self.values()).alias("slot", "x")
        ).select(
            "asset_id",
            self.describe(feature_idx, "name", "string").alias("feature"),
            self.describe(feature_idx, "is_safe", "boolean").alias("is_safe"),
            x,
            ((x - mean) / stddev).alias("z"),
        )


def _count_frequent_levels(
    df: DataFrame,
    categorical_cols: Sequence[str],
    non_null_counts: Row,
    rare_threshold: float,
) -> dict[str, dict[str, int]]:
    """Count the rows of each frequent level. A column has at most 1 / `rare_threshold` of them."""
    level_counts = {name: {} for name in categorical_cols}
    if categorical_cols:
        totals = lit([non_null_counts[name] for name in categorical_cols])
        frequent_df = (
            df.select(posexplode(array(*categorical_cols)).alias("slot", "value"))
            .dropna()
            .groupBy("slot", "value")
            .count()
            .filter(col("count") / totals[col("slot")] >= rare_threshold)
        )
        for col_idx, value, count in frequent_df.collect():
            level_counts[categorical_cols[col_idx]][value] = count
    return level_counts


def _get_indicator_level_counts(
    counts: dict[str, int], num_non_null: int
) -> list[tuple[str, int]]:
    """Return sorted (level, row count) pairs, dropping the first as the reference level."""
    level_counts = {
        level: count for level, count in counts.items() if level != OTHER_LEVEL
    }
    if other_count := num_non_null - sum(level_counts.values()):
        level_counts[OTHER_LEVEL] = other_count
    return sorted(level_counts.items())[1:]


def encode(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    unsafe: Collection[str] = (),
    rare_threshold: float = RARE_LEVEL_THRESHOLD,
) -> Design:
    """Materialize a DataFrame and encode its numeric and categorical columns as features.

    Numeric columns are sanitized. Levels with a frequency below `rare_threshold` among a column's
    non-null rows are grouped as "Other", and all levels but the first in sort order are one-hot
    encoded. Constant features are dropped. All statistics come from two aggregations.
    """
    materialized_df = materialize(df)
    sanitized_cols = {name: sanitize_numeric(col(name)) for name in numeric_cols}
    stats = materialized_df.agg(
        F.count("*").alias("_size"),
        *(F.count(name).alias(name) for name in categorical_cols),
        *(
            array(F.min(c), F.max(c), avg(c), stddev_pop(c)).alias(name)
            for name, c in sanitized_cols.items()
        ),
    ).first()
    num_rows = stats["_size"]
    features = []

    def add_feature(
        source: str, level: str | None, common: Sequence[str], *moments: float
    ) -> None:
        column = f"x{len(features)}"
        features.append(
            Feature(source, level, common, column, source not in unsafe, *moments)
        )

    for name in numeric_cols:
        min_value, max_value, mean, stddev = stats[name]
        if min_value != max_value:
            add_feature(name, None, (), mean, stddev)
    for name, counts in _count_frequent_levels(
        materialized_df, categorical_cols, stats, rare_threshold
    ).items():
        frequent_levels = tuple(sorted(counts.keys() - {OTHER_LEVEL}))
        for level, count in _get_indicator_level_counts(counts, stats[name]):
            freq = count / num_rows
            add_feature(
                name, level, frequent_levels, freq, math.sqrt(freq * (1 - freq))
            )
    return Design.of(materialized_df, features, num_rows)


def build_safe_design(survival_df: DataFrame, features_df: DataFrame) -> Design:
    """Build a design matrix for the survival data using only leakage-safe features."""
    safe_df = features_df.select(
        "asset_id", *SAFE_NUMERIC_COLUMNS, *SAFE_CATEGORICAL_COLUMNS
    )
    return encode(
        survival_df.drop("asset_type").join(safe_df, "asset_id"),
        SAFE_NUMERIC_COLUMNS,
        SAFE_CATEGORICAL_COLUMNS,
    )


def build_full_design(
    survival_df: DataFrame, features_df: DataFrame, trend_df: DataFrame
) -> Design:
    """Build a design matrix for the survival data with all features, flagged as safe or leaky."""
    numeric_cols = SAFE_NUMERIC_COLUMNS + LEAKY_NUMERIC_COLUMNS
    categorical_cols = SAFE_CATEGORICAL_COLUMNS + LEAKY_CATEGORICAL_COLUMNS
    inputs_df = features_df.join(trend_df, "asset_id").select(
        "asset_id", *numeric_cols, *categorical_cols
    )
    assets_df = survival_df.drop("asset_type").join(inputs_df, "asset_id")
    return encode(
        assets_df,
        numeric_cols,
        categorical_cols,
        LEAKY_NUMERIC_COLUMNS + LEAKY_CATEGORICAL_COLUMNS,
    )
