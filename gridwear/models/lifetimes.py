"""Life tables and Kaplan-Meier survival curves.

Lifetimes are capped and measured in whole days, so a table grouped by duration has a bounded size
regardless of the number of assets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, product

DAYS_PER_MONTH = 30
HORIZON_DAYS = (90, 180, 365, 730)


@dataclass(frozen=True)
class LifeTable:
    """Sorted distinct `durations`, with counts of failures and exits (failed or censored)."""

    durations: np.ndarray
    failures: np.ndarray
    exits: np.ndarray

    @classmethod
    def of(cls, survival_df: DataFrame) -> "LifeTable":
        """Build a life table by aggregating survival data by duration."""
        counts = (
            survival_df.groupBy("duration_days")
            .agg(F.sum("event"), count("*"))
            .toArrow()
        )
        return cls(
            *(column.to_numpy() for column in counts.sort_by("duration_days").columns)
        )

    def nearest(self, days: int) -> int:
        """Return the observed duration closest to `days`, preferring the shorter on ties."""
        return int(self.durations[np.abs(self.durations - days).argmin()])


def kaplan_meier(
    survival_df: DataFrame, by: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Estimate each group's survival probability at each of its observed durations."""
    counts_df = survival_df.withColumns({"exits": lit(1), "failures": col("event")})
    return kaplan_meier_from_counts(counts_df, by, min_rows)


def kaplan_meier_from_counts(
    counts_df: DataFrame, by: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Compute `kaplan_meier` from partial `exits` and `failures` counts by group and duration."""
    window = Window.partitionBy(*by).orderBy("duration_days")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exits = col("exits")
    failures = col("failures")
    return (
        counts_df.groupBy(*by, "duration_days")
        .agg(F.sum(exits).alias("exits"), F.sum(failures).alias("failures"))
        .withColumn("size", F.sum(exits).over(group_window))
        .withColumn("at_risk", col("size") - F.sum(exits).over(running_window) + exits)
        .filter(col("size") >= min_rows)
        .select(
            *by,
            "duration_days",
            "at_risk",
            failures,
            (exits - failures).alias("censored"),
            product(1 - failures / col("at_risk"))
            .over(running_window)
            .alias("survival"),
        )
    )
