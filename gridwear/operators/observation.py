"""The observation window of the cleaned fault log. Its end is the pipeline's as-of date."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit

from gridwear.errors import InsufficientHistoryError
from gridwear.functions.time import DAYS_PER_YEAR, days_between

MIN_HISTORY_YEARS = 2
FORECAST_DAYS = 365


def get_latest_fault_start(events: DataFrame) -> datetime | None:
    """Return the latest fault start time across all assets, or None if there are no faults."""
    return events.agg(F.max("started_at")).first()[0]


def compute_observation_window(
    events: DataFrame, min_years: float = MIN_HISTORY_YEARS
) -> DataFrame:
    """Return a single row with the log's time span, as-of date and training cutoff.

    `span_ok` and `training_ok` indicate whether the full log and the part before the cutoff,
    respectively, cover at least `min_years`.
    """
    first_start = col("first_start")
    last_start = col("last_start")
    cutoff = date_sub(last_start.cast("date"), FORECAST_DAYS)
    span = days_between(first_start, last_start)
    training_span = days_between(first_start, cutoff.cast("timestamp_ntz"))
    min_days = min_years * DAYS_PER_YEAR
    return events.agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    ).withColumns(
        {
            "as_of": last_start.cast("date"),
            "span_days": span,
            "span_years": span / DAYS_PER_YEAR,
            "span_ok": coalesce(span >= min_days, lit(False)),
            "training_cutoff": cutoff,
            "training_ok": coalesce(training_span >= min_days, lit(False)),
        }
    )


def require_min_history(window: DataFrame) -> None:
    """Raise `InsufficientHistoryError` if the observation window is too short."""
    row = window.first()
    if not row.span_ok:
        raise InsufficientHistoryError(
            f"the clean faults span only {row.span_days or 0} days"
        )


def build_run_metadata(window: DataFrame) -> DataFrame:
    """Unpivot an observation window into `parameter` and `value` rows for downstream consumers."""
    return window.select(
        col("first_start").cast("date").cast("string").alias("DATA_START_DATE"),
        col("as_of").cast("string").alias("DATA_END_DATE"),
        col("span_days").cast("string").alias("DATA_SPAN_DAYS"),
        col("span_years").cast("decimal(9, 2)").cast("string").alias("DATA_SPAN_YEARS"),
    ).unpivot([], None, "parameter", "value")


def get_date_range(metadata: DataFrame) -> tuple[date | None, date | None]:
    """Return the log's start and end dates from the four-row output of `build_run_metadata`."""
    values = dict(metadata.collect())
    start = values.get("DATA_START_DATE")
    end = values.get("DATA_END_DATE")
    return start and date.fromisoformat(start), end and date.fromisoformat(end)
