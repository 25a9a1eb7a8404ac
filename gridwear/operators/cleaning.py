"""From raw text to typed rows, and the rules that decide which faults are believed."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expm1,
    inline,
    isnull,
    lit,
    log1p,
    struct,
    when,
)

from gridwear.functions.numbers import double_lit, finite_or_null
from gridwear.functions.text import clean_asset_type, normalize_id, parse_number
from gridwear.functions.time import parse_timestamp, seconds_between
from gridwear.operators.quantiles import approximate_quantiles, median_and_mad
from gridwear.sources.schemas import FAULT_EVENTS
from gridwear.sources.scratch import materialize

MILLISECONDS_PER_MINUTE = 60_000
# A log whose median duration is above this states its durations in milliseconds.
MILLISECOND_MEDIAN_THRESHOLD = 10_000
MISMATCH_TOLERANCE_MINUTES = 5
OUTLIER_Z_THRESHOLD = 6
# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826
MIN_MAD = 1e-6

FAULT_OUTCOMES = (
    "missing_id",
    "incomplete",
    "temporal",
    "non_positive",
    "outlier",
    "kept",
)
REGISTER_OUTCOMES = ("missing_id", "incomplete", "kept")

_PARSERS = {
    "asset_id": normalize_id,
    "asset_type": clean_asset_type,
    "duration_raw": parse_number,
    "maintenance_count": parse_number,
    "kva": parse_number,
    "days_since_maintenance": parse_number,
}


def parse_columns(raw: DataFrame) -> DataFrame:
    """Clean the id and type and read the dates and numbers among a table's columns.

    Unreadable text, NaN and infinities become null. No row is dropped.
    """
    parsers = {
        name: parse_timestamp if name.endswith("_at") else _PARSERS.get(name)
        for name in raw.columns
    }
    parsed = raw.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items() if parse}
    )
    return parsed.withColumns(
        {
            name: finite_or_null(col(name))
            for name, kind in parsed.dtypes
            if kind == "double"
        }
    )


def add_pushdown_barrier(parsed: DataFrame) -> DataFrame:
    """The same rows, behind a step that filters cannot be pushed through.

    Pushed down, a filter on a parsed column would parse it again for every mention.
    """
    return parsed.select(inline(array(struct("*"))))


def register_outcome() -> Column:
    """Why a parsed register row is dropped, or "kept"."""
    return (
        when(isnull("asset_id"), "missing_id")
        .when(isnull("installed_at"), "incomplete")
        .otherwise("kept")
    )


def clean_register(raw_register: DataFrame) -> DataFrame:
    """The typed register rows that have an id and an installation date. Repeats stay."""
    return add_pushdown_barrier(parse_columns(raw_register)).filter(
        register_outcome() == "kept"
    )


def infer_units_per_minute(parsed: DataFrame) -> int:
    """60,000 if the log's durations are milliseconds, judged by their exact median; else 1.

    Counting the values on either side of the threshold settles this without sorting them.
    """
    duration = col("duration_raw")
    large = duration > MILLISECOND_MEDIAN_THRESHOLD
    above, below, middle = (
        parsed.filter(col("asset_id").isNotNull())
        .agg(
            count_if(large),
            count_if(~large),
            (F.min(when(large, duration)) + F.max(when(~large, duration))) / 2,
        )
        .first()
    )
    milliseconds = above > below or (
        above == below > 0 and middle > MILLISECOND_MEDIAN_THRESHOLD
    )
    return MILLISECONDS_PER_MINUTE if milliseconds else 1


def convert_duration_to_minutes(parsed: DataFrame, units: int) -> DataFrame:
    """Replace `duration_raw` by `outage_minutes`."""
    minutes = parsed.withColumn("duration_raw", col("duration_raw") / units)
    return minutes.withColumnRenamed("duration_raw", "outage_minutes")


def cast_fault_log(raw_faults: DataFrame) -> DataFrame:
    """Every row of the fault log, typed and with its duration in minutes."""
    parsed = parse_columns(raw_faults)
    return convert_duration_to_minutes(parsed, infer_units_per_minute(parsed))


def _temporal_violations() -> dict[str, Column]:
    difference = F.abs(col("elapsed_minutes") - col("outage_minutes"))
    return {
        "ended<started": col("ended_at") < col("started_at"),
        "started<install": col("started_at") < col("installed_at"),
        # The allowance keeps a difference of exactly five minutes from failing on float error.
        "duration_mismatch": difference > MISMATCH_TOLERANCE_MINUTES + 1e-9,
    }


def _temporal_violation_reasons() -> Column:
    return concat_ws(
        "|", *(when(holds, name) for name, holds in _temporal_violations().items())
    )


def parse_faults(raw_faults: DataFrame) -> DataFrame:
    """Parse the log and apply the rules that hold whatever unit its durations are in.

    Adds `elapsed_minutes` and `rejected_by`, which is null for a row that has passed so far.
    """
    contradicts = _temporal_violations()
    elapsed = seconds_between(col("started_at"), col("ended_at")) / 60
    incomplete = (
        isnull("installed_at") | isnull("elapsed_minutes") | isnull("duration_raw")
    )
    rejected_by = (
        when(isnull("asset_id"), "missing_id")
        .when(incomplete, "incomplete")
        .when(contradicts["ended<started"] | contradicts["started<install"], "temporal")
    )
    parsed = parse_columns(raw_faults).withColumn("elapsed_minutes", elapsed)
    return parsed.withColumn("rejected_by", rejected_by)


def validate_durations(parsed: DataFrame, units: int) -> DataFrame:
    """Carry on from `parse_faults` with the rules that need the duration in minutes."""
    rejected_by = coalesce(
        "rejected_by",
        when(_temporal_violations()["duration_mismatch"], "temporal"),
        when(col("outage_minutes") <= 0, "non_positive"),
    )
    return convert_duration_to_minutes(parsed, units).withColumn(
        "rejected_by", rejected_by
    )


@dataclass(frozen=True)
class DurationSpread:
    """The median and the MAD of ln(1 + minutes); both None for a log without faults."""

    log_median: float | None
    log_mad: float | None

    @classmethod
    def exact(cls, faults: DataFrame) -> "DurationSpread":
        """Measure stored faults."""
        return cls(*median_and_mad(faults, log1p("outage_minutes")))

    @classmethod
    def sketched(cls, faults: DataFrame) -> "DurationSpread":
        """Measure stored faults to within 0.01% of the true ranks."""
        logs = log1p("outage_minutes")
        (centre,) = approximate_quantiles(faults, logs, [0.5])
        (mad,) = approximate_quantiles(faults, F.abs(logs - double_lit(centre)), [0.5])
        return cls(centre, mad)

    @property
    def log_limit(self) -> float | None:
        """The largest ln(1 + minutes) that is not an outlier."""
        if self.log_median is None:
            return None
        return self.log_median + OUTLIER_Z_THRESHOLD * MAD_TO_STDDEV * (
            self.log_mad or MIN_MAD
        )


class FaultScreen:
    """A fault log with the verdict on each row, and the tables that follow from the verdicts.

    The duration unit and the outlier limit are statistics of the whole log. It is therefore
    parsed once and stored, and those statistics come from scans of a few narrow columns.
    """

    def __init__(self, parsed: DataFrame):
        """`parsed` is a stored result of `parse_faults`."""
        units = infer_units_per_minute(parsed)
        passing = isnull("rejected_by")
        self._checked = validate_durations(parsed, units)
        # Filtering first as well puts the stored verdict into the Parquet scan.
        self._plausible = validate_durations(parsed.filter(passing), units).filter(
            passing
        )

    @classmethod
    def of(cls, raw_faults: DataFrame) -> "FaultScreen":
        """Screen a raw fault log."""
        return cls(materialize(parse_faults(raw_faults)))

    @cached_property
    def spread(self) -> DurationSpread:
        """The spread of the durations that passed all rules on single rows."""
        return DurationSpread.exact(self._plausible)

    def _is_outlier(self) -> Column:
        return log1p("outage_minutes") > (self.spread.log_limit or math.inf)

    def outcomes(self) -> DataFrame:
        """Every row, with the first rule that rejects it, or "kept", as its `outcome`."""
        outcome = coalesce(
            "rejected_by", when(self._is_outlier(), "outlier"), lit("kept")
        )
        return self._checked.withColumn("outcome", outcome).drop("rejected_by")

    def kept(self) -> DataFrame:
        """The clean faults with all their columns. Repeated reports all stay."""
        return self._plausible.filter(~self._is_outlier()).drop(
            "rejected_by", "elapsed_minutes"
        )

    def events(self) -> DataFrame:
        """The clean faults without the attributes of their assets."""
        return self.kept().select(*FAULT_EVENTS)

    def rejected(self) -> DataFrame:
        """Every fault that is not an event, with its `outcome` and the `reasons` for it."""
        outcome = col("outcome")
        reasons = (
            when(outcome == "temporal", _temporal_violation_reasons())
            .otherwise(outcome)
            .alias("reasons")
        )
        return (
            self.outcomes()
            .filter(outcome != "kept")
            .select(*FAULT_EVENTS, outcome, reasons)
        )

    def temporal_issues(self) -> DataFrame:
        """The faults whose times contradict each other, with every reason."""
        return self._checked.filter(col("rejected_by") == "temporal").select(
            "row_no",
            "asset_id",
            "installed_at",
            "started_at",
            "ended_at",
            "outage_minutes",
            "elapsed_minutes",
            _temporal_violation_reasons().alias("reasons"),
        )

    def outliers(self) -> DataFrame:
        """The faults that last impossibly long, with the median and the cut-off in minutes."""
        return self._plausible.filter(self._is_outlier()).select(
            "row_no",
            "asset_id",
            "asset_type",
            "started_at",
            "outage_minutes",
            expm1(double_lit(self.spread.log_median)).alias("median_minutes"),
            expm1(double_lit(self.spread.log_limit)).alias("cutoff_minutes"),
        )

    def approximate_cutoff(self) -> DataFrame:
        """One row: the outlier cut-off from sketched medians, and the exact count above it."""
        spread = DurationSpread.sketched(self._plausible)
        cutoff = expm1(double_lit(spread.log_limit))
        return self._plausible.agg(
            count("*").alias("faults"),
            double_lit(spread.log_median).alias("log_median"),
            double_lit(spread.log_mad).alias("log_mad"),
            cutoff.alias("cutoff_minutes"),
            count_if(col("outage_minutes") > cutoff).alias("outliers"),
        )
