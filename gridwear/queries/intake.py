"""Ingestion queries for CSV extracts, the fault log, the asset register and external scores."""

from pyspark.sql import DataFrame, SparkSession

from gridwear.operators import cleaning
from gridwear.plans import intake, tables
from gridwear.plans.job import job
from gridwear.queries import data
from gridwear.sources import extracts, inputs, schemas
from gridwear.sources.warehouse import Warehouse


def _read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = data.path(data_dir, data.EXTRACT_LINES)
    return inputs.spread(inputs.read_table(spark, path), path, extracts.LINE_KEY)


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's normalised header and whether it has the required columns."""
    return extracts.check_headers(
        inputs.read_table(spark, data.path(data_dir, data.EXTRACT_LINES))
    )


def load_fault_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load fault CSVs into a common schema, quarantining invalid files and malformed lines."""
    lines = _read_extract_lines(spark, data_dir)
    return intake.load_extracts(Warehouse(spark, output_dir), lines, "faults")


def load_register_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load register CSVs into a common typed schema, quarantining invalid files and lines."""
    lines = _read_extract_lines(spark, data_dir)
    return intake.load_extracts(Warehouse(spark, output_dir), lines, "register")


def typed_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fault records with id and type normalised and dates and numbers parsed."""
    return cleaning.cast_fault_log(data.read_repartitioned_faults(spark, data_dir))


@job
def clean_fault_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return complete, consistent faults of plausible duration; also write rejects."""
    screen = data.load_fault_log(spark, data_dir).screen
    outputs = {
        tables.EVENTS: screen.events(),
        tables.REJECTED_FAULTS: screen.rejected(),
    }
    return Warehouse(spark, output_dir).write_all(outputs)[tables.EVENTS]


def rejected_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected faults with the failed rule and reasons, so they can be fixed upstream."""
    return data.load_fault_log(spark, data_dir).screen.rejected()


def clean_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed register rows that have an id and an installation date."""
    register = cleaning.clean_register(data.raw_register(spark, data_dir))
    return Warehouse(spark, output_dir).write(tables.REGISTER, register)


@job
def temporal_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the faults with inconsistent timestamps, listing all reasons for each."""
    issues = data.load_fault_log(spark, data_dir).screen.temporal_issues()
    return Warehouse(spark, output_dir).write(tables.TEMPORAL_ISSUES, issues)


@job
def duration_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the faults whose duration exceeds a robust log-scale outlier threshold."""
    outliers = data.load_fault_log(spark, data_dir).screen.outliers()
    return Warehouse(spark, output_dir).write(tables.DURATION_OUTLIERS, outliers)


def approx_outlier_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier threshold from approximate medians and the count of faults above it."""
    return data.load_fault_log(spark, data_dir).screen.approximate_cutoff()


@job
def fault_events_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean faults to CSV and read them back as a downstream stage would."""
    warehouse = Warehouse(spark, output_dir)
    export_name = "exports/fault_events"
    warehouse.export_csv(export_name, data.load_fault_log(spark, data_dir).events)
    return warehouse.read_csv(export_name, schemas.FAULT_EVENTS)


def outside_score_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the external score lists as asset id and score, with the source column names."""
    score_lists = data.load_external_score_lists(spark, data_dir)
    required_scores = score_lists.pof.unionByName(score_lists.cof)
    return (
        required_scores
        if score_lists.static is None
        else required_scores.unionByName(score_lists.static)
    )


def current_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest valid delivered probability per asset, model and horizon."""
    scoring_runs = data.read_scoring_runs(spark, data_dir)
    return intake.apply_scoring_runs(Warehouse(spark, output_dir), scoring_runs)
