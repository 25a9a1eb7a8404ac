"""Shared utilities for warehouse jobs."""

import logging
from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from gridwear.errors import FitError
from gridwear.operators.observation import get_date_range
from gridwear.plans import tables
from gridwear.sources.scratch import scratch_scope, create_local_df
from gridwear.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 50


def job(run: Callable) -> Callable:
    """Decorate a function so that its scratch tables are cleaned up when it exits.

    The function's first argument must be a `Warehouse` or a `SparkSession`, and its result must
    not depend on any scratch table.
    """

    @wraps(run)
    def wrapper(context: Warehouse | SparkSession, /, *args, **kwargs):
        with scratch_scope(
            context.spark if isinstance(context, Warehouse) else context
        ):
            return run(context, *args, **kwargs)

    return wrapper


def write_report(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write a small diagnostic table and log its first rows."""
    report = warehouse.write(name, df)
    if log.isEnabledFor(logging.INFO):
        for row in report.take(_MAX_LOGGED_ROWS):
            log.info("%s: %s", name, row.asDict())
    return report


def handle_fit_error(spark: SparkSession, error: FitError, schema: str) -> DataFrame:
    """Log that a model could not be fitted and return an empty DataFrame with `schema`."""
    log.warning("no model was fitted: %s", error)
    return create_local_df(spark, [], schema)


def read_as_of_date(warehouse: Warehouse) -> date | None:
    """Return the last date of the fault log, as recorded by the preparation stage."""
    return get_date_range(warehouse.read(tables.RUN_METADATA))[1]


def _read_input_fingerprint(warehouse: Warehouse, table_name: str) -> str | None:
    return (
        warehouse.read(table_name).first().inputs if warehouse.has(table_name) else None
    )


def record_fit_inputs(warehouse: Warehouse) -> None:
    """Record the most recently prepared input files as the lineage of the fitted scores."""
    if warehouse.has(tables.PREPARED_INPUTS):
        warehouse.write(tables.FIT_INPUTS, warehouse.read(tables.PREPARED_INPUTS))


def should_use_fitted_scores(warehouse: Warehouse, delivered: bool) -> bool:
    """Return True if fitted scores exist for the prepared inputs and `delivered` is not set."""
    if delivered or not warehouse.has(tables.ENSEMBLE):
        return False
    lineage_tables = tables.FIT_INPUTS, tables.PREPARED_INPUTS
    fit_fingerprint, prepared_fingerprint = (
        _read_input_fingerprint(warehouse, name) for name in lineage_tables
    )
    if fit_fingerprint != prepared_fingerprint:
        log.warning(
            "going on without the fitted scores, which are of other inputs; fit again"
        )
    return fit_fingerprint == prepared_fingerprint
