"""Monthly refresh of the chronic state table.

Parsing is incremental: only the new delivery is parsed. However, the duration unit, outlier
threshold and as-of date depend on the full log, so any asset can change. Counts are therefore
recomputed from the stored parsed log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from gridwear.operators import chronic, cleaning, observation
from gridwear.plans.job import job
from gridwear.sources import schemas
from gridwear.sources.warehouse import Warehouse

PARSED_LOG = "parsed_fault_log"
CHRONIC_STATE = "chronic_state"
CHRONIC_CHANGES = "chronic_changes"


def diff_states(old_state: DataFrame, new_state: DataFrame) -> DataFrame:
    """Return the change type, old chronic level and new values for each asset in either state."""
    value_columns = [name for name in new_state.columns if name != "asset_id"]
    before, after = col("before"), col("after")
    old_level = before["chronic_level"].alias("old_level")
    change_kind = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    return (
        old_state.select("asset_id", struct(*value_columns).alias("before"))
        .join(
            new_state.select("asset_id", struct(*value_columns).alias("after")),
            "asset_id",
            "full",
        )
        .select("asset_id", change_kind.alias("change_kind"), old_level, "after.*")
    )


@job
def merge_delivery(
    warehouse: Warehouse, delivery: DataFrame, raw_register: DataFrame
) -> DataFrame:
    """Ingest raw faults, update the stored chronic state and return the change set.

    Faults are deduplicated on `row_no`, so replaying a delivery is idempotent. Inserts, updates
    and deletes are committed in one atomic table swap, so an interrupted run never leaves a
    partial merge. The change set is written before the swap, so an interruption cannot lose it.
    """
    parsed = cleaning.parse_faults(
        delivery.select("row_no", *schemas.REQUIRED_IN_FAULTS)
    )
    events = cleaning.FaultScreen(
        warehouse.append_new(PARSED_LOG, parsed, ["row_no"])
    ).events()
    log_end = observation.get_latest_fault_start(events)
    register = cleaning.clean_register(
        raw_register.select(*schemas.REQUIRED_IN_REGISTER)
    )
    new_state = chronic.compute_chronic_state(
        events, register, log_end and log_end.date()
    )
    old_state = (
        warehouse.read(CHRONIC_STATE)
        if warehouse.has(CHRONIC_STATE)
        else new_state.limit(0)
    )
    changes = warehouse.write(CHRONIC_CHANGES, diff_states(old_state, new_state))
    warehouse.write(
        CHRONIC_STATE,
        changes.filter("change_kind != 'deleted'").select(new_state.columns),
    )
    return changes


def merge_latest_delivery(
    warehouse: Warehouse, raw_faults: DataFrame, raw_register: DataFrame
) -> DataFrame:
    """Merge the new records from a full fault log.

    An empty warehouse is first backfilled with everything before the latest `delivered_on`, so
    the returned change set reflects only the latest delivery.
    """
    if warehouse.has(CHRONIC_STATE):
        return merge_delivery(warehouse, raw_faults, raw_register)
    is_latest = col("delivered_on").eqNullSafe(
        raw_faults.agg(F.max("delivered_on")).first()[0]
    )
    merge_delivery(warehouse, raw_faults.filter(~is_latest), raw_register)
    return merge_delivery(warehouse, raw_faults.filter(is_latest), raw_register)
