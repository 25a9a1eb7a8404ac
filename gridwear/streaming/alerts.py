"""Raise an alert as soon as an asset has a burst of three faults within 90 days.

A late report can move an alert earlier but never later, so start times after an asset's first burst
can be discarded, and before it there are at most two in any 90-day window. The few remaining start
times are the asset's keyed state, and a micro-batch reads state only for the assets it contains.
Each task applies the same pruning before the shuffle, so even a skewed asset with a third of all
reports shuffles little data.
"""

from array import array
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_add
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridwear.functions.time import SECONDS_PER_DAY, timestamp_ntz_lit, seconds_between
from gridwear.operators.chronic import BURST_WINDOW_DAYS, BURST_MIN_FAULTS
from gridwear.sources.warehouse import Warehouse
from gridwear.streaming import sinks
from gridwear.streaming.intake import filter_accepted_reports

ALERTS = sinks.KeyedTable("chronic_alerts", ("asset_id",))

# Start times are passed as seconds since this epoch to avoid time zone conversions.
_EPOCH = date(1970, 1, 1)
_ALERT_COLUMNS = pd.Index(["asset_id", "alert_at", "burst_started_at"])


def _burst_end_mask(assets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a mask of the faults that end a burst. Input must be sorted by asset and start."""
    first_idx = np.arange(len(starts)) - (BURST_MIN_FAULTS - 1)
    in_window = (
        starts - starts.take(first_idx, mode="clip")
        < BURST_WINDOW_DAYS * SECONDS_PER_DAY
    )
    return (
        (first_idx >= 0) & (assets == assets.take(first_idx, mode="clip")) & in_window
    )


def truncate_after_first_burst(
    assets: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort faults by asset index and start time, dropping those after each asset's first burst."""
    order = np.lexsort((starts, assets))
    assets, starts = assets[order], starts[order]
    is_burst_end = _burst_end_mask(assets, starts)
    prior_bursts = is_burst_end.cumsum() - is_burst_end
    keep_mask = prior_bursts == prior_bursts[np.searchsorted(assets, assets)]
    return assets[keep_mask], starts[keep_mask]


def _prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["asset_id"].dictionary_encode()
        assets, starts = truncate_after_first_burst(
            ids.indices.to_numpy(), batch["start"].to_numpy()
        )
        bounds = np.searchsorted(assets, np.arange(len(ids.dictionary) + 1))
        offsets = (bounds * starts.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(starts)]
        packed_starts = pa.Array.from_buffers(pa.binary(), len(ids.dictionary), buffers)
        yield pa.record_batch({"asset_id": ids.dictionary, "starts": packed_starts})


def _find_first_burst(starts: list[int]) -> tuple[list[int], tuple[int, int] | None]:
    """Return an asset's start times through its first burst, and that burst's (end, start) or None.

    This runs for every asset on small inputs, where lists are much faster than NumPy arrays.
    """
    starts = sorted(starts)
    for stop, (burst_start, burst_end) in enumerate(
        zip(starts, starts[BURST_MIN_FAULTS - 1 :]), BURST_MIN_FAULTS
    ):
        if burst_end - burst_start < BURST_WINDOW_DAYS * SECONDS_PER_DAY:
            return starts[:stop], (burst_end, burst_start)
    return starts, None


def _update_asset_state(
    key: tuple[str], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    starts, previous_alert = _find_first_burst(state.get[0] if state.exists else [])
    alert = previous_alert
    for pdf in arrivals:
        starts, alert = _find_first_burst(
            [*starts, *array("q", b"".join(pdf["starts"].values))]
        )
    state.update((starts,))
    if alert != previous_alert:
        yield pd.DataFrame(
            np.array([[*key, *alert]], object), columns=_ALERT_COLUMNS, dtype=object
        )


def detect_alert_changes(faults_df: DataFrame) -> DataFrame:
    """Emit new and updated alerts from a stream with `asset_id` and `started_at` columns."""
    start = seconds_between(timestamp_ntz_lit(_EPOCH), col("started_at")).alias("start")
    pruned_df = faults_df.select("asset_id", start).mapInArrow(
        _prune_batches, "asset_id string, starts binary"
    )
    changes_df = pruned_df.groupBy("asset_id").applyInPandasWithState(
        _update_asset_state,
        "asset_id string, alert_at bigint, burst_started_at bigint",
        "starts array<bigint>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    timestamp_cols = {
        c: timestamp_add("second", c, timestamp_ntz_lit(_EPOCH))
        for c in changes_df.columns[1:]
    }
    return changes_df.withColumns(timestamp_cols)


def start_alerts(
    raw_faults: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the alerts table, with one row per asset that had a burst."""
    return ALERTS.keep_current(
        detect_alert_changes(filter_accepted_reports(raw_faults)), warehouse, every
    )
