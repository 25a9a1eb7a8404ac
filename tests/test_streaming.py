"""Tests that streaming jobs produce the same tables regardless of arrival order and batching."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from gridwear.sources.inputs import read_fault_stream
from gridwear.sources.warehouse import Warehouse
from gridwear.streaming import alerts, intake, sinks, totals
from tests.compare import assert_same_rows, run_reference_query


@pytest.fixture
def deliver(spark, rough_dir, tmp_path):
    """Return a function that lands selected thirds of the shuffled log and returns the stream."""
    fault_log = pq.read_table(Path(rough_dir, "raw_faults.parquet"))
    chunks = np.array_split(np.random.default_rng(0).permutation(fault_log.num_rows), 3)
    (landing_dir := tmp_path / "landing").mkdir()

    def deliver(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                fault_log.take(chunks[chunk_id]), landing_dir / f"{chunk_id}.parquet"
            )
        return read_fault_stream(spark, str(landing_dir), files_per_batch=1)

    return deliver


class FailAfterWrite(Warehouse):
    """Warehouse that fails after writing a batch, before the stream commits it to the checkpoint."""

    def append_new(self, *args):
        super().append_new(*args)
        raise OSError("stopped")


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (totals.start_asset_state, totals.ASSET_STATE, "stream_asset_fault_state"),
        (totals.start_monthly_faults, totals.MONTHLY_FAULTS, "stream_monthly_faults"),
        (alerts.start_alerts, alerts.ALERTS, "stream_chronic_alerts"),
    ],
    ids=["assets", "months", "alerts"],
)
def test_output_matches_reference_with_late_reports_and_replayed_batch(
    spark, warehouse, deliver, rough_dir, start, table, statement
):
    start(deliver(0), warehouse).awaitTermination()
    with pytest.raises(StreamingQueryException, match="stopped"):
        start(deliver(1), FailAfterWrite(spark, warehouse.root)).awaitTermination()
    start(deliver(2), Warehouse(spark, warehouse.root)).awaitTermination()
    assert_same_rows(
        table.read(warehouse).toArrow(), run_reference_query(statement, rough_dir)
    )


def test_late_reports_create_and_backdate_alert(spark, frame, warehouse, tmp_path):
    schema = "asset_id string, started_at timestamp_ntz"
    landing_dir = str(tmp_path / "landing")
    alert_hours, state_row_counts = [], []
    other_reports = [(f"other {i}", datetime(2020, 1, 1)) for i in range(500)]
    for hours in [(20, 21), (10, 22), (5, *[23] * 30_000), (2,)]:
        reports = [("a", datetime(2024, 3, 10, hour)) for hour in hours]
        frame(schema, reports + other_reports * (not alert_hours)).write.parquet(
            landing_dir, "append"
        )
        changes = alerts.detect_alert_changes(
            spark.readStream.schema(schema).parquet(landing_dir)
        )
        (
            query := alerts.ALERTS.keep_current(changes, warehouse, None)
        ).awaitTermination()
        current_alerts = alerts.ALERTS.read(warehouse).collect()
        alert_hours.append(
            [(row.burst_started_at.hour, row.alert_at.hour) for row in current_alerts]
        )
        (state_metrics,) = query.lastProgress.stateOperators
        state_row_counts.append(
            (state_metrics.numRowsUpdated, state_metrics.numRowsTotal)
        )
    assert alert_hours == [[], [(10, 21)], [(5, 20)], [(2, 10)]]
    assert state_row_counts == [(501, 501), (1, 501), (1, 501), (1, 501)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20)), min_size=1),
        min_size=1,
    )
)
def test_starts_are_truncated_after_first_burst_regardless_of_batching(batches):
    month_seconds = 30 * 86_400
    state = np.zeros((2, 0), int)
    for batch in batches:
        pruned_batch = alerts.truncate_after_first_burst(
            *np.array(batch).T * [[1], [month_seconds]]
        )
        state = np.array(
            alerts.truncate_after_first_burst(*np.hstack([state, pruned_batch]))
        )
    for asset in range(3):
        starts = sorted(
            start for batch in batches for key, start in batch if key == asset
        )
        windows = (
            [start for start in starts if end - 3 < start <= end] for end in starts
        )
        actual = (state[1, state[0] == asset] // month_seconds).tolist()
        if burst := next((window for window in windows if len(window) >= 3), None):
            assert (actual[-3], actual[-1]) == (burst[0], burst[-1])
        else:
            assert actual == starts


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-20, 20), min_size=1))
def test_batch_pruning_packs_starts_and_matches_single_asset_pruning(months):
    starts = np.array(months) * 30 * 86_400
    (pruned,) = alerts._prune_batches(
        [pa.record_batch({"asset_id": ["a"] * len(starts), "start": starts})]
    )
    retained_starts, alert = alerts._find_first_burst(starts.tolist())
    assert (
        np.frombuffer(pruned["starts"][0].as_py(), np.int64).tolist() == retained_starts
    )
    assert alert is None or alert == (retained_starts[-1], retained_starts[-3])


def test_keyed_table_compaction_drops_superseded_rows(frame, warehouse):
    table = sinks.KeyedTable("t", ("key",), batches_per_rewrite=3)
    row_counts = []
    for batch_id, keys in [
        (0, "ab"),
        (1, "bc"),
        (1, "bc"),
        (2, "c"),
        (2, "c"),
        (3, ""),
    ]:
        updates_df = frame("key string, seen int", [(key, batch_id) for key in keys])
        table.upsert(warehouse, updates_df, batch_id)
        row_counts.append(warehouse.read("t").count())
    assert row_counts == [2, 4, 4, 3, 3, 3]
    assert sorted(table.read(warehouse).collect()) == [("a", 0), ("b", 1), ("c", 2)]


def test_intake_routes_each_report_exactly_once_across_restarts(
    warehouse, deliver, rough_dir
):
    for chunk_ids in ([0], [1, 2], []):
        intake.start_intake(deliver(*chunk_ids), warehouse).awaitTermination()
    routed_df = intake.read_intake(warehouse, intake.EVENTS, intake.QUARANTINE)
    assert_same_rows(
        routed_df.toArrow(), run_reference_query("stream_fault_intake", rough_dir)
    )
    statuses = intake.read_intake(warehouse, intake.EVENTS).select("status").distinct()
    assert statuses.collect() == [("accepted",)]
