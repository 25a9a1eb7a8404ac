"""Tests for an asset's point-in-time fault history at multiple cutoffs."""

from datetime import date, datetime

from pyspark.sql.functions import lit

from gridwear.operators.history import compute_mean_fault_gaps


def test_mean_fault_gaps_include_faults_up_to_midnight_of_each_cutoff(frame):
    starts = [
        datetime(2024, 1, *day_hour)
        for day_hour in [(1, 12), (4, 0), (4, 0), (4, 23), (9, 1)]
    ]
    events = frame(
        "asset_id string, started_at timestamp_ntz", [("a", start) for start in starts]
    )
    cutoffs = [date(2024, 1, day) for day in (1, 4, 5, 20)]
    assert sorted(
        compute_mean_fault_gaps(events, ["asset_id"], lit(cutoffs)).collect()
    ) == [
        ("a", cutoffs[1], 3, starts[2], 2 / 2),
        ("a", cutoffs[2], 4, starts[3], 2 / 3),
        ("a", cutoffs[3], 5, starts[4], 6 / 4),
    ]
