"""Tests for each asset's peak fault count within a short sliding window."""

from datetime import date, datetime, timedelta

import numpy as np

from gridwear.operators import chronic, ordering


def test_peak_counts_are_exact_at_window_boundaries_without_materializing_faults(
    frame, monkeypatch
):
    rng = np.random.default_rng(0)
    window = timedelta(chronic.BURST_WINDOW_DAYS)
    # Many faults share a timestamp or are one window apart, exactly or off by one second.
    offsets_by_asset = rng.integers((-6, -1), (7, 2), (60, 9, 2)).tolist()
    starts_by_asset = {
        str(asset): [
            datetime(1970, 1, 1) + timedelta(30 * n, s)
            for n, s in offsets[: 1 + asset % 9]
        ]
        for asset, offsets in enumerate(offsets_by_asset)
    }
    expected = {"quiet": (0, None)}
    for asset, starts in starts_by_asset.items():
        negated_count, peak_at = min(
            (-sum(end - window < start <= end for start in starts), end)
            for end in starts
        )
        expected[asset] = -negated_count, peak_at
    faults = [
        (asset, start) for asset, starts in starts_by_asset.items() for start in starts
    ]
    events_df = frame("asset_id string, started_at timestamp_ntz", faults)
    assets = [
        (asset, datetime(1960, 1, 1), len(starts_by_asset.get(asset, [])))
        for asset in expected
    ]
    master_df = frame(
        "asset_id string, installed_at timestamp_ntz, fault_count long", assets
    )
    materialized_dfs = []
    original_materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    flags = chronic.compute_short_window_flags(
        master_df, events_df, date(1971, 1, 1)
    ).collect()
    assert {
        row.asset_id: (row.max_faults_90d, row.peak_at) for row in flags
    } == expected
    assert not materialized_dfs
