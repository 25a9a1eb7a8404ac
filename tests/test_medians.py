"""Tests for exact medians when there are too many groups to collect histograms on the driver."""

import numpy as np
import pandas as pd

from gridwear.operators import quantiles


def test_only_values_near_each_median_are_ranked(spark, monkeypatch):
    rng = np.random.default_rng(0)
    groups = {str(size): rng.lognormal(4, 1, size) for size in (1, 2, 3, 1000, 1001)}
    groups |= {
        "signs": [-2.0, -1.0, 0.0, 7.0],
        "close": 5 + np.arange(6) / 1e6,
        "tied": [3.0] * 4,
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )
    ranked_row_counts = []
    original_running_totals = quantiles.running_totals

    def spy_running_totals(counts, *args, **kwargs):
        ranked_row_counts.append(counts.count())
        return original_running_totals(counts, *args, **kwargs)

    monkeypatch.setattr(quantiles, "running_totals", spy_running_totals)
    actual = quantiles.medians_by_group(
        spark.createDataFrame(pdf), "key", "value", few=2
    ).collect()
    assert sorted(actual) == sorted(
        (key, len(values), np.median(values)) for key, values in groups.items()
    )
    assert 0 < sum(ranked_row_counts) < len(pdf) / 20
