"""Tests that backtests accept any estimator and never leak test rows into training."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from gridwear.models.walk_forward import run_walk_forward_backtest
from gridwear.plans import tables
from gridwear.queries import stages
from gridwear.sources.warehouse import Warehouse


class SpyClassifier(Estimator):
    """A logistic regression that records the training rows of each fit."""

    def __init__(self):
        super().__init__()
        self.seen = []

    def _fit(self, dataset):
        self.seen.append(dataset.drop("features").toPandas())
        return LogisticRegression(maxIter=5).fit(dataset)


@pytest.fixture(scope="module")
def snapshot(spark):
    """Synthetic forecasting rows: past faults predict the label; the oldest assets never fail."""
    rng, size = np.random.default_rng(5), 1202
    fault_counts = rng.poisson(3, size)
    will_fail = rng.random(size) < 1 / (1 + np.exp(3.5 - fault_counts))
    data = {
        "cutoff": date(2024, 1, 1),
        "asset_id": [f"a{index:04d}" for index in range(size)],
        "asset_type": rng.choice(["Hat", "Trafo", None], size),
        "installed_at": [
            datetime(2000, 1, 1) + timedelta(days=index // 7) for index in range(size)
        ],
        "past_faults": fault_counts,
        "label": (will_fail & (np.arange(size) >= 302)).astype("int32"),
        **{
            name: rng.integers(0, 3, size)
            for name in ("age_days", "mtbf_days", "days_since_fault")
        },
    }
    return spark.createDataFrame(pd.DataFrame(data))


@pytest.fixture(scope="module")
def validated(spark, data_root, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("validated"))
    stages.walk_forward_validation(spark, str(data_root / "sf0.01"), warehouse_dir)
    return Warehouse(spark, warehouse_dir)


def test_trains_on_previous_year_and_requires_two_years_of_history(validated):
    master_df, events_df, spy = (
        *map(validated.read, (tables.ASSET_MASTER, tables.EVENTS)),
        SpyClassifier(),
    )
    last_day = events_df.agg(F.max("started_at")).first()[0].date()
    test_cutoff, train_cutoff, earliest_cutoff = (
        last_day - timedelta(days=365 * years) for years in (1, 2, 3)
    )
    recent_events_df = events_df.where(
        col("started_at") > train_cutoff - timedelta(days=800)
    )
    backtest = run_walk_forward_backtest(master_df, recent_events_df, {"own": spy})
    (train_rows,) = spy.seen
    assert set(train_rows.cutoff) == {train_cutoff}
    assert (
        len(train_rows) == master_df.where(col("installed_at") <= train_cutoff).count()
    )
    assert backtest.scores.select("model_name", "cutoff").distinct().collect() == [
        ("own", test_cutoff)
    ]
    skip_reasons = dict(backtest.skipped.collect())
    assert (
        skip_reasons.keys() == {train_cutoff, earliest_cutoff}
        and "two years" in skip_reasons[earliest_cutoff]
    )


@pytest.mark.parametrize(
    ("years", "reason"),
    [([], "no clean faults"), ([2010, 2025], "the training rows lack a label")],
)
def test_reports_skipped_cutoffs_with_reason(frame, years, reason):
    assets = [("a", "Hat", datetime(2000, 1, 1))]
    master_df = frame(
        "asset_id string, asset_type string, installed_at timestamp_ntz", assets
    )
    faults = [("a", datetime(year, 1, 1)) for year in years]
    backtest = run_walk_forward_backtest(
        master_df, frame("asset_id string, started_at timestamp_ntz", faults)
    )
    assert backtest.scores.collect() == backtest.summary.collect() == []
    assert [row.reason for row in backtest.skipped.collect()] == [reason] * 3
