"""Walk-forward backtesting of the failure classifiers over past years.

Each year's forecast is made at its test cutoff. The latest labels available at that point belong
to the cutoff one year earlier, so the classifiers train only on that snapshot to avoid leakage.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridwear.functions.time import DAYS_PER_YEAR
from gridwear.models.backtests import Backtest, Trial, judge_trials, score_trials
from gridwear.models.estimators import BoostedClassifier, LogScale
from gridwear.operators import history, observation
from gridwear.sources.scratch import materialize, create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult(Backtest):
    """Backtest results, plus a `skipped` DataFrame of each skipped test `cutoff` and `reason`."""

    skipped: DataFrame


def default_classifiers(trees: int = 100) -> dict[str, Estimator]:
    """Return a logistic regression and boosted classifiers with regular and symmetric trees."""
    return {
        "logistic": Pipeline(stages=[LogScale(), LogisticRegression(regParam=1e-3)]),
        "boost": BoostedClassifier(trees=trees, min_leaf_share=0.05, feature_share=0.5),
        "symmetric": BoostedClassifier(
            trees=trees, symmetric=True, feature_share=0.5, ridge=20
        ),
    }


def run_walk_forward_backtest(
    master_df: DataFrame,
    events_df: DataFrame,
    estimators: Mapping[str, Estimator] | None = None,
    years: int = 3,
) -> BacktestResult:
    """Train and evaluate each estimator on each of the last `years` years.

    The scores have one row per `model_name`, test `cutoff` and asset installed by then, with the
    `window_auc` and `window_ap` of that model and cutoff. A cutoff is skipped if the log covers
    under two years before its training cutoff, or if the training or test set is missing a class.
    """
    window = observation.compute_observation_window(events_df).first()
    horizon = timedelta(days=observation.FORECAST_DAYS)
    cutoffs = [
        window.as_of and window.as_of - offset * horizon
        for offset in range(1, years + 2)
    ]
    snapshots_df = materialize(
        history.build_point_in_time_snapshots(master_df, events_df, cutoffs)
    )
    has_both_classes = dict(
        snapshots_df.groupBy("cutoff").agg(F.min("label") < F.max("label")).collect()
    )

    def get_skip_reason(
        test_cutoff: date | None, train_cutoff: date | None
    ) -> str | None:
        if train_cutoff is None:
            return "no clean faults"
        history_span = datetime.combine(train_cutoff, time()) - window.first_start
        if history_span.days < observation.MIN_HISTORY_YEARS * DAYS_PER_YEAR:
            return "under two years of history before the training cutoff"
        splits = {"training": train_cutoff, "test": test_cutoff}
        invalid_splits = (
            split
            for split, cutoff in splits.items()
            if not has_both_classes.get(cutoff)
        )
        return next(
            (f"the {split} rows lack a label" for split in invalid_splits), None
        )

    trials, skipped = [], []
    for test_cutoff, train_cutoff in pairwise(cutoffs):
        if reason := get_skip_reason(test_cutoff, train_cutoff):
            log.warning("skipping the cutoff %s: %s", test_cutoff, reason)
            skipped.append((test_cutoff, reason))
        else:
            trials.append(
                Trial(
                    *(
                        snapshots_df.filter(col("cutoff") == cutoff)
                        for cutoff in (train_cutoff, test_cutoff)
                    )
                )
            )
    scored_df = score_trials(
        snapshots_df, trials, estimators or default_classifiers()
    ).result()
    evaluation = judge_trials(scored_df, ["model_name"], "cutoff", "window")
    skipped_df = create_local_df(
        snapshots_df.sparkSession, skipped, "cutoff date, reason string"
    )
    return BacktestResult(evaluation.scores, evaluation.summary, skipped_df)
