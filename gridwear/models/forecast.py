"""Next-year fault forecasts from classifiers trained on fault history and last year's outcomes."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridwear.functions.numbers import double_lit
from gridwear.functions.time import timestamp_ntz_lit
from gridwear.models.backtests import HISTORY_FEATURES, encode_history
from gridwear.models.boosting import Booster
from gridwear.models.classifiers import Classifier, fit_classifiers
from gridwear.models.design import Design
from gridwear.models.metrics import compute_ranking_metrics
from gridwear.models.splits import stratified_split
from gridwear.operators import history, observation
from gridwear.sources.scratch import materialize

log = logging.getLogger(__name__)

BOOSTERS = {
    "pof_a": Booster(min_leaf_share=0.02, feature_share=0.5),
    "pof_b": Booster(step_size=0.08, min_leaf_share=0.05, feature_share=0.3, seed=43),
}


@dataclass(frozen=True)
class Forecast:
    """Features and failure probabilities per asset, and test set metrics per classifier."""

    assets: DataFrame
    quality: DataFrame


def _fit_classifiers(
    past_design: Design, events_df: DataFrame
) -> dict[str, Classifier]:
    train_df = past_design.rows.filter(~col("is_test"))
    if not observation.compute_observation_window(events_df).first().training_ok:
        log.warning(
            "no forecast: the log covers under two years before the training cutoff"
        )
        return {}
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        log.warning("no forecast: the training rows lack one of the labels")
        return {}
    assembled_df = train_df.withColumn("values", past_design.values())
    (classifiers,) = fit_classifiers([(assembled_df, list(BOOSTERS.values()))])
    return dict(zip(BOOSTERS, classifiers, strict=True))


def forecast_next_year(
    master_df: DataFrame, events_df: DataFrame, as_of: date | None
) -> Forecast:
    """Train on the snapshot from one year before `as_of`, then score the current snapshot.

    `past_pof`, `label` and `is_test` refer to the training cutoff, and are null for assets not yet
    installed at that time. Both probabilities are null if there is too little history to train on.
    """
    cutoffs = [history.training_cutoff(as_of), as_of]
    snapshots_df = materialize(
        history.build_point_in_time_snapshots(master_df, events_df, cutoffs)
    )
    is_current = col("cutoff") == timestamp_ntz_lit(as_of).cast("date")
    past_design = encode_history(stratified_split(snapshots_df.filter(~is_current)))
    current_design = Design.of(snapshots_df.filter(is_current), past_design.features)
    classifiers = _fit_classifiers(past_design, events_df)

    def predict(design: Design, output_col: str) -> DataFrame:
        scores = dict.fromkeys(BOOSTERS, double_lit(None))
        scores |= {
            name: model.probability(design.values())
            for name, model in classifiers.items()
        }
        mean_score = sum(map(col, scores)) / len(scores)
        return design.rows.withColumns(scores).withColumn(output_col, mean_score)

    outcome_cols = ("label", "is_test", "past_pof")
    past_df = materialize(
        predict(past_design, "past_pof").select("asset_id", *outcome_cols, *BOOSTERS)
    )
    current_df = predict(current_design, "next_pof").drop("label")
    assets_df = current_df.join(past_df, "asset_id", "left").select(
        "asset_id", "asset_type", *HISTORY_FEATURES, *outcome_cols, "next_pof"
    )
    test_df = past_df.filter("is_test").unpivot(
        ["label"], list(BOOSTERS), "classifier", "score"
    )
    return Forecast(
        assets_df, compute_ranking_metrics(test_df, ["classifier"], "score")
    )
