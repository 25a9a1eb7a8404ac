"""Synthetic assets with lifetimes drawn from a known Weibull model."""

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql.functions import make_dt_interval

from gridwear.functions.time import timestamp_ntz_lit
from gridwear.models.design import Design, encode

LOG_END = datetime(2025, 1, 1, 8)
SHAPE = 1.5
# The effect of each feature on ln(scale).
EFFECTS = {"load": -0.5, "care": 0.3, "noise": 0.0}


def make_synthetic_design(
    spark, size: int, seed: int = 1
) -> tuple[Design, pd.DataFrame]:
    """Return a design and its rows. Binned durations produce many ties; some values are missing."""
    rng = np.random.default_rng(seed)
    assets = pd.DataFrame({name: rng.normal(size=size).round(1) for name in EFFECTS})
    lifetime = 1500 * np.exp(assets @ pd.Series(EFFECTS)) * rng.weibull(SHAPE, size)
    censor_time = rng.uniform(200, 4000, size)
    assets["asset_id"] = [f"a{index:05d}" for index in range(size)]
    assets["asset_type"] = rng.choice(["Hat", "HAT", "Trafo", None], size)
    assets["duration_days"] = (
        np.minimum(lifetime, censor_time) // 30 * 30 + 15
    ).astype("int64")
    assets["event"] = (lifetime <= censor_time).astype("int32")
    assets.loc[::17, "noise"] = np.nan
    assets["observed_days"] = censor_time.astype("int32")
    installed_at = timestamp_ntz_lit(LOG_END) - make_dt_interval("observed_days")
    assets_df = (
        spark.createDataFrame(assets)
        .withColumn("installed_at", installed_at)
        .repartition(3)
    )
    design = encode(assets_df, list(EFFECTS), ["asset_type"])
    return design, design.rows.toPandas().sort_values("asset_id", ignore_index=True)


def standardized(design: Design, pdf: pd.DataFrame) -> np.ndarray:
    x = pdf[design.columns].to_numpy()
    return (x - x.mean(axis=0)) / x.std(axis=0)
