"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages with a single label. Executors extract passage features from a
bounded sample, a small gated-attention network is trained on them, and the network then scores all
documents in one pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size, xxhash64

from gridwear.llm import ragged
from gridwear.llm.attention import GatedAttention, fit_attention
from gridwear.llm.batches import map_slices
from gridwear.llm.columns import sanitize_text, with_struct_fields
from gridwear.llm.passages import N_FEATURES, extract_passage_features
from gridwear.llm.tables import bounded_sample, stored

_SCORE_TYPE = pa.struct(
    [("score", pa.float64()), ("attention", pa.list_(pa.float32()))]
)
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier whose only input is the document text."""

    network: GatedAttention

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace `score` (the probability of label 1) and per-passage `attention` weights.

        Every passage is used, without truncation. Null text is treated as empty, and empty text is
        scored as a single empty passage. Preserves all rows and requires no shuffle.
        """
        score_struct = map_slices(
            sanitize_text(text_col), lambda: self._score, _SCORE_TYPE, _SLICE_BYTES
        )
        return with_struct_fields(documents, score_struct)

    def _score(self, texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        activations = self.network.forward(features, offsets)
        attention = ragged.to_list_array(
            activations.attention.astype(np.float32), offsets
        )
        return pa.StructArray.from_arrays(
            [pa.array(activations.probability), attention], type=_SCORE_TYPE
        )


def _build_feature_bags(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return ragged.to_list_array(features.ravel(), offsets * N_FEATURES)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_documents: int = 8_000,
    max_passages: int = 80_000,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on a sample of the documents labelled 0 or 1 in `labels`.

    Sampling is by id hash and is capped at `max_documents` whole documents and `max_passages`
    passages in total. Null ids, other label values and labels with no matching document are
    ignored. Multiple labels for an id are averaged, and duplicate rows count once. If there is no
    training data, the model scores every text 0.5.
    """
    texts_df = documents.select(
        col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    labels_df = labels_df.join(texts_df.select("id").distinct(), "id")
    sampled_df = texts_df.join(
        broadcast(bounded_sample(labels_df, max_documents, "id")), "id"
    ).distinct()
    bags_df = stored(
        sampled_df.select(
            xxhash64("id", "text").alias("lot"),
            "label",
            map_slices(
                col("text"), lambda: _build_feature_bags, pa.list_(pa.float32())
            ).alias("bag"),
        )
    )

    max_feature_values = max_passages * N_FEATURES
    sizes_df = bags_df.select("lot", size("bag").alias("size")).filter(
        col("size") <= max_feature_values
    )
    sizes_df = sizes_df.orderBy("lot").limit(max_documents)
    budget_df = sizes_df.withColumn(
        "fits", F.sum("size").over(Window.orderBy("lot")) <= max_feature_values
    )
    sample = (
        bags_df.join(broadcast(budget_df.filter("fits")), "lot", "semi")
        .toArrow()
        .sort_by("lot")
    )
    offsets = ragged.offsets_from_lengths(
        pc.list_value_length(sample["bag"]).to_numpy() // N_FEATURES
    )
    features = ragged.list_array_to_matrix(sample["bag"], N_FEATURES)
    return QualityModel(
        fit_attention(features, offsets, sample["label"].to_numpy(), steps, seed)
    )
