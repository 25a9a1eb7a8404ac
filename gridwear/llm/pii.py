"""Detect and redact PII using only built-in Spark functions.

Generators produce overlapping candidate spans. Email addresses, IPv4 addresses, card numbers and
international phone numbers that pass validation are always redacted. Boosted trees score the other
candidates on their format and context, against a threshold calibrated for each kind. A person's name
is a candidate only after a title, a greeting or a label. The model is a literal in the query plan,
so a scan is a single projection with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    col,
    concat,
    explode,
    floor,
    greatest,
    lit,
    nvl,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gridwear.llm.boosted_trees import BoostedTrees
from gridwear.llm.columns import (
    create_literal_df,
    exclusive_scan,
    let,
    sanitize_text,
    with_struct_fields,
)
from gridwear.llm.pii_candidates import (
    PII_KINDS,
    candidates,
    features,
    is_base,
    is_valid,
)
from gridwear.llm.pii_examples import generate_synthetic_examples
from gridwear.llm.tables import bounded_sample, stored

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

_CHUNK_CHARS = 256


def _with_running_max_end(spans: Column) -> Column:
    """Sort spans by start, longest first, and add `reach`: the maximum end of the preceding spans."""
    keyed = transform(spans, lambda s: struct(s.start, -s.end, s.alias("span")))

    def add_max_end(sorted_spans: Column) -> Column:
        max_ends = let(sorted_spans.end, lambda ends: exclusive_scan(ends, greatest))
        return zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    return let(sort_array(keyed).span, add_max_end)


def _kind_name(span: Column) -> Column:
    return lit(list(PII_KINDS))[span.kind]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span that extends past the preceding spans with a tag for its kind."""

    def build_redacted_text(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            first_chunk, num_chunks = (
                floor(n / _CHUNK_CHARS).cast("int") for n in (start, length)
            )
            joined_chunks = array_join(
                F.slice(chunks, first_chunk + 1, num_chunks + 2), ""
            )
            return joined_chunks.substr(start % _CHUNK_CHARS + 1, length)

        def replace_with_tag(span: Column) -> Column:
            tag = concat(lit("<"), upper(_kind_name(span)), lit(">"))
            return when(
                span.end > span.reach, concat(slice_text(span.reach, span.start), tag)
            )

        tail = slice_text(array_max(spans.end), F.length(text))
        return concat(array_join(transform(spans, replace_with_tag), ""), tail)

    # Spark's substring scans from the start of the string, so slice from a few short chunks instead.
    chunked = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return when(size(spans) > 0, let(chunked, build_redacted_text)).otherwise(text)


def _format_output_spans(spans: Column) -> Column:
    output_spans = sort_array(
        F.filter(spans, lambda span: is_base(span) | (span.end > span.reach))
    )
    return transform(
        output_spans,
        lambda span: struct(
            _kind_name(span).alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "probability")),
        ),
    )


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree classifier and the probability threshold for redacting each of `PII_KINDS`."""

    trees: BoostedTrees
    thresholds: list[float]

    def redact(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace `pii_spans` and `redacted`, the text with PII masked by tags such as <EMAIL>.

        A span has a `kind`, zero-based `start` and exclusive `end` offsets in code points, and a
        `probability`, which is 1 for the four base kinds. Spans are sorted by start, with ties in
        `PII_KINDS` order. All base spans are listed, even where they overlap; any other span is
        dropped if a base span or a longer span covers it.

        Texts of any length are scanned in full. A null or empty text has no spans and is returned
        unchanged. No rows are dropped.
        """

        def detect_and_redact(text: Column) -> Column:
            def build_result(spans: Column) -> Column:
                redacted = when(col(text_col).isNotNull(), _redact_spans(text, spans))
                return struct(
                    _format_output_spans(spans).alias("pii_spans"),
                    redacted.alias("redacted"),
                )

            scored = transform(candidates(text), self._scored)
            accepted = F.filter(
                scored, lambda s: s.probability >= lit(self.thresholds)[s.kind]
            )
            return let(_with_running_max_end(accepted), build_result)

        return with_struct_fields(
            documents, let(sanitize_text(text_col), detect_and_redact)
        )

    def _scored(self, candidate: Column) -> Column:
        probability = when(
            is_base(candidate), is_valid(candidate).cast("double")
        ).otherwise(let(features(candidate), self.trees.probability))
        span_fields = (candidate[name].alias(name) for name in ("start", "kind", "end"))
        return struct(*span_fields, probability.alias("probability"))


def generate_training_texts(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic labelled texts that cover every loose kind and its hard negatives."""
    return create_literal_df(
        spark, generate_synthetic_examples(count, seed), LABELLED_SCHEMA
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold on held-out spans; ties go to the closest to Bayes-optimal."""
    grid = np.linspace(0.05, 0.95, 91)
    predictions = probabilities[:, None] >= grid
    costs = miss_cost * (labels @ ~predictions) + (1 - labels) @ predictions
    return float(grid[np.lexsort((np.abs(grid - 1 / (1 + miss_cost)), costs))[0]])


def fit_pii_model(
    labelled_df: DataFrame,
    *,
    max_candidates: int = 20_000,
    trees: int = 40,
    depth: int = 5,
    miss_cost: float = 2.0,
) -> PiiModel:
    """Fit a model on texts with `LABELLED_SCHEMA`, such as those from `generate_training_texts`.

    A candidate is positive if its kind, start and end match a labelled span. At most
    `max_candidates` candidates are sampled. A quarter of them is held out to tune the thresholds,
    with a false negative costing `miss_cost` times as much as a false positive.
    """
    candidate = col("proposal")
    candidates_df = labelled_df.select(
        xxhash64("text").alias("text_hash"),
        "spans",
        explode(let(sanitize_text("text"), candidates)).alias("proposal"),
    )
    span = struct(_kind_name(candidate).alias("kind"), candidate.start, candidate.end)
    features_df = candidates_df.filter(~is_base(candidate)).select(
        xxhash64("text_hash", span).alias("lot"),
        candidate.kind.alias("kind"),
        nvl(array_contains("spans", span), lit(False)).cast("double").alias("label"),
        features(candidate).alias("features"),
    )
    sample_df = stored(bounded_sample(stored(features_df), max_candidates, "lot"))
    is_holdout = pmod("lot", lit(4)) == 0
    if not (
        training_rows := sorted(
            sample_df.filter(~is_holdout).select("features", "label").collect()
        )
    ):
        raise ValueError("the labelled texts hold too few proposals to learn from")
    classifier = BoostedTrees.fit(*map(np.array, zip(*training_rows)), trees, depth)

    scored_df = sample_df.filter(is_holdout).select(
        "kind", classifier.probability(col("features")), "label"
    )
    kinds, probabilities, labels = np.array(scored_df.collect()).reshape(-1, 3).T
    kind_masks = (kinds == kind_index for kind_index in range(len(PII_KINDS)))
    return PiiModel(
        classifier,
        [
            _select_threshold(probabilities[mask], labels[mask], miss_cost)
            for mask in kind_masks
        ],
    )
