"""Ingestion of external score lists whose column names vary by provider."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType, StructType

from gridwear.errors import MissingColumnsError
from gridwear.functions.numbers import finite_or_null
from gridwear.functions.text import is_not_blank, normalize_id
from gridwear.sources.inputs import find_first_existing_path, read_table

# Known id column names, and keywords that identify the score column for each kind of list.
ID_COLUMN_NAMES = ("cbs_id", "id", "ekipman_id")
SCORE_KEYWORDS = {
    "pof": ("pof", "olas", "cox", "rsf"),
    "cof": ("cof", "maliyet", "risk"),
    "static": ("pof", "skor", "score"),
}


def infer_id_and_score_columns(schema: StructType, score_kind: str) -> tuple[str, str]:
    """Infer the id and score columns by case-insensitive name matching.

    If no name matches, the id defaults to the first column. The score defaults to the first
    numeric column for a "pof" list and to the last numeric column otherwise.
    """
    id_column = next(
        (name for name in schema.names if name.lower() in ID_COLUMN_NAMES),
        schema.names[0],
    )
    numeric_columns = [
        f.name
        for f in schema
        if isinstance(f.dataType, NumericType) and f.name != id_column
    ]
    if not numeric_columns:
        raise MissingColumnsError(f"the {score_kind} list has no numeric column")
    matches = (
        name
        for name in numeric_columns
        if any(kw in name.lower() for kw in SCORE_KEYWORDS[score_kind])
    )
    return id_column, next(
        matches, numeric_columns[0] if score_kind == "pof" else numeric_columns[-1]
    )


def normalize_score_list(
    scores_df: DataFrame, score_kind: str, schema: StructType | None = None
) -> DataFrame:
    """Return `asset_id`, `score` and their source column names for rows with a non-blank id.

    The source columns are inferred from `schema` if given, otherwise from `scores_df.schema`.
    """
    id_column, score_column = infer_id_and_score_columns(
        schema or scores_df.schema, score_kind
    )
    raw_id, score = (
        scores_df[scores_df.columns.index(name)] for name in (id_column, score_column)
    )
    return scores_df.filter(is_not_blank(raw_id.cast("string"))).select(
        lit(score_kind).alias("score_kind"),
        lit(id_column).alias("id_column"),
        lit(score_column).alias("score_column"),
        normalize_id(raw_id).alias("asset_id"),
        finite_or_null(score.try_cast("double")).alias("score"),
    )


def read_score_list(
    spark: SparkSession, candidates: Iterable[str], score_kind: str
) -> DataFrame | None:
    """Read and normalise the list at the first existing candidate path, or return None."""
    path = find_first_existing_path(spark, candidates)
    if path is None:
        return None
    scores_df = read_table(spark, path)
    # For an all-string list, infer types only to find the score column, so ids remain strings.
    all_strings = all(dtype == "string" for _, dtype in scores_df.dtypes)
    typed_df = read_table(spark, path, infer_types=True) if all_strings else scores_df
    return normalize_score_list(scores_df, score_kind, typed_df.schema)
