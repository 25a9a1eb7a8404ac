"""Declared input schemas and their mapping to the source system's headers."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridwear.errors import MissingColumnsError

Schema = Mapping[str, str]

ENVIRONMENT_COLUMNS = (
    "urban_mv",
    "urban_lv",
    "suburban_mv",
    "suburban_lv",
    "rural_mv",
    "rural_lv",
)

_IDENTITY_FIELDS = {
    "asset_id": "string",
    "asset_type": "string",
    "installed_at": "string",
}
_OUTAGE_FIELDS = dict.fromkeys(
    ("started_at", "ended_at", "duration_raw", "cause"), "string"
)
_SHARED_ATTRIBUTES = {
    "latitude": "double",
    "longitude": "double",
    "city": "string",
    "district": "string",
    "neighborhood": "string",
    "customers": "bigint",
    **dict.fromkeys(ENVIRONMENT_COLUMNS, "double"),
    "maintenance_count": "string",
    "first_maintenance_at": "string",
    "last_maintenance_at": "string",
    "last_maintenance_type": "string",
    "brand": "string",
    "kva": "string",
    "voltage_text": "string",
    "voltage_class": "string",
}
_REGISTER_ATTRIBUTES = {
    "work_order_types": "string",
    "days_since_maintenance": "string",
}

ATTRIBUTES = (*_SHARED_ATTRIBUTES, *_REGISTER_ATTRIBUTES)

RAW_FAULTS = {
    "row_no": "bigint",
    **_IDENTITY_FIELDS,
    **_OUTAGE_FIELDS,
    **_SHARED_ATTRIBUTES,
    "delivered_on": "date",
}
RAW_REGISTER = {
    "row_no": "bigint",
    **_IDENTITY_FIELDS,
    **_SHARED_ATTRIBUTES,
    **_REGISTER_ATTRIBUTES,
}

REQUIRED_IN_REGISTER = tuple(_IDENTITY_FIELDS)
REQUIRED_IN_FAULTS = (*_IDENTITY_FIELDS, *_OUTAGE_FIELDS)

SCORE_HORIZONS = (3, 6, 12, 24, 36, 60)
MODEL_SCORES = {
    "asset_id": "string",
    "model_name": "string",
    "scored_at": "timestamp_ntz",
    **{f"pof_{months}m": "double" for months in SCORE_HORIZONS},
}

FAULT_EVENTS = {
    "row_no": "bigint",
    "asset_id": "string",
    "asset_type": "string",
    "installed_at": "timestamp_ntz",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "outage_minutes": "double",
    "cause": "string",
}

# Maps each column name to its header in the source system's exports.
SOURCE_HEADERS = {
    "asset_id": "cbs_id",
    "asset_type": "Şebeke Unsuru",
    "installed_at": "Sebekeye_Baglanma_Tarihi",
    "started_at": "started at",
    "ended_at": "ended at",
    "duration_raw": "duration time",
    "cause": "cause code",
    "latitude": "KOORDINAT_X",
    "longitude": "KOORDINAT_Y",
    "city": "İl",
    "district": "İlçe",
    "neighborhood": "Mahalle",
    "customers": "total customer count",
    **{name: name.replace("_", " ") for name in ENVIRONMENT_COLUMNS},
    "maintenance_count": "Bakım Sayısı",
    "first_maintenance_at": "İlk Bakım İş Emri Tarihi",
    "last_maintenance_at": "Son Bakım İş Emri Tarihi",
    "last_maintenance_type": "Son Bakım İş Emri Tipi",
    "brand": "MARKA",
    "kva": "kVA_Rating",
    "voltage_text": "component_voltage",
    "voltage_class": "voltage_level",
    "work_order_types": "Geçmiş İş Emri Tipleri",
    "days_since_maintenance": "Son Bakımdan İtibaren Geçen Gün Sayısı",
}
# Alternative asset id header used by some register exports.
REGISTER_ID_HEADER = "ID"

_INTEGRAL_TYPES = {"tinyint", "smallint", "int", "bigint"}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {kind}" for name, kind in schema.items())


def require_columns(df: DataFrame, required, table_name: str) -> None:
    """Raise `MissingColumnsError` listing every required column missing from `df`."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def add_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any `schema` columns missing from `df` as typed nulls."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: lit(None).cast(kind)
            for name, kind in schema.items()
            if name not in existing_columns
        }
    )


def _is_numeric_type(kind: str) -> bool:
    return (
        kind in _INTEGRAL_TYPES
        or kind in ("float", "double")
        or kind.startswith("decimal")
    )


def _to_string_expr(expr: str, kind: str) -> str:
    """Build a SQL expression that formats `expr` as the source system would write it."""
    if kind == "timestamp":
        micros = f"unix_micros({expr})"
        epoch = "TIMESTAMP_NTZ '1970-01-01'"
        return _to_string_expr(
            f"timestampadd(MICROSECOND, {micros}, {epoch})", "timestamp_ntz"
        )
    if kind == "timestamp_ntz":
        return f"substring_index(string({expr}), '.', 1)"
    if _is_numeric_type(kind) and kind not in _INTEGRAL_TYPES:
        integer_expr = f"try_cast(if({expr} % 1 = 0, {expr}, NULL) AS decimal(38, 0))"
        return f"nvl(string({integer_expr}), string({expr}))"
    return f"string({expr})"


def _cast_expr(expr: str, stored_type: str, declared_type: str) -> str:
    if stored_type == declared_type:
        return expr
    if not (stored_type in _INTEGRAL_TYPES and _is_numeric_type(declared_type)):
        expr = _to_string_expr(expr, stored_type)
        if declared_type in _INTEGRAL_TYPES:
            # Spreadsheets write whole numbers as "12.0", which Spark cannot parse as an integer.
            expr = f"try_cast({expr} AS decimal(20, 0))"
    return f"try_cast({expr} AS {declared_type})"


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the columns of `schema`; missing columns and failed casts are null.

    When cast to strings, whole numbers have no decimal part (the id 42.0 becomes "42") and
    timestamps are truncated to seconds. Time-zone-aware timestamps are converted to UTC.
    """
    stored_types = dict(df.dtypes)

    def build_select_expr(name: str, kind: str) -> str:
        expr = (
            _cast_expr(f"`{name}`", stored_types[name], kind)
            if name in stored_types
            else f"NULL::{kind}"
        )
        return f"{expr} AS `{name}`"

    return df.selectExpr(
        *(build_select_expr(name, kind) for name, kind in schema.items())
    )


def merge_schemas(dfs: Iterable[DataFrame]) -> Schema:
    """Merge the DataFrames' schemas, widening conflicting types and falling back to string."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for name, kind in df.dtypes:
            types_by_column[name].add(kind)

    def find_common_type(dtypes: set[str]) -> str:
        if len(dtypes) == 1:
            return min(dtypes)
        if dtypes <= _INTEGRAL_TYPES:
            return "bigint"
        return "double" if all(map(_is_numeric_type, dtypes)) else "string"

    return {name: find_common_type(dtypes) for name, dtypes in types_by_column.items()}
