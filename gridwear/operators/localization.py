"""Turkish column names and labels for customer-facing tables."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridwear.functions.numbers import map_lookup

# Maps internal column names to customer-facing names.
TURKISH_COLUMNS = {
    "asset_id": "CBS_ID",
    "asset_type": "Ekipman_Sınıfı",
    "age_days": "Ekipman_Yaşı_Gün",
    "fault_count": "Toplam_Arıza_Sayısı",
    "last_fault_at": "Son_Arıza_Tarihi",
    "dominant_cause": "Arıza_Nedeni",
    "flag_90d": "Tekrarlayan_Arıza_90Gün_Bayrak",
    "pof": "Arıza_Olasılığı_Skoru",
    "pof_12m": "Arıza_Olasılığı_Skoru",
    "pof_band": "Arıza_Olasılığı_Kategorisi",
    "risk_score": "Risk_Skoru",
    "risk_class": "Risk_Kategorisi",
    "matrix_class": "Risk_Kategorisi",
}

# Customer-facing label translations, by column.
_SEVERITY_LABELS = {"Low": "Düşük", "Medium": "Orta", "High": "Yüksek"}
TURKISH_LABELS = {
    "pof_band": {**_SEVERITY_LABELS, "Very High": "Çok Yüksek"},
    "risk_class": {**_SEVERITY_LABELS, "Critical": "Kritik"},
    "matrix_class": {**_SEVERITY_LABELS, "Critical": "Kritik"},
}


def translate_labels(
    df: DataFrame, labels: Mapping[str, Mapping[str, str]] = TURKISH_LABELS
) -> DataFrame:
    """Translate values in the columns listed in `labels`, leaving unmapped values unchanged."""
    applicable = {
        name: mapping for name, mapping in labels.items() if name in df.columns
    }
    return df.withColumns(
        {
            name: map_lookup(col(name), mapping, col(name))
            for name, mapping in applicable.items()
        }
    )


def translate_columns(
    df: DataFrame, names: Mapping[str, str] = TURKISH_COLUMNS
) -> DataFrame:
    """Rename the columns that have a translation. Raise `ValueError` on duplicate output names."""
    translated = [names.get(name, name) for name in df.columns]
    duplicates = [name for name, count in Counter(translated).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"more than one column would be called {', '.join(duplicates)}"
        )
    return df.toDF(*translated)
