"""Jobs for externally computed probability (PoF) and consequence (CoF) of failure lists."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridwear.errors import MissingTableError
from gridwear.operators import localization, outside_risk, profiling
from gridwear.plans import tables
from gridwear.plans.job import job, write_report
from gridwear.session import run_in_parallel
from gridwear.sources import score_lists
from gridwear.sources.warehouse import Warehouse


@dataclass(frozen=True)
class OutsideLists:
    """External PoF, CoF and optional static score lists, each holding asset IDs and scores."""

    pof: DataFrame
    cof: DataFrame
    static: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        pof: Sequence[str],
        cof: Sequence[str],
        static: Sequence[str] = (),
    ) -> "OutsideLists":
        """Read each list from the first of its candidate paths that exists."""
        candidates = {"pof": pof, "cof": cof, "static": static}
        dfs = {
            kind: score_lists.read_score_list(spark, paths, kind)
            for kind, paths in candidates.items()
        }
        for kind in ("pof", "cof"):
            if dfs[kind] is None:
                raise MissingTableError(
                    f"there is no {kind} list at any of {candidates[kind]}"
                )
        return cls(**dfs)


@job
def assess_outside_risk(
    warehouse: Warehouse, lists: OutsideLists, master: DataFrame
) -> DataFrame:
    """Write and return the risk table. Also writes statistics, class counts and a type summary."""
    risks = outside_risk.assess_risk(lists.pof, lists.cof, lists.static, master)
    persisted = warehouse.write(tables.OUTSIDE_RISK, risks)

    def write_statistics() -> None:
        stats = profiling.describe_numbers(persisted, ["pof", "cof", "risk_score"])
        write_report(warehouse, "outside_risk_statistics", stats)

    def write_class_counts() -> None:
        write_report(
            warehouse, "outside_risk_classes", persisted.groupBy("risk_class").count()
        )

    def write_summary_by_type() -> None:
        warehouse.write(
            "outside_risk_by_type", outside_risk.summarize_by_type(persisted)
        )

    run_in_parallel(
        warehouse.spark, [write_statistics, write_class_counts, write_summary_by_type]
    )
    return persisted


def export_localized(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Export a table as CSV in Turkish, then read it back with the original column names."""
    warehouse.export_csv(
        name, localization.translate_columns(localization.translate_labels(df))
    )
    return warehouse.read_csv(name, dict(df.dtypes))
