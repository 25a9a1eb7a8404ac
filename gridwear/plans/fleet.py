"""Lazily computed tables derived from the fault log and the asset register."""

from collections.abc import Collection
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridwear.operators import assets, cleaning, observation
from gridwear.sources import inputs
from gridwear.sources.schemas import ATTRIBUTES
from gridwear.sources.scratch import materialize


class FaultLog:
    """A raw fault log and its cleaned events.

    Optional columns not listed in `attributes` are pruned, so they are not read, parsed or stored.
    """

    def __init__(self, raw_faults: DataFrame, attributes: Collection[str] = ATTRIBUTES):
        self.raw_faults = raw_faults
        self._unused = [
            name for name in (*ATTRIBUTES, "delivered_on") if name not in attributes
        ]

    @cached_property
    def screen(self) -> cleaning.FaultScreen:
        """The validation result for each fault record."""
        return cleaning.FaultScreen.of(self.raw_faults.drop(*self._unused))

    @cached_property
    def events(self) -> DataFrame:
        """The cleaned fault events."""
        return self.screen.events()

    @cached_property
    def log_end(self) -> datetime | None:
        """The start timestamp of the latest valid fault."""
        return observation.get_latest_fault_start(self.events)

    @property
    def as_of(self) -> date | None:
        """The start date of the latest valid fault."""
        return self.log_end and self.log_end.date()


class Fleet(FaultLog):
    """A fault log together with the asset register."""

    def __init__(
        self,
        raw_faults: DataFrame,
        raw_register: DataFrame,
        attributes: Collection[str] = ATTRIBUTES,
    ):
        super().__init__(raw_faults, attributes)
        self.raw_register = raw_register

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        faults_path: str,
        register_path: str,
        attributes: Collection[str] = ATTRIBUTES,
    ) -> "Fleet":
        """Read both inputs. Raises if an input or a required column is missing."""
        faults = inputs.spread(inputs.read_faults(spark, faults_path), faults_path)
        register = inputs.spread(
            inputs.read_register(spark, register_path), register_path
        )
        return cls(faults, register, attributes)

    @cached_property
    def register(self) -> DataFrame:
        """The cleaned asset register."""
        return cleaning.clean_register(self.raw_register.drop(*self._unused))

    def parse_register_once(self) -> None:
        """Materialize the cleaned register, for jobs that read it several times."""
        self.register = materialize(self.register)

    @property
    def asset_ids(self) -> DataFrame:
        """The distinct asset IDs in `master`, much cheaper to compute than the full table."""
        return (
            self.events.select("asset_id")
            .union(self.register.select("asset_id"))
            .distinct()
        )

    @cached_property
    def rollup(self) -> DataFrame:
        """The asset rollup, with one row per asset and input source."""
        return assets.roll_up_assets(self.screen.kept(), self.register)

    @cached_property
    def master(self) -> DataFrame:
        """The asset master, with one row per asset."""
        return assets.build_asset_master(self.rollup, self.log_end)

    @cached_property
    def survival(self) -> DataFrame:
        """The survival base table, with each asset's time to first fault."""
        return assets.build_survival_base(self.master, self.log_end)
