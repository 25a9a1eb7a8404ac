"""Helpers for starting streaming queries and upserting their output into warehouse tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridwear.sources.warehouse import Warehouse

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as "5 minutes", or `availableNow` if none is set.

    State has one row per asset, so it is stored on disk in RocksDB unless the session configures
    another state store provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = f"{warehouse.root}/stream_checkpoints/{name}"
    conf = warehouse.spark.conf
    configured_provider = conf.get(_STATE_STORE_SETTING, None)
    conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        if not configured_provider:
            conf.unset(_STATE_STORE_SETTING)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key and upsert cost linear in batch size.

    Each batch appends only its changed rows, tagged with the batch ID, and `read` returns the
    latest row per key. The table is compacted periodically to remove superseded rows.
    """

    name: str
    keys: tuple[str, ...]
    batches_per_rewrite: int = 20

    def _newest(self, warehouse: Warehouse) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        ranked_df = warehouse.read(self.name).withColumn(
            "_age", row_number().over(window)
        )
        return ranked_df.filter("_age = 1").drop("_age")

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(warehouse).drop("batch_id")

    def upsert(
        self, warehouse: Warehouse, changes_df: DataFrame, batch_id: int
    ) -> None:
        """Insert or update rows by key. Replaying a batch is idempotent."""
        batch_df = changes_df.withColumn(
            "batch_id", lit(batch_id).cast("long")
        ).persist()
        try:
            warehouse.append_new(self.name, batch_df, ["batch_id", *self.keys])
        finally:
            batch_df.unpersist()
        if (batch_id + 1) % self.batches_per_rewrite == 0:
            warehouse.write(self.name, self._newest(warehouse))

    def keep_current(
        self, changes_df: DataFrame, warehouse: Warehouse, every: str | None
    ) -> StreamingQuery:
        """Start a query that upserts a stream's changed rows into this table."""
        update_writer = changes_df.writeStream.outputMode("update")
        writer = update_writer.foreachBatch(partial(self.upsert, warehouse))
        return start(writer, warehouse, self.name, every)
