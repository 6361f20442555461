"""Write a stream's micro-batches to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playstar.session import lent_settings
from playstar.sources import files
from playstar.sources.warehouse import Load, Warehouse

# Events may be arbitrarily late, so state is never evicted. RocksDB keeps it off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and an ``apply`` callback that writes each micro-batch to a load.

    The batch ID is committed atomically with the table changes, so a batch that Spark replays after
    a crash is detected and skipped. For aggregations, a batch contains only the updated rows, and
    ``apply`` must read it exactly once. If the job's table is an append-only changelog, ``merge``
    reduces it to the current rows.
    """

    name: str
    stream: DataFrame
    apply: Callable[[DataFrame, Load], None]
    merge: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint in the warehouse, triggering every ``interval``.

        Without an interval, the query processes all available input and then stops.
        """
        checkpoint = files.join_path(warehouse.root, "streams", self.name)
        has_run = self.name in warehouse.snapshot().progress
        if has_run and not files.exists(warehouse.spark, checkpoint):
            raise RuntimeError(
                f"'{self.name}' has loaded rows, but {checkpoint} is gone."
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(
                lambda batch, batch_id: self._apply_once(batch, batch_id, warehouse)
            )
            .trigger(**trigger)
        )
        # The query copies its session's configuration at startup.
        with lent_settings(self.stream.sparkSession, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all available input, then stop."""
        self.start(warehouse).awaitTermination()

    def result(self, warehouse: Warehouse) -> DataFrame:
        """Return the current rows of the table named after this job."""
        return self.merge(warehouse.read(self.name))

    def _apply_once(
        self, batch: DataFrame, batch_id: int, warehouse: Warehouse
    ) -> None:
        load = Load(warehouse.spark, warehouse.root)
        last_batch_id = load.progress.get(self.name, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of '{self.name}' is older than its tables."
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be evaluated so that Spark saves its state.
            batch.write.format("noop").mode("append").save()
            return
        self.apply(batch, load)
        load.progress[self.name] = batch_id
        load.commit()
