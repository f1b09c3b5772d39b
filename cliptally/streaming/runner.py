"""Run streaming queries that write to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cliptally.operators.changes import empty_dataframe
from cliptally.sources.warehouse import Table, Warehouse

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query. By default, it processes all available data and stops.

    With an `interval` such as "5 minutes", it uses a processing-time trigger and runs until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    target: Table,
    config: TriggerConfig,
) -> None:
    """Call `process_batch` with each micro-batch and its ID. It must be idempotent: a restart may replay the last batch."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.stream_checkpoint(target)
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        process_batch(
            empty_dataframe(stream.sparkSession, stream.schema), _BEFORE_FIRST_BATCH
        )
