"""Streaming job over captured publishing records."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.marts.history import HistoryStore
from cliptally.sources.files import stream_source
from cliptally.sources.warehouse import Warehouse
from cliptally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_video_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update the SCD Type 2 history as captures arrive in time order, regardless of micro-batch boundaries."""
    warehouse = Warehouse(spark, warehouse_dir)
    history = HistoryStore(warehouse, "live_video_history")
    captures = stream_source(spark, source_dir, "video_captures", pace.files_per_batch)
    run_stream(
        captures,
        lambda batch, _: history.advance(batch),
        warehouse,
        history.table,
        pace,
    )
    return history.read()
