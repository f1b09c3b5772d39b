"""Model dependencies and materialization settings."""

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cliptally.marts import (
    channels,
    comments,
    gains,
    insights,
    metrics,
    scorecard,
    staging,
    videos,
)
from cliptally.marts.history import HistoryStore, video_history
from cliptally.sources.files import read_source
from cliptally.sources.schemas import SCHEMAS
from cliptally.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class IncrementalConfig:
    """Settings for an incremental table, whose recent dates are recomputed and upserted by `keys`."""

    keys: tuple[str, ...]
    lookback_days: int = 0

    def reprocess_from(self, table: Table) -> datetime.date | None:
        """Return the first date the next run should recompute, or None if a full refresh is needed."""
        latest_date = table.newest_date()
        return latest_date and latest_date - datetime.timedelta(days=self.lookback_days)


@dataclass(frozen=True)
class Model:
    """A build function and the raw tables or models it takes as inputs.

    A mart with a `date` is partitioned by that column unless `by_series` is set. In that case it is written as
    computed, so text shared by all of a clip's daily rows is neither shuffled nor stored once per day.
    `part_of` names a wider mart with the same rows, which is read instead of this model once it is materialized.
    """

    build: Callable[..., DataFrame]
    inputs: list[str]
    date: str | None = None
    incremental: IncrementalConfig | None = None
    part_of: str | None = None
    by_series: bool = False


VIEWS = {
    "stage_traffic": Model(staging.stage_traffic, ["traffic_sources"]),
    "stage_retention": Model(staging.stage_retention, ["video_retention"]),
    "video_content": Model(videos.video_content, ["generated_videos"]),
}

# Tables in the scheduled build, in dependency order.
MARTS = {
    "video_dimension": Model(videos.video_dimension, ["generated_videos"]),
    "daily_metrics": Model(
        metrics.daily_metrics,
        ["video_snapshots"],
        "snapshot_date",
        IncrementalConfig(keys=(*metrics.SNAPSHOT_KEY, "brand_id")),
    ),
    "daily_deltas": Model(metrics.daily_deltas, ["daily_metrics"], "snapshot_date"),
    "video_lifecycle": Model(
        metrics.video_lifecycle,
        ["daily_deltas", "generated_videos"],
        "snapshot_date",
        IncrementalConfig(keys=("video_id", "snapshot_date"), lookback_days=3),
    ),
    "channel_growth": Model(channels.channel_growth, ["channel_subscribers"]),
    "daily_gains": Model(
        gains.daily_gains,
        ["video_dimension", "video_snapshots", "instagram_queue"],
        "metric_date",
        by_series=True,
    ),
    "daily_insights": Model(
        insights.daily_insights,
        ["stage_retention", "stage_traffic", "video_dimension"],
        "metric_date",
        by_series=True,
    ),
    "performance_summary": Model(
        scorecard.performance_summary,
        ["generated_videos", "daily_metrics", "stage_traffic", "stage_retention"],
    ),
    "content_type_daily": Model(channels.content_type_daily, ["channel_content_types"]),
    "social_comments": Model(
        comments.social_comments, ["comment_cache", "generated_videos"]
    ),
}

# Intermediate results shared by reports. They are not materialized separately.
INTERMEDIATE_MODELS = {
    "platform_publications": Model(videos.platform_publications, ["video_dimension"]),
    "publication_gains": Model(
        gains.publication_gains,
        ["platform_publications", "video_snapshots"],
        part_of="daily_gains",
    ),
    "latest_comments": Model(
        comments.latest_comments, ["comment_cache"], part_of="social_comments"
    ),
    "comment_headers": Model(
        comments.comment_headers, ["comment_cache"], part_of="social_comments"
    ),
    "matched_comment_headers": Model(
        comments.match_comments,
        ["comment_headers", "video_dimension"],
        part_of="social_comments",
    ),
    "distinct_channel_growth": Model(
        partial(channels.channel_growth, keep_copies=False), ["channel_subscribers"]
    ),
}

HISTORY_TABLE = "video_history"

MODELS = {
    **VIEWS,
    **MARTS,
    **INTERMEDIATE_MODELS,
    HISTORY_TABLE: Model(video_history, ["video_captures"]),
}


def get_mart_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(
        name, partition_by=None if MARTS[name].by_series else MARTS[name].date
    )


class Catalog:
    """Resolves raw tables and models by name.

    With a warehouse, marts and the history table are read from it. Without one, they are derived from the
    raw tables as part of the consuming query's plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None,
        warehouse_dir: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def stored(
        cls, spark: SparkSession, source_dir: str | None, warehouse_dir: str | None
    ) -> "Catalog":
        """Return a catalog backed by the given warehouse, or by a new one in working storage if none is given."""
        return cls(spark, source_dir, Warehouse(spark, warehouse_dir).location.uri)

    def using(self, **overrides: DataFrame) -> "Catalog":
        """Return a catalog on the same directories, with the given DataFrames overriding raw tables or models."""
        catalog = Catalog(
            self.spark, self.source_dir, self.warehouse and self.warehouse.location.uri
        )
        catalog._frames = overrides
        return catalog

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._resolve(name)
        return self._frames[name]

    def derive(self, name: str) -> DataFrame:
        """Compute a model from its inputs, even if it is already materialized."""
        model = MODELS[name]
        return model.build(*(self[input_name] for input_name in model.inputs))

    def _resolve(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_source(self.spark, self.source_dir, name)
        if self.warehouse:
            mart_name = MODELS[name].part_of or name
            if mart_name in MARTS:
                return get_mart_table(self.warehouse, mart_name).read()
            if name == HISTORY_TABLE:
                return HistoryStore(self.warehouse, HISTORY_TABLE).read()
        return self.derive(name)
