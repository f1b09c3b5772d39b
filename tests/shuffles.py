"""Helpers for counting shuffled rows and building test tables that need almost no shuffling."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from tests.builders import timestamp_at, configured, day

CLIPS, DAYS = 40, 10
READING_COUNT = CLIPS * DAYS


def make_daily_reading_tables() -> dict[str, list[dict]]:
    """Build source tables with daily snapshots per clip, plus one duplicate and one late-arriving update."""
    clip = {
        "brand_id": "b1",
        "publish_status": "published",
        "planned_publish_at": timestamp_at(1),
        "youtube_published_at": timestamp_at(1),
    }
    snapshots = [
        {
            "brand_id": "b1",
            "channel_type": "youtube",
            "video_id": f"yt{n}",
            "snapshot_date": day(d),
            "views": 10 * d,
        }
        for n in range(CLIPS)
        for d in range(1, DAYS + 1)
    ]
    retention_row = {
        "generated_video_id": 0,
        "owner_user_id": "u1",
        "brand_id": "b1",
        "video_id": "yt0",
    }
    return {
        "generated_videos": [
            clip | {"id": n, "youtube_video_id": f"yt{n}"} for n in range(CLIPS)
        ],
        "video_snapshots": [*snapshots, snapshots[-1]],
        "snapshot_updates": [
            snapshots[1] | {"views": 25, "loaded_at": timestamp_at(DAYS + 1)}
        ],
        "video_retention": [
            retention_row | {"snapshot_date": day(d)} for d in range(1, DAYS + 1)
        ],
    }


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` with auto-broadcast joins disabled and sum the row counts of shuffles that include `column`."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(df.sparkSession, settings), redirect_stdout(
        io.StringIO()
    ) as stdout:
        replanned_df = df.select("*")
        replanned_df.collect()
        replanned_df.explain("formatted")
    plan = stdout.getvalue()
    row_counts = dict(
        re.findall(
            r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([\d.E+]+)", plan
        )
    )
    matching_stages = re.findall(
        rf"\((\d+)\) ShuffleQueryStage\nOutput .*\b{column}#", plan
    )
    return round(sum(float(row_counts[stage]) for stage in matching_stages))
