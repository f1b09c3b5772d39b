from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cliptally.marts import jobs
from cliptally.marts.staging import build_load_report
from cliptally.sources.files import MissingColumnsError, read_source, stream_source
from cliptally.sources.schemas import MART_SOURCES
from cliptally.storage import Location, Steps, create_scratch_dir
from tests.builders import arrow_table, timestamp_at, values

INSTAGRAM_QUEUE = arrow_table(
    "instagram_queue", [{"id": 7, "updated_at": timestamp_at(1, "02:30")}]
)


def test_read_source_enforces_schema_and_preserves_extra_columns(spark, tmp_path):
    drifted_table = (
        INSTAGRAM_QUEUE.set_column(0, "id", INSTAGRAM_QUEUE["id"].cast(pa.int32()))
        .set_column(
            4,
            "updated_at",
            INSTAGRAM_QUEUE["updated_at"].cast(pa.timestamp("us", "UTC")),
        )
        .append_column("retry.count", pa.array([None], pa.int32()))
    )
    pq.write_table(drifted_table, tmp_path / "instagram_queue.parquet")
    queue_df = read_source(spark, str(tmp_path), "instagram_queue")
    assert (
        dict(queue_df.dtypes).items()
        >= {"id": "bigint", "updated_at": "timestamp_ntz", "retry.count": "int"}.items()
    )
    assert values(queue_df, "id", "updated_at") == [(7, timestamp_at(1, "02:30"))]
    assert ("retry.count", 1, 1) in values(
        build_load_report({"queue": queue_df}), "column_name", "row_count", "null_count"
    )


@pytest.mark.parametrize("read", [read_source, stream_source])
def test_missing_column_raises_error(spark, tmp_path, read):
    pq.write_table(
        INSTAGRAM_QUEUE.drop_columns("permalink"), tmp_path / "instagram_queue.parquet"
    )
    with pytest.raises(MissingColumnsError, match="permalink"):
        read(spark, str(tmp_path), "instagram_queue")


def test_staging_jobs_register_temp_views(spark, messy_dir):
    views = ["stage_traffic", "stage_retention", "video_content"]
    for name in (*MART_SOURCES, *views):
        spark.catalog.dropTempView(name)
    for job in ("source_staging", *views):
        getattr(jobs, job)(spark, messy_dir)
    assert all(
        spark.catalog.getTable(name).isTemporary for name in (*MART_SOURCES, *views)
    )


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_steps_deletes_intermediate_files_on_exit_and_preserves_result(spark):
    with Steps(spark) as steps:
        intermediate_df = steps.keep(spark.range(5).repartition(2))
        files = intermediate_df.inputFiles()
        result_df = steps.result(intermediate_df.filter("id > 2"))
    assert files and not any(Location(spark, uri).exists() for uri in files)
    assert values(result_df, "id") == [3, 4]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "test")
