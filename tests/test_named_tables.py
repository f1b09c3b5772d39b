"""Tests for publishing tables and views to the Spark session catalog."""

import uuid
from dataclasses import replace

import pytest

from cliptally.definitions import get_job_sql
from cliptally.marts.catalog import MODELS
from cliptally.plans.named_tables import (
    SchemaNames,
    marts_catalog_publish,
    publish_models,
)
from cliptally.sources.metastore import Schema
from cliptally.sources.warehouse import Warehouse
from tests.builders import row_multiset, day, make_df, append_source_file, write_sources
from tests.comparison import assert_matches_sql
from tests.shuffles import count_shuffled_rows, make_daily_reading_tables
from tests.stops import recorded_writes


@pytest.fixture
def schemas():
    return SchemaNames(
        *(f"{name}_{uuid.uuid4().hex}" for name in ("raw", "views", "tables"))
    )


def test_published_models_are_readable_from_another_session(
    spark, messy_dir, tmp_path, schemas
):
    marts_catalog_publish(spark, messy_dir, str(tmp_path), schemas=schemas)
    other_session = spark.newSession()
    for name in (
        "daily_gains",
        "social_comments",
        "video_content",
        "stage_traffic",
        "stage_retention",
    ):
        schema = schemas.staging if name.startswith("stage_") else schemas.marts
        assert_matches_sql(
            other_session.table(f"{schema}.{name}"), get_job_sql(name), messy_dir
        )


def test_views_reflect_source_changes_and_failed_rebuild_preserves_tables(
    spark, tmp_path, schemas
):
    def get_row_counts() -> list[int]:
        table_names = (
            f"{schemas.staging}.stage_snapshots",
            f"{schemas.marts}.daily_metrics",
            f"{schemas.marts}.theirs",
        )
        return [spark.newSession().table(name).count() for name in table_names]

    def fail_build(_):
        raise RuntimeError("made to fail")

    reading = {"channel_type": "youtube", "video_id": "yt1", "snapshot_date": day(1)}
    source_dir = write_sources(tmp_path / "raw", video_snapshots=[reading])
    warehouse_dir = str(tmp_path / "warehouse")
    marts_catalog_publish(spark, source_dir, warehouse_dir, schemas=schemas)
    spark.sql(f"create view {schemas.marts}.theirs as select * from range(7)")
    append_source_file(
        source_dir, "video_snapshots", [reading | {"snapshot_date": day(2)}]
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setitem(
            MODELS, "daily_metrics", replace(MODELS["daily_metrics"], build=fail_build)
        )
        publish_models(spark, warehouse_dir, schemas)
    assert get_row_counts() == [2, 1, 7]
    assert publish_models(spark, warehouse_dir, schemas).count() == 17
    assert get_row_counts() == [2, 2, 7]


def test_point_table_applies_schema_changes_but_rejects_tables_it_did_not_publish(
    spark, tmp_path, schemas
):
    schema = Schema(spark, schemas.marts).create()
    stored_table = Warehouse(spark, tmp_path / "it's here").table("figures")
    for df in (
        make_df(spark, [(1,)], n="int"),
        make_df(spark, [("a", 2)], key="string", n="int"),
    ):
        schema.point_table("figures", stored_table.replace(df), df.schema)
        assert row_multiset(spark.table(schema.qualified("figures"))) == row_multiset(
            df
        )

    spark.range(3).write.saveAsTable(schema.qualified("theirs"))
    with pytest.raises(FileExistsError, match="not published from here"):
        schema.point_table("theirs", stored_table.replace(df), df.schema)
    assert spark.table(schema.qualified("theirs")).count() == 3


def test_publishing_does_not_shuffle_output_rows(spark, tmp_path, schemas):
    with recorded_writes() as writes:
        marts_catalog_publish(
            spark,
            write_sources(tmp_path, **make_daily_reading_tables()),
            schemas=schemas,
        )
    assert count_shuffled_rows(dict(writes)["daily_metrics"], "engagement_rate") == 0
    assert count_shuffled_rows(dict(writes)["daily_gains"], "views_gain") == 0
