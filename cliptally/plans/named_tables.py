"""Build from catalog tables, and publish views and marts that other sessions can query by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.marts import staging, videos
from cliptally.marts.catalog import Catalog
from cliptally.marts.refresh import for_each_mart
from cliptally.operators.reshape import union_all
from cliptally.sources.files import source_location
from cliptally.sources.metastore import Schema
from cliptally.sources.schemas import MART_SOURCES
from cliptally.sources.warehouse import Warehouse
from cliptally.storage import Location

_PASSTHROUGH_SQL = "select * from {source}"

# View name -> (source table, SQL template).
_STAGING_VIEWS = {
    "stage_videos": ("generated_videos", _PASSTHROUGH_SQL),
    "stage_snapshots": ("video_snapshots", _PASSTHROUGH_SQL),
    "stage_subscribers": ("channel_subscribers", _PASSTHROUGH_SQL),
    "stage_comments": ("comment_cache", _PASSTHROUGH_SQL),
    "stage_traffic": ("traffic_sources", staging.TRAFFIC_VIEW_SQL),
    "stage_retention": ("video_retention", staging.RETENTION_VIEW_SQL),
}
_MART_VIEWS = {"video_content": ("generated_videos", videos.CONTENT_VIEW_SQL)}


@dataclass(frozen=True)
class SchemaNames:
    """Catalog schema names for the raw tables, staging views and marts."""

    sources: str = "main"
    staging: str = "staging"
    marts: str = "marts"


DEFAULT_SCHEMAS = SchemaNames()


def marts_catalog_publish(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    schemas: SchemaNames = DEFAULT_SCHEMAS,
) -> DataFrame:
    """Register the raw tables of `source_dir` in the catalog, then build and publish all views and marts from them."""
    source_schema = Schema(spark, schemas.sources).create()
    for name in MART_SOURCES:
        location = source_location(spark, source_dir, name)
        source_schema.point_table(
            name, location, spark.read.parquet(location.uri).schema
        )
    return publish_models(spark, warehouse_dir, schemas)


def publish_models(
    spark: SparkSession,
    warehouse_dir: str | None,
    schemas: SchemaNames = DEFAULT_SCHEMAS,
) -> DataFrame:
    """Build the marts from raw tables that are already in the catalog, and publish seven views and ten tables.

    Mart files are written to a dedicated warehouse directory. Catalog tables are repointed only after all marts
    are built, so a failed build leaves every table on its last good version. Returns each model with its
    row count, queried through the catalog.
    """
    source_schema = Schema(spark, schemas.sources)
    raw_tables = {name: source_schema.read_source(name) for name in MART_SOURCES}
    catalog = Catalog(
        spark,
        None,
        (Warehouse(spark, warehouse_dir).location / f"{schemas.marts}.db").uri,
    ).using(**raw_tables)
    staging_schema, mart_schema = (
        Schema(spark, name).create() for name in (schemas.staging, schemas.marts)
    )

    published = []
    for schema, views in ((staging_schema, _STAGING_VIEWS), (mart_schema, _MART_VIEWS)):
        for name, (source, sql_template) in views.items():
            schema.replace_view(
                name, sql_template.format(source=source_schema.qualified(source))
            )
            published.append((schema, name, "view"))
    for name, location in for_each_mart(
        catalog, lambda name, _: _store(catalog, name)
    ).items():
        mart_schema.point_table(name, location, catalog[name].schema)
        published.append((mart_schema, name, "table"))

    return union_all(
        spark.table(schema.qualified(name)).agg(
            F.lit(schema.name).alias("schema_name"),
            F.lit(name).alias("model_name"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
        )
        for schema, name, kind in published
    )


def _store(catalog: Catalog, name: str) -> Location:
    """Write a mart unpartitioned, so its catalog entry can be repointed in one step. Row order is preserved."""
    return catalog.warehouse.table(name).replace(catalog.derive(name))
