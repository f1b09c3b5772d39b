from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cliptally.plans.build import superseded_files
from cliptally.sources.warehouse import MissingTableError, Warehouse
from tests.builders import row_multiset, configured, day, make_df, values
from tests.stops import stopped_during_merge

KEY_COLUMNS = ["date", "key"]
EXISTING_ROWS = [(day(1), "a", 1), (day(2), "a", 2), (day(2), None, 3), (None, "a", 4)]


def rows(spark, records):
    return make_df(spark, records, date="date", key="string", value="int")


def with_failing_column(df):
    return df.repartition(1).withColumn(
        "value", F.raise_error("made to fail").cast("int")
    )


def list_partition_files(table, partition):
    return set(Path(table.partitions()[partition].uri).iterdir())


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Warehouse(spark, tmp_path).table("figures", partition_by="date")
    partitioned_table.replace(rows(spark, EXISTING_ROWS), progress=1)
    return partitioned_table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    original_files = list_partition_files(table, day(1))
    batch = [(day(2), None, 30), (None, "a", 40), (day(3), "b", 5)]
    assert table.upsert(rows(spark, batch), KEY_COLUMNS, progress=2) == {
        day(2),
        day(3),
        None,
    }
    assert row_multiset(table.read()) == Counter(EXISTING_ROWS[:2] + batch)
    assert list_partition_files(table, day(1)) == original_files
    assert (table.newest_date(), table.progress()) == (day(3), 2)
    assert (
        spark.read.parquet(table.location.uri).count()
        == len(EXISTING_ROWS) + table.read([day(2), day(3), None]).count()
    )


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, table):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(rows(spark, EXISTING_ROWS[:1]))
    assert row_multiset(table.read()) == Counter(EXISTING_ROWS[:1])


def test_empty_table_preserves_schema_and_accepts_upserts(spark, table):
    table.replace(rows(spark, []))
    assert (table.read().dtypes, table.newest_date()) == (rows(spark, []).dtypes, None)
    table.upsert(rows(spark, []), KEY_COLUMNS, progress=2)
    assert table.progress() == 2
    table.upsert(rows(spark, EXISTING_ROWS), KEY_COLUMNS, progress=3)
    assert (row_multiset(table.read()), table.progress()) == (Counter(EXISTING_ROWS), 3)


def test_upsert_evolves_schema_for_added_dropped_and_retyped_columns(spark, table):
    table.replace(
        rows(spark, EXISTING_ROWS).withColumns(
            {"value": F.col("value").cast("string"), "old": F.lit(0)}
        )
    )
    batch_df = rows(spark, [(day(2), "a", 20)]).withColumn("new", F.lit(True))
    table.upsert(batch_df, KEY_COLUMNS)
    assert table.read().dtypes == batch_df.dtypes
    assert row_multiset(table.read()) == Counter(
        [
            (day(2), "a", 20, True),
            *((*row, None) for row in EXISTING_ROWS if row[2] != 2),
        ]
    )


def test_adding_or_dropping_columns_does_not_rewrite_other_partitions_or_restore_dropped_values(
    spark, table
):
    original_files = list_partition_files(table, day(1))
    batch_df = rows(spark, [(day(2), "a", 20)])
    table.upsert(batch_df.drop("value").withColumn("new", F.lit(True)), KEY_COLUMNS)
    assert (
        row_multiset(table.read([day(1)])) == Counter([(day(1), "a", None)])
        and table.read().columns[-1] == "new"
    )
    assert list_partition_files(table, day(1)) == original_files
    table.upsert(batch_df, KEY_COLUMNS)
    assert row_multiset(table.read().select("value")) == Counter({(None,): 3, (20,): 1})


def test_interrupted_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    batch_df = rows(spark, [(day(2), "a", 20)])
    with stopped_during_merge("figures"):
        table.upsert(batch_df, KEY_COLUMNS, progress=2)
    assert (row_multiset(table.read()), table.progress()) == (Counter(EXISTING_ROWS), 1)
    table.upsert(batch_df, KEY_COLUMNS, progress=2)
    assert row_multiset(table.read([day(2)])) == Counter(
        [(day(2), "a", 20), (day(2), None, 3)]
    )


@pytest.mark.parametrize("write", ["replace", "replace_partitions"])
def test_failed_write_preserves_last_committed_version(spark, table, write):
    with pytest.raises(Exception, match="made to fail"):
        getattr(table, write)(
            with_failing_column(rows(spark, EXISTING_ROWS)), progress=2
        )
    assert (row_multiset(table.read()), table.progress()) == (Counter(EXISTING_ROWS), 1)


def test_failed_first_write_does_not_create_table(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("figures")
    with pytest.raises(Exception, match="made to fail"):
        table.replace(with_failing_column(rows(spark, EXISTING_ROWS)))
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(rows(spark, EXISTING_ROWS))
    assert row_multiset(table.read()) == Counter(EXISTING_ROWS)


def test_reader_has_snapshot_isolation_during_replace(spark, table):
    original_df = table.read()
    table.replace(table.read().filter("value = 1"))
    assert (row_multiset(original_df), row_multiset(table.read())) == (
        Counter(EXISTING_ROWS),
        Counter(EXISTING_ROWS[:1]),
    )


def test_superseded_files_are_exactly_those_unreferenced_by_retained_versions(
    spark, table, tmp_path
):
    def list_retained_files(num_versions):
        superseded_paths = tuple(
            values(
                superseded_files(
                    spark, str(tmp_path / "raw"), str(tmp_path), keep=num_versions
                ),
                "path",
            )
        )
        return {
            f"file://{path}"
            for path in tmp_path.rglob("*.parquet")
            if not str(path).startswith(superseded_paths)
        }

    with stopped_during_merge("figures"):
        table.replace(rows(spark, EXISTING_ROWS))
    version_files = []
    for value in (20, 30):
        table.upsert(rows(spark, [(day(2), "a", value)]), KEY_COLUMNS)
        version_files.append(set(table.read().inputFiles()))
    assert (list_retained_files(1), list_retained_files(2)) == (
        version_files[1],
        version_files[0] | version_files[1],
    )


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "figures").mkdir()
    (tmp_path / "figures" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Warehouse(spark, tmp_path).table("figures").replace(rows(spark, EXISTING_ROWS))
    assert (tmp_path / "figures" / "notes.txt").exists()


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_empty_or_path_like_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="Not a table name"):
        Warehouse(spark, tmp_path).table(name)
