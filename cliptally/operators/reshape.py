"""Unpivot column groups and union DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions import ColumnOrName, as_column


def unpivot_column_groups(
    df: DataFrame,
    id_columns: Sequence[ColumnOrName],
    label: str,
    groups: Mapping[str, Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Unpivot multiple groups of columns in a single scan.

    Each input row produces one row per entry in `groups`, containing `id_columns`, the group's name in
    the `label` column, and the group's values under their new column names.
    """
    structs = [
        F.struct(
            F.lit(name).alias(label),
            *(as_column(value).alias(column) for column, value in values.items())
        )
        for name, values in groups.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
