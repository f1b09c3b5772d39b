"""Generic data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.operators.joins import all_not_null
from cliptally.operators.reshape import union_all


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of the columns."""
    return df.filter(~all_not_null(columns))


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their `row_count`."""
    return check_grain(df.filter(F.col(column).isNotNull()), [column])


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return rows where `column` is not in `values`. Nulls pass."""
    return df.filter(_is_not_accepted(column, values))


def check_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a negative value in any of the columns."""
    return df.filter(F.least(*columns, F.lit(0)) < 0)


def check_range(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return rows with a value outside the inclusive range. Nulls pass."""
    return df.filter(~F.col(column).between(min_value, max_value))


def check_referential_integrity(
    df: DataFrame, column: str, reference_df: DataFrame
) -> DataFrame:
    """Return non-null values absent from the single-column `reference_df`, as `missing_value` and `row_count`."""
    by_value = df.filter(F.col(column).isNotNull()).groupBy(
        F.col(column).alias("missing_value")
    )
    reference_keys = reference_df.toDF("missing_value").distinct()
    return by_value.agg(F.count("*").alias("row_count")).join(
        reference_keys, "missing_value", "left_anti"
    )


def _is_not_accepted(column: str, values: Sequence[str]) -> Column:
    return ~F.col(column).isin(*values)


@dataclass(frozen=True)
class ColumnTests:
    """Column-level tests for one table."""

    not_null: Sequence[str]
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def count_failures(self, df: DataFrame) -> DataFrame:
        """Return `column_name`, `kind` and `failures` for each test. All tests except uniqueness share one scan."""
        failure_conditions = {
            (column, "not_null"): F.isnull(column) for column in self.not_null
        }
        for column, values in self.accepted_values.items():
            failure_conditions[column, "accepted_values"] = _is_not_accepted(
                column, values
            )
        counts = [
            F.struct(
                *_test_label_columns(*test), F.count_if(condition).alias("failures")
            )
            for test, condition in failure_conditions.items()
        ]
        row_results = df.agg(F.array(*counts).alias("tests")).select(F.inline("tests"))
        uniqueness_results = [
            check_unique(df, c).agg(
                *_test_label_columns(c, "unique"), F.count("*").alias("failures")
            )
            for c in self.unique
        ]
        return union_all([row_results, *uniqueness_results])

    def offending_values(self, df: DataFrame) -> DataFrame:
        """Return one row per test and failing value: `column_name`, `kind`, `value` and `row_count`."""

        def count_by_value(failed_rows: DataFrame, column: str) -> DataFrame:
            return failed_rows.groupBy(column).agg(F.count("*").alias("row_count"))

        violations = {
            (column, "unique"): check_unique(df, column) for column in self.unique
        }
        for column in self.not_null:
            violations[column, "not_null"] = count_by_value(
                check_not_null(df, [column]), column
            )
        for column, values in self.accepted_values.items():
            violations[column, "accepted_values"] = count_by_value(
                check_accepted_values(df, column, values), column
            )
        return union_all(
            value_counts.select(
                *_test_label_columns(column, kind),
                F.col(column).cast("string").alias("value"),
                "row_count"
            )
            for (column, kind), value_counts in violations.items()
        )


def _test_label_columns(column: str, kind: str) -> list[Column]:
    return [F.lit(column).alias("column_name"), F.lit(kind).alias("kind")]
