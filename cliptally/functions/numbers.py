"""Exact arithmetic for metrics that are rounded for display and compared with thresholds."""

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliptally.functions import ColumnOrName, as_column


def round_to_tenths(value: ColumnOrName) -> Column:
    """Round a decimal to one place, with ties rounded away from zero."""
    return F.round(value, 1).try_cast("decimal(18,1)")


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers or decimals and round once to one decimal place. Return null if the denominator is 0.

    Decimal division implicitly rounds to six places, causing double rounding: 75.0499999 becomes 75.05, then 75.1.
    Truncating the quotient to hundredths never moves it across a rounding boundary.
    """
    hundredths = F.call_function(
        "div", as_column(numerator) * 100, F.nullif(as_column(denominator), F.lit(0))
    )
    return round_to_tenths(hundredths * Decimal("0.01"))


def sum_nulls_as_zero(columns: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise, treating null as 0."""
    return reduce(operator.add, (F.coalesce(column, F.lit(0)) for column in columns))


def counter_gain(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return a cumulative counter's non-negative delta, or null if `current` is null. A null `previous` counts as 0."""
    current = as_column(current)
    return F.when(
        current.isNotNull(),
        F.greatest(current - F.coalesce(previous, F.lit(0)), F.lit(0)),
    )


def json_number(json_col: ColumnOrName, field: str) -> Column:
    """Extract a top-level JSON number or numeric string as an exact decimal.

    The JSON is parsed as a variant because `from_json` converts numbers to doubles when reading them as strings.
    Variant parsing rejects duplicate keys at any depth; those documents fall back to `from_json`, which uses
    the key's last value.
    """
    decimal_type = "decimal(37,20)"
    variant = F.try_parse_json(json_col)

    def parse_field(data_type: str) -> Column:
        return F.from_json(
            json_col, f"`{field}` {data_type}", {"allowSingleQuotes": "false"}
        )[field]

    from_text = parse_field("string").try_cast(decimal_type)
    is_number = F.json_object_keys(json_col).isNotNull() & from_text.isNotNull()
    from_variant = F.try_variant_get(variant, f"$.{field}", "string").try_cast(
        decimal_type
    )
    return F.when(variant.isNotNull(), from_variant).when(
        is_number, F.coalesce(parse_field(decimal_type), from_text)
    )
