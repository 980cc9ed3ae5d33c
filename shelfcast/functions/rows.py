"""Column expressions for labelling and unpivoting rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def reasons(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching ``failure_conditions``, in order, or '' for a valid row."""
    return F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )


def each_of(
    columns_by_key: Mapping[str, Column], key_name: str, value_name: str
) -> Column:
    """Unpivot ``columns_by_key`` into one row per entry, with a key column and a value column."""
    stack_args = (
        arg for key, value in columns_by_key.items() for arg in (F.lit(key), value)
    )
    return F.stack(F.lit(len(columns_by_key)), *stack_args).alias(key_name, value_name)
