"""Parsing and validation of archived CSV sales files, which have a header row and no quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators.groups import Grouping

# Field types in file order, the whitespace trimmed from each field, and a pattern for integers that fit a BIGINT.
CSV_FIELD_TYPES = {
    "store_id": "bigint",
    "product_id": "bigint",
    "sale_date": "date",
    "units_sold": "bigint",
    "promo": "int",
}
TRIM_CHARS = " \t\r"
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``position`` with ``line_no``, the line number within each file."""
    return (
        Grouping.of(lines, ["file_name"])
        .with_rank(lines, ["position"], "line_no")
        .drop("position")
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields and a validation ``status``, dropping headers and blank lines.

    The status is 'ok' or the first validation error. All parsed fields of an invalid line are null.
    """

    def trim(text: Column | str) -> Column:
        return F.btrim(text, F.lit(TRIM_CHARS))

    def is_integer(name: str) -> Column:
        return F.col(name).rlike(INTEGER_PATTERN)

    status = (
        F.when(F.size("fields") != len(CSV_FIELD_TYPES), "field_count")
        .when(
            ~(
                is_integer("store_id")
                & is_integer("product_id")
                & is_integer("units_sold")
            ),
            "bad_number",
        )
        .when(parse_iso_date(F.col("sale_date")).isNull(), "bad_date")
        .when(~F.col("promo").isin("0", "1"), "bad_promo")
        .otherwise("ok")
    )
    return (
        lines.filter((F.col("line_no") != 1) & (trim("line_text") != ""))
        .withColumn("fields", F.split("line_text", ","))
        .withColumns(
            {
                name: trim(F.get("fields", index))
                for index, name in enumerate(CSV_FIELD_TYPES)
            }
        )
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", F.col(name).try_cast(data_type))
                for name, data_type in CSV_FIELD_TYPES.items()
            }
        )
        .drop("fields")
    )
