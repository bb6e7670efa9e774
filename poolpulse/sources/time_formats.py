"""Infer a column's date order (year-first, month-first or day-first) from all of its values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns, quoted
from poolpulse.functions.parsing import DATE_ORDERS, parse_time_lenient

AMBIGUOUS = "ambiguous"
# Ambiguous columns are parsed as month-first.
FALLBACK_ORDER = "mdy"


class TimeFormatError(ValueError):
    """Raised when no date order matches a column, or the order is ambiguous in strict mode."""


def infer_date_orders(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> dict[str, str]:
    """For each string column, return the order in `DATE_ORDERS` that parses all of its values.

    Scans every value in one pass, since a single day above 12 among millions can decide the order.
    A column that matches multiple orders or has no values is `AMBIGUOUS`, which raises if `strict`.
    """
    if not columns:
        return {}
    invalid_sample_exprs = {
        order: f"min(IF({parse_time_lenient('text', order)} IS NULL, left(text, 80), NULL))"
        for order in DATE_ORDERS
    }
    values_df = df.select(
        F.posexplode(F.array(*map(quoted, columns))).alias("place", "text")
    )
    date_orders = dict.fromkeys(columns, AMBIGUOUS)
    invalid_samples_df = (
        values_df.where("text != ''")
        .groupBy("place")
        .agg(*aliased_columns(**invalid_sample_exprs))
    )
    for row in sorted(invalid_samples_df.collect()):
        column = columns[row.place]
        valid_orders = [order for order in invalid_sample_exprs if not row[order]]
        if not valid_orders:
            examples = "; ".join(
                f"{row[order]} is not {order}" for order in invalid_sample_exprs
            )
            raise TimeFormatError(
                f"No time format fits all values in column {column}: {examples}."
            )
        if len(valid_orders) == 1:
            date_orders[column] = valid_orders[0]
    if strict and (
        ambiguous_columns := [
            name for name, order in date_orders.items() if order == AMBIGUOUS
        ]
    ):
        raise TimeFormatError(
            f"The date order is ambiguous in column(s) {', '.join(ambiguous_columns)}."
        )
    return date_orders
