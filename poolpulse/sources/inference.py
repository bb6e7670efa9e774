"""Infer the types of string columns from a full scan of their values.

Spark's schema inference trims values, treats `12d` as a number and does not report why a column
fell back to string. Here every value is classified and counted, so even one non-numeric value among
a billion IDs is visible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from poolpulse.functions.columns import first_match, aliased_columns, quoted
from poolpulse.functions.parsing import matches
from poolpulse.sources.tables import create_small_dataframe

# Patterns and rules for classifying values. The first matching rule applies.
_FLOAT_PATTERN = (
    r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?|NaN|-?Infinity"
)
_VALUE_KIND_RULES = {
    "empty": "text IS NULL OR text = ''",
    "integer": f"{matches('text', '[+-]?[0-9]++')} AND try_cast(text AS BIGINT) IS NOT NULL",
    "float": matches("text", _FLOAT_PATTERN),
    "boolean": matches("text", "(?i:true|false)"),
    "text": "true",
}
_TYPE_INFERENCE_RULES = {
    "bigint": "n_integer > 0 AND n_float + n_boolean + n_text = 0",
    "double": "n_float > 0 AND n_boolean + n_text = 0",
    "boolean": "n_boolean > 0 AND n_integer + n_float + n_text = 0",
    "string": "true",
}
PROFILE_SCHEMA = """column_name string, inferred_type string, n_empty bigint, n_integer bigint,
    n_float bigint, n_boolean bigint, n_text bigint, min_number double, max_number double"""


def profile_columns(df: DataFrame) -> list[Row]:
    """Profile string columns in a single pass, returning one `PROFILE_SCHEMA` row per column.

    Empty values do not affect the inferred type. All-empty and timestamp columns are inferred as
    strings. The minimum and maximum cover finite numbers only.
    """
    values = F.array(*(F.col(quoted(name)) for name in df.columns))
    count_exprs = {
        f"n_{kind}": f"count_if(kind = '{kind}')" for kind in _VALUE_KIND_RULES
    }
    finite_expr = "IF(abs(number) < DOUBLE('infinity'), number, NULL)"
    stats_df = (
        df.select(F.posexplode(values).alias("place", "text"))
        .select("*", *aliased_columns(kind=first_match(_VALUE_KIND_RULES)))
        .select(
            "*",
            *aliased_columns(
                number="IF(kind IN ('integer', 'float'), DOUBLE(text), NULL)"
            ),
        )
        .groupBy("place")
        .agg(
            *aliased_columns(
                **count_exprs,
                min_number=f"min({finite_expr})",
                max_number=f"max({finite_expr})",
            )
        )
    )
    column_names_df = create_small_dataframe(
        df.sparkSession, enumerate(df.columns), "place int, name string"
    )
    return (
        column_names_df.join(stats_df, "place", "left")
        .fillna(0, list(count_exprs))
        .select(
            *aliased_columns(
                column_name="name", inferred_type=first_match(_TYPE_INFERENCE_RULES)
            ),
            *(*count_exprs, "min_number", "max_number"),
        )
        .collect()
    )


def get_inferred_types(profiles: list[Row]) -> dict[str, str]:
    """Map column names to inferred types, given the output of `profile_columns`."""
    return {profile.column_name: profile.inferred_type for profile in profiles}


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the given string columns to their inferred types, converting empty strings to null."""
    cast_exprs = {
        name: f"CAST(nullif({quoted(name)}, '') AS {dtype})"
        for name, dtype in column_types.items()
    }
    return df.withColumns({name: F.expr(sql) for name, sql in cast_exprs.items()})
