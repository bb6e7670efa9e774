"""Load raw payment export lines and quarantine the invalid ones.

Spark's CSV reader silently repairs malformed quoting and does not report which field is invalid, so
lines are split and validated with string functions instead. Each line is parsed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolpulse.functions.columns import first_match, aliased_columns
from poolpulse.functions.parsing import parse_amount, parse_id, parse_time
from poolpulse.operators.skew import ensure_min_partitions
from poolpulse.scratch import materialize
from poolpulse.sources.tables import COLUMN_TYPES

# Each line contains a row number followed by these fields.
FIELDS = tuple(COLUMN_TYPES["payments"])
_REQUIRED = ("id", "user_id")
_PARSERS = {
    "id": parse_id,
    "user_id": parse_id,
    "receiver_id": parse_id,
    "amount": parse_amount,
    "created_at": parse_time,
    "updated_at": parse_time,
}

# Matches a quoted or unquoted field and its comma, anchored to the previous match. Possessive
# quantifiers keep matching linear and avoid recursion on fields of any length.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_MALFORMED_RECORD_CHECKS = {
    "quoting": "array_join(fields, ',') != line",
    "field_count": f"size(fields) != {len(FIELDS) + 1}",
}


class RejectedLineError(ValueError):
    """Raised when a line fails validation in strict mode."""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed fields and a rejection `reason`, which is null for valid lines.

    Null lines, empty lines and headers are skipped. The reason is `quoting`, `field_count` or the
    name of the first invalid field.
    """
    raw_exprs = {
        f"{name}_text": _unquote_field(position)
        for position, name in enumerate(FIELDS, start=1)
    }
    parse_exprs = {name: _PARSERS.get(name, str)(f"{name}_text") for name in FIELDS}

    rejection_rules = dict(_MALFORMED_RECORD_CHECKS)
    for name in _PARSERS:
        expects_value = "true" if name in _REQUIRED else f"{name}_text IS NOT NULL"
        rejection_rules[name] = f"{name} IS NULL AND {expects_value}"

    return (
        _with_fields(lines_df)
        .select("*", *aliased_columns(**raw_exprs))
        .select("*", *aliased_columns(**parse_exprs))
        .select(
            "line_id",
            *FIELDS,
            *aliased_columns(reason=first_match(rejection_rules)),
            "line",
        )
    )


def extract_raw_fields(lines_df: DataFrame) -> DataFrame:
    """Return the `FIELDS` of well-formed lines as unquoted strings, without validating values."""
    well_formed_df = _with_fields(lines_df).where(
        f"{first_match(_MALFORMED_RECORD_CHECKS)} IS NULL"
    )
    return well_formed_df.select(
        *aliased_columns(
            **{
                name: _unquote_field(position)
                for position, name in enumerate(FIELDS, start=1)
            }
        )
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.where("line != '' AND NOT startswith(line, ',id,')").select(
        "line_id",
        "line",
        *aliased_columns(
            fields=f"regexp_extract_all(line || ',', r'{_NEXT_FIELD_PATTERN}', 1)"
        ),
    )


def _unquote_field(position: int) -> str:
    field_expr = f"get(fields, {position})"
    unquoted_expr = (
        f"""replace(substr({field_expr}, 2, length({field_expr}) - 2), '""', '"')"""
    )
    return f"""nullif(IF(startswith({field_expr}, '"'), {unquoted_expr}, {field_expr}), '')"""


def split_valid_and_rejected(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once, and return the valid payments and the rejected lines."""
    parsed_df = parse_lines(ensure_min_partitions(lines_df))
    parsed_df = materialize(
        parsed_df.select(
            "line_id",
            *FIELDS,
            "reason",
            *aliased_columns(line="IF(reason IS NULL, NULL, line)"),
        )
    )
    valid_df = parsed_df.where("reason IS NULL").select("line_id", *FIELDS)
    rejected_df = parsed_df.where("reason IS NOT NULL").select(
        "line_id", "reason", "line"
    )
    return valid_df, rejected_df


def load_lines(
    lines_df: DataFrame, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite `payments` and `quarantine` under `output_dir`, and return the stored payments.

    With `strict`, raise on the first rejected line before anything is written.
    """
    valid_df, rejected_df = split_valid_and_rejected(lines_df)
    if strict:
        for line in rejected_df.orderBy("line_id").take(1):
            raise RejectedLineError(
                f"Line {line.line_id} is rejected for its {line.reason}."
            )
    rejected_df.write.parquet(f"{output_dir}/quarantine", mode="overwrite")
    valid_df.write.parquet(f"{output_dir}/payments", mode="overwrite")
    return lines_df.sparkSession.read.schema(valid_df.schema).parquet(
        f"{output_dir}/payments"
    )
