"""Tests for parsing raw payment lines. All lines, valid or corrupted, are synthetic."""

import random
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from poolpulse.plans.activity import load_payment_export, payment_export_rejects
from poolpulse.sources.payment_lines import (
    FIELDS,
    RejectedLineError,
    load_lines,
    parse_lines,
)
from tests.helpers import assert_same_rows, make_df, run_sql

VALID_LINE = '0,11,"22.0",33,Pool,paid,-4.5,2021-03-14 02:30:00.25,2024-02-29T23:59:59-05:30," a,""b"" "'


def split_line_reference(line):
    """Split a CSV line into fields character by character; return None for invalid quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char == '"':
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def parse_value_reference(name, text):
    def require_match(pattern):
        if not re.fullmatch(pattern, text, re.ASCII):
            raise ValueError(name)

    if not text and name not in ("id", "user_id"):
        return None
    if name.endswith("id"):
        require_match(r"\d{1,18}(\.0)?")
        return int(Decimal(text))
    if name == "amount":
        require_match(r"-?\d{1,16}(\.\d\d?)?")
        return Decimal(text)
    if name.endswith("_at"):
        require_match(
            r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z| UTC|[+-]\d\d:[0-5]\d)?"
        )
        ts = datetime.fromisoformat(text.removesuffix(" UTC").removesuffix("Z"))
        if ts.tzinfo and abs(ts.utcoffset().total_seconds()) > 18 * 3600:
            raise ValueError(name)
        return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    return text


def parse_line_reference(line):
    """Return a line's typed field values, or its rejection reason."""
    fields = split_line_reference(line)
    if fields is None or len(fields) != 10:
        return "quoting" if fields is None else "field_count"
    values = []
    for name, text in zip(FIELDS, fields[1:]):
        try:
            values.append(parse_value_reference(name, text))
        except ValueError:
            return name
    return tuple(values)


def parse_lines_reference(lines):
    return {
        n: parse_line_reference(line)
        for n, line in lines
        if line and not line.startswith(",id,")
    }


def test_parser_matches_reference_on_fuzzed_lines(spark):
    rng = random.Random(0)
    lines = [
        None,
        "",
        ",id,user_id",
        VALID_LINE,
        '"',
        " ",
        VALID_LINE[:-1] + '""x,' * 50_000 + '"',
    ]
    for _ in range(5000):
        line = VALID_LINE
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line))
            replacement = rng.choice(
                [*'0123456789",.-+: TZ\\\n٣', "", "", " UTC", "9" * 15]
            )
            line = (
                line[:pos] + replacement + line[pos + rng.choice([0, 1, 1, 1, 2, 6]) :]
            )
        lines.append(line)

    parsed = parse_lines(make_df(spark, "payment_lines", enumerate(lines))).collect()
    actual = {
        row.line_id: row.reason or tuple(row[name] for name in FIELDS) for row in parsed
    }
    assert actual == parse_lines_reference(enumerate(lines))
    assert len({row.reason for row in parsed}) == 9


def test_sample_lines_are_either_loaded_or_rejected(spark, medium_dir):
    lines = dict(run_sql(medium_dir, "FROM payment_lines")[1])
    parse_results = parse_lines_reference(lines.items()).items()
    accepted = [
        (n, *values) for n, values in parse_results if isinstance(values, tuple)
    ]
    rejected = [
        (n, reason, lines[n]) for n, reason in parse_results if isinstance(reason, str)
    ]
    assert_same_rows(load_payment_export(spark, medium_dir).collect(), accepted)
    assert_same_rows(payment_export_rejects(spark, medium_dir).collect(), rejected)


def test_load_quarantines_invalid_lines_or_raises_in_strict_mode(spark, tmp_path):
    lines = make_df(spark, "payment_lines", [(1, VALID_LINE), (2, "1,2,3")])
    with pytest.raises(RejectedLineError, match="Line 2 .* field_count"):
        load_lines(lines, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    for _ in range(2):
        assert [row.note for row in load_lines(lines, str(tmp_path)).collect()] == [
            ' a,"b" '
        ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").collect() == [
        (2, "field_count", "1,2,3")
    ]
