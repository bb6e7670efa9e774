"""Strict SQL parsers for the string fields of an export. Invalid input parses to null.

Spark's built-in casts trim whitespace, truncate extra digits and silently drop time zones, so every
field is validated against a regex before it is cast.
"""

from __future__ import annotations

import re

# Patterns for exported values. Exporters write ids as "7.0" when the column contains nulls.
_ID = r"[0-9]{1,18}(\.0)?"
_INTEGER = r"-?[0-9]+(\.0)?"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(inity)?)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMEZONE = r"(Z| UTC|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?"

# Lenient date, time and time zone patterns. Month and weekday names are English, case-insensitive.
DATE_ORDERS = ("ymd", "mdy", "dmy")
_MONTHS = (
    """january february march april may june july august september october november
    december""".split()
)
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
_MONTH_NAME = "|".join([*_MONTHS, "sept", *(name[:3] for name in _MONTHS)])
_WEEKDAY_NAME = "|".join([*_WEEKDAYS, *(name[:3] for name in _WEEKDAYS)])
_YEAR = "((?!0000)[0-9]{4})"
_DELIMITED_DATE_PARTS = {
    "y": _YEAR,
    "m": f"(1[0-2]|0?[1-9]|{_MONTH_NAME})",
    "d": "([0-9]{1,2})",
}
_SPACED_DATE_PARTS = {
    "y": _YEAR,
    "m": f"({_MONTH_NAME})",
    "d": "([0-9]{1,2})(?:st|nd|rd|th)?",
}
_COMPACT_DATE = _YEAR + "([0-9]{2})([0-9]{2})"
# Capture groups: hour, minute, second, fraction and AM/PM; then offset sign, hours and minutes.
_LENIENT_TIME = (
    r"(?:T|,? )(?=[0-9]{1,2}(?::[0-9]{2})+(?![0-9])|(?:[0-9]{2}){2,3}(?![0-9:]))"
    r"([0-9]{1,2}+):?([0-5][0-9])(?::?([0-5][0-9])(?:[.,]([0-9]{1,6})[0-9]{0,3})?)?(?: ?([AP])M)?"
)
_LENIENT_TIMEZONE = (
    r"(?:Z|(?: ?(?:UTC|GMT))?(?: ?([+-])(0[0-9]|1[0-8])(?::?([0-5][0-9]))?)?)"
)


def matches(text: str, pattern: str) -> str:
    """Check that the entire string, including any trailing newline, matches `pattern`."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_id(text: str) -> str:
    """Parse an unsigned id of up to 18 digits."""
    return f"IF({matches(text, _ID)}, {_parse_integer_part(text)}, NULL)"


def parse_integer(text: str) -> str:
    """Parse a signed 64-bit integer."""
    return f"IF({matches(text, _INTEGER)}, {_parse_integer_part(text)}, NULL)"


def parse_amount(text: str, precision: int = 18, scale: int = 2) -> str:
    """Parse a decimal that fits `precision` and `scale` without rounding. Defaults suit money."""
    fraction_pattern = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
    is_valid = matches(
        text, f"-?[0-9]{{1,{max(1, precision - scale)}}}{fraction_pattern}"
    )
    return f"IF({is_valid}, try_cast({text} AS DECIMAL({precision}, {scale})), NULL)"


def parse_number(text: str) -> str:
    """Parse a floating-point number, mapping true to 1 and false to 0."""
    boolean_value = f"CASE lower({text}) WHEN 'true' THEN 1D WHEN 'false' THEN 0D END"
    return f"IF({matches(text, _NUMBER)}, try_cast({text} AS DOUBLE), {boolean_value})"


def parse_time(text: str) -> str:
    """Parse an ISO timestamp with seconds and convert it to UTC. A missing zone means UTC."""
    return f"IF({matches(text, _DATE + _TIME + _TIMEZONE)}, {_parse_utc_timestamp(text)}, NULL)"


def parse_time_lenient(text: str, date_order: str) -> str:
    """Parse like `parse_time`, but accept common formats in `date_order`, one of `DATE_ORDERS`.

    Examples: `1/15/2023 9:30 PM`, `Sun, 15 Jan 2023 21:30:00 +0100`, `20230115T213000Z`. Missing
    time fields default to zero, fractions are truncated to microseconds, and weekdays are ignored.
    """
    delimited, spaced = (
        [patterns[field] for field in date_order]
        for patterns in (_DELIMITED_DATE_PARTS, _SPACED_DATE_PARTS)
    )
    # Map each date pattern to its three capture groups. Groups of unmatched patterns are empty.
    date_groups = {
        r"{}([-/.]){}\2{}".format(*delimited): (1, 3, 4),
        "[.,]? ".join(spaced): (5, 6, 7),
    }
    if date_order == "ymd":
        date_groups[_COMPACT_DATE] = (8, 9, 10)
    date_pattern = f"(?:(?:{_WEEKDAY_NAME}),? )?(?:{'|'.join(date_groups)})"
    pattern = f"(?i:{date_pattern}(?:{_LENIENT_TIME}{_LENIENT_TIMEZONE})?)"
    group_refs = [
        "".join(
            f"${groups[date_order.index(field)]}" for groups in date_groups.values()
        )
        for field in "ymd"
    ]
    group_refs += [
        f"${n + 1}"
        for n in range(re.compile(date_pattern).groups, re.compile(pattern).groups)
    ]
    parts = rf"split(regexp_replace({text}, r'\A{pattern}\z', '{','.join(group_refs)}'), ',')"
    timestamp = (
        f"transform(array({parts}), parts -> {_timestamp_from_parts('parts')})[0]"
    )
    lenient_expr = f"IF({matches(text, pattern)}, {timestamp}, NULL)"
    if date_order != "ymd":
        return lenient_expr
    return f"IF({matches(text, _DATE + _TIME)}, try_cast({text} AS TIMESTAMP_NTZ), {lenient_expr})"


def _timestamp_from_parts(parts: str) -> str:
    """Build a UTC timestamp from an array of year, month, day and the time and offset groups."""
    (
        year,
        month,
        day,
        hour,
        minute,
        second,
        fraction,
        am_pm,
        sign,
        zone_hours,
        zone_minutes,
    ) = (f"{parts}[{index}]" for index in range(11))
    to_int = "INT('0' || {})".format
    month_abbrs = ",".join(name[:3] for name in _MONTHS)
    month = f"IF({month} < 'A', INT({month}), find_in_set(lower(left({month}, 3)), '{month_abbrs}'))"
    hour = f"""CASE WHEN {am_pm} = '' THEN {to_int(hour)} WHEN {to_int(hour)} IN {(*range(1, 13),)}
        THEN {to_int(hour)} % 12 + IF(upper({am_pm}) = 'P', 12, 0) END"""
    seconds = (
        f"CAST('0' || {second} || '.' || rpad({fraction}, 6, '0') AS DECIMAL(16, 6))"
    )
    fields = ", ".join(
        [to_int(year), month, to_int(day), hour, to_int(minute), seconds]
    )
    offset_minutes = f"(60 * {to_int(zone_hours)} + {to_int(zone_minutes)})"
    offset = (
        f"make_dt_interval(0, 0, IF({sign} = '-', -{offset_minutes}, {offset_minutes}))"
    )
    return f"IF({offset_minutes} <= 18 * 60, try_make_timestamp_ntz({fields}) - {offset}, NULL)"


def _parse_utc_timestamp(text: str) -> str:
    has_offset = f"substr({text}, -6, 1) IN ('+', '-') AND substr({text}, -3, 1) = ':'"
    offset = f"try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)"
    return f"(try_cast({text} AS TIMESTAMP_NTZ) - IF({has_offset}, {offset}, INTERVAL 0 MINUTE))"


def _parse_integer_part(text: str) -> str:
    return f"try_cast(substring_index({text}, '.', 1) AS BIGINT)"
