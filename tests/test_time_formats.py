"""Test timestamp parsing for exports with no declared format. All dates are synthetic."""

import csv
import random
from datetime import datetime, timedelta, timezone

import pytest

from poolpulse.__main__ import main
from poolpulse.functions.parsing import parse_time_lenient
from poolpulse.sources.csv_exports import read_csv, read_exports
from poolpulse.sources.tables import create_small_dataframe
from poolpulse.sources.time_formats import TimeFormatError, infer_date_orders

EXPECTED_TIMESTAMPS = {
    "2023-01-15 10:30": {"ymd": datetime(2023, 1, 15, 10, 30)},
    "2021/3/14T2:30:05.25": {"ymd": datetime(2021, 3, 14, 2, 30, 5, 250_000)},
    "2023-01-15 00:30+02:00": {"ymd": datetime(2023, 1, 14, 22, 30)},
    "01/15/2023": {"mdy": datetime(2023, 1, 15)},
    "29.02.2024 23:59:59 UTC": {"dmy": datetime(2024, 2, 29, 23, 59, 59)},
    "1-2-2023": {"mdy": datetime(2023, 1, 2), "dmy": datetime(2023, 2, 1)},
    **dict.fromkeys(
        ["29/02/2023", "01/02-2023", "01/02/23", "01/02/2023 24:00", " 1/2/2023"], {}
    ),
    "1/15/2023 12:05 AM": {"mdy": datetime(2023, 1, 15, 0, 5)},
    "1/15/2023, 12:05:09pm": {"mdy": datetime(2023, 1, 15, 12, 5, 9)},
    "Sept. 2nd, 2023": {"mdy": datetime(2023, 9, 2)},
    "02-MAR-2023": {"dmy": datetime(2023, 3, 2)},
    "Sun, 14 Mar 2021 02:30:00 GMT": {"dmy": datetime(2021, 3, 14, 2, 30)},
    "2023-01-15 10:30:00 -0030": {"ymd": datetime(2023, 1, 15, 11)},
    "2023-01-15 10:30:00,999999999+01": {
        "ymd": datetime(2023, 1, 15, 9, 30, 0, 999_999)
    },
    "20230115T103000Z": {"ymd": datetime(2023, 1, 15, 10, 30)},
    **dict.fromkeys(
        ["1/15/2023 13:00 PM", "1/15/2023 0:30 AM", "30 Feb 2023", "Janu 2 2023"], {}
    ),
    **dict.fromkeys(
        ["20231301", "2023011", "20230115T10300", "20230115 10:3000", "1 2 2023"], {}
    ),
    **dict.fromkeys(
        ["2023-01-15 10:30+18:01", "2023-01-15 10:30 CET", "2023-01-15 10:30:60"], {}
    ),
    **dict.fromkeys(
        ["2023-01-15 1030:00", "2023-01-15 10:30Z+01", "2023-01-15\n", ""], {}
    ),
}
DATE_ORDER_BY_FORMAT = {
    "%Y-%m-%d %H:%M:%S %z": "ymd",
    "%Y%m%dT%H%M%S.%f%z": "ymd",
    "%Y/%b/%d %I:%M%p": "ymd",
    "%m/%d/%Y %I:%M:%S %p": "mdy",
    "%A, %B %d, %Y %H:%M GMT%z": "mdy",
    "%a, %d %b %Y %H:%M:%S %z": "dmy",
    "%d-%b-%Y": "dmy",
    "%d.%m.%Y, %H:%M:%S,%f": "dmy",
}


@pytest.mark.parametrize("order", ["ymd", "mdy", "dmy"])
def test_parses_only_timestamps_valid_for_date_order(spark, order):
    df = create_small_dataframe(spark, zip(EXPECTED_TIMESTAMPS), "text string")
    actual = dict(df.selectExpr("text", parse_time_lenient("text", order)).collect())
    assert actual == {
        text: by_order.get(order) for text, by_order in EXPECTED_TIMESTAMPS.items()
    }


def test_read_csv_matches_strptime_across_formats(spark, tmp_path):
    rng, rows = random.Random(5), []
    for _ in range(400):
        tz = timezone(timedelta(minutes=15 * rng.randint(-48, 56)))
        timestamp = datetime(1500, 1, 1, tzinfo=tz) + timedelta(
            days=rng.uniform(0, 250_000)
        )
        rows.append([timestamp.strftime(fmt) for fmt in DATE_ORDER_BY_FORMAT])
    columns = [f"time{n}_at" for n in range(len(DATE_ORDER_BY_FORMAT))]
    with open(tmp_path / "times.csv", "w", newline="") as file:
        csv.writer(file).writerows([columns, *rows])

    def parse_to_utc(text, fmt):
        timestamp = datetime.strptime(text, fmt)
        return timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())

    types = dict.fromkeys(columns, "timestamp_ntz")
    actual = read_csv(
        spark, str(tmp_path), types, strict_times=True, with_orders=True
    ).collect()
    assert sorted(actual) == sorted(
        (*map(parse_to_utc, row, DATE_ORDER_BY_FORMAT), *DATE_ORDER_BY_FORMAT.values())
        for row in rows
    )


def test_infers_date_order_from_single_unambiguous_value(spark):
    df = spark.range(0, 20_000, 1, 5).selectExpr(
        "IF(id = 17777, '13/01/2023', '01/02/2023') AS `a.b`",
        "IF(id = 5, '01/13/2023', IF(id % 2 = 0, '', '01/02/2023')) AS month_first",
        "'01/02/2023' AS either",
        "STRING(NULL) AS unused",
        "elt(INT(least(id, 2)) + 1, '13/01/2023', '01/13/2023', '01/02/2023') AS mixed",
    )
    assert infer_date_orders(df, df.columns[:4]) == {
        "a.b": "dmy",
        "month_first": "mdy",
        "either": "ambiguous",
        "unused": "ambiguous",
    }
    with pytest.raises(TimeFormatError, match=r"ambiguous in column\(s\) either\."):
        infer_date_orders(df, df.columns[:3], strict=True)
    with pytest.raises(TimeFormatError, match="column mixed: .*13/01/2023 is not mdy"):
        infer_date_orders(df, df.columns)


def test_infers_time_formats_for_user_invitation_and_pool_exports(spark, tmp_path):
    exports = {
        "platform_users": "id,created_at,last_sign_in_at,referrals_count,wallet\r1,14.3.2021,,0,0",
        "invitations": "id,user_id,pool_id,created_at,updated_at\r\n1,1,1,03/14/2021,1/2/2022",
        "pools": "id,category,created_at\n1,gift,2021-03-14 00:00",
    }
    for table, text in exports.items():
        (tmp_path / f"{table}.csv").write_bytes(text.encode())
    rows = [df.first() for df in read_exports(spark, str(tmp_path), list(exports))]
    assert {row.created_at for row in rows} == {datetime(2021, 3, 14)}
    assert rows[1].updated_at == datetime(2022, 1, 2)


def test_load_overwrites_output_only_when_all_exports_are_valid(spark, tmp_path):
    timestamps = {"us": "02/13/2023", "unclear": "02/03/2023", "broken": "2023-02-30"}
    for name, timestamp in timestamps.items():
        (tmp_path / name).write_text(f"id,category,created_at\n1,{name},{timestamp}\n")

    def load(*names, options=()):
        main(
            [
                "load",
                *options,
                "pools",
                f"{tmp_path}/out",
                *(f"{tmp_path}/{n}" for n in names),
            ]
        )

    load("us")
    load("unclear", "us")
    with pytest.raises(Exception, match="column created_at: 2023-02-30"):
        load("us", "broken")
    with pytest.raises(TimeFormatError, match="created_at"):
        load("unclear", options=["--strict-times"])
    assert sorted(spark.read.parquet(f"{tmp_path}/out/pools").collect()) == [
        (1, "unclear", datetime(2023, 2, 3), "ambiguous", 0),
        (1, "us", datetime(2023, 2, 13), "mdy", 1),
    ]
