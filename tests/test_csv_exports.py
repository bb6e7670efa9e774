"""Tests for reading and writing CSV exports. The malformed files are synthetic test data."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest

from poolpulse.operators.activity import join_activity
from poolpulse.sources import csv_records
from poolpulse.sources.csv_exports import (
    MissingColumnError,
    read_csv,
    read_export,
    write_csv,
)
from poolpulse.sources.tables import COLUMN_TYPES, create_small_dataframe
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize("split_bytes", ["128m", "9k"])
def test_round_trip_preserves_edge_case_values(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(0)
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "#",
        "\x00",
        "\ufeff",
        "é",
        "😀",
    ]
    tokens.append("\uffff")
    doubles = [0.1, -1e300, 5e-324, float("nan"), float("inf"), -float("inf"), None]
    timestamps = [
        datetime(2021, 3, 14, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
        None,
    ]
    records = [
        (
            n,
            rng.choice(doubles),
            rng.choice(timestamps),
            "".join(rng.choices(tokens, k=n % 6)),
        )
        for n in range(-2000, 2000)
    ]
    column_types = {
        "n": "bigint",
        "x": "double",
        "at": "timestamp_ntz",
        "text": "string",
    }
    df = create_small_dataframe(
        spark, records, ", ".join(map(" ".join, column_types.items()))
    )
    write_csv(df.limit(1), str(tmp_path), mode="append")
    write_csv(df, str(tmp_path), mode="overwrite", row_numbers=True)

    expected = [(*record[:3], record[3] or None) for record in records]
    assert_same_rows(read_csv(spark, str(tmp_path), column_types).collect(), expected)
    with open(min(tmp_path.glob("part-*")), newline="", encoding="utf-8") as file:
        header, *csv_rows = csv.reader(file)
    assert header == ["", *column_types]
    assert all(row[4] == records[int(row[1]) + 2000][3] for row in csv_rows)


def test_columns_resolve_by_name_and_extra_columns_pass_through(spark, tmp_path):
    (tmp_path / "platform_users.csv").write_bytes(
        b",wallet,home.town,referrals_count,last_sign_in_at,created_at,id\r\n"
        b"0,True,Lyon,3,2021-05-01T12:00:00+02:00,2021-01-01,7.0\r\n"
    )
    users_df = read_export(spark, str(tmp_path), "platform_users")
    payments_df = make_df(spark, "payments", [(1, 7, 10, "Pool")])
    invitations_df = make_df(spark, "invitations", [(1, 7, 10, 0, 0)])
    (row,) = join_activity(users_df, payments_df, invitations_df).collect()
    assert {name: row[name] for name in row.asDict() if name.startswith("user_")} == {
        "user_id": 7,
        "user_wallet": 1.0,
        "user_home.town": "Lyon",
        "user_referrals_count": 3,
        "user_last_sign_in_at": datetime(2021, 5, 1, 10),
        "user_created_at": datetime(2021, 1, 1),
    }


def test_large_file_without_text_columns_is_split_across_partitions(
    spark, tmp_path, configure
):
    lines = [f"{n},{n},1,,2021-01-01,2021-01-02 03:04:05" for n in range(5000)]
    header = ",id,user_id,pool_id,created_at,updated_at"
    (tmp_path / "invitations.csv").write_text("\n".join([header, *lines]))
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    invitations_df = read_export(spark, str(tmp_path), "invitations")
    assert invitations_df.rdd.getNumPartitions() > 4
    assert sorted(row.id for row in invitations_df.collect()) == list(range(5000))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "pools.csv").write_text("id,title\n1,Trip\n")
    with pytest.raises(MissingColumnError, match=r"column\(s\) category\."):
        read_export(spark, str(tmp_path), "pools")


def test_malformed_timestamp_raises(spark, tmp_path):
    (tmp_path / "pools.csv").write_text(
        "id,category,created_at\n1,gift,2021-02-30 10:00:00\n"
    )
    with pytest.raises(Exception, match="column created_at: 2021-02-30"):
        read_export(spark, str(tmp_path), "pools").collect()


@pytest.mark.parametrize("split_bytes", ["128m", "20"])
def test_header_mismatch_between_files_raises(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    export_dir = tmp_path / "pools.csv"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text("id,category,title\n1,gift,Birthday\n")
    (export_dir / "b.csv").write_text("id,title,category\n2,Alps,trip\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path), "pools").collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_multiline_records_is_split_across_partitions(
    spark, tmp_path, configure, line_end
):
    notes = ["plain", 'a "b"\r\n\n,c ', "1,2,3,4,Pool,paid,5,,\n" * 3, "\n"] * 300
    notes[500] = "longer than a split\n" * 2000
    header = [
        "",
        "id",
        "user_id",
        "receiver_id",
        "receiver_type",
        "status",
        "amount",
        "created_at",
    ]
    with open(tmp_path / "payments.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow([*header, "note"])
        writer.writerows(
            [n, n, 1, 2, "Pool", "", "1.50", "", note] for n, note in enumerate(notes)
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    payments_df = read_export(spark, str(tmp_path), "payments")
    rows = sorted(
        payments_df.selectExpr("id", "note", "spark_partition_id()").collect()
    )
    assert [row[:2] for row in rows] == list(enumerate(notes))
    assert len({row[2] for row in rows}) > 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_csv_matches_python_csv_reader_at_any_split_size(
    spark, tmp_path, configure, line_end
):
    rng = random.Random(1)
    fields = [
        'a 5" nail',
        'b""',
        '"a\r\nb"',
        '"\r"',
        '"\n,""\n"',
        '""',
        '""""',
        '"a"b"',
        ' "c',
        "",
    ]
    fields += ["￿\x00", '",\n",', '"\n"', '"' + "x,y\r\n" * 150 + '"']
    lines = ['﻿n,"a\nb",c']
    for n in range(150):
        lines += [
            ",".join(
                [str(n), *(field.rstrip(",") for field in rng.choices(fields, k=2))]
            )
        ]
        lines += [""] * (n % 40 == 0)
    text = line_end.join(lines)
    (tmp_path / "odd.csv").write_bytes(text.encode())
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    for split_bytes in ("128m", "701"):
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
        df = read_csv(spark, f"{tmp_path}/odd.csv", {})
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        assert df.columns == ["n", "a\nb", "c"]
        assert_same_rows(
            df.collect(), [[field or None for field in row] for row in records]
        )


def test_reads_directory_with_mixed_line_endings_and_compression(spark, tmp_path):
    (tmp_path / "a 100%.csv").write_bytes(b'n,text\r1,"a\nb"\r2,c' + b"\r" * 99)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'"n",text\r\nn,text\n'))
    (tmp_path / "c.csv").write_bytes(b"")
    rows = read_csv(spark, str(tmp_path), {}).collect()
    assert sorted(rows) == [("1", "a\nb"), ("2", "c"), ("n", "text")]


@pytest.mark.parametrize("split_bytes", ["128m", "2k"])
def test_unbalanced_quote_raises_at_max_record_size(
    spark, tmp_path, configure, monkeypatch, split_bytes
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 3000)
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    (tmp_path / "pools.csv").write_text(
        'id,category\n1,"gift\n' + "2,trip\n" * 1000 + '3,5"\n'
    )
    with pytest.raises(Exception, match="a record is over 3000 bytes"):
        read_export(spark, str(tmp_path), "pools").collect()


def test_record_with_extra_field_raises(spark, tmp_path):
    (tmp_path / "pools.csv").write_text("id,category\n1,gift,trip\n")
    with pytest.raises(Exception, match="does not have 2 fields .*: 1,gift,trip"):
        read_export(spark, str(tmp_path), "pools").select("id").collect()


@pytest.mark.parametrize("split_bytes", ["128m", "20"])
def test_unterminated_quote_raises(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    (tmp_path / "pools.csv").write_text(
        'id,category,title\n1,gift,"Birthday\n2,trip,Alps\n'
    )
    with pytest.raises(Exception, match="quote is left open"):
        read_export(spark, str(tmp_path), "pools").collect()


@pytest.mark.parametrize(
    "table, column, value",
    [
        *(("payments", "amount", value) for value in ("1.005", "0.004", "1e3")),
        *(("platform_users", "wallet", value) for value in ("yes", "12d", "")),
        ("payments", "id", ""),
        ("platform_users", "created_at", ""),
    ],
)
def test_malformed_or_missing_value_error_includes_column_name(
    spark, tmp_path, table, column, value
):
    record = {
        name: "2021-01-01" if name.endswith("_at") else "1"
        for name in COLUMN_TYPES[table]
    }
    record[column] = value
    (tmp_path / f"{table}.csv").write_text(
        f"{','.join(record)}\n{','.join(record.values())}\n"
    )
    with pytest.raises(Exception, match=f"in column {column}"):
        read_export(spark, str(tmp_path), table).collect()


def test_extra_column_types_are_inferred_from_all_values(spark, tmp_path):
    header = "id,category,n,goal,due,code,unused,open"
    lines = [header, "1,,7,1,2021-01-01,7,,", "2,,,2.5,,7b,,True"]
    (tmp_path / "pools.csv").write_text("\n".join(lines))
    inferred_types = [
        dtype for _, dtype in read_export(spark, str(tmp_path), "pools").dtypes[2:]
    ]
    assert inferred_types == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
        "boolean",
    ]
