import math

import pytest

from tabulens.session import temporary_settings
from tabulens.sources.csv_files import read_csv, write_csv
from tabulens.sources.sensor_exports import (
    join_exports,
    build_quarantine_table,
    read_sensor_files,
)
from tabulens.sources.tables import ResultFolder
from tests.comparing import rows_by_key

# Synthetic strings covering CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "two\nlines",
    "two\r\nlines",
    "ends in return\r",
    "\n",
    "  padded\t",
    " ",
    "back\\slash\\",
    '\\"',
    "#comment",
    "null",
    "nul\x00byte",
    "﻿marked",
    "é and é",
    "x" * 20_000,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, table, tmp_path):
    rows = [(text, idx, 1.0) for idx, text in enumerate(EDGE_CASE_TEXTS)]
    null_like_rows = [("", -1, math.nan), (None, -2, math.inf)]
    write_csv(
        table(rows + null_like_rows, "text string, id int, size double"),
        str(tmp_path / "out"),
    )
    loaded_df = read_csv(spark, str(tmp_path / "out"))
    assert loaded_df.dtypes == [
        ("text", "string"),
        ("id", "bigint"),
        ("size", "double"),
    ]
    assert set(loaded_df.collect()) == {*rows, (None, -1, None), (None, -2, None)}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_schema_inference_scans_all_rows(spark, tmp_path, line_end):
    lines = ["whole,late_point,late_word,huge,day", *["1,1,1,1,2024-01-01"] * 3000]
    lines.append("-2,2.5,two,99999999999999999999,")
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.columns[-1] == "day" and df.count() == 3001
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]


def test_sensor_files_join_by_line_number_across_input_splits(spark, tmp_path):
    sensors_path, labels_path, short_path = (
        str(tmp_path / name) for name in ("sensors", "labels", "short")
    )
    (tmp_path / "sensors").write_text(
        "".join(f" {i}\tNaN {'1 ' * (i % 9)}\n" for i in range(300))
    )
    (tmp_path / "labels").write_text(
        "".join(f"{[-1, 1, 0][i % 3]} x\n" for i in range(300))
    )
    (tmp_path / "short").write_text("1\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = sorted(read_sensor_files(spark, sensors_path, labels_path).collect())
    assert actual == [
        (i, [0, 1, None][i % 3], [i, None, *[1] * (i % 9)]) for i in range(300)
    ]
    with pytest.raises(ValueError, match="300 lines"):
        read_sensor_files(spark, sensors_path, short_path)


def test_each_line_is_joined_or_quarantined_once(table):
    # Synthetic export lines, including malformed and duplicate records.
    readings = {
        1: "1 2 3",
        2: "\t4 ERR ",
        3: "1 2 3 4",
        4: " ",
        5: None,
        6: "1",
        7: "1",
    }
    labels = {1: "-1 x", 2: " 1", 3: "1", 4: "1", 5: "?", 6: "-11", 8: "1", 9: None}
    sensor_rows = [(line_no, "st", line) for line_no, line in readings.items()] * 3
    sensor_df = table(sensor_rows, "line_no bigint, station string, line string")
    label_df = table([*labels.items()] * 2, "line_no bigint, line string")

    expected = [
        (1, "st", 0, "Pass", [1, 2, 3], 0),
        (2, "st", 1, "Fail", [4, None, None], 2),
    ]
    assert sorted(join_exports(sensor_df, label_df, width=3).collect()) == expected
    quarantined = rows_by_key(
        build_quarantine_table(sensor_df, label_df, width=3), "line_no"
    )
    assert (quarantined[3].sensor_line, quarantined[6].label_line) == ("1 2 3 4", "-11")
    assert {line_no: row.reason for line_no, row in quarantined.items()} == {
        3: "too_many_fields",
        4: "empty_sensor_line",
        5: "empty_sensor_line",
        6: "unknown_verdict",
        7: "no_label_line",
        8: "no_sensor_line",
        9: "unknown_verdict",
    }


def test_overwrite_replaces_only_the_target_table(spark, tmp_path):
    folder = ResultFolder.of(spark, tmp_path, "unused")
    folder.write_all({"first": spark.range(5), "second": spark.range(3)})
    assert folder.write("first", spark.range(2)).count() == 2
    assert folder.read("second").count() == 3
