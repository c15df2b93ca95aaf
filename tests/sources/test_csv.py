from datetime import datetime
from math import inf

import pytest

from signalmill.sources.csv import read_csv, write_csv
from tests.compare import assert_rows_equal
from tests.odd_rows import MESSY_TEXT


def test_round_trip_preserves_all_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        "\\N",
        "NA",
        "null",
        "#",
        "\n",
        "\r",
        "a\rb",
        "\r\n",
        "a,b",
        MESSY_TEXT,
    ]
    schema = "text string, number double, time timestamp_ntz, again string"
    rows = [
        (text, 0.1 + 0.2, datetime(2025, 3, 9, 2, 30, 0, 1), text) for text in texts
    ] + [("x", -inf, None, None)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "rows"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "rows"), schema), rows)


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_value_becomes_null(spark, tmp_path, multiline):
    (tmp_path / "rows.csv").write_bytes(
        b"id,name\r\n1,a\r\nmany,b\r\n30.0,c\r\n2.5,d\r\n"
    )
    df = read_csv(spark, str(tmp_path / "rows.csv"), "id int, name string", multiline)
    assert_rows_equal(df, [(1, "a"), (None, "b"), (30, "c"), (None, "d")])


@pytest.mark.parametrize(("last_name", "tasks"), [("a, b", 3), ("a\nb", 1)])
def test_large_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, last_name, tasks
):
    names = ["long, " * 100] * 15_000 + [last_name]
    (tmp_path / "rows.csv").write_text(
        "id,name\n" + "".join(f'{i},"{name}"\n' for i, name in enumerate(names))
    )
    df = read_csv(spark, str(tmp_path / "rows.csv"), "id int, name string")
    assert df.rdd.getNumPartitions() == tasks
    assert_rows_equal(df, enumerate(names))


def test_header_check_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("last,first\na,b\n")
    with pytest.raises(Exception, match="rows.csv"):
        read_csv(
            spark, str(tmp_path / "rows.csv"), "first string, last string"
        ).collect()
    assert_rows_equal(
        read_csv(
            spark, str(tmp_path / "rows.csv"), "x string, y string", check_header=False
        ),
        [("a", "b")],
    )


def test_missing_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"), "id int")
