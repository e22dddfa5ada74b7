"""Files by label: the same names and contents as Spark's own partitioned write."""

import os
import re
from datetime import date, datetime

from pricegrid.sources import store as S

LABELS = ["series", "day"]
SCHEMA = "series string, day date, n int, at timestamp_ntz, price double, text string"
# Made up for the test, with characters that names and CSV fields must escape.
ROWS = [
    ("1001:8741", date(2024, 1, 2), 1, datetime(2024, 1, 2, 3, 4, 5), 0.00001, ' a "b", c '),
    ("1001:8741", date(2024, 1, 2), 2, None, None, ""),
    ("a b/ñ=%", date(2024, 1, 3), 3, datetime(2024, 1, 2), -1e20, "é\\"),
    ("", None, None, None, None, None),
    (None, None, 5, None, 2.0, "x"),
]


def content(spark, folder, fmt):
    """The folders below ``folder`` and all rows as Spark reads them."""
    names = {os.path.relpath(d, folder) for d, _, files in os.walk(folder)
             if any(re.match(r"part-.*", f) for f in files)}
    rows = spark.read.schema(SCHEMA).option("header", True).format(fmt).load(folder)
    return names, sorted(map(repr, rows.collect()))


def lines(folder):
    """The sorted lines of the CSV files of each folder."""
    found = {}
    for d, _, files in os.walk(folder):
        for f in files:
            if f.startswith("part-"):
                with open(os.path.join(d, f), encoding="utf-8") as file:
                    found.setdefault(os.path.relpath(d, folder), set()).update(file)
    return found


def test_new_folder_equals_a_write_by_spark(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    for fmt in ("csv", "parquet"):
        ours, by_spark = str(tmp_path / fmt), str(tmp_path / f"spark-{fmt}")
        S.write_partitioned(rows, ours, LABELS, fmt, header=True)
        (rows.repartition(2, *LABELS).write.partitionBy(*LABELS).option("header", True)
         .format(fmt).save(by_spark))
        assert content(spark, ours, fmt) == content(spark, by_spark, fmt)
    assert lines(tmp_path / "csv") == lines(tmp_path / "spark-csv")
    assert sorted(os.listdir(tmp_path)) == ["csv", "parquet", "spark-csv", "spark-parquet"]


def test_small_files_need_no_processes_of_their_own(spark, tmp_path):
    """Hadoop writes a checksum beside each file of its own and sets the permissions of both."""
    S.write_partitioned(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "new"), LABELS, "csv")
    parts = [f for _, _, files in os.walk(tmp_path / "new") for f in files if "part-" in f]
    assert parts == ["part-0.csv"] * 3


def test_written_again_a_label_replaces_its_file_only(spark, tmp_path):
    path, rows = str(tmp_path / "again"), spark.createDataFrame(ROWS, SCHEMA)
    S.write_partitioned(rows, path, LABELS, "csv", header=True)
    S.write_partitioned(rows.where("n = 1"), path, LABELS, "csv", header=True)
    back = spark.read.schema(SCHEMA).option("header", True).csv(path)
    assert sorted(r.n or 0 for r in back.collect()) == [0, 1, 3, 5]


def test_empty_frame_gives_an_empty_folder(spark, tmp_path):
    path = str(tmp_path / "none")
    S.write_partitioned(spark.createDataFrame([], SCHEMA), path, LABELS, "parquet")
    assert spark.read.schema(SCHEMA).parquet(path).count() == 0
