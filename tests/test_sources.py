"""Reading release files (CSV and zip), publishing CSV, staging and reuse."""

from __future__ import annotations

import csv
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from flowfit.plans.release import release_long
from flowfit.sources.csv import read_published_csv, scan_csv, sink_csv
from flowfit.sources.tables import SPLIT_BYTES, SPLIT_CONF, od_history
from flowfit.sources.zipped import scan_zipped_csv

# Invented release content for the tests.
CSV_2022 = ('ladcode21,ladname21,country,sex,age,internal_in_2022,internal_out_2022\r\n'
            'A,"Alpha, City of",E,1,0,10,12\r\n'
            'B,Bêta ÿ,E,2,0,7,NA\r\n'
            'C,Gamma,W,2,1,,3.5\r\n')
CSV_2019 = ('ladcode21,ladname21,country,sex,age,internal_in_2019\n'
            'A,"Alpha, City of",E,1,0,4\n')
CSV_2020 = ('ladcode21,ladname21,country,sex,age,internal_in_2020,internal_out_2020\n'
            'A,"Alpha, City of",E,1,0,5,6\n')

FILES_SCHEMA = "file_id long, file_name string, content binary"


def archive(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


@pytest.fixture
def files(spark):
    rows = [
        (1, "release_2022.csv", bytearray(CSV_2022.encode("utf-8"))),
        (2, "release_2019.zip", bytearray(archive({"reconciliation/mye_2019.csv": CSV_2019,
                                                   "README.txt": "not data",
                                                   "notes_csv.txt": "a,b\n1,2\n"}))),
        (3, "release_2020.zip", bytearray(archive({"reconciliation/mye_2020.CSV": CSV_2020,
                                                   "reconciliation/extra.csv": CSV_2020}))),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_scan_csv(files):
    rows = {r["ladcode21"]: r for r in scan_csv(files).collect()}
    assert rows["A"]["ladname21"] == "Alpha, City of"
    assert rows["B"]["ladname21"] == "Bêta ÿ"
    assert rows["A"]["sex"] == 1 and rows["A"]["internal_out_2022"] == 12.0
    assert rows["B"]["internal_out_2022"] is None
    assert rows["C"]["internal_in_2022"] is None and rows["C"]["internal_out_2022"] == 3.5
    assert rows["A"]["file_name"] == "release_2022.csv"


def test_scan_zipped_reads_every_csv_member(files):
    rows = scan_zipped_csv(files).collect()
    members = sorted(r["member_name"] for r in rows)
    assert members == ["reconciliation/extra.csv", "reconciliation/mye_2019.csv", "reconciliation/mye_2020.CSV"]
    by_member = {r["member_name"]: r for r in rows}
    assert by_member["reconciliation/mye_2019.csv"]["internal_out_2020"] is None
    assert by_member["reconciliation/mye_2020.CSV"]["internal_out_2020"] == 6.0


def test_release_long(files):
    rows = release_long(files).collect()
    sources = {r["source"] for r in rows}
    assert "release_2019.zip/reconciliation/mye_2019.csv" in sources and "release_2022.csv" in sources
    a = [r for r in rows if r["zone"] == "A" and r["year"] == 2022 and r["component"] == "internal_in"][0]
    assert a["sex"] == "female" and a["value"] == 10.0 and a["zone_name"] == "Alpha, City of"
    assert len([r for r in rows if r["value"] is None]) == 2


def test_sink_csv_round_trip(spark, tmp_path):
    rows = [("A", "B", 1, "f", 0.1 + 0.2, 2022), ("A", "B", 1, "f", 0.1 + 0.2, 2022),
            ("C", "D", 2, "m", None, 2022), ("E, F", "G", 3, "m", 1e-17, 2022)]
    df = spark.createDataFrame(rows, "origin string, destination string, age int, sex string, value double, "
                                     "year int")
    sink_csv(df, str(tmp_path / "out"))
    back = read_published_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = spark.read.text(str(tmp_path / "out")).where(F.col("value").startswith("origin")).first()[0]
    assert header == "origin,destination,age,sex,value,year"


@pytest.mark.parametrize("zipped", [False, True])
def test_quoted_fields_equal_the_csv_module(spark, zipped):
    """Names made up for the test: doubled quotes, commas and backslashes."""
    names = ['The "Old" Town, North', "Back\\", '"', "a,b", "plain"]
    text = io.StringIO()
    writer = csv.writer(text)
    writer.writerow(["ladcode21", "ladname21", "age", "internal_in_2020"])
    writer.writerows([f"L{k}", n, k, k + 0.5] for k, n in enumerate(names))
    content = text.getvalue().encode()
    if zipped:
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as archive:
            archive.writestr("reconciliation/data.csv", content)
        content = packed.getvalue()
    files = spark.createDataFrame([(1, "x.zip" if zipped else "x.csv", bytearray(content))],
                                  "file_id long, file_name string, content binary")
    rows = (scan_zipped_csv if zipped else scan_csv)(files).orderBy("age").collect()
    assert [(r.ladname21, r.internal_in_2020) for r in rows] == [(n, k + 0.5) for k, n in enumerate(names)]


def test_a_task_scans_few_bytes_of_history(spark, small_dir):
    before = spark.conf.get(SPLIT_CONF)
    try:
        for own, used in (("128m", str(SPLIT_BYTES)), ("1m", "1m")):
            spark.conf.set(SPLIT_CONF, own)
            assert od_history(spark, small_dir).columns and spark.conf.get(SPLIT_CONF) == used
    finally:
        spark.conf.set(SPLIT_CONF, before)
