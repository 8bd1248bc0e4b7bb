"""The line parser against Python's csv module on made-up survey lines, odd ones included."""

import csv

from pyspark.sql import functions as F

from earnwise.schema import SOURCE_HEADER
from earnwise.sources.csv_lines import header_check, ingest_lines, split_fields

HEADER = ",".join(SOURCE_HEADER)

# Made-up survey lines for the test, with the dirt real files carry.
GOOD = '1,1990,Small House,12,5,Happy,male,30,Valmora,1000,"manager, sales",No,0,Red,170,12.5 EUR,50000.5'
QUOTED_BLANK = '2,NA,nA,13,bad,"Happy ",f,31,,2000,"say ""hi""",PhD,1,Unknown,171,EUR,<NA>'
CR = '3,1991,0,14,7.0,Average,female,32,Ranavia,3000,baker,Master,0,Black,172,0 EUR,100\r'
SHORT = "4,1992,Small House,15"
LONG = GOOD + ",extra"
LETTER = GOOD.replace(",30,", ",3O,")
HUGE = GOOD.replace("1,1990", "1234567890123456789012,1990")


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_split_matches_csv_module(spark):
    samples = [GOOD, QUOTED_BLANK, CR.rstrip("\r"), SHORT, '"a,b",,"",c', 'x,"y ""z""",w']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line")).alias("f")).collect()]
    want = [next(csv.reader([s])) for s in samples]
    assert got == want


def test_header_check(spark):
    lines = _lines(spark, {
        "a_train.csv": ["﻿" + HEADER + "\r", GOOD],
        "b_score.csv": [HEADER.replace("Age", "age"), GOOD, ""],
        "c_train.csv": [",".join(SOURCE_HEADER[:-1])],
        "d_other.csv": [GOOD],
    })
    got = {r.file_name: r for r in header_check(lines).collect()}
    assert got["a_train.csv"].valid and got["a_train.csv"].kind == "train" and got["a_train.csv"].data_lines == 1
    b = got["b_score.csv"]
    assert not b.valid and b.missing_names == ["Age"] and b.extra_names == ["age"] and b.data_lines == 2
    assert got["c_train.csv"].missing_names == ["Total Yearly Income [EUR]"] and got["c_train.csv"].data_lines == 0
    assert got["d_other.csv"].kind is None and not got["d_other.csv"].valid


def test_ingest_reasons_and_typing(spark):
    lines = _lines(spark, {
        "f_train.csv": [HEADER, GOOD, QUOTED_BLANK, CR, "", "\r", SHORT, LONG, LETTER, HUGE, GOOD],
        "g_score.csv": [HEADER.replace("Age", "age"), GOOD],
    })
    result = ingest_lines(lines)
    reasons = {(r.file_name, r.line_no): r.reason for r in result.rejected.collect()}
    assert reasons == {
        ("f_train.csv", 5): "blank",
        ("f_train.csv", 6): "blank",
        ("f_train.csv", 7): "field_count",
        ("f_train.csv", 8): "field_count",
        ("f_train.csv", 9): "bad_number",
        ("f_train.csv", 10): "bad_number",
        ("g_score.csv", 1): "bad_header",
        ("g_score.csv", 2): "bad_header",
    }
    rows = {r.line_no: r for r in result.accepted.collect()}
    assert sorted(rows) == [2, 3, 4, 11]
    assert rows[2].profession == "manager, sales" and rows[2].income == 50000.5 and rows[2].kind == "train"
    q = rows[3]
    assert q.year_of_record is None and q.housing == "nA" and q.satisfaction == "Happy " and q.country is None
    assert q.profession == 'say "hi"' and q.income is None and q.work_experience == "bad"
    assert rows[4].income == 100.0 and rows[4].housing == "0"
    total = result.accepted.count() + result.rejected.count() + 1
    assert total == lines.count()


def test_csv_files_match_line_ingest(spark, tmp_path):
    from earnwise.sources.csv_files import read_survey_csv

    folder = tmp_path / "files"
    folder.mkdir()
    body = [GOOD, QUOTED_BLANK, CR.rstrip("\r"), LETTER, GOOD]
    (folder / "h_train.csv").write_text("\n".join([HEADER, *body]) + "\n", encoding="utf-8")
    got = read_survey_csv(spark, str(folder))
    lines = _lines(spark, {"h_train.csv": [HEADER, *body]})
    want = ingest_lines(lines)
    cols = [c for c in want.accepted.columns if c not in ("line_no",)]
    a = sorted(tuple(r) for r in got.rows.select(*cols).collect())
    b = sorted(tuple(r) for r in want.accepted.select(*cols).collect())
    assert a == b
    assert [r.reason for r in got.rejected.collect()] == ["bad_number"]
