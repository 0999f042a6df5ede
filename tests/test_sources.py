"""Reading comma-separated files with NA as missing, and column roles."""

from __future__ import annotations

import tempfile

from statline.operators import profile
from statline.sources.tables import read_csv


def test_read_csv_na_and_widened_integers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows in the shape of a hitters file: integer counts, a text league, NA salaries.
    text = "AtBat,Hits,League,Salary\n293,66,A,NA\n315,81,N,475.0\n479,130,A,\n"
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write(text)
    df = read_csv(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("AtBat", "bigint"), ("Hits", "bigint"), ("League", "string"), ("Salary", "double")
    ]
    assert [r["Salary"] for r in df.orderBy("AtBat").collect()] == [None, 475.0, None]
    roles = profile.column_roles(df, cat_th=3, car_th=20)
    assert roles["categorical"] == ["League", "Salary"]
    assert roles["numeric"] == ["AtBat", "Hits"] and roles["cardinal"] == [] and roles["other"] == []


def test_odd_names_and_nan(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, float("nan")), (3.0, 6.0)], "`a.b` double, `İ x` double")
    rows = {r["column"]: (r["count"], r["mean"]) for r in profile.describe_numeric(df).collect()}
    assert rows == {"a.b": (3, 2.0), "İ x": (2, 4.0)}


def test_read_csv_keeps_quoted_text(spark, tmp_path):
    """Made-up files: quotes, commas, line breaks, backslashes and both ways to write what is missing."""
    (tmp_path / "a.csv").write_text(
        'id,text,n\n1,"a ""q"" b",5\n2,"two\nlines, one field",NA\n3,"ends in a backslash\\",7\n4,"",""\n5,NA,\n6,"NA","NA"\n'
    )
    (tmp_path / "b.csv").write_text('id,text,n\n7,  padded é  ,-3\n8,C:\\new,8\n9,"cr\r\nlf",9\n')
    df = read_csv(spark, str(tmp_path), "id bigint, text string, n bigint")
    assert sorted(map(tuple, df.collect())) == [
        (1, 'a "q" b', 5), (2, "two\nlines, one field", None), (3, "ends in a backslash\\", 7), (4, None, None),
        (5, None, None), (6, None, None), (7, "  padded é  ", -3), (8, "C:\\new", 8), (9, "cr\r\nlf", 9),
    ]
    assert df.select("text").where("id = 3").first()[0].endswith("\\")
