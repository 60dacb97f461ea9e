"""CSV scans, conversion to Parquet and appends."""

from __future__ import annotations

from starboard.sources.files import append_table, csv_to_parquet, read_csv, write_rows
from pyspark.sql import types as T

# A made-up CSV export: a quoted field with a comma and doubled quotes, a record spanning
# two lines and ids with leading zeros.
AWKWARD = (
    "review_id,customer_id,product_id,star_rating,review_body,review_date\n"
    'A,7,0012,5,"said ""hi"", ok",2005-09-01\n'
    'B,8,0013,1,"two\nlines",2005-09-02\n'
    "C,9,0014,3,fine,2005-09-03\n"
)

TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["review_id", "customer_id", "product_id", "star_rating", "review_body", "review_date"]]
)


def test_default_reader_splits_multiline_records_and_drops_zeros(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(AWKWARD)
    rows = read_csv(spark, str(path)).collect()
    assert len(rows) == 4
    assert rows[0]["product_id"] == 12


def test_declared_schema_keeps_records_and_ids(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(AWKWARD)
    rows = read_csv(spark, str(path), schema=TEXT_SCHEMA, multiline=True, quote_escape='"').collect()
    assert [r["review_id"] for r in rows] == ["A", "B", "C"]
    assert rows[0]["product_id"] == "0012"
    assert rows[0]["review_body"] == 'said "hi", ok'
    assert rows[1]["review_body"] == "two\nlines"


def test_csv_to_parquet_replaces_output(spark, tmp_path):
    src = tmp_path / "in.csv"
    src.write_text(AWKWARD)
    out = str(tmp_path / "out")
    opts = dict(schema=TEXT_SCHEMA, multiline=True, quote_escape='"')
    assert csv_to_parquet(spark, str(src), out, **opts) == 3
    assert csv_to_parquet(spark, str(src), out, **opts) == 3


def test_written_rows_take_the_declared_types_and_keep_nulls(spark, tmp_path):
    out = str(tmp_path / "counts")
    # Made-up monthly counts: Python's integers must narrow to INT, and a missing month stays null.
    write_rows(spark, [("p1", None, 3), ("p2", "2011-02", 41)], "product string, month string, n int", out)
    append_table(spark.createDataFrame([("p3", "2011-03", None)], "product string, month string, n int"), out)
    stored = spark.read.parquet(out)
    assert dict(stored.dtypes) == {"product": "string", "month": "string", "n": "int"}
    assert {r["product"]: (r["month"], r["n"]) for r in stored.collect()} == {
        "p1": (None, 3), "p2": ("2011-02", 41), "p3": ("2011-03", None),
    }
