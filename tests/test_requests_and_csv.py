"""Request-path parsing and CSV export parsing against plain-Python reference parsers."""

from __future__ import annotations

import csv
import io
import os
import re
from collections import Counter

import duckdb
import pytest

from pyspark.sql import functions as F

from starboard.sources import csv_text
from starboard.plans import csv_files, requests
from starboard.schema import REVIEW_COLUMNS
from starboard.sources.csv_text import file_report, parse_review_files
from tests.oracle import rows_of_spark

_INT = re.compile(r"^[+-]?[0-9]+$")
_PERIOD = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
_BOARDS = {
    "/reviews/top-products": "top_products",
    "/reviews/top-customers": "top_customers",
    "/reviews/top-haters": "top_haters",
    "/reviews/top-backers": "top_backers",
}


def _as_int(text):
    if text is None or not _INT.match(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def parse_path(path: str):
    """(route, product_id, customer_id, rating, n, period, valid) of one request path."""
    part, _, query = path.partition("?")
    has_query = "?" in path
    if part.endswith("/"):
        part = part[:-1]
    params = {}
    if has_query:
        for pair in query.split("&"):
            key, eq, value = pair.partition("=")
            if eq and key not in params:
                params[key] = value
    route = product = customer = rating_text = None
    m = re.fullmatch(r"/reviews/product/([^/]+)", part)
    if m:
        route, product = "product", m.group(1)
    m = re.fullmatch(r"/reviews/product/([^/]+)/rating/([^/]+)", part)
    if m:
        route, product, rating_text = "product_rating", m.group(1), m.group(2)
    m = re.fullmatch(r"/reviews/customer/([^/]+)", part)
    if m:
        route, customer = "customer", m.group(1)
    if part in _BOARDS:
        route = _BOARDS[part]
    n_text = period = None
    if route and route.startswith("top_"):
        n_text = params.get("n", "10")
        period = params.get("period", "2005-09")
    n = _as_int(n_text)
    valid = (
        route is not None
        and (rating_text is None or _as_int(rating_text) is not None)
        and (n_text is None or (n is not None and n >= 1))
        and (period is None or bool(_PERIOD.match(period)))
    )
    return route, product, customer, _as_int(rating_text), n, period, valid


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_parse_request_log_matches_python_parser(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    got = {
        r["request_id"]: tuple(r)[2:]
        for r in requests.parse_request_log(spark, data_dir).collect()
    }
    table = os.path.join(data_dir, "api_requests.parquet")
    rows = duckdb.connect().execute(f"SELECT request_id, path FROM read_parquet('{table}')").fetchall()
    want = {rid: parse_path(path) for rid, path in rows}
    assert got == want


def test_answers_follow_statuses_and_counts(spark, sf_mid):
    answers = requests.answer_api_requests(spark, sf_mid).collect()
    parsed = {r["request_id"]: r for r in requests.parse_request_log(spark, sf_mid).collect()}
    assert len(answers) == len(parsed)
    for a in answers:
        p = parsed[a["request_id"]]
        if p["route"] is None:
            assert a["status"] == 404
        if a["status"] == 200:
            assert a["cache_key"] is not None and a["item_count"] >= 0
            if p["n"] is not None:
                assert a["item_count"] <= p["n"]
        else:
            assert a["cache_key"] is None and a["item_count"] is None
    assert Counter(a["status"] for a in answers)[200] > 0


# A made-up export exercising the awkward cases: byte-order mark, CRLF line ends, a
# quoted field with a comma, doubled quotes and a line break, an empty line, a
# repeated header, a record missing a field, a 4.0 rating and empty fields.
_HEADER = ",".join(REVIEW_COLUMNS)
_ODD_FILE = "\ufeff" + "\r\n".join(
    [
        _HEADER,
        'US,0100,R1,B01,17,"Lamp, red",Home,5,1,2,N,Y,Nice,"said ""hi""\r\nand left",2005-09-01',
        "",
        "UK,7,R2,0123,18,Mug,Kitchen,4.0,0,0,N,n,Ok,fine,2005-09-02",
        _HEADER,
        "DE,8,R3,B02,19,Pen,Office,2,0,0,N,Y,Bad,poor",
        "FR,,R4,,20,Cup,Kitchen,4.5,x,,N,,,,2005-9-4 ",
    ]
) + "\r\n"


def python_parse(name: str, text: str):
    """Good records as typed tuples and the malformed count, with Python's csv module."""
    if text.startswith("\ufeff"):
        text = text[1:]
    rows = [r for r in csv.reader(io.StringIO(text, newline=""))]
    header, good, bad, repeats = rows[0], [], 0, 0
    for r in rows[1:]:
        if not r:
            continue
        if r == header:
            repeats += 1
            continue
        if len(r) != len(header):
            bad += 1
            continue
        values = dict(zip(header, [v if v != "" else None for v in r]))
        for c in ("product_parent", "helpful_votes", "total_votes"):
            values[c] = _as_int(values[c]) if c != "product_parent" else (
                int(values[c]) if values[c] is not None and _INT.match(values[c]) else None
            )
        s = values["star_rating"]
        values["star_rating"] = (
            int(s.split(".")[0]) if s is not None and re.fullmatch(r"[+-]?[0-9]+(\.0+)?", s) else None
        )
        good.append((name, *[values[c] for c in REVIEW_COLUMNS]))
    return good, bad, repeats


def test_quotes_and_carriage_returns_inside_plain_fields(spark):
    # Made-up export: inch signs within unquoted fields, and a carriage return that ends nothing.
    text = 'a,b,c\n5" lamp,7" tall,x\r\n"q, ""r""",one\rtwo,\n'
    files = spark.createDataFrame([("f.csv", text)], "file_name string, file_text string")
    records = csv_text.file_records(files).where("record_no > 0").orderBy("record_no")
    got = [tuple(r.v) for r in records.select(csv_text._split(F.col("record")).alias("v")).collect()]
    assert got == [('5" lamp', '7" tall', "x"), ('q, "r"', "one\rtwo", None)]
    assert [r.fields for r in records.collect()] == [3, 3]


def test_odd_csv_export(spark):
    files = spark.createDataFrame([("odd.csv", _ODD_FILE)], "file_name string, file_text string")
    good, bad = parse_review_files(files)
    want_good, want_bad, want_repeats = python_parse("odd.csv", _ODD_FILE)
    assert rows_of_spark(good) == Counter(want_good)
    assert bad.count() == want_bad == 1
    report = file_report(files).collect()[0]
    assert (report["records"], report["good"], report["malformed"]) == (4, 3, 1)
    assert report["header_repeats"] == want_repeats == 1
    assert report["has_bom"] and report["crlf"]
    first = [r for r in good.collect() if r["review_id"] == "R1"][0]
    assert first["customer_id"] == "0100" and first["review_body"] == 'said "hi"\r\nand left'


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_convert_review_csv_matches_python_csv(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    table = os.path.join(data_dir, "review_files.parquet")
    files = duckdb.connect().execute(f"SELECT file_name, file_text FROM read_parquet('{table}')").fetchall()
    want, bad_total = Counter(), 0
    for name, text in files:
        good, bad, _ = python_parse(name, text)
        want.update(good)
        bad_total += bad
    got = rows_of_spark(csv_files.convert_review_csv(spark, data_dir))
    assert got == want
    report = csv_files.csv_file_report(spark, data_dir).collect()
    assert sum(r["malformed"] for r in report) == bad_total


def test_leaderboard_answers_count_candidates(spark, sf_mid):
    from starboard.plans import review_sql
    from tests.oracle import duck

    con = duck(sf_mid)
    candidates = {}
    for route, sql in [
        ("top_products", review_sql.PRODUCT_STATS_SQL),
        ("top_customers", review_sql.CUSTOMER_STATS_SQL),
        ("top_haters", review_sql.HATER_STATS_SQL),
        ("top_backers", review_sql.BACKER_STATS_SQL),
    ]:
        for period, n in con.execute(f"SELECT period, count(*) FROM ({sql}) GROUP BY 1").fetchall():
            candidates[(route, period)] = n
    parsed = {r["request_id"]: r for r in requests.parse_request_log(spark, sf_mid).collect()}
    checked = 0
    for a in requests.answer_api_requests(spark, sf_mid).collect():
        p = parsed[a["request_id"]]
        if a["status"] == 200 and p["route"].startswith("top_"):
            assert a["item_count"] == min(p["n"], candidates.get((p["route"], p["period"]), 0))
            checked += 1
    assert checked > 0
