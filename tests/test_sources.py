"""File, REST and export sources. Every record below is made up for the tests."""

import os

import pytest

from stellate.operators.quality import ConstraintError, check_constraints
from stellate.sources.export import read_csv, write_csv
from stellate.sources.files import flatten_columns, read_csv_files, read_json_columns, read_json_files
from stellate.sources.rest import extract


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_csv_quotes_newlines_na_zeros_and_latin1(spark, scratch):
    d = os.path.join(scratch, "csv")
    _write(d, "a.csv", 'id,name,city,postal_code\r\n1,"Ann ""A"" Lee","Austin, TX",00501\r\n2,"Bo\nChen",NA,02139\r\n'.encode())
    rows = {r.id: r for r in read_csv_files(spark, d).collect()}
    assert rows["1"].name == 'Ann "A" Lee' and rows["1"].city == "Austin, TX" and rows["1"].postal_code == "00501"
    assert rows["2"].name == "Bo\nChen" and rows["2"].city == "NA"
    d2 = os.path.join(scratch, "latin")
    _write(d2, "b.csv", "id,name\n1,Jos\xe9\n".encode("latin-1"))
    assert read_csv_files(spark, d2, encoding="latin-1").first().name == "José"


def test_json_records_and_columns(spark, scratch):
    d = os.path.join(scratch, "rec")
    _write(d, "a.json", b'[{"id": 1, "address": {"city": "X"}}, {"id": 2}]')
    flat = flatten_columns(read_json_files(spark, d))
    got = sorted((r["id"], r["address.city"]) for r in flat.collect())
    assert got == [(1, "X"), (2, None)]
    d2 = os.path.join(scratch, "col")
    _write(d2, "a.json", b'{"id": [1, 2], "name": ["a", "b"]}')
    assert sorted(tuple(r) for r in read_json_columns(spark, d2).collect()) == [(1, "a"), (2, "b")]


def test_rest_extract_with_stub_transport(spark):
    pages = {
        "http://api.test/customers": (200, b'[{"id": 7, "name": "Ann", "address": {"city": "X"}}]'),
        "http://api.test/empty": (200, b"[]"),
        "http://api.test/down": (503, b'{"error": "unavailable"}'),
    }

    def transport(url):
        return pages[url]

    rows = extract(spark, "http://api.test", "customers", transport=transport).collect()
    assert [(r.record_index, r.fields["id"], r.fields["address.city"]) for r in rows] == [(1, "7", "X")]
    assert extract(spark, "http://api.test", "empty", transport=transport).count() == 0
    assert extract(spark, "http://api.test", "down", transport=transport).count() == 0


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 'a, "b"\nc', None)], "n int, s string, t string")
    path = os.path.join(scratch, "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == [(1, 'a, "b"\nc', None)]


def test_constraints_fail_before_write(spark):
    df = spark.createDataFrame([("a", 1), ("a", None)], "k string, v int")
    with pytest.raises(ConstraintError):
        check_constraints(df, "t", unique=("k",))
    with pytest.raises(ConstraintError):
        check_constraints(df, "t", not_null=("v",))
    check_constraints(df.where("v is not null"), "t", unique=("k",), not_null=("v",))
