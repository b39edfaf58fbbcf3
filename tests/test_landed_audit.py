"""Landed-file audit and API failure log on made-up files and responses."""

from datetime import datetime

from stellate.sources.feeds import FEED_SCHEMAS
from stellate.sources.landed import api_failures, api_records, csv_records, file_audit, parse_landed

T = datetime(2024, 1, 1)


def test_statuses_records_and_failures(spark):
    # Made-up bodies: a good CSV, a cut-short CSV, a Latin-1 CSV, a good and a
    # broken JSON response, and an error response.
    rows = [
        (1, "customers", "share", "csv", "utf-8", 200, T, b"id,name\r\n1,Ann\r\n2,Bo\r\n"),
        (2, "customers", "share", "csv", "utf-8", 200, T, b"id,name\r\n1,Ann\r\n2,B"),
        (3, "products", "share", "csv", "latin-1", 200, T, "id,name\n7,Caf\xe9\n".encode("latin-1")),
        (4, "customers", "api", "json_records", "utf-8", 200, T, b'[{"id": 1, "name": "Ann"}]'),
        (5, "customers", "api", "json_columns", "utf-8", 200, T, b'{"id": [1, 2], "name": ["a"]}'),
        (6, "orders", "api", "json_records", "utf-8", 503, T, b'{"error": "unavailable"}'),
    ]
    landed = spark.createDataFrame(rows, FEED_SCHEMAS["landed_files"])
    parsed = parse_landed(landed).cache()
    audit = {r.file_id: (r.status, r.records) for r in file_audit(parsed).collect()}
    assert audit == {1: ("ok", 2), 2: ("truncated", 1), 3: ("ok", 1), 4: ("ok", 1), 5: ("unparseable", 0), 6: ("http_error", 0)}
    latin = [r.fields["name"] for r in csv_records(parsed).collect() if r.file_id == 3]
    assert latin == ["Café"]
    assert sorted((r.file_id, r.http_status, r.failure) for r in api_failures(parsed).collect()) == [
        (5, 200, "unparseable"),
        (6, 503, "http_error"),
    ]
    assert [r.file_id for r in api_records(parsed).collect()] == [4]
