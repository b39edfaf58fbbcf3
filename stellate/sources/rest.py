"""REST sources: many requests fetched in parallel by executors.

A table of requests (one row per URL) is spread over tasks; each task calls
the transport for its rows inside ``mapInPandas`` and emits one row per
response with its status and body. Parsing then reuses the landed-response
rules (JSON records or column arrays, failures logged, never raised). The
transport is injectable, so tests run without a network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.sources.landed import parse_landed

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

Transport = Callable[[str], tuple[int, bytes]]


def http_get(url: str, timeout: float = 30.0) -> tuple[int, bytes]:
    """GET ``url``: (status, body); HTTP errors come back as their status."""
    try:
        with urlopen(url, timeout=timeout) as r:
            return r.status, r.read()
    except HTTPError as e:
        return e.code, e.read() or b""
    except URLError as e:
        return 599, str(e.reason).encode()


def request_url(base_url: str, endpoint: str, params: dict | None = None) -> str:
    url = base_url.rstrip("/") + "/" + endpoint.lstrip("/")
    return url + ("?" + urlencode(params) if params else "")


def fetch(requests: DataFrame, transport: Transport | None = None, fmt: str = "json_records") -> DataFrame:
    """Responses to ``requests`` (columns ``request_id``, ``entity``, ``url``)
    in the landed-file layout, fetched by the executors."""
    call = transport or http_get

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.to_dict("records"):
                status, body = call(r["url"])
                out.append(
                    {
                        "file_id": r["request_id"],
                        "entity": r["entity"],
                        "source": "api",
                        "format": fmt,
                        "encoding": "utf-8",
                        "http_status": int(status),
                        "received_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                        "body": body,
                    }
                )
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return requests.select("request_id", "entity", "url").mapInPandas(run, RESPONSE_SCHEMA)


def extract(
    spark: SparkSession,
    base_url: str,
    endpoint: str,
    params: dict | None = None,
    entity: str = "customers",
    transport: Transport | None = None,
) -> DataFrame:
    """One GET of ``base_url + endpoint``: records of its JSON body (no rows
    for a failed call, whose status the parsed output keeps)."""
    req = spark.createDataFrame(
        [(1, entity, request_url(base_url, endpoint, params))], "request_id long, entity string, url string"
    )
    parsed = parse_landed(fetch(req, transport))
    return parsed.where(F.col("kind") == "record").select("file_id", "entity", "record_index", "fields")
