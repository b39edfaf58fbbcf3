"""Landed files and API responses: bodies parsed into records, per file.

Each landed row holds one whole file or response body. Parsing is
per-file imperative work, so it runs in ``mapInPandas``: a task decodes and
parses the bodies of its rows and emits one row per record plus one status
row per file. Everything after that (mapping, cleaning, loading) is
DataFrame code.

CSV: the first record is the header; a record ends at CRLF or LF outside
quotes; quoted fields may hold separators, line breaks and doubled quotes;
an unquoted ``NA`` is null and every other value stays text exactly. Text
after the last record-ending line break is an incomplete record and is
dropped (the file is then ``truncated``); a record whose field count differs
from the header's is dropped.

JSON: ``json_records`` is an array of objects, ``json_columns`` an object of
equal-length arrays. Nested objects flatten to dotted names, numbers keep
their JSON text, nulls are kept under their own name. A body that is not one
complete document of its format is ``unparseable``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("kind", T.StringType()),  # "record" or "file"
        T.StructField("record_index", T.IntegerType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("dropped", T.LongType()),
    ]
)


def split_csv(text: str) -> tuple[list[list[tuple[str, bool]]], bool]:
    """Complete CSV records of ``text`` as (value, was_quoted) fields, and
    whether text was left after the last record-ending line break."""
    records: list[list[tuple[str, bool]]] = []
    fields: list[tuple[str, bool]] = []
    buf: list[str] = []
    quoted = False
    in_quotes = False
    i, n = 0, len(text)
    started = False
    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                buf.append(ch)
            i += 1
            continue
        if ch == '"':
            in_quotes = True
            quoted = True
            started = True
        elif ch == ",":
            fields.append(("".join(buf), quoted))
            buf, quoted = [], False
            started = True
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            fields.append(("".join(buf), quoted))
            records.append(fields)
            fields, buf, quoted, started = [], [], False, False
            if ch == "\r":
                i += 1
        else:
            buf.append(ch)
            started = True
        i += 1
    leftover = started or bool(buf) or bool(fields) or in_quotes
    return records, leftover


def parse_csv(text: str) -> tuple[list[dict], str, int]:
    recs, leftover = split_csv(text)
    if not recs:
        return [], ("truncated" if leftover else "ok"), 1 if leftover else 0
    header = [v for v, _ in recs[0]]
    out, dropped = [], 1 if leftover else 0
    for idx, rec in enumerate(recs[1:], start=1):
        if len(rec) != len(header):
            dropped += 1
            continue
        out.append((idx, {h: (None if (v == "NA" and not q) else v) for h, (v, q) in zip(header, rec)}))
    return out, ("truncated" if leftover else "ok"), dropped


def _leaf(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return _json_text(v) if isinstance(v, (list, dict)) else str(v)


class _Number(str):
    """A number as its JSON text: 42 stays 42, 1.50 stays 1.50."""


def _json_text(v) -> str:
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, list):
        return "[" + ", ".join(map(_json_text, v)) + "]"
    if isinstance(v, dict):
        return "{" + ", ".join(f"{_json_text(k)}: {_json_text(x)}" for k, x in v.items()) + "}"
    return json.dumps(v, ensure_ascii=False)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def flatten(obj: dict, prefix: str = "", out: dict | None = None) -> dict:
    """Nested objects to dotted names; leaves as text, nulls kept."""
    out = {} if out is None else out
    for k, v in obj.items():
        name = f"{prefix}{k}"
        if isinstance(v, dict):
            flatten(v, name + ".", out)
        else:
            out[name] = _leaf(v)
    return out


def parse_json(text: str, fmt: str) -> tuple[list, str]:
    """Records of a JSON body of format ``json_records`` or ``json_columns``.
    A body that is no JSON, or nested too deeply to read, has none."""
    try:
        doc = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
        return _records(doc, fmt)
    except (ValueError, RecursionError):
        return [], "unparseable"


def _records(doc, fmt: str) -> tuple[list, str]:
    if fmt == "json_records":
        if not isinstance(doc, list) or not all(isinstance(r, dict) for r in doc):
            return [], "unparseable"
        return [(i, flatten(r)) for i, r in enumerate(doc, start=1)], "ok"
    if not isinstance(doc, dict) or not all(isinstance(v, list) for v in doc.values()):
        return [], "unparseable"
    lengths = {len(v) for v in doc.values()}
    if len(lengths) > 1:
        return [], "unparseable"
    n = lengths.pop() if lengths else 0
    rows = []
    for i in range(n):
        rec: dict = {}
        for k, col in doc.items():
            v = col[i]
            if isinstance(v, dict):
                flatten(v, k + ".", rec)
            else:
                rec[k] = _leaf(v)
        rows.append((i + 1, rec))
    return rows, "ok"


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in PARSED_SCHEMA.fields]
    for pdf in batches:
        for r in pdf.to_dict("records"):
            out = []
            base = {k: r[k] for k in ("file_id", "entity", "source", "format", "http_status")}
            records, dropped = [], 0
            if r["http_status"] != 200:
                status = "http_error"
            else:
                enc = "latin-1" if str(r["encoding"]).lower().replace("_", "-") in ("latin-1", "latin1", "iso-8859-1") else "utf-8"
                text = bytes(r["body"]).decode(enc, errors="replace")
                if r["format"] == "csv":
                    records, status, dropped = parse_csv(text)
                else:
                    records, status = parse_json(text, r["format"])
            for idx, fields in records:
                out.append({**base, "kind": "record", "record_index": idx, "fields": fields,
                            "status": None, "records": None, "dropped": None})
            out.append({**base, "kind": "file", "record_index": None, "fields": None,
                        "status": status, "records": len(records), "dropped": dropped})
            frame = pd.DataFrame(out, columns=cols)
            frame["record_index"] = frame["record_index"].astype("Int32")
            frame["records"] = frame["records"].astype("Int64")
            frame["dropped"] = frame["dropped"].astype("Int64")
            yield frame


def parse_landed(landed: DataFrame) -> DataFrame:
    """Record rows and one status row per file (``kind`` = record / file)."""
    cols = ["file_id", "entity", "source", "format", "encoding", "http_status", "body"]
    return landed.select(*cols).mapInPandas(_parse_batches, PARSED_SCHEMA)


def csv_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(
        (F.col("kind") == "record") & (F.col("format") == "csv") & (F.col("http_status") == 200)
    ).select("file_id", "entity", "record_index", "fields")


def json_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(
        (F.col("kind") == "record")
        & F.col("format").isin("json_records", "json_columns")
        & (F.col("source") == "share")
        & (F.col("http_status") == 200)
    ).select("file_id", "entity", "record_index", "fields")


def api_records(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("kind") == "record") & (F.col("source") == "api")).select(
        "file_id", "entity", "record_index", "fields"
    )


def api_failures(parsed: DataFrame) -> DataFrame:
    """Failed calls and unparseable bodies of API responses: the failure log."""
    return parsed.where(
        (F.col("kind") == "file") & (F.col("source") == "api") & F.col("status").isin("http_error", "unparseable")
    ).select("file_id", "http_status", F.col("status").alias("failure"))


def all_records(parsed: DataFrame) -> DataFrame:
    """Records of every ingest path (CSV files, shared JSON files, API
    responses) in one filter, so bodies are parsed once."""
    ok = F.col("http_status") == 200
    path = (
        ((F.col("format") == "csv") & ok)
        | (F.col("format").isin("json_records", "json_columns") & (F.col("source") == "share") & ok)
        | (F.col("source") == "api")
    )
    return parsed.where((F.col("kind") == "record") & path).select("file_id", "entity", "record_index", "fields")


def file_audit(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "file").select(
        "file_id", "entity", "source", "format", "status",
        F.when(F.col("status").isin("http_error", "unparseable"), F.lit(0)).otherwise(F.col("records")).cast("bigint").alias("records"),
    )


def csv_dropped_records(parsed: DataFrame) -> DataFrame:
    """Per CSV file: records dropped by the CSV rules (an incomplete last
    record or a field count that differs from the header's)."""
    return parsed.where(
        (F.col("kind") == "file") & (F.col("format") == "csv") & (F.col("http_status") == 200)
    ).select("file_id", "entity", "status", "records", "dropped")
