"""Finding secrets, and telling live-looking ones from copied examples.

Passwords in assignments, access keys and long hex strings are found by their
form. Other long mixed strings are only candidates: they count as secrets if
the corpus shows them as the property of one owner in a few repositories. A
string that many owners carry is a documentation example or an asset hash.
All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import staged, with_columns

# kind: (pattern, least length, does the length count group 2 only)
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    "access": (r"AKIA[A-Z0-9]{16,}", 20, False),
    "hex": (r"[0-9a-f]{24,}", 24, False),
}
# A key-like string: 20 or more characters with a digit and both cases. It isn't
# part of an address, nor a path of plain words and numbers.
PATH = r"(?:[A-Za-z_-]++|[0-9]++)(?:/(?:[A-Za-z_-]++|[0-9]++))++(?![A-Za-z0-9+/_-])"
OWNED = rf"(?<![A-Za-z0-9+/_.@:-])(?!{PATH})(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{{20,}}"

SPANS = "array<struct<start:long,kind:int,end:long,name:string,value:string>>"


def _found(text: Column, kind: int, name: str, pattern: str, least: int, group: bool) -> Column:
    """Spans of a pattern's matches, in code points. The text between matches
    and the matches themselves, laid end to end, give the positions."""
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.char_length(gap).cast("long").alias("gap"), hit.alias("hit")),
    )
    empty = F.array().cast(SPANS)

    def add(acc: Column, p: Column) -> Column:
        start = acc["at"] + p["gap"]
        end = start + F.char_length(p["hit"])
        long_enough = F.char_length(F.regexp_extract(p["hit"], pattern, 2) if group else p["hit"]) >= least
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.lit(name).alias("name"), F.sha2(p["hit"], 256).alias("value")
        )
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(long_enough, F.concat(acc["out"], F.array(span).cast(SPANS))).otherwise(acc["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("out"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(pieces, start, add, lambda acc: acc["out"])).otherwise(empty)


def _count(name: str) -> Column:
    return F.size(F.filter("base", lambda b: b["name"] == name)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def scan_secrets(
    df: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source", max_owners: int = 1, max_repositories: int = 2
) -> DataFrame:
    """``df`` without its text, with the secrets of each row.

    ``n_assign``, ``n_access`` and ``n_hex`` count the secrets found by form,
    ``n_owned`` those found by ownership: key-like strings that, in the whole
    table, at most ``max_owners`` owners hold, in at most ``max_repositories``
    repositories and the square root of the number that these owners have. Rows
    of one text are one repository. ``n_copied`` counts spans of any kind whose string is more widespread,
    as examples are. ``base_spans`` and ``spans`` list ``kind:start:end`` in
    code points, by start, the first without owned strings.

    A null text is empty. A null owner or repository counts as one owner or
    repository. Equal rows each get their result. An empty table gives an empty
    result, and columns with the new names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[_found(t, i, name, *rule) for i, (name, rule) in enumerate(KINDS.items())])
    found = df.select(
        F.struct(*[c for c in df.columns if c != text]).alias("row"),
        F.monotonically_increasing_id().alias("id"),
        F.xxhash64(F.lit(1), repository).alias("repository"),
        F.xxhash64(F.lit(2), owner).alias("owner"),
        F.xxhash64(t).alias("copy"),
        base.alias("base"),
        _found(t, len(KINDS), "owned", OWNED, 20, False).alias("more"),
    )
    # The ids stay as written, however often the table is read.
    found = staged(found, "secrets").withColumn(
        "more", F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    )
    values = found.select("id", "repository", "owner", "copy", F.explode(F.array_distinct(F.concat("base.value", "more.value"))).alias("value"))
    # First one row for each value, owner and text, so that a string copied by
    # many is summed where it is read.
    texts = values.groupBy("value", "owner", "copy").agg(F.min("repository").alias("repository"))
    held = texts.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    sizes = found.groupBy("owner", "repository").agg(F.lit(1).alias("one")).groupBy("owner").agg(F.count("*").alias("all_repositories"))
    holders = held.join(sizes, "owner").groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("all_repositories").alias("all_repositories")
    )
    limit = max_repositories + F.sqrt("all_repositories")
    copied = holders.where((F.col("owners") > max_owners) | (F.col("repositories") > limit)).select("value")
    known = values.join(copied, "value").groupBy("id").agg(F.collect_set("value").alias("copied"))
    judged = found.join(known, "id", "left").withColumn("copied", F.coalesce("copied", F.array().cast("array<string>")))
    judged = judged.withColumn("owned", F.filter("more", lambda m: ~F.array_contains("copied", m["value"])))
    return with_columns("row", judged, {
        **{f"n_{name}": _count(name) for name in KINDS},
        "n_owned": F.size("owned").cast("long"),
        "n_copied": F.size(F.filter(F.concat("base", "more"), lambda s: F.array_contains("copied", s["value"]))).cast("long"),
        "base_spans": _listed(F.col("base")),
        "spans": _listed(F.concat("base", "owned")),
    })
