"""Judging urls by host rules and by a learned tree of path templates.

The tree has a node for each host and path prefix. Level by level, segments
that vary (many rare values) become wildcards, and so do segments whose
labelled pages are bad about as often as their siblings'. What is left are
templates such as ``/forum/*``; one whose labelled pages are bad often enough,
after smoothing towards the host's and the corpus's rate, is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import staged, with_columns

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits.

    A rule is (verdict, ``host/path``) and fits the host and its subdomains."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def path_templates(
    paths: DataFrame,
    least_pages: int = 20,
    z: float = 2.0,
) -> DataFrame:
    """``paths`` (host, path, pages, labelled, bad) with each path's template.

    A segment stays literal if at least ``least_pages`` pages have it, and if
    its bad rate differs from its node's by more than ``z`` standard errors.
    """
    split = F.split(F.regexp_replace("path", "^/", ""), "/", -1)
    level = paths.withColumn("segments", split).withColumn("template", F.lit(""))
    i = 0
    while True:
        further = F.greatest(F.size("segments") - i, F.lit(0))
        nodes = level.where(further > 0).groupBy("host", "template").agg(F.sum("pages").alias("pages"), F.sum("labelled").alias("labelled"))
        # No segment below a smaller or unlabelled node can stay literal.
        if nodes.where((F.col("pages") >= least_pages) & (F.col("labelled") > 0)).isEmpty():
            return level.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), further))).drop("segments")
        key = ["host", "template", "segment"]
        level = level.withColumn("segment", F.get("segments", F.lit(i)))
        sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
        child = level.where("segment is not null").groupBy(*key).agg(*sums)
        node = child.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")])
        rate = (F.col("all_bad") + 0.5) / (F.col("all_labelled") + 1.0)
        error = F.sqrt(rate * (1 - rate) / F.greatest(F.col("labelled"), F.lit(1)))
        differs = (F.col("labelled") > 0) & (F.abs(F.col("bad") / F.greatest(F.col("labelled"), F.lit(1)) - rate) > z * error)
        literal = (
            child.join(node, ["host", "template"])
            .where((F.col("pages") >= least_pages) & differs)
            .select(*key, F.lit(True).alias("literal"))
        )
        name = F.when(F.col("segment").isNull(), "").when(F.col("literal"), F.concat(F.lit("/"), F.col("segment"))).otherwise("/*")
        level = level.join(literal, key, "left").withColumn("template", F.concat("template", name)).drop("segment", "literal")
        level = staged(level, "url-level")
        i += 1


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    url: str = "url",
    strength: float = 10.0,
    reject: float = 0.7,
    **tree,
) -> DataFrame:
    """``pages`` with host, path, rule, template, bad_rate and verdict.

    ``labelled`` holds (url, bad) with bad 0 or 1 for some urls of ``pages``. A
    url under a rule gets the rule's verdict. Any other is blocked if its
    template's bad rate reaches ``reject``, where the rate is smoothed by
    ``strength`` pages at the host's rate, itself smoothed the same way towards
    the rate of all. Without labels nothing is blocked.

    A null url, or one without ``://``, has an empty host and path. Repeated
    urls count as often as they occur. An empty table gives an empty result,
    and columns with the new names are replaced.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    marks = labelled.select(host.alias("host"), path.alias("path"), F.lit(0).alias("page"), F.lit(1).alias("label"), F.col("bad").cast("int").alias("bad"))
    seen = rows.select("host", "path", F.lit(1).alias("page"), F.lit(0).alias("label"), F.lit(0).alias("bad")).unionByName(marks.where("bad is not null"))
    paths = seen.groupBy("host", "path").agg(F.sum("page").alias("pages"), F.sum("label").alias("labelled"), F.sum("bad").alias("bad"))
    leaves = path_templates(paths, **tree)
    templates = leaves.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("bad").alias("host_bad"))
    overall = hosts.agg(F.sum("host_bad"), F.sum("host_labelled")).first()
    prior = (overall[0] or 0) / max(overall[1] or 0, 1)
    host_rate = (F.col("host_bad") + strength * prior) / (F.col("host_labelled") + strength)
    rates = templates.join(hosts, "host").select(
        "host", "template", ((F.col("bad") + strength * host_rate) / (F.col("labelled") + strength)).alias("bad_rate")
    )
    found = leaves.select("host", "path", "template").join(rates, ["host", "template"])
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    judged = rows.join(found, ["host", "path"], "left")
    learned = F.when(F.col("bad_rate") >= reject, "block").otherwise("allow")
    return with_columns("row", judged, {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule,
        "template": F.col("template"),
        "bad_rate": F.col("bad_rate"),
        "verdict": F.coalesce(verdict, learned),
    })
