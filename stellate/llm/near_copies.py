"""Near copies of documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles; texts that differ in
few shingles differ in few bits. All pairs of fingerprints within a number of
bits are found through a hierarchical index: fingerprints sorted by their rank
in the Gray code have long shared bit patterns, an upper node keeps the pattern
its members share, and a search drops a whole group once the differences from
the pattern exceed the limit.

The fingerprints are dealt out so that close ones meet: of five parts of the
bits, two close fingerprints agree in at least two, so each goes to the bucket
of every pair of its parts. Buckets are indexed on their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import staged, with_columns
from stellate.llm.components import connected_components

FANOUT = 8
ROWS_PER_TASK = 50_000
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, shingle: int, seed: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the Gray code."""
    x = x.copy()
    for s in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(s)
    return x


def _expand(a: np.ndarray, b: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the node pairs (a, b); of a node with itself,
    each pair of children once."""
    n = size[a] * size[b]
    pair = np.repeat(np.arange(len(a)), n)
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    x = first[a[pair]] + k // size[b[pair]]
    y = first[b[pair]] + k % size[b[pair]]
    keep = (a[pair] != b[pair]) | (x <= y)
    return x[keep], y[keep]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a and b in ``root``, where each entry leads to the
    smallest member of its group."""
    while len(a):
        x, y = root[a], root[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def linked_groups(bucket: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint the index of the first of its group: those of its
    bucket that steps of at most ``bits`` bits lead to."""
    order = np.lexsort((gray_rank(prints), bucket))
    value, key = prints[order], bucket[order]
    root = np.arange(len(order))
    # From the leaves up: (first child, children, shared bits' mask, value).
    levels = [(None, None, np.full(len(value), ~np.uint64(0)), value, np.arange(len(value)), np.arange(1, len(value) + 1))]
    while len(key) and (key[1:] == key[:-1]).any():
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        place = np.arange(len(key)) - np.repeat(start, np.diff(np.r_[start, len(key)]))
        first = np.flatnonzero(place % FANOUT == 0)
        size = np.diff(np.r_[first, len(key)])
        _, _, mask, value, low, high = levels[-1]
        lead = np.repeat(value[first], size)
        mask = np.bitwise_and.reduceat(mask & ~(value ^ lead), first)
        levels.append((first, size, mask, value[first], low[first], high[first + size - 1]))
        key = key[first]
    tops = np.arange(len(levels[-1][2]))
    work = [(len(levels) - 1, tops, tops)]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS_AT_ONCE // FANOUT**2 and len(a) > 1:
            half = len(a) // 2
            work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        first, size, mask, value, low, high = levels[level]
        shared = mask[a] & mask[b]
        apart = np.bitwise_count((value[a] ^ value[b]) & shared)
        near = apart <= bits
        # Where even the bits not shared can't exceed the limit, all are linked.
        sure = near & (apart + np.bitwise_count(~shared) <= bits)
        if sure.any():
            x, y = a[sure], b[sure]
            for one, other in ((x, y), (y, x)):
                n = high[other] - low[other]
                member = np.repeat(low[other] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                _merge(root, np.repeat(low[one], n), member)
        a, b = a[near & ~sure], b[near & ~sure]
        if level and len(a):
            work.append((level - 1, *_expand(a, b, first, size)))
    out = np.empty(len(order), dtype=np.int64)
    out[order] = order[root]
    return out


def near_links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """(a, b) pairs of the distinct fingerprints ``prints`` (fp long) such that
    their components are those of all pairs within ``bits`` bits."""
    parts = bits + 2
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(signed(x | y))).alias("key"))
        for i, (x, y) in enumerate(combinations(masks, 2))
    ]
    tasks = max(16, prints.count() * len(keys) // ROWS_PER_TASK)
    dealt = prints.select("fp", F.explode(F.array(*keys)).alias("k")).select(
        "fp", F.xxhash64("k.part", "k.key").alias("bucket")
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        fp = rows["fp"].to_numpy()
        group = linked_groups(rows["bucket"].to_numpy(), fp.view(np.uint64), bits)
        linked = np.flatnonzero(fp != fp[group])
        return pd.DataFrame({"a": fp[group[linked]], "b": fp[linked]})

    return dealt.groupBy(F.pmod("bucket", F.lit(tasks)).alias("task")).applyInPandas(link, "a long, b long").distinct()


def find_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, bits: int = 3, seed: int = 42) -> DataFrame:
    """(``key``, fingerprint, component_id) for each row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest key that links lead to. The fingerprint
    has a bit set where over half of the ``shingle``-word shingles' hashes have
    it, and is written as 16 hex digits. A shorter text is one shingle. A text
    without words, or null, has fingerprint 0 and is linked like any other.

    Texts are whole and any length. Equal rows each get their result. A null key
    is no component's id unless the component has no other. An empty table gives
    an empty result; other columns are ignored.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    prints = docs.select(F.col(key).alias("key"), simhash(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("fp"))
    prints = staged(prints, "fingerprints")
    alone = staged(prints.groupBy("fp").agg(F.min("key").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(alone.select("fp"), bits)).withColumnRenamed("v", "fp")
    member = staged(alone.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "members")
    component = member.groupBy("root").agg(F.min("least").alias("component_id"))
    component = member.join(component, "root").select("fp", "component_id")
    return prints.join(component, "fp").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with
    the smallest key. Repeats of its row go too, and so do rows without a key
    where another of the group has one. Other texts under its key stay."""
    found = find_near_copies(docs, text=text, key=key, **options)
    # A hash stands for the key, so that null meets null in a plain join.
    first = found.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.xxhash64(key).alias("h")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(key).alias("h"), F.col(text).alias("text"))
    return rows.join(first, "h", "left_semi").dropDuplicates(["h", "text"]).select("row.*")
