"""Removed passages against a plain comparison of all strings."""

from __future__ import annotations

import random

import numpy as np

from stellate.llm.repeated_text import all_anchors, equal_strings, merged, pack, remove_repeats, unpack


def plain(rows: list[tuple[int | None, str | None]], least: int) -> list[tuple[int, int, int, bytes]]:
    order = lambda i: (i is None, i or 0)
    first: dict[bytes, tuple] = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - least + 1):
            s = b[p : p + least]
            first[s] = min(first.get(s, order(i)), order(i))
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = np.zeros(len(b) + 1, dtype=bool)
        for p in range(len(b) - least + 1):
            if first[b[p : p + least]] < order(i):
                gone[p : p + least] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((i, len(b), int(gone.sum()), spans, b"".join(bytes([c]) for c, g in zip(b, gone) if not g)))
    return out


def compared(spark, rows, least=50):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(df, least=least).collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(got, key=lambda r: str(r)) == sorted(plain(rows, least), key=lambda r: str(r))
    return sum(g[2] for g in got)


def test_mutated_copies_of_few_letters(spark):
    rng = random.Random(5)
    base = "".join(rng.choice("ab cd") for _ in range(3000))
    rows = []
    for i in range(60):
        a = rng.randrange(2800)
        t = list(base[a : a + rng.randrange(30, 200)])
        for _ in range(rng.randrange(4)):
            t[rng.randrange(len(t))] = rng.choice("xyz")
        rows.append((rng.randrange(50), "".join(t)))
    assert compared(spark, rows, 24) > 1000


def test_equal_strings_have_equal_anchors():
    rng = random.Random(1)
    s = bytes(rng.choice(b"abcdefgh") for _ in range(50))
    texts = [bytes(rng.choice(b"abcdefgh") for _ in range(n)) + s + b"x" * n for n in (3, 700, 300_000)]
    a = all_anchors(texts, 50)
    found = set()
    for i, n in enumerate((3, 700, 300_000)):
        k = np.flatnonzero((a["text"] == i) & (a["first"] <= n) & (a["last"] >= n))
        assert len(k) == 1
        found.add((int(a["hash"][k[0]]), int(a["place"][k[0]]) - n))
    assert len(found) == 1


def test_parts():
    blob = unpack(pack(x=np.arange(5), y=b"abc", z=np.array([], dtype=np.uint32)))
    assert blob["x"].tolist() == [0, 1, 2, 3, 4] and blob["y"] == b"abc" and len(blob["z"]) == 0
    k, a, b = merged(np.array([2, 1, 1, 1]), np.array([0, 5, 0, 9]), np.array([3, 9, 6, 10]))
    assert (k.tolist(), a.tolist(), b.tolist()) == ([1, 2], [0, 0], [10, 3])
    data = np.frombuffer(b"0123456789" * 3 + b"x" * 8, dtype=np.uint8)
    string, group = equal_strings(data, np.arange(12), 10)
    assert sorted(string.tolist()) == [0, 1, 10, 11]
