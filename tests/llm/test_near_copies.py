"""Fingerprints, links within a few bits, and their components."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from stellate.llm.components import connected_components
from stellate.llm.near_copies import  linked_groups, near_links


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list[int], prints: list[int], bits: int) -> dict[int, int]:
    least = {i: i for i in ids}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if i < j and (a ^ b).bit_count() <= bits:
                x, y = root(i), root(j)
                least[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def clustered(n: int, seed: int) -> list[int]:
    """Fingerprints in clusters and chains, where links are plenty."""
    rng = random.Random(seed)
    out = [rng.getrandbits(64) for _ in range(n // 8)]
    while len(out) < n:
        x = rng.choice(out)
        for _ in range(rng.randint(1, 5)):
            x ^= 1 << rng.randrange(64)
        out.append(x)
    return sorted(set(out))


def test_one_bucket_equals_all_pairs():
    for seed, spread in ((1, 64), (2, 6)):
        prints = clustered(900, seed)
        if spread < 64:
            prints = sorted({p & 0xFFF for p in prints})
        want = components(list(range(len(prints))), prints, 3)
        got = linked_groups(np.zeros(len(prints), dtype=np.int64), np.array(prints, dtype=np.uint64), 3)
        assert len(set(got)) == len(set(want.values()))
        assert len({(g, want[i]) for i, g in enumerate(got)}) == len(set(got))


def test_links_of_all_buckets_equal_all_pairs(spark):
    prints = clustered(1500, 3)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = components(list(range(len(prints))), prints, 3)
    roots = {r["v"]: r["root"] for r in connected_components(near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 3)).collect()}
    got = [roots.get(p, p) for p in signed]
    assert len({(g, want[i]) for i, g in enumerate(got)}) == len(set(got)) == len(set(want.values()))


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (2000, 2001), (2001, 2000)]
    got = {r["v"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len(got) == 301 + 50 + 2
    assert len({got[i] for i in range(301)}) == len({got[1000 + i] for i in range(50)}) == len({got[2000], got[2001]}) == 1
    assert len(set(got.values())) == 3
