"""Mixing and sharding: exact counts, targets and whole contents."""

from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
from pyspark.sql import functions as F
from stellate.llm.mixing import golden_point, mix_sources
from stellate.llm.sharding import communication_matrix, good_drawn


def test_matrix_has_its_margins_and_is_even():
    blocks, parts = [7, 0, 13, 20], [10, 10, 20]
    m = np.array([communication_matrix(blocks, parts, s) for s in range(400)])
    assert (m.sum(axis=2) == blocks).all() and (m.sum(axis=1) == parts).all()
    assert abs(m[:, 3, 2].mean() - 10) < 0.5


def test_counts_beyond_a_billion_rows():
    blocks, parts = [1_250_000_000] * 4, [500_000_000] * 10
    m = communication_matrix(blocks, parts, 7)
    assert (m.sum(axis=1) == blocks).all() and (m.sum(axis=0) == parts).all()
    # Even within six standard deviations of the draw.
    assert abs(m - 125_000_000).max() < 6 * (1.25e9 * 0.1 * 0.9 * 0.75) ** 0.5


def test_draws_have_their_chances():
    rng = np.random.default_rng(1)
    for good, bad, drawn in ((5, 7, 6), (1, 9, 9), (30, 3, 12)):
        got = Counter(good_drawn(good, bad, drawn, rng) for _ in range(20_000))
        for k in range(drawn + 1):
            chance = comb(good, k) * comb(bad, drawn - k) / comb(good + bad, drawn)
            assert abs(got[k] / 20_000 - chance) < 0.015


def test_places_of_a_long_mix_stay_apart(spark):
    start = 10**13
    got = spark.range(start, start + 200_000).select(golden_point(F.col("id")).alias("p")).agg(
        F.count_distinct("p"), F.count_if(F.col("p") < 0.001), F.min("p"), F.max("p")
    ).first()
    assert got[0] == 200_000 and 195 <= got[1] <= 205 and 0 <= got[2] and got[3] < 1


def targets(sizes: dict, weights: tuple, share: float) -> dict:
    """Reshares what is over, round by round."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    total, capped = share * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in capped)
        free = sum(w for s, w in weight.items() if s not in capped) or 1
        got = {s: 2 * sizes[s] if s in capped else left * weight[s] / free for s in sizes}
        over = {s for s in sizes if s not in capped and got[s] > 2 * sizes[s]}
        if not over:
            return got
        capped |= over


def test_a_small_source_keeps_its_share_of_a_large_corpus(spark):
    rows = [(i, "large", 1_000_000) for i in range(60)] + [(60 + i, "small", 2) for i in range(10)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).where("source = 'small'").collect()
    assert got[0]["target"] == 40 and abs(sum(r["taken"] for r in got) - 40) <= 16
