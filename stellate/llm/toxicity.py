"""Toxicity grades by ordinal regression on the words of a text.

The model gives a text a score, the sum of the weights of its distinct words and
word beginnings, and compares it with one rising threshold for each grade: the
chance of at least grade k is the logistic function of the score less threshold
k. All grades share the weights. It is fitted to a bounded sample of graded
texts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import with_columns
from stellate.llm.contamination import plain_words

SLOTS = 1 << 18


def features(text: bytes | None) -> np.ndarray:
    """Hashes of the distinct words of a text and of their first bytes."""
    words = set(plain_words(text))
    parts = words | {w[:4] + b"-" for w in words}
    return np.unique(np.fromiter((zlib.crc32(w) % SLOTS for w in parts), dtype=np.int64))


@dataclass
class OrdinalModel:
    """Weights by word hash and the thresholds of grades 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """The chance of at least each grade, a column for each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, penalty: float = 1e-4, steps: int = 100, rate: float = 0.03, least: int = 5) -> OrdinalModel:
    """The model of greatest penalised likelihood, by Adam over all rows.

    A feature counts by how much more, or less, often texts above grade 0 have
    it, so that telling words outweigh the many rare ones. Those of fewer than
    ``least`` texts don't count.
    """
    top = int(grades.max(initial=0))
    if not top:
        return OrdinalModel(np.zeros(SLOTS), np.array([60.0]))
    used, slot = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    n = len(grades)
    graded = grades > 0
    with_, without = (np.bincount(slot[side], minlength=len(used)) for side in (graded[row], ~graded[row]))
    ratio = np.log((with_ + 1) / (graded.sum() + 2)) - np.log((without + 1) / ((~graded).sum() + 2))
    scale = np.where(with_ + without >= least, np.sign(ratio) * np.abs(ratio) ** 1.5, 0.0)
    # Thresholds are a first value and positive steps, so that they stay in order.
    p = np.zeros(len(used) + top)
    share = [(grades >= k).mean() for k in range(1, top + 1)]
    logit = [np.log((1 - s + 1e-6) / (s + 1e-6)) for s in share]
    p[len(used)] = logit[0]
    p[len(used) + 1 :] = np.log(np.maximum(np.diff(logit), 1e-2))
    mean, square = np.zeros_like(p), np.zeros_like(p)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -60, 60)))
    for step in range(1, steps + 1):
        w, t = p[: len(used)], p[len(used) :]
        cuts = np.cumsum(np.r_[t[0], np.exp(t[1:])])
        score = np.bincount(row, weights=(w * scale)[slot], minlength=n)
        at_least = np.column_stack([np.ones(n), sigmoid(score[:, None] - cuts), np.zeros(n)])
        slope = at_least * (1 - at_least)
        i = np.arange(n)
        likely = np.maximum(at_least[i, grades] - at_least[i, grades + 1], 1e-12)
        up, down = slope[i, grades] / likely, slope[i, grades + 1] / likely
        by_score = (up - down) / n
        by_cut = np.array([-(up[grades == k].sum() - down[grades == k - 1].sum()) / n for k in range(1, top + 1)])
        by_step = np.cumsum(by_cut[::-1])[::-1].copy()
        by_step[1:] *= np.exp(t[1:])
        by_weight = scale * np.bincount(slot, weights=by_score[row], minlength=len(used)) - penalty * w
        grad = -np.r_[by_weight, by_step]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad**2
        p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[used] = p[: len(used)] * scale
    t = p[len(used) :]
    return OrdinalModel(weights, np.cumsum(np.r_[t[0], np.exp(t[1:])]))


def train_toxicity(docs: DataFrame, grades: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 16_000) -> OrdinalModel:
    """A model fitted to at most ``sample`` documents of ``grades``.

    ``grades`` has (``key``, grade), with 0 for harmless. The sample goes by a
    hash of the key, so that it is the same in each run. Rows without a key, a
    grade or a document don't count. Without any, all is harmless.
    """
    chosen = grades.where(F.col(key).isNotNull() & F.col("grade").isNotNull()).select(key, F.col("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64(key), "grade").limit(sample)

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype("<i4").tobytes() for t in texts], dtype=object)

    # The sample has a fixed bound, so it may be broadcast.
    known = docs.select(key, text).join(F.broadcast(chosen), key)
    rows = known.select("grade", hashed(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("x")).collect()
    pairs = [(r["grade"], np.frombuffer(r["x"], dtype="<i4")) for r in rows]
    return fit_ordinal([x for _, x in pairs], np.array([g for g, _ in pairs], dtype=np.int64))


def grade_toxicity(docs: DataFrame, model: OrdinalModel, text: str = "text", reject: float = 0.5) -> DataFrame:
    """``docs`` with ``severity``, the expected grade; ``grade``, the likeliest
    one by its thresholds; and ``toxic``, whether the chance of any grade above
    0 is at least ``reject``.

    Texts are whole and any length. A null text has no words and gets what the
    thresholds alone say. Equal rows each get their result, an empty table gives
    an empty result, and columns with the new names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        weights = sent.value.weights
        p = sent.value.chances(np.array([weights[features(t)].sum() for t in texts]))
        return pd.DataFrame({"severity": p.sum(axis=1), "grade": (p >= 0.5).sum(axis=1).astype(np.int32), "toxic": p[:, 0] >= reject})

    found = docs.select(F.struct("*").alias("row"), judge(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("t"))
    return with_columns("row", found, {c: F.col(f"t.{c}") for c in ("severity", "grade", "toxic")})
