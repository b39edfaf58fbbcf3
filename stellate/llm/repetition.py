"""Quality rules on repetition, from a suffix array of each text's words.

The suffixes of a text are ordered by doubling the compared length; only those
that still tie go on. The longest common prefixes of neighbours in that order
are the maximal repeated passages. Rules limit how much of a text they cover
and how long one may be.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import with_columns

# Suffixes of so many words are sorted together, or of one text if it is longer.
WORDS_AT_ONCE = 400_000
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"


def longest_repeats(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the words from there that occur elsewhere in the text.

    ``codes`` are the words of several texts laid end to end, with no code in
    two texts; ``ends`` is the end of each position's text.
    """
    n = len(codes)
    at = np.arange(n)
    order = np.argsort(codes, kind="stable")
    levels = []
    # A suffix's rank is the place in the order where its group of ties begins.
    rank = np.empty(n, dtype=np.int64)
    old = np.zeros(n, dtype=np.int64)
    keys = codes[order]
    while True:
        group = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (old[1:] != old[:-1])]) if len(order) else np.empty(0, dtype=np.int64)
        size = np.diff(np.r_[group, len(order)])
        head = np.repeat(group, size)
        if levels:
            before = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
            head = old + head - np.repeat(before, np.diff(np.r_[before, len(order)]))
        rank = rank.copy()
        rank[order] = head
        levels.append(rank)
        tied = order[np.repeat(size, size) > 1]
        if not len(tied):
            break
        h = 1 << (len(levels) - 1)
        inside = tied + h < ends[tied]
        following = np.where(inside, rank[np.minimum(tied + h, n - 1)], -1 - tied)
        sort = np.lexsort((following, rank[tied]))
        order, keys, old = tied[sort], following[sort], rank[tied[sort]]

    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = at
    a, b = suffixes[:-1], suffixes[1:]
    same = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[same], b[same]
    common = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        equal = (x < ends[a]) & (y < ends[b])
        equal &= levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)]
        common[equal] += 1 << k
    longest = np.zeros(n, dtype=np.int64)
    longest[a] = common
    np.maximum.at(longest, b, common)
    return longest


def _covered(longest: np.ndarray, least: int, span: int | None = None) -> np.ndarray:
    """Positions inside repeats of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    edge = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + (longest[starts] if span is None else span), -1)
    return np.cumsum(edge[:-1]) > 0


def measure(texts: list[bytes], words: list[list[bytes]], least: int) -> np.ndarray:
    """A line of counts for each text; see :func:`judge_repetition`."""
    n_words = np.array([len(w) for w in words], dtype=np.int64)
    doc = np.repeat(np.arange(len(texts)), n_words)
    total = lambda marked: np.bincount(doc, weights=marked, minlength=len(texts)).astype(np.int64)
    if len(doc):
        flat = np.empty(len(doc), dtype=object)
        flat[:] = [w for ws in words for w in ws]
        code, seen = pd.factorize(flat)
        longest = longest_repeats(doc * np.int64(len(seen)) + code, np.cumsum(n_words)[doc])
    else:
        longest = np.zeros(0, dtype=np.int64)
    most = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(most, doc, longest)
    lines = [[x for x in t.split(b"\n") if x and not x.isspace()] for t in texts]
    return np.column_stack([
        n_words,
        [len(t.decode("utf-8", "replace")) - sum(map(t.count, (bytes([c]) for c in SPACES))) for t in texts],
        [sum(map(t.count, (bytes([c]) for c in SYMBOLS))) for t in texts],
        [len(x) - len(set(x)) for x in lines],
        total(_covered(longest, 3, 3)),
        total(_covered(longest, least)),
        most,
    ])


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat"]


def judge_repetition(
    docs: DataFrame, text: str = "text", least: int = 10, max_covered: float = 0.3, max_repeat: int = 200
) -> DataFrame:
    """``docs`` with the counts below, ``base_failed`` and ``kept``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that
    equal an earlier line; ``n_repeat_words``, the words in three-word windows
    found twice or more; ``n_covered``, the words in repeated passages of at
    least ``least`` words; ``longest_repeat``, the words of the longest one.

    ``base_failed`` is true below 50 words, or with over half of the words in
    repeated windows. Others are kept unless repeated passages cover more than
    ``max_covered`` of the words, or one is over ``max_repeat`` words long.

    Texts are whole and any length; null is empty and fails. Equal rows each get
    their result, an empty table gives an empty result, and columns with the new
    names are replaced.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(column: pd.Series) -> pd.DataFrame:
        out, texts, words, held = [np.empty((0, len(COUNTS)), dtype=np.int64)], [], [], 0
        for t in column:
            texts.append(t or b"")
            words.append(texts[-1].split())
            held += len(words[-1])
            if held >= WORDS_AT_ONCE:
                out.append(measure(texts, words, least))
                texts, words, held = [], [], 0
        if texts:
            out.append(measure(texts, words, least))
        return pd.DataFrame(np.concatenate(out), columns=COUNTS)

    found = docs.select(F.struct("*").alias("row"), counts(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("n"))
    failed = (F.col("n.n_words") < 50) | (F.col("n.n_repeat_words") * 100 > F.col("n.n_words") * 50)
    good = (F.col("n.n_covered") <= F.col("n.n_words") * max_covered) & (F.col("n.longest_repeat") <= max_repeat)
    return with_columns("row", found, {**{c: F.col(f"n.{c}") for c in COUNTS}, "base_failed": failed, "kept": ~failed & good})
