"""Benchmark passages in documents, by multi-pattern search over words.

Every window of 13 words of a benchmark item is a pattern. The search stands
at the end of a possible occurrence and looks up the last two words: a shift
table says how far the next possible end is, which is mostly many words on. If
it could be here, the patterns with these last words and the same first word
are compared word by word.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import staged, with_columns

# ASCII letters in lower case and digits make words, as all beyond ASCII does.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(LETTERS).split() if text else []


FACTOR = 1_000_003  # spreads pairs of word numbers over the tables
BLOCK_BITS = 0xFFFFFFFF


class LengthTable:
    """What finds the windows of ``n`` words.

    ``numbers`` holds the words of all items, as numbers; a window is the place
    where it begins. The tables are arrays of fixed width, so that they take
    some 50 bytes for each word of the items.
    """

    def __init__(self, numbers: np.ndarray, starts: np.ndarray, items: np.ndarray, n: int) -> None:
        self.n = n
        firsts, self.items, self.bounds = self._distinct(numbers, starts, items, n)
        size = 1 << max(10, int(4 * len(firsts)).bit_length())
        self.mask = size - 1
        word = lambda at: numbers[firsts + at].astype(np.int64)
        pair = lambda end: (word(end - 1) * FACTOR + word(end)) & BLOCK_BITS if n > 1 else word(end)
        # How far the search may go on from a pair of words; pairs that share a
        # place take the least. Nearer ends are written last.
        least = np.full(size, min(max(n - 1, 1), 255), dtype=np.uint8)
        for end in range(min(1, n - 1), n):
            least[pair(end) & self.mask] = min(n - 1 - end, 255)
        self.shift = bytearray(least)
        last, first = pair(n - 1), word(0)
        begun = np.zeros(size, dtype=np.uint8)
        begun[(last ^ first * FACTOR) & self.mask] = 1
        self.begun = bytearray(begun)
        keys = (last << 31) | first
        order = np.argsort(keys, kind="stable")
        self.keys, self.windows, self.firsts = array("q", keys[order].tobytes()), order, firsts

    @staticmethod
    def _distinct(numbers: np.ndarray, starts: np.ndarray, items: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each distinct window begins, and the items that have it: those
        of window i are items[bounds[i] : bounds[i + 1]]."""
        mixed = np.zeros(len(starts), dtype=np.uint64)
        for j in range(n):
            mixed = (mixed ^ numbers[starts + j].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        _, chosen, window = np.unique(mixed, return_index=True, return_inverse=True)
        same = np.ones(len(starts), dtype=bool)
        for j in range(n):
            same &= numbers[starts + j] == numbers[starts[chosen[window]] + j]
        # A window that only shares its number with another is one of its own.
        alone = np.flatnonzero(~same)
        window[alone] = len(chosen) + np.arange(len(alone))
        firsts = starts[np.concatenate([chosen, alone])]
        order = np.argsort(window, kind="stable")
        return firsts, items[order], np.concatenate([[0], np.cumsum(np.bincount(window, minlength=len(firsts)))])


class WindowSearch:
    """Finds the windows of ``items`` (name, words) in a list of words."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int) -> None:
        self.names: list[str] = []
        self.ids: dict[bytes, int] = {}
        numbers, lengths = array("i"), []
        for name, words in items:
            self.names.append(name)
            lengths.append(len(words))
            numbers.extend(self.ids.setdefault(w, len(self.ids)) for w in words)
        self.numbers = numbers
        flat, long = np.frombuffer(numbers, dtype=np.int32), np.array(lengths, dtype=np.int64)
        begin = np.cumsum(long) - long
        self.tables = []
        for n in sorted({min(window, k) for k in lengths} - {0}):
            these = np.flatnonzero(np.minimum(long, window) == n)
            count = long[these] - n + 1
            item = np.repeat(these, count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            self.tables.append(LengthTable(flat, begin[item] + place, item.astype(np.int32), n))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal runs [start, end) of words inside occurrences, for each
        pattern length, and the names of the items that occur."""
        runs: list[tuple[int, int]] = []
        names: set[str] = set()
        doc = list(map(self.ids.get, words))
        total = len(doc)
        for t in self.tables:
            n, mask, shift, begun, found = t.n, t.mask, t.shift, t.begun, set()
            before = len(runs)
            at = n - 1
            while at < total:
                last = doc[at]
                if last is None:  # no item has this word
                    at += n
                    continue
                if n > 1:
                    if doc[at - 1] is None:
                        at += n - 1
                        continue
                    last = (doc[at - 1] * FACTOR + last) & BLOCK_BITS
                step = shift[last & mask]
                if step:
                    at += step
                    continue
                start = at - n + 1
                first = doc[start]
                if first is not None and begun[(last ^ first * FACTOR) & mask]:
                    key = last << 31 | first
                    i = bisect_left(t.keys, key)
                    while i < len(t.keys) and t.keys[i] == key:
                        w = t.windows[i]
                        if self.numbers[t.firsts[w] : t.firsts[w] + n].tolist() == doc[start : at + 1]:
                            found.add(w)
                            if len(runs) > before and start <= runs[-1][1]:
                                runs[-1] = (runs[-1][0], at + 1)
                            else:
                                runs.append((start, at + 1))
                            break  # windows are distinct
                        i += 1
                at += 1
            for w in found:
                names.update(self.names[i] for i in t.items[t.bounds[w] : t.bounds[w + 1]])
        return runs, names


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 13, share: float = 0.05, block_words: int = 2_000_000
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``benchmark`` has (item_id, text). ``n_hit`` counts the document's words
    inside any occurrence of ``window`` consecutive words of an item; a shorter
    item counts as a whole. ``items`` lists the ids, as strings in order, of the
    items found. A document is contaminated if hits are at least ``share`` of
    its words.

    Texts are whole and any length; a null text has no words, and neither has
    an item without any. A null item id is the empty string, and items of one
    id are one. Equal documents each get their result. Empty tables are
    allowed, and columns with the new names are replaced. The benchmark is
    taken in blocks of about ``block_words`` words, so that what is sent to the
    executors has a bound, some 300 MB for two million words; with several blocks
    the documents are read for each. An item is never divided.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // (6 * block_words)))
    spans = "n_words long, starts array<long>, ends array<long>, items array<string>"
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(f"struct<{spans.replace(' long', ':long').replace(' array', ':array')}>").alias("hits"))
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).toLocalIterator()
        search = docs.sparkSession.sparkContext.broadcast(WindowSearch(((r["item"], plain_words(r["text"])) for r in part), window))

        @F.pandas_udf(spans)
        def scan(texts: pd.Series) -> pd.DataFrame:
            out = []
            for t in texts:
                words = plain_words(t)
                runs, names = search.value.find(words)
                out.append((len(words), [r[0] for r in runs], [r[1] for r in runs], sorted(names)))
            return pd.DataFrame(out, columns=["n_words", "starts", "ends", "items"])

        if b:
            found = staged(found, "contamination")
        new = found.select("row", "hits", scan(F.col("row")[text].cast("binary")).alias("new"))
        merged = F.struct(
            F.col("new.n_words"),
            *[F.concat(F.col(f"hits.{c}"), F.col(f"new.{c}")).alias(c) for c in ("starts", "ends")],
            F.array_union("hits.items", "new.items").alias("items"),
        )
        found = new.select("row", (merged if b else F.col("new")).alias("hits"))
    # Runs may overlap; in order, each adds what lies beyond the last end.
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    runs = F.array_sort(F.arrays_zip(F.col("hits.starts").alias("start"), F.col("hits.ends").alias("end")))
    hit = F.aggregate(
        runs,
        start,
        lambda acc, r: F.struct(
            F.greatest(acc["end"], r["end"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], acc["end"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    n_hit = F.col("n_hit")
    counted = found.withColumn("n_hit", hit)
    return with_columns("row", counted, {
        "n_words": F.col("hits.n_words"),
        "n_hit": n_hit,
        "items": F.array_sort("hits.items"),
        "contaminated": (n_hit > 0) & (n_hit / F.greatest(F.col("hits.n_words"), F.lit(1)) >= share),
    })
