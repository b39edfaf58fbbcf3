"""Spelling variants of frequent words, grouped under their usual form.

Two words are near if one inserted, deleted or replaced letter makes them equal.
The words are the leaves of a trie, and reversed those of a second one. Each
node of both gets a number, so that a pair of integers names a beginning and an
end: (node before position i, node after it) skips one letter, and (node up to
i, node from i) skips none. Words that skip a letter to the same pair differ by
a replacement; a word that has the pair of another's skip lacks that letter. No
strings are compared, and a pair has few words: one that lies between the two
nodes and one for each letter of the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import staged

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Letters of the basic and the Latin-1 alphabet, A to Z being lower-cased before.
RUN = re.compile("[a-zÀ-ÿ]+")
# Nodes up to this depth are numbered by their letters, those below it in the
# one task that has all words with these first letters.
SHALLOW = 5
# Distinct words that a task holds before it passes their counts on.
HELD = 100_000


def count_words(docs: DataFrame, text: str, shortest: int, fewest: int) -> DataFrame:
    """(word, n) of the words with ``shortest`` letters and ``fewest`` occurrences."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for t in batch["text"]:
                if t:
                    found.update(RUN.findall(t.encode().translate(LOWER).decode()))
                if len(found) > HELD:
                    yield partial(found)
                    found.clear()
        yield partial(found)

    def partial(found: Counter[str]) -> pd.DataFrame:
        long = [w for w in found if len(w) >= shortest]
        return pd.DataFrame({"word": pd.Series(long, dtype=object), "n": pd.Series([found[w] for w in long], dtype="int64")})

    texts = docs.select(F.col(text).cast("string").alias("text"))
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def number_nodes(words: DataFrame, spelled: Column, name: str) -> DataFrame:
    """``words`` with column ``name``: the trie nodes that ``spelled`` goes through.

    All words with the same first letters come to one task in order, so that a
    word shares its nodes with the word before it as far as their letters agree.
    Only the last word is held.
    """
    fields = [*words.schema.fieldNames(), name]
    spread = words.withColumn("_spelled", spelled)
    ordered = spread.repartition(F.substring("_spelled", 1, SHALLOW + 1)).sortWithinPartitions("_spelled")

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free = (TaskContext.get().partitionId() + 1) << 40
        before, nodes = "", [0]
        for batch in batches:
            column = []
            for word in batch["_spelled"]:
                same = 0
                for a, b in zip(before, word):
                    if a != b:
                        break
                    same += 1
                nodes = nodes[: same + 1]
                for depth in range(same + 1, len(word) + 1):
                    if depth <= SHALLOW:
                        nodes.append(int.from_bytes(word[:depth].encode("latin-1")))
                    else:
                        nodes.append(free)
                        free += 1
                before = word
                column.append(nodes)
            batch[name] = column
            yield batch[fields]

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema.fields)
    return ordered.mapInPandas(number, f"{schema}, {name} array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of the words (word, n) that have near ones; ``best``
    has the most frequent of these, of equals the first in code-point order."""
    nodes = number_nodes(number_nodes(words, F.col("word"), "heads"), F.reverse("word"), "tails")
    length = F.char_length("word")
    at = F.col("at")
    # Of equal letters in a row, leaving out any gives the same word; the last counts.
    last = F.substring("word", at + 1, F.lit(1)) != F.substring("word", at + 2, F.lit(1))

    def pair(kind: Column, left_out: int) -> Column:
        return F.struct(
            F.get("heads", at).alias("head"), F.get("tails", length - at - left_out).alias("tail"), kind.alias("kind")
        )

    whole = pair(F.lit("whole"), 0)
    skips = pair(F.when(last, "shorter").otherwise("skips"), 1)
    pairs = (
        nodes.select("word", "n", "heads", "tails", F.explode(F.sequence(F.lit(0), length)).alias("at"))
        .select("word", "n", F.explode(F.when(at < length, F.array(whole, skips)).otherwise(F.array(whole))).alias("pair"))
        .select("word", "n", "pair.*")
    )
    groups = (
        pairs.groupBy("head", "tail")
        .agg(F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "kind")).alias("words"))
        .where(F.size("words") > 1)
    )

    def near(a: Column, b: Column) -> Column:
        replaced = (a["kind"] != "whole") & (b["kind"] != "whole") & (a["word"] != b["word"])
        inserted = (a["kind"] == "whole") & (b["kind"] == "shorter")
        deleted = (a["kind"] == "shorter") & (b["kind"] == "whole")
        return replaced | inserted | deleted

    others = F.transform(
        "words", lambda a: F.struct(a["word"].alias("word"), F.filter("words", lambda b: near(a, b)).alias("near"))
    )
    found = groups.select(F.explode(others).alias("w")).where(F.size("w.near") > 0)
    return found.groupBy("w.word").agg(
        F.sum(F.size("w.near")).cast("long").alias("n_near"), F.min(F.array_min("w.near")).alias("best")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word that the forms lead
    to. Each round doubles the steps taken, until none leads on."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(docs: DataFrame, text: str = "text", shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """The frequent words of all texts with their usual spelling.

    A word is a run of letters A to Z or U+00C0 to U+00FF, A to Z in lower case,
    with ``shortest`` letters and ``fewest`` occurrences at least. Returns
    (word, n, n_near, form, form_n, root): its occurrences, its number of near
    words, the most frequent near word if that is ``times`` as frequent, else
    null, and the word that forms lead to in the end, the word itself if it has
    none.

    Null and empty texts have no words; equal rows count each. Texts and words
    have any length. An empty table gives an empty result. Other columns play
    no part.
    """
    words = staged(count_words(docs, text, shortest, fewest), "spelling-words")
    near = words.join(near_words(words), "word", "left").withColumn("best_n", -F.col("best.order"))
    usual = F.col("best_n") >= F.col("n") * times
    judged = staged(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n"),
    ), "spelling-forms")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
