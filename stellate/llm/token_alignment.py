"""How the tokens of two tokenizers cover each other, over a whole corpus.

Inside a task the work is done on Arrow tables. The token ids of a block of
texts are flattened, the running sum of their byte lengths gives every token's
end, and a hash join of the two sides on these ends shows where tokens of both
end together. That cuts the texts into groups, and each stretch between two
neighbouring ends links one token of either side. Links are counted by pairs of
ids in each document and each block; Spark merges the counts of the blocks and
hands each block the totals of the pairs that it has.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters that are aligned at a time, and that a block counts its links over.
# A longer text is taken whole.
ALIGNED = 1_000_000
BLOCK = 6_000_000

# How byte-level tokenizers cut a text before they merge bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Vocabulary:
    """``encode`` gives the ids of each text as it stands behind a space, and
    ``tokens`` the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: pa.Array

    @property
    def lengths(self) -> pa.Array:
        return pc.binary_length(self.tokens).cast(pa.int64())


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE in a ``tokenizers`` file.

    Where ids follow the order of the merges and texts are cut in the usual way,
    merging by lowest id is the same and much faster.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, letters = spec["model"]["vocab"], byte_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    entries = {bytes(letters[c] for c in word): i for word, i in vocab.items() if word not in special}
    tokens: list[bytes | None] = [None] * (max(vocab.values()) + 1)
    for word, i in entries.items():
        tokens[i] = word
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    made = [vocab[a + b] for a, b in merges]
    cut = spec["pre_tokenizer"]
    usual = cut["type"] == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"] and not spec["normalizer"]
    if usual and made == sorted(made) and len(made) + 256 == len(entries):
        import tiktoken

        fast = tiktoken.Encoding("merges", pat_str=PIECES, mergeable_ranks=entries, special_tokens={})
        return Vocabulary(lambda texts: [fast.encode_ordinary(" " + t) for t in texts], pa.array(tokens, pa.large_binary()))

    # Tasks are parallel already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return Vocabulary(
        lambda texts: [e.ids for e in plain.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)],
        pa.array(tokens, pa.large_binary()),
    )


def piece_vocabulary(path: str) -> Vocabulary:
    """A ``sentencepiece`` model; it puts the space before a text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pa.array(pieces, pa.large_binary()))


@cache
def load_vocabulary(path: str) -> Vocabulary:
    return byte_level_vocabulary(path) if path.endswith(".json") else piece_vocabulary(path)


def texts_of(ids: pa.ListArray, vocabulary: Vocabulary) -> list[bytes]:
    """The joined bytes of each list of ids."""
    joined = vocabulary.tokens.take(pc.list_flatten(ids)).fill_null(b"")
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = memoryview(joined.buffers()[2] or b"")
    at = ends[ids.offsets.to_numpy()] if len(joined) else np.zeros(len(ids) + 1, int)
    return [bytes(data[a:b]) for a, b in zip(at[:-1], at[1:])]


@cache
def written_ids(size: int) -> pa.Array:
    """Each id with a comma, then with a bar, then with a semicolon behind it."""
    return pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)], pa.large_binary())


def align_texts(texts: list[str | None], first: Vocabulary, second: Vocabulary) -> pa.Table:
    """A row for each text, with the columns that :func:`align_tokens` adds."""
    given = [t or "" for t in texts]
    lists = [pa.array(v.encode(given), pa.list_(pa.int64())) for v in (first, second)]
    wanted = [b" " + t.encode() if t else None for t in given]
    kept = [i for i, (w, a, b) in enumerate(zip(wanted, *map(texts_of, lists, (first, second)))) if w == a == b]
    lists = [ids.take(pa.array(kept, pa.int64())) for ids in lists]
    flat = [pc.list_flatten(ids) for ids in lists]
    # Both sides spell the same texts, so a document starts at the same byte in
    # both and one running sum serves all documents.
    sides = [
        pa.table({"end": pc.cumulative_sum(v.lengths.take(ids)), name: np.arange(len(ids))})
        for v, ids, name in zip((first, second), flat, "ab")
    ]
    cuts = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    both = pc.and_(pc.is_valid(cuts["a"]), pc.is_valid(cuts["b"]))
    ends = cuts.filter(both)
    # A stretch belongs to the tokens that end with it or after it.
    a, b = (pc.fill_null_backward(cuts[name]).combine_chunks() for name in "ab")
    owner = pc.list_parent_indices(lists[0])
    doc = owner.take(a)
    pair = pc.add(pc.multiply(flat[1].take(b), len(first.tokens)), flat[0].take(a))
    counted = pa.table({"doc": doc, "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by([("doc", "ascending"), ("pair", "ascending")])

    def tally(docs) -> np.ndarray:
        return np.bincount(np.asarray(docs), minlength=len(kept))

    pairs_upto = np.concatenate([[0], tally(counted["doc"]).cumsum()]).astype(np.int32)
    last_a, last_b = ends["a"].to_numpy(), ends["b"].to_numpy()
    values = {
        "n_a": np.diff(lists[0].offsets), "n_b": np.diff(lists[1].offsets),
        "n_groups": tally(owner.take(ends["a"].combine_chunks())), "n_links": tally(doc),
        "token_groups": write_groups(flat, last_a, last_b, sum(ids.offsets.to_numpy() for ids in lists)),
        "pairs": pa.ListArray.from_arrays(pairs_upto, counted["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(pairs_upto, counted["count_all"].combine_chunks().cast(pa.int32())),
    }
    # Texts without tokens get what an empty text has.
    row = np.full(len(texts), -1)
    row[kept] = np.arange(len(kept))
    where = pa.array(row, mask=row < 0)
    empty = {"token_groups": "", "pairs": pa.scalar([], pa.list_(pa.int64())), "times": pa.scalar([], pa.list_(pa.int32()))}
    return pa.table({
        name: pc.coalesce((v if isinstance(v, pa.Array) else pa.array(v, pa.int64())).take(where), empty.get(name, 0)) for name, v in values.items()
    })


def write_groups(flat: list[pa.Array], last_a: np.ndarray, last_b: np.ndarray, upto: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each document. ``last_a`` and ``last_b`` are the
    last tokens of each group, ``upto`` the tokens before each document."""
    groups = np.arange(len(last_a))
    size = 1 + max((pc.max(ids).as_py() or 0 for ids in flat), default=0)
    size = 1 << int(size).bit_length()
    order = np.empty(len(flat[0]) + len(flat[1]), np.int64)
    # A token comes after those of its side and after the other side's groups
    # that are written before it.
    group_a = np.repeat(groups, np.diff(last_a, prepend=-1))
    group_b = np.repeat(groups, np.diff(last_b, prepend=-1))
    code_a, code_b = flat[0].to_numpy().copy(), flat[1].to_numpy().copy()
    code_a[last_a] += size
    code_b[last_b] += 2 * size
    order[np.arange(len(code_a)) + np.concatenate([[-1], last_b])[group_a] + 1] = code_a
    order[np.arange(len(code_b)) + last_a[group_b] + 1] = code_b
    text = written_ids(size).take(pa.array(order))
    if not len(text):
        return pa.array([""] * (len(upto) - 1), pa.string())
    ends = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1]
    data = memoryview(text.buffers()[2])
    return pa.array([bytes(data[a : b - 1]).decode() for a, b in zip(ends[upto[:-1]], ends[upto[1:]])], pa.string())


def stretches(texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
    """Runs of texts to align at a time: start, end and characters."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= ALIGNED or i == len(texts) - 1:
            yield start, i + 1, size
            start, size = i + 1, 0


def align_tokens(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, but with how two tokenizers' tokens align.

    ``first`` and ``second`` are paths of tokenizer files that all executors
    have: byte-level BPE as ``.json``, or a sentencepiece model. Texts are
    encoded behind one space, without special tokens. ``n_a`` and ``n_b`` count
    the tokens. Where tokens of both end at the same byte, a group ends;
    ``n_groups`` counts them and ``token_groups`` lists their ids, as in
    ``a1,a2|b1;a3|b2,b3``. Two tokens that share bytes are linked: ``n_links``
    counts the links, ``pairs`` has each linked pair of ids once, as the second
    id times the first vocabulary's size plus the first id, and ``times`` its
    links in the document. ``block`` numbers stretches of the documents.

    A text that is null or empty, or that a tokenizer doesn't give back as it
    was, has no tokens: zeros, an empty string and empty lists. Equal rows each
    get their result, and an empty table gives an empty one. Texts have any
    length. Columns with the new names are replaced.
    """
    new = "n_a long, n_b long, n_groups long, n_links long, token_groups string, pairs array<long>, times array<int>, block long"
    names = [part.split()[0] for part in new.split(", ")]
    others = [c for c in docs.columns if c.lower() not in names and c != text]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = load_vocabulary(first), load_vocabulary(second)
        block, done = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch["_text"].to_pylist()
            for start, end, size in stretches(texts):
                aligned = align_texts(texts[start:end], *vocabularies)
                rows = pa.table(batch.slice(start, end - start)).drop_columns(["_text"])
                for name in aligned.column_names:
                    rows = rows.append_column(name, aligned[name])
                yield from rows.append_column("block", pa.array(np.full(end - start, block + done // BLOCK))).combine_chunks().to_batches()
                done += size

    kept = docs.select(*others, F.col(text).cast("string").alias("_text"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*others).schema.fields)
    return kept.mapInArrow(align, fields + new)


def count_links(aligned: DataFrame, first: str) -> DataFrame:
    """What :func:`align_tokens` returned, without ``pairs``, ``times`` and
    ``block``, but with its links judged by the whole corpus.

    A pair's count is the number of links that it has in all documents.
    ``n_best`` counts the document's links whose pair no other pair with the
    same second id exceeds, and ``count_sum`` adds up the counts of its links.
    Blocks send each pair once, so that a frequent pair has one row a block.
    ``first`` is the path of the first tokenizer.
    """
    size = len(load_vocabulary(first).tokens)

    def add_up(rows: pa.Table) -> pa.Table:
        links = pa.table({"pair": pc.list_flatten(rows["pairs"]), "n": pc.list_flatten(rows["times"]).cast(pa.int64())})
        sums = links.group_by("pair", use_threads=False).aggregate([("n", "sum")])
        return pa.table({"block": pa.array(np.full(len(sums), rows["block"][0].as_py())), "pair": sums["pair"], "n": sums["n_sum"]})

    counts = aligned.groupBy("block").applyInArrow(add_up, "block long, pair long, n long")
    totals = counts.groupBy("pair").agg(F.sum("n").alias("total"))
    # A second id has at most one pair for each first id.
    highest = F.max("total").over(Window.partitionBy(F.floor(F.col("pair") / size)))
    totals = totals.withColumn("best", (F.col("total") == highest).cast("long"))
    answers = counts.select("block", "pair").join(totals, "pair")
    left = [f for f in aligned.schema.fields if f.name not in ("pairs", "times", "block")]

    def judge(rows: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = rows["pairs"].combine_chunks()
        at = pc.index_in(pc.list_flatten(pairs), answers["pair"].combine_chunks())
        times = pc.list_flatten(rows["times"]).to_numpy().astype(np.int64)
        upto = np.concatenate([[0], pc.list_value_length(pairs).to_numpy().cumsum()])
        out = rows.select([f.name for f in left])
        for name, column in (("n_best", "best"), ("count_sum", "total")):
            sums = np.concatenate([[0], (answers[column].take(at).to_numpy() * times).cumsum()])
            out = out.append_column(name, pa.array(np.diff(sums[upto]), pa.int64()))
        return out

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in left)
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(judge, fields + "n_best long, count_sum long")
