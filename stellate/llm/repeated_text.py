"""Removing passages that an earlier document has, byte for byte.

A passage is repeated if some string of ``least`` bytes in it also starts in a
document with a smaller id. The strings of all documents are the suffixes of
the corpus cut to ``least`` bytes; sorted digit by digit, most significant
first, those that stay together are equal. A suffix that is alone after a digit
can't repeat and drops out, so that little is left after the first.

The first digit is taken so that it costs little. Every string of ``least``
bytes has an anchor, the 16 bytes in it with the lowest hash. Equal strings have
equal anchors at equal places, and neighbouring strings share theirs. So only
the hashes of anchors are exchanged at first, about one for 18 bytes. Strings
around anchors that two documents share go on, as one context for each anchor,
and are sorted by their bytes.

Documents travel in packed blocks, and hold together by the hash of their id
and text. What one block shows to be repeated is settled there, so that a
passage with very many copies is exchanged once for each block.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 16
PIECE = 1 << 18
BLOCK_BYTES = 16 << 20
LAST = np.iinfo(np.int64).max


def pack(**arrays) -> bytes:
    """Arrays in little space: like bytes of numbers lie together."""
    flat = {}
    for name, a in arrays.items():
        if isinstance(a, np.ndarray) and a.ndim == 1 and a.itemsize > 1:
            flat[name] = (a.dtype.str, np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T).tobytes())
        else:
            flat[name] = a
    return zstandard.compress(pickle.dumps(flat, protocol=5), 1)


def unpack(blob: bytes) -> dict:
    out = pickle.loads(zstandard.decompress(blob))
    for name, a in out.items():
        if isinstance(a, tuple):
            kind = np.dtype(a[0])
            out[name] = np.ascontiguousarray(np.frombuffer(a[1], np.uint8).reshape(kind.itemsize, -1).T).reshape(-1).view(kind)
    return out


def _mixed(x: np.ndarray, factor: int) -> np.ndarray:
    x = x * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def anchors(data: np.ndarray, starts: np.ndarray, least: int) -> dict[str, np.ndarray]:
    """The anchors of the strings of ``least`` bytes in the texts that begin at
    ``starts`` in ``data``: their hash, place, and the first and last string
    that they are the anchor of. ``data`` has at most 2**20 bytes."""
    n = len(data) - least + 1
    ends = np.r_[starts[1:], len(data)]
    # Strings that run over the end of a text are none.
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    long = ends - starts >= least
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - least + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(at):
        return {"hash": np.empty(0, np.uint64), **{c: np.empty(0, np.int64) for c in ("place", "first", "last")}}
    h = _mixed(data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15)
    for size in (1, 2, 4, 8):
        h = _mixed(h[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + h[size:], 0x9E3779B97F4A7C15)
    place = np.uint64((1 << 20) - 1)
    low = (h & ~place) | np.arange(len(h), dtype=np.uint64)
    width, have = least - SEED + 1, 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    if have < width:
        low = np.minimum(low[:n], low[width - have : width - have + n])
    anchor = (low[at] & place).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)])
    last = at[np.r_[new[1:], len(at)] - 1]
    return {"hash": h[anchor[new]], "place": anchor[new], "first": at[new], "last": last}


def all_anchors(texts: list[bytes], least: int) -> dict[str, np.ndarray]:
    """Anchors of many texts, with ``text``, the index of each one's text, and
    places in that text. Long texts are taken in overlapping pieces."""
    found: list[dict] = []
    held: list[tuple[int, int, bytes]] = []

    def settle() -> None:
        size = np.array([len(p) for _, _, p in held])
        starts = np.cumsum(size) - size
        a = anchors(np.frombuffer(b"".join(p for _, _, p in held), dtype=np.uint8), starts, least)
        k = np.searchsorted(starts, a["first"], side="right") - 1
        shift = np.array([offset for _, offset, _ in held])[k] - starts[k]
        found.append({"hash": a["hash"], "text": np.array([i for i, _, _ in held])[k], **{c: a[c] + shift for c in ("place", "first", "last")}})
        held.clear()

    total = 0
    for i, text in enumerate(texts):
        if len(text) < least:
            continue
        for offset in range(0, len(text) - least + 1, PIECE):
            piece = text[offset : offset + PIECE + least - 1]
            held.append((i, offset, piece))
            total += len(piece)
            if total >= PIECE:
                settle()
                total = 0
    if held:
        settle()
    if not found:
        return {"hash": np.empty(0, np.uint64), **{c: np.empty(0, np.int64) for c in ("text", "place", "first", "last")}}
    return {c: np.concatenate([f[c] for f in found]) for c in found[0]}


def _runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal keys begin, and each element's run."""
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]] if len(sorted_keys) else np.empty(0, dtype=bool)
    return np.flatnonzero(new), np.cumsum(new) - 1


def _dealt(to: np.ndarray, **columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The columns' rows packed for each receiver."""
    order = np.argsort(to, kind="stable")
    starts, _ = _runs(to[order])
    for a, b in zip(starts, np.r_[starts[1:], len(order)]):
        yield int(to[order[a]]), pack(**{c: v[order[a:b]] for c, v in columns.items()})


def _frame(rows: list[tuple[int, bytes]]) -> pd.DataFrame:
    return pd.DataFrame({"to": np.array([r[0] for r in rows], dtype=np.int32), "data": pd.Series([r[1] for r in rows], dtype=object)})


def equal_strings(data: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices into ``at`` of the strings of ``least`` bytes that occur twice or
    more, sorted by group, and their groups' numbers."""
    # Eight bytes from any place are one digit; the last may overlap.
    digit = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))
    active, group = np.arange(len(at)), np.zeros(len(at), dtype=np.int64)
    for offset in [*range(0, least - 8, 8), least - 8]:
        key = digit[at[active] + offset].astype(np.uint64)
        order = np.lexsort((key, group)) if offset else np.argsort(key, kind="stable")
        active, group, key = active[order], group[order], key[order]
        group = np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (group[1:] != group[:-1])]) if len(key) else group
        many = np.bincount(group)[group] > 1 if len(group) else np.empty(0, dtype=bool)
        active, group = active[many], group[many]
    return active, group


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = 50) -> DataFrame:
    """(``key``, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    Each byte of the text, taken as UTF-8, is removed if it lies in a string of
    ``least`` bytes that also starts in a document with a smaller key, whether
    or not that one keeps it. ``n_spans`` counts the maximal removed runs, and
    ``kept`` is the rest as binary; a cut may fall inside a character.

    Texts are whole and any length; null is empty. Documents of one key don't
    count for each other; a null key comes after all others. An empty table
    gives an empty result, and other columns are ignored. ``least`` is at least
    24.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    ).withColumn("row", F.xxhash64("id", "text"))
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(16, -(-size // BLOCK_BYTES))
    context = 2 * least - SEED

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = [], 0
        for f in frames:
            start = 0
            for end in range(1, len(f) + 1):
                total += len(f["text"].iat[end - 1])
                if total >= BLOCK_BYTES:
                    yield pd.concat([*held, f.iloc[start:end]])
                    held, total, start = [], 0, end
            held.append(f.iloc[start:])
        if total or any(len(h) for h in held):
            yield pd.concat(held)

    def home(row: np.ndarray) -> np.ndarray:
        return (row.astype(np.uint32) % np.uint32(blocks)).astype(np.int64)

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in batches(frames):
            row = f["row"].to_numpy()
            out = []
            for to, part in f.groupby(home(row)):
                texts = part["text"].tolist()
                ids = np.array([LAST if pd.isna(i) else int(i) for i in part["id"]], dtype=np.int64)
                null = part["id"].isna().to_numpy()
                out.append((to, pack(id=ids, null=null, row=part["row"].to_numpy(), size=np.array([len(t) for t in texts]), text=b"".join(texts))))
            yield _frame(out)

    def texts_of(blobs: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        parts = [unpack(b) for b in blobs]
        texts = []
        for p in parts:
            end = np.cumsum(p["size"])
            texts += [p["text"][a:b] for a, b in zip((end - p["size"]).tolist(), end.tolist())]
        return *[np.concatenate([p[c] for p in parts]) for c in ("id", "null", "row")], texts

    # The first digit. Receivers from ``blocks`` on get what is settled already.
    # Parts of hashes do here: a chance match only sends a context in vain.
    def first_digit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in batches(frames):
            row = f["row"].to_numpy().astype(np.uint32)
            a = all_anchors(f["text"].tolist(), least)
            order = np.argsort(a["hash"], kind="stable")
            h, t, place = a["hash"][order], a["text"][order], a["place"][order].astype(np.uint32)
            if not len(h):
                continue
            start, run = _runs(h)
            shared = (np.minimum.reduceat(t, start) != np.maximum.reduceat(t, start))[run]
            one = ~shared
            one[start] = True
            to = (h[one] % np.uint64(blocks)).astype(np.int64)
            yield _frame([
                *_dealt(to, hash=h[one] >> np.uint64(28), row=row[t[one]], place=np.where(shared[one], np.uint32(0xFFFFFFFF), place[one])),
                *((to + blocks, data) for to, data in _dealt(home(row[t[shared]]), row=row[t[shared]], place=place[shared])),
            ])

    def meet(f: pd.DataFrame) -> pd.DataFrame:
        if f["to"].iat[0] >= blocks:
            return f.assign(to=f["to"] - blocks)
        parts = [unpack(b) for b in f["data"]]
        h, row, place = (np.concatenate([p[c] for p in parts]) for c in ("hash", "row", "place"))
        source = np.repeat(np.arange(len(parts)), [len(p["hash"]) for p in parts])
        order = np.argsort(h, kind="stable")
        start, run = _runs(h[order])
        source = source[order]
        shared = (np.minimum.reduceat(source, start) != np.maximum.reduceat(source, start))[run]
        back = order[shared & (place[order] != 0xFFFFFFFF)]
        return _frame(list(_dealt(home(row[back]), row=row[back], place=place[back])))

    def place_of(row: np.ndarray, place: np.ndarray) -> np.ndarray:
        return row.astype(np.uint32).astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)

    # The other digits, over the contexts of shared anchors.
    def contexts(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return _frame([])
        ids, _, row, texts = texts_of(left["data"])
        parts = [unpack(b) for b in right["data"]]
        wanted = np.unique(np.concatenate([place_of(p["row"], p["place"]) for p in parts]))
        a = all_anchors(texts, least)
        hit = np.isin(place_of(row[a["text"]], a["place"]), wanted)
        a = {c: v[hit] for c, v in a.items()}
        if not hit.any():
            return _frame([])
        begin = np.cumsum([0, *map(len, texts)])[a["text"]]
        size = a["last"] + least - a["first"]
        data = np.frombuffer(b"".join(texts) + bytes(context), dtype=np.uint8)
        # A context and its length, filled up with zeros.
        around = np.zeros((len(size), context + 1), dtype=np.uint8)
        for i in range(0, len(size), PIECE):
            part = slice(i, i + PIECE)
            column = np.arange(context)
            around[part, :-1] = np.where(column < size[part, None], data[(begin + a["first"])[part, None] + column], 0)
        around[:, -1] = size
        line = around.view(f"V{context + 1}").reshape(-1)
        _, lead, same = np.unique(line, return_index=True, return_inverse=True)
        doc = ids[a["text"]]
        smallest = np.full(len(lead), LAST)
        np.minimum.at(smallest, same, doc)
        settled = doc > smallest[same]
        rest = np.flatnonzero(~settled)
        out = [(to + blocks, d) for to, d in spans_for(row[a["text"]][settled], a["first"][settled], a["last"][settled] + least)]
        to = (a["hash"][rest] % np.uint64(blocks)).astype(np.int64)
        order = np.lexsort((same[rest], to))
        rest, to = rest[order], to[order]
        starts, _ = _runs(to)
        for x, y in zip(starts, np.r_[starts[1:], len(to)]):
            member = rest[x:y]
            new, run = _runs(same[member])
            out.append((int(to[x]), pack(
                around=around[lead[same[member[new]]]].tobytes(), hash=a["hash"][member[new]], doc=doc[member[new]], which=run.astype(np.uint32),
                row=row[a["text"][member]], first=a["first"][member].astype(np.uint32),
            )))
        return _frame(out)

    def spans_for(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, bytes]]:
        row, start, end = merged(row, start, end)
        return _dealt(home(row), row=row, start=start.astype(np.uint32), end=end.astype(np.uint32))

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        if f["to"].iat[0] >= blocks:
            return f.assign(to=f["to"] - blocks)
        parts = [unpack(b) for b in f["data"]]
        doc = np.concatenate([p["doc"] for p in parts])
        shift = np.cumsum([0, *(len(p["doc"]) for p in parts)])
        which = np.concatenate([p["which"].astype(np.int64) + s for p, s in zip(parts, shift)])
        around = np.frombuffer(b"".join(p["around"] for p in parts), dtype=f"V{context + 1}")
        # Equal contexts are repeated whole, and one stands for them all.
        _, head, same = np.unique(around, return_index=True, return_inverse=True)
        smallest = np.full(len(head), LAST)
        np.minimum.at(smallest, same, doc)
        whole = np.flatnonzero(doc > smallest[same])
        # Only contexts that share an anchor with another can share less.
        h = np.concatenate([p["hash"] for p in parts])[head]
        _, group, members = np.unique(h, return_inverse=True, return_counts=True)
        lead = np.flatnonzero(members[group] > 1)
        data = around[head[lead]].view(np.uint8)
        count = data.reshape(-1, context + 1)[:, -1].astype(np.int64) - least + 1
        of = np.repeat(np.arange(len(lead)), count)
        offset = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        string, group = equal_strings(data, of * (context + 1) + offset, least) if len(lead) else (of, of)
        start, run = _runs(group)
        owner = smallest[lead][of[string]]
        repeated = string[owner > np.minimum.reduceat(owner, start)[run]] if len(string) else string
        # The members' whole contexts, and the parts of the contexts that stand
        # for those with the smallest document.
        length = around.view(np.uint8).reshape(-1, context + 1)[:, -1].astype(np.int64)
        x, a, b = merged(lead[of[repeated]], offset[repeated], offset[repeated] + least)
        least_docs = np.flatnonzero(doc == smallest[same])
        least_docs = least_docs[np.argsort(same[least_docs], kind="stable")]
        low, high = np.searchsorted(same[least_docs], x), np.searchsorted(same[least_docs], x, side="right")
        n = high - low
        c = np.r_[whole, least_docs[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]]
        a, b = np.r_[np.zeros(len(whole), dtype=np.int64), np.repeat(a, n)], np.r_[length[whole], np.repeat(b, n)]
        if not len(c):
            return _frame([])
        # Each member of a context has its repeats.
        by = np.argsort(which, kind="stable")
        low, high = np.searchsorted(which[by], c), np.searchsorted(which[by], c, side="right")
        n = high - low
        member = by[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        row, first = (np.concatenate([p[x] for p in parts])[member] for x in ("row", "first"))
        return _frame(list(spans_for(row, first + np.repeat(a, n), first + np.repeat(b, n))))

    def cut(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left):
            ids, null, row, texts = texts_of(left["data"])
            parts = [unpack(b) for b in right["data"]] or [{"row": np.empty(0, np.int64), "start": np.empty(0, np.int64), "end": np.empty(0, np.int64)}]
            r, a, b = merged(*[np.concatenate([p[c] for p in parts]).astype(np.int64) for c in ("row", "start", "end")])
            low, high = np.searchsorted(r, row), np.searchsorted(r, row, side="right")
            for i, text in enumerate(texts):
                starts, ends = a[low[i] : high[i]].tolist(), b[low[i] : high[i]].tolist()
                kept = b"".join(text[x:y] for x, y in zip([0, *ends], [*starts, len(text)]))
                out.append((None if null[i] else int(ids[i]), len(text), len(text) - len(kept), len(starts), kept))
        frame = pd.DataFrame(out, columns=[key, "n_bytes", "n_removed", "n_spans", "kept"])
        return frame.astype({key: "Int64"})

    blob = "to int, data binary"
    deal = lambda d: d.groupBy("to")
    packed = rows.mapInPandas(documents, blob)
    shared = deal(rows.mapInPandas(first_digit, blob)).applyInPandas(meet, blob)
    near = deal(packed).cogroup(deal(shared)).applyInPandas(contexts, blob)
    spans = deal(near).applyInPandas(compare, blob)
    return deal(packed).cogroup(deal(spans)).applyInPandas(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def merged(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs [start, end) for each key, in order."""
    order = np.lexsort((end, start, key))
    key, start, end = key[order], start[order].astype(np.int64), end[order].astype(np.int64)
    if not len(key):
        return key, start, end
    # The furthest end so far within a key: keys are lifted apart for this.
    far = int(end.max()) + 1
    lift = np.cumsum(np.r_[0, key[1:] != key[:-1]]) * far
    reach = np.maximum.accumulate(end + lift)
    new = np.flatnonzero(np.r_[True, (start + lift)[1:] > reach[:-1]])
    new = np.union1d(new, np.flatnonzero(np.r_[True, key[1:] != key[:-1]]))
    last = np.r_[new[1:], len(key)] - 1
    return key[new], start[new], reach[last] - lift[last]
