"""Aligned tokens against a comparison of all token pairs."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from stellate.llm.token_alignment import  load_vocabulary

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")


def plain_alignment(text: str | None):
    """Ids of both sides with their byte ranges, by the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    if not plain_alignment.__dict__:
        plain_alignment.a = Tokenizer.from_file(BYTES)
        plain_alignment.a.encode_special_tokens = True
        plain_alignment.b = SentencePieceProcessor(model_file=PIECES)
    if not text:
        return [], []
    enc = plain_alignment.a.encode(" " + text, add_special_tokens=False)
    assert ByteLevel().decode(enc.tokens) == " " + text
    letters = {**{c: 1 for t in enc.tokens for c in t}}
    sides, at = ([], []), 0
    for i, t in zip(enc.ids, enc.tokens):
        sides[0].append((i, at, at + sum(letters[c] for c in t)))
        at = sides[0][-1][2]
    at, joined = 0, b""
    for i in plain_alignment.b.encode(text):
        p = plain_alignment.b.id_to_piece(i)
        p = bytes([int(p[3:5], 16)]) if plain_alignment.b.is_byte(i) else p.replace("▁", " ").encode()
        sides[1].append((i, at, at + len(p)))
        at, joined = at + len(p), joined + p
    return sides if joined == (" " + text).encode() else ([], [])


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    aligned = {k: plain_alignment(t) for k, t in texts.items()}
    links = {k: [(x, y) for x, s, e in a for y, u, v in b if s < v and u < e] for k, (a, b) in aligned.items()}
    counts = Counter(p for found in links.values() for p in found)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    out = {}
    for k, (a, b) in aligned.items():
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends)
        ]
        out[k] = (
            len(a), len(b), len(groups), len(links[k]), ";".join(groups),
            sum(counts[p] == best[p[1]] for p in links[k]), sum(counts[p] for p in links[k]),
        )
    return out


def test_merging_by_lowest_id_equals_the_tokenizer():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(BYTES)
    plain.encode_special_tokens = True
    ours = load_vocabulary(BYTES)
    rng = random.Random(2)
    some = [t.decode("utf-8", "ignore") for t in ours.tokens.to_pylist() if t]
    texts = ["".join(rng.choices(some, k=8)) for _ in range(20_000)]
    assert ours.encode(texts) == [e.ids for e in plain.encode_batch([" " + t for t in texts], add_special_tokens=False)]
