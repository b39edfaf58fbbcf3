"""Secrets, contamination and repetition against plain per-text versions."""

from __future__ import annotations

import pickle
import re

from stellate.llm.contamination import WindowSearch
from stellate.llm.secret_scan import scan_secrets

BASE = [
    ("assign", re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 6),
    ("access", re.compile(r"()(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"()([0-9a-f]+)"), 24),
]


def base_secrets(text: str) -> list[tuple[int, int, int, str]]:
    found = []
    for kind, (name, pattern, least) in enumerate(BASE):
        found += [(m.start(), kind, m.end(), name) for m in pattern.finditer(text) if len(m[2]) >= least]
    return sorted(found)


def test_a_key_that_its_owner_uses_or_copies_is_a_secret(spark):
    # Invented keys: one in three texts of an owner, and one in a text with copies.
    texts = [f"deploy {i} with UsedKey0123456789abcDEF" for i in range(3)] + ["run with KeptKey9876543210xyzXYZ"] * 9
    rows = [(i, t, "a" if i < 3 else "b") for i, t in enumerate(texts)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [(r["n_owned"], r["n_copied"]) for r in got] == [(1, 0)] * 12


def plain(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_search_tables_take_few_bytes_a_word():
    words = [b"w%d" % i for i in range(100_000)]
    search = WindowSearch(((str(i), words[i : i + 100]) for i in range(0, len(words), 100)), 13)
    assert len(pickle.dumps(search, 5)) < 120 * len(words)
    assert search.find([b"else", *words[150:170], b"else"]) == ([(1, 21)], {"100"})
