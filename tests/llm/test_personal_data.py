"""Personal data against plain pattern searches. All of it is made up."""

from __future__ import annotations

import random
import re

from stellate.llm.personal_data import personal_spans

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_search(text: str | None) -> list[str]:
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PATTERNS
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]


def by_form(text: str) -> list[str]:
    return [f"{PATTERNS[k][0]}:{a}:{b}" for k, a, b in personal_spans(text) if k < len(PATTERNS)]


def test_spans_equal_a_plain_search_on_dense_texts():
    rng = random.Random(5)
    pieces = ["@", ".", "..", "-", " ", "+", "a", "B7", "x.y", "1", "22", "255", "256", "0001", "4111 1111 1111 1111", "(", ")", "é", "\U0001f600", "://", "\n", "+49 30 1234567"]
    found = 0
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        want = plain_search(text)
        found += len(want)
        assert by_form(text) == want, text
    assert found > 5000


def test_long_runs_take_linear_time():
    long = 1_000_000
    assert by_form("x" * long + "@" + "y." * long + "z") == [f"email:0:{3 * long + 2}"]
    assert by_form("1" * long) == by_form("1." * 3 + "a" * long) == by_form("@" * long) == by_form("+1" * long) == []
    assert len(by_form("1." * long)) == long // 4


def test_what_its_context_gives_away():
    def texts(text: str) -> list[str]:
        return [text[a:b] for k, a, b in personal_spans(text) if k >= len(PATTERNS)]

    assert texts("see https://ann:pw1@db.example.org/x and https://example.org/@ann") == ["ann:pw1@db.example.org"]
    assert texts("IBAN: DE89 3704 0044 0532 0130 00 AND MORE") == ["DE89 3704 0044 0532 0130 00"]
    assert texts("iban DE88370400440532013000") == []
    assert texts("SSN 123-45-6789, SSN 666-45-6789, ssn 123-45-67891") == ["123-45-6789"]
    assert texts("Account no. 12345678 in the accounts of 20 people; passport C01234567") == ["12345678", "C01234567"]
