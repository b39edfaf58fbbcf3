"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds the places where personal data can
be: at-signs, plus signs, digits, url schemes and the words that announce an
identifier. A small parser for each kind of anchor then reads the text around
it, finds where the address or number begins and ends, and checks it. What lies
between the anchors is never looked at again, so the work follows the length of
a text, whatever is in it.
"""

from __future__ import annotations

import re
import string
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import with_columns

# Found by form alone, and then those that need their context.
FORMS = ("email", "ip", "card", "phone")
KINDS = (*FORMS, "login", "account")

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]++")
# A user, perhaps a password, and the host they belong to.
LOGIN = re.compile(r"[^\s/?#@:]++(?::[^\s/?#@]*+)?@[A-Za-z0-9.-]++")
# What may stand between a cue and its identifier.
LINK = re.compile(r"""(?: ?(?i:number|no|nr)\b\.?)? ?[:=#]? ?["']?""")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
SOCIAL = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9])")
NUMBER = re.compile(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,17}(?![A-Za-z0-9])")

# The words that announce an identifier, and the form it has.
CUES = {"iban": "iban", "ssn": "social", "social security": "social", "passport": "number", "account": "number", "konto": "number", "kontonummer": "number"}


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """Where the longest valid IBAN at ``start`` ends."""
    m = IBAN.match(text, start)
    end = m.end() if m else start
    while end - start >= 15:
        plain = text[start:end].replace(" ", "")
        if text[end - 1] != " " and len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
        end -= 1
    return None


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for c in string.digits:
        found.add_word(c, ("digit", 1))
    for word, kind in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(word, (kind, len(word)))
    for cue, kind in CUES.items():
        for form in (cue, cue.capitalize(), cue.title(), cue.upper()):
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data, kinds as in ``KINDS``. Matches
    of one kind don't overlap; of two that would, the left one holds."""
    found: list[tuple[int, int, int]] = []
    last_at = mail_free = ip_free = card_free = 0
    for last, (anchor, size) in anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= ip_free:
                m = IP.match(text, at)
                if m and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                    found.append((1, at, m.end()))
                ip_free = m.end() if m else DIGITS.match(text, at).end()
            if at >= card_free:
                m = CARD.match(text, at)
                if m:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        found.append((2, at, m.end()))
                card_free = m.end() if m else at + 1
        elif anchor == "at":
            # A local part holds no at-sign, so it begins after the last one.
            before = text[max(mail_free, last_at) : at]
            start = at - len(before) + len(before.rstrip(LOCAL_PART))
            m = DOMAIN.match(text, at + 1) if start < at else None
            if m:
                found.append((0, start, m.end()))
                mail_free = m.end()
            last_at = at + 1
        elif anchor == "plus":
            m = PHONE.match(text, at)
            number = m[0].rstrip(" ().-") if m else ""
            if len(number) > 3 and 9 <= sum(c in string.digits for c in number) <= 15:
                found.append((3, at, at + len(number)))
        elif anchor == "scheme":
            m = LOGIN.match(text, last + 1)
            if m:
                found.append((4, m.start(), m.end()))
        else:
            start = LINK.match(text, last + 1).end()
            if anchor == "iban":
                end = iban_end(text, start)
            else:
                m = (SOCIAL if anchor == "social" else NUMBER).match(text, start)
                end = m.end() if m else None
            if end:
                found.append((5, start, end))
    return sorted(set(found))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of each text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what its form alone
    gives away: e-mail addresses, IP addresses, card numbers with a right check
    digit and international phone numbers. ``base_spans`` lists these as
    ``kind:start:end``, by kind and start, in code points with the end
    exclusive. ``spans`` lists them and what needs its context: logins in urls,
    and bank accounts, social security and passport numbers after a word that
    announces them.

    A null text is empty, and an empty text has no spans. Texts are searched
    whole, whatever their length. Equal rows each get their result, an empty
    table gives an empty result, and columns with the new names are replaced.
    """
    counts = [f"n_{k}" for k in FORMS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_spans string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            spans = personal_spans(t) if t else []
            named = [f"{KINDS[k]}:{a}:{b}" for k, a, b in spans]
            base = [k for k, _, _ in spans if k < len(FORMS)]
            out.append((*[base.count(k) for k in range(len(FORMS))], ",".join(named[: len(base)]), ",".join(named)))
        return pd.DataFrame(out, columns=[*counts, "base_spans", "spans"])

    found = docs.select(F.struct("*").alias("row"), scan(F.col(text).cast("string")).alias("found"))
    return with_columns("row", found, {c: F.col(f"found.{c}") for c in [*counts, "base_spans", "spans"]})
