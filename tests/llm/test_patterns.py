"""Personal data, secrets and line counts against plain Python searches over the same texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from carryover.llm import disclosure, queries


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def search(text: str | None, rules: dict, by_start: bool) -> tuple[list[int], str]:
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, test)) in enumerate(rules.items())
             for m in re.finditer(pattern, text or "") if test(m)]
    found.sort(key=lambda s: (s[0], s[1]) if by_start else (s[1], s[0]))
    listing = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
    return [sum(f[2] == kind for f in found) for kind in rules], hashlib.sha256(listing.encode()).hexdigest()


def compare(query, folder, spark, texts, rules, by_start):
    rows = query(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts, digest = search(texts[row.doc_id], rules, by_start)
        assert [row[f"n_{kind}"] for kind in rules] == counts, row
        assert row.base_sha256 == digest, row


def test_a_very_long_run_of_digits_and_columns_of_any_name(spark):
    # Made-up digits and an address that belong to nobody.
    rows = spark.createDataFrame([(1, "1 " * 100_000 + "jo@example.com", "own", [2])], "doc_id int, text string, email string, pattern array<int>")
    kept = disclosure.sanitised(rows).first()
    assert kept.text.endswith("[EMAIL]") and (kept.email, kept.pattern) == ("own", [2])
