"""Collocations, spelling variants and source mixes against plain versions on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carryover.llm import collocations, source_mix, spelling_variants


# ------------------------------------------------------------------ collocations
def plain_collocations(rows, top, least):
    """All phrases counted one by one."""
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for size in range(1, min(5, len(words) - i) + 1):
                    found[lang or "und"][tuple(words[i:i + size])] += 1
    result = []
    for lang, f in found.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in kept.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


# ------------------------------------------------------------- spelling variants
def is_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(n: dict) -> dict:
    result, forms = {}, {}
    for word in n:
        near = [w for w in n if is_one_edit(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        forms[word] = best if best is not None and n[best] >= 10 * n[word] else None
        result[word] = len(near)
    for word in n:
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (forms[word], root, n[word], result[word], n.get(forms[word]))
    return result


@pytest.mark.parametrize("cell_words", [40, 10_000])
def test_spelling_variants_equal_all_pairs(spark, cell_words, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SAMPLE_WORDS", 200)
    rng = random.Random(4)
    n = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdeéÿ", k=rng.randrange(7, 11)))
        n[word] = rng.randrange(500, 5000)
        for _ in range(8):
            at, letter = rng.randrange(len(word)), rng.choice("abcdeé")
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
            n.setdefault(word, rng.choice([2, 3, 40, 400]))
    n |= {"a" * 5000: 300, "a" * 4999 + "b": 3, "a" * 5001: 2, "": 4, "z": 60}
    got = spelling_variants.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n bigint"), cell_words=cell_words)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_variants(n)


# -------------------------------------------------------------------- source mix
def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_each_source_meets_its_target(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a"] * 9 + ["b", "c", "\U0001f600", "￮", None]), "w " * int(rng.paretovariate(1.1) * 20 % 4000))
            for i in range(3000)] + [(None, "a", None), (1, "a", "w"), (1, "a", "w"), (5, "empty", "")]
    table = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, source string, text string, size int")
    sizes, longest = Counter(), Counter()
    for _, source, text in rows:
        words = len((text or "").split())
        sizes[source] += words
        longest[source] = max(longest[source], words)
    target = plain_targets(sizes)
    for prior in (None, F.lit(0.2) + F.pmod(F.xxhash64("doc_id"), F.lit(100)) / 50):
        got = source_mix.mix_sources(table, prior).collect()
        assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
        taken = Counter()
        for r in got:
            taken[r.source] += r.size * r.copies
            assert r.source_size == sizes[r.source] and math.isclose(r.target, target[r.source], abs_tol=1e-6)
        groups = math.ceil(len(rows) / source_mix.GROUP_DOCUMENTS)
        assert all(abs(taken[s] - target[s]) <= groups * longest[s] + 1e-3 for s in sizes)
        again = source_mix.mix_sources(table.repartition(3), prior).collect()
        assert sorted(map(str, got)) == sorted(map(str, again))
    assert source_mix.mix_sources(table.limit(0)).count() == 0
