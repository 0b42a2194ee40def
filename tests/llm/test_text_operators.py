"""Packing, benchmark passages, line rules, page text and the trained scorers."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carryover.llm import benchmark_overlap, language_profiles, page_text, queries, sequence_packing
from carryover.llm.columns import drawn

WORD = r"[^\x20\x09-\x0D]+"


def test_cuts_have_the_least_cost():
    rng = np.random.default_rng(3)
    for _ in range(50):
        places = np.cumsum(rng.integers(1, 6, 12))
        penalties = rng.integers(0, 4, 12).astype(float)
        best = {0: 0.0}
        for place, penalty in zip(places.tolist(), penalties):
            best[place] = min(c + 8 - (place - p) + penalty for p, c in best.items() if place - p <= 8)
        cuts = sequence_packing.choose_cuts(places, penalties, 8)
        cost = sum(8 - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(penalties[places.tolist().index(c)] for c in cuts)
        assert cuts[-1] == places[-1] and cost == pytest.approx(best[places[-1]])


def hits(text: str | None, items: list[tuple[str, str | None]]) -> tuple[int, int, list[str]]:
    def words(t):
        t = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item_id)
    return len(own), len(hit), sorted(found)


def test_windows_of_a_large_benchmark():
    # Made-up items with 80,000 different words in all, and one passage that three of them share.
    rng = random.Random(5)
    shared = " ".join(f"common{i}" for i in range(12))
    items = [(str(k), " ".join(f"w{k * 400 + i}" for i in range(400))) for k in range(200)]
    items[3:6] = [(item_id, f"{text} {shared}") for item_id, text in items[3:6]]
    passages = benchmark_overlap.build_automaton([(item_id, text.encode()) for item_id, text in items])
    for item_id, text in rng.sample(items[6:], 20):
        words = text.split()
        start = rng.randrange(380)
        for n in (9, 10, 17):
            found = benchmark_overlap.scan(" ".join(["new", *words[start:start + n], "new"]).encode(), passages)
            assert found == (n + 2, [(1, n)] if n > 9 else [], {item_id} if n > 9 else set())
    assert benchmark_overlap.scan(shared.encode(), passages) == (12, [(0, 11)], {"3", "4", "5"})


def test_hit_offsets_point_into_the_original():
    assert benchmark_overlap.hit_offsets("É, Two--three.", [(1, 2)]) == [(3, 13)]


def test_main_text_of_pages():
    marked = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
              "<!-- x --><article><h1>Head &amp; tail</h1><p>First <b>bold</b>\n text.<br><p>Second one</p>"
              "<div class=\"ad\">Buy now</div><p>Third paragraph is here.</p></article>"
              "<section id='comments'><p>I disagree with all of this very much.</p></section><footer>&copy; me</footer>")
    weights = page_text.learn([marked])
    wanted = "Head & tail\n\nFirst bold text.\n\nSecond one\n\nThird paragraph is here."
    assert page_text.extract(marked, weights) == wanted
    assert page_text.extract(marked.replace("article", "div"), weights) == wanted
    for page in ("", "<p", "<!-- never closed", "<script>x", "<a b='>"):
        assert page_text.extract(page, weights) == ""
    assert page_text.extract("just words &lt;here", {}) == "just words <here"


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><p>One two three.</p></div>",
    "<div class='content-sidebar-wrap'><p>One two three.</p><div class='sidebar'>Latest news</div></div>",
    "<div class='sidebar right'><main><p>One two three.</p></main>Latest news</div>",
    "<div id='share'><article><p>One two three.</p><div class='ad'>Buy</div></article></div>",
    "<html><head><meta charset='utf-8'><title>T</title><body><p>One two three.</p>",
    "<p>One two three.</p><div id='comments'><article class='comment'><p>I disagree.</p></article></div>",
])
def test_main_text_inside_layout_elements(page):
    assert page_text.extract(page, {}) == "One two three."


@pytest.mark.parametrize("element", ["article", "div"])
def test_long_advert_does_not_part_the_text(element):
    links = "<li><a href='/'>Buy this very good thing now</a></li>" * 50
    page = f"<{element}><p>One two three four.</p><div class='ad'><ul>{links}</ul></div><p>Five six seven eight.</p></{element}>"
    assert page_text.extract(page, {}) == "One two three four.\n\nFive six seven eight."


MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul>"


@pytest.mark.parametrize("weights", [{}, {"word": 0.4, "ul": -6.0, "/ul": -6.0, "li": -6.0, "/li": -6.0, "a": -6.0, "/a": -6.0}])
@pytest.mark.parametrize("page", [
    "<nav>Home</nav><article>{}</article><footer>Us</footer>",
    "<body><div><div>" + MENU + "</div><div class='text'>{}</div></div></body>",
    "<body>" + MENU + "{}" + MENU + "</body>",
])
def test_lists_and_short_paragraphs_at_the_edges_stay(page, weights):
    text = ("<ul><li>Flour</li><li>Sugar</li></ul><p>Stir them in a large bowl until all is smooth.</p>"
            "<ul><li>Salt</li></ul><p>Enjoy!</p>")
    assert page_text.extract(page.format(text), weights) == (
        "Flour\n\nSugar\n\nStir them in a large bowl until all is smooth.\n\nSalt\n\nEnjoy!")


@pytest.mark.parametrize("advert", [
    "<p class='ad'>Buy <b>now</b>", "<p class=ad>Buy <span>this</span> now</p>", "<span class='ad'>Buy <span>this</span> now</span>"])
def test_adverts_in_paragraphs_are_left_out(advert):
    page = f"<article><p>One two three four.</p>{advert}<p>Five six seven eight.</p></article>"
    assert page_text.extract(page, {}) == "One two three four.\n\nFive six seven eight."


def test_the_scan_finds_the_best_of_all_runs():
    rng = random.Random(3)
    weights = {"word": 1.0, "i": -2.0, "b": -5.0}
    for _ in range(200):
        parts = [rng.choice(["<i>", "<b>", "a ", "b c "]) for _ in range(rng.randrange(1, 12))]
        found = list(page_text.tokens("".join(parts)))
        sums = {(i, j): sum(t[1] * weights[t[0]] for t in found[i:j])
                for i in range(len(found)) for j in range(i + 1, len(found) + 1)}
        start, end = page_text.best_run(found, weights)
        assert sums.get((start, end), 0) == max(0, *sums.values())


def test_letters_that_change_in_lower_case_get_the_tokenizers_ids():
    encoder = sequence_packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    for text in ("TARİHİ. İstanbul, İ!", "½ ② ÉTÉ."):
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_signs_are_no_letters():
    assert len(language_profiles.runs("½ ² ①")) == 0 and len(language_profiles.runs("½ a")) > 0


def test_a_sample_of_very_many_rows_is_not_empty(spark):
    keys = spark.range(1 << 20)
    for share in (1.0, 0.01, 40 / (1 << 20)):
        assert abs(keys.where(drawn(F.col("id"), share)).count() - share * (1 << 20)) <= 6 * (share * (1 << 20)) ** 0.5 * (share < 1)
    # Of a hundred billion texts, too: the limit lies above the smallest hash by the wanted share.
    assert str(int(8_000 / 10 ** 11 * 2 ** 64) - 2 ** 63 - 1) in str(drawn(F.col("id"), 8_000 / 10 ** 11))


def test_word_parts_are_forgotten_before_whole_words():
    encoder = sequence_packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    text = "alpha beta gamma delta"
    ids = encoder.encode(f"{text} {text}").tolist()
    assert len(encoder.words.parts) > 3
    encoder.words.trim(12)
    assert not encoder.words.parts and encoder.words
    assert encoder.encode(f"{text} {text}").tolist() == ids
