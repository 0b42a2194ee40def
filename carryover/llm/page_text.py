"""Main text of web pages as the best-scoring run of words and tags.

A page is read as a sequence of words and tags.  Each kind of token has a weight: how
much more often it stands inside than outside the main content of pages that mark
theirs with a single <article> or <main>.  Tags never weigh more than zero, so they
only cost.  One linear scan finds the run with the highest sum.  It is then widened to the
edges of the element that holds it, since a list or a short paragraph at either end may
cost more than it scores.  The running text in it, block by block, is the page's main text.

Words inside menus, footers, adverts, forms and the like are told by the element that
holds them.  The scan passes over such elements: they are never part of the result, and
however long they are, they do not part the text before them from the text after.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.columns import drawn


MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_CHARS = 200_000

# Comments, elements without running text, declarations and tags; an unfinished one runs to the end.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)

# Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text, and words of class, id or role that mark such an element.
ASIDES = frozenset("nav footer aside form button dialog menu label".split())
_ASIDE_NAME = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|"
    r"menu|nav\w*|breadcrumbs?|footer|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|"
    r"related|comments?|disqus|complementary|contentinfo)(?![a-z])", re.IGNORECASE)
# Names that say how a page is laid out, as in has-sidebar or comments-open, not what the element holds.
_LAYOUT_NAME = re.compile(
    r"(?<![\w-])(?:(?:has|with|without|no)[-_][\w-]+|[\w-]+[-_](?:open|closed|enabled|layout)|"
    r"content[-_]side-?bar[\w-]*|side-?bar[-_]content[\w-]*)(?![\w-])", re.IGNORECASE)
_MAIN = frozenset(("article", "main"))
# Elements that part a page into regions, and parts of a paragraph that may hold an advert or the like.
_REGIONS = frozenset("article main section div td".split())
_INLINE = frozenset("span a ins".split())
# Tags of the page's head; they neither hold nor divide text.
_METADATA = frozenset("head meta link base".split())

ASIDE_WORD, WORD = "aside", "word"
# Used for kinds that no training page shows, and when no page marks its content.
DEFAULT_WORD, DEFAULT_TAG = 1.0, -1.0


def _named_aside(attributes: str) -> bool:
    return _ASIDE_NAME.search(attributes) is not None and (
        _ASIDE_NAME.search(_LAYOUT_NAME.sub("", attributes)) is not None)


def tokens(page: str):
    """Yield (kind, n, text, is_break, in_aside, depth): runs of words with their count, and tags with an empty text.

    The depth is the number of open regions.

    An <article> or <main> holds main text whatever the elements around it are called,
    but for an <article> within another or one that is named as a comment or the like.
    """
    stack: list[tuple[str, bool]] = []
    in_aside = False
    in_main = in_article = depth = 0
    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            yield _words(page[at:match.start()], in_aside, depth)
        at = match.end()
        name = (match["name"] or "").lower()
        if not name or name in _METADATA:
            continue
        if name in BLOCKS and not match["close"]:  # ends an open paragraph
            inner = len(stack)
            while inner and stack[inner - 1][0] in _INLINE:
                inner -= 1
            if inner and stack[inner - 1][0] == "p":
                in_aside = stack[inner - 1][1]
                del stack[inner - 1:]
        yield f"{match['close']}{name}", 1, "", name in BLOCKS, in_aside, depth
        if match["close"]:
            if any(name == opened for opened, _ in stack):
                while stack:
                    opened, in_aside = stack.pop()
                    in_main -= opened in _MAIN
                    in_article -= opened == "article"
                    depth -= opened in _REGIONS
                    if opened == name:
                        break
        elif name == "p" or name in _INLINE:
            if in_aside or _named_aside(match["rest"]):
                stack.append((name, in_aside))
                in_aside = True
        elif name in BLOCKS | ASIDES and name not in VOID:
            if name == "li" and stack and stack[-1][0] == "li":
                in_aside = stack.pop()[1]
            stack.append((name, in_aside))
            if name in _MAIN:
                in_aside = in_aside and name == "article" and (in_article > 0 or _named_aside(match["rest"]))
            elif name in ASIDES or name == "header" and not in_main or (
                    name not in ("html", "body") and _named_aside(match["rest"])):
                in_aside = True
            in_main += name in _MAIN
            in_article += name == "article"
            depth += name in _REGIONS
    if at < len(page):
        yield _words(page[at:], in_aside, depth)


def _words(text: str, in_aside: bool, depth: int) -> tuple[str, int, str, bool, bool, int]:
    return ASIDE_WORD if in_aside else WORD, len(text.split()), text, False, in_aside, depth


def _link_lists(found: list[tuple]) -> set[int]:
    """Positions of the words in blocks that consist of links, as in a menu without a name."""
    inside: set[int] = set()
    block: list[int] = []
    in_link, all_links = False, True
    for i, (kind, n, _, is_break, *_) in enumerate(found):
        if is_break:
            if all_links:
                inside.update(block)
            block, all_links = [], True
        elif kind in ("a", "/a"):
            in_link = kind == "a"
        elif kind == WORD and n:
            block.append(i)
            all_links = all_links and in_link
    return inside | set(block if all_links else ())


def _widened(found: list[tuple], start: int, end: int) -> tuple[int, int]:
    """The run from ``start`` to ``end``, widened to the edges of the region that holds it.

    Outside <article> and <main> it ends before a block of links.  In a page without
    regions it also ends before the next one.
    """
    outer = min(t[5] for t in found[start:end])

    def grown(stops: set[int]) -> tuple[int, int]:
        def goes_on(i: int) -> bool:
            _, _, _, _, in_aside, depth = found[i]
            return i not in stops and (in_aside or (depth >= outer if outer else depth == 0))

        low, high = start, end
        while low > 0 and goes_on(low - 1):
            low -= 1
        while high < len(found) and goes_on(high):
            high += 1
        return low, high

    low, high = grown(set())
    return (low, high) if low and found[low - 1][0] in _MAIN else grown(_link_lists(found))


def learn(pages: list[str]) -> dict[str, float]:
    """Weights by token kind from the pages that mark their content with one <article> or <main>."""
    inside: Counter = Counter()
    outside: Counter = Counter()
    for page in pages:
        found = list(tokens(page))
        opened = [i for i, t in enumerate(found) if t[0] in _MAIN]
        closed = [i for i, t in enumerate(found) if t[0].lstrip("/") in _MAIN and t[0][0] == "/"]
        if len(opened) == len(closed) == 1 and opened[0] < closed[0]:
            for i, (kind, n, *_) in enumerate(found):
                (inside if opened[0] < i < closed[0] else outside)[kind] += n
    n_inside, n_outside = sum(inside.values()) + 1, sum(outside.values()) + 1
    weights = {}
    for kind in inside | outside:
        odds = log((inside[kind] + 0.5) / n_inside) - log((outside[kind] + 0.5) / n_outside)
        weights[kind] = odds if kind == WORD else min(0.0, odds)
    if weights.get(WORD, 0) <= 0:
        weights[WORD] = DEFAULT_WORD
    return weights


def best_run(found: list[tuple], weights: dict[str, float]) -> tuple[int, int]:
    """Start and end of the run of tokens with the highest sum of weights; empty if none is above zero."""
    best = total = 0.0
    first = start = end = 0
    for i, (kind, n, _, _, in_aside, _) in enumerate(found):
        if in_aside:
            continue
        default = DEFAULT_WORD if kind == WORD else DEFAULT_TAG
        if total <= 0:
            total, first = 0.0, i
        total += n * weights.get(kind, default)
        if total > best:
            best, start, end = total, first, i + 1
    return start, end


def extract(page: str, weights: dict[str, float]) -> str:
    """The blocks of running text in and around the best-scoring run, joined by empty lines."""
    found = list(tokens(page))
    start, end = best_run(found, weights)
    if start < end:
        start, end = _widened(found, start, end)
    blocks, current = [], []
    for kind, _, text, is_break, *_ in found[start:end]:
        if is_break:
            blocks.append("".join(current))
            current = []
        elif kind == WORD:
            current.append(html.unescape(text))
        elif kind == "br":
            current.append(" ")
    blocks.append("".join(current))
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def train(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> dict[str, float]:
    """Learn weights from about ``max_pages`` marked pages of at most ``MAX_TRAINING_CHARS``, drawn by a hash."""
    marked = pages.where(F.length("html") <= MAX_TRAINING_CHARS).where(F.col("html").rlike("(?i)<(article|main)\\b"))
    total = marked.count()
    sample = marked.where(drawn(F.col("html"), max_pages / max(1, total))).select("html")
    return learn([r.html for r in sample.orderBy("html").limit(2 * max_pages).collect()])


def main_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of each page; empty for null, for an empty page and where no text is found."""
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([extract(p, weights) if p else "" for p in column.to_pylist()], pa.string())

    return F.arrow_udf(texts, "string")(page)
