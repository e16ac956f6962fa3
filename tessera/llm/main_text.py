"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A linear classifier gives each block a cost for being
called content and one for being called boilerplate. Neighbouring blocks, more so if they are
close in the document tree, pay for different labels. The cheapest labelling is a minimum
cut between the two labels, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|[^<]+|<", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose text is never shown as text.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "math", "canvas"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that speak for content or for boilerplate.
ARTICLE = {"article", "main"}
FRAME = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "label", "fieldset"}
#: Parts of class, id and role names that mark boilerplate.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|sidebar|side|menu|nav\w*|breadcrumbs?|"
    r"footer|masthead|topbar|toolbar|comments?|commentlist|disqus|repl(?:y|ies)|responses?|share|sharing|social|related|recommended|"
    r"more-?stories|subscri\w*|newsletter|signup|login|search|popup|modal|overlay|widget|pagination|pager|tags?|complementary|contentinfo|navigation)(?=$|[\s_-]|\d)", re.I)

#: Weights of the classifier; positive speaks for content.
WEIGHTS = {"bias": -0.5, "article": 4.0, "frame": -8.0, "header": -4.0, "mark": -8.0, "links": -3.0, "long": 1.5, "sentence": 1.0}
#: Cost of different labels for neighbours without and with the same parent.
NEAR, SIBLING = 0.4, 0.8


@dataclass
class Block:
    text: str
    parent: int
    score: float
    article: int  # number of the outermost article around it, or 0


def blocks_of(page: str) -> list[Block]:
    """The blocks of text of a page in order, with their parent element and classifier score.

    An article may stand in a form or a marked box that holds the whole page. What speaks against
    the surroundings of the longest article therefore counts against no article; others pay only
    for what theirs have beyond that, as teasers in a list of related pages do.
    """
    out: list[Block] = []
    stack: list[tuple[str, int, float, int]] = [("", 0, WEIGHTS["bias"], 0)]  # name, number, score so far, outermost article
    around: dict[int, float] = {}  # what speaks against the surroundings of each article
    held: list[str] = []
    linked = number = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            score = stack[-1][2] + WEIGHTS["links"] * min(1.0, linked / len(text))
            score += WEIGHTS["long"] * min(1.0, len(text) / 200) + WEIGHTS["sentence"] * (text[-1] in ".!?…。\"”")
            out.append(Block(text, stack[-2][1] if len(stack) > 1 else 0, score, stack[-1][3]))
        held.clear()
        linked = 0

    in_link = 0
    while match := _TOKEN.match(page, at):
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            if match[0][0] != "<" or match[0] == "<":
                held.append(match[0])
                linked += len(match[0]) * bool(in_link)
            continue
        closing = match[1] == "/"
        if name == "a":
            in_link = 0 if closing else 1
        if name == "br":
            held.append(" ")
        if name in SILENT and not closing and not match[3].endswith("/"):
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in INLINE:
            continue
        close()
        if closing:
            while len(stack) > 1 and any(name == x[0] for x in stack):
                if stack.pop()[0] == name:
                    break
        elif name not in EMPTY:
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == name:
                stack.pop()
            _, _, score, inside = stack[-1]
            number += 1
            if name in ARTICLE and not inside:
                around[number] = score - WEIGHTS["bias"]
                score, inside = WEIGHTS["bias"] + WEIGHTS["article"], number
            score += WEIGHTS["frame"] * (name in FRAME) + WEIGHTS["header"] * (name == "header" and not inside)
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[3])) if match[3] else ""
            if names and name not in ("html", "body", *ARTICLE) and MARKS.search(names):
                score += WEIGHTS["mark"]
            stack.append((name, number, score, inside))
    close()
    if any(around.values()):
        sizes = dict.fromkeys(around, 0)
        for block in out:
            if block.article:
                sizes[block.article] += len(block.text)
        usual = around[max(sizes, key=sizes.get)]
        for block in out:
            if block.article:
                block.score += min(0.0, around[block.article] - usual)
    return out


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (true: content) of least total cost.

    A node labelled against the sign of its score pays the score's size; the ends of an edge
    pay its weight if their labels differ. Flow is sent from each node of positive score to
    the nearest open node of negative score until none can be reached.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    left, content = list(scores), [False] * len(scores)
    for start, supply in enumerate(scores):
        while left[start] > 0 and supply > 0 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if left[b] < 0:
                            end = b
                            break
                        queue.append(b)
            if end is None:  # what is reached from here can never be cut off
                for a in came:
                    content[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            sent = min(left[start], -left[end], *(room[a][b] for a, b in steps))
            for a, b in steps:
                room[a][b] -= sent
                room[b][a] += sent
            left[start] -= sent
            left[end] += sent
    return content


def main_text(page: str) -> str:
    """The content blocks of a page, joined by line feeds."""
    blocks = blocks_of(page)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEAR))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    return "\n".join(b.text for b, keep in zip(blocks, minimum_cut([b.score for b in blocks], edges), strict=True) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of each page; null and empty pages, and pages without any, get an empty text."""

    @F.arrow_udf("string")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([main_text(t.as_py() or "") for t in texts], pa.string())

    return pages.withColumn(into, extract(F.col(f"`{html_col}`").cast("string")))
