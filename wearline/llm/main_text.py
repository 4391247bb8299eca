"""Extract the main text of web pages by a minimum cut between content and boilerplate.

Each block of text has a cost for either label, from its elements, their class names and its links.
Neighbouring blocks, and more so blocks of one parent element, pay for different labels. The cheapest
labelling of a page is a minimum cut: source side content, sink side boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCAN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg|select|button|object)\b(?:(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z", re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|style|aria-hidden)\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
NAMES = re.compile(r"[a-z]+|[0-9]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar aside footer header masthead cookie cookies consent gdpr notice notices popup modal newsletter subscribe signup login search "
    "comment comments disqus replies respond share sharing social related recommended widget pagination pager toolbar copyright".split())
CONTENT_NAMES = frozenset("article content post entry story main body text".split())
LEFT, RIGHT = 0, 1


@dataclass
class Block:
    text: str
    parent: int
    lean: int
    linked: float


class Element(NamedTuple):
    """An open element with what its text inherits, so that no text looks further up.

    ``outer`` is the number of the nearest element that isn't inline, ``parent`` that of the next one around it.
    """

    tag: str
    outer: int
    parent: int
    lean: int
    hidden: bool
    linked: bool
    content: bool


def read_blocks(page: str) -> list[Block]:
    """Visible text blocks in page order. White space is single blanks, character references are decoded."""
    blocks: list[Block] = []
    stack = [Element("", 0, -1, 0, False, False, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, number, at = 0, 0, 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1].parent, stack[-1].lean, min(1.0, linked / len(text))))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if not stack[-1].hidden:
            parts.append(text)
            linked += len(text) if stack[-1].linked else 0

    def close(k: int) -> None:
        opened.subtract(e.tag for e in stack[k:])
        del stack[k:]

    for mark in SCAN.finditer(page):
        if mark.start() > at:
            add(page[at: mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if mark[2]:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
        elif tag not in VOID and not mark[4].endswith("/"):
            closed = {"p"} if tag in CLOSES_P else SAME.get(tag, ())
            if any(opened[c] for c in closed):
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].tag in closed:
                        close(k)
                        break
                    if stack[k].tag not in INLINE:
                        break
            number += 1
            top, value = stack[-1], lean(tag, mark[4], stack[-1].content)
            place = (top.outer, top.parent) if tag in INLINE else (number, top.outer)
            stack.append(Element(tag, *place, top.lean + value, top.hidden or value <= HIDDEN, top.linked or tag == "a",
                                 top.content or tag in CONTENT_TAGS))
            opened[tag] += 1
    if at < len(page):
        add(page[at:])
    flush()
    return blocks


HIDDEN = -1000


def lean(tag: str, attributes: str, inside: bool) -> int:
    """How strongly an element, ``inside`` an article or not, speaks for content (above 0) or boilerplate (below 0)."""
    value = 6 if tag in CONTENT_TAGS and not inside else -16 if tag in BOILERPLATE_TAGS or tag == "header" and not inside else 0
    if attributes and not attributes.isspace():
        names: set[str] = set()
        for key, given in ATTRIBUTE.findall(attributes):
            key, given = key.lower(), given.strip("\"'").lower()
            if key == "hidden" or key == "aria-hidden" and given == "true" or key == "style" and "display:none" in given.replace(" ", ""):
                return HIDDEN
            if key in ("class", "id", "role"):
                names.update(NAMES.findall(given))
        if names & BOILERPLATE_NAMES and tag not in ("html", "body", *CONTENT_TAGS):
            value -= 16
        elif names & CONTENT_NAMES:
            value += 3
    return value


def costs(block: Block) -> tuple[int, int]:
    """Cost of calling the block boilerplate, and of calling it content, in whole numbers."""
    words = block.text.count(" ") + 1
    content = 10 + 2 * min(words, 30) + 10 * max(block.lean, 0)
    boilerplate = 12 + 10 * max(-block.lean, 0) + int(60 * block.linked)
    return content, boilerplate


def minimum_cut(terminals: list[tuple[int, int]], edges: dict[tuple[int, int], int]) -> list[bool]:
    """True for nodes on the source side. ``terminals``: capacity from the source and to the sink of each node."""
    n = len(terminals)
    source, sink = n, n + 1
    room: list[dict[int, int]] = [{} for _ in range(n + 2)]
    for k, (a, b) in enumerate(terminals):
        through = min(a, b)  # flows straight through the node
        room[source][k], room[k][source] = a - through, 0
        room[k][sink], room[sink][k] = b - through, 0
    for (a, b), size in edges.items():
        room[a][b] = room[a].get(b, 0) + size
        room[b][a] = room[b].get(a, 0) + size
    while True:  # each round fills all shortest ways to the sink at once
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 0 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [k in level for k in range(n)]
        ahead = [iter(r) for r in room]
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:], strict=False))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                del path[1 + next(k for k, (x, y) in enumerate(steps) if not room[x][y]):]
                continue
            step = next((b for b in ahead[a] if room[a][b] > 0 and level.get(b) == level[a] + 1), None)
            if step is None:
                path.pop()
            else:
                path.append(step)


def main_text(page: str | None) -> str:
    """The page's content blocks, joined by line breaks; empty if there are none."""
    blocks = read_blocks(page or "")
    # Runs of siblings that lean the same way act as one node, so long articles stay small graphs.
    nodes: list[list[int]] = []
    terminals: list[tuple[int, int]] = []
    for k, block in enumerate(blocks):
        a, b = costs(block)
        if nodes:
            last = blocks[nodes[-1][-1]]
            if last.parent == block.parent and (terminals[-1][0] > terminals[-1][1]) == (a > b):
                nodes[-1].append(k)
                terminals[-1] = (terminals[-1][0] + a, terminals[-1][1] + b)
                continue
        nodes.append([k])
        terminals.append((a, b))
    edges: dict[tuple[int, int], int] = {}
    latest: dict[int, int] = {}
    for k, node in enumerate(nodes):
        parent = blocks[node[0]].parent
        if k:
            edges[k - 1, k] = 4
        if parent in latest:
            edges[latest[parent], k] = edges.get((latest[parent], k), 0) + 20
        latest[parent] = k
    content = minimum_cut(terminals, edges)
    return "\n".join(blocks[k].text for node, keep in zip(nodes, content, strict=True) if keep for k in node)


def extract_main_text(pages: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` without the column ``page`` but with its main text in ``out``.

    Null and empty pages, and pages without content, give an empty text. An input column named ``out``
    is replaced; rows stay one for one.
    """
    names = [f.name for f in pages.schema if f.name not in (page, out)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in names)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[names].assign(**{out: [main_text(p) for p in batch[page]]})

    return pages.select(*names, F.col(page)).mapInPandas(extract, f"{schema}, `{out}` string")
