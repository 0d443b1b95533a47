"""The block structure of an HTML page: nodes, their features and their text.

One pass over the tags builds the tree of block elements. Inline markup only
contributes text, links and attribute tokens. Text that stands loose between
the blocks of an element is a node of its own, so that it can be judged apart.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.S
)
ATTRIBUTE = re.compile(r"""(class|id|role|data-part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BLANKS = re.compile(r"[\x20\x09-\x0D]+")
BLOCKS = set(
    "html body div section article main aside nav header footer form p ul ol li dl dt dd table thead tbody tfoot tr td th "
    "h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption address fieldset details summary hr".split()
)
# The elements that belong in a head are unseen or empty, so a head needs no end tag.
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "select", "button", "textarea", "title"}
# Up to their own end tag, these hold characters and no tags.
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "iframe", "textarea", "title")}
ALONE = {"br", "hr", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track"}
CLOSED_BY_ITSELF = {"li": {"li"}, "p": BLOCKS - {"html", "body"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Words in class, id and role attributes, by the part of a page they suggest.
HINTS = {
    "main": "article content main post entry story body text",
    "menu": "nav menu breadcrumb breadcrumbs toc tabs pagination navigation",
    "edge": "header footer masthead banner top bottom copyright contentinfo",
    "side": "sidebar side aside widget related recommended more complementary",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo",
    "notice": "cookie cookies consent notice alert popup modal gdpr",
    "reply": "comment comments reply replies discussion respond disqus",
    "form": "form search login subscribe newsletter signup share social",
}
HINT_OF = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
TAG_GROUPS = ("article main", "nav", "header", "footer", "aside", "form fieldset", "ul ol dl table", "li td dt dd", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "div section")
GROUP_OF = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags.split()}
MAIN_HINT, MAIN_GROUP = HINT_OF["main"], GROUP_OF["main"]
FEATURES = 7 + 4 + len(HINTS) + len(TAG_GROUPS) + 5


LOOSE = "#text"


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    hints: set[int] = field(default_factory=set)
    part: str = ""
    chars: int = 0
    linked: int = 0
    marks: int = 0
    tags: int = 1
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block nodes in page order, and the text blocks as (node, text)."""
    nodes, blocks, text = [Node("html", -1, 0)], [], []
    at, linked, place, unseen = 0, False, 0, None
    run = Node(LOOSE, 0, 0)  # what the text since the last block adds to its node
    opened = Counter()  # elements that began inside the unseen part

    def add(raw: str) -> None:
        text.append(raw)
        seen = len(raw) - raw.count(" ")
        run.chars += seen
        run.linked += seen * linked
        run.marks += raw.count(".") + raw.count(",")

    def flush(before_block: bool = False) -> None:
        nonlocal run
        joined = BLANKS.sub(" ", html.unescape("".join(text))).strip(" ")
        text.clear()
        if joined and (before_block or nodes[at].children):
            run.parent, run.depth = at, nodes[at].depth + 1
            nodes[at].children.append(len(nodes))
            blocks.append((len(nodes), joined))
            nodes.append(run)
        else:
            nodes[at].chars, nodes[at].linked, nodes[at].marks = (
                nodes[at].chars + run.chars, nodes[at].linked + run.linked, nodes[at].marks + run.marks
            )
            if joined:
                blocks.append((at, joined))
        run = Node(LOOSE, 0, 0)

    def is_open(name: str) -> bool:
        up = at
        while up > 0 and nodes[up].tag != name:
            up = nodes[up].parent
        return up > 0

    after = 0
    while tag := TAG.search(page, after):
        after = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if name in RAW_END and not closing and not tag[0].endswith("/>"):
            end = RAW_END[name].search(page, after)
            after = end.start() if end else len(page)
        if unseen:
            if closing and name == unseen:
                unseen, place = None, tag.end()
                continue
            if name in BLOCKS:
                opened[name] += -1 if closing else 1
            if not closing or name not in BLOCKS or opened[name] >= 0 or not is_open(name):
                continue
            unseen, place = None, tag.start()  # the element around the unclosed one ends, and so does that
        if tag.start() > place:
            add(page[place : tag.start()])
        place = tag.end()
        if not name:
            continue
        if name in UNSEEN:
            unseen = None if closing or tag[0].endswith("/>") else name
            opened.clear()
        elif name == "a":
            linked = not closing
        elif name == "br":
            text.append(" ")
        elif name not in BLOCKS:
            nodes[at].tags += 1
        elif closing:
            flush()
            up = at
            while up > 0 and nodes[up].tag != name:
                up = nodes[up].parent
            at = nodes[up].parent if up > 0 else at
        else:
            inside = name not in CLOSED_BY_ITSELF.get(nodes[at].tag, ()) and name not in ("html", "body")
            flush(before_block=inside)
            while name in CLOSED_BY_ITSELF.get(nodes[at].tag, ()):
                at = nodes[at].parent
            if name in ("html", "hr"):
                continue
            node = Node(name, at, nodes[at].depth + 1)
            for key, *values in ATTRIBUTE.findall(tag[3]):
                value = "".join(values).lower()
                if key.lower() == "data-part":
                    node.part = value
                else:
                    node.hints |= {HINT_OF[w] for w in re.split(r"[^a-z]+", value) if w in HINT_OF}
            nodes[at].children.append(len(nodes))
            nodes.append(node)
            at = len(nodes) - 1
    if unseen is None and place < len(page):
        add(page[place:])
    flush()
    return nodes, blocks


def features(nodes: list[Node]) -> list[list[float]]:
    """One row per node: subtree density, place among its siblings, attribute hints, tag group and the element around it."""
    total = [[n.chars, n.linked, n.marks, n.tags] for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        above = total[nodes[i].parent]
        for k in range(4):
            above[k] += total[i][k]
    whole = max(1, total[0][0])
    alike = Counter((node.parent, node.tag) for node in nodes)
    rows = []
    for i, node in enumerate(nodes):
        chars, linked, marks, tags = total[i]
        beside = nodes[node.parent].children if i else [0]
        around = total[max(0, node.parent)][0]
        row = [
            chars / tags, chars / whole, linked / max(1, chars), marks / max(1, chars), float(node.depth), float(len(node.children)), float(tags),
            chars / max(1, around), float(len(beside)), (i - beside[0]) / max(1, beside[-1] - beside[0]),
            alike[node.parent, node.tag] / len(beside),
        ]
        row += [float(h in node.hints) for h in range(len(HINTS))]
        row += [float(GROUP_OF.get(node.tag) == g) for g in range(len(TAG_GROUPS))]
        outer = nodes[max(0, node.parent)]
        row += [
            float(node.tag == LOOSE), around / whole, float(MAIN_HINT in outer.hints or GROUP_OF.get(outer.tag) == MAIN_GROUP),
            float(outer.tag in ("html", "body")), sum(alike[node.parent, tag] for tag in ("p", LOOSE)) / len(beside),
        ]
        rows.append(row)
    return rows
