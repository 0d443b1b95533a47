"""Invented pages with known parts, to train the main-text classifier.

Every part carries ``data-part``: "main" for the article, "other" for what
surrounds or interrupts it. Names of classes and elements vary as they do
between publishing systems, and some parts have no telling name at all.
"""

from __future__ import annotations

import random

SYLLABLES = "an be co der en fi ga hi in jo ka le mo ne or pa qui re sa to un ver wo xi ya zu".split()
MAIN = ["article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body entry"', 'section class="story"', 'div class="article-text"', "div"]
MENUS = ["nav", 'ul class="menu"', 'div class="nav navigation"', 'div id="menu"', 'div class="breadcrumbs"', 'div role="navigation"']
OTHERS = {
    "text": [
        'div class="ad"', 'div class="advert sponsored"', 'div class="promo"', 'aside class="advertisement"', 'div id="cookie-notice"',
        'div class="alert notice"', 'div class="consent popup"', "aside", 'div class="sidebar"', 'section class="widget"', 'div class="banner"', "footer",
        'div id="footer"', 'div class="copyright"', "header", 'div class="masthead header"',
    ],
    "links": ['div class="related"', 'ul class="recommended"', 'aside class="sidebar"', 'div class="share social"', "footer", "aside"],
    "replies": ['section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="replies discussion"', 'div id="respond"'],
    "form": ["form", 'form class="newsletter"', 'div class="subscribe"', 'form id="search"', 'div class="login form"'],
}


class _Page:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.pick
        made = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(low, high))]
        return " ".join(w + pick.choices(["", ",", "."], [12, 1, 1])[0] for w in made).capitalize() + "."

    def wrap(self, opening: str, inner: str, part: str) -> str:
        return f'<{opening} data-part="{part}">{inner}</{opening.split()[0]}>'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/">{self.words(1, 4)}</a>' for _ in range(self.pick.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.pick.random() < 0.6 else " ".join(items)

    def paragraph(self) -> str:
        text = self.words(1, self.pick.choice([3, 12, 60, 150]))
        shape = self.pick.random()
        if shape < 0.1:
            return f"<h{self.pick.randint(2, 4)}>{self.words(1, 6)}</h2>"
        if shape < 0.12:
            return f"{self.words(3, 60)}<br>"
        if shape < 0.16:
            return "<ul>" + "".join(f"<li>{self.words(1, 20)}</li>" for _ in range(self.pick.randint(1, 6))) + "</ul>"
        if shape < 0.2:
            return f"<blockquote><p>{text}</p></blockquote>"
        if shape < 0.24:
            return f"<table><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 8)}</td></tr></table>"
        if shape < 0.3:
            return f'<p>{text} <a href="/">{self.words(1, 5)}</a></p>'
        return f"<p>{text}</p>" if shape < 0.9 else f"<div>{text}</div>"

    def other(self) -> str:
        kind = self.pick.choice(list(OTHERS))
        inner = {
            "text": lambda: "".join(self.pick.choice([f"<p>{self.words(2, 40)}</p>", self.words(2, 30)]) for _ in range(self.pick.randint(1, 3))),
            "links": lambda: self.links(2, 8),
            "replies": lambda: "".join(f'<div class="comment"><p>{self.words(3, 60)}</p></div>' for _ in range(self.pick.randint(1, 8))),
            "form": lambda: f"<label>{self.words(1, 4)}</label><input><p>{self.words(2, 12)}</p>",
        }[kind]()
        return self.wrap(self.pick.choice(OTHERS[kind]), inner, "other")

    def loose(self) -> str:
        """A few words outside all parts, such as a skip link or a closing remark."""
        text = self.words(1, self.pick.choice([3, 12, 25]))
        return f'<a href="#main">{text}</a>' if self.pick.random() < 0.5 else text

    def article(self) -> str:
        parts = [self.paragraph() for _ in range(self.pick.choice([1, 2, 5, 12, 25]))]
        if self.pick.random() < 0.3:
            parts.insert(self.pick.randint(0, len(parts)), self.other())
        if self.pick.random() < 0.15:
            parts.append(self.other())
        title = f"<h1>{self.words(2, 12)}</h1>" if self.pick.random() < 0.8 else ""
        title = self.wrap("header", title, "main") if title and self.pick.random() < 0.15 else title
        return self.wrap(self.pick.choice(MAIN), title + "".join(parts), "main")

    def page(self) -> str:
        before = [self.wrap(self.pick.choice(MENUS), self.links(3, 12), "other")] if self.pick.random() < 0.9 else []
        before += [self.other() for _ in range(self.pick.randint(0, 2))]
        after = [self.other() for _ in range(self.pick.randint(0, 4))]
        for around in (before, after):
            if self.pick.random() < 0.4:
                around.insert(self.pick.randint(0, len(around)), self.loose())
        body = "".join([*before, self.article(), *after])
        return "<html><body>" + (f'<div class="wrap">{body}</div>' if self.pick.random() < 0.3 else body) + "</body></html>"


def layout(seed: int) -> str:
    """One invented page; the same seed gives the same page."""
    return _Page(seed).page()
