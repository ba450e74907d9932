"""Labelled web pages for training the extractor.

Pages are composed from a small grammar of layouts: an article in one of many
kinds of container, with or without telling names, between and around menus,
notices, adverts, forms, sidebars, reader comments and footers.  Words are
random syllables, so the model learns structure and shape, not vocabulary.
"""

from __future__ import annotations

import random

ARTICLE_CLASSES = "content post entry article story body text main page single prose".split()
#: Containers of boilerplate: tags and the names that such parts commonly have.
BOILERPLATE = {
    "menu": (("nav", "ul", "div"), "nav menu navbar navigation topbar breadcrumb links tabs"),
    "header": (("header", "div"), "header masthead top banner branding site"),
    "notice": (("div", "section", "dialog"), "notice cookie consent alert gdpr popup modal message"),
    "advert": (("div", "aside", "ins", "section"), "ad ads advert advertisement sponsor sponsored promo banner"),
    "sidebar": (("aside", "div", "section"), "sidebar side widget related recent popular tags trending recommended"),
    "form": (("form", "div"), "form newsletter subscribe signup search login contact"),
    "comments": (("section", "div", "ol", "ul"), "comments comment discussion replies respond responses thread"),
    "footer": (("footer", "div"), "footer copyright bottom legal colophon"),
}


class PageWriter:
    """Composes one page; ``blocks`` lists its pieces of text with 1 for the article and 0 for the rest."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.html: list[str] = []
        self.blocks: list[tuple[str, int]] = []

    def words(self, low: int, high: int) -> str:
        pick = self.random.choice
        text = " ".join("".join(pick("bdfglmnprst") + pick("aeiouéü") for _ in range(self.random.randint(1, 4)))
                        for _ in range(self.random.randint(low, high)))
        return text[:1].upper() + text[1:]

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(3, 18) + self.random.choice(".....!?") for _ in range(self.random.randint(low, high)))

    def block(self, tag: str, text: str, label: int, link: bool = False) -> None:
        self.blocks.append((text, label))
        inner = f'<a href="/x">{text}</a>' if link else text
        self.html.append(f"<{tag}>{inner}</{tag}>" if self.random.random() < 0.9 or tag not in ("p", "li") else f"<{tag}>{inner}")

    def open(self, tag: str, names: list[str], named: float) -> None:
        r = self.random
        name = "-".join(r.sample(names, r.choice([1, 1, 2]))) if r.random() < named else r.choice(["", "", "row", "box", "c1", "wrap"])
        self.html.append(f'<{tag} {r.choice(["class", "class", "id"])}="{name}">' if name else f"<{tag}>")

    def boilerplate(self, kind: str) -> None:
        r = self.random
        tags, names = BOILERPLATE[kind]
        tag = r.choice(tags)
        self.open(tag, names.split(), 0.5 if tag == kind or tag in ("nav", "aside", "form", "footer") else 0.95)
        if kind in ("menu", "sidebar", "footer", "comments") and r.random() < 0.5:
            self.block(r.choice(["h2", "h3", "h4", "div"]), self.words(1, 4), 0)
        for _ in range(r.randint(3, 10) if kind == "menu" else r.randint(1, 6) if kind in ("comments", "sidebar") else r.randint(1, 2)):
            if kind == "menu" or kind == "sidebar" and r.random() < 0.6:
                self.block("li" if r.random() < 0.8 else "div", self.words(1, 5), 0, link=r.random() < 0.9)
            elif kind == "form":
                self.block(r.choice(["label", "p", "button", "div"]), self.words(1, 12), 0)
            elif kind == "footer":
                self.block(r.choice(["p", "div"]), "© " * (r.random() < 0.6) + self.words(2, 12), 0)
            else:
                self.block(r.choice(["p", "div", "li"] if kind == "comments" else ["p", "div"]), self.sentences(1, 4), 0)
        self.html.append(f"</{tag}>")

    def article(self) -> None:
        r = self.random
        tag = r.choice(["article", "article", "article", "main", "div", "div", "section", "td"])
        wrap = r.random() < 0.3
        if wrap:
            self.open("div" if tag != "main" else "body", ["main", "content", "container", "page"], 0.7)
        self.open(tag, ARTICLE_CLASSES, 0.3 if tag in ("article", "main") else 0.9)
        if r.random() < 0.9:
            header = r.random() < 0.2
            self.html.append("<header>" * header)
            self.block(r.choice(["h1", "h1", "h2"]), self.words(2, 14), 1)
            self.html.append("</header>" * header)
        for _ in range(r.randint(1, 14)):
            kind = r.random()
            if kind < 0.08:
                self.block(r.choice(["h2", "h3"]), self.words(1, 8), 1)
            elif kind < 0.14:
                self.html.append("<ul>")
                for _ in range(r.randint(2, 5)):
                    self.block("li", self.words(2, 14), 1, link=r.random() < 0.1)
                self.html.append("</ul>")
            elif kind < 0.18:
                self.block(r.choice(["blockquote", "pre", "figcaption"]), self.sentences(1, 3), 1)
            elif kind < 0.24:
                self.boilerplate(r.choice(["advert", "form", "notice", "sidebar"]))
            elif kind < 0.34:
                self.block("p", self.words(1, 6) + r.choice(["", ".", "."]), 1)
            else:
                self.block("p" if r.random() < 0.9 else "div", self.sentences(1, 9), 1)
        if r.random() < 0.15:
            self.boilerplate("comments")
        self.html.append(f"</{tag}>" + "</div>" * (wrap and tag != "main"))

    def page(self) -> tuple[str, list[tuple[str, int]]]:
        r = self.random
        self.html.append("<!DOCTYPE html><html><head><title>t</title></head><body>")
        for kind in r.sample(["menu", "header", "notice", "advert", "sidebar", "form"], r.randint(0, 4)):
            self.boilerplate(kind)
        self.article()
        for kind in r.sample(["comments", "sidebar", "advert", "form", "menu", "notice"], r.randint(0, 4)):
            self.boilerplate(kind)
        if r.random() < 0.8:
            self.boilerplate("footer")
        self.html.append("</body></html>")
        return "".join(self.html), self.blocks


def labelled_pages(n: int, seed: int = 0) -> list[tuple[str, list[tuple[str, int]]]]:
    """``n`` pages as HTML with the text and label of each block, the same for equal arguments."""
    return [PageWriter(seed * 1_000_003 + i).page() for i in range(n)]
