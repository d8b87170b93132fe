"""Made-up web pages with known main text, from which the block labeller learns.

The words are random syllables.  What the pages teach is layout: which
elements, names and neighbours surround an article and what surrounds it.
"""

from __future__ import annotations

import numpy as np

MAIN = "\ue000"  # a private-use character that begins each block of main text

SYLLABLES = "an the er on re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve é ü ó ñ ç".split()
MENUS = ("menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "tabs", "topbar", "links", "pagination")
ADVERTS = ("ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "promotion", "sponsor")
NOTICES = ("notice", "cookie", "cookies", "consent", "alert", "gdpr", "banner", "popup", "modal", "message", "warning")
SIDES = ("sidebar", "side", "related", "widget", "recommended", "popular", "trending", "share", "social", "more")
COMMENTS = ("comments", "comment", "discussion", "responses", "replies", "reviews", "disqus", "feedback")
FORMS = ("newsletter", "subscribe", "search", "login", "signup", "contact", "form")
BODIES = ("content", "article", "post", "entry", "story", "main", "text", "body", "page")
NEUTRAL = ("container", "wrapper", "row", "inner", "box", "section", "block", "col", "layout", "site")


class PageMaker:
    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)

    def pick(self, items: tuple[str, ...] | list[str]) -> str:
        return items[int(self.random.integers(len(items)))]

    def chance(self, share: float) -> bool:
        return bool(self.random.random() < share)

    def words(self, most: int = 40) -> str:
        n = int(np.exp(self.random.uniform(0, np.log(most))))
        words = ["".join(self.random.choice(SYLLABLES, int(self.random.integers(1, 5)))) for _ in range(max(1, n))]
        if self.chance(0.15):
            words = [word + self.pick(["###", "$$$", "&amp;&amp;&amp;", "%%%"]) for word in words]
        elif self.chance(0.1):
            words = [word.upper() + "!!" for word in words]
        elif self.chance(0.1):
            words = " | ".join(words).split(" ")
        return " ".join(words).capitalize() + self.pick([".", ".", ".", "", "!"])

    def named(self, tag: str, names: tuple[str, ...]) -> str:
        name = self.pick(names) + (f"-{self.pick(NEUTRAL)}" if self.chance(0.2) else "")
        return f'<{tag} {self.pick(["class", "id"])}="{name}">'

    def links(self) -> str:
        items = [f'<a href="/x">{self.words(3)}</a>' for _ in range(int(self.random.integers(1, 9)))]
        return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>" if self.chance(0.7) else " ".join(items)

    def plain(self, most: int = 60) -> str:
        text = self.words(most)
        return f"<p>{text}</p>" if self.chance(0.4) else text

    def extra(self, inside: bool = False) -> str:
        """Something that is not main text."""
        kind = self.pick(["menu", "ad", "ad", "notice", "side", "comments", "form"] + ["header", "footer"] * (not inside))
        tag = self.pick(["div", "section", "div", "aside"])
        if kind == "menu":
            return f"<nav>{self.links()}</nav>" if self.chance(0.5) else f"{self.named('div', MENUS)}{self.links()}</div>"
        if kind == "ad":
            return f"{self.named('div', ADVERTS)}{self.plain()}</div>"
        if kind == "notice":
            return f"{self.named('div', NOTICES)}{self.plain()}{'<button>' + self.words(2) + '</button>' if self.chance(0.5) else ''}</div>"
        if kind == "side":
            start = f"<{tag}>" if tag == "aside" and self.chance(0.6) else self.named(tag, SIDES)
            return f"{start}<h3>{self.words(4)}</h3>{self.links() if self.chance(0.5) else self.plain()}</{tag}>"
        if kind == "comments":
            tag = self.pick(["div", "section", "ol"])
            item = {"ol": "li"}.get(tag, self.pick(["div", "p", "article"]))
            said = "".join(f"<{item}>{self.plain()}</{item}>" for _ in range(int(self.random.integers(1, 6))))
            return f"{self.named(tag, COMMENTS)}{'<h3>' + self.words(3) + '</h3>' if self.chance(0.5) else ''}{said}</{tag}>"
        if kind == "form":
            start = "<form>" if self.chance(0.5) else self.named("form", FORMS)
            return f"{start}<label>{self.words(3)}</label><input name=q>{self.plain(12)}<button>{self.words(2)}</button></form>"
        if kind == "header":
            return f"<header>{self.pick(['<h1>', '<p>', '<div>'])}{self.words(6)}{self.links() if self.chance(0.5) else ''}</header>"
        return f"<footer>{'&copy; ' if self.chance(0.6) else ''}{self.plain(30)}{self.links() if self.chance(0.3) else ''}</footer>"

    def main(self) -> str:
        """An article, with some foreign parts now and then."""
        parts = [f"<h1>{MAIN}{self.words(14)}</h1>"] if self.chance(0.85) else []
        for _ in range(int(np.exp(self.random.uniform(0, 3.2)))):
            text = MAIN + self.words(120)
            shape = self.random.random()
            if shape < 0.62:
                parts.append(f"<p>{text}</p>")
            elif shape < 0.74:
                parts.append(f"<p><b>{text}<br><p>{MAIN}{self.words(80)}</p>")
            elif shape < 0.80:
                parts.append(f"<{(h := self.pick(['h2', 'h3']))}>{MAIN}{self.words(8)}</{h}>")
            elif shape < 0.85:
                parts.append("<ul>" + "".join(f"<li>{MAIN}{self.words(20)}</li>" for _ in range(3)) + "</ul>")
            elif shape < 0.89:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif shape < 0.93:
                parts.append(f'<p>{text} <a href="/x">{self.words(4)}</a> {self.words(5)}</p>')
            elif shape < 0.95:
                parts.append(f"<table><tr><td>{MAIN}{self.words(5)}</td><td>{MAIN}{self.words(5)}</td></tr></table>")
            else:
                parts.append(self.extra(inside=True))
        inside = "".join(parts)
        shape = self.random.random()
        if shape < 0.6:
            return f"<article>{inside}</article>"
        if shape < 0.75:
            return f"<main>{inside}</main>"
        if shape < 0.95:
            return f"{self.named('div', BODIES)}{inside}</div>"
        return inside

    def page(self) -> str:
        before = [self.extra() for _ in range(int(self.random.integers(0, 4)))]
        after = [self.extra() for _ in range(int(self.random.integers(0, 4)))]
        inside = "".join([*before, self.main(), *after])
        for _ in range(int(self.random.integers(0, 3))):
            inside = f"{self.named('div', NEUTRAL)}{inside}</div>"
        return f"<html><head><title>x</title></head><body>{inside}</body></html>"
