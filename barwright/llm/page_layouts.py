"""Labelled pages to learn from: common layouts of articles, filled with invented words."""

from __future__ import annotations

import random

# Names that sites give to the parts of their pages.
CONTENT = ("article", "main", "div.content", "div.article-body", "div.post", "div.entry-content", "div.story", "section.text",
           "div#main", "td.content", "div", "div.page article", "section.post-body")
MENU = ("nav", "div.nav", "div.menu", "header", "ul.menu", "div.header", "div.navbar", "div.breadcrumb", "div.topbar", "header nav")
FOOTER = ("footer", "div.footer", "div#footer", "div.copyright", "div.site-info", "div.bottom", "footer div")
ASIDE = ("aside", "div.sidebar", "div.widget", "div.related", "div.recommended", "div.share-buttons", "div.social", "div.popular",
         "div.tags", "section.more", "div.author-bio")
NOTICE = ("div.cookie-notice", "div.consent", "div.banner", "div.notice", "div.alert", "div.popup", "div.newsletter", "div.subscribe",
          "div.modal", "div.gdpr", "div.paywall")
ADVERT = ("div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsor", "div.promo", "aside.ad", "ins.ad", "div.banner-ad")
FORM = ("form", "div.search form", "form.login", "div.signup form", "form.contact")
REPLIES = ("div.comments", "section.comments", "div#comment-list", "ol.comment-list", "div.replies", "div.discussion", "section.responses")


class _Writer:
    """Writes one page and keeps the label of every text block."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.out: list[str] = []
        self.labels: list[int] = []

    def words(self, low: int, high: int) -> str:
        words = ["".join(self.rng.choice("aeioubcdlmnrst") for _ in range(self.rng.randint(2, 9)))
                 for _ in range(self.rng.randint(low, high))]
        return " ".join(words).capitalize() + self.rng.choice([".", ".", ".", "", "!", "?"])

    def block(self, tag: str, text: str, label: int) -> None:
        self.out.append(f"<{tag}>{text}</{tag}>" if tag else text)
        self.labels.append(label)

    def part(self, names: tuple[str, ...], fill) -> None:
        elements = self.rng.choice(names).split()
        for element in elements:
            tag, mark, name = next(((t, m, n) for m in ".#" for t, s, n in [element.partition(m)] if s), (element, "", ""))
            self.out.append(f"<{tag}" + (f' {"class" if mark == "." else "id"}="{name}"' if name else "") + ">")
        fill()
        self.out += [f"</{e.partition('.')[0].partition('#')[0]}>" for e in reversed(elements)]

    def links(self) -> None:
        for _ in range(self.rng.randint(2, 7)):
            self.block("li", f'<a href="/x">{self.words(1, 3)}</a>', 0)

    def prose(self, label: int, low: int = 1, high: int = 4) -> None:
        for _ in range(self.rng.randint(low, high)):
            self.block(self.rng.choice(["p", "p", "p", "div", "li"]), self.words(2, 70), label)


def labelled_page(seed: int) -> tuple[str, list[int]]:
    """A page and, for each of its text blocks in order, whether it belongs to the article (1) or not (0)."""
    rng = random.Random(seed)
    page = _Writer(rng)
    chance = rng.random

    def article() -> None:
        if chance() < 0.8:
            page.block(rng.choice(["h1", "h1", "h2"]), page.words(1, 12), 1)
        for _ in range(rng.randint(1, 12)):
            kind = chance()
            if kind < 0.06:
                page.part(ADVERT, lambda: page.block("", page.words(2, 25), 0))
            elif kind < 0.10:
                page.part(ASIDE, lambda: page.prose(0, 1, 2))
            elif kind < 0.2:
                page.block(rng.choice(["h2", "h3", "blockquote", "pre"]), page.words(1, 20), 1)
            else:
                page.block("p", page.words(1, 90), 1)

    page.out.append("<html><head><title>x</title></head><body>")
    before = [(MENU, page.links), (NOTICE, lambda: page.prose(0, 1, 2)), (ADVERT, lambda: page.block("", page.words(2, 25), 0)),
              (FORM, lambda: page.prose(0, 1, 3)), (ASIDE, page.links), (MENU, lambda: page.prose(0, 1, 2))]
    after = [(REPLIES, lambda: page.prose(0, 1, 8)), (ASIDE, lambda: page.prose(0)), (ADVERT, lambda: page.block("", page.words(2, 25), 0)),
             (FORM, lambda: page.prose(0, 1, 3)), (NOTICE, lambda: page.prose(0, 1, 2)), (ASIDE, page.links)]
    for names, fill in before:
        if chance() < 0.45:
            page.part(names, fill)
    page.part(CONTENT, article)
    for names, fill in after:
        if chance() < 0.4:
            page.part(names, fill)
    if chance() < 0.9:
        page.part(FOOTER, lambda: page.block("", "&copy; " * (chance() < 0.5) + page.words(1, 20), 0))
    page.out.append("</body></html>")
    return "".join(page.out), page.labels
