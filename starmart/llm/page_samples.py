"""Made-up web pages with known main text, to train the block labeller on.

Pages are put together from an article and what usually surrounds it. Layout,
tags and class names vary, words are random letters, and some parts are marked by
their tags or names alone, some by their links or words alone.
"""

from __future__ import annotations

import random
from html import escape

# Stands before every main text. No character has this code.
MAIN = "\ue000"

# Part, its tags, words of its names, and words that are typical of its text.
PARTS = (
    ("menu", "nav div ul header", "nav menu navbar navigation links breadcrumb breadcrumbs topbar tabs", "home about contact news"),
    ("header", "header div", "header masthead banner top logo site branding", "search login menu"),
    ("footer", "footer div", "footer copyright legal bottom colophon imprint", "© copyright rights reserved privacy terms imprint ·"),
    ("sidebar", "aside div section", "sidebar widget related popular recommended trending more side rail latest", "related popular more latest read also"),
    ("notice", "div section aside dialog", "cookie cookies notice alert consent gdpr popup modal warning message overlay paywall", "cookies accept agree consent policy browser javascript"),
    ("advert", "div aside ins section", "ad ads advert advertisement sponsored sponsor promo promotion adsense commercial", "advertisement sponsored buy offer now sale"),
    ("form", "form div section", "form newsletter subscribe search login signup register contact", "email subscribe name password search send"),
    ("comments", "section div ol ul", "comments comment replies responses discussion disqus reviews thread", "reply comments says wrote report ago"),
    ("share", "div ul", "share social tags toolbar pagination follow buttons", "share facebook twitter print tweet next"),
)
PLAIN_NAMES = "container row col wrap wrapper page inner outer block grid box layout section module".split()
MAIN_NAMES = "content article post entry story body text main article-body post-content entry-content".split()


class Writer:
    """Writes one page at a time, by a random number generator."""

    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)

    def word(self) -> str:
        letters = self.chance.choice(["etaoinshrdlu", "etaoinshrdlu", "aeioucmpstrñéí", "enirstäöüßgh", "абвгдеиклмнорст"])
        return "".join(self.chance.choices(letters, k=self.chance.randint(1, 10)))

    def words(self, least: int, most: int, typical: str = "") -> str:
        pick = lambda: self.chance.choice(typical.split()) if typical and self.chance.random() < 0.25 else self.word()
        return escape(" ".join(pick() for _ in range(self.chance.randint(least, most))))

    def prose(self, typical: str = "", most: int = 5) -> str:
        return " ".join(self.words(1, 25, typical).capitalize() + self.chance.choice("...?!") for _ in range(self.chance.randint(1, most)))

    def wrap(self, tags: str, names: list[str], inner: str) -> str:
        tag = self.chance.choice(tags.split())
        name = self.chance.choice(["-", "_", " "]).join(self.chance.sample(names, min(len(names), self.chance.randint(1, 2))))
        return f'<{tag} {self.chance.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def links(self, typical: str) -> str:
        item = self.chance.choice(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> ", "<div><a href='/x'>{}</a></div>"])
        found = "".join(item.format(self.words(1, 5, typical)) for _ in range(self.chance.randint(1, 9)))
        return f"<ul>{found}</ul>" if item[1] == "l" else found

    def part(self) -> str:
        """A part of a page that is not its main text."""
        kind, tags, names, typical = self.chance.choice(PARTS)
        prose = lambda: self.chance.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<span>{}</span>"]).format(self.prose(typical, 3))
        if kind in ("menu", "share"):
            inner = self.links(typical)
        elif kind == "comments":
            one = lambda: f"<{inside}>{self.words(1, 2)} {self.words(1, 3, typical)}<p>{self.prose()}</p><a href='#'>{self.words(1, 1, typical)}</a></{inside}>"
            inside = "li" if self.chance.random() < 0.5 else "div"
            inner = f"<h3>{self.words(1, 3, typical)}</h3>" * self.chance.randint(0, 1) + "".join(one() for _ in range(self.chance.randint(1, 5)))
        elif kind == "form":
            inner = prose() * self.chance.randint(0, 1) + f"<label>{self.words(1, 3, typical)}</label><input name='q'><button>{self.words(1, 2, typical)}</button>"
        else:
            inner = "".join(self.chance.choice([prose, lambda: self.links(typical), lambda: f"<h4>{self.words(1, 4, typical)}</h4>"])() for _ in range(self.chance.randint(1, 3)))
        if kind in ("menu", "header", "footer", "sidebar", "form") and self.chance.random() < 0.4:
            return self.wrap(tags.split()[0], self.chance.choice([[""], PLAIN_NAMES]), inner)  # the tag says enough
        return self.wrap(tags, names.split(), inner)

    def main_block(self) -> str:
        say = lambda text: f"{MAIN}{text}"
        kind = self.chance.random()
        if kind < 0.7:
            text = self.chance.choice([self.prose, self.prose, lambda: self.words(1, 4).capitalize() + "."])()
            if self.chance.random() < 0.15:
                text = f"<b>{text}<br>" if self.chance.random() < 0.5 else f"{text} <a href='/y'>{self.words(1, 4)}</a> {self.words(1, 9)}."
            return f"<p>{say(text)}" + "</p>" * (self.chance.random() < 0.9)
        if kind < 0.8:
            return f"<h2>{say(self.words(1, 8))}</h2>"
        if kind < 0.88:
            return "<ul>" + "".join(f"<li>{say(self.words(1, 15))}</li>" for _ in range(self.chance.randint(1, 6))) + "</ul>"
        if kind < 0.93:
            tag = self.chance.choice(["blockquote", "pre", "figcaption", "dd"])
            return f"<{tag}>{say(self.prose())}</{tag}>"
        if kind < 0.97:
            return f"<div>{say(self.prose())}</div>"
        return "<table>" + "".join(f"<tr><td>{say(self.words(1, 3))}</td><td>{say(self.words(1, 3))}</td></tr>" for _ in range(self.chance.randint(1, 4))) + "</table>"

    def page(self) -> str:
        """A page in which `MAIN` stands before each main text."""
        chance = self.chance
        blocks = [f"<h1>{MAIN}{self.words(1, 12)}</h1>"] * (chance.random() < 0.8) + [self.main_block() for _ in range(chance.randint(1, 14))]
        for _ in range(chance.choice([0, 0, 1, 2])):
            blocks.insert(chance.randint(0, len(blocks)), self.part())
        tags, names = chance.choice([("article main", [""]), ("article main section", MAIN_NAMES), ("div section td", MAIN_NAMES), ("div", PLAIN_NAMES)])
        if chance.random() < 0.03:
            return f"{MAIN}{self.prose()}"
        article = self.wrap(tags, names, "".join(blocks)) if chance.random() < 0.9 else "".join(blocks)
        before, after = ([self.part() for _ in range(chance.randint(0, 4))] for _ in range(2))
        body = "".join([*before, article, *after])
        for _ in range(chance.randint(0, 2)):
            body = self.wrap("div div main form", PLAIN_NAMES, body)
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>"
