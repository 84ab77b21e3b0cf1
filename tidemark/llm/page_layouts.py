"""Practice pages for the main-text model: known text set in many common page layouts.

Captured pages carry no labels.  The texts of some of them are therefore set anew, with an
article among menus, notices, adverts, forms, comments and the like, so that it is known which
part every element belongs to.
"""

from __future__ import annotations

from html import escape
from random import Random

# Elements and class names that page templates use for an article and for what surrounds it.
ARTICLE = ["article", "main", "section", "div", "div", "div.content", "div.post-body", "div.entry-content", "div.article-text", "section.story", "div.main-column", "td"]
PARTS = {
    "menu": ["nav", "ul", "ul.menu", "div.navbar", "div.nav-links", "div.breadcrumb", "div"],
    "header": ["header", "div.header", "div.masthead", "div.top-bar", "div"],
    "footer": ["footer", "div.footer", "div.site-info", "div.copyright", "div"],
    "sidebar": ["aside", "div.sidebar", "div.widget-area", "section.related", "div.right-column", "div.recommended"],
    "notice": ["div.cookie-notice", "div.consent", "div.alert", "section.banner", "div.notice", "div.gdpr-popup"],
    "advert": ["div.ad", "div.ads", "aside.advert", "div.sponsored", "div.promo", "aside"],
    "form": ["form", "form.subscribe", "div.newsletter", "div.login", "form.search"],
    "comments": ["section.comments", "div.comment-list", "ol.commentlist", "div.discussion", "div.responses", "div.replies"],
}
BEFORE, INSIDE, AFTER = ["notice", "header", "menu", "advert", "form"], ["advert", "form", "sidebar"], ["comments", "sidebar", "advert", "menu", "form", "notice"]


def element(name: str, inner: str, main: bool | None = None) -> str:
    tag, _, label = name.partition(".")
    known = "" if main is None else f' data-main="{int(main)}"'
    attribute = f' {"id" if len(inner) % 3 == 0 else "class"}="{label}"' if label else ""
    return f"<{tag}{attribute}{known}>{inner}</{tag}>"


def part(kind: str, texts: list[str], random: Random) -> str:
    """One piece of a page that is not its article."""
    words = random.choice(texts).split() or ["more"]
    short = lambda n: escape(" ".join(words[(at := random.randrange(len(words))) : at + random.randint(1, n)]))
    link = lambda: f'<a href="#">{short(4)}</a>'
    if kind in ("menu", "sidebar") and random.random() < 0.8:
        inner = "".join(f"<li>{link()}</li>" for _ in range(random.randint(2, 12)))
        inner = inner if random.random() < 0.3 else f"<h3>{short(3)}</h3><ul>{inner}</ul>" if kind == "sidebar" else f"<ul>{inner}</ul>"
    elif kind == "comments":
        said = (f"<b>{short(2)}</b> <p>{escape(' '.join(random.choice(texts).split()[: random.randint(3, 80)]))}</p>" for _ in range(random.randint(1, 6)))
        inner = f"<h3>{short(2)}</h3>" + "".join(element(random.choice(["div", "li", "div.comment"]), x) for x in said)
    elif kind == "form":
        inner = f"<label>{short(4)}</label><input name=q><p>{short(12)}</p><button>{short(2)}</button>"
    elif kind == "header":
        inner = f"<h2>{link()}</h2><p>{short(8)}</p>"
    else:
        inner = random.choice(["{}", "<p>{}</p>", "<span>{}</span> " + link()]).format(short(40 if kind in ("notice", "advert") else 15))
    return element(random.choice(PARTS[kind]), inner, False)


def practice_page(texts: list[str], random: Random) -> str:
    """A page around some of ``texts``; ``data-main`` tells what belongs to the article."""
    some = lambda kinds, share: [part(k, texts, random) for k in kinds if random.random() < share]
    blocks = []
    for _ in range(random.choice([1, 1, 2, 3, 5, 8, 12])):
        words = random.choice(texts).split()
        blocks.append(f"<p>{escape(' '.join(words[: random.choice([1, 2, 4, 8, 15, 40, 100, 200])]))}</p>")
    for name in ("h2", "blockquote", "ul"):
        if random.random() < 0.3:
            inner = escape(" ".join(random.choice(texts).split()[:8]))
            blocks.insert(random.randrange(len(blocks) + 1), element(name, f"<li>{inner}</li><li>{inner}</li>" if name == "ul" else inner))
    for extra in some(INSIDE, 0.12):
        blocks.insert(random.randrange(len(blocks) + 1), extra)
    title = f"<h1>{escape(' '.join(random.choice(texts).split()[:9]))}</h1>"
    name = random.choice(ARTICLE)
    article = element(name, (title if random.random() < 0.8 else "") + "".join(blocks), True)
    if name == "td":
        article = f"<table><tr>{article}</tr></table>"
    beside = some(["sidebar"], 0.3)
    for _ in range(random.randrange(3)):
        article = element(random.choice(["div", "div.container", "div.page", "section", "main", "div.row"]), article + "".join(beside))
        beside = []
    return f"<html><body>{''.join(some(BEFORE, 0.5))}{article}{''.join(beside + some(AFTER, 0.4) + some(['footer'], 0.8))}</body></html>"
