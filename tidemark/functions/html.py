"""Field rules for captured listing pages, over a tolerant HTML tree.

Captured pages are not well-formed XML (unclosed tags, entities such as
``&nbsp;``, markup inside scripts, truncated bodies), so Spark's ``xpath``
cannot read them.  This module builds a small element tree with the standard
library's ``html.parser`` -- closing void and implied tags, decoding entities
and keeping text-node boundaries -- and applies each page layout's rules to it.
The rules are tables of selectors, compiled to one matcher that fills all fields
in a single walk of the tree.  It runs inside ``mapInArrow`` tasks over Arrow batches (see
``tidemark.operators.extract``); everything else about a page is done in Spark.

Class tests compare the whole attribute (``class="result-row"`` does not match
``class="result-row x"``); "direct text" means the text nodes that are children
of an element, so text inside a nested tag is not included.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open paragraph.
P_CLOSERS = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)
# Elements an implied end tag never crosses.
SCOPE_TAGS = frozenset("html body table td th caption button object template".split())
# Start tags that close other open elements: which ones, and what the implied end tag never crosses.
CLOSED_BY = {tag: (("p", SCOPE_TAGS),) for tag in P_CLOSERS} | {
    "li": (("li", SCOPE_TAGS | {"ul", "ol"}),),
    "dt": (("dt", SCOPE_TAGS | {"dl"}), ("dd", SCOPE_TAGS | {"dl"})),
    "dd": (("dt", SCOPE_TAGS | {"dl"}), ("dd", SCOPE_TAGS | {"dl"})),
    "option": (("option", SCOPE_TAGS | {"select"}),),
}

# A tag in its plainest form, which most have, and the text up to the next one.  Runs of these are read by
# one match each, to the same result.
PLAIN_TAG = re.compile(r'<(?:/([a-z][a-z0-9]*)|([a-z][a-z0-9]*)((?: [a-z][a-z-]*="[^"<>&]*")*))>([^<]*)')
PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
# Elements whose content is not markup, or not all of it.
RAW_TAGS = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())


class Element:
    """An element without a link to its parent, so that a tree is freed as soon as its page is done."""

    __slots__ = ("tag", "attrs", "children", "order")

    def __init__(self, tag: str, attrs: dict, order: int):
        self.tag, self.attrs, self.order = tag, attrs, order
        self.children: list = []

    def elements(self) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element)]

    def texts(self) -> list[str]:
        """Direct text nodes."""
        return [c for c in self.children if isinstance(c, str)]

    def descendants(self):
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def all_texts(self) -> list[str]:
        """Every descendant text node, in document order."""
        out, stack = [], list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return out

    def first_attr(self, name: str):
        """First value of attribute ``name`` on this element or a descendant (document order)."""
        if name in self.attrs:
            return self.attrs[name]
        for node in self.descendants():
            if name in node.attrs:
                return node.attrs[name]
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, 0)
        self.stack = [self.root]
        # How many elements of each tag are open: deep pages are searched only for tags they have.
        self.open = defaultdict(int)
        self.count = 0
        self.split_text = False
        self.last_comment_end: int | None = None

    def _pop_to(self, tag: str, barrier=SCOPE_TAGS) -> None:
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i].tag
            if name == tag:
                for node in self.stack[i:]:
                    self.open[node.tag] -= 1
                del self.stack[i:]
                return
            if name in barrier:
                return

    def handle_starttag(self, tag, attrs):
        for other, barrier in CLOSED_BY.get(tag, ()):
            self._pop_to(other, barrier)
        values: dict = {}
        for name, value in attrs:
            values.setdefault(name, "" if value is None else value)
        self.count += 1
        node = Element(tag, values, self.count)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            self.open[tag] += 1
        self.split_text = False

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()
            self.open[tag] -= 1

    def handle_endtag(self, tag):
        self._pop_to(tag, frozenset())
        self.split_text = False

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str) and not self.split_text:
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)
        self.split_text = False

    def handle_comment(self, data):
        self.split_text = True

    def updatepos(self, i, j):
        """Nobody asks for line numbers, so they are not counted."""
        return j

    # The whole text is fed at once, so markup that is still open at its end never closes.  Only the part
    # up to the next ``>`` is then taken for markup, and what follows is read.
    def _closed(self, end, i):
        return end if end >= 0 else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _read_plain(self, i):
        """Read plain tags and texts from ``i`` on; returns where they end, which is ``i`` if there are none."""
        text, stack, opened = self.rawdata, self.stack, self.open
        while plain := PLAIN_TAG.match(text, i):
            end, start, attrs, data = plain.groups()
            if end:
                if stack[-1].tag == end:
                    stack.pop()
                    opened[end] -= 1
                else:
                    self._pop_to(end, frozenset())
            elif start in RAW_TAGS:
                return i
            else:
                for other, barrier in CLOSED_BY.get(start, ()):
                    if opened[other]:
                        self._pop_to(other, barrier)
                self.count += 1
                # The first of several attributes with one name counts.
                node = Element(start, dict(PLAIN_ATTRIBUTE.findall(attrs)[::-1]) if attrs else {}, self.count)
                stack[-1].children.append(node)
                if start not in VOID_TAGS:
                    stack.append(node)
                    opened[start] += 1
            self.split_text = False
            i = plain.end()
            if i == len(text):
                # The last text may end within an entity.
                return plain.start(4)
            if data:
                data = unescape(data) if "&" in data else data
                kids = stack[-1].children
                if kids and isinstance(kids[-1], str):
                    kids[-1] += data
                else:
                    kids.append(data)
        return i

    def parse_starttag(self, i):
        end = self._read_plain(i)
        return end if end > i else self._closed(super().parse_starttag(i), i)

    def parse_endtag(self, i):
        end = self._read_plain(i) if self.cdata_elem is None else i
        return end if end > i else self._closed(super().parse_endtag(i), i)

    def parse_comment(self, i, report=True):
        if self.last_comment_end is None:
            self.last_comment_end = self.rawdata.rfind("-->")
        return self._closed(super().parse_comment(i, report) if i < self.last_comment_end else -1, i)

    def parse_html_declaration(self, i):
        """As in browsers, ``<![`` starts a comment up to the next ``>``, except for a closed CDATA section."""
        if not self.rawdata.startswith("<![", i):
            return super().parse_html_declaration(i)
        end = self.rawdata.find("]]>", i) if self.rawdata[i : i + 9].upper() == "<![CDATA[" else -1
        return end + 3 if end >= 0 else self.parse_bogus_comment(i)


def parse_html(text: str | None) -> Element:
    """Element tree of an HTML text; empty for NULL."""
    builder = _TreeBuilder()
    if text:
        builder.feed(text)
        builder.close()
    return builder.root


STEP = re.compile(r"(//?)(\w+)(?:\[([\w-]+)(?:=([^\]]*))?\])?")


class Selectors:
    """Selectors by name, matched together in one walk of a tree.

    A selector is a path of steps from the document: ``//tag`` for a descendant or ``/tag`` for a child, with
    ``[name=value]`` for an attribute that equals a value exactly or ``[name]`` for one that is there.
    """

    def __init__(self, rules: Mapping[str, str]):
        self.names = list(rules)
        # Steps are numbered by bits, so that a set of them is a number.
        self.steps: list[tuple] = []
        self.first = self.lasting = 0
        for place, path in enumerate(rules.values()):
            after = 0
            for axis, tag, name, value in reversed(STEP.findall(path)):
                self.steps.append((tag, (place, name, value or None, after)))
                after = 1 << len(self.steps) - 1
                if axis == "//":
                    self.lasting |= after
            self.first |= after
        self.tables: dict[int, dict[str, list[tuple]]] = {}

    def _by_tag(self, steps: int) -> dict[str, list[tuple]]:
        """The steps of a set by tag: (place of its selector, attribute, value, step after it)."""
        table = self.tables[steps] = {}
        for number, (tag, step) in enumerate(self.steps):
            if steps >> number & 1:
                table.setdefault(tag, []).append(step)
        return table

    def select(self, root: Element) -> dict[str, list[Element]]:
        """For each selector its distinct elements, in document order."""
        found = [[] for _ in self.names]
        stack = [(root, self.first)]
        while stack:
            parent, steps = stack.pop()
            table = self.tables.get(steps) or self._by_tag(steps)
            lasting = steps & self.lasting
            for node in parent.children:
                if isinstance(node, str):
                    continue
                inner = lasting
                for place, name, value, after in table.get(node.tag, ()):
                    if name and (name not in node.attrs or value is not None and node.attrs[name] != value):
                        continue
                    if after:
                        inner |= after
                    elif not found[place] or found[place][-1] is not node:
                        found[place].append(node)
                if inner and node.children:
                    stack.append((node, inner))
        for nodes in found:
            nodes.sort(key=lambda node: node.order)
        return dict(zip(self.names, found))


def texts(nodes: list[Element]) -> list[str]:
    """Direct text nodes of all elements."""
    return [text for node in nodes for text in node.texts()]


def attributes(nodes: list[Element], name: str) -> list[str]:
    """The attribute's values where it is there."""
    return [node.attrs[name] for node in nodes if name in node.attrs]


def first(values: list[str]) -> str | None:
    return values[0] if values else None


def resolve(base: str | None, href: str | None):
    """Standard relative-reference resolution of ``href`` against ``base``."""
    if href is None:
        return None
    if not base:
        return href
    try:
        return urljoin(base, href.strip())
    except ValueError:
        return None


# ---------------------------------------------------------------- layouts


SEED = Selectors({"facet": "//input[name=nh]"})

CLASSIFIED_INDEX = Selectors({
    "row": "//div[class=content]//li[class=result-row]",
    "row_link": "//div[class=content]//li[class=result-row]//a",
    "banner": "//h4[class=ban nearby]",
    "next": "//a[class=button next]",
})

OWNER_INDEX = Selectors({
    "header": "//section[data-highlight-map-id]/header[class=listing-header]",
    "card": "//section[data-highlight-map-id]/header[class=listing-header]/a",
    "card_link": "//section[data-highlight-map-id]/header[class=listing-header]//a",
    "next": "//a[rel=next]",
})

CLASSIFIED_DETAIL = Selectors({
    "time": "//div[class=postinginfos]//time[class=date timeago]",
    "desc": "//section[id=postingbody]",
    "title_main": "//span[id=titletextonly]",
    "title_suffix": "//span[class=postingtitletext]/small",
    "info": "//div[class=postinginfos]//p[class=postinginfo]",
    "price": "//section[class=body]//span[class=price]",
    "map": "//div[class=mapbox]/div[id=map]",
    "attr": "//div[class=mapAndAttrs]//p[class=attrgroup]/span",
    "image": "//div[id=thumbs]//img",
})

TIMES = Selectors({"time": "//time"})

OWNER_DETAIL = Selectors({
    "desc": "//div[class=managed]",
    "title": "//title",
    "gallery": "//div[class=thumbnail-gallery]",
    "listedby": "//div[class=listing-owner-name]",
})

NEWSLETTER = Selectors({"props": "//div[data-react-props]"})

SWEPT = Selectors({
    "removed": "//section[class=body]//div[class=removed]",
    "body": "//body",
    "paragraph": "//p",
    "body_paragraph": "//body//p",
})


def siblings_after(root: Element, nodes: list[Element]):
    """For each of ``nodes`` the elements that follow it below the same parent."""
    wanted = {node.order for node in nodes}
    for parent in (root, *root.descendants()) if wanted else ():
        siblings = parent.elements()
        for i, node in enumerate(siblings):
            if node.order in wanted:
                yield siblings[i + 1:]


def seed_facets(html: str | None) -> list[str]:
    """Values of ``input`` elements named exactly 'nh', in document order."""
    return attributes(SEED.select(parse_html(html))["facet"], "value")


def classified_index(html: str | None, base: str | None) -> dict:
    """Result rows, nearby-banner pid and next-page link of a classified index page."""
    root = parse_html(html)
    found = CLASSIFIED_INDEX.select(root)
    rows = []
    for pos, li in enumerate(found["row"]):
        href = next((a.attrs["href"] for a in li.descendants() if a.tag == "a" and "href" in a.attrs), None)
        rows.append({"pos": pos, "pid": li.first_attr("data-pid"), "href": href, "url": resolve(base, href)})
    ban_pid, ban_order = None, None
    for siblings in siblings_after(root, found["banner"]):
        for sib in siblings:
            if sib.tag != "li":
                continue
            pid_node = sib if "data-pid" in sib.attrs else next((d for d in sib.descendants() if "data-pid" in d.attrs), None)
            if pid_node is not None:
                if ban_order is None or pid_node.order < ban_order:
                    ban_pid, ban_order = pid_node.attrs["data-pid"], pid_node.order
                break
    nxt = first(attributes(found["next"], "href"))
    return {"links": rows, "ban_pid": ban_pid, "next_href": nxt, "next_url": resolve(base, nxt) if nxt else None}


def owner_index(html: str | None, base: str | None) -> dict:
    """Listing links under highlighted sections' headers, and the next-page link, of an owner index page."""
    found = OWNER_INDEX.select(parse_html(html))
    rows = [{"pos": pos, "pid": None, "href": href, "url": resolve(base, href)} for pos, href in enumerate(attributes(found["card"], "href"))]
    nxt = first(attributes(found["next"], "href"))
    return {"links": rows, "ban_pid": None, "next_href": nxt, "next_url": resolve(base, nxt) if nxt else None}


def classified_detail(html: str | None) -> dict:
    """Raw listing fields of a classified detail page (texts; typed in Spark)."""
    found = CLASSIFIED_DETAIL.select(parse_html(html))
    return {
        "times": attributes(found["time"], "datetime"),
        "desc": " ".join(texts(found["desc"])),
        "title_main": first(texts(found["title_main"])),
        "title_suffix": first(texts(found["title_suffix"])),
        "info_text": first(texts(found["info"])),
        "price": first(texts(found["price"])),
        "lat_text": first(attributes(found["map"], "data-latitude")),
        "lon_text": first(attributes(found["map"], "data-longitude")),
        "attrs": [" ".join(span.all_texts()) for span in found["attr"]],
        "image_urls": [img.attrs.get("src") for img in found["image"]],
    }


def page_times(html: str | None) -> list[str]:
    """``datetime`` attribute texts of every ``time`` element."""
    return attributes(TIMES.select(parse_html(html))["time"], "datetime")


def owner_detail(html: str | None) -> dict:
    """Raw listing fields of an owner-layout detail page."""
    found = OWNER_DETAIL.select(parse_html(html))
    first_divs = [next((c for c in gallery.elements() if c.tag == "div"), None) for gallery in found["gallery"]]
    return {
        "desc": " ".join(texts([child for node in found["desc"] for child in node.elements() if child.tag != "h3"])),
        "title": first(texts(found["title"])),
        "id": first(attributes([div for div in first_divs if div], "data-listing")),
        "listedby": first(texts(found["listedby"])),
    }


def newsletter_props(html: str | None):
    """The (entity-decoded) ``data-react-props`` attribute of the first ``div`` that has one."""
    return first(attributes(NEWSLETTER.select(parse_html(html))["props"], "data-react-props"))


def dead_page(html: str | None) -> bool:
    """A removed-posting box inside the body section, or a '404 error' paragraph text in any letter case."""
    found = SWEPT.select(parse_html(html))
    paragraphs = found["body_paragraph"] if found["body"] else found["paragraph"]
    return bool(found["removed"]) or any("404 error" in text.lower() for text in texts(paragraphs))


def index_anchor_hrefs(html: str | None, layout: str) -> list[str]:
    """hrefs of every ``a`` inside result rows (classified) or listing headers (owner)."""
    selectors, name = (OWNER_INDEX, "card_link") if layout == "owner" else (CLASSIFIED_INDEX, "row_link")
    return attributes(selectors.select(parse_html(html))[name], "href")
