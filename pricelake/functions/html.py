"""Read one captured listing page into field lists, as its profile says.

Pages are untidy: unclosed tags, markup inside scripts, entities, large data
blobs.  Spark's ``xpath`` needs well-formed XML, so pages are tokenized with
the standard library's ``html.parser`` and a stack of open elements, the way
a lenient tree builder would: void tags never open, an end tag closes the
most recent open element of its name (and everything opened inside it), an
end tag with no open element of its name is ignored, and script or style
content is raw text that is neither markup nor visible text.

Where each field stands is data (:mod:`pricelake.functions.layouts`); nothing
here knows a retailer.  This module is plain Python so it can be tested without
Spark; Spark calls :func:`parse_page` once per page inside ``mapInArrow``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser

from pricelake.functions.layouts import PROFILES, Element, ListingProfile

# Tags that never hold content, so they never open an element.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen",
    "link", "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex",
    "nextid", "spacer",
})
RAW_TEXT_TAGS = frozenset({"script", "style"})
FIELDS = ("name", "price", "weight")
ROLES = (*FIELDS, "tile", "pager", "facet", "brand_heading")


class _Open:
    """An element on the stack; ``parts`` collects its text if a rule reads it."""

    __slots__ = ("tag", "attrs", "parts", "tile")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs = tag, attrs
        self.parts = None
        self.tile = None


def _matches(rule: Element, raw_class: str) -> bool:
    if rule.match == "part":
        return rule.css in raw_class
    classes = raw_class.split()
    return rule.css in classes or (rule.match == "exact" and " ".join(classes) == rule.css)


def _value(rule: Element, el: _Open | None) -> str | None:
    """What ``rule`` reads from an element, or its stand-in for none."""
    if el is None:
        return rule.missing
    value = el.attrs.get(rule.attribute) if rule.attribute else "".join(el.parts)
    if value is None:
        return rule.missing
    return value.strip() if rule.strip else value


@lru_cache(maxsize=64)
def _rules_by_tag(profile: ListingProfile) -> dict[str, list[tuple[str, Element]]]:
    rules = defaultdict(list)
    for role in ROLES:
        rule = getattr(profile, role)
        if rule is not None:
            rules[rule.tag].append((role, rule))
    return dict(rules)


class _PageReader(HTMLParser):
    """Collects the elements that a profile's rules find, in document order."""

    def __init__(self, profile: ListingProfile):
        super().__init__(convert_charrefs=True)
        self.rules, self.in_tiles = _rules_by_tag(profile), profile.tile is not None
        # List items may stay unclosed; where they are tiles, the next one ends them.
        self.items_end = self.in_tiles and profile.tile.tag == "li"
        self.stack, self.capturing, self.raw_depth = [], [], 0
        self.found = {role: [] for role in ROLES}
        self.beside = []  # for each name: the first price and weight before the next name
        self.facets_before = []

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...`` up to the next ``>``, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, closes_now=tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, closes_now=True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._close_from(i)
                return

    def handle_data(self, data):
        if not self.raw_depth:
            for el in self.capturing:
                el.parts.append(data)

    def _open(self, tag, attrs, closes_now):
        if self.items_end and tag == "li":
            self._end_open_item()
        el = _Open(tag, {k: v or "" for k, v in attrs})
        rules = self.rules.get(tag)
        if rules:
            raw_class = el.attrs.get("class", "")
            for role, rule in rules:
                if _matches(rule, raw_class):
                    self._found(role, rule, el)
        self.stack.append(el)
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
        if closes_now:
            self._close_from(len(self.stack) - 1)

    def _end_open_item(self):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag in ("ul", "ol"):
                return
            if self.stack[i].tag == "li":
                self._close_from(i)
                return

    def _close_from(self, first):
        for el in self.stack[first:]:
            if el.tag in RAW_TEXT_TAGS:
                self.raw_depth -= 1
            if el.parts is not None:
                self.capturing.remove(el)
        del self.stack[first:]

    def _found(self, role, rule, el):
        if rule.attribute is None and role != "tile" and el.parts is None:
            el.parts = []
            self.capturing.append(el)
        if role == "tile":
            el.tile = {}
            self.found[role].append(el.tile)
        elif self.in_tiles and role in FIELDS:
            for outer in self.stack:
                if outer.tile is not None:
                    outer.tile.setdefault(role, el)
        else:
            self.found[role].append(el)
            if role == "name":
                self.beside.append({})
            elif role in FIELDS and self.beside:
                self.beside[-1].setdefault(role, el)
            elif role == "brand_heading":
                self.facets_before.append(len(self.found["facet"]))


def parse_page(retailer: str, html: str | None,
               profiles: Iterable[ListingProfile] = PROFILES) -> dict:
    """Field lists of one page, as the retailer's profile reads them.

    Returns ``names``, ``prices``, ``weights``, ``pager_texts``, ``facets``,
    ``brand_at`` (facets before the Brand heading, None without it) and
    ``error``, set for a missing or empty document and for a retailer without a
    profile.  Where fields are page-wide lists, ``own_prices`` and
    ``own_weights`` hold for each name what stands between it and the next one.
    """
    out = {"names": [], "prices": [], "weights": [], "pager_texts": [], "facets": [],
           "brand_at": None, "error": None, "own_prices": [], "own_weights": []}
    profile = next((p for p in profiles if p.retailer == retailer), None)
    if not html:
        out["error"] = "no_html" if html is None else "empty_html"
        return out
    if profile is None:
        out["error"] = "no_profile"
        return out
    page = _PageReader(profile)
    page.feed(html)
    page.close()
    for role in FIELDS:
        rule = getattr(profile, role)
        if rule is None:
            continue
        places = ([tile.get(role) for tile in page.found["tile"]] if page.in_tiles
                  else page.found[role])
        out[f"{role}s"] = [_value(rule, el) for el in places]
        if not page.in_tiles and role != "name":
            out[f"own_{role}s"] = [_value(rule, own.get(role)) for own in page.beside]
    for role, name in (("pager", "pager_texts"), ("facet", "facets")):
        rule = getattr(profile, role)
        out[name] = [_value(rule, el) for el in page.found[role]]
    for el, before in zip(page.found["brand_heading"], page.facets_before):
        if "".join(el.parts) == profile.brand_heading_text:
            out["brand_at"] = before
            break
    return out
