"""Listing profiles: everything that is particular to one retailer's pages.

A profile is plain data.  It names the retailer's listing URL, how many pages a
category has, and where each field stands on a page.  One reader
(:mod:`pricelake.functions.html`) serves all profiles, so a new retailer needs a
profile and no code::

    profile = ListingProfile.from_dict(json.load(open("newmart.json")))
    extract_products(pages, profiles=[*PROFILES, profile])
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = ("token", "exact", "part")
PAGE_COUNTS = ("first_number", "last_number", "single_page")


@dataclass(frozen=True)
class Element:
    """Elements of ``tag`` with a class, and what is read from them.

    ``match`` compares ``css`` with one of the element's classes (``token``),
    with all of them in order (``exact``), or looks for it anywhere in the class
    attribute (``part``).  The text is read, or ``attribute`` if it is set.
    ``missing`` is the value of a tile that lacks the element.
    """

    tag: str
    css: str
    match: str = "token"
    attribute: str | None = None
    strip: bool = False
    missing: str | None = None

    def __post_init__(self):
        if self.match not in MATCHES:
            raise ValueError(f"match must be one of {MATCHES}, not {self.match!r}")


@dataclass(frozen=True)
class ListingProfile:
    """One retailer's listing.

    With ``tile`` a product's fields are those inside its tile.  Without it the
    page has three lists of fields, which are paired by position.  Pages are
    counted by the first number of the first ``pager`` text, by the last pager
    text if it is a number, or there is a ``single_page`` whose pager text
    states the number of products.  ``url`` holds ``{category}`` and ``{page}``.
    """

    retailer: str
    url: str
    name: Element
    price: Element
    weight: Element | None = None
    tile: Element | None = None
    pager: Element | None = None
    page_count: str = "first_number"
    facet: Element | None = None
    brand_heading: Element | None = None
    brand_heading_text: str = ""

    def __post_init__(self):
        if self.page_count not in PAGE_COUNTS:
            raise ValueError(f"page_count must be one of {PAGE_COUNTS}, not {self.page_count!r}")

    @classmethod
    def from_dict(cls, values: dict) -> ListingProfile:
        """A profile from nested dictionaries, as a JSON file holds them."""
        known = {f.name for f in fields(cls)}
        unknown = set(values) - known
        if unknown:
            raise ValueError(f"unknown profile entries: {sorted(unknown)}")
        return cls(**{k: Element(**v) if isinstance(v, dict) else v for k, v in values.items()})


# The listings of the three retailers, as their sites write them.
PROFILES = (
    ListingProfile(
        retailer="aldi",
        url="https://groceries.aldi.co.uk/en-GB/{category}?&page={page}",
        name=Element("a", "p text-default-font", "exact", attribute="title"),
        price=Element("span", "h4"),
        weight=Element("div", "text-gray-small"),
        pager=Element("span", "d-flex-inline pt-2", "exact"),
        facet=Element("h6", "facet-checkbox"),
        brand_heading=Element("span", "align-left text-capitalize", "exact"),
        brand_heading_text=" Brand",
    ),
    ListingProfile(
        retailer="tesco",
        url="https://www.tesco.com/groceries/en-GB/shop/{category}/all?page={page}",
        tile=Element("div", "styled__StyledVerticalTile-sc-1r1v9f3-1 iAEUS", "exact"),
        name=Element("span", "styled__Text-sc-1i711qa-1 bsLJsh ddsweb-link__text", "exact",
                     strip=True, missing="N/A"),
        price=Element("p", "text__StyledText-sc-1jpzi8m-0 gyHOWz ddsweb-text "
                           "styled__PriceText-sc-v0qv7n-1 cXlRF", "exact",
                      strip=True, missing="Out of Stock"),
        pager=Element("span", "styled__Text-sc-1i711qa-1 bsLJsh ddsweb-link__text", "exact",
                      strip=True),
        page_count="last_number",
    ),
    ListingProfile(
        retailer="ocado",
        url="https://www.ocado.com/browse/m-s-at-ocado-294578/{category}?display=2400",
        tile=Element("li", "fops-item", "part"),
        name=Element("h4", "fop-title", attribute="title", strip=True, missing="N/A"),
        price=Element("span", "fop-price", strip=True, missing="N/A"),
        weight=Element("span", "fop-catch-weight", strip=True, missing="N/A"),
        pager=Element("div", "total-product-number"),
        page_count="single_page",
    ),
)


def retailers_with(profiles: Iterable[ListingProfile], **wanted) -> Column:
    """Condition: the row's ``retailer`` has a profile with these values."""
    names = [p.retailer for p in profiles
             if all(getattr(p, k) == v for k, v in wanted.items())]
    return F.col("retailer").isin(names)
