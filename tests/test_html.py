"""The page reader on each retailer layout and its untidy variants."""

from pricelake.functions.html import parse_page

# The markup below is made up for the tests, in the three listing layouts.
ALDI_PAGE = """
<h6 class="facet-checkbox"> Ice Cream (12)</h6>
<span class="align-left text-capitalize"> Brand</span>
<h6 class="facet-checkbox">Acme (7)</h6>
<h6 class="facet-checkbox">Giannis (3)</h6>
<h6 class="facet-checkbox">Vegan (2)</h6>
<h6 class="facet-checkbox">Vegetarian (9)</h6>
<span class="d-flex-inline pt-2">of 3</span>
<a class="p text-default-font" title="Fish &amp; Chips">x</a>
<div class="text-gray-small">400g</div><span class="h4 bold"><span>£2.50</span></span>
<a class="p text-default-font" title="Lemon">x</a><span class="h4">£0.30</span>
<a class="p text-default-font" title="Peas">x</a>
<div class="text-gray-small">900g</div><span class="h4">£1.09</span>
"""

TESCO_TILE = "styled__StyledVerticalTile-sc-1r1v9f3-1 iAEUS"
TESCO_TEXT = "styled__Text-sc-1i711qa-1 bsLJsh ddsweb-link__text"
TESCO_PRICE = ("text__StyledText-sc-1jpzi8m-0 gyHOWz ddsweb-text "
               "styled__PriceText-sc-v0qv7n-1 cXlRF")
TESCO_PAGE = f"""
<div class="{TESCO_TILE}">
  <span class="{TESCO_TEXT}"> Rye Loaf 800g </span>
  <p class="{TESCO_PRICE}">£1.40</p>
</div>
<div class="{TESCO_TILE}">
  <span class="{TESCO_TEXT}">Bagels</span>
</div>
<div class="{TESCO_TILE}"></div>
<span class="{TESCO_TEXT}">12</span>
"""

OCADO_PAGE = """
<div class="total-product-number">3 products</div>
<ul>
  <li class="fops-item fops-item--cluster">
    <h4 class="fop-title" title=" Berry Tart ">Berry...</h4>
    <span class="fop-catch-weight">450g</span><span class="fop-price">£4.25</span>
  </li>
  <li class="fops-item--advert"></li>
</ul>
"""


def test_aldi_lists_pager_and_facets():
    out = parse_page("aldi", ALDI_PAGE)
    assert out["names"] == ["Fish & Chips", "Lemon", "Peas"]
    assert out["prices"] == ["£2.50", "£0.30", "£1.09"]
    assert out["weights"] == ["400g", "900g"]
    assert out["pager_texts"] == ["of 3"]
    assert out["facets"] == [" Ice Cream (12)", "Acme (7)", "Giannis (3)", "Vegan (2)",
                             "Vegetarian (9)"]
    assert out["brand_at"] == 1
    assert out["error"] is None


def test_aldi_link_without_title_is_recorded_as_null():
    html = ALDI_PAGE.replace('title="Lemon"', "")
    assert parse_page("aldi", html)["names"] == ["Fish & Chips", None, "Peas"]


def test_aldi_reordered_classes_do_not_match_exact_selector():
    html = '<a class="text-default-font p" title="X">x</a>'
    assert parse_page("aldi", html)["names"] == []


def test_aldi_without_brand_heading_has_no_anchor():
    html = ALDI_PAGE.replace(" Brand</span>", "Brands</span>")
    assert parse_page("aldi", html)["brand_at"] is None


def test_markup_inside_scripts_is_not_read():
    html = ('<script>document.write("<span class=\\"h4\\">£0.00</span>")</script>'
            '<span class="h4">£1.00</span>')
    assert parse_page("aldi", html)["prices"] == ["£1.00"]


def test_unclosed_tags_extend_to_their_parent():
    html = '<div><span class="h4">£1<span class="h4">£2</div>'
    assert parse_page("aldi", html)["prices"] == ["£1£2", "£2"]


def test_tesco_tiles_fill_sentinels():
    out = parse_page("tesco", TESCO_PAGE)
    assert out["names"] == ["Rye Loaf 800g", "Bagels", "N/A"]
    assert out["prices"] == ["£1.40", "Out of Stock", "Out of Stock"]
    assert out["weights"] == []
    assert out["pager_texts"][-1] == "12"


def test_ocado_tiles_and_total():
    out = parse_page("ocado", OCADO_PAGE)
    assert out["names"] == ["Berry Tart", "N/A"]
    assert out["prices"] == ["£4.25", "N/A"]
    assert out["weights"] == ["450g", "N/A"]
    assert out["pager_texts"] == ["3 products"]


def test_missing_and_empty_documents_are_marked():
    assert parse_page("aldi", None)["error"] == "no_html"
    assert parse_page("tesco", "")["error"] == "empty_html"
    truncated = parse_page("ocado", OCADO_PAGE[:120])
    assert truncated["error"] is None


def test_unknown_marked_section_does_not_cut_the_page():
    page = ALDI_PAGE.replace('<a class="p text-default-font" title="Lemon">',
                             '<![x[ y ]]><a class="p text-default-font" title="Lemon">')
    assert parse_page("aldi", page) == parse_page("aldi", ALDI_PAGE)
