"""The main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root of its page, such as
``body/article/p``.  Text length and punctuation are added up per path: body
text is long and punctuated, menus and notices are not.  A path's ratio is
smoothed with that of the element around it, which lifts headings between
paragraphs, then fused with what tag, class and link text say about its role.
Texts on paths that reach a share of the page's best ratio are the main text.
List items and table cells lie on paths of their own: they and other short
blocks are smoothed with the running text of the nearest element that holds
some, so that they stay with the paragraphs around them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import corpus

MIN_SHARE = 0.2
# Running text has at least this share of the best ratio on its page.
RUNNING_SHARE = 0.5
# Elements that begin a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
    "option p pre section select summary table tbody td tfoot th thead tr ul".split())
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
NEVER = frozenset("button head label menu nav option select".split())
# Elements that are page furniture unless they hold most of the page's text.
BESIDE = frozenset("aside dialog form".split())
# Elements that are never page furniture, whatever their class says.
CONTENT = frozenset("html body main article".split())
# Elements that hold articles; a header is part of one inside these only.
ARTICLE = frozenset(("article", "main"))
# Names in class, id and role that mark page furniture.  Each of their words is
# one of these or says no more than which part it is, so that cookie-notice and
# site-footer are furniture, but no-sidebar and comments-open are not.
_others = (r"ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|login|masthead|menu|modal|nav|navbar|"
           r"navigation|newsletter|notices?|pager|pagination|popup|promo\w*|related|search|share|sharing|"
           r"sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget")
# These never hold an article, however long they are.
_always = r"comments?|disqus|replies|footer"
_before = r"(?:(?:site|page|post|article|main|global|top|bottom|left|right|reader|user)[_-]+)*"
_after = r"(?:list|area|section|wrap|wrapper|container|block|box|thread|form|inner|links|items?|body)"


def _named(words: str, any_word: str) -> re.Pattern:
    return re.compile(rf"(?<!\S){_before}(?:{words})(?:[_-]+(?:{any_word}|{_after}))*(?!\S)", re.IGNORECASE)


FURNITURE = _named(f"{_others}|{_always}", f"{_others}|{_always}")
NEVER_NAMED = _named(_always, f"{_others}|{_always}")
_token = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_role = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_hidden = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.IGNORECASE)
_marks = re.compile(r"[.,;:!?…。，、！？]")


class Path:
    """What is known of one path: its text, punctuation, links and role."""

    __slots__ = ("parent", "tag", "never", "beside", "furniture", "article", "link", "chars", "marks",
                 "linked", "pieces", "inside")

    def __init__(self, parent: Path | None, tag: str, rest: str):
        self.parent, self.tag = parent, tag
        self.article = tag in ARTICLE or parent is not None and parent.article
        role = " ".join(a or b or c for a, b, c in _role.findall(rest)) if rest else ""
        self.never = (parent is not None and parent.never or tag in NEVER or tag == "footer"
                      or tag not in CONTENT and bool(NEVER_NAMED.search(role)))
        self.beside = tag not in CONTENT and (
            tag in BESIDE or tag == "header" and not self.article or bool(FURNITURE.search(role))
            or bool(rest and _hidden.search(rest)))
        self.furniture = False
        self.link = tag == "a" or parent is not None and parent.link
        self.chars = self.marks = self.linked = self.pieces = self.inside = 0


def _find_furniture(paths: list[Path]) -> None:
    """Set ``furniture`` on all paths, of which parents come first."""
    for p in reversed(paths):
        p.inside += 0 if p.never else p.chars
        if p.parent is not None:
            p.parent.inside += p.inside
    for p in paths:
        p.furniture = (p.never or p.parent is not None and p.parent.furniture
                       or p.beside and 2 * p.inside <= paths[0].inside)


def _pieces(html: str) -> tuple[list[tuple[int, Path, str]], list[Path]]:
    """(block number, path, text) of each piece of text, and all paths."""
    root = Path(None, "", "")
    paths: dict[tuple[int, str, str], Path] = {}
    stack = [("", root)]
    found, block, last = [], 0, 0

    def take(text: str) -> None:
        if text and not text.isspace():
            found.append((block, stack[-1][1], unescape(text)))
        elif text:
            found.append((block, stack[-1][1], " "))

    for match in _token.finditer(html):
        take(html[last:match.start()])
        last = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            block += 1
        if match["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag == "br":
            found.append((block, stack[-1][1], " "))
        if tag in BLOCKS:  # a block ends an open paragraph, a list item the one before
            closes = {"p", tag} if tag in ("li", "dt", "dd", "option", "tr", "td", "th") else {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in closes:
                    del stack[depth:]
                    break
                if stack[depth][0] in ("table", "ul", "ol", "div", "article", "section"):
                    break
        if tag not in VOID:
            parent, rest = stack[-1][1], match["rest"].strip()
            key = (id(parent), tag, rest)
            if key not in paths:
                paths[key] = Path(parent, tag, rest)
            if not rest.endswith("/"):
                stack.append((tag, paths[key]))
    take(html[last:])
    return found, [root, *paths.values()]


def _running_text(paths: list[Path], ratio: dict[Path, float]) -> dict[Path, float]:
    """The best ratio of the running text that each element holds.

    Elements hold the running text directly below them, articles all inside.
    """
    texts = {p for p in paths if p.chars and not p.furniture and 2 * p.linked <= p.chars}
    least = RUNNING_SHARE * max((ratio[p] for p in texts), default=0.0)
    held: dict[Path, float] = {}
    inside: dict[Path, float] = {}
    for p in reversed(paths):  # parents come first, so all below an element is known by its turn
        own = ratio[p] if p in texts and ratio[p] >= least else 0.0
        best = max(own, inside.get(p, 0.0))
        if p.tag in ARTICLE and inside.get(p, 0.0):
            held[p] = inside[p]
        if p.parent is not None and best:
            inside[p.parent] = max(inside.get(p.parent, 0.0), best)
            if own:
                held[p.parent] = max(held.get(p.parent, 0.0), own)
    return held


def main_text(html: str | None, min_share: float = MIN_SHARE) -> str:
    """The blocks of main text in page order, joined by blank lines.

    White space inside a block is one space.  A page without text, or null,
    gives an empty string.
    """
    found, paths = _pieces(html or "")
    for _, path, text in found:
        n = len(text.strip())
        path.chars += n
        path.pieces += n > 0
        path.marks += len(_marks.findall(text))
        path.linked += n if path.link else 0
    _find_furniture(paths)
    ratio = {p: log1p(p.chars / max(p.pieces, 1)) * (1 + log1p(p.marks / max(p.pieces, 1)))
             for p in paths}
    around: dict[Path | None, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for p in reversed(paths):  # all text inside an element, weighted by its length
        around[p][0] += ratio[p] * p.chars
        around[p][1] += p.chars
        if p.parent is not None:
            around[p.parent][0] += around[p][0]
            around[p.parent][1] += around[p][1]
    has_article = any(p.article and p.chars and not p.furniture for p in paths)
    running = _running_text(paths, ratio)
    score, lifted, nearest = {}, {}, {None: None}
    for p in paths:
        total, chars = around[p.parent]
        own = (ratio[p] + (total / chars if chars else 0.0)) / 2
        role = not p.furniture and (p.article or not has_article)
        role *= 1 - p.linked / p.chars if p.chars and not p.article else 1
        score[p] = own * role
        holder = nearest[p.parent]
        nearest[p] = p if p in running else holder
        lifted[p] = max(own, (ratio[p] + running.get(holder, 0.0)) / 2) * role
    least = min_share * max(score.values())
    blocks: dict[int, list[str]] = {}
    for block, path, text in found:
        if lifted[path] > 0 and lifted[path] >= least or text == " " and block in blocks:
            blocks.setdefault(block, []).append(text)
    texts = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of ``html`` to the ``page_id`` and ``url`` of each row.

    Repeated rows give repeated results; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"),
                 pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())],
                ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every captured page and its length."""
    return extract_main_text(corpus.read(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
