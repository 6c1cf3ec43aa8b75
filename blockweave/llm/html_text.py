"""Main text of web pages by tag-path ratios.

A page's text is cut into blocks, each under a path of tags from the root. For each
path, the text length and the number of punctuation marks per block are fused into
one ratio: articles have long blocks with many marks, menus short ones with few. The
ratios are smoothed over the tree, so that a short heading gains from the paragraphs
in the same container, and paths above a threshold are the content. Containers
that say what they are (menus, footers, forms, adverts, reader comments) are left
out from the start. A class such as "no-sidebar" names something else than its
container, so one that holds most of the page's text stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.sources.tables import read_table

#: A path is content if its smoothed ratio is at least this share of the page's largest.
THRESHOLD = 0.3

_TOKEN = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|[^<]+|<""", re.I | re.S)
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")
_SPACE = re.compile(r"\s+")
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea noscript template title iframe svg math object".split())
LEFT_OUT = set("nav header footer aside menu dialog button select option fieldset head".split())
#: Start tags that end an open element of their own kind.
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Start tags before which an open paragraph ends.
ENDS_PARAGRAPH = set("address article aside blockquote center details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_LEFT_OUT_ROLE = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|comments?|replies|disqus|sidebar|widget|menu|nav|navbar|navigation"
    r"|breadcrumbs?|footer|header|masthead|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|subscription|share|sharing|social"
    r"|related|recommended|login|signup|search|contentinfo|complementary|pagination|toolbar)(?![a-z])", re.I)


@dataclass
class _Named:
    """A form, or a container whose class, id or role has a word of those left out."""

    depth: int
    parent: int
    only_name: bool = False  # whether it has no other names
    has_article: bool = False
    form: bool = False
    has_paragraph: bool = False  # of a form: whether there are paragraphs right in it
    length: int = 0  # of the text in it
    out: bool = False


class Paths:
    """The page's tag paths as a tree, so that a block needs only a number. ``html`` and ``body`` are no steps; path 0 is the root."""

    def __init__(self) -> None:
        self.parent, self.depth = [0], [0]
        self._numbers: dict[tuple[int, str], int] = {}

    def below(self, path: int, tag: str) -> int:
        if tag in ("html", "body"):
            return path
        number = self._numbers.setdefault((path, tag), len(self.parent))
        if number == len(self.parent):
            self.parent.append(path)
            self.depth.append(self.depth[path] + 1)
        return number


def blocks(page: str) -> tuple[list[tuple[int, str]], Paths]:
    """(path, text) of every block outside the containers that are left out, in page order, and the paths."""
    found: list[tuple[int, str]] = []
    paths = Paths()
    stack: list[tuple[str, int]] = []  # the open elements and their paths
    places: dict[str, list[int]] = {}  # where in the stack each tag is open
    hidden = 0  # depth from which the stack is left out; 0: nowhere
    named = [_Named(0, 0)]  # the page itself, then the containers whose names tell against them
    within: list[int] = []  # of each block, the innermost of these
    inner = 0
    parts: list[str] = []
    at = 0

    def end_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append((stack[-1][1] if stack else 0, text))
            within.append(inner)
        parts.clear()

    def close(to: int) -> None:
        nonlocal hidden, inner
        end_block()
        while len(stack) > to:
            places[stack.pop()[0]].pop()
        while named[inner].depth > to:
            inner = named[inner].parent
        if hidden > to:
            hidden = 0

    while m := _TOKEN.match(page, at):
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            if not m[0].startswith("<") or m[0] == "<":
                if not hidden:
                    parts.append(m[0])
            continue
        if m[1] or m[4]:
            if name not in INLINE and places.get(name):
                close(places[name][-1])
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in EMPTY:
            parts.append(" ")
        elif name not in INLINE:
            own = CLOSES_ITSELF.get(name, set()) | ({"p"} if name in ENDS_PARAGRAPH else set())
            if stack and stack[-1][0] in own:
                close(len(stack) - 1)
            end_block()
            places.setdefault(name, []).append(len(stack))
            stack.append((name, paths.below(stack[-1][1] if stack else 0, name)))
        if name not in RAW | EMPTY | INLINE and not hidden:
            roles = " ".join(r.strip("\"'") for r in _ROLE.findall(m[3] or m[6] or ""))
            if name in LEFT_OUT:
                hidden = len(stack)
            elif name in ("article", "main"):
                named[inner].has_article = True
            elif name == "form":
                named.append(_Named(len(stack), inner, form=True))
                inner = len(named) - 1
            elif name == "p":
                named[inner].has_paragraph = True
            elif name not in ("html", "body") and _LEFT_OUT_ROLE.search(roles):
                named.append(_Named(len(stack), inner, all(map(_LEFT_OUT_ROLE.fullmatch, roles.split()))))
                inner = len(named) - 1
    end_block()
    return _without_named(found, within, named), paths


def _without_named(found: list[tuple[int, str]], within: list[int], named: list[_Named]) -> list[tuple[int, str]]:
    """The blocks outside the named containers that are not the page's main part."""
    for (_, text), i in zip(found, within, strict=True):
        named[i].length += len(text)
    for c in reversed(named[1:]):  # a container comes after the one around it
        named[c.parent].has_article |= c.has_article
        # reader comments may be longer than the article: what has no other name and no article is no main part
        # some sites put the whole page into one form, which then has paragraphs or an article
        c.out = (c.only_name or c.form and not c.has_paragraph) and not c.has_article
        if not c.out:
            named[c.parent].length += c.length
    for c in named[1:]:
        c.out |= named[c.parent].out or 2 * c.length <= named[0].length
    return [block for block, i in zip(found, within, strict=True) if not named[i].out]


def content_paths(found: list[tuple[int, str]], paths: Paths) -> set[int]:
    """The paths whose smoothed ratio of text and punctuation reaches the threshold.

    Every path lends its ratio to all others, times the square of the share of its
    container in which they lie too. What lies outside any container lends a quarter
    to the paths inside one.
    """
    sums: dict[int, list[int]] = {}
    for path, text in found:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += 1
        s[1] += len(text)
        s[2] += len(_PUNCTUATION.findall(text))
    ratio = {path: length / n * (1 + marks / n) ** 0.5 for path, (n, length, marks) in sums.items()}

    # the most that a path in or below each container lends for every step shared with it
    lent = [0.0] * len(paths.parent)
    outside = 0.0
    for path, own in ratio.items():
        container = paths.parent[path]
        if container:
            lent[container] = max(lent[container], own / paths.depth[container] ** 2)
        else:
            outside = max(outside, own)
    for c in range(len(lent) - 1, 0, -1):  # a container comes after the one around it
        lent[paths.parent[c]] = max(lent[paths.parent[c]], lent[c])
    gained = [outside / 4] * len(lent)
    for c in range(1, len(lent)):
        gained[c] = max(gained[paths.parent[c]], lent[c] * paths.depth[c] ** 2)
    gained[0] = outside
    most = max(ratio.values(), default=0)
    return {path for path, own in ratio.items() if max(own, gained[paths.parent[path]]) >= THRESHOLD * most}


def main_text(page: str | None) -> str:
    """The article of a page as one line, its blocks joined by spaces; empty for none."""
    found, paths = blocks(page or "")
    kept = content_paths(found, paths)
    return " ".join(text for path, text in found if path in kept)


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of column ``html``, in place of a column of that name. A null page has an empty text."""
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extracted(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
