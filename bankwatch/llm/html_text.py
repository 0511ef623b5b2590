"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the page's root. For each
path the text length, the share of link text and the punctuation are summed up
over the page. Running text collects on few paths with long, punctuated pieces;
menus and notices spread over paths with short ones. A path's two ratios are
fused into one score, smoothed over the paths beside it. The paths above a
threshold show which elements hold the article; all text in these belongs to it,
short list items and table cells too. What lies in the article's elements
without being part of it, such as comments, is left out by the names of
elements, where the scores or the page's structure bear them out.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.common import whole_text

# A path counts as content from this share of the page's best score.
THRESHOLD = 0.2
# Share of the best neighbouring score that a path is lifted by.
SMOOTHING = 0.5

# Elements whose text is never shown as prose.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title"}
# Elements around an article that are not part of it.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}
# The same, by an element's class, id or role. Only whole names count: "no-sidebar" or "article-header" say nothing.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "cookie", "cookies",
               "consent", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
               "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe"}
# Parts of names that mark an element wherever they stand, as in "comment-list", unless it holds the headline or an article.
ASIDE_PARTS = {"advert", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "footer",
               "navbar", "navigation", "newsletter", "sidebar", "sponsored"}
# Parts that say that an element has no such thing, or something else about it.
STATES = {"closed", "has", "hidden", "hide", "no", "off", "open", "with", "without"}
# Elements that hold the article, whatever they are called.
AROUND = {"html", "body", "main", "article"}
HEADLINE = {"h1", "main", "article"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A start tag ends an open element of these kinds, if no element of the last kinds lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
        "option": ({"option"}, {"select"})}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？…]")


class _Element:
    """An open or closed element; its path is a number that elements with the same tags and names share."""

    __slots__ = ("tag", "parent", "path", "hinted", "chars", "linked", "holds_headline")

    def __init__(self, tag: str, parent: int, path: int, hinted: bool):
        self.tag, self.parent, self.path, self.hinted = tag, parent, path, hinted
        self.chars = self.linked = 0
        self.holds_headline = tag in HEADLINE and not hinted


class _Page:
    """Blocks of text and the elements around them, read in one pass.

    Nothing here looks through all open elements, so deep nesting costs no more
    than flat pages.
    """

    def __init__(self, page: str):
        self.elements = [_Element("", -1, 0, False)]
        self.paths = {(-1, ""): 0}
        self.above = [0]  # of each path, the one that it continues
        self.blocks: list[tuple[str, int, int]] = []  # text, link characters, innermost element
        self._stack: list[tuple[str, int, bool]] = []  # tag, element, whether it lies beside the article
        self._open: dict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open
        self._beside = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._read(page)

    def _block(self):
        text = " ".join(html.unescape("".join(self._pieces)).split())
        if text and not self._beside:
            self.blocks.append((text, min(self._linked, len(text)), self._stack[-1][1] if self._stack else 0))
        self._pieces.clear()
        self._linked = 0

    def _take(self, text: str):
        self._pieces.append(text)
        if self._open["a"]:
            self._linked += len(text)

    def _close(self, depth: int):
        """End the open elements from ``depth`` on."""
        for tag, _, beside in reversed(self._stack[depth:]):
            self._open[tag].pop()
            self._beside -= beside
        del self._stack[depth:]

    def _innermost(self, tags) -> int:
        return max((self._open[t][-1] for t in tags if self._open[t]), default=-1)

    def _start(self, tag: str, attributes: str):
        closes, within = ENDS.get(tag, ({"p"}, {"table", "button", "object"}) if tag not in INLINE else (set(), set()))
        if (ended := self._innermost(closes)) > self._innermost(within):
            self._close(ended)
        if attributes.rstrip().endswith("/"):
            return
        given = {w for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}
        kinds = {tag} & ASIDE | given & ASIDE_NAMES if tag not in AROUND else set()
        if self._open["article"] or self._open["main"]:  # an article's own header holds its headline
            kinds.discard("header")
        element = outer = self._stack[-1][1] if self._stack else 0
        if tag not in INLINE:
            parts = [{w for w in re.split(r"[^a-z0-9]+", name) if w} for name in given]
            hinted = tag not in ("html", "body", "main") and tag not in HEADINGS and any(
                p & ASIDE_PARTS and not p & STATES for p in parts)
            key = self.elements[outer].path, ".".join([tag, *sorted(set().union(*parts))])
            path = self.paths.setdefault(key, len(self.paths))
            if path == len(self.above):
                self.above.append(key[0])
            element = len(self.elements)
            self.elements.append(_Element(tag, outer, path, hinted))
        self._open[tag].append(len(self._stack))
        self._stack.append((tag, element, bool(kinds)))
        self._beside += bool(kinds)

    def _read(self, page: str):
        at = 0
        while mark := _MARKUP.search(page, at):
            if mark.start() > at:
                self._take(page[at:mark.start()])
            at = mark.end()
            tag = (mark[2] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                self._block()
            if tag == "br":
                self._pieces.append(" ")
            if mark[1]:
                if self._open[tag]:
                    self._close(self._open[tag][-1])
            elif tag == "svg" and mark[3].endswith("/"):
                continue  # a drawing without contents has no end tag
            elif tag in RAW:
                end = _RAW_END[tag].search(page, at)
                at = end.end() if end else len(page)
            elif tag not in VOID:
                self._start(tag, mark[3])
        self._take(page[at:])
        self._block()


def _without_asides(page: _Page) -> list[tuple[str, int, int]]:
    """The blocks that no hinted element holds, except in elements that also hold the headline or an article."""
    elements = page.elements
    for e in reversed(elements[1:]):
        if e.holds_headline:
            elements[e.parent].holds_headline = True
    beside = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        beside[i] = beside[e.parent] or (e.hinted and not e.holds_headline)
    return [b for b in page.blocks if not beside[b[2]]] or page.blocks


def _path_scores(page: _Page, found: list[tuple[str, int, int]]) -> tuple[dict[int, float], dict[int, float]]:
    """Each path's fused ratio, as it is and smoothed by the best of the paths beside it."""
    sums = defaultdict(lambda: [0, 0, 0, 0])
    in_article = [False] * len(page.elements)
    for i, e in enumerate(page.elements[1:], 1):
        in_article[i] = in_article[e.parent] or e.tag in ("article", "main")
    weight = {}
    for text, linked, element in found:
        path = page.elements[element].path
        weight[path] = 2 if in_article[element] else 1
        for i, n in enumerate((len(text), linked, len(_PUNCTUATION.findall(text)), 1)):
            sums[path][i] += n
    score = {p: math.log1p((chars - links) / n) * math.log(2 + marks / n) * math.log(2 + chars - links) * weight[p]
             for p, (chars, links, marks, n) in sums.items()}
    best_beside: dict[int, float] = defaultdict(float)
    for path, own in score.items():
        best_beside[page.above[path]] = max(best_beside[page.above[path]], own)
    return score, {p: own + SMOOTHING * best_beside[page.above[p]] for p, own in score.items()}


def _article_elements(page: _Page, found: list[tuple[str, int, int]], content: list[bool]) -> list[bool]:
    """Which elements hold the article, from the blocks that are surely ``content``.

    That is the outermost article or main element around such a block. Without
    one it is the element that the block's own lies in, and those around it for
    as long as they add less text than they hold and no lists of links. The
    page's body also holds menus, so of its parts only those count that are not
    mostly links.
    """
    elements = page.elements
    for text, linked, element in found:
        elements[element].chars += len(text)
        elements[element].linked += linked
    for e in reversed(elements[1:]):
        elements[e.parent].chars += e.chars
        elements[e.parent].linked += e.linked
    inside, marked, top = [False] * len(elements), [0] * len(elements), [0] * len(elements)
    part = [0] * len(elements)  # the outermost element below the body
    for i, e in enumerate(elements[1:], 1):
        outer = elements[e.parent]
        marked[i] = marked[e.parent] or (i if e.tag in ("article", "main") else 0)
        if e.tag not in ("html", "body"):
            part[i] = part[e.parent] or i
            text, links = outer.chars - e.chars, outer.linked - e.linked
            top[i] = top[e.parent] if part[e.parent] and text <= e.chars and 2 * links <= text else i
    whole_page = False
    for (_, _, element), sure in zip(found, content, strict=True):
        holder = elements[element].parent
        if sure and marked[element]:
            inside[marked[element]] = True
        elif sure and holder > 0 and part[holder]:
            inside[top[holder]] = True
        elif sure:
            whole_page = True
    if whole_page:
        for _, _, element in found:
            if (own := part[element]) and 2 * elements[own].linked <= elements[own].chars:
                inside[own] = True
    for i, e in enumerate(elements[1:], 1):
        inside[i] = inside[i] or inside[e.parent]
    return inside


def main_text(page: str) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    read = _Page(page)
    found = _without_asides(read)
    score, smooth = _path_scores(read, found)
    least = THRESHOLD * max(smooth.values(), default=0.0)
    paths = [read.elements[element].path for _, _, element in found]
    content = [smooth[p] >= least and score[p] > 0 for p in paths]
    inside = _article_elements(read, found, content)
    return "\n".join(text for (text, _, element), sure in zip(found, content, strict=True) if sure or inside[element])


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text`` instead of the markup column, from each whole page.

    Null and empty pages, and pages without running text, give an empty text.
    Character references are decoded, white space in a block becomes one space,
    blocks are joined by a line feed. An existing ``text`` column is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(*kept, whole_text(html_column).alias("text"))

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(kept))), texts], names=[*kept, "text"])

    return rows.mapInArrow(run, rows.schema)
