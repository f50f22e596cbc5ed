"""The main text of web pages by tag-path ratios.

Text blocks of a page that share a tag path (``article/section/p``) tend to
have the same role. For each path, the text length and the punctuation per
block are taken, less what lies in links, and fused into one ratio. The sums of
these ratios tell which part of the page holds the content:

* ``article`` and ``main`` elements count several times as much as text outside
  of them. The heaviest one is the content, together with others that weigh
  nearly as much, as on pages with several stories. Teasers and comments, which
  are often small ``article`` elements, are not.
* Otherwise it is the smallest element around the blocks with the best ratios.

All text of the content element is kept, however short or linked, as table cells
and reference lists are part of an article. Around it, ratios are smoothed over
neighbouring blocks in page order, so that a heading profits from the text it
heads, and blocks over a share of the page's best ratio are content too.

Elements whose names say that they hold comments, adverts and the like have tag
paths of their own and are left out, unless they hold nearly the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from math import log1p

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Share of the page's best ratio that a block needs.
THRESHOLD = 0.1
#: Share of the best ratio from which a block tells where the content is.
CENTRAL = 0.5
#: How many times more than text outside the text of an article or main element weighs.
MAIN_WEIGHT = 9
#: Share of the heaviest article's weight from which another one is a story of its own, not a teaser or a comment.
OTHER_STORY = 0.25
#: Least share of a page's text outside parts with names of furniture. With less, those names do not count.
LEAST_UNNAMED = 0.04

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[/a-zA-Z][^<>]*\Z""",
    re.S)
#: Elements whose text never belongs to the main text.
_NEVER = frozenset("head nav footer aside button select noscript template svg iframe object audio video menu dialog".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Elements that a new element of the same kind ends, besides an open paragraph.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
#: Elements of running text. Their id is an anchor to link to and says nothing about their role.
_RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote figure dt dd td th tr".split())
#: Parts of a whole page. A form around them is the page's, not a form to fill in.
_PAGE_PARTS = frozenset("main article header footer nav h1".split())

_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HREF = re.compile(r"(?<![\w-])href\s*=", re.I)
#: Words that mark furniture of a page where a name starts or ends with them, and some that must be the whole name.
_FURNITURE = re.compile(
    r"""ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|sidebar|footer|masthead|breadcrumbs?|comments?|disqus|respond|"""
    r"""cookies?|consent|notice|popup|modal|share|sharing|social|related|recommended|subscribe|newsletter|signup|login|pagination|pager|"""
    r"""complementary|contentinfo""", re.I)
_FURNITURE_ALONE = re.compile(r"side-bar|notification|alert|search|widget|toolbar", re.I)
#: Names that start with these tell what a part has or lacks, not what it is.
_STATES = frozenset("no not non has with without is hide show".split())
_WORDS = re.compile(r"[-_:]+|(?<=[a-z])(?=[A-Z])")
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """A run of text between block tags: its element's number, its text, and how much of that is linked."""

    element: int
    text: str
    linked: int


@dataclass
class Page:
    """The blocks of a page in order, and its elements, each after the one around it.

    Element 0 is the page. ``path`` numbers the tag paths, ``story`` is the
    innermost article or main element around (0 if none).
    """

    blocks: list[Block] = field(default_factory=list)
    parent: list[int] = field(default_factory=lambda: [0])
    path: list[int] = field(default_factory=lambda: [0])
    story: list[int] = field(default_factory=lambda: [0])
    named: list[bool] = field(default_factory=lambda: [False])
    form: list[bool] = field(default_factory=lambda: [False])

    def only(self, blocks: list[Block]) -> Page:
        """The page with fewer blocks."""
        return replace(self, blocks=blocks)

    def sums(self, values: list[float]) -> list[float]:
        """For each element, the sum of the values of the blocks in it."""
        total = [0.0] * len(self.parent)
        for b, value in zip(self.blocks, values):
            total[b.element] += value
        for e in range(len(total) - 1, 0, -1):
            total[self.parent[e]] += total[e]
        return total

    def inside(self, marked: list[bool]) -> list[bool]:
        """For each block, whether a marked element is around it."""
        within = marked[:]
        for e in range(1, len(within)):
            within[e] = within[e] or within[self.parent[e]]
        return [within[b.element] for b in self.blocks]


@dataclass
class _Open:
    """An open element, and what holds for all that is in it. ``block`` is the place of the innermost block element in the stack."""

    tag: str
    number: int = 0
    block: int = 0
    hidden: bool = False
    linked: bool = False
    form: int = 0


def _is_furniture(tag: str, attributes: str) -> bool:
    """Whether a name in class, id or role says that an element is furniture of the page."""
    for kind, *value in _NAMES.findall(attributes):
        if kind.lower() == "id" and tag in _RUNNING:
            continue
        for name in "".join(value).split():
            words = _WORDS.split(name)
            if _FURNITURE_ALONE.fullmatch(name) or words[0].lower() not in _STATES and (_FURNITURE.fullmatch(words[0]) or _FURNITURE.fullmatch(words[-1])):
                return True
    return False


def parse(text: str) -> Page:
    """The blocks of a page, without scripts and other parts that are never main text. Takes time in proportion to the page."""
    page = Page()
    stack = [_Open("")]
    places: dict[str, list[int]] = {}  # of open elements in the stack, by tag
    paths: dict[tuple[int, str, bool], int] = {}
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        words = _SPACE.sub(" ", html.unescape("".join(parts))).strip() if parts else ""
        if words:
            page.blocks.append(Block(stack[stack[-1].block].number, words, min(linked, len(words))))
        parts.clear()
        linked = 0

    def leave(place: int) -> None:
        while len(stack) > place:
            places[stack.pop().tag].pop()

    at = 0
    while True:
        tag = _TAG.search(text, at)
        piece = text[at : tag.start() if tag else len(text)]
        if piece and not stack[-1].hidden:
            parts.append(piece)
            linked += len(piece) * stack[-1].linked
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW and not tag[1]:
            end = re.compile(rf"</{name}\s*>", re.I).search(text, at)
            at = end.end() if end else len(text)
            continue
        if name in _VOID:
            parts.append(" ")
            continue
        if name not in _INLINE:
            close()
        if name in ("html", "body"):  # both are the page, whatever their class; a body ends an open head
            leave(1 if name == "body" and not tag[1] else len(stack))
            continue
        if tag[1]:
            if places.get(name):
                leave(places[name][-1])
            continue
        outer = stack[-1]
        if name in _INLINE:
            new = _Open(name, outer.number, outer.block, outer.hidden, outer.linked or name == "a" and bool(_HREF.search(tag[3])), outer.form)
        else:
            while stack[outer.block].tag == "p" or stack[outer.block].tag in _ENDS.get(name, ()):
                leave(outer.block)
                outer = stack[-1]
            above, number = stack[outer.block].number, len(page.parent)
            main = name in ("article", "main") or 'role="main"' in tag[3]
            named = name != "main" and bool(tag[3]) and _is_furniture(name, tag[3])
            page.parent.append(above)
            page.path.append(paths.setdefault((page.path[above], name, named), len(paths) + 1))
            page.story.append(number if main else page.story[above])
            page.named.append(named)
            page.form.append(name == "form")
            if name in _PAGE_PARTS:
                page.form[outer.form] = False
            # An article's own header holds its title.
            hidden = outer.hidden or name in _NEVER or name == "header" and not page.story[above]
            new = _Open(name, number, len(stack), hidden, outer.linked, number if name == "form" else outer.form)
        places.setdefault(name, []).append(len(stack))
        stack.append(new)
    close()
    return page


def _path_ratios(page: Page) -> list[float]:
    """Each block's tag-path ratio: text length and punctuation per block of its path, fused. Paths of mere links have none."""
    totals: dict[int, list[int]] = {}
    for b in page.blocks:
        t = totals.setdefault(page.path[b.element], [0, 0, 0])
        for k, value in enumerate((1, len(b.text) - b.linked, len(_PUNCTUATION.findall(b.text)))):
            t[k] += value
    fused = {path: log1p(length / n) * (1 + log1p(marks / n)) for path, (n, length, marks) in totals.items()}
    return [fused[page.path[b.element]] for b in page.blocks]


def _smooth(ratios: list[float]) -> list[float]:
    """Ratios lifted by those of their neighbours. A block next to furniture is no worse for it, and mere links gain nothing."""
    padded = [*ratios[:1], *ratios, *ratios[-1:]]
    return [max(r, (padded[i] + 2 * r + padded[i + 2]) / 4) if r else r for i, r in enumerate(ratios)]


def _without_furniture(page: Page) -> list[bool]:
    """For each block, whether it is outside forms and elements with names of furniture."""
    lengths = [len(b.text) for b in page.blocks]
    within = page.sums(lengths)
    most = (1 - LEAST_UNNAMED) * within[0]
    form = page.inside(page.form)
    named = page.inside([n and w <= most for n, w in zip(page.named, within)])
    if sum(k for k, n in zip(lengths, named) if not n) < LEAST_UNNAMED * within[0]:
        named = [False] * len(named)
    return [not (f or n) for f, n in zip(form, named)]


def content(page: Page, threshold: float = THRESHOLD) -> list[Block]:
    """The blocks of the part of a page that holds its content, by the ratios of their tag paths."""
    ratios = _path_ratios(page)
    kept = _without_furniture(page)
    page = page.only([b for b, k in zip(page.blocks, kept) if k])
    ratios = [r for r, k in zip(ratios, kept) if k]

    weight: dict[int, float] = {}
    for b, r in zip(page.blocks, ratios):
        weight[page.story[b.element]] = weight.get(page.story[b.element], 0) + r
    outside = weight.pop(0, 0)
    heaviest = max(weight, key=weight.__getitem__, default=0)
    if heaviest and MAIN_WEIGHT * weight[heaviest] >= outside:
        whole = {s for s, w in weight.items() if w >= OTHER_STORY * weight[heaviest]}
        around, s = set(), heaviest
        while s := page.story[page.parent[s]]:
            around.add(s)
        candidates = [(b, r) for b, r in zip(page.blocks, ratios) if page.story[b.element] in whole or page.story[b.element] in around]
        is_whole = [page.story[b.element] in whole for b, _ in candidates]
    elif outside:
        candidates = [(b, r) for b, r in zip(page.blocks, ratios) if not page.story[b.element]]
        central = CENTRAL * max(r for _, r in candidates)
        page = page.only([b for b, _ in candidates])
        is_central = [r >= central for _, r in candidates]
        count = page.sums(is_central)
        home = max(e for e, n in enumerate(count) if n == count[0])  # the innermost element around all central blocks
        if count[0] == 1 and page.parent[home]:  # a single paragraph is not all of its article
            home = page.parent[home]
        if home:
            is_whole = page.inside([e == home for e in range(len(count))])
        else:  # the content has no element of its own, but ends where menus and the like begin
            first, last = is_central.index(True), len(is_central) - is_central[::-1].index(True)
            is_whole = [first <= i < last for i in range(len(is_central))]
    else:
        return []
    smooth = _smooth([r for _, r in candidates])
    least = threshold * max(smooth)
    return [b for (b, _), r, w in zip(candidates, smooth, is_whole) if w or r and r >= least]


def main_text(threshold: float = THRESHOLD) -> Callable[[Column | str], Column]:
    """A column function: HTML to its main text, one line per block.

    Character references are decoded and white space within a block becomes one
    space. A null or empty page, or one without content, gives an empty text.
    Text without any markup is one block. Each row is judged by itself, so
    repeated pages give the same text.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(["\n".join(b.text for b in content(parse(p.as_py() or ""), threshold)) for p in pages], pa.string())

    return extract
