"""Main text of web pages by minimum-cut labelling.

A page is a sequence of text blocks. What a block looks like and where it
stands gives the cost of calling it content or boilerplate; blocks that are
neighbours, or siblings in the document tree, cost something to label
differently. The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from hotgrid.llm.common import batch_of

#: Elements whose content is never text of the page. Those of ``_RAW`` hold no elements: only their own end tag ends them.
_UNSEEN = frozenset("noscript template svg select button head".split())
_RAW = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in ("script", "style", "iframe", "textarea", "title")}
#: What can stand in a head; anything else begins the body.
_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Start tags that end a drawing left open.
_NOT_DRAWN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strike strong "
    "sub sup table tt u ul var article aside footer header main nav section".split()
)
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""display\s*:\s*none|\bhidden\b(?!\s*=\s*["']?(?:false|until))|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the key closes an open element of these names.
_CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Log-odds that text below such an element is content.
_TAG_ODDS = {"article": 4.0, "main": 3.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0, "header": -5.0}
_GOOD = re.compile(r"^(article|content|post|entry|story|main|body|text)s?$")
_BAD = re.compile(
    r"^(ads?|adverts?|advertisement|advertising|adsense|banner|sponsor(ed)?|promo(tion)?|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|header|masthead|"
    r"comments?|replies|respond|disqus|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|subscription|signup|login|share|sharing|social|"
    r"related|recommended|widget|toolbar|pagination|pager|copyright|legal|search|complementary|contentinfo|banner|alert|tags)$"
)
#: What follows in a name tells how the page is laid out, not what the element is: has-sidebar, no-header.
_ABOUT_LAYOUT = frozenset("has no with without".split())
#: Names of page areas; among other words (content-sidebar-wrap) they may name what surrounds both area and article.
_AREA = re.compile(r"^(nav|navbar|navigation|menu|sidebar|footer|header|masthead|banner|toolbar|search)$")
#: Words that say nothing of their own in a name: cookie-notice-box is a notice, tags-politics is about politics.
_PLAIN = frozenset(
    "article articles area bar block body bottom box button buttons col column container content desktop form global group icon icons inner item items js layout left link "
    "links list local main mobile outer page panel post posts primary right row secondary section site title top wrap wrapper".split()
)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Block:
    """Text between two block-level tags, the open elements around it, and how much of it is links."""

    path: tuple[int, ...]
    odds: float
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(unescape("".join(self.pieces)).split())


def _element_odds(tag: str, attributes: str, inside: bool, around: tuple[float, float, float]) -> tuple[float, float, float]:
    """Log-odds of the text in an element, from it and those ``around``; ``inside``: it stands in an article.

    In three parts: what hides the text, what holds for all in the element, and
    what an article in it overrules. A main element overrules all but the first.
    """
    hidden, firm, loose = around
    if tag in ("article", "main"):
        loose = 0.0
        if tag == "main":
            firm = max(0.0, firm)
    if tag == "form":  # some pages are one form
        loose += _TAG_ODDS[tag]
    elif tag != "header" or not inside:
        firm += _TAG_ODDS.get(tag, 0.0)
    if attributes:
        if _HIDDEN.search(attributes):
            hidden -= 12
        for names in _NAMES.findall(attributes):
            areas = good = bad = False
            for name in "".join(names).split():
                words = [p.lower() for p in _PARTS.findall(name)]
                words = words[: next((i for i, w in enumerate(words) if w in _ABOUT_LAYOUT), len(words))]
                found = [w for w in words if _BAD.match(w)]
                # What a name means stands at its end, or beside words that mean little.
                if not found or found[-1] != words[-1] and not all(w in found or w in _PLAIN or w.isdigit() for w in words):
                    good = good or any(map(_GOOD.match, words))
                elif len(found) < len(words) and all(map(_AREA.match, found)):
                    areas = True
                else:
                    bad = True
            if (bad or areas) and tag not in ("body", "html", "article", "main"):
                if bad and good:  # post social: its text decides
                    pass
                elif bad:
                    firm -= 12
                else:
                    loose -= 12
            elif good:
                firm += 2
    return hidden, firm, loose


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order."""
    open_: list[tuple[str, int, tuple[float, float, float]]] = []  # name, number, log-odds with those of the elements around it
    blocks: list[Block] = []
    current: Block | None = None
    number = links = articles = at = 0
    unseen: list[int] = []  # places in open_ of elements whose text is not seen

    def close(i: int) -> None:
        nonlocal articles
        articles -= sum(t == "article" for t, _, _ in open_[i:])
        del open_[i:]
        while unseen and unseen[-1] >= i:
            unseen.pop()

    while token := _TOKEN.match(html, at):
        at = token.end()
        if (text := token["text"]) is not None:
            if unseen and open_[-1][0] == "head" and not text.isspace():
                close(len(open_) - 1)
            if unseen:
                continue
            if current is None:
                current = Block(tuple(n for _, n, _ in open_), sum(open_[-1][2]) if open_ else 0.0)
                blocks.append(current)
            current.pieces.append(text)
            current.linked += len(text) * (links > 0)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        drawn = False
        if unseen and not token["close"]:
            if open_[-1][0] == "head" and tag not in _HEAD:
                close(len(open_) - 1)
            elif open_[unseen[-1]][0] == "svg":
                drawn = True
                if tag in _NOT_DRAWN and not any(t in ("foreignobject", "desc") for t, _, _ in open_[unseen[-1] :]):
                    close(unseen[-1])
                    drawn = False
            elif tag == "button" == open_[unseen[-1]][0]:
                close(unseen[-1])
        if (drawn or tag == "svg") and token["rest"].endswith("/"):
            continue
        if tag in _RAW and not token["close"]:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if unseen and tag in _INLINE:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if token["close"] else 1
            continue
        if token["close"]:
            i = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            # Text goes on after an unseen element within it.
            if tag not in _UNSEEN and (not unseen or i is not None and i < unseen[0]):
                current = None
            if i is not None:
                close(i)
            continue
        if not unseen and tag not in _UNSEEN:
            current = None
        if tag in _VOID:
            continue
        while open_ and open_[-1][0] in _CLOSES.get(tag, ()):
            open_.pop()
        if tag in _UNSEEN:
            unseen.append(len(open_))
        number += 1
        odds = _element_odds(tag, token["rest"], articles > 0, open_[-1][2] if open_ else (0.0, 0.0, 0.0))
        articles += tag == "article"
        open_.append((tag, number, odds))
    return [b for b in blocks if b.text]


def log_odds(block: Block) -> float:
    """How much likelier the block is content: its place, its length, its sentences, its links."""
    text = block.text
    linked = block.linked / max(1, sum(map(len, block.pieces)))
    sentence = text[-1] in ".!?:;…\"'”»)"
    return block.odds + min(2.0, len(text) / 60) + 0.7 * sentence - 4.0 * linked


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the source side of a minimum cut.

    A node's positive odds are its capacity from the source, negative ones its
    capacity to the sink; ``edges`` (a, b, capacity) run both ways. Each source
    pushes its flow along shortest paths. Where a search finds no way to the
    sink, no later one finds one either, so what it reached is settled.
    """
    near: list[dict[int, float]] = [{} for _ in odds]
    for a, b, c in edges:
        near[a][b] = near[a].get(b, 0.0) + c
        near[b][a] = near[b].get(a, 0.0) + c
    room = [max(0.0, -o) for o in odds]
    side = [False] * len(odds)
    for s, supply in enumerate(odds):
        while supply > 1e-9 and not side[s]:
            came, queue, end = {s: s}, deque([s]), None
            while queue and end is None:
                a = queue.popleft()
                for b, c in near[a].items():
                    if c > 1e-9 and b not in came and not side[b]:
                        came[b] = a
                        if room[b] > 1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for a in came:
                    side[a] = True
                break
            path = [end]
            while path[-1] != s:
                path.append(came[path[-1]])
            flow = min(supply, room[end], *(near[a][b] for b, a in zip(path, path[1:], strict=False)))
            for b, a in zip(path, path[1:], strict=False):
                near[a][b] -= flow
                near[b][a] += flow
            supply -= flow
            room[end] -= flow
    return side


def main_text(html: str, smoothness: float = 0.7) -> str:
    """The page's content blocks, each with single spaces, joined by one space."""
    blocks = blocks_of(html)
    edges: list[tuple[int, int, float]] = []
    last_in: dict[int, int] = {}
    for i, b in enumerate(blocks):
        if i:
            before = blocks[i - 1].path
            shared = sum(x == y for x, y in zip(before, b.path, strict=False))
            edges.append((i - 1, i, smoothness * (shared + 1) / (max(len(before), len(b.path)) + 1)))
        parent = b.path[-2] if len(b.path) > 1 else 0
        if last_in.get(parent, i - 1) != i - 1:
            edges.append((last_in[parent], i, smoothness / 2))
        last_in[parent] = i
    return " ".join(b.text for b, content in zip(blocks, minimum_cut([log_odds(b) for b in blocks], edges), strict=True) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
        yield batch_of(("page_id", "url", "text"), (batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html), repeated rows included.

    Null and empty pages give an empty text, and so do those without an article.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
