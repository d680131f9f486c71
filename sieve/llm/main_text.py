"""The main text of web pages by a minimum cut.

A page is read as a row of text blocks. A linear classifier says how far each
block looks like content or like boilerplate; these costs are the capacities
from the source and to the sink. Blocks that stand beside each other, or under
the same element, are tied by edges, so that labels change rarely. The minimum
cut, found by maximum flow, parts content from boilerplate at the least total
cost: a short line between paragraphs stays, a long notice among links goes.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sieve.llm.common import slices, table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page's prose.
HIDDEN = frozenset("head title script style template noscript iframe object svg select button textarea "
                   "canvas audio video datalist annotation annotation-xml".split())
#: Formulas stand in the middle of sentences; their annotations repeat them.
MATH = frozenset("math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mlabeledtr "
                 "mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub "
                 "msubsup msup mtable mtd mtext mtr munder munderover none".split())
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()) | MATH
#: Elements that end when another one of their kind begins beside them, and the
#: elements within which that holds.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
            "th": {"tr", "table"}, "a": {"body"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
CONTENT_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset({"nav", "footer", "aside", "form", "menu", "dialog", "header"})
#: Words in class, id and role that speak for boilerplate or for content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert complementary consent contentinfo "
    "cookie cookies copyright dialog gdpr login modal newsletter notice notices notification pagination popup promo "
    "promotion share sharing signup skip social sponsor sponsored subscribe subscription widget".split())
#: Words for texts by others or about other things, which may be articles too.
OTHER_TEXTS = frozenset(
    "comment commentlist comments discussion disqus recommended related replies reply respond".split())
#: Words for parts of a page, which also name the layout of what contains such a part.
LAYOUT_WORDS = frozenset(
    "banner breadcrumb breadcrumbs footer header masthead menu nav navbar navigation search sidebar toolbar".split())
CONTENT_WORDS = frozenset("article articlebody content entry main post story text".split())
#: Words for an article, whose header has its title.
ARTICLE_WORDS = frozenset("article entry post story".split())
#: Words that say another word isn't about the element itself ("has-sidebar").
NOT_OWN = frozenset("has no with without".split())

CONTENT_COST, BOILERPLATE_COST, OUTSIDE_COST = 6.0, -8.0, -3.0
#: Words cost less than all edges of a block together (5), so that the cut decides.
#: What speaks for content within an element counts only above some cost: an article
#: element above that of other texts, a word above that of a boilerplate word.
OTHER_TEXT_COST, WORD_COST, FORM_COST, LAYOUT_COST = -4.5, -4.2, -4.0, -2.0
BESIDE, SAME_PARENT = 1.0, 1.5
#: Makes up for what a single word costs on a page without longer texts.
FEW_WORDS = 1.2


TAG = re.compile(r"</?[a-zA-Z][^\s/>]*")
ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
TAG_END = re.compile(r"[\s/]*>")
#: What is left of tags in a tail of a page in which no tag ends.
BROKEN = re.compile(r"""</?[a-zA-Z][^\s<]*(?:\s+[^\s<=]+\s*=\s*(?:"[^"<]*"?|'[^'<]*'?|[^\s<]*))*""")
#: Elements that hold plain text up to their end tag, tags of others included.
PLAIN = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
         for tag in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}


@dataclass(slots=True)
class Block:
    text: str
    linked: float  # share of the characters that stand in links
    heading: bool
    cue: float  # cost by the elements around it; 0 if they say nothing
    parent: int


@dataclass(slots=True)
class Element:
    tag: str
    cue: float
    holder: int  # number of the element whose paragraphs stand beside each other
    heading: bool


def _cue(tag: str, attrs: list[tuple[str, str | None]], outer: float) -> float:
    """What an element says about its text, else what those around it say."""
    if tag in ("html", "body") or tag in INLINE or outer > 0 and tag == "header":
        return outer  # the head of an article has its title
    names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())) if names else set()
    if words & NOT_OWN:
        words = set()
    if tag in BOILERPLATE_TAGS or ("hidden", None) in attrs:
        return min(outer, FORM_COST if tag == "form" else BOILERPLATE_COST)
    if outer > 0 or words & ARTICLE_WORDS:
        words = words - {"header"}
    if words & OTHER_TEXTS:
        return min(outer, OTHER_TEXT_COST)
    if words & BOILERPLATE_WORDS:
        return min(outer, WORD_COST)
    if tag in CONTENT_TAGS and outer > OTHER_TEXT_COST:
        return CONTENT_COST
    if words & LAYOUT_WORDS:
        return min(outer, LAYOUT_COST)
    return CONTENT_COST if words & CONTENT_WORDS and outer > WORD_COST else outer


class Blocks:
    """Cuts a page into blocks; copes with unclosed and stray tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open = [Element("", 0.0, 0, False)]
        self.count: Counter[str] = Counter()
        self.hidden = self.number = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            inner = self.open[-1]
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), inner.heading, inner.cue, inner.holder))
        self.parts, self.linked = [], 0

    def close(self, tag: str | None = None) -> None:
        """Close the innermost ``tag`` and all in it; without one, the page."""
        if tag is None:
            self.end_block()
            return
        while self.count[tag]:
            last = self.open.pop()
            self.count[last.tag] -= 1
            self.hidden -= last.tag in HIDDEN
            if last.tag == tag:
                break

    def start(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.count["p"]:
                self.close("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if self.count["head"] and tag not in IN_HEAD:
            self.close("head")
        if tag in SIBLINGS and self.count[tag]:
            for e in reversed(self.open):
                if e.tag == tag:
                    self.close(tag)
                    break
                if e.tag in SIBLINGS[tag]:
                    break
        self.number += 1
        outer = self.open[-1]
        beside = tag in INLINE or tag in HEADINGS or tag in ("p", "li")
        self.open.append(Element(tag, _cue(tag, attrs, outer.cue), outer.holder if beside else self.number,
                                 tag in HEADINGS or outer.heading))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close(tag)

    def data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data)


def read(html: str, page: Blocks) -> None:
    """Tell ``page`` about the tags and texts of a source, in linear time.

    Comments, declarations and marked sections of any kind are left out. One that
    never ends stops at the next ``>``, or with the page. Where no tag ends any more, what looks
    like one is left out and the words stay.
    """
    at, size, endless = 0, len(html), set()

    def after(end: str, start: int) -> int:
        """The place after the next ``end``; 0 if there is none. What is missing
        once is missing from there on and isn't looked for again."""
        found = -1 if end in endless else html.find(end, start)
        if found < 0:
            endless.add(end)
        return found + len(end) if found >= 0 else 0

    while at < size:
        tag = html.find("<", at)
        if tag < 0:
            tag = size
        if tag > at:
            page.data(unescape(html[at:tag]))
        if tag == size:
            return
        name = TAG.match(html, tag)
        if name is None:
            if html.startswith("<!--", tag):  # its end may overlap with its start
                at = after("-->", tag + 2) or after(">", tag)
            elif html.startswith(("<!", "<?", "</"), tag):
                at = after(">", tag)
            else:
                page.data("<")
                at = tag + 1
            if not at:
                return
            continue
        place, attrs, word = name.end(), [], name[0].lower().lstrip("</")
        while (end := TAG_END.match(html, place)) is None:
            found = ATTRIBUTE.match(html, place)
            if found is None or ">" in endless:
                page.data(unescape(BROKEN.sub(" ", html[tag:])))
                return
            attrs.append((found[1].lower(), next((unescape(v) for v in found.groups()[1:] if v is not None), None)))
            place = found.end()
        at = end.end()
        if html.startswith("</", tag):
            page.end(word)
            continue
        page.start(word, attrs)
        if word in PLAIN and word not in endless:
            if (close := PLAIN[word].search(html, at)) is not None:
                at = close.start()
            elif word in ("script", "style"):
                return
            else:
                endless.add(word)


def costs(blocks: list[Block]) -> list[float]:
    """How far each block looks like content (above 0) or boilerplate."""
    outside = OUTSIDE_COST if any(b.cue > 0 and not b.heading for b in blocks) else 0.0
    out = []
    for b in blocks:
        words = b.text.count(" ") + 1
        prose = (min(words, 40) / 10 - 1.2) + (b.text[-1] in ".!?…。”\"") + b.heading - 4 * b.linked
        weak = LAYOUT_COST <= b.cue <= 0
        out.append(outside + b.cue + prose if weak else b.cue + prose / 4)
    return out


def neighbours(blocks: list[Block]) -> list[dict[int, float]]:
    """Edge weights: to the next block, and to the next one of the same parent."""
    edges: list[dict[int, float]] = [{} for _ in blocks]
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        for j, weight in ((i - 1, BESIDE), (last.get(b.parent, -1), SAME_PARENT)):
            if j >= 0:
                edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + weight
        last[b.parent] = i
    return edges


def minimum_cut(cost: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """True for the blocks on the source's side of the minimum cut.

    A block whose cost exceeds all its edges together has the same label in
    every minimum cut, so it joins its terminal at once, and what is left falls
    apart into small graphs for the flow.
    """
    fixed = [abs(c) > sum(e.values()) for c, e in zip(cost, edges, strict=True)]
    if all(fixed):
        return [c > 0 for c in cost]
    excess = [0.0 if f else c + sum(w if cost[j] > 0 else -w for j, w in e.items() if fixed[j])
              for c, e, f in zip(cost, edges, fixed, strict=True)]
    left = [{} if f else {j: w for j, w in e.items() if not fixed[j]} for e, f in zip(edges, fixed, strict=True)]
    while True:
        level = _levels(excess, left)
        if not any(excess[i] < -1e-9 for i in level):
            return [c > 0 if f else i in level for i, (c, f) in enumerate(zip(cost, fixed, strict=True))]
        ways = {i: iter(list(left[i])) for i in level}
        for start in [i for i in level if level[i] == 0]:
            _push(start, excess, left, level, ways)


def _levels(excess: list[float], left: list[dict[int, float]]) -> dict[int, int]:
    """Distance from the source over edges with capacity left."""
    level = {i: 0 for i, x in enumerate(excess) if x > 1e-9}
    queue = deque(level)
    while queue:
        i = queue.popleft()
        for j, room in left[i].items():
            if room > 1e-9 and j not in level:
                level[j] = level[i] + 1
                queue.append(j)
    return level


def _push(start: int, excess: list[float], left: list[dict[int, float]], level: dict[int, int],
          ways: dict[int, Iterator[int]]) -> None:
    """Send the excess of ``start`` along shortest ways to blocks that lack it."""
    path = [start]
    while path and excess[start] > 1e-9:
        i = path[-1]
        if excess[i] < -1e-9:
            flow = min([excess[start], -excess[i], *(left[a][b] for a, b in zip(path, path[1:]))])
            excess[start] -= flow
            excess[i] += flow
            for a, b in zip(path, path[1:]):
                left[a][b] -= flow
                left[b][a] = left[b].get(a, 0.0) + flow
            ways.update((a, iter([b, *ways[a]])) for a, b in zip(path, path[1:]))
            path = [start]
            continue
        step = next((j for j in ways[i] if left[i][j] > 1e-9 and level.get(j) == level[i] + 1), None)
        if step is None:
            path.pop()
        else:
            path.append(step)


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, joined by empty lines."""
    page = Blocks()
    read(html or "", page)
    page.close()
    cost = costs(page.blocks)
    keep = minimum_cut(cost, neighbours(page.blocks))
    if not any(keep):  # a page of a few words: what nothing speaks against
        cost = [c + FEW_WORDS if b.cue >= 0 else c for b, c in zip(page.blocks, cost, strict=True)]
        keep = minimum_cut(cost, neighbours(page.blocks))
    return "\n\n".join(b.text for b, k in zip(page.blocks, keep, strict=True) if k)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The main text of every page, from its whole source.

    Returns a row per input row: ``id_col``, ``url_col``, ``text`` and
    ``n_chars``. Character references are decoded, white space within a block
    becomes one space, blocks keep their order and are parted by an empty line.
    A null or empty page, or one without content, has an empty text. Repeated
    rows are treated alike; other columns are ignored.
    """
    source = pages.select(id_col, url_col, html_col)
    types = [f.dataType.simpleString() for f in source.schema]
    schema = f"`{id_col}` {types[0]}, `{url_col}` {types[1]}, text string, n_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], [id_col, url_col, "text", "n_chars"])

    return source.mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main texts of all ``pages``."""
    return extract_main_text(table(spark, sf_dir, "pages"))
