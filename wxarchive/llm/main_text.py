"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks. A linear classifier (what encloses a block, how much of it is link
text, how long it is) gives each block a capacity towards "content" or towards "boilerplate". Text
without any sign of boilerplate is content, however short.
Neighbouring blocks, and blocks of one parent, are tied by smoothness capacities. The minimum cut
between the two terminals is the labelling that breaks the least evidence altogether, so a short
line amid an article stays with it and a long notice amid menus does not.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>|<[!?/][^>]*+>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAIN_ROLE = re.compile(r"\brole\s*=\s*[\"']?main\b", re.IGNORECASE)

# Elements whose content is never text of the page; those of the first set hold raw characters.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp"}
_UNSEEN = {"head", "template", "svg", "math", "select", "button", "object", "canvas", "audio", "video"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var",
}
# An opening tag ends an open element of its own group.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}

# Evidence for content (positive) and for boilerplate (negative), added up over what encloses a block.
_TAG_EVIDENCE = {"article": 4, "main": 3, "nav": -8, "aside": -8, "footer": -8, "header": -8, "fieldset": -5, "menu": -6, "dialog": -8}
_FORM = -3.0
_NAME_EVIDENCE = {
    "ad": -8, "ads": -8, "advert": -8, "adverts": -8, "advertisement": -8, "advertising": -8, "sponsor": -8, "sponsored": -8, "promo": -7,
    "banner": -7, "comment": -10, "comments": -10, "respond": -8, "disqus": -10, "replies": -8, "cookie": -9, "cookies": -9, "consent": -9,
    "gdpr": -9, "notice": -7, "popup": -8, "modal": -8, "newsletter": -8, "subscribe": -8, "signup": -8, "login": -6, "share": -7, "sharing": -7,
    "social": -7, "sidebar": -8, "widget": -6, "related": -7, "recommended": -7, "breadcrumb": -7, "breadcrumbs": -7, "pagination": -7, "pager": -7,
    "menu": -7, "nav": -7, "navbar": -8, "navigation": -8, "footer": -7, "masthead": -6, "header": -6, "copyright": -6, "disclaimer": -5,
    "toolbar": -6, "search": -5, "contentinfo": -8, "complementary": -8, "article": 3, "post": 2, "entry": 2, "story": 3, "content": 1, "main": 2,
    "body": 1,
}
# A name with one of these tells how a page is laid out ("with-sidebar", "comments-open"), not what an element holds.
_LAYOUT = {"has", "with", "without", "no", "open", "closed", "enabled", "disabled", "layout"}
# Together with a word for content, these name what surrounds both ("content-sidebar-wrap").
_AROUND = {"wrap", "wrapper", "container", "outer", "inner", "page", "grid", "row"}
# What may follow the word that counts: "comment-list" holds comments, but "social-studies" are no share buttons.
_ENDINGS = _AROUND | {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "content", "form", "icons", "item", "items", "left", "link", "links",
    "list", "main", "menu", "panel", "post", "posts", "right", "section", "site", "slot", "text", "title", "top", "unit", "zone",
}
_OUTSIDE_ARTICLE = -4.0
_NEXT_BLOCK, _SAME_PARENT = 0.8, 0.6


@dataclass
class _Element:
    """An open tag; `named` is what its names tell, `evidence` what its tag does."""

    tag: str
    key: int
    parent: _Element | None = None
    evidence: float = 0.0
    named: float = 0.0
    article: bool = False
    form: int = 0


@dataclass
class _Block:
    holder: _Element
    depth: int
    pieces: list[str] = field(default_factory=list)
    links: int = 0
    text: str = ""
    evidence: float = 0.0

    @property
    def heading(self) -> bool:
        return self.holder.tag in ("h1", "h2", "h3")


def _name_evidence(name: str) -> float:
    """What one class, id or role tells about an element."""
    words = [word.lower() for word in _NAME_PART.findall(name)]
    values = {word: _NAME_EVIDENCE[word] for word in words if word in _NAME_EVIDENCE}
    if name.lower() in _NAME_EVIDENCE:
        return _NAME_EVIDENCE[name.lower()]
    content = any(value > 0 for value in values.values())
    if not values or _LAYOUT & set(words) or content and (_AROUND & set(words) or "header" in words):
        return 0.0
    while len(words) > 1 and words[-1] in _ENDINGS and _NAME_EVIDENCE.get(words[-1], 0) >= 0:
        words.pop()
    return values.get(words[-1], 0.0)


def _names_evidence(attributes: str) -> float:
    found = [_name_evidence(name) for names in _NAMES.findall(attributes) for name in "".join(names).split()]
    return min(found, default=0.0) if min(found, default=0.0) < 0 else max(found, default=0.0)


def page_blocks(html: str) -> list[_Block]:
    """Text blocks of a page in order, with the evidence of what encloses them; unclosed tags are tolerated."""
    stack = [_Element("", 0)]
    blocks: list[_Block] = []
    current: _Block | None = None
    links = unseen = at = 0

    def add(text: str) -> None:
        nonlocal current
        if unseen or not text:
            return
        if current is None:
            if text.isspace():
                return
            holder = next(e for e in reversed(stack) if e.tag not in _INLINE)
            current = _Block(holder, len(stack))
            blocks.append(current)
        current.pieces.append(text)
        if links:
            current.links += len(text)

    def close(depth: int) -> None:
        nonlocal links, unseen
        for element in stack[depth:]:
            links -= element.tag == "a"
            unseen -= element.tag in _UNSEEN
        del stack[depth:]

    search = _TAG.search
    serial = 0
    while match := search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE and tag != "br":
            current = None
        elif tag in ("br", "td", "th"):
            add(" " if current else "")
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _VOID or attributes.endswith("/") and tag in _UNSEEN:
            continue
        if tag in _ENDS:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in _ENDS[tag]:
                    close(depth)
                    break
                if stack[depth].tag not in _INLINE:
                    break
        elif tag == "body":
            close(1)
        serial += 1
        above = stack[-1]
        element = _Element(tag, serial, above, article=above.article or tag in ("article", "main"), form=above.form or serial * (tag == "form"))
        element.evidence = 0 if tag == "header" and above.article else _TAG_EVIDENCE.get(tag, 0)
        if attributes and tag not in ("html", "body"):
            element.named = _names_evidence(attributes)
        if tag == "main" or attributes and _MAIN_ROLE.search(attributes):
            # What holds the main part is no sidebar, whatever its name.
            for outer in stack:
                outer.named = max(outer.named, 0.0)
        stack.append(element)
        links += tag == "a"
        unseen += tag in _UNSEEN
    add(html[at:])
    for block in blocks:
        block.text = " ".join(unescape("".join(block.pieces)).split())
    blocks = [b for b in blocks if b.text]
    _add_evidence(blocks)
    return blocks


def _add_evidence(blocks: list[_Block]) -> None:
    """Sum up the evidence of all that encloses each block.

    Signs that most of a page shares tell nothing: a form around half of all text is the page itself,
    and names that burden every block without a boilerplate tag are taken off all of them.
    """
    totals: dict[int, tuple[float, float]] = {0: (0.0, 0.0)}
    for block in blocks:
        chain, element = [], block.holder
        while element.key not in totals:
            chain.append(element)
            element = element.parent
        tags, names = totals[element.key]
        for element in reversed(chain):
            tags, names = tags + element.evidence, names + element.named
            totals[element.key] = tags, names
    free = [b for b in blocks if totals[b.holder.key][0] >= 0]
    shared = min(0.0, max((totals[b.holder.key][1] for b in free if b.links < len(b.text) / 2), default=0.0))
    sizes = Counter()
    for b in free:
        sizes[b.holder.form] += len(b.text)
    for b in blocks:
        small_form = b.holder.form and 2 * sizes[b.holder.form] < sizes.total()
        b.evidence = sum(totals[b.holder.key]) - shared + (_FORM if small_form else 0.0)


def _capacities(blocks: list[_Block]) -> list[float]:
    """The classifier's score of each block: a positive capacity ties it to content, a negative one to boilerplate."""
    declared = any(b.holder.article and b.evidence > 0 for b in blocks)
    found = []
    for b in blocks:
        size = len(b.text)
        value = b.evidence + 0.2 + min(2.0, size / 100)
        value -= 3.5 * min(1.0, b.links / size)
        value += 1.0 if b.heading else 0.0
        if declared and not b.holder.article:
            value += _OUTSIDE_ARTICLE
        found.append(value)
    return found


def _ties(blocks: list[_Block]) -> list[dict[int, float]]:
    """Smoothness capacities between blocks that follow one another or share a parent."""
    ties: list[dict[int, float]] = [{} for _ in blocks]

    def tie(i: int, j: int, capacity: float) -> None:
        ties[i][j] = ties[i].get(j, 0.0) + capacity
        ties[j][i] = ties[j].get(i, 0.0) + capacity

    last_of: dict[int, int] = {}
    for i, b in enumerate(blocks):
        if i:
            tie(i - 1, i, _NEXT_BLOCK / (1 + abs(b.depth - blocks[i - 1].depth)))
        parent = b.holder.parent.key if b.holder.parent else 0
        if parent in last_of:
            tie(last_of[parent], i, _SAME_PARENT)
        last_of[parent] = i
    return ties


def minimum_cut(capacities: list[float], ties: list[dict[int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut; `capacities` above 0 tie to the source, below to the sink.

    A node whose own capacity outweighs all its ties is settled at once and its ties become capacity
    of its neighbours, which never changes the cut. A maximum flow settles what remains.
    """
    own = list(capacities)
    ties = [dict(t) for t in ties]
    label: list[bool | None] = [None] * len(own)
    check = deque(range(len(own)))
    while check:
        i = check.popleft()
        if label[i] is None and abs(own[i]) >= sum(ties[i].values()):
            label[i] = own[i] > 0
            for j, capacity in ties[i].items():
                own[j] += capacity if label[i] else -capacity
                del ties[j][i]
                check.append(j)
            ties[i] = {}
    rest = {i: place for place, i in enumerate(i for i, known in enumerate(label) if known is None)}
    if rest:
        source, sink = len(rest), len(rest) + 1
        flow = _Flow(len(rest) + 2)
        for i, place in rest.items():
            if own[i]:
                flow.connect(*((source, place) if own[i] > 0 else (place, sink)), abs(own[i]), 0.0)
            for j, capacity in ties[i].items():
                if i < j:
                    flow.connect(place, rest[j], capacity, capacity)
        steps = flow.maximise(source, sink)
        for i, place in rest.items():
            label[i] = steps[place] >= 0
    return [bool(x) for x in label]


class _Flow:
    """Maximum flow by level graphs: all shortest paths are filled before the next search."""

    def __init__(self, nodes: int) -> None:
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        # Edge e leads to ends[e]; its reverse is e ^ 1.
        self.ends: list[int] = []
        self.room: list[float] = []

    def connect(self, a: int, b: int, forth: float, back: float) -> None:
        for start, end, room in ((a, b, forth), (b, a, back)):
            self.edges[start].append(len(self.ends))
            self.ends.append(end)
            self.room.append(room)

    def _steps(self, source: int) -> list[int]:
        """Steps from the source over edges with room; -1 where none lead."""
        steps = [-1] * len(self.edges)
        steps[source], queue = 0, deque([source])
        while queue:
            node = queue.popleft()
            for e in self.edges[node]:
                if self.room[e] > 1e-9 and steps[self.ends[e]] < 0:
                    steps[self.ends[e]] = steps[node] + 1
                    queue.append(self.ends[e])
        return steps

    def maximise(self, source: int, sink: int) -> list[int]:
        """Fill the network; returns the last steps, which are -1 beyond a minimum cut."""
        while (steps := self._steps(source))[sink] >= 0:
            current, path, node = [0] * len(self.edges), [], source
            while True:
                if node == sink:
                    least = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= least
                        self.room[e ^ 1] += least
                    full = next(i for i, e in enumerate(path) if self.room[e] <= 1e-9)
                    node = self.ends[path[full] ^ 1]
                    del path[full:]
                edges = self.edges[node]
                while current[node] < len(edges):
                    e = edges[current[node]]
                    if self.room[e] > 1e-9 and steps[self.ends[e]] == steps[node] + 1:
                        break
                    current[node] += 1
                if current[node] < len(edges):
                    path.append(e)
                    node = self.ends[e]
                elif path:
                    node = self.ends[path.pop() ^ 1]
                    current[node] += 1
                else:
                    break
        return steps


def main_text(html: str | None) -> str:
    """Text of the blocks labelled as content, in page order, joined by an empty line."""
    blocks = page_blocks(html or "")
    keep = minimum_cut(_capacities(blocks), _ties(blocks))
    return "\n\n".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page: `page_id, url, text, n_chars`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are left out. Character references are decoded and white space inside a block is one space. Null
    and empty pages have an empty text; repeated rows stay repeated; other columns are ignored.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
