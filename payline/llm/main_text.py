"""Main text of web pages: a minimum cut separates content blocks from boilerplate."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "select", "textarea", "button"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that stand within a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
INLINE |= {"math", "mrow", "mi", "mn", "mo", "mtext", "mfrac", "msqrt", "mroot", "msup", "msub", "msubsup", "mover", "munder", "mstyle", "semantics"}
# Elements that a new one of the same kind ends.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements, roles and words in class or id that mark a part of the page as content or as boilerplate.
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar", "form"}
CONTENT_WORDS = re.compile(r"(^|[\s_-])(article|story|post-?body|entry-?content|main-?content|content-?body|article-?body)($|[\s_-])", re.I)
BOILERPLATE_WORDS = re.compile(
    r"(^|[\s_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|comment-?\w*|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|tags|toolbar|widget)($|[\s_-])",
    re.I,
)
# Compound names, and words in them that only name a kind of container.
COMPOUND = re.compile(r"[^\s_-]+(?:[_-]+[^\s_-]+)+")
CONTAINERS = {"area", "bar", "block", "bottom", "box", "buttons", "container", "form", "icons", "inner", "item", "items", "left", "links", "list", "panel", "posts", "right", "section", "signup", "slot", "top", "unit", "wrapper"}
# Class names that tell how a part is laid out, such as "has-sidebar", not what it is.
LAYOUT_WORDS = re.compile(r"(?<!\S)(?:\S*[_-])?(?:has|no|with|without)[_-]\S+", re.I)
# Parts in which an article is a teaser or a comment, not the page's own.
APART_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
APART_WORDS = re.compile(r"(^|[\s_-])(comments?|comment-?\w*|disqus|replies|related)($|[\s_-])", re.I)


def marks_boilerplate(names: str, in_content: bool) -> bool:
    """True if class names or an id mark a part as boilerplate.

    One listed word in a compound name is enough, but not inside content: there "share-price" is what the text is
    about, while the parts of "cookie-notice" or "share-buttons" are all listed.
    """
    if in_content:
        names = COMPOUND.sub(lambda m: m[0] if all(w.lower() in CONTAINERS or BOILERPLATE_WORDS.fullmatch(w) for w in re.split("[_-]+", m[0])) else "", names)
    return bool(BOILERPLATE_WORDS.search(names))


# A tag from after its "<" or "</" on: name and attributes. Without an end it reaches the end of the page.
TAG = re.compile(r"""([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|))*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?""")
# Attributes that tell what an element is for.
TELLING = re.compile("class|id|role|style|hidden", re.I)
# Elements whose content holds no tags, with what ends them.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe")}

# Capacities, in units of one weak hint.
MARKED = 24
NEIGHBOURS = 3
SIBLINGS = 3


@dataclass
class Element:
    """An open element with what its ancestors say about the text in it."""

    tag: str
    number: int
    hidden: bool
    content: bool
    boilerplate: bool
    # In a part whose articles aren't the page's own.
    apart: bool = False
    # The form around it, and whether that marks it as boilerplate.
    form: Form | None = None
    in_form: bool = False


@dataclass
class Form:
    """A form with the length of the text in it: one that holds most of the page is no input form."""

    around: Form | None
    in_form: bool
    length: int = 0
    boilerplate: bool = False


@dataclass
class Block:
    """Text between two block boundaries."""

    parent: int
    content: bool
    boilerplate: bool
    form: Form | None = None
    in_form: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class Blocks:
    """Cuts a page into blocks of shown text, in one pass; tolerates unclosed, crossed and cut-off tags."""

    def __init__(self) -> None:
        self.open = [Element("", 0, False, False, False)]
        self.open_tags: dict[str, int] = {}
        self.elements = 0
        self.links = 0
        self.blocks: list[Block] = []
        self.forms: list[Form] = []
        self.current: Block | None = None

    def read(self, html: str) -> None:
        """Take a whole page. A comment or tag that never ends hides the rest, as in browsers."""
        at = 0
        while (tag_at := html.find("<", at)) >= 0:
            if tag_at > at:
                self.add_text(html[at:tag_at])
            after = html[tag_at + 1 : tag_at + 2]
            if after in ("!", "?"):
                comment = html.startswith("!--", tag_at + 1)
                end = html.find("-->" if comment else ">", tag_at + (2 if comment else 1))
                at = end + (3 if comment else 1)
            elif after.isalpha() and after.isascii() or after == "/" and html[tag_at + 2 : tag_at + 3].isalpha():
                found = TAG.match(html, tag_at + 1 + (after == "/"))
                end = found.end() if found else -1
                at = end
                if found and after == "/":
                    self.end_tag(found[1].lower())
                elif found:
                    tag = found[1].lower()
                    self.start_tag(tag, found[2])
                    if tag in RAW:
                        closing = RAW[tag].search(html, at)
                        end = at = closing.start() if closing else -1
            else:
                self.add_text("<")
                end = at = tag_at + 1
            if end < 0:
                return
        self.add_text(html[at:])

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag == "br" and self.current:
                self.current.parts.append(" ")
            elif tag not in INLINE:
                self.current = None
            return
        if tag not in INLINE:
            self.current = None
            closes = SELF_CLOSING.get(tag)
            while closes and self.open[-1].tag in closes | INLINE and len(self.open) > 1 and any(self.open_tags.get(t) for t in closes):
                self._pop()
        self.links += tag == "a"
        up = self.open[-1]
        values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if TELLING.search(attributes) else {}
        names = LAYOUT_WORDS.sub("", f"{values.get('class', '')} {values.get('id', '')}")
        role = values.get("role", "").lower()
        whole = tag in ("html", "body") or tag in CONTENT_TAGS
        named = not whole and marks_boilerplate(names, up.content)
        bad = tag in BOILERPLATE_TAGS and not (tag == "header" and up.content) or role in BOILERPLATE_ROLES or named
        good = tag in CONTENT_TAGS or role in ("main", "article") or bool(CONTENT_WORDS.search(names))
        form = tag == "form" and not named and role in ("", "form")
        # The page's own article or main part clears the marks of what is around it.
        own = good and not bad and not up.apart
        apart = up.apart or tag in APART_TAGS or named and bool(APART_WORDS.search(names))
        hidden = up.hidden or tag in HIDDEN or "hidden" in values or "display:none" in values.get("style", "").replace(" ", "").lower()
        self.elements += 1
        around = up.form
        if form:
            around = Form(up.form, up.in_form)
            self.forms.append(around)
        content, boilerplate = (up.content or good) and (form or not bad), not own and (up.boilerplate or bad and not form)
        self.open.append(Element(tag, self.elements, hidden and tag != "body", content, boilerplate, apart, around, form or up.in_form and not own))
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def _pop(self) -> None:
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        self.links -= tag == "a"

    def end_tag(self, tag: str) -> None:
        if tag not in INLINE:
            self.current = None
        if self.open_tags.get(tag):
            # An inline end tag doesn't close the blocks around it.
            if tag in INLINE and self.open[-1].tag not in INLINE:
                return
            while self.open[-1].tag != tag:
                self._pop()
            self._pop()

    def add_text(self, data: str) -> None:
        at = self.open[-1]
        if at.hidden or not data:
            return
        if "&" in data:
            data = unescape(data)
        if self.current is None:
            if data.isspace():
                return
            around = next(e for e in reversed(self.open) if e.tag not in INLINE)
            self.current = Block(around.number, at.content, at.boilerplate, at.form, at.in_form)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if self.links > 0:
            self.current.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page, each with its text in single spaces."""
    parser = Blocks()
    parser.read(html)
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.form:
            block.form.length += len(block.text)
    # Forms are listed after those around them.
    for form in reversed(parser.forms):
        if form.around:
            form.around.length += form.length
    length = sum(len(b.text) for b in parser.blocks)
    for form in parser.forms:
        form.boilerplate = 2 * form.length <= length or bool(form.in_form and form.around and form.around.boilerplate)
    for block in parser.blocks:
        if block.in_form and block.form and block.form.boilerplate:
            block.content, block.boilerplate = False, True
    return [b for b in parser.blocks if b.text]


def costs(block: Block) -> tuple[int, int]:
    """What it costs to call a block boilerplate, and to call it content: the capacities to source and sink."""
    words = block.text.count(" ") + 1
    density = block.linked / len(block.text)
    keep = MARKED * block.content + min(words // 8, 6) + (2 if block.text[-1] in ".!?:;…\"”»" else 0)
    # A short text without links, such as a heading or a list item, goes with what is around it.
    drop = MARKED * 2 * block.boilerplate + round(8 * density) + (3 if words < 5 and block.linked else 1 if block.linked else 0)
    return keep, drop


def content_side(terminals: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The source side of a minimum cut.

    ``terminals`` has each node's source capacity less its sink capacity;
    ``edges`` are undirected, with capacities. A node whose terminal outweighs
    all its edges is on that side in some minimum cut; fixing such nodes first
    leaves a small graph, on which the flow is pushed along shortest paths.
    """
    n = len(terminals)
    excess = list(terminals)
    near: list[dict[int, int]] = [{} for _ in range(n)]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    weight = [sum(edges.values()) for edges in near]
    side: list[bool | None] = [None] * n
    queue = deque(range(n))
    while queue:
        a = queue.popleft()
        if side[a] is None and (excess[a] > weight[a] or excess[a] <= -weight[a]):
            side[a] = excess[a] > weight[a]
            for b, capacity in near[a].items():
                if side[b] is None:
                    excess[b] += capacity if side[a] else -capacity
                    weight[b] -= capacity
                    queue.append(b)
    free = [a for a in range(n) if side[a] is None]
    rest = {a: {b: c for b, c in near[a].items() if side[b] is None} for a in free}

    def reach() -> tuple[dict[int, int], int | None]:
        """Nodes that the source still reaches, with their predecessors, up to the first that reaches the sink."""
        before = {a: a for a in free if excess[a] > 0}
        queue = deque(before)
        while queue:
            a = queue.popleft()
            if excess[a] < 0:
                return before, a
            for b, capacity in rest[a].items():
                if capacity and b not in before:
                    before[b] = a
                    queue.append(b)
        return before, None

    while True:
        before, end = reach()
        if end is None:
            return [before.__contains__(a) if side[a] is None else bool(side[a]) for a in range(n)]
        path, a = [], end
        while before[a] != a:
            path.append((before[a], a))
            a = before[a]
        flow = min(excess[a], -excess[end], *(rest[u][v] for u, v in path))
        excess[a] -= flow
        excess[end] += flow
        for u, v in path:
            rest[u][v] -= flow
            rest[v][u] += flow


def main_text(html: str) -> str:
    """Text of the blocks on the content side, in page order, joined by one space."""
    blocks = page_blocks(html)
    terminals = [keep - drop for keep, drop in map(costs, blocks)]
    edges, last_child = [], {}
    for i, block in enumerate(blocks):
        if i and blocks[i - 1].boilerplate == block.boilerplate and blocks[i - 1].content == block.content:
            edges.append((i - 1, i, NEIGHBOURS))
        if block.parent in last_child:
            edges.append((last_child[block.parent], i, SIBLINGS))
        last_child[block.parent] = i
    return " ".join(b.text for b, kept in zip(blocks, content_side(terminals, edges), strict=True) if kept)


def extract_main_text(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every whole ``html`` page as the column ``out``, replacing one of that name.

    The blocks of a page are nodes. What its tags, ancestors, links and length
    say about a block sets its capacities to the two terminals; blocks next to
    each other and blocks of one parent are joined by edges. The minimum cut
    keeps the blocks on the content side. A null or empty page, or one
    without content, gives an empty text; repeated rows stay.
    """

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page) for page in batch.to_pylist()], pa.string())

    return df.withColumn(out, extracted(F.coalesce(F.col(html), F.lit(""))))
