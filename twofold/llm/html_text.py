"""Visible text of web pages, laid out as a reader sees it.

A page becomes a tree in which missing end tags are supplied. Rendering walks the
tree: hidden parts are skipped, blocks stand on lines of their own, list items get
markers, and the cells of a table are aligned in columns. Whatever else a table holds
follows its cells.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from twofold.llm.text import chunks

#: What can follow "<" to make a tag, a comment or a declaration.
MARKUP = re.compile(r"<(?:(!--)|([!?]|/(?![a-zA-Z]))|(/?)([a-zA-Z][^\s/>]*))")
#: Attributes up to the end of their tag. Quotes count only around a value, as in browsers; each character is read once.
ATTRIBUTES = re.compile(r"((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s\"'>][^\s>]*+)?+)*+)>")
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*)))?")
MAY_HIDE = re.compile("hidden|style", re.I)
STYLE = re.compile(r"([\w-]+)\s*:\s*([\w-]*)")
SPACE = re.compile(r"[ \t\n\r\f]+")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style noscript template iframe object svg canvas audio video datalist".split())
RAW = {x: re.compile(rf"</{x}\s*>", re.I) for x in ("script", "style", "textarea", "title")}
#: Any other tag, and any text, ends an open head.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | set("html body address article aside dd details dialog div dt fieldset figcaption footer form header hr li main nav section summary caption tr".split())
#: An opening tag ends these elements if they are open, up to the element that holds them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"})),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}


@dataclass
class Node:
    """An element with its children: elements and pieces of text.

    ``in_grid`` tells that rows or cells of the table around it lie inside, ``inner``
    which of "tr" and "table" is the nearest from here upwards, and ``shown`` is the text
    of a cell.
    """

    tag: str
    hidden: bool = False
    in_grid: bool = False
    inner: str = ""
    shown: str = ""
    children: list[Node | str] = field(default_factory=list)

    def add(self, tag: str, hidden: bool = False) -> Node:
        self.children.append(Node(tag, hidden, inner=tag if tag in ("tr", "table") else self.inner))
        return self.children[-1]


def _hides(attributes: str) -> bool:
    """Whether attributes keep an element from being seen. What only screen readers skip is seen."""
    if not MAY_HIDE.search(attributes):
        return False
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(values))
    style = dict(STYLE.findall(html.unescape(found.get("style", "")).lower()))
    return "hidden" in found or style.get("display") == "none" or style.get("visibility") == "hidden"


class Tree:
    """The tree under construction, with the open elements and how many there are of each tag."""

    def __init__(self):
        self.root = Node("html")
        self.open = [self.root]
        self.count: Counter[str] = Counter()

    def add(self, tag: str, hidden: bool = False, stays: bool = True) -> Node:
        node = self.open[-1].add(tag, hidden)
        if stays:
            self.open.append(node)
            self.count[tag] += 1
        return node

    def pop(self) -> None:
        self.count[self.open.pop().tag] -= 1

    def close(self, tags: set[str], within: set[str], implied: bool = True) -> None:
        """End open elements: an end tag the innermost one only, an implied end all of them."""
        depth = len(self.open) - 1
        while any(self.count[x] for x in tags) and self.open[depth].tag not in within:
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self.pop()
                if not implied:
                    return
                tags = tags - {"p"}
            depth -= 1

    def place_in_grid(self, tag: str) -> None:
        """Supply the row of a cell, and mark what lies between the table and its row or cell."""
        inner = self.open[-1].inner
        if tag != "tr" and inner == "table":
            self.place_in_grid("tr")
            self.add("tr")
        for node in reversed(self.open if inner else []):
            if node.tag == "table" or node.in_grid:
                break
            node.in_grid = True


def build_tree(page: str) -> Node:
    """Parse a page; every element ends somewhere, whatever tags are missing.

    Each character is read once. As in browsers, a tag that never ends hides the rest of the page.
    """
    tree, at = Tree(), 0
    while at < len(page):
        found = MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            if tree.open[-1].tag == "head" and page[at:end].strip():
                tree.pop()
            tree.open[-1].children.append(html.unescape(page[at:end]))
        if not found:
            break
        comment, other, ends, tag = found.groups()
        if comment or other:
            stop = page.find("-->", end + 2) if comment else page.find(">", end)
            at = len(page) if stop < 0 else stop + (3 if comment else 1)
            continue
        attributes = ATTRIBUTES.match(page, found.end())
        if not attributes:
            break
        at, tag, rest = attributes.end(), tag.lower(), attributes[1]
        if tag == "html":
            continue
        if ends:
            tree.close({tag}, {"table"} - {tag} if tag != "body" else set(), implied=False)
            continue
        if tree.open[-1].tag == "head" and tag not in IN_HEAD:
            tree.pop()
        if tag in BLOCKS:
            tree.close({"p"}, {"td", "th", "table", "li", "div", "button"})
        if tag in IMPLIED:
            tree.close(*IMPLIED[tag])
        if tag in ("tr", "td", "th"):
            tree.place_in_grid(tag)
        node = tree.add(tag, tag in UNSEEN or _hides(rest), stays=not (tag in RAW or tag in VOID or rest.endswith("/")))
        if tag in RAW:
            stop = RAW[tag].search(page, at)
            node.children.append(html.unescape(page[at : stop.start() if stop else len(page)]) if tag == "textarea" else "")
            at = stop.end() if stop else len(page)
    return tree.root


class Page:
    """Lines under construction. ``gap`` is the number of line breaks owed before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.space = 0, False

    def write(self, text: str, kept: bool = False) -> None:
        shown = text if kept else SPACE.sub(" ", text)
        body = shown if kept else shown.strip(" ")
        if not body:
            self.space |= bool(shown)
            return
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        elif self.parts and (self.space or shown[0] == " ") and not self.parts[-1].endswith((" ", "\n")):
            self.parts.append(" ")
        self.gap, self.space = 0, not kept and shown[-1] == " "
        self.parts.append(body)

    def block(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def text(self) -> str:
        return "".join(self.parts)


def _grid(table: Node) -> tuple[list[list[str]], list[Node]]:
    """The rendered cells of each row of a table, and runs of whatever lies between them."""
    rows: list[list[str]] = []
    beside: list[Node] = []
    todo, within = list(reversed(table.children)), False
    while todo:
        node = todo.pop()
        if isinstance(node, Node) and node.hidden:
            continue
        if isinstance(node, Node) and (node.tag in ("tr", "td", "th") or node.in_grid):
            within = False
            if node.tag in ("td", "th"):
                rows[-1].append(node.shown)
                continue
            if node.tag == "tr":
                rows.append([])
            todo.extend(reversed(node.children))
        elif within:
            beside[-1].children.append(node)
        elif isinstance(node, Node) or node.strip():
            beside.append(Node("div", children=[node]))
            within = True
    return rows, beside


def render(root: Node) -> str:
    """The visible text below a node. Cells are rendered first, the innermost before those around them."""
    cells, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.tag in ("td", "th"):
            cells.append(node)
        todo.extend(x for x in node.children if isinstance(x, Node) and not x.hidden)
    for cell in reversed(cells):
        cell.shown = _text(cell).replace("\n", " ")
    return _text(root)


def _text(root: Node) -> str:
    """The visible text below a node whose inner cells are rendered."""
    page = Page()
    # Each entry is a node to enter, or a number of line breaks owed at the end of a block.
    todo: list[tuple[Node | str | int, str, bool]] = [(x, "", False) for x in reversed(root.children)]
    while todo:
        node, marker, kept = todo.pop()
        if isinstance(node, int):
            page.block(node)
        elif isinstance(node, str):
            page.write(node, kept)
        elif node.hidden:
            continue
        elif node.tag == "br":
            page.block(page.gap + 1)
        else:
            lines = 2 if node.tag in SPACED else 1 if node.tag in BLOCKS else 0
            if lines:
                page.block(lines)
                todo.append((lines, "", False))
            if marker:
                page.write(marker, True)
                page.space = True
            children = node.children
            if node.tag == "table":
                rows, children = _grid(node)
                widths = [max(len(row[i]) for row in rows if i < len(row)) for i in range(max(map(len, rows), default=0))]
                grid = "\n".join("  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows)
                page.write(grid.strip("\n"), True)
                page.block(1)
            items = iter(range(1, len(children) + 1))
            marks = ["" if isinstance(x, str) or x.tag != "li" else f"{next(items)}." if node.tag == "ol" else "-" for x in children]
            todo.extend((x, mark, kept or node.tag == "pre") for x, mark in zip(reversed(children), reversed(marks)))
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of every page.

    Needs page_id and html; other columns are ignored. Null and empty pages give
    an empty text. Returns page_id, text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = [render(build_tree(x or "")) for x in batch["html"].to_pylist()]
            yield pa.record_batch({"page_id": batch["page_id"], "text": pa.array(texts, pa.string())})

    return pages.select("page_id", "html").mapInArrow(extract, "page_id long, text string")
