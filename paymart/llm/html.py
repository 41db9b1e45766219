"""Visible text of web pages, laid out as a reader would see it.

Pages are parsed into a tree with the tags that authors leave out implied, hidden parts are
dropped, and the rest is written with blocks on lines of their own, list markers and aligned
table columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object canvas svg audio video datalist".split())
#: Blocks that stand apart by an empty line, and blocks that only start a new line.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure article section".split())
BLOCK = APART | set("html body div li dt dd tr header footer nav main aside form fieldset address hr caption figcaption details summary option".split())
#: An opening tag closes these open elements, up to the nearest of the elements that bound the search.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"tr", "td", "th", "caption"}, {"table"}), "tbody": ({"thead", "tr", "td", "th", "caption"}, {"table"}), "tfoot": ({"tbody", "tr", "td", "th"}, {"table"}),
    "body": ({"head"}, set()),
}
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
CSS_COMMENT, CSS_PART = re.compile(r"/\*.*?\*/", re.S), re.compile(r"([^{}]*)([{}])")
#: The screen that pages are read on, in pixels, and conditions on its size.
SCREEN = {"width": 1280, "height": 800}
SIZE = re.compile(r"\(\s*(?:(min|max)-)?(width|height)\s*(:|[<>]=?)\s*([\d.]+)(px|r?em)?\s*\)")
BLANKS = re.compile(r"[ \t\n\r\f]+")
NUMBER = re.compile(r"\s*([+-]?\d{1,9})")
#: Columns and rows that one table cell may span.
WIDEST, TALLEST = 1_000, 65_534


def _on_screen(condition: str) -> bool:
    """Whether a media condition surely holds on SCREEN; unknown features leave it open."""
    for query in condition.lower().split(","):
        words = re.sub(r"^\s*only\b", "", query).strip()
        negated = words.startswith("not")
        holds: list[bool | None] = []
        for part in re.split(r"\s*\band\b\s*", words.removeprefix("not").strip()):
            if size := SIZE.fullmatch(part):
                bound, side, sign, number, unit = size.groups()
                limit = float(number) * (16 if unit in ("em", "rem") else 1)
                least = bound == "min" or sign[0] == ">"
                known = bound or sign != ":"
                holds.append((SCREEN[side] >= limit if least else SCREEN[side] <= limit) if known else SCREEN[side] == limit)
            else:
                holds.append(None if part.startswith("(") else part in ("", "all", "screen"))
        if (False in holds) if negated else all(holds):
            return True
    return False


def hidden_selectors(css: str) -> set[str]:
    """Selectors that a style sheet hides on a normal screen."""
    found: set[str] = set()
    blocks: list[tuple[str, bool]] = []
    for text, mark in CSS_PART.findall(CSS_COMMENT.sub(" ", css)):
        if mark == "{":
            head = text.rsplit(";", 1)[-1].strip().lower()
            applies = not head.startswith("@media") or _on_screen(head.removeprefix("@media"))
            blocks.append((head, applies and (not blocks or blocks[-1][1])))
        elif blocks:
            head, applies = blocks.pop()
            if applies and HIDING.search(text):
                found |= {s.strip() for s in head.split(",")}
    return found


@dataclass
class Node:
    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)
    around_cells: bool = False


class TreeBuilder(HTMLParser):
    """Builds the tree and collects the simple selectors that the page's style sheets hide."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.hidden: set[str] = set()

    def _close(self, tags: set[str], bounds: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in bounds:
                break
            if self.open[k].tag in tags:
                del self.open[k:]

    def _enter_cell(self) -> None:
        """Open the row that a cell lacks, and mark the elements between the cell and its table."""
        around = []
        for node in reversed(self.open):
            if node.tag == "table":
                break
            around.append(node)
        else:
            return
        if all(node.tag != "tr" for node in around):
            row = Node("tr")
            self.open[-1].children.append(row)
            self.open.append(row)
        for node in around:
            node.around_cells = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        if tag in BLOCK:
            self._close({"p"}, {"td", "th", "li", "table", "blockquote", "div", "button"})
        if tag in ("td", "th"):
            self._enter_cell()
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        bounds = {"table"} if tag in {"td", "th", "tr", "li", "p", "b", "i", "a", "span"} else set()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in bounds:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "style":
            if _on_screen(self.open[-1].attrs.get("media") or ""):
                self.hidden |= hidden_selectors(data)
        else:
            self.open[-1].children.append(data)


def _shown(node: Node, hidden: set[str]) -> bool:
    if node.tag in HIDDEN or "hidden" in node.attrs or HIDING.search(node.attrs.get("style") or ""):
        return False
    if node.tag == "input" or not hidden:
        return node.tag != "input"
    names = {node.tag, f"#{node.attrs.get('id')}".lower(), *(f".{c}".lower() for c in (node.attrs.get("class") or "").split())}
    return not hidden & (names | {node.tag + n for n in names})


class Page:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = [""]
        self.gap = False

    def text(self, data: str, keep: bool = False) -> None:
        if keep:
            first, *rest = data.split("\n")
            self._add(first)
            self.lines += rest
            return
        data = BLANKS.sub(" ", data)
        if not self.lines[-1] or self.lines[-1].endswith(" "):
            data = data.lstrip(" ")
        if data:
            self._add(data)

    def _add(self, data: str) -> None:
        if self.gap and data and any(self.lines):
            self.lines.insert(len(self.lines) - 1, "")
        self.gap = self.gap and not data
        self.lines[-1] += data

    def new_line(self, apart: bool = False) -> None:
        self.gap |= apart
        if self.lines[-1].strip():
            self.lines[-1] = self.lines[-1].rstrip(" ")
            self.lines.append("")

    def result(self) -> str:
        return "\n".join(line.rstrip() for line in self.lines).strip("\n")


def _rows(table: Node, hidden: set[str]) -> tuple[list[list[Node]], list[Node | str]]:
    """Cells of a table's own rows, not of tables inside it, and all that stands beside the cells."""
    rows: list[list[Node]] = []
    beside: list[Node | str] = []
    stack = [(c, None) for c in reversed(table.children)]
    while stack:
        item, row = stack.pop()
        if isinstance(item, str):
            beside.append(item)
        elif item.tag in ("td", "th") and row is not None:
            beside.append(" ")
            if _shown(item, hidden):
                row.append(item)
        elif item.tag in ("tr", "thead", "tbody", "tfoot") or item.around_cells:
            if _shown(item, hidden):
                beside.append(Node("br"))
                if item.tag == "tr":
                    rows.append(row := [])
                stack += [(c, row) for c in reversed(item.children)]
        else:
            beside.append(item)
    return [r for r in rows if r], beside


def _number(node: Node, name: str, default: int) -> int:
    found = NUMBER.match(node.attrs.get(name) or "")
    return int(found[1]) if found else default


def _grid(rows: list[list[Node]]) -> list[list[tuple[int, int, Node]]]:
    """(first column, columns, cell) of each row's cells; cells of earlier rows may reach down and keep their columns."""
    grid, held = [], {}
    for row in rows:
        column, placed, down = 0, [], {}
        for cell in row:
            while column in held:
                column += 1
            wide, tall = min(max(1, _number(cell, "colspan", 1)), WIDEST), _number(cell, "rowspan", 1) or TALLEST
            placed.append((column, wide, cell))
            if tall > 1:
                down |= dict.fromkeys(range(column, column + wide), tall)
            column += wide
        held = {c: left - 1 for c, left in (held | down).items() if left > 1}
        grid.append(placed)
    return grid


def _table_lines(cells: list[list[tuple[int, int, str]]]) -> list[str]:
    """Aligned lines of (first column, columns, text); a wide text stretches the last column it spans."""
    widths = [0] * max(column + wide for row in cells for column, wide, _ in row)
    for column, wide, text in sorted((c for row in cells for c in row), key=lambda c: c[1]):
        room = sum(widths[column : column + wide]) + 2 * (wide - 1)
        widths[column + wide - 1] += max(0, len(text) - room)
    begins = [0, *accumulate(w + 2 for w in widths)]
    lines = []
    for row in cells:
        line = ""
        for column, _, text in row:
            line = line.ljust(begins[column]) + text
        lines.append(line.rstrip())
    return lines


def render(root: Node, hidden: set[str], depth: int = 0) -> str:
    """Write the visible text of a tree; nested lists are indented, table columns aligned."""
    page = Page()
    # Work left to do: a node or text to write, or a note on what to do when a node ends.
    stack: list[tuple[str, object, tuple]] = [("open", c, ()) for c in reversed(root.children)]
    while stack:
        what, item, lists = stack.pop()
        if what == "line":
            page.new_line(bool(item))
        elif isinstance(item, str):
            page.text(item, keep=bool(lists) and lists[-1] == "pre")
        elif item.tag == "br":
            page.lines.append("")
        elif _shown(item, hidden):
            block, inner = item.tag in BLOCK, lists
            if block:
                page.new_line(item.tag in APART and not (item.tag in ("ul", "ol") and lists))
                stack.append(("line", item.tag in APART and not (item.tag in ("ul", "ol") and lists), ()))
            if item.tag == "table" and depth < 20 and (found := _rows(item, hidden))[0]:
                rows, beside = found
                cells = [[(k, wide, BLANKS.sub(" ", render(c, hidden, depth + 1)).strip()) for k, wide, c in row] for row in _grid(rows)]
                for text in render(Node("table", {}, beside), hidden, depth + 1).splitlines():  # caption and stray text
                    page.text(text)
                    page.new_line()
                for line in _table_lines(cells):
                    page._add(line)
                    page.new_line()
                continue
            if item.tag in ("ul", "ol"):
                inner = (*lists, [item.tag, _number(item, "start", 1) - 1])
            elif item.tag == "pre":
                inner = (*lists, "pre")
            elif item.tag == "li":
                own = next((x for x in reversed(lists) if isinstance(x, list)), ["ul", 0])
                own[1] = _number(item, "value", own[1] + 1)
                page._add("  " * max(0, sum(isinstance(x, list) for x in lists) - 1) + (f"{own[1]}. " if own[0] == "ol" else "- "))
            stack += [("open", c, inner) for c in reversed(item.children)]
    return page.result()


def visible_text(html: str) -> str:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root, builder.hidden)


@F.pandas_udf(StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    """The visible text of each page; null and empty pages give an empty text."""
    return pages.fillna("").map(visible_text)


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    return pages.select("page_id", "url", extract_text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
