"""Visible text of web pages, laid out as a text browser would show it.

The page is read tag by tag into a stack of open elements, closing those that HTML lets
authors leave open.  Each list item and table cell is laid out on its own when it closes;
everything else writes into the box around it.  Scripts, hidden elements and the document
head are left out; nothing visible is.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordercraft.llm.storage import documents_table

# A quote opens a quoted value only right after the equals sign; elsewhere it is a character like any other.
VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)"""
TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{VALUE})?+)*+)(?:>|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+({VALUE}))?+")
SPACE = re.compile(r"[ \t\n\r\f]+")
DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
CSS_BRACE = re.compile(r"([^{}]*)([{}])")
CSS_SELECTOR = re.compile(r"[a-z][a-z0-9]*|[.#][\w-]+", re.I)
MEDIA_WIDTH = re.compile(r"(min|max)-width\s*:\s*([0-9.]+)(px|r?em)?")
# Pages are read as on a screen of this width.
SCREEN_PIXELS = 1280

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes".split())
NEVER_SHOWN = frozenset("head script style template noscript title iframe noembed noframes object audio video canvas datalist".split())

# A drawing shows the text of its text elements, but nothing of these.
SVG_NEVER_SHOWN = frozenset("title desc metadata defs symbol clippath mask pattern marker lineargradient radialgradient filter".split())
# Inputs that show no value, or not as text.
WORDLESS_INPUTS = frozenset("hidden password checkbox radio file image color range".split())

# Only these elements stand in the document head; any other, or text, ends a head left open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())

# Lines an element keeps free around itself: 1 starts a new line, 2 leaves an empty one.
GAPS = dict.fromkeys(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main nav option section summary tr".split(), 1
) | dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul xmp".split(), 2)

# An opening tag ends these open elements, looking outwards as far as one of the bounds.
CELLS, ROWS, GROUPS = {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": (CELLS, {"table"} | ROWS),
    "th": (CELLS, {"table"} | ROWS),
    "tr": (CELLS | ROWS | {"caption", "colgroup"}, {"table"}),
} | {group: (CELLS | ROWS | GROUPS, {"table"}) for group in GROUPS}
CLOSES_PARAGRAPH = frozenset(GAPS) - {"body", "html", "tr", "option", "legend"}
PARAGRAPH = ({"p"}, {"td", "th", "caption", "button", "table", "object"})

# The most columns and rows that HTML lets a cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

# Deeper lists and tables are shown without further indenting or aligning, their cells a blank apart.
MAX_DEPTH = 12
# Cells wider than this do not widen their column.
MAX_COLUMN = 40


def hides(declarations: str) -> dict[str, bool]:
    """For ``display`` and ``visibility``, if declared: whether the last declaration hides an element."""
    return {name.lower(): value.lower() in ("none", "hidden", "collapse") for name, value in DECLARATION.findall(declarations)}


def shown_on_screen(group: str) -> bool:
    """Whether the rules inside ``@media ... {`` or a like group hold for a normal screen."""
    kind, _, conditions = group.lower().partition(" ")
    if kind != "@media":
        return kind in ("@supports", "@layer", "@container")

    def holds(query: str) -> bool:
        if re.search(r"\b(?:not|print|speech)\b", query):
            return False
        widths = [(bound, float(n.strip(".") or 0) * (1 if unit in ("", "px") else 16)) for bound, n, unit in MEDIA_WIDTH.findall(query)]
        return all(SCREEN_PIXELS >= width if bound == "min" else SCREEN_PIXELS <= width for bound, width in widths)

    return any(map(holds, conditions.split(",")))


class Box:
    """Text under layout: strings that flow, numbers that ask for free lines, and tuples of finished lines."""

    def __init__(self):
        self.parts: list = []

    def text(self) -> str:
        lines: list[str] = []
        flow: list[str] = []
        gap = 0

        def put(block: list[str]) -> None:
            nonlocal gap
            if block:
                if lines and gap > 1:
                    lines.append("")
                lines.extend(block)
                gap = 0

        def end_line() -> None:
            joined = SPACE.sub(" ", "".join(flow)).strip(" ")
            flow.clear()
            put([joined] if joined else [])

        for part in self.parts:
            if isinstance(part, str):
                flow.append(part)
            else:
                end_line()
                if isinstance(part, tuple):
                    put(list(part))
                    gap = max(gap, 1)
                else:
                    gap = max(gap, part)
        end_line()
        return "\n".join(lines)


class Element:
    __slots__ = ("name", "box", "hidden", "pre", "count", "rows", "depth", "closed_details", "svg", "label", "unseen", "span", "taken")

    def __init__(self, name: str, parent: Element | None):
        self.name = name
        self.box = parent.box if parent else Box()
        self.hidden = bool(parent and (parent.hidden or parent.closed_details and name != "summary"))
        self.pre = bool(parent and parent.pre)
        self.count: int | None = None
        self.unseen = bool(parent and parent.unseen)  # takes room, but its text does not show
        self.span = (1, 1)  # columns and rows of a cell
        self.rows: list[list[tuple[int, int, str]]] | None = None  # first column, column after the last, text
        self.taken: dict[int, int] = {}  # columns that a cell from above fills, up to which row
        self.depth = parent.depth if parent else 0
        self.closed_details = False
        self.svg = name == "svg" or bool(parent and parent.svg and name != "foreignobject")
        self.label = self.svg and name != "svg" and (name == "text" or parent.label)


def aligned(rows: list[list[tuple[int, int, str]]]) -> tuple[str, ...]:
    """The lines of a table, its columns aligned two spaces apart."""
    # Only columns in which some cell begins matter.
    columns = sorted({first for row in rows for first, _, _ in row})
    split = [[(bisect_left(columns, first), bisect_left(columns, end), text.split("\n")) for first, end, text in row] for row in rows]
    widths = [0] * len(columns)
    # Cells that span columns come last and widen the last of these only where needed.
    for first, end, cell in sorted((c for row in split for c in row), key=lambda c: c[1] - c[0]):
        wanted = min(MAX_COLUMN, max(map(len, cell))) - sum(widths[first : end - 1]) - 2 * (end - 1 - first)
        widths[end - 1] = max(widths[end - 1], wanted)
    places = [0]
    for width in widths:
        places.append(places[-1] + width + 2)
    lines = []
    for row in split:
        for n in range(max((len(cell) for _, _, cell in row), default=0)):
            line = ""
            for first, _, cell in row:
                if n < len(cell) and cell[n]:
                    line = (line + "  " if line else "").ljust(places[first]) + cell[n]
            lines.append(line.rstrip(" "))
    return tuple(lines)


class Page:
    """Builds the text of one page."""

    def __init__(self):
        self.open = [Element("html", None)]
        self.names: Counter[str] = Counter()  # of the open elements
        self.rules: dict[str, dict[str, bool]] = {}  # what hides or shows, by selector, the latest last

    def read_styles(self, css: str) -> None:
        """Remember which simple selectors hide or show elements on a normal screen."""
        groups: list[str] = []
        for text, brace in CSS_BRACE.findall(CSS_COMMENT.sub(" ", css)):
            if brace == "{":
                groups.append(text.rsplit(";", 1)[-1].strip())
            elif groups:
                selectors = groups.pop()
                if (found := hides(text)) and selectors[:1] != "@" and all(map(shown_on_screen, groups)):
                    for selector in filter(CSS_SELECTOR.fullmatch, map(str.strip, selectors.split(","))):
                        self.rules[selector] = self.rules.pop(selector, {}) | found

    def visibility(self, name: str, attributes: dict[str, str], svg: bool) -> dict[str, bool]:
        """Whether ``display`` and ``visibility`` hide an element: an id outranks a class, a class a tag name."""
        found = {"display": True} if "hidden" in attributes else {}
        if svg:
            found |= hides(";".join(f"{key}:{attributes[key]}" for key in ("display", "visibility") if key in attributes))
        if self.rules:
            own = {name, "#" + attributes.get("id", ""), *("." + c for c in attributes.get("class", "").split())}
            for selector in sorted((r for r in self.rules if r in own), key=lambda r: (r[0] == "#") * 2 + (r[0] == ".")):
                found |= self.rules[selector]
        return found | hides(attributes.get("style", ""))

    def start(self, name: str, raw_attributes: str) -> None:
        if self.open[-1].name == "head" and name not in IN_HEAD:
            self.close()
        for ended, bounds in filter(None, (IMPLIED_ENDS.get(name), PARAGRAPH if name in CLOSES_PARAGRAPH else None)):
            self.end_implied(ended, bounds)
        parent = self.open[-1]
        element = Element(name, parent)
        attributes = {}
        if raw_attributes and not raw_attributes.isspace():
            for key, value in ATTRIBUTE.findall(raw_attributes):
                attributes.setdefault(key.lower(), html.unescape(value[1:-1] if value[:1] in ('"', "'") else value))
        found = self.visibility(name, attributes, element.svg) if attributes or self.rules else {}
        element.unseen = found.get("visibility", element.unseen)
        element.hidden |= name in NEVER_SHOWN or found.get("display", False) or element.svg and name in SVG_NEVER_SHOWN
        element.hidden |= name == "dialog" and "open" not in attributes
        element.closed_details = name == "details" and "open" not in attributes
        if not element.hidden:
            self.begin_layout(element, attributes)
        if name not in VOID and not (element.svg and raw_attributes.endswith("/")):
            self.open.append(element)
            self.names[name] += 1

    def begin_layout(self, element: Element, attributes: dict[str, str]) -> None:
        name = element.name
        if name == "br":
            element.box.parts.append("\n" if element.pre else 1)
        elif name == "input" and not element.unseen and attributes.get("type", "text").lower() not in WORDLESS_INPUTS:
            element.box.parts.append(f" {attributes.get('value', '')} ")
        elif element.svg and (name == "text" or name == "tspan" and "x" in attributes):
            element.box.parts.append(1)
        if name in GAPS:
            nested = name in ("ul", "ol", "menu") and self.names["li"] > 0
            element.box.parts.append(1 if nested else GAPS[name])
        if name in ("ul", "ol", "menu"):
            first = attributes.get("start", "1")
            element.count = (int(first) if re.fullmatch(r"-?[0-9]{1,9}", first) else 1) if name == "ol" else None
        elif name == "table":
            element.rows = []
        elif name == "tr" and (table := self.enclosing("table")):
            table.rows.append([])
        if name in ("td", "th"):
            spans = [attributes.get(key, "1") for key in ("colspan", "rowspan")]
            columns, rows = (int(n) if re.fullmatch("[0-9]{1,9}", n) else 1 for n in spans)
            element.span = min(columns or 1, MOST_COLUMNS), min(rows or MOST_ROWS, MOST_ROWS)
            if element.depth >= MAX_DEPTH:
                element.box.parts.append(" ")
        if name in ("li", "td", "th", "pre") and element.depth < MAX_DEPTH:
            if name == "li" or name == "pre" or (table := self.enclosing("table")):
                element.box = Box()
                element.depth += 1
        element.pre |= name == "pre"

    def enclosing(self, name: str) -> Element | None:
        return next((e for e in reversed(self.open) if e.name == name and not e.hidden), None)

    def end_implied(self, ended: set[str], bounds: set[str]) -> None:
        last = None
        if not any(self.names[name] for name in ended):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].name in ended:
                last = k
            elif self.open[k].name in bounds:
                break
        while last is not None and len(self.open) > last:
            self.close()

    def end(self, name: str) -> None:
        if not self.names[name]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].name == name:
                while len(self.open) > k:
                    self.close()
                return
            if self.open[k].name in ("td", "th") and name not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def close(self) -> None:
        element = self.open.pop()
        self.names[element.name] -= 1
        parent = self.open[-1]
        if element.hidden:
            return
        if element.box is not parent.box:
            self.place(element, parent)
        if element.rows:
            element.box.parts.append(aligned(element.rows))
        if element.svg and element.name == "text":
            parent.box.parts.append(1)
        if element.name in GAPS:
            nested = element.name in ("ul", "ol", "menu") and self.names["li"] > 0
            parent.box.parts.append(1 if nested else GAPS[element.name])

    def place(self, element: Element, parent: Element) -> None:
        """Put a finished item, cell or preformatted text into the box around it."""
        if element.name == "pre":
            text = "".join(p if isinstance(p, str) else "\n".join(p) if isinstance(p, tuple) else "\n" for p in element.box.parts)
            parent.box.parts.append(tuple(text.strip("\n").split("\n")) if text.strip() else 2)
            return
        text = element.box.text()
        if element.name in ("td", "th"):
            table = self.enclosing("table")
            if not table.rows:
                table.rows.append([])
            row, number = table.rows[-1], len(table.rows)
            first = row[-1][1] if row else 0
            while table.taken.get(first, 0) >= number:
                first += 1
            columns, rows = element.span
            row.append((first, first + columns, text))
            if rows > 1:
                table.taken.update(dict.fromkeys(range(first, first + columns), number + rows - 1))
        elif text:
            around = next((e for e in reversed(self.open) if e.name in ("ul", "ol", "menu")), None)
            mark = "- "
            if around and around.count is not None:
                mark, around.count = f"{around.count}. ", around.count + 1
            first, *others = text.split("\n")
            parent.box.parts.append((mark + first, *(" " * len(mark) + line if line else "" for line in others)))

    def write(self, text: str) -> None:
        if self.open[-1].name == "head" and SPACE.sub("", text):
            self.close()
        top = self.open[-1]
        if text and not (top.hidden or top.unseen or top.closed_details or top.svg and not top.label):
            top.box.parts.append(html.unescape(text) if "&" in text else text)


def visible_text(source: str | None) -> str:
    """The visible text of an HTML page; empty for a null or empty one."""
    if not source:
        return ""
    page, at = Page(), 0
    while match := TAG.search(source, at):
        page.write(source[at : match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if match["end"]:
            if name in ("p", "br"):
                page.write("") if page.names[name] else page.start("br", "")
            page.end(name)
            continue
        page.start(name, match["attrs"])
        if name in RAW_TEXT and page.open[-1].name == name:
            closing = re.compile(f"</{name}", re.I).search(source, at)
            stop = closing.start() if closing else len(source)
            if name == "style":
                page.read_styles(source[at:stop])
            else:
                page.write(source[at:stop])
            at = stop
    page.write(source[at:])
    while len(page.open) > 1:
        page.close()
    return page.open[0].box.text()


@F.pandas_udf(StringType())
def visible_text_column(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(visible_text, na_action=None)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every page; a page without HTML has empty text."""
    return pages.select("page_id", "url", visible_text_column("html").alias("text"))


def extract_text_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every crawled page."""
    return extract_text(documents_table(spark, tables_dir, "pages"))
