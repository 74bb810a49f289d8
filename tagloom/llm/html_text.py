"""Visible text of web pages, laid out as a text browser would."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagloom.session import ship_package

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("audio canvas datalist head iframe noscript object script style svg template title video".split())
RAW = set("iframe noscript script style template textarea title".split())
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = SPACED | set("""address article aside body caption center dd details dialog div dt fieldset figcaption footer
    form header hr html legend li main menu nav option search section summary tbody tfoot thead tr""".split())
CELLS = {"td", "th"}
# A start tag that ends open elements, and the elements within which it looks for them.
ENDS = {"li": ({"li"}, {"ol", "ul", "menu", "table"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
        "tr": ({"tr"}, {"table"}), **{part: ({"tbody", "thead", "tfoot", "tr"}, {"table"}) for part in
                                      ("tbody", "thead", "tfoot")}}
DEEPEST = 512  # as in browsers, elements below this depth become neighbours of the last one
WIDEST_PADDING = 40
MOST_PADDING = 20


class Flow:
    """Text that is being laid out: inline pieces collect until a block boundary ends the line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = 0
        self.lead = ""

    def end_line(self, gap: int = 1) -> None:
        text = "\n".join(line.strip(" ") for line in self.collapsed().split("\n")).strip("\n")
        self.inline = []
        if text:
            self.put(text)
        self.gap = max(self.gap, gap) if self.lines else 0

    def collapsed(self) -> str:
        return re.sub(r" ?\n ?", "\n", re.sub(r"[ \t\r\f]+", " ", "".join(self.inline)))

    def put(self, text: str) -> None:
        if self.lines and self.gap > 1:
            self.lines.append("")
        self.lines.append(self.lead + text)
        self.lead, self.gap = " " * len(self.lead) if self.lead.isspace() else "", 0


class Table:
    def __init__(self) -> None:
        self.rows: list[list[str]] = []

    def text(self) -> str:
        """Rows as lines, columns padded to their widest cell. Only where that would make the table more
        than ``MOST_PADDING`` times longer, cells over ``WIDEST_PADDING`` characters do not widen a column."""
        rows = [[" ".join(cell.split()) for cell in row] for row in self.rows if any(row)]
        widest = max((len(cell) for row in rows for cell in row), default=0)
        for limit in (widest, WIDEST_PADDING):
            widths: list[int] = []
            for row in rows:
                widths += [0] * (len(row) - len(widths))
                for i, cell in enumerate(row):
                    widths[i] = max(widths[i], min(len(cell), limit))
            if sum(widths) * len(rows) <= MOST_PADDING * (1000 + sum(len(cell) for row in rows for cell in row)):
                break
        return "\n".join(" | ".join(c.ljust(widths[i]) for i, c in enumerate(row)).rstrip() for row in rows)


def concealment(attributes: str) -> tuple[bool, bool | None]:
    """Whether an element is not displayed at all, and whether its text is hidden; None where its parent
    decides. Hidden text, unlike an element not displayed, may hold visible elements."""
    if "hidden" not in attributes.lower() and "style" not in attributes.lower():
        return False, None
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    style = found.get("style", "")
    visibility = VISIBILITY.search(style)
    return "hidden" in found or bool(NOT_DISPLAYED.search(style)), visibility and visibility[1].lower() != "visible"


class Renderer:
    """Builds the tree's open path from tags, adding the end tags that HTML lets authors omit, and
    writes the text of visible elements."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool, bool]] = []
        self.hidden = False
        self.count: dict[str, int] = {}
        self.unseen = 0
        self.flows = [Flow()]
        self.tables: list[Table] = []
        self.lists: list[int | None] = []

    def start(self, name: str, attributes: str) -> None:
        if name in ENDS:
            self.end_within(*ENDS[name])
        if name in BLOCKS and self.count.get("p"):
            self.end_within({"p"}, CELLS | {"table"})
        unseen, hidden = concealment(attributes)
        unseen = unseen or name in UNSEEN
        if name in VOID:
            if not (self.unseen or unseen):
                self.void(name)
            return
        if len(self.open) == DEEPEST:
            self.close()
        self.open.append((name, unseen, self.hidden))
        self.hidden = self.hidden if hidden is None else hidden
        self.count[name] = self.count.get(name, 0) + 1
        self.unseen += unseen
        if self.unseen:
            return
        if name in BLOCKS:
            self.flows[-1].end_line(2 if name in SPACED and not (name in ("ol", "ul") and self.lists) else 1)
        if name == "table":
            self.tables.append(Table())
        elif name == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif name in CELLS and self.tables:
            self.flows.append(Flow())
        elif name in ("ol", "ul"):
            self.lists.append(0 if name == "ol" else None)
        elif name == "li":
            mark = "- "
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                mark = f"{self.lists[-1]}. "
            self.flows[-1].lead = "  " * max(0, len(self.lists) - 1) + mark

    def void(self, name: str) -> None:
        if name == "br":
            self.flows[-1].inline.append("\n")
        elif name == "hr":
            self.flows[-1].end_line(2)

    def end_within(self, names: set[str], bounds: set[str]) -> None:
        """End the innermost open element of ``names``, unless one of ``bounds`` lies inside it."""
        if not any(self.count.get(n) for n in names):
            return
        at = len(self.open) - 1
        outermost = None
        while at >= 0 and self.open[at][0] not in bounds:
            if self.open[at][0] in names:
                outermost = at
                if len(names) < 3:
                    break
            at -= 1
        while outermost is not None and len(self.open) > outermost:
            self.close()

    def end(self, name: str) -> None:
        if name == "br":
            self.void(name)
        if not self.count.get(name):
            return
        at = len(self.open) - 1
        while self.open[at][0] != name:
            if self.open[at][0] in CELLS | {"table"} and name not in CELLS | {"table", "tr", "tbody", "thead", "tfoot"}:
                return
            at -= 1
        while len(self.open) > at:
            self.close()

    def close(self) -> None:
        name, unseen, self.hidden = self.open.pop()
        self.count[name] -= 1
        visible = not self.unseen
        self.unseen -= unseen
        if not visible:
            return
        if name in CELLS and self.tables and len(self.flows) > 1:
            cell = self.flows.pop()
            cell.end_line()
            table = self.tables[-1]
            if not table.rows:
                table.rows.append([])
            table.rows[-1].append(" ".join(line for line in cell.lines if line))
        elif name == "table" and self.tables:
            self.flows[-1].end_line(2)
            text = self.tables.pop().text()
            if text:
                self.flows[-1].put(text)
            self.flows[-1].gap = 2
        elif name in ("ol", "ul") and self.lists:
            self.lists.pop()
            self.flows[-1].end_line(1 if self.lists else 2)
        elif name in BLOCKS:
            self.flows[-1].end_line(2 if name in SPACED else 1)
            if name == "li":
                self.flows[-1].lead = ""

    def text(self, value: str) -> None:
        if self.unseen or self.hidden or not value:
            return
        if "&" in value:
            value = html.unescape(value)
        if self.count.get("pre") or self.count.get("textarea"):
            value = value.expandtabs(4).replace(" ", "\N{NO-BREAK SPACE}")
        else:
            value = value.replace("\n", " ")
        self.flows[-1].inline.append(value)


def visible_text(page: str | None) -> str:
    """The text that a reader of ``page`` sees. Paragraphs, headings, lists and tables stand apart
    by a blank line, other blocks begin a line, list items carry marks and table cells line up.
    Scripts, styles, the head and elements hidden by attribute or inline style are left out.
    A tag or comment that never ends is text or ends with the page. Null and empty pages give an
    empty text."""
    page = page or ""
    out, at = Renderer(), 0
    last = page.rfind(">") + 1
    while at < len(page):
        tag = TOKEN.search(page, at, last) if at < last else None
        if tag is None:
            out.text(page[at:].split("<!--")[0])
            break
        out.text(page[at:tag.start()])
        at = tag.end()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            break
        if tag[2]:
            name = tag[2].lower()
            if tag[1]:
                out.end(name)
            else:
                out.start(name, tag[3] or "")
                if name in RAW:
                    close = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(page, at)
                    end = close.start() if close else len(page)
                    if name == "textarea":
                        out.text(page[at:end])
                    at = end
    while out.open:
        out.close()
    out.flows[0].end_line()
    return "\n".join(out.flows[0].lines).replace("\N{NO-BREAK SPACE}", " ")


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with the column ``page`` replaced by ``text``, its visible text. Pages never
    leave their partition. An input column named ``text`` is replaced; repeated rows are kept."""
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def texts(values: pa.Array) -> pa.Array:
        return pa.array([visible_text(v.as_py()) for v in values], pa.string())

    return pages.select(*[c for c in pages.columns if c not in (page, "text")], texts(page).alias("text"))
