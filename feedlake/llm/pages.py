"""Visible text of web pages, laid out as a browser would place it.

A tree is built from the tags, with the end tags that HTML lets authors leave out. What a
browser doesn't show is left out; paragraphs and headings stand apart, lists keep their
markers, and the cells of a table line up in columns.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title"}
HIDDEN = {"audio", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "style", "template", "title", "video"}
# Blocks with space around them, and blocks that only start and end a line.
SPACED = {"blockquote", "dl", "fieldset", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre", "table", "ul"}
PLAIN = {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "figcaption", "footer", "form", "header",
         "html", "legend", "li", "main", "nav", "option", "section", "summary", "tr"}
# A start tag ends open elements of the second set, looking no further up than the third.
IMPLIED_ENDS = {
    **{tag: ({"p"}, {"table", "td", "th", "button"}) for tag in SPACED | PLAIN - {"html", "body", "option", "tr", "caption"}},
    "li": ({"li", "p"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd", "p"}, {"dl", "table"}),
    "dd": ({"dt", "dd", "p"}, {"dl", "table"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **{tag: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
}
MAX_DEPTH = 200

# A quoted attribute value may hold ">"; where quotes don't pair up, the tag ends at the first one.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
    (?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*+)>""",
    re.S | re.X,
)
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
# A value's ";" may stand in quotes or brackets.
_DECLARATION = re.compile(r"""(?:^|;)\s*+([\w-]++)\s*+:((?:[^;"'(]++|"[^"]*+"|'[^']*+'|\([^)]*+\)|["'(])*+)""")
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_SPACES = re.compile(r"[ \t\r\n\f]+")


@dataclass
class Node:
    tag: str
    hidden: bool = False
    children: list = field(default_factory=list)  # nodes and strings


def invisible(attributes: str) -> bool:
    """Whether an element's attribute ``hidden`` or its own style hides it.

    Of attributes with one name the first counts, of style declarations the last important one."""
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    declared = _DECLARATION.findall(_STYLE_COMMENT.sub(" ", html.unescape(values.get("style", ""))))
    declared.sort(key=lambda d: "!" in d[1])
    style = {name.lower(): value.split("!")[0].strip().lower() for name, value in declared}
    return "hidden" in values or style.get("display") == "none" or style.get("visibility") == "hidden"


def parse(page: str) -> Node:
    """The tree of a page. Elements nested deeper than ``MAX_DEPTH`` become siblings."""
    root = Node("html")
    open_ = [root]
    at, last = 0, page.rfind(">") + 1
    while at < len(page):
        found = _TOKEN.search(page, at) if at < last or page.startswith("<!--", at) else None
        text = page[at : found.start()] if found else page[at:]
        if text:
            open_[-1].children.append(html.unescape(text))
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            _end(open_, {tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if tag in IMPLIED_ENDS:
            _end(open_, *IMPLIED_ENDS[tag])
        node = Node(tag, tag in HIDDEN or invisible(found["attributes"]))
        open_[-1].children.append(node)
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            node.children.append(html.unescape(page[at : close.start() if close else len(page)]))
            at = close.end() if close else len(page)
        elif tag not in VOID and len(open_) < MAX_DEPTH:
            open_.append(node)
    return root


def _end(open_: list[Node], tags: set[str], stop: set[str]) -> None:
    """Close the outermost open element in ``tags`` that is inside the nearest one in ``stop``."""
    outermost = None
    for i in range(len(open_) - 1, 0, -1):
        if open_[i].tag in tags:
            outermost = i
            if len(tags) == 1:
                break
        elif open_[i].tag in stop:
            break
    if outermost is not None:
        del open_[outermost:]


class _Page:
    """Text being laid out: lines so far, and the white space owed before the next word."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent = ""

    def write(self, text: str, kept: bool = False) -> None:
        if not kept:
            lead, tail = text[:1].isspace(), text[-1:].isspace()
            text = _SPACES.sub(" ", text).strip(" ")
            self.space |= lead
            if not text:
                return
        if self.parts:
            self.parts.append("\n" * self.breaks + self.indent if self.breaks else " " * self.space)
        self.parts.append(text)
        self.breaks, self.space = 0, not kept and tail

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False


def _lay_out(node: Node, page: _Page, kept: bool = False) -> None:
    tag = node.tag
    around = 2 if tag in SPACED else 1 if tag in PLAIN else 0
    page.line(around) if around else None
    if tag == "br":
        page.breaks, page.space = page.breaks + 1, False
    elif tag == "table":
        _lay_out_table(node, page)
    else:
        number = 0
        for child in node.children:
            if isinstance(child, str):
                page.write(child, kept or tag == "pre") if child else None
            elif not child.hidden:
                if child.tag == "li":
                    number += 1
                    page.line(1)
                    page.write(f"{number}." if tag == "ol" else "-")
                    page.space, before = True, page.indent
                    page.indent += "  "
                    item = _Page()
                    _lay_out(Node("span", children=child.children), item, kept)
                    page.write(re.sub(r"\n(?!\n)", "\n" + page.indent, "".join(item.parts)), kept=True)
                    page.indent = before
                    page.line(1)
                else:
                    _lay_out(child, page, kept or tag == "pre")
    page.line(around) if around else None


def _rows(node: Node) -> list[list[Node] | Node]:
    """A table's rows of cells, and whatever else stands in it, in order."""
    out: list = []
    for child in node.children:
        if isinstance(child, str):
            if child.strip():
                out.append(Node("span", children=[child]))
        elif child.hidden:
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            out += _rows(child)
        elif child.tag == "tr":
            out.append([c if isinstance(c, Node) else Node("td", children=[c]) for c in child.children
                        if (c.strip() if isinstance(c, str) else not c.hidden)])
        elif child.tag in ("td", "th"):
            out.append([child])
        else:
            out.append(child)
    return out


def _lay_out_table(node: Node, page: _Page) -> None:
    rows = _rows(node)
    cells = [[" ".join(visible_text(Node("span", children=c.children)).split()) for c in r] if isinstance(r, list) else r for r in rows]
    grid = [r for r in cells if isinstance(r, list)]
    widths = [max(len(r[i]) for r in grid if i < len(r)) for i in range(max(map(len, grid), default=0))]
    for row in cells:
        page.line(1)
        if isinstance(row, Node):
            _lay_out(row, page)
        elif any(row):
            page.write("  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip(), kept=True)


def visible_text(page: str | Node) -> str:
    """All text that a page shows."""
    out = _Page()
    _lay_out(parse(page) if isinstance(page, str) else page, out)
    return "".join(out.parts)


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the visible text of ``source`` (NULL stays NULL, a page that shows
    nothing gives an empty text). A column of that name is replaced; repeated rows stay."""

    @F.pandas_udf("string")
    def text(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else visible_text(v))

    return pages.withColumn("text", text(F.col(source)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text")
