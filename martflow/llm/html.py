"""Renders web pages as plain text the way a reader sees them.

A tree builder reads the tags and supplies the ones that may be left out. The renderer walks the
tree: hidden elements are skipped, blocks stand apart as in a browser, list items get markers, and
the cells of a table are padded so that columns line up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_MARKUP = re.compile(r"<(?:(?P<comment>!--)|[!?]|/?[a-zA-Z])")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.S)
#: A tag. Quotes only count around a whole value: in ``title=it's`` they don't.
_TAG = re.compile(r"""<(?P<end>/?)(?P<name>[!?a-zA-Z][^\s/>]*)
    (?P<more>(?:=\s*(?:"[^"]*"|'[^']*')?|[^>=])*+)>""", re.S | re.X)
_PLAIN_TAG = re.compile(r"<(?P<end>/?)(?P<name>[!?a-zA-Z][^\s/>]*)(?P<more>[^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SHOWING = re.compile(r"(display|visibility)\s*:\s*([\w-]+)", re.I)
_ON_SCREEN = re.compile(r"\s*@media\s+(?:only\s+)?(?:screen|all)\s*", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
_RAW = set("iframe noembed noframes script style textarea title xmp".split())
_UNSEEN = set("""audio canvas datalist head iframe noembed noframes noscript object script style
    template title video""".split())
#: Blocks with an empty line around them, and those that only start a new line.
_APART = set("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
_BLOCK = _APART | set("""address article aside body caption center dd details dialog div dt
    figcaption footer form header html legend li main menu nav optgroup option search section
    summary tbody tfoot thead tr""".split())
#: Start tags that end an open element: which, and inside which elements the search for it stops.
_ENDS = {
    **{name: ({"p"}, {"button", "td", "th", "table"}) for name in _BLOCK - {
        "body", "html", "option", "optgroup", "caption", "tbody", "thead", "tfoot", "tr", "legend"}},
    "li": ({"li", "p"}, {"ul", "ol", "menu", "td", "th"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd", "p"}, {"dl", "td", "th"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"td", "th", "tr", "caption"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"),
                    ({"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}, {"table"})),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
}
#: Start tags that may stand in a head; any other one, or text, starts the body.
_IN_HEAD = set("""base basefont bgsound head html link meta noframes noscript script style template
    title""".split())
_DEEPEST = 200


@dataclass
class Element:
    """A tag with its attributes and its children, which are elements or text."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def _tags(html: str, at: Callable[[], int]) -> Iterator[tuple[re.Match | None, int]]:
    """Tags and comments from ``at()`` on, and where each begins; None for a comment without an end.

    After a tag whose quotes leave it open to the end of the page, quotes no longer count: the page is
    not read to its end again for every tag.
    """
    pattern = _TAG
    while found := _MARKUP.search(html, at()):
        begin = found.start()
        if found["comment"]:
            yield _COMMENT.match(html, begin), begin
            continue
        tag = pattern.match(html, begin)
        if not tag and pattern is _TAG:
            pattern = _PLAIN_TAG
            tag = pattern.match(html, begin)
        if not tag:
            return
        yield tag, begin


def parse(html: str) -> tuple[Element, str]:
    """The tree of a page, and the text of its style sheets.

    Elements nested deeper than ``_DEEPEST`` become children of that level.
    """
    root = Element("html")
    open_now, styles, at = [root], [], 0
    for tag, before in _tags(html, lambda: at):
        _add_text(open_now, html[at:before])
        at = tag.end() if tag else len(html)
        if not tag or not tag.groupdict() or tag["name"][0] in "!?":
            continue
        name = tag["name"].lower()
        if tag["end"]:
            for depth in range(len(open_now) - 1, 0, -1):
                if open_now[depth].name == name:
                    del open_now[depth:]
                    break
                if open_now[depth].name == "table":  # only its own end tag closes a table
                    break
            continue
        if name not in _IN_HEAD:
            _end_head(open_now, name == "body")
        elif name == "head" and open_now[-1].name != "html":  # only the first one counts
            continue
        ended, within = _ENDS.get(name, ((), ()))
        for depth in range(len(open_now) - 1, 0, -1) if ended else ():
            if open_now[depth].name in within:
                break
            if open_now[depth].name in ended:
                del open_now[depth:]
        new = Element(name, {k.lower(): unescape(a or b or c) for k, a, b, c in
                             _ATTRIBUTE.findall(tag["more"])} if tag["more"].strip(" /") else {})
        open_now[-1].children.append(new)
        if name in _RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            stop = end.start() if end else len(html)
            new.children.append(unescape(html[at:stop]) if name == "textarea" else html[at:stop])
            styles += [html[at:stop]] if name == "style" else []
            at = stop
            open_now.append(new)
        elif name not in _VOID and len(open_now) < _DEEPEST:
            open_now.append(new)
    _add_text(open_now, html[at:])
    return root, "".join(styles)


def _end_head(open_now: list[Element], body: bool) -> None:
    """Close an open head, as its end tag may be left out. What stands in an open element of the
    head belongs to that, unless it is the ``body`` tag."""
    for depth in (1, 2):  # in the root, or in a html tag of the page
        if open_now[depth:] and open_now[depth].name == "head":
            if body or len(open_now) == depth + 1:
                del open_now[depth:]
            return


def _add_text(open_now: list[Element], text: str) -> None:
    if text:
        if text.strip(" \t\n\r\f"):
            _end_head(open_now, False)
        open_now[-1].children.append(unescape(text) if "&" in text else text)


def _sheet(styles: str) -> dict[str, dict[str, str]]:
    """``display`` and ``visibility`` that rules for a tag, .class or #id alone set; later rules win.

    Of rules inside ``@`` blocks only those for any screen count: others hold for printing or for
    some window sizes.
    """
    out, blocks, names = {}, [], ""
    for part in re.split(r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", styles)):
        if part == "{":
            blocks.append(names)
        elif part == "}":
            if blocks and all(_ON_SCREEN.fullmatch(b) for b in blocks[:-1]):
                for name in blocks[-1].split(","):
                    if re.fullmatch(r"\s*[.#]?[\w-]+\s*", name):
                        out.setdefault(name.strip().lower(), {}).update(_settings(names))
            del blocks[-1:]
            names = ""
            continue
        names = part
    return out


def _settings(rule: str) -> dict[str, str]:
    return {k.lower(): v.lower() for k, v in _SHOWING.findall(rule)}


def _seen(element: Element, sheet: dict[str, dict[str, str]], visible: bool = True) -> Element | None:
    """``element`` without what a reader doesn't see; None if it takes no part in the page at all.

    The element's own style outdoes rules for its id, then its classes, then its tag. What is inside an
    invisible element can be made visible again, but nothing inside one that isn't displayed.
    """
    own = element.attributes
    style = {"display": "none"} if "hidden" in own or element.name == "dialog" and "open" not in own else {}
    if sheet or own:
        for name in (element.name, *("." + c for c in own.get("class", "").lower().split()),
                     "#" + own.get("id", "").lower()):
            style |= sheet.get(name, {})
        style |= _settings(own.get("style", ""))
    if style.get("display") == "none" or element.name in _UNSEEN:
        return None
    if "visibility" in style:
        visible = style["visibility"] not in ("hidden", "collapse")
    children = [c if isinstance(c, str) else _seen(c, sheet, visible) for c in element.children]
    return Element(element.name, own, [c for c in children if c is not None and (
        visible or not isinstance(c, str))])


class _Page:
    """Lines of text with the spacing that blocks ask for."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = 0

    def text(self, text: str, keep: bool) -> None:
        if keep:
            first, *others = text.split("\n")
            self._put(first)
            for line in others:
                self.new_line()
                self._put(line)
            return
        text = _SPACE.sub(" ", text)
        if text[:1] == " " and (not self.parts or self.parts[-1][-1:] == " "):
            text = text[1:]
        self._put(text)

    def _put(self, text: str) -> None:
        if text:
            self.parts.append(text)

    def new_line(self) -> None:
        self._end(True)

    def _end(self, always: bool) -> None:
        line = "".join(self.parts).rstrip()
        self.parts = []
        if line or always:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = 0
            self.lines.append(line)

    def block(self, apart: bool) -> None:
        self._end(False)
        self.gap = self.gap or apart

    def add(self, lines: list[str]) -> None:
        for line in lines:
            self._put(line)
            self.new_line()

    def done(self) -> list[str]:
        self._end(False)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        while self.lines and not self.lines[0]:
            self.lines.pop(0)
        return self.lines


def _render(element: Element, page: _Page, keep: bool = False) -> None:
    for child in element.children:
        if isinstance(child, str):
            page.text(child, keep)
            continue
        name = child.name
        if name == "br":
            page.new_line()
            continue
        if name in _BLOCK:
            page.block(name in _APART and not (name in ("ul", "ol") and element.name == "li"))
        if name in ("ul", "ol", "menu"):
            _render_list(child, page)
        elif name == "table":
            _render_table(child, page)
        else:
            _render(child, page, keep or name in ("pre", "textarea"))
        if name in _BLOCK:
            page.block(name in _APART and not (name in ("ul", "ol") and element.name == "li"))


def _inner(element: Element) -> list[str]:
    page = _Page()
    _render(element, page)
    return page.done()


def _render_list(element: Element, page: _Page) -> None:
    start = element.attributes.get("start", "")
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
    for child in element.children:
        if isinstance(child, str) or child.name != "li":
            _render(Element("div", {}, [child]), page)
            page.block(False)
            continue
        mark = f"{number}. " if element.name == "ol" else "- "
        number += 1
        lines = _inner(child)
        page.add([(" " * len(mark) if i else mark) + x if x else "" for i, x in enumerate(lines)])


def _rows(element: Element) -> Iterator[Element | str]:
    """Rows of a table and of its sections, and what else stands between them."""
    for child in element.children:
        if isinstance(child, str):
            if child.strip(" \t\n\r\f"):
                yield child
        elif child.name in ("tbody", "thead", "tfoot"):
            yield from _rows(child)
        else:
            yield child


def _span(cell: Element, name: str) -> int:
    """Columns or rows of a cell: 1 to 100."""
    span = cell.attributes.get(name, "")
    return min(max(int(span), 1), 100) if re.fullmatch(r"\d{1,4}", span) else 1


def _render_table(element: Element, page: _Page) -> None:
    """Rows with cells side by side. What stands in a table outside of cells comes before it.

    A cell over several rows keeps its columns free in the rows below.
    """
    rows, outside = [], Element("div")
    taken: dict[int, int] = {}  # rows that a column is still taken for
    for row in _rows(element):
        if isinstance(row, str) or row.name != "tr":
            outside.children.append(row)
            continue
        cells: list[list[str]] = []
        below = {column: n - 1 for column, n in taken.items() if n > 1}
        for cell in row.children:
            while len(cells) in taken:
                cells.append([])
            if isinstance(cell, Element):
                across, down = (_span(cell, f"{way}span") for way in ("col", "row"))
                if down > 1:
                    below |= dict.fromkeys(range(len(cells), len(cells) + across), down - 1)
                cells.append(_inner(cell if cell.name in ("td", "th") else Element("td", {}, [cell])))
                cells += [[]] * (across - 1)
            elif cell.strip():
                cells.append([_SPACE.sub(" ", cell.strip())])
        taken = below
        if any(cells):
            rows.append(cells)
    page.add(_inner(outside))
    widths = [max((len(x) for r in rows if i < len(r) for x in r[i]), default=0)
              for i in range(max(map(len, rows), default=0))]
    for row in rows:
        for line in range(max(map(len, row))):
            page.add(["  ".join((c[line] if line < len(c) else "").ljust(w)
                                for c, w in zip(row, widths, strict=False)).rstrip()])


def render(html: str | None) -> str | None:
    """The visible text of a page; NULL for NULL."""
    if html is None:
        return None
    root, styles = parse(html)
    seen = _seen(root, _sheet(styles))
    return "\n".join(_inner(seen)) if seen else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every page's ``html``.

    NULL stays NULL, a page without visible text gives an empty text, repeated rows stay.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"],
                                "text": [render(x) for x in rows["html"]]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page of the folder's ``pages``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
