"""Visible text of web pages, laid out as a reader sees it.

A page is built into a tree first, closing elements where HTML implies it.  Hidden parts are
left out; blocks stand on lines of their own, list items get their marks, and the cells of a
table are aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, groupby
from textwrap import indent

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only after "="; such a value may hold anything, markup too.
_VALUE = r"\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+"
# The attributes run up to the tag's end or, in a tag that never ends, to the end of the page.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>=]++|={_VALUE})*+)(?P<end>>?)", re.S
)
_ATTRIBUTE = re.compile(rf"([^\s/>=]++)\s*+(?:=({_VALUE}))?+")
_STYLE_HIDES = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_MAY_HIDE = re.compile("hidden|style", re.I)
_MAY_SPAN = re.compile("(?:col|row)span", re.I)
#: Most columns and rows that a cell can span, as HTML defines them.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "template", "iframe"))
INVISIBLE = frozenset(("head", "script", "style", "title", "noscript", "template", "iframe", "object", "datalist", "select"))
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body center dd details div dt fieldset figcaption footer form header html legend li main nav section summary tr caption".split()
)
#: Open elements that a new element ends, up to the element that holds them.
ENDS = {
    **{tag: ({"p"}, BLOCKS - {"p"}) for tag in BLOCKS - {"li", "dt", "dd", "tr", "html", "body", "caption"}},
    "li": ({"li", "p"}, {"ul", "ol"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th", "p", "caption"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th", "p", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th", "p"}, {"table"}),
    "body": ({"head"}, {"html"}),
}

#: Layout marks between pieces of text: a new line, and an empty line.
LINE, PARAGRAPH = 1, 2


class Node:
    __slots__ = ("attrs", "children", "hidden", "tag")

    def __init__(self, tag: str, attrs: str = ""):
        self.tag, self.attrs, self.children = tag, attrs, []
        self.hidden = tag in INVISIBLE or _hides(attrs)


def build(html: str) -> list[Node]:
    """All elements in document order, the root first; texts are plain strings among the children."""
    nodes = [Node("")]
    stack, at = [nodes[0]], 0
    #: Places of every tag's open elements in the stack, so that none has to be searched for.
    places: dict[str, list[int]] = defaultdict(list)

    def last(tags) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=0)

    def close(start: int) -> None:
        for node in stack[start:]:
            places[node.tag].pop()
        del stack[start:]

    while match := _MARKUP.search(html, at):
        if match["tag"] and not match["end"]:
            break
        if match.start() > at:
            stack[-1].children.append(unescape(html[at : match.start()]))
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if match["close"]:
            # Only the end of a block reaches beyond the table around it.
            if (place := last([tag])) and (tag in BLOCKS or place >= last(("table", "body"))):
                close(place)
            continue
        ended, holders = ENDS.get(tag, ((), ()))
        if last(ended):
            holder = last(holders)
            inside = [places[t][i] for t in ended if places.get(t) and (i := bisect_right(places[t], holder)) < len(places[t])]
            if inside:
                close(min(inside))
        node = Node(tag, match["attrs"])
        stack[-1].children.append(node)
        nodes.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            node.children.append(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag not in VOID:
            places[tag].append(len(stack))
            stack.append(node)
    stack[-1].children.append(unescape(html[at:]))
    return nodes


def _attributes(attrs: str) -> dict[str, str]:
    """Values by name; of a repeated attribute the first counts."""
    values: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attrs):
        values.setdefault(name.lower(), value)
    return values


def _hides(attrs: str) -> bool:
    if not _MAY_HIDE.search(attrs):
        return False
    values = _attributes(attrs)
    return "hidden" in values or bool(_STYLE_HIDES.search(values.get("style", "")))


def _spans(attrs: str) -> tuple[int, int]:
    """The columns and rows that a cell takes."""
    if not _MAY_SPAN.search(attrs):
        return 1, 1
    values = _attributes(attrs)
    across, down = (re.match(r"[\s\"']*([0-9]{1,9})", values.get(name, "")) for name in ("colspan", "rowspan"))
    # A cell of no rows reaches down to the table's end.
    rows = int(down[1]) or MOST_ROWS if down else 1
    return min(max(1, int(across[1])), MOST_COLUMNS) if across else 1, min(rows, MOST_ROWS)


def _flow(pieces: list) -> str:
    """Joins texts and layout marks: white space collapses, marks become line breaks."""
    lines, gap, line = [], 0, []

    def close() -> None:
        text = " ".join("".join(line).split())
        if text:
            lines.append(text)
        line.clear()

    for piece in pieces:
        if isinstance(piece, str):
            line.append(piece)
            continue
        close()
        if isinstance(piece, tuple):
            lines.append(piece[0])
        elif lines:
            gap = piece
            lines.append(gap)
    close()
    text, gap = [], 0
    for item in lines:
        if isinstance(item, int):
            gap = max(gap, item)
        else:
            text += ["\n" * (gap or 1) if text else "", item]
            gap = 0
    return "".join(text)


def _verbatim(pieces: list) -> list:
    """The content of a preformatted element as one piece that keeps its blanks and lines."""
    text = "".join(p if isinstance(p, str) else "\n" if isinstance(p, int) else f"\n{p[0]}\n" for p in pieces)
    lines = [line.rstrip() for line in text.splitlines()]
    while lines and not lines[0]:
        del lines[0]
    return [("\n".join(lines).rstrip(),)] if lines else []


def _enclosed(pieces: list, mark: int) -> list:
    """Pieces with a layout mark at either end; of two marks in a row the larger counts."""
    if not pieces or not isinstance(pieces[0], int):
        pieces = [mark, *pieces]
    if len(pieces) == 1 or not isinstance(pieces[-1], int):
        pieces.append(mark)
    pieces[0], pieces[-1] = max(pieces[0], mark), max(pieces[-1], mark)
    return pieces


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells (text, columns, rows) as lines, each column as wide as its widest cell."""
    placed: list[list[tuple[int, int, str]]] = []
    #: Columns that cells of earlier rows still take: first, end, and the row where they end.
    taken: list[tuple[int, int, int]] = []
    for y, row in enumerate(rows):
        taken = sorted(t for t in taken if t[2] > y)
        x, i, line = 0, 0, []
        for text, across, down in row:
            while i < len(taken) and taken[i][0] <= x:
                x, i = max(x, taken[i][1]), i + 1
            line.append((x, x + across, text))
            x += across
        taken += [(start, end, y + down) for (start, end, _), (_, _, down) in zip(line, row, strict=True) if down > 1]
        placed.append(line)
    # Columns in which no cell begins need no room.
    starts = sorted({start for line in placed for start, _, _ in line})
    cells = [[(bisect_left(starts, start), bisect_left(starts, end), text) for start, end, text in line] for line in placed]
    widths = [0] * len(starts)
    for first, end, text in sorted((c for line in cells for c in line), key=lambda c: c[1] - c[0]):
        widths[end - 1] += max(0, len(text) - sum(widths[first:end]) - 2 * (end - first - 1))
    edges = [0, *accumulate(w + 2 for w in widths)]
    lines = []
    for line in cells:
        parts, length = [], 0
        for first, _, text in line:
            parts += [" " * (edges[first] - length), text]
            length = max(length, edges[first]) + len(text)
        lines.append("".join(parts).rstrip())
    return "\n".join(lines)


def visible_text(html: str) -> str:
    """The page's visible text with its layout."""
    nodes = build(html)
    done: dict[int, list] = {}
    cells: dict[int, list] = {}
    # Children come after their parents, so going backwards finds every child finished.
    for node in reversed(nodes):
        pieces, rows, number = [], [], 0
        for child in node.children:
            if isinstance(child, str):
                pieces.append(child)
                continue
            inner, below = done.pop(id(child)), cells.pop(id(child), [])
            if child.tag == "li" and inner:
                number += 1
                mark = f"{number}. " if node.tag == "ol" else "- "
                inner = [LINE, (mark + indent(_flow(inner), " " * len(mark)).lstrip(" "),), LINE]
            elif child.tag in ("ul", "ol") and node.tag == "li":
                inner = [LINE, *inner[1:-1], LINE]
            rows += below
            # The longer list takes the shorter one in, which keeps deep nesting cheap.
            if not pieces:
                pieces = inner
            else:
                pieces += inner
        tag = node.tag
        if node.hidden:
            pieces, rows = [], []
        elif tag in ("td", "th"):
            rows, pieces = [(_flow(pieces).replace("\n", " "), *_spans(node.attrs))], []
        elif tag == "tr":
            rows = [_cells(rows)] if rows else []
        elif tag == "pre":
            pieces = _verbatim(pieces)
        elif tag == "table":
            # Cells outside a row imply one.
            table = [row for loose, found in groupby(rows, lambda r: isinstance(r, tuple)) for row in ([list(found)] if loose else found)]
            pieces, rows = [*pieces, LINE, (_table(table),)] if table else pieces, []
        if tag == "br":
            pieces = [LINE]
        elif tag in BLOCKS and tag != "tr" and not node.hidden:
            pieces = _enclosed(pieces, PARAGRAPH if tag in PARAGRAPHS else LINE)
        done[id(node)], cells[id(node)] = pieces, rows
    stray = _cells(cells[id(nodes[0])])
    return _flow([*done[id(nodes[0])], *(x for cell in stray for x in (LINE, cell[0]))])


def _cells(rows: list) -> list[tuple[str, int, int]]:
    """All cells of a mix of rows and single cells."""
    return [cell for row in rows for cell in (row if isinstance(row, list) else [row])]


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id`` and its visible ``text``; null for a null page, empty if nothing shows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                texts = [None if h is None else visible_text(h) for h in batch["html"].to_pylist()]
                yield pa.record_batch([batch["page_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, text string")
