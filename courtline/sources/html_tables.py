"""Tables inside stored web pages.

One pass over each page runs on the executors (``mapInArrow`` with the standard
library's ``html.parser``) and keeps only the first element with the container id:
its ``tr`` rows (text of each ``td``, number of ``th``) and its ``th`` cells (text,
classes, ``data-stat``). Everything after that pass is built-in expressions.

The parser closes ``td``/``th``/``tr`` left open, counts nested elements of the
container's tag so a nested ``div`` does not end it, ignores markup inside comments,
and decodes entities. Rows in plain markup (quoted attributes, cells with text and inline
tags), which are nearly all of a large page, are read by regular expressions; everything else
goes through the parser. A few pages are parsed at a time, so a task's memory doesn't depend on
how many pages an Arrow batch holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.partitioning import deal

from courtline.session import ship_by_value

ship_by_value(__name__)

ROW = T.StructType([T.StructField("tr_idx", T.LongType()), T.StructField("n_th", T.LongType()),
                    T.StructField("cells", T.ArrayType(T.StringType()))])
HEADER = T.StructType([T.StructField("text", T.StringType()),
                       T.StructField("classes", T.ArrayType(T.StringType())),
                       T.StructField("data_stat", T.StringType())])
PARSED = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("found", T.BooleanType()),
                       T.StructField("rows", T.ArrayType(ROW)), T.StructField("headers", T.ArrayType(HEADER))])

_ROW_ARROW = pa.struct([("tr_idx", pa.int64()), ("n_th", pa.int64()), ("cells", pa.list_(pa.string()))])
_HEADER_ARROW = pa.struct([("text", pa.string()), ("classes", pa.list_(pa.string())), ("data_stat", pa.string())])
_PARSED_ARROW = pa.schema([("page_id", pa.int64()), ("found", pa.bool_()),
                           ("rows", pa.list_(_ROW_ARROW)), ("headers", pa.list_(_HEADER_ARROW))])

PAGES_AT_ONCE = 8  # pages parsed before their rows leave the task

# A row whose markup leaves nothing to interpret: every attribute quoted, every cell closed.
_ATTRS = r"""(?:[ \t\n\r\f]++[a-z][a-z0-9-]*+=(?:"[^"<>]*+"|'[^'<>]*+'))*+[ \t\n\r\f]*+"""
_INLINE = {"a", "abbr", "b", "em", "i", "small", "span", "strong", "sub", "sup", "u"}
_INLINE_TAG = rf"(?:<(?:{'|'.join(sorted(_INLINE))}){_ATTRS}>|</(?:{'|'.join(sorted(_INLINE))})>)"
_PLAIN_ROW = re.compile(rf"<tr{_ATTRS}>[ \t\n\r\f]*+(?:<t[dh]{_ATTRS}>[^<]*+(?:{_INLINE_TAG}[^<]*+)*+</t[dh]>[ \t\n\r\f]*+)*+</tr>")
_CELL = re.compile(rf"<t([dh])({_ATTRS})>([^<]*+(?:{_INLINE_TAG}[^<]*+)*+)</t[dh]>")
_TAG = re.compile(r"<[^>]*>")
_ATTR = re.compile(r"""([a-z][a-z0-9-]*)=(?:"([^"]*)"|'([^']*)')""")
_ROW_TAGS = _INLINE | {"tr", "td", "th"}


def _cell_text(inner: str) -> str:
    if "<" in inner:
        return "".join(map(unescape, _TAG.split(inner)))
    return unescape(inner) if "&" in inner else inner


class RowwiseParser(HTMLParser):
    """An HTML parser that hands over plain rows whole, as the matches of their cells: ``h`` or ``d``, attributes, content."""

    done = False  # set once the rest of the page means nothing

    def takes_row(self, row: str) -> bool:
        """Whether this plain row can be read without its tags here."""
        raise NotImplementedError

    def handle_row(self, cells: list[tuple[str, str, str]]) -> None:
        raise NotImplementedError

    def feed_rows(self, html: str) -> None:
        at = 0
        while at < len(html) and not self.done:
            # Text that the parser holds back (an open comment, say) goes on there.
            free = not self.rawdata and self.cdata_elem is None
            if free and (row := _PLAIN_ROW.match(html, at)) and self.takes_row(row[0]):
                self.handle_row(_CELL.findall(row[0]))
                at = row.end()
            else:
                end = html.find("<tr", at + 1 + len(self.rawdata))
                end = len(html) if end < 0 else end
                self.feed(html[at:end])
                at = end
        self.close()


class ContainerParser(RowwiseParser):
    """Collects the rows and header cells of the first element with a given id."""

    SECTION_ENDS = {"table", "thead", "tbody", "tfoot"}

    def __init__(self, container_id: str):
        super().__init__(convert_charrefs=True)
        self.container_id = container_id
        self.state = 0  # 0 before the container, 1 inside, 2 after
        self.tag = None
        self.depth = 0
        self.rows: list[dict] = []
        self.headers: list[dict] = []
        self._row = None
        self._cell = None

    def takes_row(self, row):
        if self.state == 0:
            return self.container_id not in row and "&" not in row
        return self.tag not in _ROW_TAGS

    def handle_row(self, cells):
        if self.state == 0:
            return
        self._close_row()
        values = []
        for kind, attrs, inner in cells:
            if kind == "d":
                values.append(_cell_text(inner))
            else:
                a = {name: unescape(one or other) for name, one, other in _ATTR.findall(attrs)}
                self.headers.append({"text": _cell_text(inner).strip(), "classes": a.get("class", "").split(), "data_stat": a.get("data-stat")})
        self.rows.append({"tr_idx": len(self.rows), "n_th": len(cells) - len(values), "cells": values})

    def handle_starttag(self, tag, attrs):
        if self.state == 0:
            if any(k == "id" and v == self.container_id for k, v in attrs):
                self.state, self.tag, self.depth = 1, tag, 1
            return
        if self.state != 1:
            return
        if tag == self.tag:
            self.depth += 1
        if tag == "tr":
            self._close_row()
            self._row = {"tr_idx": len(self.rows), "n_th": 0, "cells": []}
        elif tag in ("td", "th"):
            self._close_cell()
            a = dict(attrs)
            self._cell = (tag, [], (a.get("class") or "").split(), a.get("data-stat"))

    def handle_endtag(self, tag):
        if self.state != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr" or tag in self.SECTION_ENDS:
            self._close_row()
        if tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.state, self.done = 2, True

    def handle_data(self, data):
        if self.state == 1 and self._cell is not None:
            self._cell[1].append(data)

    def _close_cell(self):
        if self._cell is None:
            return
        kind, parts, classes, data_stat = self._cell
        self._cell = None
        text = "".join(parts)
        if kind == "td":
            if self._row is not None:
                self._row["cells"].append(text)
        else:
            self.headers.append({"text": text.strip(), "classes": classes, "data_stat": data_stat})
            if self._row is not None:
                self._row["n_th"] += 1

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
            self._row = None


class TableReader:
    """Every table of a page, in document order, with the rows that belong to it.

    A comment is read as HTML at its place. A cell ends at the next cell or row, a row at
    the next row or the end of its table, whether or not end tags say so. Rows of a table
    inside a cell are its own; their text also counts for the cell around them.
    """

    def __init__(self, html: str | None):
        self.tables: list[dict] = []
        self.open: list[dict] = []
        self.read(html or "", in_comment=False)

    def read(self, html: str, in_comment: bool) -> None:
        _TableTags(self, in_comment).feed_rows(html)

    def start(self, tag: str, attrs: list, in_comment: bool) -> None:
        if tag == "table":
            table = {"id": dict(attrs).get("id"), "in_comment": in_comment, "rows": [], "row_open": False, "cell_open": False}
            self.tables.append(table)
            self.open.append(table)
        elif self.open and tag == "tr":
            self.open[-1]["rows"].append([])
            self.open[-1].update(row_open=True, cell_open=False)
        elif self.open and tag in ("td", "th") and self.open[-1]["row_open"]:
            self.open[-1]["rows"][-1].append([])
            self.open[-1]["cell_open"] = True

    def end(self, tag: str) -> None:
        if not self.open:
            return
        if tag == "table":
            self.open.pop()
        elif tag == "tr":
            self.open[-1].update(row_open=False, cell_open=False)
        elif tag in ("td", "th"):
            self.open[-1]["cell_open"] = False

    def text(self, data: str) -> None:
        for table in self.open:
            if table["cell_open"]:
                table["rows"][-1][-1].append(data)


class _TableTags(RowwiseParser):
    """Passes the tags and text of a page, or of one comment in it, to a ``TableReader``."""

    def __init__(self, reader: TableReader, in_comment: bool):
        super().__init__(convert_charrefs=True)
        self.reader, self.in_comment = reader, in_comment

    def takes_row(self, row):
        return len(self.reader.open) == 1

    def handle_row(self, cells):
        table = self.reader.open[0]
        table["rows"].append([[_cell_text(inner)] for _, _, inner in cells])
        table.update(row_open=False, cell_open=False)

    def handle_starttag(self, tag, attrs):
        self.reader.start(tag, attrs, self.in_comment)

    def handle_endtag(self, tag):
        self.reader.end(tag)

    def handle_data(self, data):
        self.reader.text(data)

    def handle_comment(self, data):
        self.reader.read(data, in_comment=True)


def table_rows(pages: DataFrame) -> DataFrame:
    """``(source, page_id, html)`` -> one row per ``tr`` of every table of every page:
    (source, page_id, table_no, table_id, in_comment, row_no, cells)."""
    schema = pa.schema([("source", pa.string()), ("page_id", pa.int64()), ("table_no", pa.int64()), ("table_id", pa.string()),
                        ("in_comment", pa.bool_()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string()))])

    def read_batches(batches):
        for few in _few_pages(batches):
            for page in few.to_pylist():  # a batch of rows for each page
                rows = [(page["source"], page["page_id"], i, table["id"], table["in_comment"], j,
                         ["".join(cell).strip() for cell in row])
                        for i, table in enumerate(TableReader(page["html"]).tables) for j, row in enumerate(table["rows"])]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)

    return deal(pages.select("source", F.col("page_id").cast("bigint"), "html")).mapInArrow(
        read_batches, "source string, page_id bigint, table_no bigint, table_id string, in_comment boolean, row_no bigint, "
                      "cells array<string>")


def parse_page(html: str | None, container_id: str) -> dict:
    parser = ContainerParser(container_id)
    if html:
        parser.feed_rows(html)
    parser._close_row()
    return {"found": parser.state > 0, "rows": parser.rows, "headers": parser.headers}


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def parse_pages(pages: DataFrame, container_id: str, keep: list[str] | None = None, dealt: bool = False) -> DataFrame:
    """``(page_id, html, *keep)`` -> ``(page_id, found, rows, headers, *keep)``, one
    row per page; ``keep`` columns pass through unchanged, so the page table need not
    be joined again. The pages are dealt over the tasks first, since a file's pages may all lie in one row group.
    A caller that computes something from each page deals them itself before that, and says so (``dealt``)."""
    keep = list(keep or [])
    source = pages.select(F.col("page_id").cast("bigint"), "html", *keep)
    if not dealt:
        source = deal(source)
    out_schema = T.StructType(PARSED.fields + [source.schema[c] for c in keep])

    def parse_batches(batches):
        for batch in _few_pages(batches):
            ids = batch.column("page_id").to_pylist()
            parsed = [parse_page(h, container_id) for h in batch.column("html").to_pylist()]
            arrays = [pa.array(ids, pa.int64()), pa.array([p["found"] for p in parsed], pa.bool_()),
                      pa.array([p["rows"] for p in parsed], pa.list_(_ROW_ARROW)),
                      pa.array([p["headers"] for p in parsed], pa.list_(_HEADER_ARROW))]
            fields = list(_PARSED_ARROW)
            for c in keep:
                arrays.append(batch.column(c))
                fields.append(batch.schema.field(c))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return source.mapInArrow(parse_batches, out_schema)


def class_match(patterns: list[str]):
    """Predicate on a header struct: a pattern equals one class token, or the whole
    class string (tokens joined by single spaces)."""
    pats = F.array(*[F.lit(p) for p in patterns])
    return lambda h: F.arrays_overlap(h["classes"], pats) | F.array_contains(pats, F.array_join(h["classes"], " "))


def header_titles(headers: Column, patterns: list[str], start: int = 0, stop: int | None = None) -> Column:
    """Texts of the header cells whose class matches, in document order,
    sliced ``[start:stop]`` (0-based, end exclusive)."""
    titles = F.transform(F.filter(headers, class_match(patterns)), lambda h: h["text"])
    if stop is None:
        return F.slice(titles, start + 1, 1 << 30) if start else titles
    return F.slice(titles, start + 1, stop - start)


def page_rows(parsed: DataFrame, skip: int, keep: list[str] | None = None) -> DataFrame:
    """One row per ``tr`` after the first ``skip`` of each page: (row_idx, n_th, cells)."""
    exploded = parsed.select(*(keep or []), "page_id", F.explode("rows").alias("r"))
    return (exploded.select(*(keep or []), "page_id", F.col("r.tr_idx").alias("row_idx"),
                            F.col("r.n_th").alias("n_th"), F.col("r.cells").alias("cells"))
                    .where(F.col("row_idx") >= skip))


def header_catalog(parsed: DataFrame) -> DataFrame:
    """Header cells with a data-stat attribute, numbered in document order."""
    with_stat = F.filter("headers", lambda h: h["data_stat"].isNotNull())
    return (parsed.where("found").select("page_id", F.posexplode(with_stat).alias("pos", "h"))
                  .select("page_id", F.col("pos").cast("bigint"), F.col("h.text").alias("text"),
                          F.col("h.classes").alias("classes"), F.col("h.data_stat").alias("data_stat")))


def cells_to_columns(rows: DataFrame, titles: list[str], keep: list[str]) -> DataFrame:
    """Name cells by position. Short rows are padded with NULL; a row wider than
    the titles fails the job."""
    fits = F.when(F.size("cells") <= len(titles), F.lit(True)).otherwise(F.raise_error(F.format_string(
        "page %d row %d has %d cells for %d titles", "page_id", "row_idx", F.size("cells"), F.lit(len(titles)))))
    return rows.where(fits).select(*keep, *[F.get("cells", i).alias(t) for i, t in enumerate(titles)])


def require_titles(parsed: DataFrame, titles: Column, expected: list[str], skip: bool = False) -> DataFrame:
    """Fail the job when a page's titles differ from ``expected``, or leave such pages out (``skip``)."""
    exp = F.array(*[F.lit(t) for t in expected])
    if skip:
        return parsed.where(~F.col("found") | (titles == exp))
    check = F.when(~F.col("found") | (titles == exp), F.lit(True)).otherwise(F.raise_error(
        F.format_string("page %d has titles %s", "page_id", F.array_join(titles, "|"))))
    return parsed.where(check)
