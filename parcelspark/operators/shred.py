"""Shred fetched HTML pages into an array of element nodes, one row per page.

This is the only Python stage of the library. Each page is parsed once by the
standard-library HTML tokenizer inside an Arrow batch (``mapInArrow``); every
later step is a Spark expression over the ``nodes`` array, evaluated in the same
task, so parsed pages are never shuffled.

A node is ``struct(pos, end_pos, depth, parent, tag, attrs, text)``:

* ``pos``      position of the element in document order (0-based); the node with
  position ``k`` is element ``k + 1`` of the array;
* ``end_pos``  position of its last descendant (``pos`` for a leaf), so node
  ``m`` lies inside node ``n`` exactly when ``n.pos < m.pos <= n.end_pos``;
* ``parent``   ``pos`` of the enclosing element, -1 at the root;
* ``attrs``    attribute map, names lower-cased;
* ``text``     visible text of the element and its descendants, with ``<br>`` as a
  newline and entities decoded. Script and style text never counts;
* ``words``    ``text`` with every white-space run (Unicode white space and
  ``&nbsp;`` included) made one space and the ends trimmed. Labels and values are
  compared on it; it is made once here, where it costs a string split, instead of
  by a regular expression for every cell of every lookup.

Real pages are not well formed: unclosed cells, rows and paragraphs are closed the
way browsers close them, void elements never open, and a stray end tag is
ignored. A page that cannot be parsed yields an empty node list and a
``shred_error`` text instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

NODE_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("end_pos", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("words", T.StringType()),
    ]
)

# Characters of html that are parsed before their nodes are handed on.
GROUP_CHARS = 1 << 20

_ARROW_NODE = pa.struct(
    [
        ("pos", pa.int32()),
        ("end_pos", pa.int32()),
        ("depth", pa.int32()),
        ("parent", pa.int32()),
        ("tag", pa.string()),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("text", pa.string()),
        ("words", pa.string()),
    ]
)

# Elements that never have content (HTML void elements).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not visible page text.
HIDDEN_TEXT_TAGS = frozenset(("script", "style", "template", "noscript"))
# Start tags that close an open <p>, as an HTML parser does.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)


class _Shredder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = []
        self.stack: list[int] = []
        self.starts: list[int] = []
        self.chunks: list[str] = []
        self.length = 0
        self.hidden = 0

    def _emit(self, text: str) -> None:
        if text and not self.hidden:
            self.chunks.append(text)
            self.length += len(text)

    def _close_top(self) -> None:
        idx = self.stack.pop()
        node = self.nodes[idx]
        node["end_pos"] = len(self.nodes) - 1
        node["_end"] = self.length
        if node["tag"] in HIDDEN_TEXT_TAGS:
            self.hidden -= 1

    def _close_through(self, tag: str, boundary: tuple[str, ...] = ()) -> None:
        """Close the nearest open ``tag`` unless a boundary element comes first."""
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.nodes[self.stack[i]]["tag"]
            if open_tag == tag:
                while len(self.stack) > i:
                    self._close_top()
                return
            if open_tag in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_through("td", ("tr", "table"))
            self._close_through("th", ("tr", "table"))
        elif tag == "tr":
            self._close_through("tr", ("table",))
        elif tag == "li":
            self._close_through("li", ("ul", "ol"))
        elif tag == "option":
            self._close_through("option", ("select",))
        if tag in CLOSES_P:
            self._close_through("p", ("div", "table", "td", "th", "li", "body"))
        pos = len(self.nodes)
        node = {
            "pos": pos,
            "end_pos": pos,
            "depth": len(self.stack),
            "parent": self.stack[-1] if self.stack else -1,
            "tag": tag,
            "attrs": [(k, "" if v is None else v) for k, v in attrs],
            "_start": self.length,
            "_end": self.length,
        }
        self.nodes.append(node)
        if tag == "br":
            self._emit("\n")
        if tag in VOID_TAGS:
            node["_end"] = self.length
            return
        self.stack.append(pos)
        if tag in HIDDEN_TEXT_TAGS:
            self.hidden += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close_through(tag)

    def handle_endtag(self, tag):
        if tag == "br":
            # A stray </br> is read as a line break by browsers.
            self.handle_starttag("br", [])
            return
        self._close_through(tag)

    def handle_data(self, data):
        self._emit(data)

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._close_top()
        text = "".join(self.chunks)
        for node in self.nodes:
            node["text"] = text[node.pop("_start") : node.pop("_end")]
            # str.split() splits on exactly the white space of functions.text.WS.
            node["words"] = " ".join(node["text"].split())
        return self.nodes


def shred_html(html: str | None) -> tuple[list[dict], str | None]:
    """Parse one page into node dicts; returns ``(nodes, error)``."""
    if html is None:
        return [], "no html"
    try:
        parser = _Shredder()
        parser.feed(html)
        return parser.finish(), None
    except Exception as exc:  # a bad page must never stop the job
        return [], f"{type(exc).__name__}: {exc}"


def page_groups(batch: pa.RecordBatch, html_col: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``GROUP_CHARS`` of html, or one page, so that the
    nodes of few pages are held at a time."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.utf8_length(batch.column(html_col)), 0).to_pylist()):
        if i > start and size + n > GROUP_CHARS:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(batch):
        yield batch.slice(start)


def shred_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``nodes array<node>`` and ``shred_error string``.

    All other columns pass through unchanged, so callers prune what they do not
    need before this step (the page text is never carried past it).

    Pages are dealt over all shuffle partitions first. They compress so well that a table
    of very many is a few splits, or one, and parsing takes far longer than moving them.
    """
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(
        keep
        + [
            T.StructField("nodes", T.ArrayType(NODE_TYPE)),
            T.StructField("shred_error", T.StringType()),
        ]
    )
    keep_names = [f.name for f in keep]

    def run(batches):
        for batch in (part for whole in batches for part in page_groups(whole, html_col)):
            htmls = batch.column(html_col).to_pylist()
            all_nodes, errors = [], []
            for html in htmls:
                nodes, err = shred_html(html)
                all_nodes.append(nodes)
                errors.append(err)
            cols = [batch.column(n) for n in keep_names]
            cols.append(pa.array(all_nodes, type=pa.list_(_ARROW_NODE)))
            cols.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(cols, names=keep_names + ["nodes", "shred_error"])

    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(parts, *(keep_names or [html_col])).mapInArrow(run, out_schema)
