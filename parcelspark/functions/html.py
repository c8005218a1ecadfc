"""Expressions over the node array of a shredded page (see operators.shred).

Everything here is a Spark higher-order function (``filter``, ``transform``,
``array_position``) over one page's nodes, so it runs inside the task that parsed
the page: no shuffle, no Python. Document order is the array order (``pos``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.text import squish, strip_ws


def attr(n: Column, name: str) -> Column:
    return n["attrs"][name]


def has_class(n: Column, cls: str) -> Column:
    """The element's class attribute contains ``cls`` (substring, as XPath contains())."""
    return F.coalesce(F.instr(attr(n, "class"), cls) > 0, F.lit(False))


def inside(n: Column, outer: Column) -> Column:
    """``n`` is a descendant of ``outer``."""
    return (n["pos"] > outer["pos"]) & (n["pos"] <= outer["end_pos"])


def descendants(nodes: Column, n: Column) -> Column:
    """All descendants of ``n`` in document order.

    The node array is indexed by position (element ``k`` is the node with
    ``pos = k - 1``) and a node's descendants are the positions ``pos + 1 ..
    end_pos``, so this is a native slice, not a scan of the page.
    """
    return F.slice(nodes, (n["pos"] + 2).cast("int"), (n["end_pos"] - n["pos"]).cast("int"))


def text_of(n: Column) -> Column:
    """Visible text with white-space runs (``&nbsp;`` included) made one space,
    trimmed (the ``words`` the parser made for the node)."""
    return n["words"]


def tagged(nodes: Column | str, *tags: str) -> Column:
    nodes = F.col(nodes) if isinstance(nodes, str) else nodes
    return F.filter(nodes, lambda n: n["tag"].isin(*tags))


def first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def index_where(arr: Column, pred) -> Column:
    """1-based index of the first element matching ``pred``, 0 when none."""
    return F.array_position(F.transform(arr, pred), True)


def after(arr: Column, idx: Column, step: int = 1) -> Column:
    """Element ``step`` places after 1-based ``idx``; NULL when ``idx`` is 0 or past the end."""
    return F.when(idx > 0, F.try_element_at(arr, (idx + F.lit(step)).cast("int")))


def cell_after_label(cells: Column, label: Column | str) -> Column:
    """Text of the cell right after the first cell whose text equals ``label``."""
    lab = F.lit(label) if isinstance(label, str) else label
    idx = index_where(cells, lambda c: text_of(c) == lab)
    return text_of(after(cells, idx))


def title_text(nodes: Column | str) -> Column:
    """Text of the first ``title`` element, '' when there is none."""
    return F.coalesce(text_of(first(tagged(nodes, "title"))), F.lit(""))


def by_id(nodes: Column | str, element_id: str) -> Column:
    nodes = F.col(nodes) if isinstance(nodes, str) else nodes
    return first(F.filter(nodes, lambda n: attr(n, "id") == element_id))


def with_attr(nodes: Column | str, name: str) -> Column:
    nodes = F.col(nodes) if isinstance(nodes, str) else nodes
    return F.filter(nodes, lambda n: attr(n, name).isNotNull())


def lines(text: Column) -> Column:
    """Lines of an element text (``<br>`` and raw newlines), trimmed, blanks kept."""
    return F.transform(F.split(text, "\n"), lambda x: strip_ws(x))


def nonblank(arr: Column) -> Column:
    return F.filter(arr, lambda x: x != "")


def values_of(matches: Column) -> Column:
    """Texts of the matched nodes in document order, trimmed, blanks dropped."""
    return nonblank(F.transform(matches, lambda n: strip_ws(n["text"])))


def values_joined(matches: Column, sep: str = " ") -> Column:
    """Texts of the matched nodes joined by ``sep``, white-space runs made one space.

    ``" "`` gives one line of text; ``", "`` a comma list, in which a blank value keeps
    its place. No match gives ``''``.
    """
    return squish(F.array_join(F.transform(matches, lambda n: F.coalesce(text_of(n), F.lit(""))), sep))
