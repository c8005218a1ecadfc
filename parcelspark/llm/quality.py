"""Quality rules, run as a short-circuit cascade in a measured order.

Each rule sees only the documents that every earlier rule kept. What a rule costs
and how much it rejects is measured on a small sample first, and the rules run in
the order of rejections per second. The order changes the time taken, never the
verdict: a document is kept if and only if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import free_name
from parcelspark.llm.words import VISIBLE, Texts, Words, find_words, text_slices
from parcelspark.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
# Documents that the order of the rules is measured on.
SAMPLE_ROWS = 1000
SAMPLE_BYTES = 1 << 17

_SYMBOL = np.array([c in SYMBOLS for c in range(256)])
_UPPER = np.array([65 <= c <= 90 for c in range(256)])
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_CODE_POINT = np.array([c & 0xC0 != 0x80 for c in range(256)])


class Measures:
    """Figures of some texts, each worked out when a rule first asks for it."""

    def __init__(self, texts: Texts):
        self.texts = texts

    @cached_property
    def words(self) -> Words:
        return find_words(self.texts, VISIBLE)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.texts.count((VISIBLE & _CODE_POINT)[self.texts.data])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.texts.count(_SYMBOL[self.texts.data])

    @cached_property
    def n_letters(self) -> np.ndarray:
        return self.texts.count(_LETTER[self.texts.data])

    @cached_property
    def n_upper(self) -> np.ndarray:
        return self.texts.count(_UPPER[self.texts.data])

    @cached_property
    def _lines(self) -> np.ndarray:
        """Lines with a word, and how many of them repeat an earlier one."""
        out = np.zeros((len(self.texts), 2), np.int64)
        for i in range(len(self.texts)):
            lines = [x for x in self.texts.text(i).split(b"\n") if x and not x.isspace()]
            out[i] = len(lines), len(lines) - len(set(lines))
        return out

    @property
    def n_lines(self) -> np.ndarray:
        return self._lines[:, 0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        return self._lines[:, 1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside three-word windows that the text holds at least twice."""
        at, h = self.words.windows(3)
        order = np.lexsort((h, self.words.doc[at]))
        h, doc = h[order], self.words.doc[at][order]
        same = (h[1:] == h[:-1]) & (doc[1:] == doc[:-1])
        again = np.zeros(len(h), bool)
        again[1:] |= same
        again[:-1] |= same
        hit = np.zeros(len(self.words.hashes), bool)
        for j in range(3):
            hit[at[order[again]] + j] = True
        return np.bincount(self.words.doc[hit], minlength=len(self.texts))


Rule = Callable[[Measures], np.ndarray]

# True: the rule rejects the text.
RULES: dict[str, Rule] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 4 * m.n_symbols > m.n_words,
    "capitals": lambda m: 2 * m.n_upper > m.n_letters,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
}
BASE_RULES = ("few_words", "repeated_words")


def _part(texts: Texts, rows: np.ndarray) -> Texts:
    if len(rows) == len(texts):
        return texts
    sizes = np.diff(texts.offsets)[rows]
    keep = np.zeros(len(texts), bool)
    keep[rows] = True
    return Texts(texts.data[np.repeat(keep, np.diff(texts.offsets))], np.concatenate(([0], np.cumsum(sizes))))


def cascade(texts: Texts, rules: list[str], seen: Callable[[str, float, int, int], None] | None = None) -> np.ndarray:
    """Which texts pass all ``rules``, each run on what the earlier ones kept.
    ``seen`` is told each rule's name, seconds, texts and rejections."""
    left, measures = np.arange(len(texts)), Measures(texts)
    for name in rules:
        began = time.perf_counter()
        bad = RULES[name](measures)
        if seen:
            seen(name, time.perf_counter() - began, len(left), int(bad.sum()))
        if bad.any():
            left = left[~bad]
            measures = Measures(_part(measures.texts, np.flatnonzero(~bad)))
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def order_rules(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rules by rejections per second, the most first, as measured on up to
    ``sample_rows`` documents of at most ``SAMPLE_BYTES`` each."""
    text = F.col(text_col).cast("string")
    sample = docs.select(text.alias("text")).filter(F.octet_length("text") <= SAMPLE_BYTES).limit(sample_rows).collect()
    seconds, rejected = dict.fromkeys(RULES, 1e-9), dict.fromkeys(RULES, 0)

    def seen(name: str, took: float, n: int, bad: int) -> None:
        seconds[name] += took
        rejected[name] += bad

    for _, texts in text_slices(pa.array([r["text"] for r in sample], pa.string())):
        for name in RULES:
            cascade(texts, [name], seen)
    return sorted(RULES, key=lambda name: -rejected[name] / seconds[name])


def measure_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``quality``: the figures of each text and its verdict.

    ``quality`` is a struct of n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or mostly repeated ones) and kept.
    A null or empty text has no words and fails. Rows are judged one by one, so
    repeated rows get equal verdicts, and an empty table gives an empty result.
    An input column named ``quality`` is kept; the new one then has an underscore
    before its name.
    """
    rules = [r for r in order_rules(docs, text_col) if r not in BASE_RULES]
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf(f"struct<{', '.join(f'{f}: bigint' for f in fields)}, base_failed: boolean, kept: boolean>")
    def quality(texts: pa.Array) -> pa.Array:
        parts = []
        for _, part in text_slices(texts):
            m = Measures(part)
            failed = np.logical_or.reduce([RULES[r](m) for r in BASE_RULES])
            kept = ~failed
            kept[kept] = cascade(_part(part, np.flatnonzero(~failed)), rules)
            parts.append([np.asarray(getattr(m, f), np.int64) for f in fields] + [failed, kept])
        columns = [pa.array(np.concatenate(c)) for c in zip(*parts)] if parts else [pa.array([], pa.int64())] * 5 + [pa.array([], pa.bool_())] * 2
        return pa.StructArray.from_arrays(columns, [*fields, "base_failed", "kept"])

    return docs.withColumn(free_name(docs, "quality"), quality(F.col(text_col).cast("string")))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged.

    A null or empty text is rejected. The verdict is found with every rule run
    only on what the earlier ones kept.
    """
    rules = order_rules(docs, text_col)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0, bool), *(cascade(part, rules) for _, part in text_slices(texts))]))

    return docs.filter(good(F.col(text_col).cast("string")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of every document, to see what the rules reject and why."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return measure_quality(docs).select("doc_id", "quality.*")
