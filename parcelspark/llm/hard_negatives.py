"""Hard negatives for contrastive training: rows of other labels that score almost as high
as an anchor's own positives.

Every anchor is compared with every row, in blocks: a block of anchors is sent to all
tasks, and each task reads its rows once. Not all pairs are scored. A vector is stored with
the mean and deviation of each of its segments. Over a segment of n components, the inner
product of two vectors is n times the product of their means, plus or minus at most n times
the product of their deviations. Summed up, that bounds a score from both sides. Bounds are
taken over few long segments first, then over shorter ones for the rows that are left, and
only rows that some anchor may still need are scored exactly.

Vectors become whole numbers, so scores are exact and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.tables import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Lowest score of a negative, in per cent of the positive's.
NEAR_PERCENT = 80
ANCHORS_AT_ONCE = 1 << 14
# Pairs of anchors and rows whose scores are held at a time.
PAIRS_AT_ONCE = 1 << 21
# Segments of a vector at each level, the last one stored.
LEVELS = (2, 8, 32)

VECTOR_SCHEMA = "vec_id bigint, label bigint, vector array<double>, means array<double>, deviations array<double>"


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of ``lists``, with zeros after the end of shorter ones."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def list_column(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def segments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment of the last level; the width is a multiple of it."""
    parts = vectors.reshape(len(vectors), LEVELS[-1], -1)
    return parts.mean(axis=2), parts.std(axis=2)


def coarser(means: np.ndarray, deviations: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of ``n`` longer segments, from those of their parts."""
    means, squares = (x.reshape(len(x), n, -1) for x in (means, deviations**2 + means**2))
    middle = means.mean(axis=2)
    return middle, np.sqrt(np.maximum(squares.mean(axis=2) - middle**2, 0))


def summarised_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """Usable ``rows`` (vec_id, label, embedding) as whole numbers with their segments, and the width."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // LEVELS[-1]) * LEVELS[-1]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            columns = [batch.column("vec_id"), batch.column("label"), *map(list_column, (vectors, *segments(vectors)))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "means", "deviations"])

    usable = usable.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("vector"))
    return written(usable.mapInArrow(summarise, VECTOR_SCHEMA), "summarised-vectors"), width


@dataclass
class Vectors:
    """Some rows with their labels, whole-number vectors and segment summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, width: int) -> Vectors:
        ids, labels, *lists = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns)
        return cls(ids.to_numpy(), labels.to_numpy(), *(matrix(x, w) for x, w in zip(lists, (width, LEVELS[-1], LEVELS[-1]))))

    def take(self, which) -> Vectors:
        return Vectors(self.ids[which], self.labels[which], self.vectors[which], self.means[which], self.deviations[which])


@dataclass
class Wanted:
    """Searches: for anchor ``anchor`` the best rows with a score from ``low`` to ``high``,
    of the anchor's own label or, for negatives, of any other."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int


def score_bounds(anchors: Vectors, rows: Vectors, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible scores of all pairs, from ``n`` segments of each vector."""
    (ma, da), (mr, dr) = (coarser(v.means, v.deviations, n) for v in (anchors, rows))
    length = anchors.vectors.shape[1] // n
    middle, spread = length * (ma @ mr.T), length * (da @ dr.T)
    # Rounding errors are far below one unit, or one part in 10^9 of what is summed.
    spread += 1 + 1e-9 * (np.abs(middle) + spread)
    return middle - spread, middle + spread


class Best:
    """The best rows found so far for each search, best first; equal scores by smaller id."""

    def __init__(self, anchors: Vectors, wanted: Wanted):
        self.anchors, self.wanted = anchors, wanted
        self.scores = np.full((len(wanted.anchor), wanted.count), -np.inf)
        self.ids = np.zeros((len(wanted.anchor), wanted.count), np.int64)

    def limits(self) -> tuple[np.ndarray, np.ndarray]:
        """Scores from which and up to which each anchor still needs rows."""
        low, high = np.full(len(self.anchors.ids), np.inf), np.full(len(self.anchors.ids), -np.inf)
        np.minimum.at(low, self.wanted.anchor, np.maximum(self.wanted.low, self.scores[:, -1]))
        np.maximum.at(high, self.wanted.anchor, self.wanted.high)
        return low[:, None], high[:, None]

    def eligible(self, rows: Vectors) -> np.ndarray:
        same = self.anchors.labels[:, None] == rows.labels
        return same & (self.anchors.ids[:, None] != rows.ids) if self.wanted.same_label else ~same

    def add(self, rows: Vectors) -> None:
        """Take in ``rows``, scoring only those that the bounds don't rule out."""
        if not len(self.wanted.anchor):
            return
        low, high = self.limits()
        for n in LEVELS:
            least, most = score_bounds(self.anchors, rows, n)
            rows = rows.take((self.eligible(rows) & (most >= low) & (least <= high)).any(axis=0))
            if not len(rows.ids):
                return
        scores = self.anchors.vectors @ rows.vectors.T
        anchor, row = np.nonzero(self.eligible(rows) & (scores >= low) & (scores <= high))
        score, ids = scores[anchor, row], rows.ids[row]
        order = np.lexsort((ids, -score, anchor))
        self._merge(anchor[order], score[order], ids[order])

    def _merge(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows sorted by anchor, best first. Those of a search stand together there."""
        if not len(anchor):
            return
        # Place of each search's first row: its anchor's rows above the highest score come before.
        ranks = np.unique(np.concatenate((-score, -self.wanted.high)), return_inverse=True)[1]
        span = len(ranks) + 1
        first = np.searchsorted(anchor * span + ranks[: len(score)], self.wanted.anchor * span + ranks[len(score) :])
        at = first[:, None] + np.arange(self.wanted.count)
        inside = at < len(anchor)
        at = np.where(inside, at, 0)
        inside &= (anchor[at] == self.wanted.anchor[:, None]) & (score[at] >= self.wanted.low[:, None])
        scores = np.hstack((self.scores, np.where(inside, score[at], -np.inf)))
        both = np.hstack((self.ids, ids[at]))
        order = np.lexsort((both, -scores), axis=1)[:, : self.wanted.count]
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(both, order, 1)


def best_rows(vectors: DataFrame, anchors: Vectors, wanted: Wanted) -> DataFrame:
    """``(search, rank, vec_id, score)``: the best rows of ``vectors`` for each search."""
    width = anchors.vectors.shape[1]
    step = max(PAIRS_AT_ONCE // max(len(anchors.ids), 1), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(anchors, wanted)
        for batch in batches:
            for i in range(0, len(batch), step):
                best.add(Vectors.read(batch.slice(i, step), width))
        found = np.isfinite(best.scores)
        columns = [np.nonzero(found)[0], best.ids[found], best.scores[found].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["search", "vec_id", "score"])

    found = vectors.mapInArrow(search, "search bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= wanted.count)


def negatives_of(vectors: DataFrame, anchors: Vectors) -> DataFrame:
    """Positives and hard negatives of one block of anchors."""
    everything = np.full(len(anchors.ids), np.inf)
    own = Wanted(np.arange(len(anchors.ids)), -everything, everything, True, POSITIVES)
    positives = best_rows(vectors, anchors, own).toArrow()
    of, positive, score = (positives.column(c).to_numpy() for c in ("search", "vec_id", "score"))
    wanted = Wanted(of, np.ceil(score * NEAR_PERCENT / 100), score.astype(float), False, NEGATIVES)
    pairs = pa.table({"search": np.arange(len(of)), "anchor_id": anchors.ids[of], "positive_id": positive, "positive_score": score})
    return best_rows(vectors, anchors, wanted).join(vectors.sparkSession.createDataFrame(pairs), "search").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_hard_negatives(rows: DataFrame, anchor: str = "vec_id % 100 = 0") -> DataFrame:
    """Hard negatives for the rows that meet the condition ``anchor``.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``; other columns are ignored. An
    anchor's positives are its ``POSITIVES`` best other rows of the same label. For each,
    the result has the ``NEGATIVES`` best rows of other labels that score at least
    ``NEAR_PERCENT`` per cent of the positive and no more than it: ``(anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score)``. A score is the inner
    product of vectors whose components were multiplied by ``SCALE`` and rounded down;
    equal scores rank by smaller ``vec_id``.

    Rows without an id, label or vector, or with a component that is null or not finite,
    take no part. A shorter vector counts as ending in zeros. Repeated rows are rows of
    their own, as anchors too. Scores have to stay below 2^53. Without anchors, or where
    nothing lies in range, there are no rows.
    """
    vectors, width = summarised_vectors(rows)
    anchors = vectors.filter(anchor)
    blocks = max(-(-anchors.count() // ANCHORS_AT_ONCE), 1)
    found = None
    for block in range(blocks):
        chosen = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        part = written(negatives_of(vectors, Vectors.read(chosen.toArrow(), width)), "hard-negatives")
        found = part if found is None else found.unionAll(part)
    return found
