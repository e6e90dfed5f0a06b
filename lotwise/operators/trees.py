"""Regression trees on binned features, grown level by level from counts and sums per bin.

Targets are rounded to whole multiples of a small unit: sums are then exact, and a
tree doesn't depend on the order in which its rows arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.sources import write_table

MAX_BINS = 32
# Rows per combination of bins at least, so that counting combinations pays off.
ROWS_PER_CELL = 100
# Mantissa bits that are cleared before values are counted: cells are then 0.1 % wide at most.
_CLEARED_BITS = 42
# Rows that are counted or go through all trees together: their work arrays stay in the processor's cache.
ROWS_IN_CACHE = 4096
NODE_COLUMNS = ("feature", "threshold", "left", "right", "value", "gain")


@dataclass(frozen=True)
class TreeRules:
    """Limits of one tree; each split looks at a random ``feature_share`` of the features."""

    max_depth: int
    min_rows_per_leaf: int
    feature_share: float = 1.0


@dataclass
class Trees:
    """An ensemble that predicts the sum of its trees.

    ``nodes`` has NODE_COLUMNS: rows with ``x[feature] < threshold`` go left, leaves have
    feature -1, ``value`` is the mean output of the fitted rows that reach the node.
    """

    nodes: np.ndarray
    roots: np.ndarray
    features: int

    @property
    def getNumTrees(self) -> int:
        return len(self.roots)

    @property
    def featureImportances(self) -> DenseVector:
        """Total reduction of squared error by the splits on each feature."""
        inner = self.nodes[self.nodes[:, 0] >= 0]
        return Vectors.dense(np.bincount(inner[:, 0].astype(int), inner[:, 5], self.features))

    def steps(self, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``x``, their node and the child they go to, for every level of every tree."""
        feature, left, right = (self.nodes[:, i].astype(np.int32) for i in (0, 2, 3))
        threshold = self.nodes[:, 1]
        for root in self.roots:
            rows, node = np.arange(len(x)), np.full(len(x), root)
            while True:
                inner = feature[node] >= 0
                rows, node = rows[inner], node[inner]
                if not len(rows):
                    break
                child = np.where(x[rows, feature[node]] < threshold[node], left[node], right[node])
                yield rows, node, child
                node = child

    @cached_property
    def _walk(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct splits (feature, threshold), and by twice a node's number its split and its children's doubled numbers.

        Few splits occur in many nodes, so rows are compared with each of them once and not at every node.
        """
        inner = np.flatnonzero(self.nodes[:, 0] >= 0)
        order = inner[np.lexsort((self.nodes[inner, 1], self.nodes[inner, 0]))]
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(self.nodes[order, :2], axis=0) != 0).any(axis=1)
        split, children = np.zeros(len(self.nodes), np.int64), np.repeat(np.arange(len(self.nodes)), 2)  # a leaf leads to itself
        split[order] = np.cumsum(first) - 1
        children[2 * inner], children[2 * inner + 1] = self.nodes[inner, 3], self.nodes[inner, 2]
        level, at, depth = np.zeros(len(self.nodes), np.int64), self.roots, 0
        while len(at):
            level[at], depth = depth, depth + 1
            at = self.nodes[at[self.nodes[at, 0] >= 0], 2:4].astype(np.int64).ravel()
        depths = np.maximum.reduceat(level, self.roots) if len(self.roots) else self.roots
        return self.nodes[order[first], 0].astype(np.int64), self.nodes[order[first], 1], np.repeat(split, 2), 2 * children, depths

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """The node where each row of ``x`` ends, tree by tree."""
        feature, threshold, split, children, depths = self._walk
        below = (np.ascontiguousarray(x.T)[feature] < threshold[:, None]).ravel()
        start, row = split * len(x), np.arange(len(x))
        for root, depth in zip(self.roots, depths):
            node = np.full(len(x), 2 * root)
            for _ in range(depth):
                node = children[node + below[start[node] + row]]
            yield node >> 1

    def predict(self, x: np.ndarray) -> np.ndarray:
        total, value = np.zeros(len(x)), self.nodes[:, 4].copy()
        for at in range(0, len(x), ROWS_IN_CACHE):
            for node in self.leaves(x[at:at + ROWS_IN_CACHE]):
                total[at:at + ROWS_IN_CACHE] += value[node]
        return total

    def with_means_over(self, rows: DataFrame) -> "Trees":
        """The same trees; inner nodes get the mean output over all ``rows`` (array column ``x``) that reach them."""
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n = np.zeros(len(self.nodes), np.int64)
            for batch in batches:
                for node in self.leaves(matrix(batch.column(0))):
                    np.add.at(n, *np.unique(node, return_counts=True))
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["node", "n"])

        reached = rows.select("x").mapInArrow(counted, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).toPandas()
        nodes, n = self.nodes.copy(), np.zeros(len(self.nodes))
        n[reached["node"]] = reached["n"]
        for i in np.flatnonzero(nodes[:, 0] >= 0)[::-1]:  # children come after their parent
            below = nodes[i, 2:4].astype(int)
            n[i] = n[below].sum()
            if n[i]:
                nodes[i, 4] = n[below] @ nodes[below, 4] / n[i]
        return Trees(nodes, self.roots, self.features)

    def column(self, features_col: str = "features"):
        """The ensemble's prediction for a vector column."""
        @F.arrow_udf("double")
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(self.predict(matrix(batch)))
        return predicted(vector_to_array(features_col))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        frame = pd.DataFrame(self.nodes, columns=list(NODE_COLUMNS))
        frame["node"], frame["root"], frame["features"] = np.arange(len(frame)), np.isin(np.arange(len(frame)), self.roots), self.features
        write_table(spark.createDataFrame(frame), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Trees":
        frame = spark.read.parquet(path).toPandas().sort_values("node")
        return cls(frame[list(NODE_COLUMNS)].to_numpy(float), np.flatnonzero(frame["root"]), int(frame["features"].iloc[0]))

    @classmethod
    def joined(cls, grown: list[np.ndarray], features: int) -> "Trees":
        """One ensemble of trees that each have their root in row 0."""
        roots = np.cumsum([0, *map(len, grown)])[:-1]
        nodes = np.concatenate([*grown, np.empty((0, len(NODE_COLUMNS)))])
        nodes[:, 2:4] += np.repeat(roots, [len(t) for t in grown])[:, None]
        return cls(nodes, roots, features)


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


# bins ----------------------------------------------------------------------------------------

class Bins:
    """Thresholds of every feature, ascending; a value's bin is the number of thresholds that it reaches."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        sizes = [len(e) for e in edges]
        self.size = sum(sizes)
        self.starts = np.cumsum([0, *sizes])[:-1]
        self.feature = np.repeat(np.arange(len(edges)), sizes)
        self.threshold = np.concatenate([*edges, np.empty(0)])
        self.nth = np.arange(self.size) - self.starts[self.feature] + 1

    def of(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right").astype(np.uint8) for i, e in enumerate(self.edges)], axis=1)

    def values(self, binned: np.ndarray) -> np.ndarray:
        """The lowest value of each row's bins."""
        return np.stack([np.append(-np.inf, e)[binned[:, i]] for i, e in enumerate(self.edges)], axis=1)

    def packed(self, binned: np.ndarray) -> list["Cells"]:
        """The rows by the combinations of bins that occur, for neighbouring features together.

        All indicators of a category have no more combinations than it has levels, so a row has
        far fewer cells than features, and sums per cell are enough for those per bin.
        """
        out, held = [], None
        for i, edges in enumerate(self.edges):
            if not len(edges):
                continue
            wider = held and held.with_feature(binned[:, i], i, len(edges) + 1)
            if held and len(wider.bins) * ROWS_PER_CELL > len(binned):
                out.append(held.reached(self))
                wider = None
            held = wider or Cells(np.zeros(len(binned), np.int64), np.zeros((1, 0), np.int64), []).with_feature(binned[:, i], i, len(edges) + 1)
        return [*out, held.reached(self)] if held else out


@dataclass
class Cells:
    """Each row's ``cell``, and the bins that a cell stands for, in a column for each of ``features``.

    ``reach`` says which thresholds of these features a cell reaches; they begin at ``start`` among all thresholds.
    """

    cell: np.ndarray
    bins: np.ndarray
    features: list[int]
    reach: np.ndarray | None = None
    start: int = 0

    def with_feature(self, column: np.ndarray, feature: int, size: int) -> "Cells":
        """The same rows told apart by one more feature, whose ``column`` has bins below ``size``."""
        both = self.cell * size + column
        found = np.bincount(both, minlength=len(self.bins) * size) > 0
        old, new = np.divmod(np.flatnonzero(found), size)
        return Cells((np.cumsum(found) - 1).take(both), np.column_stack([self.bins[old], new]), [*self.features, feature])

    def reached(self, bins: Bins) -> "Cells":
        own = np.isin(bins.feature, self.features)
        self.reach = (self.bins[:, np.searchsorted(self.features, bins.feature[own])] >= bins.nth[own]).astype(float)
        self.start = int(own.argmax())
        return self


def fit_bins(rows: DataFrame, most: int = MAX_BINS) -> Bins:
    """Bins of about equal row counts for each entry of the array column ``x``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, column in enumerate(matrix(batch.column(0)).T):
                cells = np.ascontiguousarray(column).view(np.int64) >> _CLEARED_BITS << _CLEARED_BITS
                value, n = np.unique(cells.view(float), return_counts=True)
                found.append((np.full(len(n), i, np.int32), value, n))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["feature", "value", "n"])

    cells = rows.select("x").mapInArrow(counted, "feature int, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n")).toPandas()
    edges = []
    for i in range(cells["feature"].max() + 1 if len(cells) else 0):
        own = cells[(cells["feature"] == i) & np.isfinite(cells["value"])].sort_values("value")
        value, n = own["value"].to_numpy(), own["n"].to_numpy()
        if len(value) > most:
            part = ((n.cumsum() - n / 2) * most / n.sum()).astype(int)
            value = value[np.flatnonzero(np.diff(part, prepend=-1))]
        edges.append(value[1:])
    return Bins(edges)


def bin_matrix(rows: pa.Table, bins: Bins) -> np.ndarray:
    """Bins of the binary column ``bins``, a row each."""
    return np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8).reshape(len(rows), len(bins.edges))


def binned_rows(rows: pa.Table, bins: Bins) -> tuple[np.ndarray, list["Cells"]]:
    """Bins of the binary column ``bins`` as a matrix, and packed."""
    binned = np.asfortranarray(bin_matrix(rows, bins))  # a feature's bins lie together, as growing looks them up
    return binned, bins.packed(binned)


def to_bins(rows: DataFrame, bins: Bins) -> DataFrame:
    """Replaces the first column, the array ``x``, by the binary column ``bins`` of a byte per entry."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array([row.tobytes() for row in bins.of(matrix(batch.column(0)))], pa.binary())
            yield pa.RecordBatch.from_arrays([column, *batch.columns[1:]], ["bins", *batch.schema.names[1:]])
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(of_task, f"bins binary, {kept}")


# growing -------------------------------------------------------------------------------------

def _reaching(packed: list[Cells], rows, slot, weight, target, slots, size):
    """Weight and weighted target per slot and threshold, of those given rows that reach it; ``slot`` has an entry per given row.

    Without ``weight`` every row counts once.
    """
    out = np.empty((slots, 2, size))
    weight, target = None if weight is None else weight.take(rows, mode="clip"), target.take(rows, mode="clip")
    for own in packed:
        cells, width = own.reach.shape
        key = own.cell.take(rows, mode="clip")
        if slots > 1:
            key += slot * cells
        for i, of in enumerate((weight, target)):
            out[:, i, own.start:own.start + width] = np.bincount(key, of, slots * cells).reshape(slots, cells) @ own.reach
    return out


def _best_splits(n, s, right, bins: Bins, rules: TreeRules, rng):
    """Per node the bin from which rows go right (-1: none), its gain, and the right side's count and sum."""
    nr, sr = right[:, 0], right[:, 1]
    nl, sl = n[:, None] - nr, s[:, None] - sr
    allowed = (nr >= rules.min_rows_per_leaf) & (nl >= rules.min_rows_per_leaf)
    if rules.feature_share < 1:
        features = len(bins.edges)
        drawn = rng.random((len(n), features)).argsort(axis=1).argsort(axis=1) < np.ceil(rules.feature_share * features)
        allowed &= drawn[:, bins.feature]
    gain = np.where(allowed, sr ** 2 / np.maximum(nr, 1) + sl ** 2 / np.maximum(nl, 1) - (s ** 2 / np.maximum(n, 1))[:, None], 0)
    best = gain.argmax(axis=1)
    at = np.arange(len(n))
    most = gain[at, best]
    return np.where(most > 1e-12 * (1 + s ** 2 / np.maximum(n, 1)), best, -1), most, nr[at, best], sr[at, best]


def grow_tree(binned: np.ndarray, packed: list[Cells], target: np.ndarray, weight: np.ndarray, bins: Bins, rules: TreeRules, rng) -> tuple[np.ndarray, np.ndarray]:
    """A tree's nodes (see NODE_COLUMNS) and every row's leaf, rows of weight 0 included."""
    unit = 2.0 ** (50 - np.ceil(np.log2(max(np.abs(target).max(initial=0), 1e-300) * max(weight.sum(), 1))))
    target = np.rint(target * unit) * weight
    n, s = np.array([[weight.sum()], [target.sum()]])
    drawn, weight = weight > 0, None if weight.max(initial=0) <= 1 else weight
    every = drawn.all()
    nodes = [np.array([[-1, 0, 0, 0, s[0] / max(n[0], 1), 0]])]
    # ``rows`` are those in nodes that may be split, ``slot`` says in which
    leaf, rows, slot, ids, made = np.zeros(len(binned), np.int64), np.arange(len(binned)), np.zeros(len(binned), np.int64), np.array([0]), 1
    flat_bins, sums = binned.ravel("F"), None
    for depth in range(rules.max_depth):
        if not len(ids) or not bins.size:
            break
        if sums is None:
            counted = rows if every else np.flatnonzero(drawn)
            sums = _reaching(packed, counted, slot[:len(counted)], weight, target, 1, bins.size)
        split, gain, nr, sr = _best_splits(n, s, sums, bins, rules, rng)
        went = np.flatnonzero(split >= 0)
        if not len(went):
            break
        children = made + np.arange(2 * len(went))
        flat = np.concatenate(nodes) if len(nodes) > 1 else nodes[0]
        flat[ids[went], 0], flat[ids[went], 1] = bins.feature[split[went]], bins.threshold[split[went]]
        flat[ids[went], 2], flat[ids[went], 3], flat[ids[went], 5] = children[::2], children[1::2], gain[went]
        n = np.stack([n[went] - nr[went], nr[went]], axis=1).ravel()
        s = np.stack([s[went] - sr[went], sr[went]], axis=1).ravel()
        added = np.zeros((len(n), len(NODE_COLUMNS)))
        added[:, 0], added[:, 4] = -1, s / n
        nodes, made = [flat, added], made + len(n)
        if len(went) < len(split):
            inner = (split >= 0).take(slot, mode="clip")
            rows, slot = rows[inner], slot[inner]
        place = np.zeros(len(split), np.int64)
        place[went] = 2 * np.arange(len(went))
        at = (bins.feature[split] * len(binned)).take(slot, mode="clip")
        at += rows
        right = flat_bins.take(at, mode="clip") >= bins.nth[split].astype(np.uint8).take(slot, mode="clip")
        slot = place.take(slot, mode="clip")
        slot += right
        leaf[rows] = slot + children[0]
        # only nodes that can be split again are counted, and of two siblings only the smaller one
        open_ = n >= 2 * rules.min_rows_per_leaf
        if depth + 1 == rules.max_depth or not open_.any():
            break
        pairs = np.flatnonzero(open_.reshape(-1, 2).any(axis=1))
        small = 2 * pairs + (n[2 * pairs + 1] < n[2 * pairs])
        number, counts = np.zeros(len(n), np.int64), np.zeros(len(n), bool)
        number[small], counts[small] = np.arange(len(pairs)), True
        chosen = counts.take(slot, mode="clip")
        if not every:
            chosen &= drawn.take(rows, mode="clip")
        chosen = np.flatnonzero(chosen)
        counted = _reaching(packed, rows.take(chosen, mode="clip"), number.take(slot.take(chosen, mode="clip"), mode="clip"), weight, target, len(pairs), bins.size)
        both = np.empty((len(pairs), 2, 2, bins.size))
        side, at = small % 2, np.arange(len(pairs))
        both[at, side], both[at, 1 - side] = counted, sums[went[pairs]] - counted
        kept = np.stack([2 * pairs, 2 * pairs + 1], axis=1).ravel()
        kept_open = open_[kept]
        sums, kept = both.reshape(-1, 2, bins.size)[kept_open], kept[kept_open]
        if not open_.all():
            inner = open_.take(slot, mode="clip")
            rows, slot = rows[inner], slot[inner]
        number[kept] = np.arange(len(kept))
        slot, ids, n, s = number.take(slot, mode="clip"), children[kept], n[kept], s[kept]
    grown = np.concatenate(nodes)
    grown[:, 4] /= unit
    grown[:, 5] /= unit ** 2
    return grown, leaf
