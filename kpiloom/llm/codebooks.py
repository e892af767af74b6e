"""Compressing vectors to one small code per part, with codebooks fitted by dual-tree Lloyd rounds.

Vectors are scaled to whole numbers and cut into equal parts. Every part position
has a codebook, which Lloyd's rounds fit: each part goes to its nearest entry, and
each entry becomes the mean of its parts. All sums are whole numbers, so the result
doesn't depend on how the vectors are dealt to tasks.

Blocks of vectors are turned into trees once, one for each part position, whose
nodes keep the bounds, the number and the sum of their points. A round walks such a
tree together with a tree over the entries. Entries that the bounds of two nodes
rule out are dropped for all points below; a node with one entry left is assigned
as a whole by its sum. Only leaves that several entries may claim are compared
point by point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import durable

#: Vectors that share a set of trees, and points of a leaf, about.
BLOCK, LEAF = 10_000, 16
#: Scaled components count as this at most, so that squared distances fit 64 bits.
LIMIT = 1 << 22


@dataclass
class Forest:
    """Trees of equal shape over equally many points each, level by level.

    ``points`` (trees, n, width) are in tree order, ``order`` gives their first
    places. Node ``k`` of a level with ``m`` nodes covers the points from
    ``n * k // m`` to ``n * (k + 1) // m`` of its tree. ``low``, ``high`` and
    ``total`` hold the bounds and sums of (trees, 2 ** depth) nodes for each depth.
    """

    points: np.ndarray
    order: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]

    @classmethod
    def grow(cls, points: np.ndarray, leaf: int) -> "Forest":
        """Split the points of each tree at the middle of their widest direction until leaves hold about ``leaf``."""
        trees, n, _ = points.shape
        order = np.broadcast_to(np.arange(n), (trees, n))
        row = np.arange(trees)[:, None]
        depth = max(0, (n // leaf).bit_length() - 1)
        for d in range(depth):
            node = _owner(n, 1 << d)
            first = _firsts(n, 1 << d)
            spread = np.maximum.reduceat(points, first, axis=1) - np.minimum.reduceat(points, first, axis=1)
            along = np.take_along_axis(points, spread.argmax(axis=2)[:, node][:, :, None], axis=2)[:, :, 0]
            by = np.stack([np.lexsort((a, node)) for a in along])
            order, points = order[row, by], points[row, by]
        return cls.over(points, order, depth)

    @classmethod
    def over(cls, points: np.ndarray, order: np.ndarray, depth: int) -> "Forest":
        """The forest of points that are already in tree order."""
        first = _firsts(points.shape[1], 1 << depth)
        low, high, total = ([f.reduceat(points, first, axis=1)] for f in (np.minimum, np.maximum, np.add))
        for _ in range(depth):
            for level, f in ((low, np.minimum), (high, np.maximum), (total, np.add)):
                level.insert(0, f(level[0][:, 0::2], level[0][:, 1::2]))
        return cls(points, order, low, high, total)

    @property
    def depth(self) -> int:
        return len(self.low) - 1


def _firsts(n: int, nodes: int) -> np.ndarray:
    return n * np.arange(nodes) // nodes


def _owner(n: int, nodes: int) -> np.ndarray:
    """Node of each of ``n`` points on a level of ``nodes`` nodes."""
    return np.repeat(np.arange(nodes), np.diff(np.append(_firsts(n, nodes), n)))


def _ranges(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range that each is from."""
    owner = np.repeat(np.arange(len(size)), size)
    return first[owner] + np.arange(len(owner)) - (np.cumsum(size) - size)[owner], owner


def nearest(forest: Forest, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Nearest entry of every point, ties to the lower index, for one codebook (entries, width) per tree.

    Yields groups (tree, first point, number of points, sum of points, entry):
    whole nodes as soon as one entry is left for them, and single points of
    uncertain leaves.
    """
    trees, n, _ = forest.points.shape
    k, entries = books.shape[1], Forest.grow(books, 1)
    # Pairs of a node of points and a node of entries, in the order of (tree, p). They start with the roots.
    tree, p, e, depth = np.arange(trees), np.zeros(trees, np.int64), np.zeros(trees, np.int64), 0
    for level in range(entries.depth):
        low, high = forest.low[depth][tree, p], forest.high[depth][tree, p]
        e_low, e_high = entries.low[level][tree, e], entries.high[level][tree, e]
        least = (np.maximum(0, np.maximum(e_low - high, low - e_high)) ** 2).sum(axis=1)
        most = (np.maximum(e_high - low, high - e_low) ** 2).sum(axis=1)
        first, size = _groups(tree, p)
        keep = least <= np.minimum.reduceat(most, first).repeat(size)
        tree, p, e = tree[keep].repeat(2), p[keep].repeat(2), np.stack([2 * e[keep], 2 * e[keep] + 1], axis=1).ravel()
        if depth < forest.depth:
            tree, p, e = _halves(tree, p, e)
            depth += 1
    # The last nodes hold one entry or two. From here on, e is an entry's index.
    ends = np.append(_firsts(k, 1 << entries.depth), k)
    at, owner = _ranges(ends[e], ends[e + 1] - ends[e])
    tree, p, e = tree[owner], p[owner], entries.order[tree[owner], at]
    while True:
        # An entry goes if the one nearest to the node's middle is at least as near to every place within its bounds.
        low, high, entry = forest.low[depth][tree, p], forest.high[depth][tree, p], books[tree, e]
        first, size = _groups(tree, p)
        middle = ((2 * entry - low - high) ** 2).sum(axis=1) * k + e
        best = (np.minimum.reduceat(middle, first) % k).repeat(size)
        step = entry - books[tree, best]
        reach = 2 * np.maximum(low * step, high * step).sum(axis=1) - (entry ** 2 - books[tree, best] ** 2).sum(axis=1)
        keep = (e == best) | (reach > 0) | ((reach == 0) & (e < best))
        tree, p, e = tree[keep], p[keep], e[keep]
        first, size = _groups(tree, p)
        ends, alone = np.append(_firsts(n, 1 << depth), n), first[size == 1]
        yield tree[alone], ends[p[alone]], ends[p[alone] + 1] - ends[p[alone]], forest.total[depth][tree[alone], p[alone]], e[alone]
        several = (size > 1).repeat(size)
        tree, p, e = tree[several], p[several], e[several]
        if not len(tree):
            return
        if depth == forest.depth:
            yield _by_point(forest, books, ends, tree, p, e)
            return
        tree, p, e = _halves(tree, p, e)
        depth += 1


def _groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal pairs begins, and its length."""
    first = np.flatnonzero(np.r_[True, (np.diff(a) != 0) | (np.diff(b) != 0)])
    return first, np.diff(np.append(first, len(a)))


def _halves(tree: np.ndarray, p: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs with both children of each node of points, in the order of those."""
    tree, p, e = np.repeat(tree, 2), np.stack([2 * p, 2 * p + 1], axis=1).ravel(), np.repeat(e, 2)
    by = np.lexsort((e, p, tree))
    return tree[by], p[by], e[by]


def _by_point(forest: Forest, books: np.ndarray, ends: np.ndarray, tree: np.ndarray, p: np.ndarray, e: np.ndarray) -> tuple:
    """The nearest entry of every point in leaves ``p``, among the entries that each leaf is paired with."""
    at, owner = _ranges(ends[p], ends[p + 1] - ends[p])
    tree, e, k = tree[owner], e[owner], books.shape[1]
    far = ((forest.points[tree, at] - books[tree, e]) ** 2).sum(axis=1) * k + e
    by = np.lexsort((far, at, tree))
    tree, at, e = tree[by], at[by], e[by]
    first, _ = _groups(tree, at)
    tree, at, e = tree[first], at[first], e[first]
    return tree, at, np.ones(len(at), np.int64), forest.points[tree, at], e


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _whole_numbers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("long"))


def _forests(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors with their trees: (vec_ids, labels, order, points), the last two as bytes."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                x = np.array(block.column("x").flatten()).reshape(block.num_rows, parts, -1).transpose(1, 0, 2)
                forest = Forest.grow(x, LEAF)
                yield pa.RecordBatch.from_pydict({
                    "vec_ids": pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("vec_id")),
                    "labels": pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("label")),
                    "order": pa.array([forest.order.astype(np.int16).tobytes()]), "points": pa.array([forest.points.astype(np.int32).tobytes()])})

    return vectors.mapInArrow(grow, "vec_ids array<long>, labels array<long>, order binary, points binary")


def _forest(batch: pa.RecordBatch, row: int, parts: int) -> Forest:
    n = len(batch.column("vec_ids")[row].values)
    points = np.frombuffer(batch.column("points")[row].as_buffer(), np.int32).reshape(parts, n, -1).astype(np.int64)
    order = np.frombuffer(batch.column("order")[row].as_buffer(), np.int16).reshape(parts, n)
    return Forest.over(points, order, max(0, (n // LEAF).bit_length() - 1))


def _next_books(forests: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry that has parts moved to their mean, rounded down."""
    parts, k, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for tree, _, size, sums, e in nearest(_forest(batch, row, parts), books):
                    np.add.at(total, (tree, e), sums)
                    np.add.at(count, (tree, e), size)
        part, entry = count.nonzero()
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": count[part, entry]} | {
            f"s{i}": total[part, entry, i] for i in range(width)})

    sums = [f"s{i}" for i in range(width)]
    found = forests.mapInArrow(assign, ", ".join(f"{c} long" for c in ("part", "entry", "n", *sums)))
    books = books.copy()
    for r in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).collect():
        books[r.part, r.entry] = [r[c] // r.n for c in sums]
    return books


def _codes(forests: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) of every vector."""
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                forest = _forest(batch, row, parts)
                code = np.empty(forest.order.shape, np.int64)
                for tree, first, size, _, e in nearest(forest, books):
                    at, owner = _ranges(first, size)
                    code[tree[owner], at] = e[owner]
                far = ((forest.points - books[np.arange(parts)[:, None], code]) ** 2).sum(axis=2)
                # Back from tree order to the order of the vectors.
                codes, error = np.empty(code.shape, np.uint8), np.zeros(code.shape[1], np.int64)
                for part, order in enumerate(forest.order):
                    codes[part, order] = code[part]
                    error[order] += far[part]
                text = codes.T.tobytes().hex()
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_ids")[row].values, "label": batch.column("labels")[row].values,
                    "code": [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)], "error": error})

    return forests.mapInArrow(encode, "vec_id long, label long, code string, error long")


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes (vec_id, label, code, error) of all usable vectors, and the codebooks (part, entry, position).

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance from the vector to what its code stands for. ``vectors`` has vec_id,
    embedding and label. Vectors that are null, empty or hold null or non-finite
    components are left out, as are those of another length than the first one's.
    Codebooks start from the vectors with the smallest ids; with fewer vectors than
    ``entries`` they have fewer entries. Repeated rows get a code each.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits for each part, so at most 256 entries")
    x = vectors.where(_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), _whole_numbers(F.col("embedding"), scale).alias("x"))
    first = [r.x for r in x.orderBy("vec_id", "x").limit(entries).collect()]
    size = len(first[0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    forests = durable(_forests(x.where(F.size("x") == size), parts))
    start = [v for v in first if len(v) == size]
    books = np.array(start, np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        books = _next_books(forests, books)
    return _codes(forests, books), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
