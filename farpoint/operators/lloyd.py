"""Lloyd's iterations over packed rows, for several k-means models at once.

The rows are packed into blocks of numbers, which are cached. Every iteration
is one pass in which each task compares its blocks with the centroids of all
models by matrix products and adds up the rows of each cluster. The sums of
the tasks are added in a shuffle, so only the new centroids reach the driver.

The start is that of k-means|| (Bahmani et al.): a few passes draw candidates
with a chance that grows with their distance from the ones so far, and the
driver clusters these few, weighted by the rows near them. On very large tables
the start is then improved on a random part of the rows, so that the centroids
move less in the passes over all rows, which follow as on any other table.

On large tables, most rows are not compared again in every iteration. For each
row it is known how much nearer its centroid was than the next one. While the
centroids around it have moved by less than that, it keeps its centroid (after
Hamerly, and Ding et al.). The others are compared only with centroids near the
one they had (after Newling and Fleuret). The centroids are those of comparing
all rows with all centroids.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from farpoint.operators.assign import vector_parts
from farpoint.session import ship_package

# Rows times centroids compared at a time; these stay in a core's cache.
_BLOCK_ELEMENTS = 131_072
# So many of the centroids nearest to one form its circles, within which rows near it are compared.
_CIRCLES = (8, 16, 32, 64, 128, 256)
# Centroids that are tried first for rows of which nothing is known.
_PIVOTS = 32
# Rows times centroids that are compared as fast as a group of rows is set up.
_FEW_ELEMENTS = 4_000
# Numbers in a block of rows, roughly; larger ones have more rows near each centroid.
_BLOCK_VALUES = 2_000_000
# Largest piece of a model's sums that one shuffled record holds, in doubles.
_PIECE_VALUES = 1_000_000
# Sums of all partitions that may go to the driver without a shuffle, in doubles.
_DRIVER_VALUES = 4_000_000
# From so many rows on, a fit keeps what is known about each row's nearest centroid.
_KNOWN_ROWS = 200_000
# The start is improved on so many rows, roughly, where a table has several times as many.
_START_ROWS = 250_000
# Classes of rows by the distance to their centroid.
_CLASSES = 32
# The key under which a pass counts the rows that it compared with a model's centroids.
_COMPARED = (-1, 0)


@dataclass
class Block:
    """Rows of a fit: dense ``numbers``, and for sparse vectors the ``pattern`` of their other entries.

    A pattern lists ``places`` (from 0 after the numbers, -1 for none) and
    ``values``. The rows come from batches of the sizes in ``batches`` and are
    ordered by pattern within each, so neighbours share it.
    ``known`` has for each model what ``Centres.known`` found.
    """

    numbers: np.ndarray
    pattern: np.ndarray
    places: np.ndarray
    values: np.ndarray
    width: int
    batches: tuple[int, ...] = ()
    known: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def take(self, rows: np.ndarray) -> "Block":
        """The block of some rows, given in ascending order."""
        return Block(self.numbers.take(rows, axis=0), self.pattern[rows], self.places, self.values, self.width)

    @classmethod
    def pack(cls, column: pa.Array, numbers: int = 0, batches: tuple[int, ...] = ()) -> "Block":
        batches = batches or (len(column),)
        dense, row, place, value, width = vector_parts(column, numbers)
        slot = np.arange(len(row)) - np.searchsorted(row, row)
        most = int(slot.max(initial=-1)) + 1
        if not most:
            return cls(dense, np.zeros(len(dense), np.int32), np.empty((1, 0), np.int64), np.empty((1, 0)), width,
                       batches)
        entries = np.zeros((len(dense), 2 * most))
        entries[:, :most] = -1
        entries[row, slot], entries[row, most + slot] = place - dense.shape[1], value
        entries, pattern = np.unique(entries, axis=0, return_inverse=True)
        order = np.lexsort((pattern.ravel(), np.repeat(np.arange(len(batches)), batches)))
        return cls(dense[order], pattern.ravel()[order].astype(np.int32), entries[:, :most].astype(np.int64),
                   entries[:, most:], width, batches)


class Centres:
    """Centroids in the form that blocks are compared with.

    ``near`` has their numbers less ``middle``. ``rest`` has the entries at
    the places ``used``; those at other places are 0. ``moves`` says for each
    class of rows how much nearer than the next centroid their own must have
    been, so that it still is the nearest.

    ``around`` lists for each centroid those nearest to it. The first of
    them, as many as ``_CIRCLES`` says, form its circles, and ``edges`` has
    the distance to the first centroid outside of each.
    """

    moves: np.ndarray | None = None

    def __init__(self, near: np.ndarray, rest: np.ndarray, used: np.ndarray, middle: np.ndarray):
        self.used, self.middle = used, middle
        squares = np.square(near).sum(axis=1) + np.square(rest).sum(axis=1)
        self.factors = np.vstack([-2.0 * near.T, squares])
        # The last row serves entries whose place no centroid has.
        self.table = np.vstack([-2.0 * rest.T, np.zeros(len(near))])
        self.fast = self.factors.astype(np.float32), self.table.astype(np.float32)
        self.circles = [n for n in _CIRCLES if 2 * n <= len(near)]
        if self.circles:
            apart = _distances(np.hstack([near, rest]))
            np.fill_diagonal(apart, -1.0)
            self.around = apart.argsort(axis=1)[:, :self.circles[-1] + 1].astype(np.int32)
            apart = np.take_along_axis(apart, self.around, axis=1)
            self.turned = np.ascontiguousarray(self.fast[0].T)
            self.next, self.edges = apart[:, 1], np.ascontiguousarray(apart[:, self.circles].T)

    def __len__(self) -> int:
        return self.factors.shape[1]

    def rows_of(self, places: np.ndarray) -> np.ndarray:
        """The rows of ``table`` for ``places``."""
        if not len(self.used):
            return np.full(places.shape, -1)
        at = np.minimum(np.searchsorted(self.used, places), len(self.used) - 1)
        return np.where(self.used[at] == places, at, -1)

    def closest(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row and the squared distance to it.

        Single precision is fast and settles most rows. Where the two nearest
        centroids lie within its rounding error, double precision decides.
        """
        return self._compare(block, distances=True)[:2]

    def known(self, block: Block, limits: np.ndarray, hint: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each row's centroid and class of distance, as one number, and how much nearer it is than the next one at least."""
        ids, _, own, gap = self._compare(block, hint, gaps=True)
        kind = np.uint16 if len(self) * _CLASSES <= 1 << 16 else np.int64
        return (ids * _CLASSES + np.searchsorted(limits, own)).astype(kind), gap.astype(np.float32)

    def nearest_of(self, block: Block, model: int) -> tuple[np.ndarray, int]:
        """The nearest centroid of each row, and how many rows had to be compared for that."""
        if self.moves is None:
            return self._compare(block)[0], len(block.numbers)
        place, gap = block.known[model]
        ids = (place // _CLASSES).astype(np.int64)
        rows = np.flatnonzero(~(gap > self.moves[place]))
        if len(rows):
            ids[rows] = self._compare(block.take(rows), ids[rows])[0]
        return ids, len(rows)

    def _compare(self, block: Block, hint: np.ndarray | None = None, distances: bool = False,
                 gaps: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``closest``, and with ``gaps`` an upper bound of each row's distance and a lower one of how much farther the next is.

        A ``hint`` names a centroid near each row, which saves time. The
        squared distances are only rough without ``distances``.
        """
        moved = np.ones((len(block.numbers), len(self.middle) + 1))
        np.subtract(block.numbers, self.middle, out=moved[:, :-1])
        size = np.einsum("ij,ij->i", moved, moved) - 1.0
        size = np.maximum(size, 0.0)
        if block.values.shape[1]:
            size += np.square(block.values).sum(axis=1)[block.pattern]
        with np.errstate(over="ignore", invalid="ignore"):
            rows = _Rows(moved.astype(np.float32), block.pattern, self.rows_of(block.places), block.values.astype(np.float32))
            part = 8 * (moved.shape[1] + rows.at.shape[1] + 2) * np.finfo(np.float32).eps
            root = np.sqrt(size)

            def error(squared: np.ndarray) -> np.ndarray:
                return part * np.square(root + np.sqrt(np.maximum(squared, 0.0)))

            if self.circles:
                best, least, second, outside = self._search(rows, size, error, gaps, hint)
            else:
                (best, least, second), outside = self._rank(rows), np.inf
            squared, second = least + size, second + size
            slack = error(squared)
            sure = second - squared > slack
            unsure = np.flatnonzero(~(sure & (squared > slack) if distances else sure))
            own = gap = np.zeros(0)
            if gaps:
                own = np.sqrt(np.maximum(squared, 0.0) + slack)
                gap = np.minimum(np.sqrt(np.maximum(second - error(second), 0.0)), outside) - own
                # Double precision may choose another centroid for these.
                gap[unsure] = 0.0
            step = max(1, _BLOCK_ELEMENTS // len(self))
            for s in range(0, len(unsure), step):
                some = unsure[s:s + step]
                exact = moved[some] @ self.factors
                if rows.at.shape[1]:
                    exact += _entries(rows.at[block.pattern[some]], block.values[block.pattern[some]], self.table)
                best[some] = exact.argmin(axis=1)
                found = exact.min(axis=1) + size[some]
                lost = part / np.finfo(np.float32).eps * np.finfo(np.float64).eps * size[some]
                squared[some] = np.where(found <= lost, 0.0, found)
        return best, squared, own, gap

    def _rank(self, rows: "_Rows") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centroid of each row, with its term of the comparison and the next one's."""
        factors, table = self.fast
        best, (least, second) = np.empty(len(rows.quick), np.int64), np.empty((2, len(rows.quick)), np.float32)
        step = max(1, _BLOCK_ELEMENTS // len(self))
        for s in range(0, len(best), step):
            part = slice(s, s + step)
            found = rows.quick[part] @ factors
            if rows.at.shape[1]:
                pattern, inverse = np.unique(rows.pattern[part], return_inverse=True)
                found += _entries(rows.at[pattern], rows.values[pattern], table)[inverse]
            first, every = found.argmin(axis=1), np.arange(len(found))
            best[part], least[part] = first, found[every, first]
            found[every, first] = np.inf
            second[part] = found.min(axis=1)
        return best, least, second

    def _rank_few(self, rows: "_Rows", columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``_rank`` among the centroids in ``columns``, which lie in rows here: minima over few are faster that way."""
        best, (least, second) = np.empty(len(rows.quick), np.int64), np.empty((2, len(rows.quick)), np.float32)
        factors, numbers = self.turned[columns], np.arange(len(columns), dtype=np.uint8)[:, None]
        step = max(1, _BLOCK_ELEMENTS // len(columns))
        for s in range(0, len(best), step):
            part = slice(s, s + step)
            found = factors @ rows.quick[part].T
            for i in range(rows.at.shape[1]):
                pattern = rows.pattern[part]
                found += rows.values[pattern, i] * self.fast[1][rows.at[pattern, i], columns[:, None]]
            low = found.min(axis=0, out=least[part])
            equal = found == low
            # Double precision decides where several are equal, or none as one was too large.
            best[part] = columns[(equal * numbers).max(axis=0)]
            np.copyto(found, np.inf, where=equal)
            found.min(axis=0, out=second[part])
            if np.count_nonzero(equal) != len(low):
                np.copyto(second[part], low, where=np.count_nonzero(equal, axis=0) != 1)
        return best, least, second

    def _search(self, rows: "_Rows", size: np.ndarray, error, gaps: bool, hint: np.ndarray | None):
        """``_rank`` by comparing each row only with the centroids in a circle around its ``hint``.

        Centroids more than twice as far from the hint as the row is are not
        the nearest. The last result says how far those left out are at least.
        """
        if hint is None:
            hint, terms, _ = self._rank_few(rows, np.arange(0, len(self), -(-len(self) // _PIVOTS)))
        else:
            terms = np.einsum("ij,ij->i", rows.quick, self.turned.take(hint, axis=0))
            for i in range(rows.at.shape[1]):
                terms += rows.values[rows.pattern, i] * self.fast[1][rows.at[rows.pattern, i], hint]
        squared = terms + size
        away = np.sqrt(np.maximum(squared, 0.0) + error(squared))
        # The next centroid of a row is at most that much farther from it than the hint.
        reach = 2.0 * away * (1 + 1e-5) + (self.next[hint] if gaps else 0.0)
        count, every = len(self.circles), len(self) * len(self.circles)
        circle = sum((~(edge[hint] > reach)).astype(np.int64) for edge in self.edges)
        group = np.where(circle < count, hint * count + circle, every)
        # A few rows are compared with all centroids sooner than on their own.
        group[np.bincount(group, minlength=every + 1)[group] * len(self) < _FEW_ELEMENTS] = every
        order = np.argsort(group.astype(np.uint16 if every < 1 << 16 else np.int64), kind="stable")
        rows = rows.take(order)
        sizes = np.bincount(group, minlength=every + 1)
        ends = np.cumsum(sizes)
        best, (least, second) = np.empty(len(order), np.int64), np.empty((2, len(order)), np.float32)
        for g in np.flatnonzero(sizes).tolist():
            part = slice(ends[g] - sizes[g], ends[g])
            there, own = order[part], rows.take(part)
            best[there], least[there], second[there] = self._rank(own) if g == every else self._rank_few(
                own, self.around[g // count, :self.circles[g % count]])
        outside = np.inf
        if gaps:
            outside = np.where(group < every, self.edges[np.minimum(circle, count - 1), hint] - away, np.inf)
        return best, least, second, outside


@dataclass
class _Rows:
    """A block's rows in single precision; ``at`` has the rows of the centroids' table for the entries of each pattern."""

    quick: np.ndarray
    pattern: np.ndarray
    at: np.ndarray
    values: np.ndarray

    def take(self, rows) -> "_Rows":
        if isinstance(rows, slice):
            return _Rows(self.quick[rows], self.pattern[rows], self.at, self.values)
        return _Rows(self.quick.take(rows, axis=0), self.pattern.take(rows), self.at, self.values)


def _entries(at: np.ndarray, values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """What the entries ``values`` at the rows ``at`` of ``table`` add to the comparison with each centroid."""
    out = values[:, :1] * table[at[:, 0]]
    for i in range(1, at.shape[1]):
        out += values[:, i:i + 1] * table[at[:, i]]
    return out


def _limits(centroids: np.ndarray) -> np.ndarray:
    """Upper limits of the classes of distance, around the usual distance between neighbouring centroids; the last has none."""
    apart = _distances(centroids)
    np.fill_diagonal(apart, np.inf)
    usual = float(np.median(apart.min(axis=1)))
    return (usual if 0 < usual < np.inf else 1.0) * 2.0 ** (np.arange(_CLASSES - 1) / 3 - 3)


def _distances(centroids: np.ndarray) -> np.ndarray:
    """Distances between centroids, never too large by rounding."""
    moved = centroids - centroids.mean(axis=0)
    size = np.square(moved).sum(axis=1)
    both = size[:, None] + size
    return np.sqrt(np.maximum(both * (1 - 1e-12) - 2.0 * moved @ moved.T, 0.0))


def _moves(before: np.ndarray, now: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """``Centres.moves`` for rows that were compared with the centroids ``before``.

    A row that lies within r of its centroid has no nearer one beyond 2 r of
    it, so only the moves of those within that reach count.
    """
    moved = np.sqrt(np.square(now - before).sum(axis=1))
    apart = _distances(now)
    np.fill_diagonal(apart, np.inf)
    order = apart.argsort(axis=1)
    apart = np.take_along_axis(apart, order, axis=1)
    most = np.hstack([np.zeros((len(now), 1)), np.maximum.accumulate(moved[order], axis=1)])
    limits = np.append(limits, np.inf)
    need = [most[i, np.searchsorted(apart[i], 2.0 * (limits + own), side="right")] + own for i, own in enumerate(moved)]
    return (np.concatenate(need) * (1 + 1e-6)).astype(np.float32)


def packed_rows(df: DataFrame, column: str, numbers: int = 0) -> RDD:
    """The vectors in ``column`` as an RDD of blocks."""
    def packed(columns):
        block = Block.pack(pa.concat_arrays(columns), numbers, tuple(map(len, columns)))
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            if len(batch):
                column = batch.column(0)
                waiting.append(column)
                # The last field of a vector has its values.
                size += len((column.flatten()[-1] if pa.types.is_struct(column.type) else column).flatten())
                if size >= _BLOCK_VALUES:
                    yield packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    ship_package(df.sparkSession)
    return df.select(column).mapInArrow(run, "block binary").rdd.map(lambda r: pickle.loads(r[0]))


def _cluster_sums(shared, blocks):
    """Per model, pieces of the sums over each cluster: rows, numbers, other entries."""
    sums, compared = {}, 0
    for block in blocks:
        p, columns = block.numbers.shape[1], np.ascontiguousarray(block.numbers.T)
        for model, centres in shared.value.items():
            k = len(centres)
            if model not in sums:
                sums[model] = np.zeros((k, 1 + block.width))
            total, (ids, rows) = sums[model], centres.nearest_of(block, model)
            compared += rows
            total[:, 0] += np.bincount(ids, minlength=k)
            for i in range(p):
                total[:, 1 + i] += np.bincount(ids, columns[i], k)
            if block.places.shape[1]:
                places = block.places[block.pattern]
                there = places >= 0
                flat = (ids[:, None] * total.shape[1] + 1 + p + places)[there]
                np.add.at(total.reshape(-1), flat, block.values[block.pattern][there])
    for model, total in sums.items():
        step = max(1, _PIECE_VALUES // total.shape[1])
        for first in range(0, len(total), step):
            yield (model, first), total[first:first + step]
    yield _COMPARED, compared


def _with_known(shared, blocks):
    """The blocks with what is known of their rows and each model's centroids; what was known before helps to find it."""
    for block in blocks:
        before = {model: (place // _CLASSES).astype(np.int64) for model, (place, _) in block.known.items()}
        yield replace(block, known={model: centres.known(block, limits, before.get(model))
                                    for model, (centres, limits) in shared.value.items()})


def _nearest_rows(shared, blocks):
    """Per model, how many rows are nearest to each centre."""
    sums = {}
    for block in blocks:
        for model, centres in shared.value.items():
            sums[model] = sums.get(model, 0) + np.bincount(centres.closest(block)[0], minlength=len(centres))
    yield from sums.items()


def _draw(shared, index, blocks, wanted, seeds, step):
    """Per model, how many rows are wanted, and those with the least keys: the farther from the centres, the likelier.

    In the first step all rows have the same chance. Random numbers are those
    of a row's batch, so they do not depend on how batches are packed.
    """
    drawn, number = {model: [] for model in shared.value}, 0
    for block in blocks:
        for model, centres in shared.value.items():
            weight = centres.closest(block)[1] if step else np.ones(len(block.numbers))
            random = np.concatenate([np.random.default_rng([seeds[model] % (1 << 63), step, index, number + i]).exponential(size=n)
                                     for i, n in enumerate(block.batches)])
            # The least of exponential keys divided by weights are a weighted draw without replacement.
            key = np.divide(random, weight, out=np.full(len(weight), np.inf), where=weight > 0)
            most, so_far = wanted[model], drawn[model]
            limit = so_far[-1][0] if len(so_far) == most else np.inf
            rows = np.flatnonzero(key < limit)
            rows = rows[np.argsort(key[rows])[:most]]
            pattern = block.pattern[rows]
            found = [(k, tuple(x), tuple(p), tuple(v)) for k, x, p, v in zip(
                key[rows].tolist(), block.numbers[rows].tolist(), block.places[pattern].tolist(),
                block.values[pattern].tolist())]
            drawn[model] = sorted(so_far + found)[:most]
        number += len(block.batches)
    yield from ((model, (wanted[model], rows)) for model, rows in drawn.items())


def _least(one, other):
    return one[0], sorted(one[1] + other[1])[:one[0]]


def _totals(blocks):
    """The vectors' width, with their number and the sums of their numbers."""
    for block in blocks:
        yield block.width, np.concatenate([[len(block.numbers)], block.numbers.sum(axis=0)])


def _pass(blocks: RDD, models: dict[int, Centres], work, add, indexed: bool = False) -> dict:
    """Run ``work`` with ``models`` on every partition and add up its results by key.

    Few small sums are added on the driver, in the order of the partitions; more are first added in a shuffle.
    """
    shared = blocks.context.broadcast(models)
    found = blocks.mapPartitionsWithIndex(partial(work, shared)) if indexed else blocks.mapPartitions(partial(work, shared))
    if indexed or blocks.getNumPartitions() * sum(c.factors.size + c.table.size for c in models.values()) > _DRIVER_VALUES:
        found = found.reduceByKey(add, min(blocks.getNumPartitions(), 4 * len(models)))
    sums = {}
    for key, value in found.collect():
        sums[key] = add(sums[key], value) if key in sums else value
    shared.destroy()
    return sums


def _candidates(rows: list[tuple], middle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drawn rows as (numbers less the middle, entries at the used places, used places)."""
    used = np.array(sorted({p for _, places, _ in rows for p in places if p >= 0}), np.int64)
    rest = np.zeros((len(rows), len(used)))
    for i, (_, places, values) in enumerate(rows):
        for p, v in zip(places, values):
            if p >= 0:
                rest[i, np.searchsorted(used, p)] = v
    return np.array([r[0] for r in rows]) - middle, rest, used


def cluster_candidates(points: np.ndarray, weights: np.ndarray, k: int, seed: int, rounds: int = 30) -> np.ndarray:
    """k centroids of a few weighted points: k-means++, then Lloyd's iterations."""
    random = np.random.default_rng(seed % (1 << 63))
    chosen = [int(random.choice(len(points), p=weights / weights.sum()))]
    least = np.square(points - points[chosen[0]]).sum(axis=1)
    while len(chosen) < k:
        chance = least * weights
        if not chance.sum() > 0:
            # The others have no rows of their own; the farthest still differ.
            chance = least
        if not chance.sum() > 0:
            break
        chosen.append(int(random.choice(len(points), p=chance / chance.sum())))
        least = np.minimum(least, np.square(points - points[chosen[-1]]).sum(axis=1))
    centroids, before = points[chosen], None
    size = np.square(points).sum(axis=1)[:, None]
    for _ in range(rounds):
        ids = (size - 2.0 * points @ centroids.T + np.square(centroids).sum(axis=1)).argmin(axis=1)
        if before is not None and (ids == before).all():
            break
        own = np.zeros((len(centroids), len(points)))
        own[ids, np.arange(len(points))] = weights
        total = own.sum(axis=1)
        there = total > 0
        centroids = centroids.copy()
        centroids[there], before = (own @ points)[there] / total[there, None], ids
    return centroids


def starting_centroids(blocks: RDD, ks: list[int], seeds: list[int], middle: np.ndarray, width: int,
                       steps: int = 2) -> list[np.ndarray]:
    """Up to k centroids for each model, less the middle; fewer where there are fewer distinct rows."""
    p = len(middle)
    drawn: list[list[tuple]] = [[] for _ in ks]
    nothing = Centres(np.zeros((1, p)), np.zeros((1, 0)), np.zeros(0, np.int64), middle)
    growing, step = list(range(len(ks))), 0
    while growing:
        models = {i: Centres(*_candidates(drawn[i], middle), middle) if step else nothing for i in growing}
        wanted = {i: 2 * ks[i] if step else 1 for i in growing}
        found = _pass(blocks, models, partial(_draw, wanted=wanted, seeds=seeds, step=step), _least, indexed=True)
        step, still = step + 1, []
        for i in growing:
            more = list(dict.fromkeys([*drawn[i], *(r[1:] for r in found[i][1])]))
            grown, drawn[i] = len(more) > len(drawn[i]), more
            # Rare rows may need further draws until there are k different candidates.
            if grown and (step <= steps or len(more) < ks[i]):
                still.append(i)
        growing = still
    parts = [_candidates(rows, middle) for rows in drawn]
    near = _pass(blocks, {i: Centres(*part, middle) for i, part in enumerate(parts)}, _nearest_rows, np.add)
    starts = []
    for i, (numbers, rest, used) in enumerate(parts):
        found = cluster_candidates(np.hstack([numbers, rest]), near[i].astype(float), ks[i], seeds[i])
        whole = np.zeros((len(found), width))
        whole[:, :p], whole[:, p + used] = found[:, :p], found[:, p:]
        starts.append(whole)
    return starts


def _moved(sums: dict, model: int, centroids: np.ndarray) -> np.ndarray:
    """The means of a model's clusters; a centroid without rows stays where it is."""
    rows = np.concatenate([sums[key] for key in sorted(key for key in sums if key[0] == model)])
    there = rows[:, 0] > 0
    moved = centroids.copy()
    moved[there] = rows[there, 1:] / rows[there, :1]
    return moved


def _some_rows(index, blocks, share, seed):
    """A random part of each block's rows."""
    for number, block in enumerate(blocks):
        chosen = np.random.default_rng([seed, index, number]).random(len(block.numbers)) < share
        yield block.take(np.flatnonzero(chosen))


def _improved(blocks: RDD, share: float, seed: int, centroids: list[np.ndarray], middle: np.ndarray,
              rounds: int = 30) -> list[np.ndarray]:
    """Starting centroids after some iterations over a random ``share`` of the rows."""
    p, width = len(middle), centroids[0].shape[1]
    some = blocks.mapPartitionsWithIndex(partial(_some_rows, share=share, seed=seed % (1 << 63))).persist(
        StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        sums = _pass(some, {i: Centres(c[:, :p] - middle, c[:, p:], np.arange(width - p), middle)
                            for i, c in enumerate(centroids)}, _cluster_sums, np.add)
        centroids = [_moved(sums, i, c) for i, c in enumerate(centroids)]
    some.unpersist()
    return centroids


def fit_blocks(blocks: RDD, plan: list[tuple[int, int, float, int]], steps: int = 2) -> list[tuple[np.ndarray, int]]:
    """Centroids and iterations of one k-means model for each (k, max_iter, tol, seed) in ``plan``.

    A model is done when no centroid moved by more than ``tol``. A centroid
    that loses all its rows stays where it is. Models of the same k and seed
    take the same steps and differ in when they stop, so these steps are taken once.
    """
    shape = blocks.mapPartitions(_totals).reduceByKey(np.add, 1).collectAsMap()
    if len(shape) != 1:
        raise ValueError("feature vectors must all have the same width" if shape else "cannot fit k-means on no rows")
    ((width, total),) = shape.items()
    middle = total[1:] / total[0]
    p = len(middle)
    runs = list(dict.fromkeys((k, seed) for k, _, _, seed in plan))
    centroids = starting_centroids(blocks, [k for k, _ in runs], [seed for _, seed in runs], middle, width, steps)
    for c in centroids:
        c[:, :p] += middle
    if total[0] >= 4 * _START_ROWS:
        centroids = _improved(blocks, _START_ROWS / total[0], runs[0][1], centroids, middle)
    found = {i: (centroids[runs.index((k, seed))], 0) for i, (k, most, _, seed) in enumerate(plan) if most <= 0}
    known, compared, iteration = None, 0.0, 0
    try:
        while len(found) < len(plan):
            moving = sorted({runs.index((k, seed)) for i, (k, _, _, seed) in enumerate(plan) if i not in found})
            models = {i: Centres(centroids[i][:, :p] - middle, centroids[i][:, p:], np.arange(width - p), middle) for i in moving}
            # What is known is found anew once keeping it has cost as much.
            if total[0] >= _KNOWN_ROWS and compared >= 1:
                known, compared = _Known(blocks, models, centroids, known), 0.0
            if known:
                for i in moving:
                    models[i].moves = _moves(known.centroids[i], centroids[i], known.limits[i])
            sums = _pass(known.blocks if known else blocks, models, _cluster_sums, np.add)
            if known:
                known.settle()
            compared += sums[_COMPARED] / (total[0] * len(moving))
            iteration += 1
            for i in moving:
                moved = _moved(sums, i, centroids[i])
                farthest = np.square(moved - centroids[i]).sum(axis=1).max()
                centroids[i] = moved
                for j, (k, most, tol, seed) in enumerate(plan):
                    if j not in found and (k, seed) == runs[i] and (farthest <= tol ** 2 or iteration >= most):
                        found[j] = moved, iteration
    finally:
        if known:
            known.release()
    return [found[i] for i in range(len(plan))]


class _Known:
    """Cached blocks with what is known of their rows, and the centroids that this holds for.

    It is found with the help of what was known ``before``, whose blocks are dropped by ``settle``.
    """

    def __init__(self, blocks: RDD, models: dict[int, Centres], centroids: list[np.ndarray], before: "_Known | None"):
        self.centroids = {i: centroids[i] for i in models}
        self.limits = {i: _limits(centroids[i]) for i in models}
        self.before = before
        # A lost partition is computed again, so the models of all steps stay available until the end.
        self.shared = [*(before.shared if before else []),
                       blocks.context.broadcast({i: (centres, self.limits[i]) for i, centres in models.items()})]
        self.blocks = (before.blocks if before else blocks).mapPartitions(partial(_with_known, self.shared[-1])).persist(
            StorageLevel.MEMORY_AND_DISK)

    def settle(self) -> None:
        """Drop the blocks of the step before, once a pass has cached these."""
        if self.before:
            self.before.blocks.unpersist()
            self.before = None

    def release(self) -> None:
        self.settle()
        self.blocks.unpersist()
        for shared in self.shared:
            shared.destroy()


def fit_models(df: DataFrame, column: str, plan: list[tuple[int, int, float, int]], steps: int = 2,
               numbers: int = 0) -> list[tuple[np.ndarray, int]]:
    """``fit_blocks`` on a column of arrays or MLlib vectors, whose packed rows are cached meanwhile."""
    blocks = packed_rows(df, column, numbers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_blocks(blocks, plan, steps)
    finally:
        blocks.unpersist()
