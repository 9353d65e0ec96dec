"""Nearest-centroid assignment.

Given a centroid table (k points of width d) this adds to every row the id
of its nearest centroid and the distance to it. Ties go to the lower id.

The work is a per-row computation against a small, fixed matrix, so it needs
no shuffle and no join: each Arrow batch of rows is turned into a NumPy
matrix without copying, compared with all k centroids in blocks, and given
two new columns. The centroid matrix travels with the task (k * d doubles,
bounded by the model, never by the data).

A pure SQL form would need k * d unrolled terms or nested array lambdas,
both of which grow badly with k; MLlib's own ``transform`` only serves
models it fitted itself. This kernel serves every centroid table the same
way: fitted models, label centroids and models loaded from storage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.session import ship_package

# Elements per block (rows * k, or rows * k * d for exact checks); keeps
# temporaries near 32 MB.
_BLOCK_ELEMENTS = 4_000_000
# Rows times centroids ranked at a time in single precision; these stay in a core's cache.
_QUICK_ELEMENTS = 131_072
# Largest centroid matrix that may travel with the tasks, in doubles.
MAX_CENTROID_VALUES = 50_000_000


def _exact(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """sum((x - c) ** 2) for every row against every centroid, in blocks."""
    n, (k, d) = x.shape[0], centroids.shape
    out = np.empty((n, k), dtype=np.float64)
    block = max(1, _BLOCK_ELEMENTS // max(1, k * d))
    for s in range(0, n, block):
        e = min(n, s + block)
        out[s:e] = np.square(x[s:e, None, :] - centroids[None, :, :]).sum(axis=2)
    return out


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid id and squared distance for each row of ``x``.

    Single precision is fast and settles most rows. Where another centroid
    lies within its rounding error, ``_ranked`` decides. Reported distances
    are always the exact sums.
    """
    k, d = centroids.shape
    ids, dist = np.empty(len(x), np.int32), np.empty(len(x))
    middle = centroids.mean(axis=0)
    centred = centroids - middle
    block = max(1, _QUICK_ELEMENTS // k)
    with np.errstate(over="ignore", invalid="ignore"):
        factors = np.vstack([-2.0 * centred.T, np.square(centred).sum(axis=1)]).astype(np.float32)
        for s in range(0, len(x), block):
            xb = x[s:s + block]
            moved, every = xb - middle, np.arange(len(xb))
            x2 = np.square(moved).sum(axis=1)
            found = np.hstack([moved, np.ones((len(xb), 1))]).astype(np.float32) @ factors
            best = found.argmin(axis=1)
            low = found[every, best].astype(np.float64)
            found[every, best] = np.inf
            reach = np.square(np.sqrt(x2) + np.sqrt(np.maximum(low + x2, 0.0)))
            # The distance itself has a rounding error too, which matters where it is small.
            error = 8 * (d + 4) * np.finfo(np.float32).eps * (reach + x2)
            unsure = np.flatnonzero(~(found.min(axis=1) - low > error))
            if len(unsure):
                best[unsure] = _ranked(xb[unsure], centroids)
            ids[s:s + block], dist[s:s + block] = best, np.square(xb - centroids[best]).sum(axis=1)
    return ids, dist


def _ranked(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Nearest centroid id for each row of ``x``, in double precision.

    Centroids are ranked with a matrix product, ||x||^2 - 2 x.c + ||c||^2, on
    values centred at the centroids' mean, which keeps rounding errors small.
    Every centroid within rounding error of the best is then re-checked with
    the exact sum of squared differences, and the lowest id among the exact
    minima wins.
    """
    n = x.shape[0]
    k, d = centroids.shape
    ids = np.empty(n, dtype=np.int32)
    middle = centroids.mean(axis=0)
    centred = centroids - middle
    c2 = np.square(centred).sum(axis=1)
    c2max = float(c2.max())
    rounding = 8 * (d + 4) * np.finfo(np.float64).eps
    block = max(1, _BLOCK_ELEMENTS // max(1, k))
    for s in range(0, n, block):
        e = min(n, s + block)
        xb = x[s:e]
        moved = xb - middle
        x2 = np.square(moved).sum(axis=1)
        approx = x2[:, None] - 2.0 * (moved @ centred.T) + c2[None, :]
        low = approx.min(axis=1)
        slack = rounding * (x2 + c2max) + 1e-300
        near = approx <= (low + slack)[:, None]
        count = near.sum(axis=1)
        best = near.argmax(axis=1)
        many = np.nonzero(count > 1)[0]
        if many.size:
            exact = _exact(xb[many], centroids)
            exact[~near[many]] = np.inf
            best[many] = exact.argmin(axis=1)
        ids[s:e] = best
    return ids


def nearest_sparse(numbers: np.ndarray, row: np.ndarray, place: np.ndarray, value: np.ndarray,
                   centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for rows whose first entries are ``numbers`` and whose others are mostly 0.

    Each other entry that is not 0 has its ``row`` (ascending), ``place`` and
    ``value``. A zero entry adds the square of the centroid's, so a row starts
    with the sum of those squares, and its entries correct that sum. The
    numbers, which can be large, are compared directly and lose no precision.
    """
    p, k = numbers.shape[1], len(centroids)
    near, rest = centroids[:, :p], np.ascontiguousarray(centroids[:, p:].T)
    squares = np.square(rest).sum(axis=0)
    middle = near.mean(axis=0)
    centred = near - middle
    c2 = np.square(centred).sum(axis=1)
    ids, dist = np.empty(len(numbers), np.int32), np.empty(len(numbers))
    entries = 1 + len(place) // max(1, len(numbers))
    block = max(1, _BLOCK_ELEMENTS // (k * entries))
    for s in range(0, len(numbers), block):
        x = numbers[s:s + block]
        others = np.tile(squares, (len(x), 1))
        low, high = np.searchsorted(row, [s, s + len(x)])
        if high > low:
            v = value[low:high, None]
            owner = row[low:high] - s
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            others[owner[starts]] += np.add.reduceat(v * (v - 2.0 * rest[place[low:high] - p]), starts)
        moved = x - middle
        x2 = np.square(moved).sum(axis=1)
        found = x2[:, None] - 2.0 * (moved @ centred.T) + c2 + others
        slack = 8 * (p + entries + 4) * np.finfo(np.float64).eps * (x2 + c2.max() + squares.max() + 1.0)
        # Distances within rounding of the least are summed directly; the lower id wins if they are still equal.
        at, cluster = np.nonzero(found <= (found.min(axis=1) + slack)[:, None])
        exact = np.maximum(np.square(x[at] - near[cluster]).sum(axis=1) + others[at, cluster], 0.0)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        least = np.minimum.reduceat(exact, first)
        tied = exact <= np.repeat(least * (1 + 1e-13), np.diff(np.append(first, len(at))))
        chosen = np.flatnonzero(tied)
        chosen = chosen[np.diff(at[chosen], prepend=-1) > 0]
        ids[s:s + block], dist[s:s + block] = cluster[chosen], exact[chosen]
    return ids, dist


def vector_parts(column: pa.Array, numbers: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """An Arrow column of arrays or of MLlib vectors as dense numbers, other entries and the width.

    In vectors, the first ``numbers`` entries are the dense ones; 0 stands for
    all. Each other entry has its row (ascending), place and value.
    """
    nothing = np.zeros(0, np.int64)
    if column.null_count:
        raise ValueError("feature vector is null; filter or impute nulls before assignment")
    if not pa.types.is_struct(column.type):
        dense = _matrix(column, pc.list_value_length(column)[0].as_py() if len(column) else 0)
        return dense, nothing, nothing, np.zeros(0), dense.shape[1]
    # A slice's fields are cut to its rows by flatten, not by field.
    kind, size, indices, values = column.flatten()
    kind, length = kind.to_numpy().astype(bool), pc.list_value_length(values).to_numpy()
    widths = np.where(kind, length, pc.fill_null(size, 0).to_numpy())
    d = int(widths[0]) if len(widths) else 0
    if (widths != d).any():
        raise ValueError("feature vectors must all have the same width")
    numbers = numbers or d
    if numbers == d and kind.all():
        return values.flatten().to_numpy().reshape(len(column), d), nothing, nothing, np.zeros(0), d
    row, value = np.repeat(np.arange(len(column)), length), values.flatten().to_numpy()
    # A dense vector's entries have the places 0 to d - 1, a sparse one's are listed.
    place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    place[~kind[row]] = indices.flatten().to_numpy()
    first = place < numbers
    dense = np.zeros((len(column), numbers))
    dense[row[first], place[first]] = value[first]
    return dense, row[~first], place[~first], value[~first], d


def nearest_vectors(column: pa.Array, centroids: np.ndarray, numbers: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for an Arrow column of arrays or of MLlib vectors.

    In vectors, the first ``numbers`` entries are compared as dense ones; 0 stands for all.
    """
    d = centroids.shape[1]
    if not pa.types.is_struct(column.type):
        return nearest(_matrix(column, d), centroids)
    dense, row, place, value, width = vector_parts(column, numbers)
    if width != d and len(column):
        raise ValueError(f"feature vectors must all have width {d}")
    if dense.shape[1] == d:
        return nearest(dense, centroids)
    return nearest_sparse(dense, row, place, value, centroids)


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        raise ValueError("feature vector is null; filter or impute nulls before assignment")
    lengths = pc.list_value_length(column)
    if len(column) and (pc.min(lengths).as_py() != d or pc.max(lengths).as_py() != d):
        raise ValueError(f"feature vectors must all have width {d}")
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(column), d)


def assign_nearest(
    df: DataFrame,
    centroids,
    features_col: str = "features",
    cluster_col: str = "cluster",
    distance_col: str = "distance",
    squared: bool = True,
    numbers: int = 0,
) -> DataFrame:
    """Add ``cluster_col`` (int) and ``distance_col`` (double) to ``df``.

    ``features_col`` holds arrays or MLlib vectors; of sparse vectors, the
    first ``numbers`` entries are dense (see ``nearest_vectors``). ``squared`` selects squared Euclidean distance (the k-means cost) or its
    square root. Rows whose vector holds NaN get a NaN distance; callers
    filter such rows before scoring.
    """
    c = np.asarray(centroids, dtype=np.float64)
    if c.ndim != 2 or c.shape[0] == 0:
        raise ValueError("need at least one centroid")
    if c.size > MAX_CENTROID_VALUES:
        raise ValueError("centroid matrix too large to ship with tasks")
    names = df.columns
    feat_pos = names.index(features_col)
    schema = T.StructType(
        [f for f in df.schema.fields if f.name not in (cluster_col, distance_col)]
        + [T.StructField(cluster_col, T.IntegerType()), T.StructField(distance_col, T.DoubleType())]
    )
    keep = [i for i, n in enumerate(names) if n not in (cluster_col, distance_col)]
    out_names = [names[i] for i in keep] + [cluster_col, distance_col]

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids, dist = nearest_vectors(batch.column(feat_pos), c, numbers)
            if not squared:
                dist = np.sqrt(dist)
            arrays = [batch.column(i) for i in keep] + [pa.array(ids, pa.int32()), pa.array(dist)]
            yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def tally_models(df: DataFrame, models: list[np.ndarray], features_col: str = "features",
                 label_col: str | None = None, numbers: int = 0) -> DataFrame:
    """Sums over the rows nearest to each centroid of each model, in one pass over ``df``.

    Columns: model (its place in ``models``), cluster, label (null without a
    ``label_col``), rows, squared and distance (sums of the squared and plain
    distances). Each batch is summed before the shuffle, so its size depends
    on clusters and labels, not on rows.
    """
    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            labels = batch["label"].dictionary_encode()
            code = pc.fill_null(labels.indices, len(labels.dictionary)).to_numpy()
            names, found = pa.concat_arrays([labels.dictionary, pa.nulls(1, pa.string())]), []
            for number, model in enumerate(models):
                ids, squared = nearest_vectors(batch["features"], model, numbers)
                pair, at = np.unique(ids.astype(np.int64) * len(names) + code, return_inverse=True)
                found.append((np.full(len(pair), number), pair // len(names), pair % len(names), np.bincount(at),
                              np.bincount(at, squared), np.bincount(at, np.sqrt(squared))))
            model, cluster, label, rows, squared, distance = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(model, pa.int32()), pa.array(cluster, pa.int32()), names.take(pa.array(label)),
                 pa.array(rows, pa.int64()), pa.array(squared), pa.array(distance)],
                ["model", "cluster", "label", "rows", "squared", "distance"])

    ship_package(df.sparkSession)
    label = F.col(label_col).cast("string") if label_col else F.lit(None).cast("string")
    sums = df.select(F.col(features_col).alias("features"), label.alias("label")).mapInArrow(
        run, "model int, cluster int, label string, rows long, squared double, distance double")
    return sums.groupBy("model", "cluster", "label").agg(*(F.sum(c).alias(c) for c in ("rows", "squared", "distance")))


def distances_to_models(df: DataFrame, models: list[np.ndarray], features_col: str = "features",
                        to: str = "distances") -> DataFrame:
    """Replace ``features_col`` by ``to``: the squared distance to the nearest
    centroid of each model, in one pass over the rows."""
    keep = [c for c in df.columns if c not in (features_col, to)]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(to, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            found = np.stack([nearest_vectors(batch[features_col], m)[1] for m in models], axis=1)
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(models))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep]
                                             + [pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                                             names=[*keep, to])

    ship_package(df.sparkSession)
    return df.select(*keep, features_col).mapInArrow(run, schema)
