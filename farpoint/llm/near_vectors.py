"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector falls into it if their cosine exceeds a
threshold. The directions form a random product code: each is made of one
codeword for either half of the vector, so a few hundred codewords stand for
their square of directions, and sorting the halves' products lists all
directions that a vector exceeds. Vectors with a cosine near 1 share filters
almost surely. They are compared within filters, and links that are found join
components. All pairs within a component are then compared exactly, in blocks,
so that link counts miss nothing there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.components import connected_components
from farpoint.llm.core import map_arrow, map_groups, store, table

MIN_COSINE = 0.93
#: Codewords for each half; there are as many filters as its square.
CODEWORDS = 384
#: A filter holds vectors this many standard deviations above a random cosine:
#: about 1 in 6000, which gives a vector some 23 filters of each code.
CAP = 3.6
#: Independent codes. One code's filters around a vector depend on few
#: codewords, so a second and third find what the first misses.
CODES = 3
#: Filters and components with more vectors are compared in blocks of this many.
FILTER_BLOCK = 1024
COMPONENT_BLOCK = 128


def unit_rows(column: pa.Array) -> np.ndarray:
    """Packed vectors of one length as the rows of an array."""
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def packed_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """id, group (its label), key (equal for equal vectors) and unit (packed doubles of length 1) of every row.

    key and unit are null for rows that link with nothing.
    """
    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, units = [], []
        for label, values in zip(batch["label"], batch["vector"]):
            v = values.values.to_numpy(zero_copy_only=False) if label.is_valid and values.is_valid else np.zeros(0)
            if not np.isfinite(v).all() or not v.any():  # a null component reads as NaN
                keys.append(None)
                units.append(None)
                continue
            keys.append(hashlib.sha256(v.tobytes()).digest())
            v = v / np.abs(v).max()  # keeps the squares of extreme values finite
            units.append((v / np.sqrt(v @ v)).tobytes())
        return pa.RecordBatch.from_arrays([batch["id"], batch["group"], pa.array(keys, pa.binary()),
                                           pa.array(units, pa.binary())], ["id", "group", "key", "unit"])

    label, vector = F.col(label_col), F.col(vector_col).cast("array<double>")
    named = df.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label, F.size(vector)).alias("group"),
                      label.cast("string").alias("label"), vector.alias("vector"))
    return map_arrow(named, pack, "id long, `group` long, key binary, unit binary")


def codewords(dimensions: int, code: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for the first and the second half of a vector."""
    random = np.random.default_rng([code, dimensions])
    halves = [random.standard_normal((CODEWORDS, n)) for n in (dimensions - dimensions // 2, dimensions // 2)]
    first, second = (h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) if h.shape[1] else h
                     for h in halves)
    return first, second


def exceeding_filters(rows: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) whose cosine exceeds the cap; a row without any gets its best filter."""
    dimensions = rows.shape[1]
    first, second = codewords(dimensions, code)
    cut = dimensions - dimensions // 2
    a, b = rows[:, :cut] @ first.T, rows[:, cut:] @ second.T
    # In few dimensions no cosine is that large; a cap of 0.7 is then narrow enough.
    least = min(CAP / np.sqrt(dimensions), 0.7) * np.sqrt(2)
    order = np.argsort(-b, 1)
    falling = np.take_along_axis(b, order, 1)
    owner, found = [], []
    for i in range(len(rows)):
        # For each codeword of the first half, how many of the second reach the rest.
        count = np.searchsorted(-falling[i], a[i] - least, "right")
        words = np.flatnonzero(count)
        filters = np.concatenate([w * CODEWORDS + order[i, :n] for w, n in zip(words, count[words])]
                                 or [np.array([a[i].argmax() * CODEWORDS + order[i, 0]])])
        owner.append(np.full(len(filters), i))
        found.append(filters)
    return np.concatenate(owner), np.concatenate(found)


def filter_entries(vectors: DataFrame) -> DataFrame:
    """One row for each vector and each filter it falls into."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        units = batch["unit"]
        sizes = np.array([len(u.as_py()) for u in units])
        owner, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            same = unit_rows(units.take(pa.array(own)))
            for code in range(CODES):
                at, filters = exceeding_filters(same, code)
                owner.append(own[at])
                found.append(filters + code * CODEWORDS**2)
        rows = pa.array(np.concatenate(owner))
        return pa.RecordBatch.from_arrays(
            [batch["id"].take(rows), batch["group"].take(rows), pa.array(np.concatenate(found))],
            ["id", "group", "filter"])

    return map_arrow(vectors.select("id", "group", "unit"), run, "id long, `group` long, filter long")


def in_blocks(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Deal the rows of each key out so that any two meet, but at most about 2 * ``size`` at a time.

    Keys with one row are left out. A key with more than ``size`` rows is split by a hash of the ids into
    blocks, and each pair of blocks becomes a group of its own, named by the
    columns ``one`` and ``two``.
    """
    shared = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    parts = F.ceil(F.col("_n") / size).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int")
    dealt = df.join(shared, keys).withColumn("_parts", parts).withColumn("_block", block)
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("one", F.least("_block", "_other")).withColumn("two", F.greatest("_block", "_other"))
            .drop("_n", "_parts", "_other"))


def links_within(batch: pa.RecordBatch, at: np.ndarray) -> pa.RecordBatch:
    """For each group, (id, least id) of the vectors that links join within it."""
    ids = batch["id"].to_numpy()
    left, right = [], []
    for a, b in zip(at[:-1], at[1:]):
        if b - a < 2:
            continue
        rows = unit_rows(batch["unit"].slice(a, b - a))
        linked = rows @ rows.T >= MIN_COSINE
        if linked.sum() <= b - a:
            continue
        own, todo = ids[a:b], linked.sum(1) > 1
        while todo.any():
            reached = np.zeros(b - a, bool)
            fresh = reached.copy()
            fresh[todo.argmax()] = True
            while fresh.any():
                reached |= fresh
                fresh = linked[fresh].any(0) & ~reached
            members = own[reached]
            left.append(members[members != members.min()])
            right.append(np.full(len(left[-1]), members.min()))
            todo &= ~reached
    none = [np.zeros(0, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left or none)), pa.array(np.concatenate(right or none))],
                                      ["id", "other"])


def count_links(batch: pa.RecordBatch, at: np.ndarray) -> pa.RecordBatch:
    """How many rows of the other block each vector links to."""
    ids, copies, block = (batch[c].to_numpy() for c in ("id", "copies", "_block"))
    two, one = batch["two"].to_numpy(), batch["one"].to_numpy()
    counts = np.zeros(len(ids), np.int64)
    for a, b in zip(at[:-1], at[1:]):
        rows = unit_rows(batch["unit"].slice(a, b - a))
        linked = rows @ rows.T >= MIN_COSINE
        np.fill_diagonal(linked, False)
        if one[a] != two[a]:  # pairs within a block are counted in the block's own group
            linked &= block[a:b, None] != block[None, a:b]
        counts[a:b] = linked @ copies[a:b]
    return pa.RecordBatch.from_arrays([batch["id"], pa.array(counts)], ["id", "n"])


def link_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Vectors link if their labels are equal and their cosine is at least
    MIN_COSINE. Without a label, or with a vector that is null, zero or not
    finite, a row links with nothing. Rows that repeat a vector link with each
    other; rows that also repeat the id are kept as they are.
    """
    out = store(df.sparkSession, "near_vectors")
    rows = out.write(packed_vectors(df, id_col, vector_col, label_col), "rows")
    usable = rows.where("key is not null and id is not null")
    vectors = out.write(usable.groupBy("group", "key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "vectors")
    entries = in_blocks(out.write(filter_entries(vectors), "filters"), ["group", "filter"], FILTER_BLOCK)
    entries = entries.join(vectors.select("id", "unit"), "id")
    links = map_groups(entries.select("group", "filter", "one", "two", "id", "unit"),
                       ["group", "filter", "one", "two"], links_within, "id long, other long")
    joined = connected_components(links, out)
    members = joined.union(joined.select("component", "component").distinct())
    grouped = in_blocks(vectors.join(members, "id"), ["component"], COMPONENT_BLOCK)
    counts = map_groups(grouped.select("component", "one", "two", "_block", "id", "copies", "unit"),
                        ["component", "one", "two"], count_links, "id long, n long")
    counts = counts.groupBy("id").agg(F.sum("n").alias("n"))
    found = vectors.join(members, "id", "left").join(counts, "id", "left").select(
        "group", "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    alone = rows.where("key is null or id is null").select("id", F.lit(0).cast("long"), "id")
    linked = usable.select("id", "group", "key").join(found, ["group", "key"]).select("id", "n_links", "component_id")
    return linked.union(alone).toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of every embedding."""
    return link_vectors(table(spark, data_dir, "embeddings"))
