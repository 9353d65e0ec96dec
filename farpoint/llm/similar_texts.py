"""Texts with similar word shingles, by a join of grouped prefixes.

Shingles have a global order, rare ones first. Two sets as similar as asked
must share one of the first fifth of their shingles, the prefix. Documents
with the same prefix and size form one group, which is joined once. What the
join finds is expanded to the groups' members and verified on whole texts.

Only the classes of linked documents are wanted, not every link, so the join
goes in two rounds. The first compares each group with its neighbour and with
the least one under each shared shingle, which joins nearly all copies. The
second compares what shares a shingle and is still in different classes, be it
in two groups or in one. Together they lose no link between classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.llm.components import connected_components
from farpoint.llm.core import gather, map_arrow, ship_package, steps, store, table
from farpoint.llm.words import Words, mix

SHINGLE_WORDS = 5
#: Least similarity: size of the intersection as a percentage of the union's.
PERCENT = 80
#: Shingles are counted in a table of fixed size, addressed by their first bits.
#: It only sets the order, so shingles that share a place cost time, not links.
TABLE_BITS = 20
TABLE_BLOCK = 1 << 16
#: Bits of a shingle's key that hold how frequent it is.
RANK_BITS = 6
#: The ids of up to so many pairs are broadcast, 16 MB at most.
BROADCAST_PAIRS = 1_000_000
#: Bytes of text hashed at a time. A worker needs some fifty times as much memory.
HASHED_BYTES = 1 << 20
#: Bits that say, for as many classes of shingles, whether a text has an odd number.
PARITY_BITS = 2048


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' word shingles, in text order, and where each text's begin.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    words = Words(texts, lower=True)
    size = np.diff(words.first)
    count = np.where(size >= SHINGLE_WORDS, size - SHINGLE_WORDS + 1, np.minimum(size, 1))
    at = gather(words.first[:-1], count)
    end = np.repeat(words.first[1:], count)
    padded = np.append(words.hashes, np.zeros(SHINGLE_WORDS, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(at + k < end, padded[at + k], np.uint64(k))
    return mix(total), np.concatenate([[0], np.cumsum(count)])


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """How far above the ordinary each place of the count table lies, as a power of two."""
    ship_package(docs.sparkSession)

    def count(batches):
        total = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in (part for whole in batches for part in steps(whole, HASHED_BYTES)):
            total += np.bincount(shingles(batch["text"])[0] >> np.uint64(64 - TABLE_BITS), minlength=len(total))
        blocks = np.minimum(total, 65535).astype(np.uint16).reshape(-1, TABLE_BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks))), pa.array([b.tobytes() for b in blocks])],
                                         ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(TABLE_BLOCK, np.int64)
        for batch in batches:
            block = batch["block"][0].as_py()
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()])], ["block", "counts"])

    parts = docs.select("text").mapInArrow(count, "block long, counts binary")
    rows = parts.groupBy("block").applyInArrow(add, "block long, counts binary").collect()  # always the same size
    total = np.zeros((1 << TABLE_BITS) // TABLE_BLOCK * TABLE_BLOCK, np.int64).reshape(-1, TABLE_BLOCK)
    for row in rows:
        total[row["block"]] = np.frombuffer(row["counts"], np.int64)
    usual = np.median(total)
    above = np.maximum(total.ravel() - usual - 3 * np.sqrt(usual), 0)
    return np.minimum(np.log2(1 + above), (1 << RANK_BITS) - 1).astype(np.uint8)


def prefixes(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """id, n (shingles), whole (hash of the set), parity, prefix and its hash, for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, at = shingles(batch["text"])
        rank = shared.value[hashes >> np.uint64(64 - TABLE_BITS)].astype(np.uint64)
        keys = rank << np.uint64(64 - RANK_BITS) | hashes >> np.uint64(RANK_BITS)
        size, found, whole, first, parity = [], [], [], [], []
        for a, b in zip(at[:-1], at[1:]):
            own = np.sort(keys[a:b])
            own = own[np.append(True, own[1:] != own[:-1])] if len(own) else own
            n = len(own)
            mixed = mix(own)
            kept = n - (PERCENT * n + 99) // 100 + 1 if n else 0
            size.append(n)
            found.append(own[:kept])
            odd = np.bincount((own % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
            parity.append(np.packbits(odd.astype(bool)).tobytes())
            first.append(int(mixed[:kept].sum(dtype=np.uint64)))
            whole.append(np.array([mixed.sum(dtype=np.uint64), mix(mixed + np.uint64(1)).sum(dtype=np.uint64)]).tobytes())
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        flat = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(size, pa.int64()), pa.array(whole, pa.binary()),
             pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(parity, pa.binary()),
             pa.ListArray.from_arrays(ends, flat)],
            ["id", "n", "whole", "first", "parity", "prefix"])

    return map_arrow(docs, run, "id long, n long, whole binary, first long, parity binary, prefix array<long>",
                     HASHED_BYTES)


def plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that may be similar enough, judged by their parities.

    Sets differ in at least as many shingles as their parities do in bits, so
    no similar pair is lost, and most others never need their texts.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1)
                    for c in ("parity_a", "parity_b"))
        both = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
        common = (both - np.bitwise_count(one ^ two).sum(1, dtype=np.int64)) // 2
        return batch.select(["a", "b"]).filter(pa.array(100 * common >= PERCENT * (both - common)))

    left, right = (sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("parity").alias(f"parity_{c}"))
                   for c in "ab")
    return map_arrow(pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "parity_a", "parity_b"),
                     run, "a long, b long").distinct()


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose whole texts are similar enough."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        (left, at), (right, to) = shingles(batch["text_a"]), shingles(batch["text_b"])
        keep = []
        for a, b, c, d in zip(at[:-1], at[1:], to[:-1], to[1:]):
            one, two = np.unique(left[a:b]), np.unique(right[c:d])
            both = np.sort(np.concatenate([one, two]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(common > 0 and 100 * common >= PERCENT * (len(both) - common))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Only texts of the pairs are dealt out. While few enough, their ids go to the texts, not the texts to them.
    wanted = pairs.select("a").union(pairs.select("b")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    docs = docs.join(wanted.toDF("id"), "id", "left_semi")
    texts = docs.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    others = docs.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return map_arrow(pairs.join(texts, "a").join(others, "b").select("a", "b", "text_a", "text_b"), run,
                     "a long, b long", HASHED_BYTES)


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id, the least id that links lead to, of every row.

    Texts without words, or null, have no shingles and link with nothing, as
    do rows without an id. Rows that share an id share their links.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    out = store(docs.sparkSession, "similar_texts")
    sets = out.write(prefixes(named, shingle_ranks(named)), "prefixes")
    usable = sets.where("n > 0 and id is not null")

    # Equal sets are one node, named by its least id; nodes with equal prefixes and sizes are one group.
    nodes = out.write(usable.groupBy("n", "first", "whole").agg(F.min("id").alias("node"))
                      .withColumn("group", F.min("node").over(Window.partitionBy("n", "first")))
                      .withColumn("several", F.count("*").over(Window.partitionBy("n", "first")) > 1), "nodes")
    groups = nodes.select("n", "first", "group", "several").distinct()
    head = F.col("id") == F.col("group")
    # The ids that do not stand alone for a group of one. They are few, so the long prefixes need no shuffle to meet them.
    special = out.write(usable.select("id", "n", "first").join(groups, ["n", "first"]).groupBy("id").agg(
        F.max(head).alias("head"), F.max(head & F.col("several")).alias("several")).where("several or not head"), "special")
    entries = usable.join(special, "id", "left").where("head is null or head").select(
        "id", "n", F.coalesce("several", F.lit(False)).alias("several"), F.posexplode("prefix").alias("place", "shingle"))
    # Nodes of one group meet at its first shingle, which stays even if no other group has it. Different sets of
    # equal size have at most all but one shingle in common, so small ones are never similar.
    within = f"several and place = 0 and 100 * (n - 1) >= {PERCENT} * (n + 1)"
    under = Window.partitionBy("shingle").orderBy("n", "id")
    around = under.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct("id", "n", "place")
    shared = out.write(
        entries.select("shingle", "id", "n", "place", "several", F.lag(one).over(under).alias("before"),
                       F.lead("id").over(under).alias("after"), F.min(one).over(around).alias("least"))
        .where(f"before is not null or after is not null or {within}").drop("after", "several"), "shared")

    def close(a: str, b: str) -> str:
        """Whether sets that first meet at this shingle can still be similar enough.

        At most what follows in both can be common as well. A similar pair
        passes at its first common shingle, so it may fail at later ones.
        """
        common = f"least({a}n - {a}place, {b}n - {b}place)"
        return f"100 * {common} >= {PERCENT} * ({a}n + {b}n - {common})"

    near = (shared.where(close("", "before.")).select("before.id", "id")
            .union(shared.where(close("", "least.")).select("least.id", "id"))
            .union(nodes.select("group", "node")).toDF("a", "b").where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    near = out.write(near, "near")
    links = out.write(verified(out.write(plausible(near, usable), "near_plausible"), named), "near_links")
    joined = connected_components(links, out, "near")

    # What still lies in different classes under a shingle: expand the groups to their nodes and compare.
    member = (nodes.select(F.col("group").alias("id"), "node").join(joined.toDF("node", "class"), "node", "left")
              .withColumn("class", F.coalesce("class", "node")))
    spread = shared.select("shingle", "id", "n", "place").join(member, "id")
    mixed = spread.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    spread = out.write(spread.join(mixed.select("shingle"), "shingle").select("shingle", "node", "n", "place", "class"), "mixed")
    one, two = spread.alias("one"), spread.alias("two")
    rest = (one.join(two, F.expr("one.shingle = two.shingle and one.class < two.class and " + close("one.", "two.")))
            .select(F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b")).distinct()
            .join(near, ["a", "b"], "left_anti"))
    more = out.write(verified(out.write(plausible(rest, usable), "rest_plausible"), named), "more_links")
    joined = connected_components(joined.toDF("a", "b").union(more), out, "all").toDF("node", "component")

    classes = nodes.join(joined, "node", "left").select(
        "n", "first", "whole", F.coalesce("component", "node").alias("component"))
    linked = usable.join(classes, ["n", "first", "whole"]).select("id", "n", "component")
    alone = sets.where("n = 0 or id is null").select("id", "n", "id")
    return linked.union(alone).toDF("doc_id", "n_shingles", "component_id")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of similar ones, the one with the least id.

    Repeated rows leave one. Documents without words or without an id all stay.
    """
    found = similar_texts(docs, id_col, text_col)
    gone = found.where("component_id <> doc_id").select(F.col("doc_id").alias(id_col)).distinct()
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    left = docs.join(gone, id_col, "left_anti")
    once = left.join(repeated, id_col, "left_anti")
    return once.union(left.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col]))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return similar_texts(table(spark, data_dir, "documents"))
