"""A manifest of a dataset: one digest for each record, group and table.

The records of a group are the leaves of a hash tree, and the groups' roots
are the leaves of one more tree, whose root stands for the whole table. All
nodes of a level get their siblings by one self-join on computed positions;
the first node of each run of siblings then makes their parent. A record's
proof, the siblings on its way to the root, shows with a few hundred bytes
whether a copy of the record belongs to the dataset.

Digests are SHA-256. They are stored as 32 bytes and enter further digests as
lowercase hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.operators.numbering import number_rows
from farpoint.workspace import ArtifactStore

#: Children of a node.
ARITY = 8

_NO_STEPS = "array<struct<before:binary,after:binary>>"


def digest_of(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def record_digest(columns: list[str], replaced: dict[str, str] | None = None) -> Column:
    """The digest of a record's ``columns``, each read from the column that ``replaced`` names for it, if any.

    A value counts with its length in front, and a null as ``-``, so no two
    records give the same text.
    """
    def encoded(column: str) -> Column:
        text = F.col((replaced or {}).get(column, column)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest_of(F.concat(*map(encoded, columns)))


def run_positions(place: Column, arity: int) -> Column:
    """A node's own position and those of its siblings."""
    if arity == 2:
        return F.array(place, place.bitwiseXOR(F.lit(1)))
    slot = place % arity
    return F.transform(F.sequence(F.lit(0), F.lit(arity - 1)), lambda shift: place - slot + (slot + shift) % arity)


def _joined(run: Column, chosen: Callable[[Column], Column]) -> Column:
    return F.aggregate(F.filter(run, chosen), F.lit("").cast("binary"), lambda done, node: F.concat(done, node["digest"]))


def siblings_of(nodes: DataFrame, carried: tuple[str, ...], arity: int) -> DataFrame:
    """``nodes`` with the digests ``before`` and ``after`` them in their run; trees of one node have none.

    ``nodes`` has tree, place, total (nodes of its tree at this level) and
    digest, and the ``carried`` columns, which are kept.
    """
    nodes = nodes.where(F.col("total") > 1)
    own = F.col("sibling") == F.col("place")
    asked = nodes.select("tree", "place", "total", *carried, F.explode(run_positions(F.col("place"), arity)).alias(
        "sibling")).select("tree", "place", "total", "sibling", *(F.when(own, F.col(c)).alias(c) for c in carried))
    found = nodes.select("tree", F.col("place").alias("sibling"), "digest")
    runs = asked.join(found, ["tree", "sibling"]).groupBy("tree", "place", "total").agg(
        F.array_sort(F.collect_list(F.struct("sibling", "digest"))).alias("run"),
        *(F.first(c, ignorenulls=True).alias(c) for c in carried))
    place = F.col("place")
    return runs.select(
        "tree", "place", "total", *carried, _joined(F.col("run"), lambda n: n["sibling"] == place).alias("digest"),
        _joined(F.col("run"), lambda n: n["sibling"] < place).alias("before"),
        _joined(F.col("run"), lambda n: n["sibling"] > place).alias("after"))


@dataclass
class Forest:
    """Hash trees that were grown together."""

    leaves: DataFrame  # tree, place, total, digest and the carried columns
    carried: tuple[str, ...]
    levels: list[DataFrame]  # the nodes of each level with siblings, from the leaves up
    roots: DataFrame  # tree, height, digest

    def proofs(self, above: DataFrame, arity: int) -> DataFrame:
        """Each leaf with ``path``, the steps from it to the root of all, and ``root``, that of its tree.

        ``above`` has tree, height, root and the path that goes on from each tree's root.
        """
        step = F.array(F.struct("before", "after"))
        known = None
        for level in range(len(self.levels), 0, -1):
            tops = above.where(F.col("height") == level).select("tree", F.lit(0).cast("long").alias("parent"), "root", "path")
            parents = tops if known is None else tops.unionByName(
                known.select("tree", F.col("place").alias("parent"), "root", "path"))
            kept = self.carried if level == 1 else ()
            known = (self.levels[level - 1].withColumn("parent", F.floor(F.col("place") / arity))
                     .join(parents, ["tree", "parent"])
                     .select("tree", "place", *kept, "digest", "root", F.concat(step, "path").alias("path")))
        alone = self.leaves.where(F.col("total") == 1).join(above.select("tree", "root", "path"), "tree").select(
            "tree", "place", *self.carried, "digest", "root", "path")
        return alone if known is None else known.unionByName(alone)


def grow(leaves: DataFrame, carried: tuple[str, ...], store: ArtifactStore, name: str, arity: int) -> Forest:
    """Grow the trees of ``leaves`` (tree, place, total, digest) level by level; every level is written."""
    largest = leaves.agg(F.max("total")).first()[0] or 0
    nodes, levels = leaves, []
    lone = F.col("total") == 1
    roots = nodes.where(lone).select("tree", F.lit(0).alias("height"), "digest")
    while largest > 1:
        level = store.write(siblings_of(nodes, () if levels else carried, arity), f"{name}_{len(levels)}")
        levels.append(level)
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("total") / arity).alias("total"),
            digest_of(as_hex(F.concat("digest", "after"))).alias("digest"))
        roots = roots.unionByName(nodes.where(lone).select("tree", F.lit(len(levels)).alias("height"), "digest"))
        largest = -(-largest // arity)
    return Forest(leaves, carried, levels, store.write(roots, f"{name}_roots"))


def fold(digest: Column, path: Column) -> Column:
    """The root that a record's digest leads to along its path."""
    return F.aggregate(path, digest, lambda done, step: digest_of(as_hex(F.concat(step["before"], done, step["after"]))))


def verify_copies(docs: DataFrame, columns: list[str], received: dict[str, str], group_col: str = "lang",
                  id_col: str = "doc_id", arity: int = ARITY) -> DataFrame:
    """Make the manifest of ``docs`` and check a received copy of every record against it.

    A record is made of ``columns``. ``received`` names, for each column of
    which a copy arrived, the column that holds the copy; the others are taken
    as they are. Returns id, leaf, subroot (of the record's group), root (of
    the table), proof (all digests of the record's path, joined), folded_root
    (what the copy leads to along that path) and verified.

    Groups come in the order of their values, a null group first, and records
    in that of their ids; those with equal ids follow their digests, so the
    order of rows in ``docs`` changes nothing. Every row counts, repeated ones
    too. An empty table gives no rows.
    """
    store = ArtifactStore(docs.sparkSession, "merkle")
    digests = store.write(docs.select(
        # A null group sorts before all others, which start with a sign.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), record_digest(columns).alias("digest"),
        record_digest(columns, received).alias("copy")), "records")
    trees = grow(number_rows(digests, ["id", "digest"], store, "ordered", ("tree",)), ("id", "copy"), store, "nodes", arity)
    groups = number_rows(trees.roots.withColumnRenamed("tree", "group"), ["group"], store, "groups").withColumn(
        "tree", F.lit(""))
    top = grow(groups, ("group", "height"), store, "top", arity)
    whole = top.roots.select("tree", "height", F.col("digest").alias("root"), F.array().cast(_NO_STEPS).alias("path"))
    above = top.proofs(whole, arity).select(
        F.col("group").alias("tree"), "height", F.struct(F.col("digest").alias("group"), F.col("root").alias("all")).alias("root"),
        "path")
    above = store.write(above, "above")
    path = F.col("path")
    proof = F.array_join(F.transform(path, lambda step: as_hex(F.concat(step["before"], step["after"]))), "")
    return trees.proofs(above, arity).select(
        "id", as_hex(F.col("digest")).alias("leaf"), as_hex(F.col("root.group")).alias("subroot"),
        as_hex(F.col("root.all")).alias("root"), proof.alias("proof"),
        as_hex(fold(F.col("copy"), path)).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
