"""The manifest against hash trees built one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from farpoint.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record(row, columns) -> str:
    return sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in columns))


def tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Its root, and for each leaf the digests before and after it on every level."""
    paths, spots, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, spot in zip(paths, spots):
            run = spot - spot % arity
            path.append(("".join(nodes[run:spot]), "".join(nodes[spot + 1:run + arity])))
        nodes = [sha("".join(nodes[i:i + arity])) for i in range(0, len(nodes), arity)]
        spots = [spot // arity for spot in spots]
    return nodes[0], paths


def expected(rows, arity: int) -> list[tuple]:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"], record(r, COLUMNS), r))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in order:
        groups[g].sort(key=lambda member: (member[0], member[1] or 0, member[2]))
    trees = [tree([member[2] for member in groups[g]], arity) for g in order]
    root, above = tree([t[0] for t in trees], arity)
    made = []
    for g, (subroot, paths), rest in zip(order, trees, above):
        for (_, doc_id, leaf, row), path in zip(groups[g], paths):
            folded = record({**row.asDict(), "text": row["received"]}, COLUMNS)
            for before, after in path + rest:
                folded = sha(before + folded + after)
            proof = "".join(before + after for before, after in path + rest)
            made.append((str(doc_id), leaf, subroot, root, proof, folded, folded == root))
    return sorted(made)


def with_copies(docs):
    return docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))


@pytest.mark.parametrize("arity", [2, 8])
def test_every_digest_and_proof_equals_a_tree_built_by_hand(spark, arity):
    # Groups of one, three, eight, nine and 20 records, one without a name, one with an empty one, and repeated rows.
    sizes = {None: 9, "": 1, "de": 8, "en": 20, "é": 3}
    rows = [(i, lang, f"Text {i} of {lang}") for lang, size in sizes.items() for i in range(size)]
    rows += [(5, "en", "Text 5 of en"), (5, "en", "Another text"), (None, "en", None), (7, None, "")]
    docs = with_copies(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    found = merkle.verify_copies(docs, COLUMNS, {"text": "received"}, arity=arity).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == expected(docs.collect(), arity)
    assert {r.verified for r in found} == {True, False}


def test_row_order_and_other_columns_change_nothing(spark, odd_docs):
    docs = with_copies(odd_docs).withColumns({"tree": F.lit(1), "place": F.lit("x"), "digest": F.lit(None)})
    one = merkle.verify_copies(docs, COLUMNS, {"text": "received"})
    two = merkle.verify_copies(docs.orderBy(F.desc("text")).repartition(5), COLUMNS, {"text": "received"})
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))


def test_one_record_and_no_record(spark):
    schema = "doc_id long, lang string, text string, received string"
    (row,) = merkle.verify_copies(spark.createDataFrame([(1, "en", "a", "a")], schema), COLUMNS, {"text": "received"}).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == "" and row.verified
    assert merkle.verify_copies(spark.createDataFrame([], schema), COLUMNS, {"text": "received"}).collect() == []
