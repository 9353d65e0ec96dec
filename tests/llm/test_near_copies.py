"""Near copies of texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from farpoint.llm import near_vectors, similar_texts
from farpoint.llm.components import connected_components
from farpoint.llm.core import store


def components(ids, linked):
    """The least id that links lead to, for each id."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), store(spark, "test")).collect()
    assert dict(map(tuple, rows)) == {**{i: 1 for i in range(2, 61)}, **{i: 100 for i in range(101, 130)}}


def test_similar_texts_equal_all_pairs(spark):
    chance = random.Random(3)
    words = [f"word{k}" for k in range(400)]
    shared = chance.choices(words, k=60)
    texts = ["", None, "one", "One", "two words", "a b c d e"]
    for _ in range(12):  # families of copies with growing changes, and a passage that many share
        base = chance.choices(words, k=chance.randrange(8, 150)) + shared[:chance.randrange(60)]
        for changes in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    sets = {}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i * 3] = {tuple(own[k:k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    rows = similar_texts.similar_texts(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), expected[i]) for i in sets}
    kept = similar_texts.drop_similar(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if expected[i] == i)


def test_texts_with_one_prefix_are_compared_with_each_other(spark, monkeypatch):
    # As in a large table, where a few copies don't make a shingle frequent.
    monkeypatch.setattr(similar_texts, "shingle_ranks",
                        lambda docs: np.zeros(1 << similar_texts.TABLE_BITS, np.uint8))
    rows = []
    for k in range(0, 900, 3):  # the least id is similar to neither of the others, which are similar
        words = [f"w{k}x{i}" for i in range(17)]
        rows += [(k, " ".join([*words[:8], "middle", *words[9:]])), (k + 1, " ".join(words)),
                 (k + 2, " ".join([*words[:-1], "last"]))]
    found = similar_texts.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - (i % 3 == 2) for i, _ in rows}


def test_odd_documents_stay_once(spark, odd_docs):
    assert similar_texts.similar_texts(odd_docs).count() == odd_docs.count()
    kept = [r.doc_id for r in similar_texts.drop_similar(odd_docs).collect()]
    assert None in kept and 12 not in kept and kept.count(3) == 1
    assert similar_texts.similar_texts(odd_docs.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    chance = np.random.default_rng(5)
    base = chance.standard_normal((40, 32))
    vectors = np.concatenate([base, *(base[:k] + 0.15 * chance.standard_normal((k, 32)) for k in (20, 12, 6)),
                              base[:5]]).astype(np.float32)
    labels = [i % 40 % 3 for i in range(len(vectors))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] + [1.0] * 31, 1), (903, rows[0][1], None),
           (904, [None] + [1.0] * 31, 1), (905, [1.0, 2.0], 1), (None, rows[0][1], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    expected = components(range(len(rows)), [(int(a), int(b)) for a, b in np.argwhere(near) if a < b])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.link_vectors(df).collect()}
    assert len(found) == len(rows) + len(odd)
    for i in range(len(rows)):
        assert found[i] == (near[i].sum() - 1, expected[i], expected[i] == i)
    assert all(found[r[0]] == (0, r[0], True) for r in odd)


def test_stages_without_anything_to_learn_from(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tiny).count() == 0
    unnamed = docs.limit(20).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unnamed, tiny).count() == 20
    unlabelled = docs.limit(20).withColumn("doc_id", -1 - F.col("doc_id"))
    assert corpus_pipeline.keep_good_quality(spark, unlabelled, tiny).count() == 20


def test_pipeline_keeps_the_documents_columns(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 0.6 * before < docs.count() < before
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.select("doc_id").distinct().count() == docs.count()
