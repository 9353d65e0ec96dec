"""The jobs over whole tables against public libraries and brute force."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farpoint.llm import byte_bpe, near_vectors, packing, quality, similar_texts, token_files


@pytest.fixture(scope="module")
def texts(spark, tiny):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}


@cache
def tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def ids_of(path: str, text: str) -> list[int]:
    return tokenizer(path).encode(text, add_special_tokens=False).ids


def crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def classes(members, linked) -> dict:
    """The least member that links lead to, by following them one after the other."""
    least = {m: m for m in members}
    for a in members:
        for b in members:
            if a < b and linked(a, b):
                low, high = sorted((least[a], least[b]))
                least = {m: low if c == high else c for m, c in least.items()}
    return least


def test_token_files(spark, tiny, texts, tokenizers_dir):
    path, start, want = os.path.join(tokenizers_dir, "word_bpe_49k.json"), 0, []
    for doc_id in sorted(texts):
        ids = [*ids_of(path, texts[doc_id]), 1]
        want.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_file_digests(spark, tiny).collect())) == want


def test_packed_documents(spark, tiny, texts, tokenizers_dir):
    path, sequences = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), defaultdict(list)
    ids = {doc_id: [*ids_of(path, text), 0] for doc_id, text in texts.items()}
    done = defaultdict(int)
    for r in packing.packed_documents(spark, tiny).orderBy("doc_id", "piece").collect():
        assert r.start == done[r.doc_id] and r.ids_crc32 == crc32(ids[r.doc_id][r.start:r.start + r.length])
        done[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert done == {doc_id: len(own) for doc_id, own in ids.items()}
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_byte_bpe_digests(spark, tiny, texts, tokenizers_dir):
    import tiktoken

    ranks = byte_bpe.load_ranks(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")).ids
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
    want = []
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text)
        want.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, byte_bpe.bpe_round_trip(spark, tiny).collect())) == sorted(want)


def test_similar_documents(spark, tiny, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    least = classes(list(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = {tuple(r)[:3] for r in similar_texts.document_components(spark, tiny).collect()}
    assert found == {(doc_id, len(own), least[doc_id]) for doc_id, own in sets.items()}


def test_near_vectors(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/embeddings.parquet").toPandas()
    vectors = np.array([v if v is not None else [0.0] for v in rows.iloc[:, 1]], dtype=float)
    labels = rows["label"].to_numpy()
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(spark, tiny).collect()}
    assert len(found) == len(rows)
    assert [found[v].n_links for v in rows["vec_id"]] == links.sum(axis=1).tolist()


def test_quality_is_a_vote_of_the_nearest_labelled_documents(spark, tiny):
    docs, labels = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit_quality(docs, labels)
    texts = [r.text for r in docs.limit(20).collect()]
    own = model.latent(quality.term_matrix(pa.array(texts)))
    for vector, score in zip(own, model.score(pa.array(texts))):
        votes = sorted(((float(v @ vector), label) for v, label in zip(model.vectors, model.labels)), reverse=True)
        weights = [(max(cosine, 0) ** quality.SHARPNESS, label) for cosine, label in votes[:quality.NEIGHBOURS]]
        assert score == pytest.approx(sum(w * label for w, label in weights) / sum(w for w, _ in weights), abs=1e-3)


def test_quality_learns_from_labelled_documents_that_are_there(spark, tiny):
    """Labels made for a corpus a hundred times as large leave as much to learn from."""
    docs, labels = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels"))
    others = spark.range(10**6, 10**6 + 20_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    model = quality.fit_quality(docs, labels.select("doc_id", "quality").union(others), sample=40)
    assert len(model.labels) == 40 and set(model.labels) == {0, 1}
