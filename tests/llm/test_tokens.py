"""Token ids, files, counts and packing against the public libraries and brute force."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farpoint.llm import byte_bpe, packing, token_files, word_pieces


def library(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_bpe_equals_the_library_and_decodes_back(spark, odd_docs, tokenizers_dir):
    import tiktoken

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks=byte_bpe.load_ranks(path).ids)
    texts = odd_docs.select("doc_id", "text").collect()
    rows = byte_bpe.decode(byte_bpe.encode(odd_docs, path), path).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in rows) == sorted(
        (str(r.doc_id), expected.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in texts)


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abcdeth '.,\n\té世1", max_size=200))
def test_both_merge_kernels_agree_with_the_library(text):
    import tiktoken

    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks.ids, special_tokens={})
    piece = text.encode()
    if len(piece) > 1 and piece not in ranks.ids:
        ids = whole.encode_ordinary(text)
        assert np.frombuffer(ranks.merge_long(piece), "<u4").tolist() == ids
        width = 1 << (len(piece) - 1).bit_length()
        assert np.frombuffer(ranks.merge_many([piece], max(width, 8))[0], "<u4").tolist() == ids


def test_token_files_hold_the_ids_in_order(spark, odd_docs, tokenizers_dir, scratch):
    path, encode = os.path.join(tokenizers_dir, "word_bpe_49k.json"), library(
        os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    token_files.write_token_files(odd_docs, f"{scratch}/tokens", path)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids) and len(ids) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    start = 0
    for r in rows:
        assert (r.start, r.tokens, r.n_tokens) == (start, encode(texts[r.doc_id]) + [1], len(r.tokens))
        start += r.n_tokens


def test_word_pieces_are_the_greedy_ones(spark, odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    vocabulary = byte_bpe.load_ranks(path).ids
    longest = max(map(len, vocabulary))
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in word_pieces.count_pieces(odd_docs, path).collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (texts[r.doc_id] or "").encode())
        pieces = 0
        for word in words:
            rest = b" " + word
            while rest:
                size = next(k for k in range(min(len(rest), longest), 0, -1) if rest[:k] in vocabulary)
                rest, pieces = rest[size:], pieces + 1
        assert (r.n_words, r.n_pieces) == (len(words), pieces)


def check_sequences(rows, most):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= most
    return len(sequences)


def test_packed_pieces_fill_sequences_without_gaps(spark, odd_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    encode, texts = library(path), {r.doc_id: r.text for r in odd_docs.collect()}
    rows = packing.pack(packing.token_pieces(odd_docs, path)).collect()
    for r in rows:
        ids = encode(texts[r.doc_id]) + [0]
        assert r.ids == ids[r.start:r.start + r.length]
        assert r.length == packing.SEQUENCE_LENGTH or r.piece == 0
    assert sum(r.length for r in rows) == sum(len(encode(r.text)) + 1 for r in odd_docs.collect())
    check_sequences(rows, packing.SEQUENCE_LENGTH)


@pytest.mark.parametrize("seed", range(4))
def test_plans_come_close_to_the_least_number_of_sequences(seed):
    random = np.random.default_rng(seed)
    lengths = np.minimum(random.lognormal(5, 1.2, 30000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    plan = packing.plan_sequences(counts)
    assert plan.placed == counts.tolist()
    assert plan.sequences <= 1.005 * lengths.sum() / 2048 + 1


def test_empty_tables(spark, odd_docs, tokenizers_dir, scratch):
    none, ranks = odd_docs.limit(0), os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0
    assert word_pieces.count_pieces(none, ranks).count() == 0
    assert packing.pack(packing.token_pieces(none, path)).count() == 0
    token_files.write_token_files(none, f"{scratch}/none", path)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_digests_are_those_of_the_ids(spark):
    df = spark.createDataFrame([(1, [1, 70000]), (2, [])], "doc_id long, ids array<int>")
    rows = dict(token_files.crc32_of_lists(df, "ids").collect())
    assert rows == {1: zlib.crc32(np.array([1, 70000], "<u4").tobytes()), 2: 0}
