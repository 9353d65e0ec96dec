"""Byte-level BPE encoding and decoding from a table of ranks.

A segment tree over the byte positions of a piece holds, for each span, the
lowest rank of a mergeable pair and the leftmost position that has it. The
root names the next merge. A merge changes two live neighbours' pairs and
removes one, so it takes three leaf updates of logarithmic cost.

Short pieces, nearly all of a text, are merged many at a time: row i of an
array is the tree of piece i. Longer ones get a tree each.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.core import SegmentEncoder, map_arrow, table, tokenizer_path

#: How the vocabulary's tokenizer splits a text; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Widths of the trees that are merged many at a time.
WIDTHS = (8, 16, 32, 64)
NONE = np.int32(2**31 - 1)


class Ranks:
    """A vocabulary of byte strings: token by id, and the merge of two tokens."""

    def __init__(self, token_ids: dict[bytes, int]):
        self.ids = token_ids
        self.tokens = {i: t for t, i in token_ids.items()}
        self.of_byte = np.array([token_ids[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((token_ids[t[:k]] << 32 | token_ids[t[k:]], i) for t, i in token_ids.items()
                       for k in range(1, len(t)) if t[:k] in token_ids and t[k:] in token_ids)
        self.keys = np.array([k for k, _ in pairs] + [2**63 - 1], np.int64)
        self.merged = np.array([i for _, i in pairs] + [NONE], np.int32)
        self.by_key = dict(pairs)

    @classmethod
    def from_file(cls, path: str) -> Ranks:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)})

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or NONE."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], NONE)

    def merge_many(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        # One more column stands for the end: no token, no neighbour.
        ids = np.full((n, width + 2), -1, np.int64)
        ids[:, :width] = np.where(np.arange(width) < size[:, None], self.of_byte[data], -1)
        after = np.tile(np.minimum(np.arange(1, width + 3), width), (n, 1))
        after[np.arange(n), size - 1] = width
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int32)

        def key(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = self.pair(left, right)
            return np.where((left < 0) | (right < 0) | (rank == NONE), NONE, rank * width + at)

        tree[:, width:] = key(ids[:, :width], ids[:, 1:width + 1], np.arange(width))
        for level in range(width.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a:2 * a] = np.minimum(tree[:, 2 * a:4 * a:2], tree[:, 2 * a + 1:4 * a:2])
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            low = tree[rows, 1]
            at, rank = low % width, low // width
            gone = after[rows, at]
            then = after[rows, gone]
            prior = before[rows, at]
            ids[rows, at] = rank
            ids[rows, gone] = -1
            after[rows, at] = then
            before[rows, then] = at
            first = prior >= 0
            leaves = np.stack([gone, at, np.where(first, prior, at)])
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = key(rank, ids[rows, then], at)
            before_rows, prior = rows[first], prior[first]
            tree[before_rows, width + prior] = key(ids[before_rows, prior], rank[first], prior)
            nodes = (leaves + width) >> 1
            while nodes[0, 0]:
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
                nodes >>= 1
            rows = rows[tree[rows, 1] != NONE]
        live = ids[:, :width] >= 0
        flat = ids[:, :width][live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one piece of any length."""
        n, width = len(piece), 1 << (len(piece) - 1).bit_length()
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n))
        none, merges = (int(NONE), 0), self.by_key
        ranks = self.pair(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        tree = [none] * width + [(r, i) if r != none[0] else none for i, r in enumerate(ranks)]
        tree += [none] * (2 * width - len(tree))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: tuple[int, int]) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low

        def pair(left: int, right: int) -> tuple[int, int]:
            rank = merges.get(ids[left] << 32 | ids[right]) if right < n else None
            return none if rank is None else (rank, left)

        while tree[1] != none:
            rank, at = tree[1]
            gone = after[at]
            then, prior = after[gone], before[at]
            ids[at], ids[gone], after[at] = rank, -1, then
            if then < n:
                before[then] = at
            put(gone, none)
            put(at, pair(at, then))
            if prior >= 0:
                put(prior, pair(prior, at))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit bytes."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {w: [] for w in WIDTHS}
        for i, piece in enumerate(pieces):
            if piece in self.ids:  # a whole piece needs no merges to be a token
                out[i] = self.ids[piece].to_bytes(4, "little")
            elif len(piece) > WIDTHS[-1]:
                out[i] = self.merge_long(piece)
            elif piece:
                by_width[next(w for w in WIDTHS if len(piece) <= w)].append(i)
        for width, members in by_width.items():
            for lo in range(0, len(members), 16384):
                part = members[lo:lo + 16384]
                for i, ids in zip(part, self.merge_many([pieces[j] for j in part], width)):
                    out[i] = ids
        return out


@lru_cache(maxsize=2)
def load_ranks(path: str) -> Ranks:
    return Ranks.from_file(path)


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> SegmentEncoder:
    """An encoder for the rank file at ``path``, kept by the worker process."""
    import regex

    ranks, split = load_ranks(path), regex.compile(SPLIT_PATTERN)

    def encode_new(segments: list[str]) -> list[bytes]:
        pieces = [split.findall(s) for s in segments]
        ids = iter(ranks.merge([p.encode() for found in pieces for p in found]))
        return [next(ids) if len(found) == 1 else b"".join(next(ids) for _ in found) for found in pieces]

    return SegmentEncoder(encode_new)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids (array of int) of every whole text.

    A null or empty text has no ids. Strings of special tokens are ordinary
    text. Repeated rows are all encoded, and other columns are ignored.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, at = rank_encoder(ranks_file)(batch["text"])
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view(np.int32)))],
            ["doc_id", "ids"])

    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run,
                     "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for, to doc_id and ids.

    A null list decodes to no bytes; an id outside the vocabulary is an error.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, lists = load_ranks(ranks_file).tokens, batch["ids"]
        at, ids = lists.offsets.to_pylist(), lists.values.to_numpy()
        texts = [b"".join(map(tokens.__getitem__, ids[a:b].tolist())) for a, b in zip(at[:-1], at[1:])]
        return pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(texts, pa.binary())],
                                          ["doc_id", "ids", "decoded"])

    return map_arrow(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, decoded binary")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks_file = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = decode(encode(table(spark, data_dir, "documents"), ranks_file), ranks_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
