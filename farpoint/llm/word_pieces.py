"""Count greedy word pieces in linear time, without building them.

The vocabulary is a trie. Where no edge continues a match, a node's failure
link leads to the state that remains after the longest tokens are taken off
the front, and its count says how many those are. A word therefore needs one
step per byte and per failure, whatever the lengths of its tokens. All words
of a batch take their steps together, as arrays.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.byte_bpe import load_ranks
from farpoint.llm.core import flat_bytes, map_arrow, strings, table, tokenizer_path

#: Words longer than this are followed one by one instead of all together.
LONG_WORD = 512

_BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


class PieceCounter:
    """The automaton of a vocabulary that holds every single byte.

    A word is matched as a space and its bytes, so tokens that begin with a
    space are the pieces that can start a word.
    """

    def __init__(self, tokens: list[bytes]):
        edges: list[dict[int, int]] = [{}]
        whole = {0: False}
        for token in tokens:
            node = 0
            for byte in token:
                node = edges[node].setdefault(byte, len(edges))
                if node == len(edges):
                    edges.append({})
            whole[node] = True
        link, popped, rest = [0] * len(edges), [0] * len(edges), [0] * len(edges)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in edges[parent].items():
                    below.append(node)
                    if whole.get(node):
                        popped[node] = 1
                    else:  # parent is not the root: single bytes are tokens
                        state, count = link[parent], popped[parent]
                        while byte not in edges[state]:
                            count, state = count + popped[state], link[state]
                        link[node], popped[node] = edges[state][byte], count
                    rest[node] = popped[node] + rest[link[node]]
            level = below
        self.link, self.popped, self.rest = (np.array(v, np.int32) for v in (link, popped, rest))
        # Only nodes with edges have a row; all others share the empty row 0.
        self.row = np.zeros(len(edges), np.int32)
        inner = [i for i, out in enumerate(edges) if out]
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.full((len(inner) + 1, 256), -1, np.int32)
        for i in inner:
            self.next[self.row[i], list(edges[i])] = list(edges[i].values())
        self.start = edges[0][32]

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of pieces of each word in ``data``."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state, pieces = np.full(len(order), self.start, np.int32), np.zeros(len(order), np.int64)
        long = int(np.searchsorted(-lengths, -LONG_WORD))
        for i in range(long):
            state[i], pieces[i] = self._follow(data[starts[i]:starts[i] + lengths[i]].tobytes())
        for step in range(int(lengths[long]) if long < len(order) else 0):
            live = slice(long, int(np.searchsorted(-lengths, -step)))
            byte, now = data[starts[live] + step], state[live]
            to = self.next[self.row[now], byte]
            stuck = np.flatnonzero(to < 0)
            while len(stuck):
                pieces[long + stuck] += self.popped[now[stuck]]
                now[stuck] = self.link[now[stuck]]
                to[stuck] = self.next[self.row[now[stuck]], byte[stuck]]
                stuck = stuck[to[stuck] < 0]
            state[live] = to
        out = np.empty(len(order), np.int64)
        out[order] = pieces + self.rest[state]
        return out

    def _follow(self, word: bytes) -> tuple[int, int]:
        """The state and the pieces passed after one word."""
        state, pieces = self.start, 0
        for byte in word:
            while (to := self.next[self.row[state], byte]) < 0:
                pieces, state = pieces + int(self.popped[state]), self.link[state]
            state = to
        return state, pieces


@lru_cache(maxsize=2)
def piece_counter(ranks_file: str) -> PieceCounter:
    return PieceCounter(list(load_ranks(ranks_file).ids))


def count_pieces(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words and n_pieces of every whole text.

    Words are separated by ASCII white space; each is split from the left into
    the longest pieces of the vocabulary. Null and empty texts have neither
    words nor pieces. Repeated rows are all counted; other columns are ignored.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, at = flat_bytes(strings(batch["text"]))
        inside = ~_BLANK[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True  # a text's end also ends its last word
        starts = np.flatnonzero(inside & np.append(True, ~inside[:-1] | edge[1:-1])[:len(data)])
        ends = np.flatnonzero(inside & (np.append(~inside[1:], True)[:len(data)] | edge[1:])) + 1
        pieces = piece_counter(ranks_file).count(data, starts, ends - starts)
        first = np.searchsorted(starts, at)
        total = np.concatenate([[0], np.cumsum(pieces)])[first]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first)), pa.array(np.diff(total))],
                                          ["doc_id", "n_words", "n_pieces"])

    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run,
                     "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece counts of every document."""
    return count_pieces(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
