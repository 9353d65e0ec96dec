"""Pack tokenised documents into sequences of fixed length.

Pieces are packed by length, not one by one. Patterns of up to three lengths
that fill a sequence exactly are enumerated, non-negative least squares finds
how often to repeat each so that together they use up the histogram of
lengths, and the counts are rounded down. The lengths left over are packed by
best fit, longest first. Only the histogram, which has as many entries as a
sequence has tokens, and the plan made from it pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.llm.core import map_arrow, store, table, tokenizer_path
from farpoint.llm.library_tokens import ENCODED_BYTES, library_encoder
from farpoint.llm.token_files import crc32_of_lists

SEQUENCE_LENGTH = 2048
#: The id appended to each document.
END_ID = 0
#: Patterns kept for each length; more of them leave more counts below one.
PATTERNS_PER_LENGTH = 8
SOLVER_STEPS = 400


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_LENGTH, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, piece, start, length and ids of each document's pieces.

    An end id follows each document; a null text counts as empty and holds
    only that. Documents of more than ``most`` ids are cut into pieces of that
    length, of which the first may be shorter. Repeated rows are all kept.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, at = library_encoder(tokenizer_file)(batch["text"])
        ids = np.insert(ids, at[1:], end_id)
        at = at + np.arange(len(at))
        size = np.diff(at)
        count = -(-size // most)
        first = size - (count - 1) * most
        doc = np.repeat(np.arange(len(size)), count)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        start = np.where(piece > 0, first[doc] + (piece - 1) * most, 0)
        cuts = np.append(at[doc] + start, at[-1])
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
             pa.array(np.diff(cuts)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                                               pa.array(ids.view(np.int32)))],
            ["doc_id", "piece", "start", "length", "ids"])

    return map_arrow(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), run,
                     "doc_id long, piece int, start long, length long, ids array<int>", ENCODED_BYTES)


def exact_patterns(counts: np.ndarray, per_length: int = PATTERNS_PER_LENGTH) -> np.ndarray:
    """Rows of three lengths, descending and zero-filled, that add up to a whole sequence.

    ``counts[l]`` is the number of pieces of length l. Of the patterns that
    begin with a length, those whose rarest member is most frequent are kept.
    """
    whole = len(counts) - 1
    rows = []
    for a in np.flatnonzero(counts):
        if a == 0:
            continue
        b = np.arange((whole - a + 1) // 2, min(a, whole - a) + 1)
        c = whole - a - b
        often = np.minimum(np.where(b > 0, counts[b], counts[a]), np.where(c > 0, counts[c], counts[a]))
        best = np.lexsort((b, -often))[:per_length]
        best = best[often[best] > 0]
        rows.append(np.stack([np.full(len(best), a), b[best], c[best]], 1))
    return np.concatenate(rows) if rows else np.zeros((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """Non-negative repeat counts x that minimise |patterns' lengths * x - counts|^2.

    Accelerated projected gradient descent; a pattern touches three lengths
    at most, so a step is a few passes over the patterns.
    """
    size = len(counts)
    target = counts.astype(float)
    target[0] = 0

    def residual(x: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(patterns[:, k], x, size) for k in range(3))
        used[0] = 0
        return used - target

    def back(r: np.ndarray) -> np.ndarray:
        return r[patterns].sum(1)

    # The largest eigenvalue of A'A, by power iteration, bounds the step.
    v = np.ones(len(patterns))
    for _ in range(30):
        w = back(residual(v) + target)
        norm = np.linalg.norm(w)
        v = w / max(norm, 1e-12)
    step = 1 / max(1.05 * norm, 1e-12)
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - step * back(residual(y)))
        grown = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = new + (t - 1) / grown * (new - x)
        x, t = new, grown
    return x


class Plan:
    """Which sequence and offset the n-th piece of each length gets.

    Kept as runs: pieces ``first`` to ``first + count - 1`` of a length go to
    consecutive sequences from ``sequence`` on, all at ``offset``.
    """

    def __init__(self, whole: int):
        self.whole, self.sequences = whole, 0
        self.placed = [0] * (whole + 1)
        self.runs: list[tuple[int, int, int, int]] = []

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.placed[length], sequence, offset))
        self.placed[length] += count

    def best_fit(self, left: np.ndarray) -> None:
        """Pack what is left of each length, longest first, into the tightest open space."""
        spaces: list[list[tuple[int, int]]] = [[] for _ in range(self.whole + 1)]
        open_spaces = 0  # bit s: some sequence has s tokens free
        for length in range(self.whole, 0, -1):
            todo = int(left[length])
            while todo:
                fits = open_spaces >> length
                if not fits:
                    new = -(-todo // (self.whole // length))
                    spaces[self.whole].append((self.sequences, new))
                    self.sequences += new
                    open_spaces |= 1 << self.whole
                    continue
                space = length + (fits & -fits).bit_length() - 1
                sequence, free = spaces[space].pop()
                taken = min(free, todo)
                if taken < free:
                    spaces[space].append((sequence + taken, free - taken))
                if not spaces[space]:
                    open_spaces &= ~(1 << space)
                self.place(length, taken, sequence, self.whole - space)
                if space > length:
                    spaces[space - length].append((sequence, taken))
                    open_spaces |= 1 << (space - length)
                todo -= taken


def plan_sequences(counts: np.ndarray) -> Plan:
    """Plan sequences for ``counts[l]`` pieces of each length l, the last length being a whole sequence."""
    plan, left = Plan(len(counts) - 1), counts.astype(np.int64).copy()
    patterns = exact_patterns(counts)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, counts) + 1e-6).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            lengths = [int(v) for v in patterns[i] if v]
            count = min([int(repeats[i]), *(int(left[v]) // lengths.count(v) for v in lengths)])
            if count <= 0:
                continue
            offset = 0
            for length in lengths:
                plan.place(length, count, plan.sequences, offset)
                offset += length
                left[length] -= count
            plan.sequences += count
    plan.best_fit(left)
    return plan


def pack(pieces: DataFrame, length_col: str = "length", most: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``most`` tokens.

    The pieces of a sequence follow one another from offset 0 without gaps.
    All other columns are kept. Pieces of one length are numbered within each
    partition and the numbers shifted by the counts of the partitions before,
    so a very frequent length is never gathered in one place. Only row numbers
    and lengths go through the plan; the tokens are joined at the end.
    """
    names = pieces.columns
    # Written once: the row numbers must not change between the plan and its use.
    rows = store(pieces.sparkSession, "packing").write(
        pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # The upper bits of a row number are its partition's.
    slim = rows.select("_row", F.shiftright("_row", 33).alias("_part"), F.col(length_col).cast("long").alias("_length"))
    groups = slim.groupBy("_part", "_length").agg(F.count("*").alias("_n"))
    counts = np.zeros(most + 1, np.int64)
    for row in groups.groupBy("_length").agg(F.sum("_n").alias("n")).collect():  # one row per length
        counts[row["_length"]] = row["n"]
    runs = np.array(sorted(plan_sequences(counts).runs), np.int64).reshape(-1, 4)
    keys = runs[:, 0] << 40 | runs[:, 1]

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = batch["_length"].to_numpy() << 40 | batch["_nth"].to_numpy()
        run = np.searchsorted(keys, key, "right") - 1
        return pa.RecordBatch.from_arrays(
            [batch["_row"], pa.array(runs[run, 2] + key - keys[run]), pa.array(runs[run, 3])],
            ["_row", "sequence_id", "offset"])

    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = groups.select("_part", "_length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part", "_length").orderBy("_row")) - 1
    numbered = slim.withColumn("_nth", within).join(shifts, ["_part", "_length"]).select(
        "_row", "_length", (F.col("_nth") + F.col("_before")).alias("_nth"))
    placed = map_arrow(numbered, assign, "_row long, sequence_id long, offset long")
    return rows.join(placed, "_row").select(*names, "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences; each piece with the crc32 of its ids."""
    pieces = token_pieces(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pack(crc32_of_lists(pieces, "ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
