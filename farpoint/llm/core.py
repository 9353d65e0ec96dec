"""Helpers shared by the corpus operators: tables, splits, words and segments."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.session import ship_package
from farpoint.workspace import ArtifactStore

#: A fold of four; documents of this fold are never learnt from.
HELD_OUT_FOLD = 2

#: What a byte of UTF-8 text can be, for cutting texts into segments.
_LETTER, _MARK, _BLANK, _OTHER = 1, 2, 3, 4
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = _MARK
_KIND[[10, 32]] = _BLANK
#: Bytes that show something on the page: printable ASCII.
_SHOWN = np.array([33 <= b < 127 for b in range(256)])

#: Bytes of text that one step of a kernel handles at a time.
STEP_BYTES = 4 << 20


class NothingToLearn(ValueError):
    """A table has no rows that a model could be learnt from."""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(spark: SparkSession, job: str) -> ArtifactStore:
    """A new folder under the cluster's shared one, for the tables of one run."""
    return ArtifactStore(spark, job)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT_FOLD, F.lit(False))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              schema: str, most: int = STEP_BYTES) -> DataFrame:
    """``function`` over the Arrow batches of ``df``, in steps of about ``most`` bytes."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, most):
                yield function(part)

    return df.mapInArrow(run, schema)


def steps(batch: pa.RecordBatch, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of about ``most`` bytes, one row at least."""
    if not batch.num_rows:
        return
    rows = max(1, int(batch.num_rows * most / max(1, batch.nbytes)))
    if rows >= batch.num_rows:
        yield batch
        return
    size = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(size), 0
    while start < batch.num_rows:
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def strings(column: pa.Array) -> pa.Array:
    """A text column with nulls as empty texts."""
    return pc.fill_null(column, "")


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends."""
    texts = pa.concat_arrays([texts]) if texts.offset else texts
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def segments(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Cut texts where no tokenizer's split pattern joins characters.

    Such places are before white space that follows a visible character, and
    before a mark that follows a letter. A segment therefore has the same
    tokens wherever it stands. Characters of which the last bytes could also
    be a space's are never cut from what follows; that only makes segments
    longer. Returns the number of each segment's string, the distinct strings,
    and the first segment of each text (with the total at the end).
    """
    data, at = flat_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), [], np.zeros(len(at), np.int64)
    kind = _KIND[data]
    # Two-byte letters such as those of Latin-1, but for the signs among them.
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter = (kind == _LETTER) | accented
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (kind[1:] == _BLANK) & (_SHOWN[data[:-1]] | accented[:-1]) | (kind[1:] == _MARK) & letter[:-1]
    cut[at] = True
    cuts = np.flatnonzero(cut)
    parts = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
    coded = parts.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), np.searchsorted(cuts, at)


class SegmentEncoder:
    """Token ids of whole texts, from a function that encodes single segments.

    Each distinct segment of a batch is looked up once. Segments seen before
    come from a cache of at most ``most`` bytes; only new ones reach
    ``encode_new``, which maps a list of segments to their ids as
    little-endian 32-bit bytes.
    """

    #: Bytes that Python needs for an entry beside its characters and ids.
    ENTRY = 200

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], most: int = 48 << 20):
        self.encode_new = encode_new
        self.most = most
        self.held = 0
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (with the total at the end)."""
        codes, distinct, first = segments(strings(texts))
        found = list(map(self.known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            names = [distinct[i] for i in new]
            made = self.encode_new(names)
            for i, ids in zip(new, made):
                found[i] = ids
            for segment, ids in zip(names, made):
                if len(segment) > 64:
                    continue  # long segments rarely return and would hold much memory
                if self.held > self.most:
                    self.known, self.held = {}, 0
                self.known[segment] = ids
                self.held += self.ENTRY + len(segment) + len(ids)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(lengths) - lengths
        ids = np.frombuffer(b"".join(found), "<u4")
        each = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        return ids[gather(starts[codes], each)], ends[first]


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
               schema: str) -> DataFrame:
    """``function`` over whole groups of rows with equal integer ``keys``.

    It gets many groups at a time: a batch, and the row where each group
    starts (with the number of rows at the end). Only the groups must fit in
    memory, so callers bound their size.
    """
    ship_package(df.sparkSession)

    def cut(batch: pa.RecordBatch) -> np.ndarray:
        columns = [batch[k].to_numpy() for k in keys]
        new = np.zeros(max(len(batch) - 1, 0), bool)
        for column in columns:
            new |= column[1:] != column[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(batch)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last group may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            last = int(cut(batch)[-2])
            if last == 0 and held and all(held[-1][k][-1] == batch[k][0] for k in keys):
                held.append(batch)
                continue
            whole = pa.concat_batches([*held, batch.slice(0, last)])
            if len(whole):
                yield function(whole, cut(whole))
            held = [batch.slice(last)]
        if held:
            whole = pa.concat_batches(held)
            yield function(whole, cut(whole))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
