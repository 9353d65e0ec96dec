"""Fill-in-the-middle examples from texts kept as compressed frames.

A text is stored once, as Zstandard frames that can each be read alone, with
the number of units, characters and bytes before each. Choosing a middle then
takes no more than the two frames that hold its ends: they are cut, while all
others pass into the example as they are. Frames that follow one another are
one Zstandard stream, so an example is a stream too, and it is never held as
a whole to be written, hashed or turned back into its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from farpoint.llm.core import flat_bytes, map_arrow, store, strings, table

#: Bytes of text in a frame; its last unit is never split.
FRAME_BYTES = 1 << 16
#: Percent of texts that are rearranged, and of these, that give the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_FRAMES = "array<struct<unit:long,character:long,start:long,data:binary>>"


def unit_starts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where a unit starts: a run of letters A-Z or a-z, or any other character; texts start at ``first``."""
    letter, character = _LETTER[data], (data & 0xC0) != 0x80
    starts = character.copy()
    starts[1:] &= ~(letter[1:] & letter[:-1])
    inside = first[first < len(data)]
    starts[inside] = character[inside]
    return starts


@cache
def _codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


@cache
def _markers() -> dict[bytes, list[bytes]]:
    return {m: [_codecs()[0].compress(m)] for m in (PREFIX, SUFFIX, MIDDLE)}


def store_frames(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write ``docs`` to ``path`` as frames and read the table back.

    Columns: doc_id, n (units), characters, marked (whether the text holds a
    marker) and frames. A null text counts as empty; an empty text has no
    frame. Every row is kept, with a null id too, and other columns are
    ignored.
    """
    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        compress = _codecs()[0].compress
        data, at = flat_bytes(strings(batch["text"]))
        starts = unit_starts(data, at)
        units = np.concatenate([[0], np.cumsum(starts)])
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        places, whole, marked, frames = np.flatnonzero(starts), data.tobytes(), [], []
        for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
            marked.append(any(whole.find(m, start, end) >= 0 for m in (PREFIX, SUFFIX, MIDDLE)))
            cuts = [start]
            while cuts[-1] + frame_bytes < end:
                after = np.searchsorted(places, cuts[-1] + frame_bytes)
                cuts.append(min(int(places[after]), end) if after < len(places) else end)
            cuts += [end] * (cuts[-1] < end)
            frames.append([{"unit": int(units[a] - units[start]), "character": int(characters[a] - characters[start]),
                            "start": a - start, "data": compress(whole[a:b])} for a, b in zip(cuts, cuts[1:])])
        kind = pa.list_(pa.struct([("unit", pa.int64()), ("character", pa.int64()), ("start", pa.int64()),
                                   ("data", pa.binary())]))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(units[at])), pa.array(np.diff(characters[at])), pa.array(marked),
             pa.array(frames, kind)], ["doc_id", "n", "characters", "marked", "frames"])

    named = docs.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text")
    map_arrow(named, pack, f"doc_id long, n long, characters long, marked boolean, frames {_FRAMES}").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class FrameReader:
    """Reads parts of a text from its frames, one frame at a time."""

    frames: list[dict]

    def find(self, unit: int) -> tuple[int, int, int]:
        """The frame in which a unit starts, its byte there, and the characters of the text before it."""
        number = int(np.searchsorted([f["unit"] for f in self.frames], unit, "right")) - 1
        frame = self.frames[number]
        data = np.frombuffer(_codecs()[1].decompress(frame["data"]), np.uint8)
        starts = np.append(np.flatnonzero(unit_starts(data, np.zeros(1, int))), len(data))
        byte = int(starts[unit - frame["unit"]])
        return number, byte, frame["character"] + int(np.count_nonzero((data[:byte] & 0xC0) != 0x80))

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
        """Frames of the text from one place to another; only cut frames are made anew."""
        compressor, decompressor = _codecs()
        (first, from_byte), (last, to_byte) = start, end
        made = []
        for number in range(first, min(last + 1, len(self.frames))):
            data = self.frames[number]["data"]
            cut = slice(from_byte if number == first else 0, to_byte if number == last else None)
            if cut != slice(0, None):
                piece = decompressor.decompress(data)[cut]
                data = compressor.compress(piece) if piece else b""
            made += [data] * bool(data)
        return made


def _choices(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers that a document's id and the seed decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearrange(stored: DataFrame, seed: int = 1) -> DataFrame:
    """An example of each stored text: plain, or with its middle moved to the end.

    Returns doc_id, n, form, prefix_chars, middle_chars and ``example``, the
    frames of the output. Form psm gives prefix, suffix and middle, each after
    its marker; spm gives the suffix first. A text that is empty or holds a
    marker stays plain, as do one in ten others; both lengths are then null.
    Another seed cuts the same frames anew.
    """
    def build(row: dict) -> tuple:
        one, two, three, four = _choices(seed, row["doc_id"])
        n, frames = row["n"], row["frames"]
        if not n or row["marked"] or three % 100 >= REARRANGED:
            return "plain", None, None, [f["data"] for f in frames]
        reader, end = FrameReader(frames), (len(frames), 0)
        cuts = [reader.find(unit) for unit in sorted((one % (n + 1), two % (n + 1)))]
        (*start, before), (*stop, until) = cuts
        prefix, middle, suffix = reader.between((0, 0), start), reader.between(start, stop), reader.between(stop, end)
        mark = _markers()
        if four % 100 < SUFFIX_FIRST:
            return "spm", before, until - before, mark[SUFFIX] + suffix + mark[PREFIX] + prefix + mark[MIDDLE] + middle
        return "psm", before, until - before, mark[PREFIX] + prefix + mark[SUFFIX] + suffix + mark[MIDDLE] + middle

    def build_all(batch: pa.RecordBatch) -> pa.RecordBatch:
        form, prefix, middle, example = zip(*map(build, batch.to_pylist()))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n"], pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
             pa.array(example, pa.list_(pa.binary()))],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "example"])

    return map_arrow(stored, build_all, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                        "example array<binary>")


def read_example(example: list[bytes]) -> Iterator[bytes]:
    """The bytes of an example, one frame after the other."""
    return map(_codecs()[1].decompress, example)


def restore(example: list[bytes], form: str) -> Iterator[bytes]:
    """The bytes of the text that an example was made of, from the example and its form alone."""
    if form == "plain":
        yield from read_example(example)
        return
    # A part's marker stands before it. Only frames of three bytes can be markers, but a text has none itself.
    parts: dict[bytes, list[bytes]] = {PREFIX: [], SUFFIX: [], MIDDLE: []}
    current: list[bytes] = []
    for frame in example:
        found = _codecs()[1].decompress(frame) if zstandard.frame_content_size(frame) == len(PREFIX) else None
        if found in parts:
            current = parts[found]
        else:
            current.append(frame)
    for part in (PREFIX, MIDDLE, SUFFIX):
        yield from read_example(parts[part])


def sha256_of(pieces: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def example_digests(examples: DataFrame) -> DataFrame:
    """Replace examples by the digests of their output and of the text restored from it."""
    kept = examples.columns[:-1]

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = list(zip(batch["example"].to_pylist(), batch["form"].to_pylist()))
        return pa.RecordBatch.from_arrays(
            [*(batch[c] for c in kept), pa.array([sha256_of(read_example(e)) for e, _ in made], pa.string()),
             pa.array([sha256_of(restore(e, form)) for e, form in made], pa.string())],
            [*kept, "output_sha256", "restored_sha256"])

    return map_arrow(examples, digest, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                       "output_sha256 string, restored_sha256 string")


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the fill-in-the-middle example of every document."""
    stored = store_frames(table(spark, data_dir, "documents"), store(spark, "middles").table_path("frames"))
    return example_digests(rearrange(stored))
