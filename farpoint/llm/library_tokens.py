"""Token ids of whole texts by a public tokenizer of the tokenizers library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from farpoint.llm.core import SegmentEncoder

#: Segments encoded in one call; a call costs as much as several words.
JOINED = 512
#: Bytes of text encoded at a time.
ENCODED_BYTES = 1 << 20


@lru_cache(maxsize=4)
def library_encoder(path: str, cached: int = 48 << 20) -> SegmentEncoder:
    """An encoder for the tokenizer file at ``path``, kept by the worker process with ``cached`` bytes of ids.

    Ids equal ``Tokenizer.encode(text, add_special_tokens=False)`` over the
    whole text, with the strings of special tokens read as ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def ids(encoding) -> np.ndarray:
        return np.array(encoding.ids, "<u4")

    def encode_new(segments: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(segments)
        joins = [i for i, s in enumerate(segments) if s[:1] in (" ", "\n") and s[1:2].isalnum()]
        alone = sorted(set(range(len(segments))).difference(joins))
        for i, encoding in zip(alone, tokenizer.encode_batch([segments[i] for i in alone],
                                                             add_special_tokens=False)):
            out[i] = ids(encoding).tobytes()
        for lo in range(0, len(joins), JOINED):
            part = joins[lo:lo + JOINED]
            encoding = tokenizer.encode("".join(segments[i] for i in part), add_special_tokens=False)
            tokens = ids(encoding)
            at = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(tokens))
            starts = np.cumsum([0] + [len(segments[i]) for i in part])
            cuts = np.searchsorted(at, starts)
            for i, a, b in zip(part, cuts[:-1], cuts[1:]):
                out[i] = tokens[a:b].tobytes()
        return out

    return SegmentEncoder(encode_new, cached)
