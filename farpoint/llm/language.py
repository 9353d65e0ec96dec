"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of the characters of its
words. All languages share sorted arrays of packed character sequences, so
one search finds the probabilities under every language. A text gets the
language with the lowest cross-entropy per character. It is rejected if even
that lies far above what texts of the language have.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.core import NothingToLearn, is_held_out, map_arrow, segments, ship_package, steps, strings, table

#: About so many documents of each language are learnt from.
SAMPLE_PER_LANGUAGE = 3000
ORDER = 4
#: Bits of a packed character. Letters that share them count as one letter.
BITS = 15
#: A text is rejected if its cross-entropy exceeds the language's by so many
#: bits, plus so many standard errors.
SLACK_BITS, SLACK_ERRORS = 1.0, 6.0
#: Sharpness of the score, in units of bits per character.
SCORE_BITS = 0.2
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def packed_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each letter and each word end: it and the three characters before it, packed.

    Zeros stand for what lies outside the word. Also returns the number of
    the text that each belongs to.
    """
    texts = [t.lower() for t in texts]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "replace"), "<u4")
    char = np.where(letters()[points], points & (1 << BITS) - 1, 0).astype(np.int64)
    code, inside, before = char.copy(), np.ones(len(char), bool), char
    for k in range(1, ORDER):
        before = np.append(0, before[:-1])[:len(char)]
        inside &= before > 0
        code |= np.where(inside, before, 0) << (BITS * k)
    event = code > 0  # a letter, or a gap right after one
    return code[event], np.repeat(np.arange(len(texts)), sizes)[event]


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, counts, len(distinct))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key lies in sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Backoff:
    """By number of characters: sorted keys with a row of probabilities, and
    contexts with a row of shares left for shorter contexts."""

    keys: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    shares: list[np.ndarray]
    floor: np.ndarray

    def probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per code, one column per language."""
        if order == 0:
            return np.repeat(self.floor[None], len(codes), 0)
        at, known = find(self.keys[order], codes)
        out = self.chances[order][at]
        missing = np.flatnonzero(~known)
        if len(missing):
            rest = codes[missing]
            lower = self.probability(rest & (1 << BITS * (order - 1)) - 1, order - 1)
            at, known = find(self.contexts[order], rest >> BITS)
            out[missing] = np.where(known[:, None], self.shares[order][at], 1) * lower
        return out


def kneser_ney(keys: np.ndarray, counts: np.ndarray, alphabet: int) -> Backoff:
    """An interpolated model of one language from its counts of packed sequences."""
    levels = {ORDER: (keys, counts.astype(float))}
    for order in range(ORDER - 1, 0, -1):  # below the top, the number of different characters before
        levels[order] = counted(levels[order + 1][0] & (1 << BITS * order) - 1)
    none = np.zeros(0)
    model = Backoff([none], [none], [none], [none], np.array([1 / alphabet]))
    for order in range(1, ORDER + 1):
        keys, counts = levels[order]
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, where = np.unique(keys >> BITS, return_inverse=True)
        total, kinds = np.bincount(where, counts), np.bincount(where)
        share = discount * kinds / total
        lower = model.probability(keys & (1 << BITS * (order - 1)) - 1, order - 1)[:, 0]
        model.keys.append(keys)
        model.chances.append(((counts - discount) / total[where] + share[where] * lower)[:, None])
        model.contexts.append(contexts)
        model.shares.append(share[:, None])
    return model


@dataclass
class LanguageModels:
    names: list[str]
    joint: Backoff
    usual: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """``counts`` has sorted packed sequences and how often each occurs, by language."""
        names = sorted(counts)
        alphabet = len(np.unique(np.concatenate([counts[n][0] & (1 << BITS) - 1 for n in names]))) + 1
        single = [kneser_ney(*counts[n], alphabet) for n in names]
        joint = Backoff([np.zeros(0)], [np.zeros(0)], [np.zeros(0)], [np.zeros(0)], np.full(len(names), 1 / alphabet))
        for order in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([m.keys[order] for m in single]))
            contexts = np.unique(np.concatenate([m.contexts[order] for m in single]))
            joint.keys.append(keys)
            joint.chances.append(np.hstack([m.probability(keys, order) for m in single]))
            joint.contexts.append(contexts)
            shares = []
            for m in single:
                at, known = find(m.contexts[order], contexts)
                shares.append(np.where(known, m.shares[order][at, 0], 1))
            joint.shares.append(np.stack(shares, 1))
        usual, spread = [], []
        for k, name in enumerate(names):
            keys, often = counts[name]
            bits = -np.log2(joint.probability(keys)[:, k])
            mean = np.average(bits, weights=often)
            usual.append(mean)
            spread.append(np.average((bits - mean) ** 2, weights=often) ** 0.5)
        return cls(names, joint, np.array(usual), np.array(spread))

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rejection of each text."""
        codes, distinct, first = segments(strings(texts))
        sequence, owner = packed_sequences(distinct)
        bits = -np.log2(self.joint.probability(sequence))
        sums = np.stack([np.bincount(owner, b, len(distinct)) for b in bits.T]
                        + [np.bincount(owner, minlength=len(distinct))], 1)
        total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[codes], 0)])[first]
        total = np.diff(total, axis=0)
        events = np.rint(total[:, -1])
        entropy = total[:, :-1] / np.maximum(events, 1)[:, None]
        best = entropy.argmin(1)
        low = entropy[np.arange(len(best)), best]
        odds = np.exp((low[:, None] - entropy) / SCORE_BITS).sum(1)
        limit = self.usual[best] + SLACK_BITS + SLACK_ERRORS * self.spread[best] / np.sqrt(np.maximum(events, 1))
        empty = events == 0
        names = [UNKNOWN if e else self.names[b] for e, b in zip(empty, best)]
        return names, np.where(empty, 0, 1 / odds), empty | (low > limit)


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """Learn from whole documents with a language, outside the held-out fold.

    Of a language with more than ``per_language`` documents, a share chosen by
    a hash of the id is used, so that about that many are.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull()
                        & ~is_held_out(F.col("doc_id")))
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in usable.groupBy("lang").count().collect()}
    if not shares:
        raise NothingToLearn("No documents with a language to learn from")
    share = F.create_map(*(F.lit(v) for pair in shares.items() for v in pair))[F.col("lang")]
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        lang = batch["lang"].dictionary_encode()
        codes, distinct, first = segments(batch["text"])
        sequence, owner = packed_sequences(distinct)
        of_segment = np.repeat(lang.indices.to_numpy(), np.diff(first))
        names, keys, often = [], [], []
        for k, name in enumerate(lang.dictionary.to_pylist()):
            weight = np.bincount(codes[of_segment == k], minlength=len(distinct))
            key, n = counted(sequence, weight[owner])
            keys.append(key[n > 0])
            often.append(n[n > 0].astype(np.int64))
            names += [name] * len(keys[-1])
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(keys)),
                                           pa.array(np.concatenate(often))], ["lang", "sequence", "n"])

    rows = (map_arrow(chosen, count, "lang string, sequence long, n long")
            .groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow())
    lang, sequence, n = (rows[c].to_numpy() for c in ("lang", "sequence", "n"))
    counts = {}
    for name in shares:
        own = np.flatnonzero(lang == name)
        if len(own):
            own = own[np.argsort(sequence[own])]
            counts[name] = sequence[own], n[own]
    if not counts:
        raise NothingToLearn("No letters to learn from")
    return LanguageModels.fit(counts)


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text",
                       to: str = "language") -> DataFrame:
    """Add the column ``to`` with the fields lang_pred, score and rejected of every whole text.

    A text without letters, or null, is ``und`` with score 0, and rejected.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kinds = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        found = [pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(shared.value.identify(part["text"]),
                                                                           kinds.values())], list(kinds))
                 for part in steps(pa.RecordBatch.from_arrays([texts], ["text"]))]
        return pa.concat_arrays(found) if found else pa.array([], pa.struct(list(kinds.items())))

    return docs.withColumn(to, identify(F.col(text_col)))


def name_languages(docs: DataFrame, to: str = "language") -> DataFrame:
    """Learn the languages that ``docs`` names and identify every text's.

    If there are none to learn from, every text is ``und`` with score 0, and
    none is rejected.
    """
    try:
        return identify_languages(docs, fit_languages(docs), to=to)
    except NothingToLearn:
        return docs.withColumn(to, F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                            F.lit(False).alias("rejected")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, and say whether it could have been learnt from."""
    return name_languages(table(spark, data_dir, "documents")).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "language.*")
