"""Fill-in-the-middle examples against plain string code, and back to their texts."""

from __future__ import annotations

import hashlib
import re

import zstandard

from farpoint.llm import middles

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(doc_id, text: str | None, seed: int = 1) -> tuple:
    text = text or ""
    units, digest = UNIT.findall(text), sha(f"{seed}:{'' if doc_id is None else doc_id}")
    n, numbers = len(units), [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(v % (n + 1) for v in numbers[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or numbers[2] % 100 >= 90:
        return n, "plain", None, None, text
    if numbers[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_rows(odd_texts):
    texts = [*odd_texts, "a <P> marker", "<", "<P", "S>x", "Wörter über Wörter, 世界 and so on. " * 40]
    return [(i, t) for i in range(8) for t in texts] + [(None, "Some text without an id.")]


def test_examples_equal_plain_code_whatever_the_frames(spark, odd_texts, scratch):
    rows = odd_rows(odd_texts)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted(str((i, *plainly(i, t))) for i, t in rows)
    for size in (1, 7, 1 << 16):
        stored = middles.store_frames(docs, f"{scratch}/{size}", frame_bytes=size)
        found = middles.rearrange(stored).collect()
        assert sorted(str((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars,
                           b"".join(middles.read_example(r.example)).decode())) for r in found) == want


def test_examples_are_one_stream_and_give_their_texts_back(spark, odd_texts, scratch):
    rows = odd_rows(odd_texts)
    stored = middles.store_frames(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/s", frame_bytes=99)
    found = middles.rearrange(stored, seed=2)
    restored = [b"".join(middles.restore(r.example, r.form)).decode() for r in found.collect()]
    assert sorted(restored) == sorted(t or "" for _, t in rows)
    for r in found.where("form <> 'plain'").limit(20).collect():
        with zstandard.ZstdDecompressor().stream_reader(b"".join(r.example), read_across_frames=True) as stream:
            assert stream.read() == b"".join(middles.read_example(r.example))


def test_the_digests_of_all_documents(spark, tiny):
    texts = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for doc_id, text in texts:
        *numbers, output = plainly(doc_id, text)
        want.append((doc_id, *numbers, sha(output), sha(text or "")))
    assert sorted(map(tuple, middles.document_examples(spark, tiny).collect())) == sorted(want)


def test_an_empty_table_gives_no_examples(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert middles.example_digests(middles.rearrange(middles.store_frames(docs, f"{scratch}/none"))).collect() == []
