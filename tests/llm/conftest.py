"""Small tables for the corpus operators, and brute-force helpers."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: empty, very long, repeated and oddly spaced."""
    return [None, "", " ", "a", "word", "  two  spaces \n\n", "tab\tand hard space", "it's 's 'S <|endoftext|>",
            "é ü ß ñ Σας 世界 ١٢٣", "a\0b", "x" * 5000, "same words here " * 900, "same words here " * 900,
            "One line.\nOne line.\nAnother line, with *marks* & more.", "\r\n\x0b\x0c"]


@pytest.fixture()
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with a null id, a repeated row and a column whose name operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, None, "x") for i, t in enumerate(odd_texts)]
    rows += [(None, "no id", "en", "h", None), (3, "a", "en", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
