"""Quality rules, and removal of lines that many documents of a host share.

Everything is a DataFrame expression. A document's own numbers (symbols,
repeated lines and phrases) come from its word and line arrays. Lines are then
hashed and counted over the different documents of their host. Lines in too
many of them, such as menus and notices, count as removed, and a document that
keeps too little is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.core import store, table

MIN_WORDS = 10
#: Rejected above this percentage of words in repeated phrases.
MAX_REPEATED_PERCENT = 20
PHRASE_WORDS = 5
#: A line is removed if more than this share of its host's different documents
#: have it, and at least MIN_LINE_DOCUMENTS. However large the host, a line in
#: more than MAX_LINE_DOCUMENTS goes.
MAX_LINE_SHARE = 0.01
MIN_LINE_DOCUMENTS = 10
MAX_LINE_DOCUMENTS = 100
#: A document must keep this share of its words, and MIN_WORDS.
MIN_WORDS_LEFT = 0.5

BLANKS = " \t\n\x0b\f\r"
_BLANK_RUN = r"[ \t\n\x0B\f\r]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BLANK_RUN))


def repeated_phrase_words(hashes: Column) -> Column:
    """How many words lie in phrases that a text holds twice or more, from its word hashes."""
    def phrases(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - PHRASE_WORDS),
                           lambda i: F.xxhash64(*(h[i + k] for k in range(PHRASE_WORDS))))

    def covered(p: Column) -> Column:
        # Equal phrases meet when sorted; the places of those that have a twin are then put in order.
        ordered = F.array_sort(F.transform(p, lambda v, i: F.struct(v.alias("phrase"), i.alias("at"))))
        def has_twin(s: Column, v: Column, i: Column) -> Column:
            return F.get(s, i - 1)["phrase"].eqNullSafe(v["phrase"]) | F.get(s, i + 1)["phrase"].eqNullSafe(v["phrase"])

        places = F.array_sort(F.transform(bind(ordered, lambda s: F.filter(s, lambda v, i: has_twin(s, v, i))),
                                          lambda v: v["at"]))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda done, at: F.struct((at + PHRASE_WORDS).alias("end"),
                                      (done["words"] + at + PHRASE_WORDS - F.greatest(at, done["end"])).alias("words")),
            lambda done: done["words"])

    return F.when(F.size(hashes) < PHRASE_WORDS, 0).otherwise(bind(phrases(hashes), lambda p: F.when(
        F.size(F.array_distinct(p)) == F.size(p), 0).otherwise(covered(p))))


def document_numbers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     host_col: str = "source") -> DataFrame:
    """Per document: its word, symbol and repetition numbers, and its hashed lines with their words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col), F.lit("")).alias("host"),
                        text.alias("text"))
    # Lines with a word; normalised, they differ by neither case nor white space.
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    hashed = bind(lines, lambda found: F.struct(
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.transform(found, lambda line: bind(split_words(F.lower(line)), lambda w: F.struct(
            F.xxhash64(w).alias("line"), F.size(w).alias("words")))).alias("lines")))
    counted = bind(split_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        bind(F.transform(w, lambda v: F.xxhash64(v)), repeated_phrase_words).cast("long").alias("n_repeat_words")))
    symbols = F.octet_length("text") - F.octet_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))
    return named.select("doc_id", "host", F.xxhash64("text").alias("content"), symbols.cast("long").alias("n_symbols"),
                        counted.alias("c"), hashed.alias("l")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", "content", "c.n_words", "c.word_chars",
        "n_symbols", "l.n_dup_lines", "c.n_repeat_words", "l.lines")


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Numbers and verdict of every whole document.

    Adds to the numbers n_shared_words (words in removed lines), base_failed
    and kept. A null text counts as empty and fails; documents without a host
    form a host of their own. Exact copies count once towards a line's
    frequency, and every copy gets the same verdict within a host.
    """
    numbers = store(docs.sparkSession, "line_rules").write(
        document_numbers(docs, id_col, text_col, host_col), "documents")
    lines = numbers.select("row", "host", "content", F.explode("lines").alias("l")).select(
        "row", "host", "content", "l.line", "l.words")
    hosts = (numbers.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("documents")))
    most = F.least(MAX_LINE_SHARE * F.col("documents"), F.lit(MAX_LINE_DOCUMENTS))
    shared = (lines.select("host", "line", "content").distinct()
              .groupBy("host", "line").agg(F.count("*").alias("found")).where(F.col("found") >= MIN_LINE_DOCUMENTS)
              .join(hosts, "host").where(F.col("found") > most).select("host", "line"))
    removed = (lines.join(shared, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_shared_words")))
    left = F.col("n_words") - F.col("n_shared_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (numbers.drop("lines").join(removed, "row", "left").fillna(0, ["n_shared_words"])
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= MIN_WORDS) & (left >= MIN_WORDS_LEFT * F.col("n_words"))))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over every document."""
    return apply_rules(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_shared_words")
