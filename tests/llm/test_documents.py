"""Quality, language, page text and line rules on small made-up documents."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farpoint.llm import html_text, language, line_rules, quality


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_odd_documents(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(None, 1), (4, None)], "doc_id long, quality int")
    scored = quality.score_quality(odd_docs, quality.fit_quality(odd_docs, labels), to="found")
    assert scored.where("found between 0 and 1").count() == odd_docs.count()
    with pytest.raises(ValueError):
        quality.fit_quality(odd_docs, labels.limit(0))


def test_language_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)


def test_languages_of_odd_documents(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.coalesce("lang", F.lit("fr")))
    rows = language.identify_languages(docs, language.fit_languages(docs)).collect()
    for r in rows:
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.language.lang_pred == "und") == (not lettered)
        assert lettered or r.language.rejected and r.language.score == 0


def test_probabilities_of_a_context_add_up_to_one():
    codes, _ = language.packed_sequences(["abba", "abab", "cab"])
    keys, counts = language.counted(codes)
    letters = [0, *(ord(c) for c in "abc")]
    model = language.kneser_ney(keys, counts, len(letters))
    for context in ("ab", "b", ""):
        ids = 0
        for c in context:
            ids = ids << language.BITS | ord(c)
        total = sum(model.probability(language.np.array([ids << language.BITS | c]))[0, 0] for c in letters)
        assert total == pytest.approx(1)


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href=/a>Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site and this notice is quite long, to be sure.</div>
{open}<h1>A &amp; B</h1><p>First   paragraph with some <b>bold</b> text<br>and a break.
<p>Second paragraph, which is long enough to count as text.</p>{close}
<div id="comments"><p>I disagree with all of this, says a reader at great length.</p></div>
<footer>&copy; nobody</footer></body></html>"""


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<div>", "</div>"), ("<main><div>", "</div></main>")])
def test_main_text_leaves_the_rest_of_the_page_out(tags):
    assert html_text.main_text(PAGE.format(open=tags[0], close=tags[1])) == (
        "A & B\n\nFirst paragraph with some bold text and a break.\n\n"
        "Second paragraph, which is long enough to count as text.")


@pytest.mark.parametrize("tags", [
    ('<div class="layout has-sidebar">', "</div>"), ('<div class="layout has-sidebar"><article>', "</article></div>"),
    ('<article class="post comments-open">', "</article>"), ('<article class="post category-social">', "</article>"),
    ('<article><div class="social">', "</div></article>")])
def test_main_text_survives_class_words_around_it(tags):
    text = "This sentence belongs to the article, which is by far the longest part of its page. " * 4
    html = PAGE.format(open=f"{tags[0]}<p>{text}</p>", close=tags[1])
    assert html_text.main_text(html) == (
        f"{text.strip()}\n\nA & B\n\nFirst paragraph with some bold text and a break.\n\n"
        "Second paragraph, which is long enough to count as text.")


def test_comments_longer_than_the_article_stay_out():
    comments = "<div class=comment><p>I disagree with all of this, says a reader at great length.</p></div>" * 20
    html = f"<body><article><p>A short article of a few words.</p></article><div id=comments>{comments}</div></body>"
    assert html_text.main_text(html) == "A short article of a few words."


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p>unclosed <b"), (3, "u", "</p></div>"),
                                   (None, "u", "<div>" * 3000 + "deep")], "page_id long, url string, html string")
    rows = html_text.extract_text(pages).collect()
    assert len(rows) == 5 and all(r.n_chars == len(r.text) for r in rows)
    assert sorted(r.text for r in rows)[-1].startswith("unclosed")


def test_line_rule_numbers(spark, odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = line_rules.apply_rules(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        phrases = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(phrases)
        repeated = {k + j for k, p in enumerate(phrases) if often[p] > 1 for j in range(5)}
        lines = [v for v in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", v)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_lines_in_many_documents_go_from_a_large_host_too(spark):
    notice = "this same long notice stands on some pages of the host"
    text = F.when(F.col("id") < 110, F.concat(F.lit(f"{notice}\nonly "), "id", F.lit(" words"))).otherwise(
        F.concat(F.lit("page "), "id", F.lit(" has a line of its own with ten words")))
    large = spark.range(12_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("large").alias("source"))
    small = large.where("doc_id < 5 or doc_id between 110 and 130").withColumn("source", F.lit("small"))
    kept = line_rules.apply_rules(large.union(small)).where("kept").groupBy("host").count().collect()
    assert dict(map(tuple, kept)) == {"large": 11_890, "small": 26}


def test_shared_lines_cost_documents_their_place(spark):
    notice = "this same long notice stands on every page of the host"
    rows = [(i, f"{notice}\nonly {i} words", "a") for i in range(40)]
    rows += [(100 + i, " ".join(f"w{i}x{k}" for k in range(30)) + f"\n{notice}", "a") for i in range(40)]
    rows += [(200, f"{notice}\nonly 200 words", "b")]
    kept = {r.doc_id for r in line_rules.apply_rules(spark.createDataFrame(rows, "doc_id int, text string, source string"))
            .where("kept").collect()}
    assert kept == {*range(100, 140), 200}
