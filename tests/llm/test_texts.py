"""Languages, tokens, licences, page text and benchmark leaks."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.llm import crf, decontamination, language, licenses, maintext, tokens
from panelkit.llm.license_texts import LICENSE_TEXTS


def test_forward_backward_matches_the_plain_recursion():
    r = np.random.default_rng(0)
    scores, ties = r.normal(size=(265, 3)), r.normal(size=(3, 3))
    found, _, _ = crf.forward_backward(scores.astype(np.float32), np.array([200, 1, 64]), ties)
    at = 0
    for n in (200, 1, 64):
        e, t = np.exp(scores[at:at + n]), np.exp(ties)
        ahead, behind, state = np.zeros((n, 3)), np.ones((n, 3)), np.ones(3) / 3
        for i in range(n):
            state = (state @ t) * e[i]
            state /= state.sum()
            ahead[i] = state
        for i in range(n - 2, -1, -1):
            behind[i] = t @ (e[i + 1] * behind[i + 1])
            behind[i] /= behind[i].sum()
        both = ahead * behind
        assert np.abs(both / both.sum(axis=1, keepdims=True) - found[at:at + n]).max() < 1e-3
        at += n


def test_held_out_languages(documents, odd):
    r, parts = random.Random(2), {"aa": ["ba", "lo", "mi"], "bb": ["strk", "gru", "zch"]}
    langs = {i: r.choice(["aa", "bb"]) for i in range(200)}
    texts = [" ".join("".join(r.choices(parts[langs[i]], k=3)) for _ in range(30)) for i in range(200)]
    rows = [x for x in language.identify_languages(documents(texts, langs)).collect() if x.held_out]
    assert len(rows) > 20 and np.mean([x.lang_pred == langs[x.doc_id] for x in rows]) > 0.95
    found = {x.doc_id: (x.lang_pred, x.score) for x in language.identify_languages(odd).collect()}
    assert set(found.values()) == {("und", 0.0)}  # no text has a label to learn from


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_spliced_counts_equal_whole_ones(name, words):
    texts = ["", " a", "a  b ", "x<|endoftext|>y z", "é 日本 語\n\n b", "🙂 a " * 200, "ab  " * 300, " ".join(words(4, 900)), "x" * 999]
    counter = tokens.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], name), 200, 8)
    assert counter.count(texts) == counter.vocabulary.counts(texts)


def test_licences_match_whole_texts_only(documents):
    mit = LICENSE_TEXTS[0][1]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents([
        "Copyright (c) 2020 Some One\n" + mit.upper(), mit + " and more", "text\n* Released under the MIT Licence", None])).collect()}
    assert [rows[i].license for i in range(4)] == ["MIT", None, None, None]
    assert rows[2].notices == ["MIT"] and rows[3].notices == []


@pytest.mark.parametrize("license", ["Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"])
def test_full_licences_are_known_however_they_are_set(documents, license):
    text = next(t for name, t in LICENSE_TEXTS if name == license and len(t) > 5000)
    texts = [text, text.replace("\n", "\r\n"), text.replace("\n", "\n   ").upper(), text + "one more word"]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(documents(texts)).collect()}
    assert found == {0: license, 1: license, 2: license, 3: None}


def test_long_texts_without_spaces_are_spliced():
    r = random.Random(9)
    text = "".join("".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(r.randint(3, 30))) + r.choice("。，！") for _ in range(1500))
    counter = tokens.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2000, 64)
    encoded = []
    starts = counter.vocabulary.starts
    counter.vocabulary.starts = lambda part: encoded.append(len(part)) or starts(part)
    text += " it's <|endoftext|>x's (a)b 'c' " * 200
    assert counter.count([text]) == counter.vocabulary.counts([text])
    assert sum(encoded) < 3 * len(text)


def test_token_counts_of_odd_rows(odd):
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.count_tokens(
        odd, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()}
    assert found[0] == found[1] == found[None] == (0, 0, False)
    assert found[5] == (150_000, 30_001, True) and found[6] == found[7]


def test_texts_of_marks_alone_have_no_language(documents):
    docs = documents(["ab cd"] * 30 + ["\u0301\u0300 \u0301", "\u0301 ab"], {i: "xx" for i in range(30)})
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs).collect()}
    assert found[30] == "und" and found[31] == "xx"
    kept = language.documents_with_language(docs.withColumn("dropped_id", F.lit(1)).withColumn("n", F.lit("n")).union(
        docs.selectExpr("*", "1", "'n'").where("doc_id = 3")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(30), 31, 3])


def test_main_text_leaves_out_what_surrounds_it():
    page = """<title>t</title><div class="site-header">Home</div><ul class=menu><li>One<li>Two</ul><div><div class=post>
    <h2>Title</h2><p>First, with <i>text</i>&amp; more.<br>It goes on, and on.<p>Second one; longer, too.</div>
    <div class="comments"><p>I like it, really.</div></div><form>Search</form><script>"</p>"</script><footer>f</footer>"""
    assert maintext.main_text(page) == "Title\n\nFirst, with text& more. It goes on, and on.\n\nSecond one; longer, too."
    assert [maintext.main_text(p) for p in (None, "", "<!-- x", "a < b")] == ["", "", "", "a < b"]


PROSE = "<p>One, two, three words of a sentence. It goes on, and on, as prose does.</p>"
LINKS = "<ul>" + "<li><a href=x>Some page</a></li>" * 9 + "</ul>"


@pytest.mark.parametrize("page", [
    f"<div class='layout has-sidebar'><h2>Title</h2>{PROSE * 4}</div><div class=sidebar>More</div>",
    f"<form action=x><div class=menu>Home</div><h1>Title</h1><div>{PROSE * 4}</div></form>",
    f"<div class='sidebar layout'><div class=comments><h3>a</h3>{PROSE * 9}</div><h1>Title</h1><div>{PROSE * 4}</div></div>",
    f"<div>{LINKS}</div><div><h1>Title</h1><section>{PROSE * 3}</section><section>{PROSE}</section></div><div>{LINKS}</div>",
])
def test_articles_without_an_article_element(page):
    assert maintext.main_text(page).split("\n\n") == ["Title"] + [PROSE[3:-4]] * 4


def test_ratios_tell_prose_from_links():
    page = f"<div>{LINKS}</div><div><h1>Title</h1>{PROSE * 4}</div>"
    every_path = {b.element.path for b in maintext.text_blocks(page)}
    assert maintext.article_of(maintext.text_blocks(page), every_path).tag != "div"
    assert "Some page" not in maintext.main_text(page)


def test_odd_pages(spark):
    long = f"<div>{LINKS}</div><div class=text>{PROSE * 5000}</div>"
    rows = [(1, "u", None, 0), (2, None, "", 0), (3, "u", long, 0), (3, "u", long, 0), (None, None, "<p>x", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted((r.page_id or 0, r.text, r.n_chars) for r in maintext.extract_main_text(pages).collect())
    whole = "\n\n".join([PROSE[3:-4]] * 5000)
    assert found == [(0, "x", 1), (1, "", 0), (2, "", 0), (3, whole, len(whole)), (3, whole, len(whole))]
    assert maintext.extract_main_text(pages.limit(0)).count() == 0


def test_leaks_and_paraphrases(spark, documents, odd, words):
    items = [words(i, 30) for i in range(5)]
    benchmark = spark.createDataFrame([(i, " ".join(w[:24]) + ". " + " ".join(w[24:])) for i, w in enumerate(items)], "item_id long, text string")
    reworded = [w if i % 4 or i > 23 else "other" for i, w in enumerate(items[1])]
    texts = [" ".join(words(100 + i, 300)) for i in range(20)]
    texts += [" ".join(words(200, 77) + items[0] + words(201, 90)), " ".join(words(202, 50) + reworded + words(203, 50)),
              " ".join(words(204, 50) + items[2][:12] + words(205, 50))]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(texts), benchmark).collect()}
    assert found == {(20, 0), (21, 1)}
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(odd.limit(0), benchmark).count() == 0


def test_items_with_a_third_of_their_words_replaced(words):
    items = [decontamination.Item(i, w := words(i, 32), w[24:]) for i in range(40)]
    terms = sorted({w for item in items for w in item.words})
    vectors = np.random.default_rng(1).normal(size=(len(terms) + 1, 32)).astype(np.float32)
    vectors[-1] = 0
    search, number = decontamination.Search(items, terms, vectors), {t: i for i, t in enumerate(terms)}
    texts = []
    for i, item in enumerate(items):
        reworded = [items[(i + k + 1) % 40].words[k] if k % 2 and k < 22 else w for k, w in enumerate(item.words)]
        texts.append(np.array([len(terms)] * 40 + [number[w] for w in reworded] + [len(terms)] * 40, np.int32).tobytes())
    assert {(text, item) for text, item, _ in search.leaks(texts)} == {(i, i) for i in range(40)}


def test_a_large_batch_is_numbered_in_pieces():
    # Made up: 3,000 texts of 10,000 bytes, null and empty ones among them.
    texts = ["word other " * 909, None, ""] * 3000
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    terms, start = pa.array(["word"]), np.ones((1, 1), np.float32)
    *pieces, sums = decontamination._numbers(terms, start)(iter([batch]))
    assert [i for p in pieces for i in p.column(0).to_pylist()] == list(range(len(texts)))
    assert max(p.num_rows for p in pieces) < 1500
    whole = decontamination.passage_sums(*decontamination.term_numbers(batch.column(1), terms), start)
    assert sums.column(3).to_pylist() == whole.tolist()
