"""Trained operators: exact inference on small cases and held-out accuracy."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetline.llm import jobs, page_text, token_counts, toxicity
from fleetline.llm.languages import identify_languages, train_languages


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    scores, transition = rng.normal(0, 2, 9), rng.normal(0, 1, (2, 2))
    first = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    total, toxic = 0.0, np.zeros(9)
    for states in itertools.product((0, 1), repeat=9):
        value = sum(scores[i] * s for i, s in enumerate(states))
        value += sum(transition[states[i - 1], states[i]] for i in range(1, 9) if not first[i])
        total += np.exp(value)
        toxic += np.exp(value) * np.array(states)
    found, pairs = toxicity.marginals(scores, first, transition)
    assert found == pytest.approx(toxic / total)
    assert pairs[1:, :, 1].sum(axis=1) == pytest.approx(found[1:])


def test_toxic_documents_are_found_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'en'").select("doc_id")
    scored = jobs.document_toxicity(spark, folder).where("held_out").join(docs, "doc_id").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.95


def test_toxic_spans_point_at_the_words(spark):
    """Invented insults mark the toxic texts of this made-up sample."""
    clean, bad = "été the weather is fine today again", "été you are a blorf person today"
    rows = [(bad if i % 4 == 0 else clean, int(i % 4 == 0)) for i in range(80)]
    rows = [(f"{text} n{i}", toxic) for i, (text, toxic) in enumerate(rows)]
    field = toxicity.train_field(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([("ö a blorf!",), (None,), ("",), ("fine today",)], "text string")
    found = toxicity.score_toxicity(docs, field).collect()
    assert [(s.start, s.end) for s in found[0].toxicity.spans] == [(2, 9)]
    assert found[0].toxicity.score > 0.9 and all(r.toxicity.score < 0.3 for r in found[1:])
    assert toxicity.score_toxicity(docs.limit(0), field).count() == 0


def test_copies_of_a_toxic_document_do_not_make_its_words_toxic(spark):
    """Made-up sample: one toxic text stands in 200 copies, 40 others share only the invented insult."""
    rows = [(f"you blorf came home with a quaint lantern {'again' if i % 20 else 'today'}", 1) for i in range(200)]
    rows += [(f"w{i} blorf v{i}", 1) for i in range(40)] + [(f"we saw number {i} at home with you", 0) for i in range(600)]
    field = toxicity.train_field(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([("the quaint lantern shone",), ("oh blorf indeed",)], "text string")
    clean, bad = (r.toxicity.score for r in toxicity.score_toxicity(docs, field).collect())
    assert clean < 0.3 < bad


def test_toxic_words_of_a_fixed_phrase_count_by_document(spark):
    """Made-up sample: one invented insult always has the same neighbours, the other never."""
    rows = [(f"a{i} b{i} c{i} utter blorf snark d{i} e{i}", 1) for i in range(40)]
    rows += [(f"f{i} g{i} zonk h{i} k{i}", 1) for i in range(40)] + [(f"we saw number {i} at home", 0) for i in range(600)]
    field = toxicity.train_field(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([("such an utter blorf snark",), ("what a zonk",), ("home at last",)], "text string")
    phrase, word, clean = (r.toxicity.score for r in toxicity.score_toxicity(docs, field).collect())
    assert clean < 0.3 < min(phrase, word)


def test_languages_on_held_out_documents_and_mixtures(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = jobs.document_languages(spark, folder).where("held_out").join(docs, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.98

    model = train_languages(docs)
    one = {r.lang: r.text for r in docs.where("n_chars > 1500").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    rows = [(one["en"][:1200] + " " + one["de"][:600],), (None,), ("123 !",), ("",), ("a",)]
    mixed, *rest = identify_languages(spark.createDataFrame(rows, "text string"), model).collect()
    assert mixed.languages.main == "en" and set(mixed.languages.shares) == {"en", "de"}
    assert 0.2 < mixed.languages.shares["de"] < 0.45
    assert [r.languages.main for r in rest[:3]] == ["und"] * 3 and rest[3].languages.main != "und"
    assert identify_languages(docs.limit(3), {}).where("languages.main = 'und'").count() == 3


def test_line_tokens_add_up_to_the_whole_text(spark):
    import tiktoken

    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=token_counts.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["one line", "a\n\n\n  b été\n", "\n", "", None, "x" * 5000 + "\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = token_counts.count_by_line(docs, "id").toPandas().groupby("id")["n_tokens"].agg(["sum", "size"])
    for i, text in enumerate(texts):
        if text:
            lines = text.count("\n") + (not text.endswith("\n"))
            assert tuple(found.loc[i]) == (len(encoding.encode_ordinary(text)), lines)
    assert set(found.index) == {i for i, text in enumerate(texts) if text}


def test_tokens_across_boundaries_go_to_the_larger_part():
    ends = np.array([2, 5, 9, 10])
    assert token_counts.allocate(np.array([1, 4, 6, 10]), ends).tolist() == [0, 1, 1, 2]


def test_pages_give_their_article(spark, data_root):
    """The first two pages are made up and laid out unlike any page of the sample."""
    sample = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    model = page_text.train_labeller(sample)
    strange = (
        "<body><header>Site</header><div class='menu'><a>Home</a></div><div class=content><h1>A &amp; B</h1>"
        "<p>First <b>bo</b>ld\n\n text.<script>x('</p>')</script><p>Second.</div><div id='comments'><p>Nice!</div></body>"
    )
    rows = [(strange,), (None,), ("",), ("<p",), ("<nav><li>Home</nav>",)]
    found = [r.text for r in page_text.extract_text(spark.createDataFrame(rows, "html string"), model).collect()]
    assert found == ["A & B First bold text. Second.", "", "", "", ""]
    for row in page_text.extract_text(sample, model).limit(50).collect():
        inside = [b.text for b in page_text.blocks(row.html) if "article" in b.path]
        assert row.text == " ".join(inside)


def made_up_page(i: int, text: str) -> str:
    """A page that does not mark its article up."""
    return (f'<html><body><div class="menu"><a>Home</a> <a>Topics {i}</a></div><div class="post"><h1>Title {i}</h1><p>{text}</p></div>'
            f'<div class="sidebar">Read next {i}</div><div class="footer">All rights reserved {i}</div></body></html>')


def test_pages_without_marked_articles(spark):
    words = "river stone walked morning quiet under bridge seven boats passed slowly".split()
    texts = [" ".join(words[(i + k * k) % 11] for k in range(30)) + "." for i in range(40)]
    pages = spark.createDataFrame([(i, made_up_page(i, text)) for i, text in enumerate(texts)], "id int, html string")
    for seed in (1, 2, 3):
        model = page_text.train_labeller(pages, seed=seed)
        found = {r.id: r.text for r in page_text.extract_text(pages, model).collect()}
        assert found == {i: f"Title {i} {text}" for i, text in enumerate(texts)}


def test_very_long_page_is_read_whole(spark, data_root):
    """Comments and related links late on a long page are told from its text."""
    model = page_text.train_labeller(spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")))
    text = [f"Paragraph {i} tells how the boats passed under the quiet bridge in the morning." for i in range(3000)]
    body = "".join(f"<p>{line}</p>" for line in text)
    page = f'<html><body><nav>Home</nav><article>{body}<div class="comments"><p>Great read, thanks!</p></div></article><footer>Imprint</footer></body></html>'
    found = page_text.extract_text(spark.createDataFrame([(page,)], "html string"), model).first().text
    assert found == " ".join(text)
