"""Fingerprints, languages, quality, toxicity and page texts on small made-up texts."""

from __future__ import annotations

import os
import time

import numpy as np
from pyspark.sql import functions as F

from volsmith.llm import fingerprints, languages, pages, quality, queries, toxicity

#: Made-up sentences for the tests.
ENGLISH = "The old harbour wakes before the town, and the boats come home with the tide."
GERMAN = "Der alte Hafen erwacht vor der Stadt, und die Boote kehren mit der Flut zurück."


def test_fingerprints_feel_order_and_edits():
    words = " ".join(f"word{i * 7919 % 1000}" for i in range(400))
    marks = fingerprints.fingerprint(words)
    half = fingerprints.fingerprint(words[len(words) // 2 :] + words[: len(words) // 2])
    small = fingerprints.fingerprint(words.replace("word7 ", "sword7 "))
    assert fingerprints.likeness(marks, marks) == 1
    assert fingerprints.likeness(marks, half) < 0.8 < fingerprints.likeness(marks, small)
    assert fingerprints.likeness(marks, fingerprints.fingerprint("x" * 9000)) < 0.1


def test_documents_follow_each_other_in_descending_order(spark):
    rows = [(i, f"text {i} " * (i % 7), "x") for i in range(200)] + [(7, None, "x"), (7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spliced string")
    order = sorted(((d, t or "") for d, t, _ in rows), key=lambda r: (-r[0], r[1]))
    want = sorted((d, t, fingerprints.spliced(t, order[(i + 1) % len(order)][1])) for i, (d, t) in enumerate(order))
    got = fingerprints.compare_with_following(docs)
    assert sorted((r["doc_id"], r["text"], r["spliced"]) for r in got.collect()) == want
    assert fingerprints.compare_with_following(docs.limit(0)).count() == 0
    only = fingerprints.compare_with_following(docs.where("doc_id = 9")).collect()
    assert len(only) == 1 and only[0]["near_next"] == 1


def test_languages_of_small_texts(spark):
    docs = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "en"), ("x", None)] * 2, "text string, lang string")
    model = languages.learn(docs)
    found = model.predict([ENGLISH, GERMAN, "the boats", "", None, "123 !", "中文"])
    assert found["lang_pred"].tolist() == ["en", "de", "en", "und", "und", "und", model.languages[0]]
    assert found["score"].between(0, 1).all()
    assert languages.identify(docs, model).count() == 8
    assert languages.learn(docs.limit(0)).predict([ENGLISH])["lang_pred"].tolist() == ["und"]


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    lang = queries.document_languages(spark, root).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    assert lang.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
    toxic = queries.document_toxicity(spark, root).where("held_out").join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in toxic.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.7 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]
    poor = queries.document_quality(spark, root).join(labels, "doc_id")
    counts = {(r["quality"], r["kept"]): r["count"] for r in poor.groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) < 0.01 * counts[1, True] and counts.get((0, True), 0) < 0.05 * counts[0, False]


def test_votes_are_weighed_without_labels():
    good, signs, repeats = (quality.votes(quality.measures(t)) for t in (ENGLISH, "a### b$$$ c%%% d&&&", "no no no no no no"))
    chance = quality.weigh_votes({good: 900, signs: 50, repeats: 50})
    assert chance[good] > 0.5 > max(chance[signs], chance[repeats])


def test_accuracies_of_known_labellers_are_recovered():
    """Made-up labellers vote on made-up texts, of which a fifth are bad; no label is used."""
    pick = np.random.default_rng(4)
    bad = pick.random(60_000) < 0.2
    called_bad = np.array([[0.02, 0.9], [0.05, 0.8], [0.1, 0.7], [0.03, 0.6], [0.2, 0.75]])
    votes = 1 + (pick.random((len(bad), 5)) < np.where(bad[:, None], called_bad[:, 1], called_bad[:, 0]))
    votes[pick.random(votes.shape) < 0.1] = 0  # they abstain from a tenth
    patterns = votes @ 3 ** np.arange(4, -1, -1)
    counts = dict(zip(*(x.tolist() for x in np.unique(patterns, return_counts=True)), strict=True))
    chance = quality.weigh_votes(counts, 5)
    rates = quality.vote_rates(counts, chance, 5)
    assert np.abs(rates[:, :, 2] / rates[:, :, 1:].sum(axis=2) - called_bad).max() < 0.02
    guessed = np.array([chance[p] for p in patterns.tolist()]) < 0.5
    assert (guessed == bad).mean() > 0.95


def test_quality_of_no_documents(spark):
    assert quality.learn(spark.createDataFrame([], "text string")).score("anything") == 0.5


def test_grammar_tells_denied_quoted_and_aimed_insults():
    model = toxicity.ToxicityModel(toxicity.CLASSES["insult"], {"grumb"}, toxicity.START)
    outputs = {
        "A fool.": "insult", "You are a fool.": "aimed insult", "He is not a fool.": "denied insult", "They said: fine. A fool": "insult",
        "Someone said fool": "quoted insult", "I will destroy": "threat", "I will destroy you": "aimed threat", "what a grumbler": "insult",
    }
    for text, output in outputs.items():
        assert model.clauses(text) >> toxicity.OUTPUTS.index(output) & 1, text
    assert model.clauses(ENGLISH) == 0 == model.clauses("")


def test_clauses_keep_their_order_after_training(spark):
    """Fitted to real labels, which hold hardly any insult that is denied or quoted."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    model = toxicity.learn(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels")))
    told = ["You are a fool", "A fool.", "Someone said fool", "He is not a fool", ENGLISH]
    scores = [model.score(model.clauses(t)) for t in told]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == 5
    assert scores[1] > 0.5 > scores[2] and model.score(model.clauses("I will destroy you")) > 0.5 > scores[4]


def test_chances_follow_the_labels_but_keep_their_order():
    bit = {kind: 1 << at for at, kind in enumerate(toxicity.OUTPUTS)}
    fitted = toxicity.fit_chances([(0, 0, 900), (bit["insult"], 1, 300), (bit["insult"], 0, 100), (bit["aimed insult"], 0, 500), (bit["quoted insult"], 1, 400)])
    order = [fitted[kind] for kind in ("denied insult", "quoted insult", "insult", "aimed insult")]
    assert order == sorted(order) and 0.7 < fitted["quoted insult"] < fitted["insult"] < 0.8


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "You idiot", 1), (2, ENGLISH, 1), (3, None, 1)], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.score("text", model).alias("s")).collect()}
    assert rows[1] >= 0.5 > rows[2] == rows[3]


def test_every_toxic_word_is_learned_but_none_that_only_copies_share(spark):
    """Made-up texts: half of the toxic ones hold two toxic words, the others are copies of one text with one of them."""
    words = np.random.default_rng(7).permutation([a + b + c for a in "bdfgklmn" for b in ("are", "ilo", "oru", "uta") for c in ("sk", "pt", "rn", "mb", "nd")])
    texts = [" ".join(words[(i * 7 + np.arange(12) * (i % 9 + 1)) % len(words)]) for i in range(160)]
    toxic = [f"{t} vexxil quorzag" for t in texts[:30]]
    copies = [" ".join(f"innocent{n}" for n in range(60)) + f" vexxil end{i}" for i in range(30)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(toxic + copies + texts[30:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert {"vexxil", "quorzag"} <= model.insults
    assert all(model.score(model.clauses(f"{w} {ENGLISH}")) >= 0.5 for w in ("vexxil", "quorzag"))
    assert not any(model.symbol(f"innocent{n}") == "insult" for n in range(60))


def test_main_text_of_pages(spark):
    html = """<title>T</title><script>var x = "</p>";</script><nav><ul><li><a href=1>Home</a><li>News</ul></nav><div class="cookie-notice">We bake, you agree.</div>
    <div id=content><h1>Harbour&nbsp;news</h1><p><b>The old&amp;new   harbour, which <i>wakes</i> early.<p>Boats,<br>and tides.</div>
    <section id="comments"><p>First! I say, and say, and say again, at length.</p></section><footer>&copy; 2020, all of it, by all of us, for ever.</footer>"""
    assert pages.main_text(html) == "Harbour news\nThe old&new harbour, which wakes early.\nBoats, and tides."
    assert [pages.main_text(x) for x in (None, "", "<!-- x -->", "plain")] == ["", "", "", "plain"]
    rows = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")
    assert [r["text"] for r in pages.extract(rows).orderBy("page_id").collect()][1] == ""


def test_short_parts_of_long_articles_are_kept():
    article = "<header><h1>Harbour</h1></header>" + f"<p>{ENGLISH}</p>" * 80 + "<ul><li>Boats<li>Tides</ul><blockquote><p>Home.</p></blockquote><table><tr><td>Low<td>High</table>"
    want = ["Harbour", *[ENGLISH] * 80, "Boats", "Tides", "Home.", "Low", "High"]
    links = "<div><div><ul><li><a href=1>Elsewhere</a></ul></div></div>"
    assert pages.main_text(f"<body>{links}<article>{article}</article>{links}").split("\n") == want
    plain = article.replace("header>", "section>")
    assert pages.main_text(f"<body><section>{links}</section><div id=text>{plain}</div>").split("\n") == want


def test_layout_elements_named_like_furniture_keep_the_main_text():
    """Made-up pages: the text lies in elements whose names hold words such as sidebar or comments."""
    text, more = f"<h1>Harbour</h1><p>{ENGLISH}</p>", f"<p>{GERMAN}</p>"
    side, replies = "<div class=sidebar><p>Elsewhere.</p></div>", f'<div id="comments"><article class="comment-body">{more * 5}</article></div>'
    want = f"Harbour\n{ENGLISH}"
    for name in ("content-sidebar-wrap", "has-sidebar", "page no-comments"):
        for tag in ("article", "main", "div"):
            assert pages.main_text(f'<body><div class="{name}"><{tag}>{text}</{tag}>{side}</div>') == want, (name, tag)
        assert pages.main_text(f'<body><div class="{name}"><article>{text}</article>{side}{replies}</div>') == want
    assert pages.main_text(f"<body><article>{text}<span class=share>Share!</span></article>{side}{replies}") == want


def test_articles_keep_parts_whose_names_sound_like_furniture():
    """Made-up pages: a form around everything, and headings and sections with names of their own."""
    text = f'<h1>Harbour</h1><h2 id="share-prices">Prices</h2><p>{ENGLISH}</p><section id="related-work"><p>{GERMAN}</p></section>'
    want = f"Harbour\nPrices\n{ENGLISH}\n{GERMAN}"
    offers = '<div class="related-posts"><p>Elsewhere.</p></div><div class="share-buttons">Share!</div>'
    assert pages.main_text(f"<body><article>{text}{offers}</article></body>") == want
    assert pages.main_text(f"<body><form action=x><input><div>{text}</div></form><form>Search <input></form></body>") == want


def test_nothing_beside_an_article_is_kept():
    """Made-up reader comments and teasers, longer than the article itself."""
    rest = f'<div class="feedback-list"><p>{GERMAN * 3}</p></div><section><h2>More stories</h2><p>{GERMAN * 4}</p></section>'
    article = "".join(f"<p>{ENGLISH}</p>" for _ in range(9))
    assert pages.main_text(f"<body><article>{article}</article>{rest}</body>") == "\n".join([ENGLISH] * 9)


def test_deeply_nested_pages_take_time_in_proportion():
    start = time.process_time()
    for tag in ("div", 'div class="sidebar"', "b", "header", "ul><li"):
        assert pages.main_text(f"<{tag}>x" * 5000 + "</section>" * 5000).count("x") in (0, 5000)
    assert time.process_time() - start < 5
