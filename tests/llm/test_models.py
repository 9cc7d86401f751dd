"""Models and text readers: brute force on small cases, and accuracy on held-out documents."""

import math
import os
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import sentencepiece
from llm.helpers import ROWS, documents

from workhours.llm import html_extraction, jobs, language_id, language_model, pieces, rule_ensemble
from workhours.llm import hidden_markov as hmm


def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_equal_the_library(spark):
    own = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for r in pieces.encode_documents(documents(spark), piece_model()).collect():
        text = next(t for d, t, _ in ROWS if d == r.doc_id) or ""
        assert r.ids == own.encode(text) and r.round_trip and r.n_tokens == len(r.ids)


def test_a_stream_settles_ids_early():
    model = pieces.encoder(piece_model()).model
    text = "▁the▁quick▁brown▁fox" * 50
    stream = pieces.ViterbiStream(model)
    ids, longest = [], 0
    for at in range(0, len(text), 5):
        ids += stream.push(text[at : at + 5])
        longest = max(longest, len(stream.text))
    assert longest <= 3 * model.longest
    ids += stream.finish()
    assert np.array(ids, np.uint32).tobytes() == pieces.segment(model, text)


def test_rules_score_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = jobs.quality_scores(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_rule_columns_equal_the_trained_rules(spark):
    docs = documents(spark)
    x = np.array([r.s for r in docs.select(rule_ensemble.statistics(docs.text).alias("s")).collect()])
    assert np.isfinite(x).all()
    model = rule_ensemble.RuleEnsemble(-0.5, ((1.5, ((0, 20.0, True), (2, 0.1, False))), (-2.0, ((7, 0.2, True),))))
    total = -0.5 + sum(w * rule_ensemble.holding(x, r) for w, r in model.rules)
    found = [r.score for r in rule_ensemble.score(docs, model).collect()]
    assert np.allclose(found, 1 / (1 + np.exp(-total)))
    assert rule_ensemble.fit(docs, spark.createDataFrame([], "doc_id long, quality int")).rules == ()


def test_languages_of_held_out_texts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = jobs.languages(spark, root).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.93


def test_texts_without_letters_have_no_language(spark):
    network = language_id.train([b"the cat", b"le chat"], ["en", "fr"], epochs=1)
    docs = documents(spark, [(1, None, None), (2, "12 - 3", None), (3, "a", None), (4, "é" * 70_000, None)])
    found = {r.doc_id: r for r in language_id.identify(docs, network).collect()}
    assert [found[k].lang_pred == "und" for k in (1, 2, 3, 4)] == [True, True, False, False]


def test_nothing_to_learn_a_language_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.fit(docs) is None and language_id.fit(docs.where("false")) is None
    assert [tuple(r) for r in language_id.identify(docs, None).collect()] == [(1, "und", 0.0)]
    assert language_id.identify(docs.where("false"), None).count() == 0


def test_network_gradients():
    network = language_id.ByteNetwork.new(["a", "b"], seed=1)
    rows, labels = np.random.default_rng(0).integers(0, 256, (3, language_id.WINDOW)).astype(np.uint8), np.array([0, 1, 1])
    loss = lambda: -np.log(network.probabilities(rows)[np.arange(3), labels]).mean()
    for parameter, gradient in zip(network.parameters(), network.gradients(rows, labels)):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = parameter[place]
        parameter[place] = old + 1e-2
        above = loss()
        parameter[place] = old - 1e-2
        assert np.isclose((above - loss()) / 2e-2, gradient[place], rtol=0.1, atol=1e-3)
        parameter[place] = old


def test_hidden_markov_against_all_paths():
    model = hmm.HiddenMarkov(
        np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.1], [0.3, 0.3], [0.2, 0.6]])
    )
    sequences = [np.array([0, 1, 2, 2]), np.array([2]), np.array([1, 0])]
    want = hmm.Expectations.none(3, 2)
    for k, s in enumerate(sequences):
        paths = {}
        for p in product(range(2), repeat=len(s)):
            steps = [model.move[a, b] * model.emit[o, b] for a, b, o in zip(p, p[1:], s[1:])]
            paths[p] = model.start[p[0]] * model.emit[s[0], p[0]] * math.prod(steps)
        assert np.isclose(hmm.likelihoods(model, sequences)[k], math.log(sum(paths.values())))
        for p, chance in paths.items():
            share = chance / sum(paths.values())
            want.start[p[0]] += share
            for a, b in zip(p, p[1:]):
                want.move[a, b] += share
            for o, state in zip(s, p):
                want.emit[o, state] += share
    got = hmm.expect(model, sequences)
    assert np.allclose(got.start, want.start) and np.allclose(got.move, want.move) and np.allclose(got.emit, want.emit)


def test_language_model_counts_and_gain(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    learnt = lambda doc: zlib.crc32(str(doc).encode()) % 5 != 1
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for doc, words in texts.items() if learnt(doc) for w in words)
    total = sum(counts.values())
    rows = jobs.language_model_scores(spark, f"{data_dir}/odd").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not learnt(r.doc_id), len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words) and math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_without_training_texts(spark):
    docs = documents(spark)
    rows = language_model.score_corpus(docs, docs.doc_id < 0).collect()
    assert len(rows) == len(ROWS) and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
    assert language_model.score_corpus(docs.where("false"), docs.doc_id > 0).count() == 0


def test_continued_texts_say_nothing_about_starts():
    model = hmm.HiddenMarkov(np.array([1.0, 0.0]), np.array([[0.5, 0.5], [0.25, 0.75]]), np.array([[0.5, 0.5], [0.5, 0.5]]))
    assert np.allclose(model.resting(), [1 / 3, 2 / 3])
    found = hmm.expect(model, [np.array([0, 1]), np.array([1])], np.array([True, False]))
    assert np.allclose(found.start, [1, 0]) and np.allclose(found.emit.sum(axis=0), [1.5 + 1 / 3, 0.5 + 2 / 3])


def two_topics(spark):
    """Texts made up for the test: each topic has two common words and 60 rare ones; the last two texts are unseen."""
    random = np.random.default_rng(3)
    draw = lambda topic: " ".join(f"{topic}{random.integers(2)} {topic}rare{random.integers(60)}" for _ in range(40))
    rows = [(k, draw("ab"[k % 2])) for k in range(100)]
    pure = " ".join(f"arare{k}" for k in range(40))
    mixed = " ".join(f"{'ab'[k % 2]}rare{k}" for k in range(40))
    return spark.createDataFrame([*rows, (100, pure), (101, mixed)], "doc_id long, text string")


def test_rare_words_have_states_of_their_own(spark):
    docs = two_topics(spark)
    found = {r.doc_id: r for r in language_model.score_corpus(docs, docs.doc_id < 100, common=4).collect()}
    gains = {k: found[k].score - found[k].base_score for k in (100, 101)}
    assert gains[100] > gains[101] + 5


def test_scores_equal_a_plain_forward_recursion(spark):
    docs = two_topics(spark).selectExpr("*", "7 as row")
    texts = docs.selectExpr("monotonically_increasing_id() as row", "doc_id", "doc_id < 100 as train", "cast(text as binary) as text")
    counts = language_model.word_counts(texts.where("train"))
    vocabulary = language_model.Vocabulary.of(counts, 100, 4)
    encoded = language_model.stored(language_model.encode(texts, vocabulary), "encoded_texts")
    trained = language_model.train(encoded, vocabulary)
    places = language_model.rare_places(encoded, trained.before).collect()
    expected = {}
    for r in places:
        shares = np.array([r.states >> 8 * k & 255 for k in range(language_model.STATES)]) / 255
        expected[r.word] = expected.get(r.word, 0) + shares
    assert np.allclose(sum(expected.values()), trained.found.emit[language_model.RARE], atol=0.1)

    emissions = {w: language_model.rare_emissions(trained, vocabulary, c[None])[0] for w, c in expected.items()}
    unknown = language_model.rare_emissions(trained, vocabulary, np.zeros((1, language_model.STATES)))[0]
    assert np.allclose(sum(emissions.values()) + unknown, trained.model.emit[language_model.RARE], rtol=0.02)

    common = {h: trained.model.emit[k] for k, h in enumerate(vocabulary.hashes.tolist())}
    scores = {r.doc_id: r.score for r in language_model.score_corpus(docs, docs.doc_id < 100, common=4).collect()}
    for r in docs.collect():
        state, total = trained.model.start @ np.linalg.inv(trained.model.move), 0.0
        words = [language_model.word_hash(w) for w in r.text.encode().split()]
        for emitted in [*({**emissions, **common}[w] for w in words), trained.model.emit[language_model.END]]:
            state = state @ trained.model.move * emitted
            total += math.log10(state.sum())
            state /= state.sum()
        assert math.isclose(scores[r.doc_id], total, rel_tol=1e-4)


def page(k, body):
    return (k, f"https://Site.example/{k}", body)


def test_templates_go_and_articles_stay(spark):
    menu = "<div class='top'><a href='/'>Home</a> <a href='/x'>About us</a></div>"
    plain = [page(k, f"<body>{menu}<div><h2>Title {k}</h2><p>Own  text&nbsp;&amp; more {k}<br>end</div></body>") for k in range(9)]
    article = "<nav>a</nav><article><h1>T</h1><p>same<script>x='</p>'</script> text<p>on</article><div class='comments'><p>no</p></div>"
    rows = [*plain, *(page(k, article) for k in range(10, 19)), (20, None, None), (21, "x", ""), (22, "x", "<p>cut <b>off")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'z' as host", "1 as templates")
    found = {r.page_id: r for r in html_extraction.extract(pages).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "Title 3\n\nOwn text & more 3 end"
    assert found[12].text == "T\n\nsame text\n\non" and found[12].n_chars == len(found[12].text)
    assert (found[20].text, found[21].text, found[22].text) == ("", "", "cut off")


def test_wrappers_named_like_page_parts_keep_their_text(spark):
    side = "<div class='sidebar'><p>Aside</p></div>"
    body = "<div id='page' class='has-sidebar'><div class='content-sidebar-wrap'><p>The long text of page {}</p></div>{}</div>"
    rows = [page(k, body.format(k, side)) for k in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_extraction.extract(pages).collect()} == {k: f"The long text of page {k}" for k in range(9)}


def test_long_comments_go_and_titled_wrappers_stay(spark):
    comments = "<section class='comments'>" + "<div class='comment'><p>A reader's long opinion on this</p></div>" * 10 + "</section>"
    bodies = [f"<article><h1>T</h1><p>Short.</p>{comments}</article>", f"<div><h1>T</h1><p>Short.</p></div>{comments}", f"<div class='widget'><h1>T</h1><p>Short.</p>{comments}</div>"]
    pages = spark.createDataFrame([page(k, b) for k, b in enumerate(bodies)], "page_id long, url string, html string")
    assert [r.text for r in html_extraction.extract(pages).collect()] == ["T\n\nShort."] * 3


def test_templates_of_a_section_go(spark):
    body = "<div><p>Notice of section {}</p></div><div><p>Text {}</p></div>"
    rows = [(k, f"https://site.example/s{k % 12}/{k}", body.format(k % 12, k)) for k in range(72)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_extraction.extract(pages).collect()} == {k: f"Text {k}" for k in range(72)}


def test_boxes_inside_articles_go_if_they_recur_under_different_titles(spark):
    def page(k, title, box):
        text = f"<p>The same first words.</p><div class='x'>{box}</div><p>And then a text about {title}.</p>"
        return k, f"http://a.example/{k}", f"<body><article><h1>{title}</h1>{text}</article></body>"

    # Made up for the test: a box that the site repeats, and copies of one article with a part of its own.
    rows = [page(k, f"Title {k}", "Read our letter") for k in range(12)] + [page(k, "Copied", "Its own part") for k in range(12, 24)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n\n") for r in html_extraction.extract(pages).collect()}
    for k in range(12):
        assert found[k] == [f"Title {k}", "The same first words.", f"And then a text about Title {k}."]
    for k in range(12, 24):
        assert found[k] == ["Copied", "The same first words.", "Its own part", "And then a text about Copied."]
    assert html_extraction.extract(pages.limit(0)).count() == 0


def test_page_texts_equal_the_article_markup(spark, data_dir):
    from html import unescape

    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/odd/pages.parquet").collect()}
    for r in jobs.page_texts(spark, f"{data_dir}/odd").collect():
        inner = re.search(r"<article>(.*?)</article>", pages[r.page_id] or "<article></article>", re.S)[1]
        blocks = [" ".join(unescape(re.sub("</?b>|<br>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", inner)]
        assert r.text == "\n\n".join(b for b in blocks if b)
