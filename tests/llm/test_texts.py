import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest

from shoplens.llm import pieces, quality
from shoplens.llm.licences import scan_licences
from shoplens.llm.mixing import mix_sources
from shoplens.llm.page_text import LONGEST_NAME, extract_text, short_name
from shoplens.llm.url_rules import PAGE_RULES, RULES_SCHEMA, judge_urls

from .conftest import made_up_text


def test_encoding_restores_every_text(odd_docs):
    model = pieces.read_model()
    rows = pieces.decode_pieces(pieces.encode_texts(odd_docs, model, verify=True), model).collect()
    assert all(r.restored for r in rows)
    assert len(rows) == odd_docs.count()
    assert all(r.decoded == (r.text or "") and bool(r.piece_ids) == bool(r.text) for r in rows)
    assert pieces.encode_texts(odd_docs.where("false"), model).count() == 0


def test_best_path_matches_the_library():
    """The library's own unigram search over the same pieces and scores finds no better path."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto()
    spec.ParseFromString(pieces.read_model())
    table = pieces.PieceTable(pieces.read_model())
    for p in spec.pieces:
        p.score = table.scores.get(p.piece.replace("▁", " "), 0.0)
    spec.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    words = sorted({" " + w for w in "the theatre there thereafter other otherwise unbelievable internationalization été".split()})

    def score(ids):
        return sum(spec.pieces[i].score for i in ids)

    for word, ids in zip(words, table.encode_sorted(words)):
        assert score(np.frombuffer(ids, "<i4").tolist()) == pytest.approx(score(library.encode(word[1:])), rel=1e-5)


def test_memory_grows_with_the_length_of_a_word_not_its_square():
    rng = random.Random(4)
    table = pieces.PieceTable(pieces.read_model())
    # made up for the test: a run of letters as in encoded binary data
    word = " " + "".join(rng.choices("ABCDEFGHabcdefghijklmnop0123456789+/", k=10_000))
    tracemalloc.start()
    try:
        (ids,) = table.encode_sorted([word])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert table.decode(np.frombuffer(ids, "<i4").tolist()).decode() == word[len(table.prefix) :]
    assert peak < 5_000_000


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good = [made_up_text(rng, 60) for _ in range(300)]
    bad = [re.sub(r"\s", "!! ", made_up_text(rng, 60)).upper() for _ in range(100)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)] + [(900, None, 1), (901, "", None), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = {r.doc_id: r.score for r in quality.score_texts(docs, model).collect()}
    assert len(scored) == len(rows) and all(0 <= s <= 1 for s in scored.values())
    right = [(scored[i] >= quality.CUT) == bool(q) for i, _, q in rows[:400] if i % 2]
    assert sum(right) >= 0.97 * len(right)
    assert quality.keep_good_texts(docs, model).columns == docs.columns
    nothing = docs.where("false")
    assert quality.score_texts(nothing, quality.train(nothing, nothing)).count() == 0


def test_the_risk_does_not_fall_below_zero():
    rng = np.random.default_rng(0)
    good = rng.normal(1, 1, (40, quality.FEATURES))
    mixed = np.vstack([rng.normal(1, 1, (60, quality.FEATURES)), rng.normal(-1, 1, (40, quality.FEATURES))])
    good[:, -1] = mixed[:, -1] = 1
    model = quality.fit(good, mixed, 0.6)
    assert model.raw(mixed)[:60].mean() > 0 > model.raw(mixed)[60:].mean()


def test_licence_phrases_and_notices(spark):
    texts = [
        "Under the MIT\nLicense, or: mit-license. CC BY 4", "permission is hereby granted, free of charge, to any person getting a copy of this software",
        "gnu general licence", None, "", "the license of mit", "Apache apache LICENSE apache license",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    rows = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert [rows[i].n_base for i in range(7)] == [3, 0, 0, 0, 0, 0, 2]
    assert (rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (2, 7, "cc-by,mit")
    assert (rows[1].labels, rows[1].base_labels, rows[1].n_words) == ("mit", "", 16)
    assert 0.8 <= rows[1].score < 1 and rows[6].score == 1 and rows[4].n_words == 0
    assert rows[3].first_word is None and rows[5].labels == ""
    assert scan_licences(docs.where("false")).count() == 0


def test_notices_need_their_distinguishing_word_and_may_be_wrapped(spark):
    texts = {
        "under the GNU General Public License": "gpl", "licensed under CC BY 4.0": "cc-by",
        "released under the Apache License": "apache", "subject to the terms of the Eclipse Public License": "",
        "GNU Lesser General\nPublic License": "lgpl", "licensed under\n\nCC BY-NC 4.0": "cc-by,cc-by-nc",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided": "bsd",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_licences(docs).sort("doc_id").collect()] == list(texts.values())


def test_plain_sentences_get_no_licence(spark):
    texts = [
        "The report was released under embargo by MIT.",
        "Permission is granted to any person obtaining a copy of this film, and hereby to film free of noise and charge.",
        "Use in source and in binary, with or without modification and redistribution, of these forms are permitted.",
    ]
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in rows] == [""] * 3


def test_longest_url_rule_wins(spark):
    rng = random.Random(2)
    hosts = ["com", "example.com", "www.example.com", "Sub.WWW.example.com", "badexample.com", "a.net", "x.org", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/1', '/en', '/es/?q=/en/', '/fr/a#b', '?x', '#/en/'])}" for _ in range(300)]
    urls += [None, "", "example.com/en/", "https://example.com/en/://net/es/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = PAGE_RULES + [("allow", "example.com", "/en/1"), ("block", "example.com", "/en/1"), ("block", None, "/")]
    for row in judge_urls(pages, spark.createDataFrame(rules, RULES_SCHEMA)).collect():
        rest = (row.url or "").partition("://")[2]
        host, path = re.match(r"[^/?#]*", rest)[0], re.match(r"[^/?#]*([^?#]*)", rest)[1]
        host = host.lower()
        fits = [
            (len(h), len(p), h + p, action) for action, h, p in sorted(PAGE_RULES + [("allow", "example.com", "/en/1")])
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict), row.url
    assert judge_urls(pages.where("false"), spark.createDataFrame(rules, RULES_SCHEMA)).count() == 0


def test_mixture_meets_quota_limit_and_entropy(spark):
    sizes = {"big": 3000, "mid": 600, "small": 60, None: 300}
    rows = [(n, "w " * 10, s) for n, s in enumerate(s for s, k in sizes.items() for _ in range(k))]
    docs = spark.createDataFrame(rows + [(9999, None, "silent")], "doc_id long, text string, source string")

    def words(mixed):
        return {r.source: r["count"] * 10 for r in mixed.groupBy("source").count().collect()}

    whole = words(mix_sources(docs, max_repeats=3.0))
    assert whole["big"] == 30_000 and whole["small"] == pytest.approx(1800, abs=10) and whole["silent"] == 10
    even = words(mix_sources(docs, target_entropy=float(np.log(4)), budget=4000))
    assert all(even[s] == pytest.approx(1000, abs=10) for s in sizes)
    target = mix_sources(docs, target_entropy=1.1, budget=20_000)
    share = np.array([words(target)[s] for s in sizes]) / 20_000
    assert -(share * np.log(share)).sum() == pytest.approx(1.1, abs=0.01)
    passes = target.where("pass_no = 1").select("doc_id")
    assert passes.count() == passes.distinct().count()
    assert mix_sources(docs.where("false")).count() == 0


def test_documents_without_words_join_whole_passes_only(spark):
    rows = [(n, "two words" if n % 2 else None, "web", n, n) for n in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, name int, _u int"), budget=500).collect()
    assert sorted(r.doc_id for r in mixed if r.pass_no == 1) == list(range(400))
    assert len(mixed) == 450 and all(r.text for r in mixed if r.pass_no == 2)
    assert len({(r.pass_no, r.pass_order) for r in mixed}) == 450 and all(r.name == r["_u"] == r.doc_id for r in mixed)


def test_article_text_without_furniture(spark):
    def page(n, body):
        return (
            f"<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li>Home<li>News</ul></nav>"
            f"<div class='cookie-notice'>We use cookies</div>{body}<div class=comments><p>first!</p></div>"
            f"<footer>&copy; {n}</footer></body></html>"
        )

    rows = [
        (1, "http://a.org/1", page(1, "<article><h1>One &amp; two</h1><p>Some <b>bold</b>\n text<br>here<p>more</article>")),
        (2, "http://a.org/2", page(2, "<article><h1>Other</h1><p>x</p><aside>ad</aside><ul><li>i<li>j</ul></article>")),
        *[(n, f"http://b.org/{n}", page(n, f"<div><p>Terms apply</p><h2>Story {n}</h2><p>It was {n}</p></div>")) for n in (3, 4, 5)],
        (6, None, None), (7, "http://c.org", "plain &lt;text&gt;"), (8, "http://c.org", ""), (1, "http://a.org/1", "<p>again"),
    ]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {(r.page_id, r.text) for r in got}
    assert len(got) == len(rows)
    assert (1, "One & two\n\nSome bold text here\n\nmore") in texts and (2, "Other\n\nx\n\ni\n\nj") in texts
    assert {(n, f"Story {n}\n\nIt was {n}") for n in (3, 4, 5)} <= texts
    assert {(6, ""), (7, "plain <text>"), (8, "")} <= texts


def page_texts(spark, pages):
    rows = [(n, url, f"<html><body>{body}</body></html>") for n, (url, body) in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).sort("page_id").collect()]


def test_pages_without_an_article_element_keep_their_text_beside_pages_with_one(spark):
    pages = [("http://a.org", f"<article><p>Story {n}</p></article><p>Outside</p>") for n in range(3)]
    pages += [("http://a.org", f"<div><h2>Plain {n}</h2></div><div>Terms</div>") for n in range(3)]
    assert page_texts(spark, pages) == [f"Story {n}" for n in range(3)] + [f"Plain {n}" for n in range(3)]


def test_copies_of_a_page_keep_their_story(spark):
    story = "A long story that was copied word for word to several addresses"
    copies = [("http://a.org", f"<p>{story}</p><div>Views: {n}</div>") for n in range(4)]
    assert page_texts(spark, copies) == [f"{story}\n\nViews: {n}" for n in range(4)]
    others = [("http://b.org", f"<h2>News {n}</h2><p>Something else happened on day {n}</p><div>Terms</div>") for n in range(4)]
    quoted = [("http://b.org", f"<h2>Quoted</h2><blockquote>{story}</blockquote><div>Terms</div>")] * 3
    assert page_texts(spark, others + quoted)[3:] == ["News 3\n\nSomething else happened on day 3"] + [f"Quoted\n\n{story}"] * 3


def test_class_names_do_not_hide_articles(spark):
    bodies = [
        "<article class='post category-social'><p>Text</p></article>", "<div class='content no-sidebar'><p>Text</p></div>",
        "<main class='with-sidebar'><p>Text</p></main>", "<main class='search'><p>Text</p></main>",
        "<div class='sidebar-layout'><article><p>Text</p><div class='share'>Share</div></article><p>Links</p></div>",
        "<main><article><p>Text</p></article><div class='comments'><article><p>First!</p></article></div></main>",
    ]
    assert page_texts(spark, [(f"http://{n}.org", body) for n, body in enumerate(bodies)]) == ["Text"] * len(bodies)


def test_model_path_comes_from_the_environment():
    assert pieces.read_model() == pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def test_unclosed_tags_are_read_in_linear_time(spark):
    """Broken markup made up for the test: a megabyte each of tags, quotes and elements that never close."""
    broken = ["<a " * 350_000 + "'>", "<a '\"" * 200_000, "<!" * 500_000, "<script " * 120_000, "<p>Text stays.</p>" + "<div \"" * 150_000, "<div>deep " * 100_000]
    pages = spark.createDataFrame([(n, "http://a.example/", html) for n, html in enumerate(broken)], "page_id long, url string, html string")
    begun = time.monotonic()
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert time.monotonic() - begun < 120
    assert len(texts) == len(broken) and texts[4].startswith("Text stays.")


def test_long_names_stay_apart():
    first, second = (short_name("column wide " * 5 + end) for end in ("left", "right"))
    assert first != second and len(first) == len(second) == LONGEST_NAME and short_name("menu") == "menu"
