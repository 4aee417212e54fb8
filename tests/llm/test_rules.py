"""Contamination, quality rules, quality ranking, cross-entropy, page text and archives."""

import hashlib
import math
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from mentionflow.llm import contamination as search
from mentionflow.llm.cross_entropy import PRIOR, cross_entropy_difference
from mentionflow.llm.line_frequency import apply_quality_rules, remove_frequent_lines
from mentionflow.llm.page_text import extract_text, labelled_tree, main_text, page_blocks
from mentionflow.llm.quality import quality_scores, text_features
from mentionflow.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, source string, score string"
PROSE = [f"Item {k} " + " ".join(f"word{k * j % 97}" for j in range(1, 60)) + "." for k in range(1, 41)]


@pytest.mark.parametrize("block", [20_000, 2])
def test_contamination(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    passage = " ".join(f"t{k}" for k in range(15))
    items = spark.createDataFrame([(2, passage), (10, "Short one"), (7, None), (None, "lone words"), (2, passage)], "item_id long, text string")
    docs = [(1, f"x {passage.upper()}; y", "a", ""), (2, "short, ONE " + "z " * 38, "a", ""), (3, "short " + "one" * 2, "b", ""), (4, None, None, None), (5, "lone words", "b", "")]
    rows = {r.doc_id: r for r in search.contamination(spark.createDataFrame(docs, DOCS), items).collect()}
    assert [(rows[k].n_words, rows[k].n_hit, rows[k].n_items, rows[k].contaminated) for k in range(1, 6)] == [
        (17, 15, 1, True), (40, 2, 1, True), (2, 0, 0, False), (0, 0, 0, False), (2, 2, 0, True)
    ]
    assert rows[2].items_sha256 == hashlib.sha256(b"10").hexdigest()


@pytest.mark.parametrize("block", [20_000, 1])
def test_contamination_keeps_rows_with_the_same_id_apart(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    items = spark.createDataFrame([(1, "short one"), (2, "other item")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a short one", "", ""), (1, "a short one", "", ""), (1, "b other item c", "", "")], DOCS)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in search.contamination(docs, items).collect()) == [(1, 3, 2, 1), (1, 3, 2, 1), (1, 4, 2, 1)]
    assert search.contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in search.contamination(docs, items.limit(0)).collect()] == [0, 0, 0]


def test_proximity_search_finds_words_in_any_order(spark):
    docs = spark.createDataFrame([(1, "blue x whale", "", ""), (2, "whale far far far far blue", "", ""), (3, "whale blue", "", "")], DOCS)
    items = spark.createDataFrame([(1, "whale blue")], "item_id long, text string")
    found = search.find_phrases(search.positional_index(docs), items, within=2).where("size(hits) > 0")
    assert sorted(r.doc_id for r in found.collect()) == [1, 3]


def test_proximity_search_ignores_nearer_words_of_other_documents(spark):
    docs = spark.createDataFrame([(1, "p x", "", ""), (2, "y q q x", "", ""), (3, "x p", "", "")], DOCS).coalesce(1)
    items = spark.createDataFrame([(1, "x y")], "item_id long, text string")
    found = search.find_phrases(search.positional_index(docs), items, within=5).where("size(hits) > 0")
    assert [r.doc_id for r in found.collect()] == [2]


def test_text_figures_and_repeated_lines(spark):
    menu = "Home News Sport Weather Travel Food Shop Login Help About " * 9
    texts = [PROSE[0], "", None, "a b c " * 40, "#one | two\n#one | two\n\n", *(f"{menu}\n{k} tail" for k in range(30))]
    rows = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame([(i, t, "host", "") for i, t in enumerate(texts)], DOCS)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.split()]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        figures = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert figures == (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words)
    assert rows[0].kept and not any(rows[i].kept for i in range(1, len(texts)))


def test_lines_of_many_texts_deplete_documents_but_copies_do_not(spark):
    shared = "\n".join(PROSE[:3])
    rows = [(i, f"{shared}\nown{i}", "big", "") for i in range(25)] + [(100 + i, PROSE[9], "copies", "") for i in range(25)]
    kept = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any(kept[i] for i in range(25)) and not any(kept[100 + i] for i in range(25))


def test_frequent_lines_are_removed_from_texts_by_documents_of_a_host(spark):
    rows = [(i, f"Menu | Login\n\nown {i}\n MENU |login ", "a", "") for i in range(21)] + [(100 + i, "Menu | Login\nrest", "b", "") for i in range(20)]
    rows += [(200 + i, PROSE[9], None, "") for i in range(21)] + [(300 + i, PROSE[9], "", "") for i in range(20)] + [(400, None, "a", ""), (0, "Menu | Login", "a", "")]
    docs = spark.createDataFrame(rows + rows[:3] + rows[-22:-2] * 2, DOCS)
    texts = sorted((r.doc_id, r.text) for r in remove_frequent_lines(docs).collect())
    assert texts == sorted(
        [(i, f"\nown {i}") for i in range(21)] + [(100 + i, "Menu | Login\nrest") for i in range(20)]
        + [(200 + i, "") for i in range(21)] + [(300 + i, PROSE[9]) for i in range(20)] + [(400, ""), (0, "")]
    )
    kept = {(r.doc_id, r.kept) for r in apply_quality_rules(docs).collect() if 200 <= r.doc_id < 400}
    assert kept == {(200 + i, False) for i in range(21)} | {(300 + i, True) for i in range(20)}


def test_held_out_quality(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_scores(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_scores_follow_from_all_pairs_of_labelled_documents(spark):
    """Against the same model fitted to every single pair. The texts are made up for the test."""
    rng = np.random.default_rng(3)
    good = {i: int(rng.random() < 0.6) for i in range(150)}
    texts = {i: " ".join(f"w{k}" for k in rng.integers(0, 40 + 20 * good[i], 50)) + "#" * int(rng.integers(0, 12 - 5 * good[i])) for i in good}
    docs = spark.createDataFrame([(i, text, "", "") for i, text in texts.items()], DOCS).repartition(3)
    rows = {r.doc_id: r for r in quality_scores(docs, spark.createDataFrame(list(good.items()), "doc_id long, quality int")).collect()}
    learnt = [i for i in good if not rows[i].held_out]
    features, kind = text_features(pa.array([texts[i] for i in learnt])), np.array([good[i] for i in learnt])
    z = np.clip((features - features.mean(0)) / np.maximum(features.std(0), 1e-6), -6, 6)
    x = np.hstack([z, z * z])
    gaps, weights = (x[kind == 1][:, None] - x[kind == 0][None, :]).reshape(-1, x.shape[1]), np.zeros(x.shape[1])
    for _ in range(30):
        miss = 1 / (1 + np.exp(gaps @ weights))
        curvature = (gaps * (miss * (1 - miss))[:, None]).T @ gaps / len(gaps) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, miss @ gaps / len(gaps) - 1e-3 * weights)
    strengths = x @ weights
    cut = np.sort(strengths)[(kind == 0).sum() - 1 :][:2].mean()
    expected = 1 / (1 + np.exp(-(strengths - cut + np.log(3 / 7))))
    assert np.abs(expected - [rows[i].score for i in learnt]).max() < 0.02
    assert sum(rows[i].predicted == 0 for i in learnt) == (kind == 0).sum()


def test_scores_without_labels_or_documents(spark):
    docs, labels = spark.createDataFrame([(1, None, "", ""), (2, "fine text", "", "")], DOCS), spark.createDataFrame([], "doc_id long, quality int")
    assert [r.predicted for r in quality_scores(docs, labels).collect()] == [1, 1]
    assert quality_scores(docs.limit(0), labels).count() == 0
    assert cross_entropy_difference(docs.limit(0), labels).count() == 0


def test_documents_like_the_targets_score_lower(spark):
    rows = [(i, ("tiger lion zebra " if i % 2 else "0x9f 77 !! ") * 20, "", "") for i in range(20)] + [(50, None, "", "")]
    targets = spark.createDataFrame([(1,), (3,), (None,), (3,)], "doc_id long")
    scores = {r.doc_id: r for r in cross_entropy_difference(spark.createDataFrame(rows, DOCS), targets).collect()}
    assert max(scores[i].score for i in range(1, 20, 2)) < min(scores[i].score for i in range(0, 20, 2))
    assert scores[50].score is None and scores[50].n_tokens == 0


def test_losses_follow_from_counts_of_words_and_pairs(spark):
    texts = ["a b A c", "b a", None, " \n", "c c c c", "a b a c", "d", " ".join(f"w{k}" for k in range(5000))]
    docs = spark.createDataFrame([(i, text, "", "") for i, text in enumerate(texts)], DOCS).repartition(3)
    found = {r.doc_id: r for r in cross_entropy_difference(docs, spark.createDataFrame([(0,), (4,)], "doc_id long")).collect()}
    runs = {i: ["", *(text or "").lower().split(), ""] for i, text in enumerate(texts) if (text or "").split()}
    words, pairs = ([Counter(x for i in ids for x in part(runs[i])) for ids in (runs, (0, 4))] for part in (lambda run: run[1:], lambda run: zip(run, run[1:])))
    assert sorted(found) == list(range(len(texts))) and found[2].score is None and found[3].score is None
    for i, run in runs.items():
        background = target = 0.0
        for pair in zip(run, run[1:]):
            word = words[0][pair[1]] / words[0].total()
            background -= math.log((pairs[0][pair] + PRIOR * word) / (words[0][pair[0]] + PRIOR))
            word = (words[1][pair[1]] + PRIOR * word) / (words[1].total() + PRIOR)
            target -= math.log((pairs[1][pair] + PRIOR * word) / (words[1][pair[0]] + PRIOR))
        assert found[i].n_tokens == len(run) - 2
        assert (found[i].background_loss, found[i].target_loss) == pytest.approx((background / (len(run) - 1), target / (len(run) - 1)))


def test_page_text(spark):
    html = (
        "<head><title>T</title></head><nav><a href=x>Home</a></nav><div class='ad'>Buy now, it is cheap!</div><article><h1>Big &amp; small</h1>"
        "<p>First  <b>bold</b>\n text.<p>Second.<aside>More from us</aside><form>Mail <input></form></article><section id=comments><p>"
        + "nice " * 50 + "</p></section><footer>&copy; site</footer><script>var a='<p>x</p>'</script>"
    )
    plain = "<div><p>" + "long text " * 30 + "</p><p>" + "more text " * 30 + "</p></div>"
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", plain)]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Big & small\n\nFirst bold text.\n\nSecond." and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[4].text == ("long text " * 30).strip() + "\n\n" + ("more text " * 30).strip()


@pytest.mark.parametrize("tag", ["<svg-icon name=x></svg-icon>", "<button-group>", "<svg/>", "<math />", f"<img alt='{'x' * 12_000} > y'>", "<svg a='/>'><p>no</svg>", "<i don't>"])
def test_text_after_a_tag_stays(tag):
    assert "".join(block[0] for block in page_blocks(f"<article>{tag}<p>It's all here.</p></article>")) == "It's all here."


def test_page_text_depends_on_words_and_links_where_names_mislead():
    text, links = "long text " * 20, "<ul>" + "<li><a href=x>Other page</a></li>" * 4 + "</ul>"
    pages = [
        f"<div class='content with-sidebar'><p>{text}</div>", f"<section id='related-work'><p>{text}</section>",
        f"<div class=sidebar><p>{text}<article><p>{text}</article></div>", f"<main>{links}<p>{text}{links}</main>",
    ]
    tree = labelled_tree()
    assert [main_text(page, tree) for page in pages] == [text.strip()] * 4
    assert main_text("<main><h2><a href=x>Title</a></h2><p>Short text.</main>", tree) == "Title\n\nShort text."


def test_page_text_leaves_out_comments_notices_and_adverts_in_any_markup():
    """All pages are made up for the test."""
    text, tree = "A long text about the matter at hand. " * 10, labelled_tree()
    for part in ("section class='comments'", "div class=comment-list", "div id='cookie-notice'", "div class='box adSlot'"):
        assert main_text(f"<article><p>News.</p><{part}><article><p>{text}</article></{part.split()[0]}></article>", tree) == "News."
    assert main_text(f"<article><section class='social'><p>{text}</section></article>", tree) == text.strip()
    assert main_text("<div><p>It rained.</p><p>We stayed at home all day.</p><p>Then it was dry.</p></div>", tree) == (
        "It rained.\n\nWe stayed at home all day.\n\nThen it was dry."
    )


@pytest.mark.parametrize("part", ["<div ", '<a b="', "<p a='\">", "<script ", "<!--", "<!", "</ul>", "<svg a='"])
def test_malformed_pages_take_linear_time(part):
    """A million characters of broken markup, made up for the test; work that grows with the square would take hours."""
    start = time.process_time()
    page_blocks("<div>" * 50_000 + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_text_after_an_endless_tag_stays():
    assert [block[0] for block in page_blocks("<p>One <b>two</b></p><p a='>Three</p><p>four < five <")] == ["One two", "Three", "four < five <"]


def test_page_text_of_an_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, text int")).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 25, 5000, 700])
def test_archives_return_every_page_from_any_split(spark, tmp_path, block_bytes):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"  # made up: a record inside a page
    pages = [None, "", "a" * 99, "a" * 99, "b" * 100, "b" * 100, inner * 3, "x" * 3000 + inner, "WARC/1.1\r\n" * 30, inner * 90, "é" * 60, "é" * 60]
    table = spark.createDataFrame([(i, f"http://x/{i}", html, "x") for i, html in enumerate(pages)], "page_id long, url string, html string, digest string")
    write_archives(table.coalesce(2), str(tmp_path / "archives"))
    found = {int(r.record_id[10:-1]): r for r in read_archives(spark, str(tmp_path / "archives"), block_bytes).collect()}
    assert sorted(found) == list(range(len(pages)))
    for i, html in enumerate(pages):
        payload = (html or "").encode()
        first = pages.index(html) if len(payload) >= 100 else i
        assert (found[i].payload_digest, found[i].payload_bytes) == (hashlib.sha256(payload).hexdigest(), len(payload))
        assert found[i].refers_to == (None if first == i else f"<urn:page:{first}>")
        assert found[i].payload is None if first != i else bytes(found[i].payload) == payload


def test_pipeline_drops_a_copy_with_a_passage_appended(spark):
    text = " ".join(f"w{k}" for k in range(100))
    docs = spark.createDataFrame([(1, text, "", ""), (2, text + " more" + " ".join(f" v{k}" for k in range(19)), "", ""), (3, PROSE[0], "", "")], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()) == [1, 3]


def test_pipeline_keeps_document_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.dtypes == docs.dtypes, name
        assert 0 < left.count() < docs.count() or name == "repeated text"
    assert corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count() > 100
