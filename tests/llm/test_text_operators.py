import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import attention, language_model, linear_text, mixing, packing, text_sketches, url_rules
from strata.llm.languages import language_of
from strata.llm.main_text import main_text, main_text_of
from strata.llm.subwords import encode_texts, load_vocabulary
from strata.llm.toxicity import toxicity_of
from strata.llm.wordbytes import text_slices, xxh64

FOLDER = os.environ["TOKENIZER_DIR"]


def odd_texts(count):
    """Made-up texts of letters, signs and white space in every order."""
    draw = random.Random(3)
    parts = ["a", "b", "é", "I'm", " ", "  ", "\n", "\t", "\xa0", "1", "'s", "!", "…", "\r\n", "中", "ß ", "😀"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(count)]


def test_ids_equal_the_tokenizer():
    tokenizer, vocabulary = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), load_vocabulary(f"{FOLDER}/byte_bpe_50k.tiktoken")
    texts = odd_texts(3000)
    for first, data, offsets in text_slices(pa.array(texts), 5000):
        ids, begin = encode_texts(data, offsets, vocabulary)
        for k in range(len(offsets) - 1):
            assert ids[begin[k]:begin[k + 1]].tolist() == tokenizer.encode(texts[first + k], add_special_tokens=False).ids


def test_packing_is_gapless_and_complete(spark):
    texts = [*odd_texts(200), None, "word " * 3000, "word " * 3000, "<|endoftext|>x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    pieces = packing.pack_documents(docs, FOLDER, capacity=64).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) == len(ids) and all(p.length == 64 for p in own[1:])
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own)
        total += len(ids)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 64
    assert len(sequences) <= -(-total // 64) * 1.05 + 1
    assert packing.pack_documents(docs.limit(0), FOLDER).count() == 0


def test_longest_rule_wins(spark):
    rules = [("net", "/", "block"), ("a.net", "/x", "allow"), ("a.net", "/x/y", "block"), ("net", "/x/long", "allow"), ("a.net", "/x", "block")]
    urls = ["http://A.net/x", "http://b.a.net/x/y/z?q", "http://net/x/longer", "http://xnet/", "http://net", None, "nothing", "http://a.net/x/long"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame(rules, "host string, path string, action string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, listed, ["page_id"]).collect()}
    assert found == {0: ("a.net/x", "block"), 1: ("a.net/x/y", "block"), 2: ("net/x/long", "allow"), 3: (None, "allow"),
                     4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: ("net/x/long", "allow")}


def test_hosts_that_share_a_key_are_judged_apart(spark):
    """Start pages of one top-level domain share a key; so do repeated pages."""
    listed = spark.createDataFrame([("com", "/", "block"), ("h7.com", "/", "allow")], "host string, path string, action string")
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://h', id % 1000, '.com/') AS url")
    found = {(r.rule, r.verdict): r["count"] for r in url_rules.judge_urls(pages, listed, ["page_id"]).groupBy("rule", "verdict").count().collect()}
    assert found == {("com/", "block"): 2997, ("h7.com/", "allow"): 3}
    assert url_rules.judge_urls(pages.limit(0), listed, ["page_id"]).count() == 0


def paragraphs(text):
    head = text.split("\n")[0][:256]
    first = {head[a:b] for a, b in ((0, 1), (1, 4), (4, 16), (16, 64), (64, 256))} - {""}
    return first | set(re.findall(text_sketches.PARAGRAPH, text[len(head):]))


def test_a_kept_half_is_recognised(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(5000)]
    # Made-up texts without an end of a sentence: two letters, a few words, long lines with and without spaces.
    texts = ["ab", "some words", " ".join(words[:40]), " ".join(words), "".join(words), "中" * 3000]
    docs = spark.createDataFrame([(2 * k, text) for k, text in enumerate(texts)] + [(2 * k + 1, "#" * 40_000) for k in range(6)],
                                 "doc_id int, text string")
    near = {row.doc_id: row.near_edited for row in text_sketches.compare_versions(docs).collect()}
    assert all(near[2 * k] > 0 for k in range(6)) and min(near[6], near[8]) > 0.25
    # An insertion near the start changes few paragraphs of a long line.
    for text in (texts[3], texts[4]):
        a, b = paragraphs(text), paragraphs(text[:300] + "inserted " + text[300:])
        assert len(a & b) > 0.8 * len(a | b)


def test_sketches_recover_all_differences(spark):
    texts = ["\n".join(f"line {i * k}" for i in range(40)) for k in range(1, 6)] + [None, "", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in text_sketches.compare_versions(docs).collect():
        own, other = (texts[(row.doc_id + k) % len(texts)] or "" for k in (0, 1))
        half = len(own) // 2
        for near, text in ((row.near_edited, own[:len(own) - half] + other[:half]), (row.near_next, other)):
            a, b = paragraphs(own), paragraphs(text)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9


def test_digests_that_share_all_cells_are_told_apart(spark):
    a, b = (F.array(F.lit(digest).cast("long"), F.lit(9).cast("long")) for digest in (5, 5 + 2 ** 48))
    row = spark.range(1).select(F.sort_array(text_sketches.differences(a, b)).alias("found"), text_sketches.likeness(a, b).alias("near")).first()
    assert row.found == [5, 5 + 2 ** 48] and abs(row.near - 1 / 3) < 1e-9


def test_article_without_what_surrounds_it():
    page = """<html><head><title>T</title></head><body><header>Site</header><div id="cookie-notice">We use cookies, yes.</div>
    <div class=wrap><div class="post"><h2>Title &amp; more</h2><p>First part, with, commas and some length.<p>Second <a href=x>link</a>
    one.<ul><li>item one<li>item two</ul><script>var t="</p>";</script></div><div class="comments"><p>Nice, great</p></div></div><footer>End</footer>"""
    assert main_text(page) == "Title & more First part, with, commas and some length. Second link one. item one item two"
    assert [main_text(x) for x in (None, "", "plain  text", "<p>x &lt;b&gt;</p><p>z")] == ["", "", "plain text", "x <b> z"]


ARTICLE = "<h1>Title</h1><p>An article, with words.</p><p>And more of it, here.</p>"
FOUND = "Title An article, with words. And more of it, here."


@pytest.mark.parametrize("page", [
    # Made-up pages whose outer elements carry words that elsewhere mark menus and comments.
    f'<div class="content no-sidebar">{ARTICLE}</div>',
    f'<div class="site header-fixed"><div class="menu"><a href=x>Home, start</a></div><div>{ARTICLE}</div></div>',
    f'<body class=menu><div class="post comments-open">{ARTICLE}<div class="comments"><p>Nice, very, very, nice, thanks, a lot.</div></div>',
    f'<main><article>{ARTICLE}</article><div>More stories <a href=1>Link one</a> <a href=2>Link two</a></div></main>',
    f'<article>{ARTICLE}<p class="advert">Buy, buy, buy.</p></article><div id="related"><p>Other, things, to, read.</p></div>',
    f'<article>{ARTICLE.replace("</h1>", " <span class=advert>Buy <span>now</span></span></h1>")}</article>'])
def test_scores_find_the_article(page):
    assert main_text(page) == FOUND


def test_page_texts_of_repeated_and_missing_pages(spark):
    pages = spark.createDataFrame([(1, "u", ARTICLE, 5), (1, "u", ARTICLE, 5), (None, None, None, 5)],
                                  "page_id int, url string, html string, n_chars int")
    found = pages.select("page_id", main_text_of(F.col("html")).alias("text")).collect()
    assert sorted(map(tuple, found), key=repr) == [(1, FOUND), (1, FOUND), (None, "")]
    assert pages.limit(0).select(main_text_of(F.col("html"))).count() == 0


def labelled(spark, count=600):
    """Made-up documents, a third of which hold one of two marker words."""
    draw = random.Random(1)
    rows = []
    for i in range(count):
        words = draw.choices(["sun", "moon", "tree", "river", "stone", "cloud"], k=30)
        if i % 3 == 0:
            words[draw.randrange(30)] = draw.choice(["grumble", "snarl"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id int, text string, label int")


def test_marked_texts_are_told_apart(spark):
    docs = labelled(spark)
    labels = docs.where("doc_id % 5 <> 0").select("doc_id", "label")
    score = toxicity_of(F.col("text"), docs, labels, settings=linear_text.Settings(l1=1.0))
    wrong = docs.where("doc_id % 5 = 0").select((score >= 0.5).cast("int").alias("found"), "label").where("found <> label").count()
    assert wrong <= 2
    nothing = docs.limit(1).select(F.lit(None).cast("string").alias("text"))
    assert 0 <= nothing.select(toxicity_of(F.col("text"), docs, labels)).first()[0] <= 1


def test_rates_reach_the_targets(spark):
    docs = labelled(spark)
    mixed = mixing.mix_documents(docs, docs.select("doc_id", "label"), {0: 0.5, 1: 0.5})
    share = mixed.agg(F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[1]) / F.sum("tokens")).first()[0]
    assert abs(share - 0.5) < 0.01
    assert mixing.take_at_rates(mixed).columns == docs.columns


def members(spark, posteriors):
    return spark.createDataFrame([(100, [1 - p, p]) for p in posteriors], "tokens long, posterior array<double>")


def test_rates_below_one_reach_the_targets_too(spark):
    """Also where the wanted domain is the scarce one, and without touching what is wanted."""
    for posteriors, wanted in (([0.02] * 30 + [0.99] * 70, 0.97), ([0.01] * 99 + [0.99], 0.3), ([0.4, 0.6, 0.9] * 9, 0.8)):
        docs = members(spark, posteriors)
        rate = mixing.fit_rates(docs, np.array([1 - wanted, wanted]), most=1)
        rated = [(r.p, r.rate) for r in docs.select(F.col("posterior")[1].alias("p"), rate.alias("rate")).collect()]
        assert all(0 <= r <= 1 for _, r in rated)
        assert abs(sum(p * r for p, r in rated) / sum(r for _, r in rated) - wanted) <= 0.002
        assert max(r for _, r in rated) > 0.97


def test_targets_out_of_reach_are_reported(spark):
    with pytest.warns(UserWarning, match="no rates found"):
        mixing.fit_rates(members(spark, [0.5, 0.6, 0.7]), np.array([0.03, 0.97]), most=1)


def test_fewest_phrases_win(spark):
    samples = {"en": "the river runs by the old stone house and the trees " * 3, "de": "der fluss rauscht am alten haus und die bäume " * 3}
    texts = [(0, "by the trees and the house"), (1, "und die alten bäume am fluss"), (2, None), (3, "12 - 34"), (4, "")]
    found = spark.createDataFrame(texts, "doc_id int, text string").select("doc_id", language_of(F.col("text"), samples).alias("x")).collect()
    assert {r.doc_id: r.x.lang for r in found} == {0: "en", 1: "de", 2: "und", 3: "und", 4: "und"}


def _word_hash(word):
    data = np.frombuffer(word.encode(), np.uint8)
    return int(xxh64(data, np.array([0]), np.array([len(data)])).view(np.int64)[0])


def test_baseline_is_exact_for_frequent_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 0.02)
    docs = labelled(spark, 200).union(spark.createDataFrame([(1000, None, 0), (1001, "Unseen words", 0)], "doc_id int, text string, label int"))
    found = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 10 == 1, f"{FOLDER}/byte_bpe_50k.tiktoken").collect()}
    split = {r.doc_id: [*(r.text or "").lower().split(), ""] for r in docs.collect()}
    seen = [word for i, words in split.items() if i % 10 != 1 for word in words]
    count = {word: seen.count(word) for word in set(seen)}
    for i, words in split.items():
        base = sum(np.log10((count.get(w, 0) + 0.1) / (len(seen) + 0.1 * (len(count) + 1))) for w in words)
        assert abs(found[i].base_score - base) < 1e-6 and found[i].n_known == sum(w in count for w in words)
        assert found[i].n_tokens == len(words) and found[i].train_tokens == len(seen) and found[i].score < 0


def test_the_254_most_frequent_subwords_are_told_apart():
    ids = np.arange(1000)
    class_of, _, share = language_model.subword_classes(ids, 2000 - ids, 50_000, texts=10)
    assert len(set(class_of[:254])) == 254 and set(class_of[254::2]) == {255} and set(class_of[255::2]) == {256}
    assert len(share) == 257 and abs(share.sum() - 1) < 1e-9


def test_scores_do_not_depend_on_which_words_are_frequent(spark, monkeypatch):
    docs = labelled(spark, 200).union(spark.createDataFrame([(1001, "Unseen words", 0)], "doc_id int, text string, label int"))
    found = []
    for share in (2.0 ** -20, 1.0):
        monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
        scored = language_model.score_documents(docs, F.col("doc_id") % 10 == 1, f"{FOLDER}/byte_bpe_50k.tiktoken")
        found.append([r.score for r in scored.orderBy("doc_id").collect()])
    assert np.allclose(*found, atol=1e-6)


def test_words_that_occur_twice_in_four_million_tokens_are_not_joined(spark, monkeypatch):
    """Only words that are looked up in every task take no room in the stored scores."""
    kept = []
    monkeypatch.setattr(language_model, "staged", lambda df: kept.append(df.localCheckpoint()) or kept[-1])
    monkeypatch.setattr(language_model, "train_network", lambda docs, ranks_file, class_of, share, tokens: attention.new_model(share))
    # Made-up counts: the many tokens of the corpus are only counted, not written out.
    counts = spark.createDataFrame([(False, language_model.END_HASH, 2 ** 22 - 3), (False, _word_hash("twice"), 2), (False, _word_hash("once"), 1),
                                    (True, 0, 2 ** 22)], "subword boolean, token long, n long")
    monkeypatch.setattr(language_model, "count_tokens", lambda docs, ranks_file: counts)
    docs = spark.createDataFrame([(1, "twice"), (2, "once")], "doc_id int, text string")
    scored = language_model.score_documents(docs, F.lit(False), f"{FOLDER}/byte_bpe_50k.tiktoken")
    assert {r.n_known for r in scored.collect()} == {2}
    assert kept[-1].select(F.sum(F.size("rare"))).first()[0] == 0


def test_tokens_are_scored_like_a_plain_loop():
    draw = np.random.default_rng(3)
    classes, bounds = draw.integers(0, attention.CLASSES, 150), np.array([0, 1, 70, 150])
    model = attention.new_model(np.full(attention.CLASSES, 1 / attention.CLASSES))
    model.distance[:] = draw.normal(0, 0.5, len(model.distance))
    group = draw.random(attention.CLASSES) < 0.4
    found, grouped = attention.score_tokens(model, classes, bounds, group)
    for begin, end in zip(bounds, bounds[1:]):
        before = [attention.START, *classes[begin:end - 1]]
        for i in range(end - begin):
            # A window starts 16 tokens before the 32 that it scores.
            seen = range(max(0, i // 32 * 32 - 16), i + 1)
            weight = np.exp([model.query[before[i]] @ model.key[before[j]] / 4 + model.distance[i - j] for j in seen])
            mixed = sum(w * model.value[before[j]] for w, j in zip(weight, seen)) / weight.sum()
            chance = np.exp(np.concatenate([mixed, model.own[before[i]]]) @ model.out + model.bias)
            chance /= chance.sum()
            assert abs(found[begin + i] - np.log(chance[classes[begin + i]])) < 1e-4
            assert abs(grouped[begin + i] - np.log(chance[group].sum())) < 1e-4


def test_training_follows_the_slope_of_the_loss():
    draw = np.random.default_rng(5)
    classes, bounds = draw.integers(0, attention.CLASSES, 100), np.array([0, 3, 100])
    before = np.concatenate([[attention.START], classes[:-1]])
    before[bounds[:-1]] = attention.START
    at, absent = attention.cut_windows(classes, bounds)
    model = attention.new_model(np.full(attention.CLASSES, 1 / attention.CLASSES))
    slopes = attention._slopes(model, before[at], classes[at][:, attention.CONTEXT:], absent)
    loss = lambda table, value: -attention.score_tokens(model._replace(**{table: value}), classes, bounds, np.ones(attention.CLASSES, bool))[0].mean()
    for table, slope in zip(model._fields, slopes, strict=True):
        # Along its own slope, a table changes the loss by the slope's length.
        length = np.linalg.norm(slope)
        step = (slope * (0.05 / length)).astype(np.float32)
        value = getattr(model, table)
        assert abs((loss(table, value + step) - loss(table, value - step)) / 0.1 - length) < 0.02 * length + 1e-5, table


def test_probabilities_of_all_classes_are_held_for_a_few_positions_only():
    """Larger arrays would leave the processor's cache between the steps of the arithmetic."""
    windows = 1024
    classes = np.random.default_rng(6).integers(0, attention.CLASSES, windows * attention.SCORED)
    model = attention.new_model(np.full(attention.CLASSES, 1 / attention.CLASSES))
    tracemalloc.start()
    attention.score_tokens(model, classes, np.array([0, len(classes)]), np.ones(attention.CLASSES, bool), batch=windows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(classes) * attention.CLASSES * 4


def test_probabilities_of_different_texts_add_up_to_one_at_most(spark, monkeypatch):
    """The texts are all words of one or two letters, some of them never seen in training, and the empty text."""
    monkeypatch.setattr(language_model, "SHARE_TOKENS", 20_000)
    letters = "abcdefgh"
    words = [*letters, *(a + b for a in letters for b in letters), ""]
    seen = [(i, draw) for i, draw in enumerate(random.Random(4).choices(words, k=400))]
    docs = spark.createDataFrame([*seen, *((1000 + i, word) for i, word in enumerate(words))], "doc_id int, text string")
    scored = language_model.score_documents(docs, F.col("doc_id") >= 1000, f"{FOLDER}/byte_bpe_50k.tiktoken").where("held_out")
    total = scored.agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0.2 < total <= 1


def test_network_learns_from_every_document(spark, monkeypatch):
    def count_only(model, classes, bounds, *rest):
        return model._replace(bias=model.bias + np.float32(len(bounds) - 1))

    # Each copy adds the number of its texts to the bias, so the average tells how many were used.
    monkeypatch.setattr(language_model, "train", count_only)
    monkeypatch.setattr(language_model, "SHARE_TOKENS", 10_000)
    docs = labelled(spark, 3000)
    class_of, share = np.full(120_000, 255), np.full(257, 1 / 257)
    model = language_model.train_network(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", class_of, share, 50_000)
    added = model.bias[0] - language_model.new_model(share).bias[0]
    assert abs(added * 5 - 3000) < 0.01


def test_fingerprints_are_what_is_compared(spark):
    def read(print_):
        rows = [cell.split(".") for cell in print_.split(" ")]
        return [tuple(int(part, 16) for part in row) for row in rows]

    texts = ["\n".join(f"line {i}" for i in range(k, k + 60)) for k in (0, 2)] + [None, "", "one"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*enumerate(texts), (9, texts[0])]], "doc_id int, text string, digests string")
    found = {row.doc_id: row for row in text_sketches.compare_versions(docs).collect()}
    assert found[0].fingerprint == found[9].fingerprint != found[1].fingerprint and found[2].fingerprint == found[3].fingerprint
    signed = lambda x: x if x < 2 ** 63 else x - 2 ** 64
    # Each paragraph is counted in three cells.
    counts = [sum(signed(row[0]) for row in read(found[i].fingerprint)) for i in (0, 4)]
    assert counts == [3 * len(paragraphs(texts[0])), 3 * len(paragraphs(texts[4]))]
    for i, row in found.items():
        text, after = ((texts + [texts[0]])[min(k % 6, 5)] or "" for k in (min(i, 5), min(i, 5) + 1))
        half = len(text) // 2
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
    assert text_sketches.compare_versions(docs.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion(spark):
    def seconds(lines):
        text = "\n".join(f"a line of its own {i}" for i in range(lines))
        docs = spark.createDataFrame([(0, text), (1, text.replace("own", "new"))], "doc_id int, text string")
        start = time.monotonic()
        near = {row.doc_id: row.near_next for row in text_sketches.compare_versions(docs).collect()}
        assert near[0] == near[1] < 0.1
        return time.monotonic() - start

    seconds(100)
    assert seconds(16_000) < 8 * seconds(4_000)
