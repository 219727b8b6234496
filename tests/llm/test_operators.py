"""Each operator against a plain version, the library it equals, an exact round trip or held-out rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from natalstat.llm import bpe, decontamination, fingerprints, jaccard, language, library, markov, packing, pages, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ENGLISH, GERMAN = "the cat sat with three other birds near water".split(), "der Hund und die Katze schlafen nicht im Zimmer".split()


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_groups_equal_all_pairs(spark, make_sentences):
    texts = make_sentences([f"w{i}" for i in range(400)], 30, 1)
    texts += [t.replace(" w1", " x1", 1) for t in texts] + [t + " end" * k for t in texts[:5] for k in range(1, 4)] + ["w1 w2", "W1  w2", "", None, " "]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets, low = [shingle_set(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    assert found == {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_repeated_rows_come_back_as_often_as_they_came(spark):
    text = "one two three four five six"
    rows = [(1, text), (2, text), (2, text), (3, text), (3, text), (3, "seven eight"), (4, None), (4, None)]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles) for r in found) == [(1, 2), (2, 2), (2, 2), (3, 1), (3, 2), (3, 2), (4, 0), (4, 0)]
    assert all(r.component_id == 1 for r in found if r.n_shingles == 2)


def test_blocks_find_what_one_block_finds(spark, make_sentences, monkeypatch):
    base = make_sentences([f"w{i}" for i in range(300)], 1, 2, 100)[0].split()
    rows = [(i, " ".join([*base[: i % 50], f"n{i}", *base[i % 50 + 1 :]])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in jaccard.similar_groups(docs).collect()}
    monkeypatch.setattr(jaccard, "BLOCK", 2_000)
    monkeypatch.setattr(jaccard, "ROWS", 20)
    assert {tuple(r) for r in jaccard.similar_groups(docs).collect()} == whole


def test_language_of_held_out_texts(spark, make_sentences, odd_docs, no_docs):
    rows = [(i, t, "en") for i, t in enumerate(make_sentences(ENGLISH, 60, 3))] + [(100 + i, t, "de") for i, t in enumerate(make_sentences(GERMAN, 60, 4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 3 > 0"))
    found = docs.where("doc_id % 3 = 0").select("lang", language.identify(model).alias("f")).collect()
    assert all(r.lang == r.f.lang_pred and not r.f.rejected for r in found)
    odd = odd_docs.select("doc_id", language.identify(model).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang_pred for r in odd[:3]] == ["und"] * 3 and all(0 <= r.f.score <= 1 for r in odd)
    assert language.train(no_docs.withColumn("lang", F.lit("en"))) is None
    none = odd_docs.select("text", language.identify(None).alias("f")).collect()
    assert {r.f.lang_pred for r in none} == {"und"} and all(r.f.rejected == (not (r.text or "").strip()) for r in none)


@pytest.mark.parametrize("common", [0, 100])
def test_unseen_scripts_are_rejected_beside_a_rare_language(spark, make_sentences, common):
    rows = [(i, t, "en") for i, t in enumerate(make_sentences(ENGLISH, common, 12))] + [(200 + i, t, "de") for i, t in enumerate(make_sentences(GERMAN, 3, 13))]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = pa.array(["кошка сидела у воды и смотрела на птиц " * 4, *make_sentences(GERMAN, 5, 14)])
    found = language.predict(model, texts).to_pylist()
    assert [r["rejected"] for r in found] == [True] + [False] * 5 and {r["lang_pred"] for r in found[1:]} == {"de"}


def test_toxicity_of_held_out_texts(spark, make_sentences, odd_docs):
    clean = make_sentences(ENGLISH, 120, 5, 90)
    # Made-up insults stand for toxic words.
    rows = [(i, t if i % 3 else t + f" you zorgl{'ing' if i % 2 else 'ed'} grumpf " + t, int(i % 3 == 0)) for i, t in enumerate(clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 90"))
    found = docs.where("doc_id >= 90").select("toxic", toxicity.toxicity(model).alias("score")).collect()
    assert all((r.score >= toxicity.TOXIC_AT) == bool(r.toxic) for r in found)
    odd = [r[0] for r in odd_docs.orderBy("doc_id").select(toxicity.toxicity(model)).collect()]
    assert odd[:3] == [0, 0, 0] and all(0 <= s <= 1 for s in odd)
    assert toxicity.train(docs, docs.where("toxic = 0")) is None


@pytest.mark.skipif(not TOKENIZERS, reason="needs the folder of tokenizers")
def test_encoding_equals_the_library(odd_docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    known, expected = bpe.read_vocabulary(path), Tokenizer.from_file(path)
    for row in odd_docs.select("text", bpe.round_trip(known).alias("f")).collect():
        ids = expected.encode(row.text or "", add_special_tokens=False).ids
        assert row.f.ids == ids and row.f.decoded == expected.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif(not TOKENIZERS, reason="needs the folder of tokenizers")
def test_packed_files_return_every_id(spark, odd_docs, no_docs):
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        data = file.read()
    encode = lambda texts: library.encode_with_end(data, 0, texts)
    files = packing.write_ids(odd_docs, encode, 50_256, 3)
    tokenizer, start = Tokenizer.from_str(data), 0
    for row, text in zip(packing.read_ids(files).orderBy("key").collect(), odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(text.text or "", add_special_tokens=False).ids
        assert (row.key, row.start, row.n_tokens) == (text.doc_id, start, len(ids) + 1)
        start += row.n_tokens
    assert packing.read_ids(packing.write_ids(no_docs, encode, 50_256, 3)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_any_width(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1_000).astype(np.uint32)
    words = packing.pack(ids, bits)
    assert len(words) == 16 * bits and (packing.unpack(words, bits, 130, 777) == ids[130:777]).all()


def test_one_text_is_read_from_its_place(tmp_path):
    path = str(tmp_path / "a.ids")
    blocks = [(np.array([1, 2]), np.array([70, 0]), np.arange(70)), (np.array([5]), np.array([130]), np.arange(130) + 9)]
    assert packing.write_file(path, 9, iter(blocks)) == (3, 200)
    with pa.OSFile(path) as file:
        index = packing.read_index(file)
        assert packing.read_text(file, index, 2).tolist() == list(range(9, 139)) and not len(packing.read_text(file, index, 1))


def test_passages_are_found_and_others_left(spark, make_sentences, odd_docs, no_docs):
    item, other = make_sentences([f"w{i}" for i in range(300)], 2, 6, 60)
    near = " ".join([*item.split()[:30], "changed", *item.split()[31:]])
    texts = [f"before {item} after", near + " tail " * 9, " ".join(item.split()[:30]), other, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (None, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.word, r.n_words) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {(0, 7): (1, 60), (1, 7): (0, 60)}
    assert decontamination.find_passages(odd_docs, items).count() == decontamination.find_passages(no_docs, items).count() == 0


def test_passages_in_texts_shorter_than_the_item_and_of_five_words(spark, make_sentences):
    item = make_sentences([f"w{i}" for i in range(300)], 1, 10)[0]
    texts = [item.rsplit(" ", 1)[0], " ".join(item.split()[:20]), "so one two three four five it is", "one two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "One two three four five"), (3, "one two three four")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.word, r.n_words) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {(0, 1, 0, 39), (2, 2, 1, 5), (3, 3, 0, 4)}


def test_fingerprints_seldom_miss_a_similar_passage(spark, make_sentences):
    items = make_sentences([f"w{i}" for i in range(3_000)], 300, 12, 60)
    rows = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_passages(rows(" ".join(x.split()[:48]) for x in items), rows(items).withColumnRenamed("doc_id", "item_id"))
    assert found.where("doc_id = item_id and abs(similarity - 44 / 56) < 1e-6").count() >= 0.95 * len(items)


def test_passages_with_their_halves_swapped(spark, make_sentences):
    item, around = make_sentences([f"w{i}" for i in range(2_000)], 2, 11)
    words = item.split()
    text = " ".join([around, *words[20:], *words[:20], around])
    found = decontamination.find_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(2, item)], "item_id long, text string")).collect()
    assert [(r.word, r.n_words, r.similarity) for r in found] == [(40, 40, 0.8)]


def test_fingerprints_estimate_the_similarity(spark, make_sentences, odd_docs):
    texts = make_sentences([f"w{i}" for i in range(500)], 30, 7, 400)
    rows = fingerprints.compare_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), blocks=4).collect()
    terms = lambda t: Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4))
    for r in rows:
        text, after = texts[r.doc_id], texts[r.doc_id - 1]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        a, b = terms(text), terms(edited)
        assert abs(r.near_edited - sum((a & b).values()) / sum((a | b).values())) < 0.2 and r.near_next < 0.1
    odd = {r.doc_id: r for r in fingerprints.compare_with_next(odd_docs, blocks=3).collect()}
    assert len(odd) == odd_docs.count() and odd[3].fingerprint == odd[10].fingerprint and odd[0].fingerprint == odd[1].fingerprint


def test_fingerprints_weigh_repeated_terms(spark):
    """Shingles of one word repeated up to 1,000 times beside single ones, with similarities from 0 to 1."""
    rng = random.Random(5)
    text = lambda times, start, others: " ".join(["la"] * times + [f"w{i}" for i in range(start, start + others)])
    texts = [text(rng.choice([0, 5, 30, 300, 1_000]), rng.choice([0, 100]), rng.choice([10, 200, 400])) for _ in range(60)]
    terms = lambda t: Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4))
    rows = fingerprints.compare_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), blocks=2).collect()
    misses = []
    for r in rows:
        a, b = terms(texts[r.doc_id]), terms(texts[r.doc_id - 1])
        misses.append(r.near_next - sum((a & b).values()) / sum((a | b).values()))
    assert max(map(abs, misses)) < 0.2 and sum(m * m for m in misses) ** 0.5 / len(misses) ** 0.5 < 0.06 and abs(sum(misses)) / len(misses) < 0.02


def test_likelihood_sums_over_all_state_paths():
    rng = np.random.default_rng(1)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    k = markov.STATES
    model = markov.Model(np.zeros(0, np.uint64), np.zeros(0), norm(rng.random(k), 0), norm(rng.random((k, k)), 1), norm(rng.random((5, k)), 0))
    count = np.array([1, 100, 33])
    symbols = rng.integers(0, 5, count.sum())
    for got, part in zip(markov.likelihood(model, symbols, count), np.split(symbols, np.cumsum(count)[:-1]), strict=True):
        state = model.start
        for s in part:
            state = state @ model.move * model.emit[s]
        assert math.isclose(got, math.log(state.sum()), rel_tol=1e-9)


def random_model(symbols):
    rng = np.random.default_rng(4)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    k = markov.STATES
    return markov.Model(np.zeros(0, np.uint64), np.zeros(0), norm(rng.random(k) ** 3, 0), norm(rng.random((k, k)) ** 3, 1), norm(rng.random((symbols, k)) ** 3, 0))


def test_expected_counts_sum_over_all_state_paths():
    model, k = random_model(4), markov.STATES
    texts = [[0, 3, 1], [2], [1, 1]]
    start, moves, emitted = np.zeros(k), np.zeros((k, k)), np.zeros((4, k))
    for text in texts:
        ways = {}
        for path in itertools.product(range(k), repeat=len(text) + 1):
            steps = zip(path, path[1:], text, strict=False)
            ways[path] = model.start[path[0]] * math.prod(model.move[a, b] * model.emit[s, b] for a, b, s in steps)
        total = sum(ways.values())
        for path, chance in ways.items():
            start[path[0]] += chance / total
            for a, b, s in zip(path, path[1:], text, strict=False):
                moves[a, b] += chance / total
                emitted[s, b] += chance / total
    found = markov.expected(model, np.concatenate(texts), np.array([len(t) for t in texts]))
    assert all(np.allclose(a, b) for a, b in zip(found, (start, moves, emitted), strict=True))


def test_updates_never_lower_the_likelihood():
    rng = np.random.default_rng(2)
    count = rng.integers(1, markov.SPAN, 60)
    symbols = np.concatenate([np.arange(n) % 5 if n % 2 else rng.integers(5, 9, n) for n in count])
    model, before = random_model(9), -np.inf
    for _ in range(12):
        after = markov.likelihood(model, symbols, count).sum()
        assert after >= before - 1e-9
        start, moves, emitted = markov.expected(model, symbols, count)
        model = model._replace(start=start / start.sum(), move=moves / moves.sum(axis=1, keepdims=True), emit=emitted / emitted.sum(axis=0))
        before = after


def test_model_scores_held_out_texts_above_single_words(spark, make_sentences, odd_docs, no_docs):
    rows = list(enumerate(make_sentences(ENGLISH, 150, 8) + make_sentences(GERMAN, 150, 9)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = markov.score(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 > 0")).collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert {r.n_tokens for r in found} == {41}
    odd = markov.score(odd_docs, odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(math.isfinite(r.score) and r.n_known == r.n_tokens for r in odd)
    assert {r.n_known for r in markov.score(odd_docs, no_docs).collect()} == {0}


def test_model_tells_apart_all_words_seen_often(spark, make_sentences, monkeypatch):
    monkeypatch.setattr(markov, "FREQUENT", 2)
    monkeypatch.setattr(markov, "FIRST_PASSES", 2)
    docs = spark.createDataFrame(list(enumerate(make_sentences(ENGLISH, 150, 8) + make_sentences(GERMAN, 150, 9))), "doc_id long, text string")
    found = markov.score(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 > 0")).collect()
    assert sum(r.score - r.base_score for r in found) > 0.2 * sum(r.n_tokens for r in found)


def test_model_learns_from_all_texts_whatever_their_keys(spark, make_sentences):
    texts = make_sentences(ENGLISH, 40, 8) + make_sentences(GERMAN, 40, 9)
    scores = []
    for first in (0, 1000):
        docs = spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
        scores.append([r.score for r in markov.score(docs, docs).orderBy("doc_id").collect()])
    assert np.allclose(*scores, rtol=1e-6)


def test_token_counts_equal_plain_dynamic_programming():
    pieces = {p: i + 1 for i, p in enumerate(["▁th", "e", "▁", "t", "h", "re", "▁the", "r", "ere"])}
    known = token_counts.vocabulary(pieces)
    words = ["▁there", "▁the", "▁three", "▁é", "the"]

    def plain(word: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[s][0] - math.log(pieces[word[s:end]]), best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            width = len(word[end - 1].encode())
            best.append(max(ways) if ways else (best[-1][0] + known.byte * width, best[-1][1] + width))
        return best[-1][1]

    assert token_counts.word_tokens(known, words).tolist() == [plain(w) for w in words]
    assert token_counts.count(known, pa.array([None, "", " ", "the the\n"])).to_pylist() == [0, 0, 0, 2 * plain("▁the") + 1]


def test_token_counts_cover_white_space():
    known = token_counts.vocabulary({p: i + 1 for i, p in enumerate(["▁a", "▁b", "b", "▁▁▁", "▁"])})
    texts = ["a b", "a\t\t\tb", "a    b", "a\n   \tb", "a\u3000b", "a "]
    assert token_counts.count(known, pa.array(texts)).to_pylist() == [2, 5, 3, 5, 5, 2]
    assert all("".join(token_counts.words(t)) == " " + t for t in texts)


def test_main_text_of_pages(spark):
    page = '<html><head><title>T</title><script>"</p>"</script></head><body><nav><a>Menu</a></nav><div class="main"><h1>Title {0}</h1><p>A &amp; <b>b</b>\n c {1}<p>Next<div class="comments">Reader</div></div><footer>End</footer></body></html>'
    rows = [(i, f"http://h{i % 2}.example/{i}", page.format(i, "word " * 30)) for i in range(12)] + [(12, None, None), (13, "x", ""), (14, "x", "plain <text")]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i}\nA & b c {'word ' * 29}word\nNext" for i in range(12))
    assert (found[12], found[13], found[14]) == ("", "", "plain <text")


@pytest.mark.parametrize("around", [["div.main"], []])
def test_pages_without_text_in_the_slot_keep_their_text(around):
    assert pages.article("<body><p>One<br>two</p><p>Three</p></body>", around) == "One two\nThree"
    assert pages.article('<body><div class="main"> <br>&nbsp;</div><p>Three</p></body>', around) == "Three"


def test_titles_and_parts_beside_the_largest_are_kept(spark):
    page = '<body><nav>Menu</nav><form id="all"><article><h1>Title {0}</h1><div class="body">{1}</div><div class="more">{2}</div></article></form></body>'
    rows = [(i, f"http://h.example/{i}", page.format(i, f"one{i} " * 55, f"two{i} " * 40)) for i in range(6)]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n") for r in found} == {i: [f"Title {i}", (f"one{i} " * 55).strip(), (f"two{i} " * 40).strip()] for i in range(6)}


def test_lines_that_all_pages_of_a_host_have_are_dropped(spark):
    page = '<body><div class="x1">Read our terms</div><article><h1>Title {0}</h1><p>{1}</p><div>All rights reserved</div></article></body>'
    rows = [(i, f"http://h.example/{i}", page.format(i, f"word{i} " * 20)) for i in range(6)]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\n" + (f"word{i} " * 20).strip() for i in range(6)}


@pytest.mark.parametrize("hosts", [1, 6])
def test_subheadings_that_pages_share_are_kept(spark, hosts):
    page = '<body class="comments-open"><form><div><a href="/a">Start</a> <a href="/b">Shop</a></div><div class="text"><h1>Dish {0}</h1><h2>Ingredients</h2><p>{1}</p><h2>Steps</h2><p>{2}</p></div></form></body>'
    rows = [(i, f"http://h{i % hosts}.example/{i}", page.format(i, f"flour{i} " * 20, f"stir{i} " * 20)) for i in range(6)]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n") for r in found} == {i: [f"Dish {i}", "Ingredients", (f"flour{i} " * 20).strip(), "Steps", (f"stir{i} " * 20).strip()] for i in range(6)}


@pytest.mark.parametrize(("html", "text"), [
    ('<p class="a"">Hello</p>', "Hello"),
    ('<p title="a > b">Hello</p>', "Hello"),
    ('<div><p class="market-share">It grew</p></div>', "It grew"),
    ('<div class="article-header"><h1>Title</h1></div><article><p>Text</p></article>', "Title\nText"),
    ('<article><header><h1>Title</h1></header><p>Text</p><div id="comments"><article>I like it very much</article></div></article>', "Title\nText"),
    ("<nav>Menu</nav>", ""),
    ("", ""),
])
def test_single_pages(html, text):
    assert pages.article(html, []) == text


def test_menus_and_notices_in_plain_containers_are_dropped(spark):
    page = '<body><div><ul><li><a>One {0}</a></li><li><a>Two</a></li></ul></div><div class="k7">We moved house</div><div class="k8"><p>{1}</p><p>{1}</p></div></body>'
    rows = [(i, f"http://h.example/{i}", page.format(i, f"word{i} " * 20)) for i in range(4)]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))).collect()
    assert {r.page_id: r.text for r in found} == {i: "\n".join([(f"word{i} " * 20).strip()] * 2) for i in range(4)}
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
