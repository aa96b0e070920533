"""Corpus operators on small rows made up for the tests, compared with brute force or exact round trips."""

import hashlib
import os
import random
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.llm import (decontaminate, exact_dedup, jobs, mixing, near_dedup, packing, page_text, personal_data,
                           secrets, sharding, toxicity)
from linkpulse.llm.tokenizers import RankTokenizer

DOCS = "doc_id long, text string, lang string, source string, node string"
ODD = [(1, None, None, None, "x"), (2, "", "en", "a", None), (3, " \t\n", "en", "a", ""), (4, "word", None, "b", "x"),
       (5, "w " * 30000, "en", None, "x"), (6, "word", "en", "a", "x"), (6, "word", "en", "a", "x"),
       (None, "some text", "en", "a", "x")]


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_dedup_picks_longest_then_smallest_id(spark, odd, empty):
    docs = spark.createDataFrame([(5, "a b"), (3, "ab"), (4, "a  b"), (2, "a\t\nb"), (9, "c")], "doc_id long, text string")
    index = f"t_{uuid.uuid4().hex}"
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), index)
    rows = by_id(exact_dedup.deduplicate(spark, docs, index, path, buckets=2))
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in rows.items()} == {
        2: (2, 4, True), 3: (2, 4, False), 4: (2, 4, False), 5: (2, 4, False), 9: (9, 1, True)}
    assert rows[3]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()
    later = by_id(exact_dedup.deduplicate(spark, spark.createDataFrame([(1, "a  b"), (8, "new")], docs.schema), index))
    assert later[1]["keep_id"] == 2 and not later[1]["kept"] and later[8]["kept"]
    assert spark.table(index).count() == 3
    assert exact_dedup.deduplicate(spark, odd, f"{index}_odd", path + "o", buckets=2).count() == len(ODD)
    assert exact_dedup.deduplicate(spark, empty, f"{index}_none", path + "n", buckets=2).count() == 0


def test_first_batch_is_matched_with_the_index_too(spark, monkeypatch):
    frame, joins = type(spark.range(0)), []
    join = frame.join
    monkeypatch.setattr(frame, "join", lambda self, other, on=None, how=None: joins.append(how) or join(self, other, on, how))
    index = f"t_{uuid.uuid4().hex}"
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), index)
    for batch in ([("a", 1), ("b", 2)], [("b", 3), ("c", 4)]):
        exact_dedup.append_new_digests(spark, spark.createDataFrame(batch, "text_sha256 string, keep_id long"), index, path, 2)
    assert joins == ["left_anti"] * 2
    assert sorted(map(tuple, spark.table(index).collect())) == [("a", 1), ("b", 2), ("c", 4)]


def test_shards_are_stable_even_and_gapless(spark, odd):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.assign_shards(docs, 8).collect()
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    assert 300 < sum(r["grown_shard"] == 8 for r in rows) < 600
    assert rows[0]["size"] == 3 and rows[0]["text_crc32"] == zlib.crc32("é".encode())
    assert sharding.assign_shards(odd, 8).count() == len(ODD)


def test_decontamination_tolerates_replaced_words(spark, odd, empty):
    rng = random.Random(3)
    item = words(rng, 20).split()
    changed = item[:6] + ["zzz"] + item[7:13] + ["yyy"] + item[14:]
    docs = spark.createDataFrame([(1, f"{words(rng, 50)} {' '.join(item)}, {words(rng, 9)}"),
                                  (2, f"{words(rng, 50)} {' '.join(changed).upper()}"), (3, words(rng, 99)),
                                  (4, " ".join(item[:7])), (5, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = by_id(decontaminate.benchmark_overlaps(docs, bench))
    assert set(found) == {1, 2} and found[1]["matched_words"] == 20 and found[1]["first_word"] == 50
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, bench).collect()} == {3, 4, 5}
    assert decontaminate.drop_contaminated(odd, bench).columns == odd.columns
    assert decontaminate.benchmark_overlaps(empty, bench).count() == 0
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 5


def test_decontamination_counts_equal_words_around_a_hit(spark):
    # Made-up passages: only the first nine words of the item hold a seed, later ones are replaced in between.
    item = words(random.Random(4), 30).split()
    changed = [w if i < 9 or i % 3 else "zzz" for i, w in enumerate(item)]
    docs = spark.createDataFrame([
        (1, f"before {' '.join(changed)} after"), (2, " ".join(item[:9])), (3, "So: two plus two is FOUR, yes"),
        (4, "two plus two"), (5, " ".join(changed[4:] + item[:2])), (6, " ".join(item[:15] + ["new"] + item[15:])),
        (7, " ".join(item[12:]))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "two plus two is four"), (3, "yes")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): tuple(r)[2:] for r in decontaminate.benchmark_overlaps(docs, bench).collect()}
    assert found == {(1, 1): (23, 30, 1, 30), (3, 2): (5, 5, 1, 5), (3, 3): (1, 1, 6, 6), (6, 1): (30, 30, 0, 30),
                     (7, 1): (18, 30, 0, 17)}


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = words(rng, 60).split()
        for _ in range(rng.choice([1, 2, 15])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = words(rng, 1)
            texts.append(" ".join(copy))
    texts += ["one two", "one  TWO", "two one", "", None]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(near_dedup.near_duplicates(spark, docs))
    assert [rows[i]["component_id"] for i in range(len(texts))] == root
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.near_duplicates(spark, odd).count() == len(ODD)
    assert near_dedup.drop_near_duplicates(spark, odd).columns == odd.columns
    assert near_dedup.near_duplicates(spark, empty).count() == 0


def test_mixture_budgets_help_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "l0 string, l1 string, tokens long")
    got = {r["l1"]: r["budget"] for r in mixing.leaf_budgets(leaves, ["l0", "l1"], {"a": 1.0, "b": 3.0}, 400.0, 1).collect()}
    assert got == pytest.approx({"x": 10, "y": 90, "z": 300})


def test_mixture_reaches_its_budgets(spark, odd, empty):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("three short words").alias("text"),
                                    F.when(F.col("id") < 1000, "small").otherwise("large").alias("source"))
    rows = mixing.mix_sources(spark, docs, {"source": F.col("source")}, {"small": 1.0, "large": 1.0}, epochs=2).collect()
    used = {s: sum(r["copies"] for r in rows if r["source"] == s) for s in ("small", "large")}
    assert used == {"small": 1500, "large": 1500}
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    assert all(r["copies"] > 0 and r["text"].strip() for r in mixing.mix_sources(spark, odd, levels, {}).collect())
    assert mixing.mix_sources(spark, empty, levels, {}).count() == 0


def test_packing_is_lossless(spark, odd):
    rows = packing.pack_documents(odd.filter("doc_id != 6"), jobs.tokenizer_file(), capacity=512).collect()
    pieces = {}
    for r in rows:
        ends = r["segment_ends"]
        assert len(r["ids"]) == len(r["positions"]) == 512 and ends[0] == 0 and ends[-1] <= 512
        for doc, piece, a, b in zip(r["doc_ids"], r["pieces"], ends, ends[1:]):
            assert r["positions"][a:b] == list(range(b - a))
            pieces[doc, piece] = r["ids"][a:b]
    encoder = RankTokenizer(jobs.tokenizer_file()).encoding
    for doc, text, *_ in ODD:
        if text and doc != 6 and doc is not None:
            ids = [i for key in sorted(k for k in pieces if k[0] == doc) for i in pieces[key]]
            assert ids[-1] == packing.END_OF_TEXT and encoder.decode(ids[:-1]) == text


def test_best_fit_decreasing_matches_plain_search():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    room, expected = [], 0
    for length in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= length
        else:
            room.append(100 - length)
    rows = packing.best_fit_decreasing(lengths, 100)
    assert len(rows) == len(room) and sorted(i for r in rows for i in r) == list(range(500))
    assert max(sum(lengths[i] for i in r) for r in rows) <= 100


def test_page_text_drops_what_pages_share(spark):
    # Made-up pages of one host; the second has no declared article.
    shared = "<nav><a>Home</a></nav><div>Try our app</div>"
    pages = spark.createDataFrame([
        (1, "http://h.example/a/1", f"<title>t</title>{shared}<article><h1>One &amp; two</h1><p>A  <b>b</b>old<br>x</p>"
                                    "<div class='comments'>me too</div></article><script>var a='<p>';</script>"),
        (2, "http://h.example/a/2", f"<body>{shared}<div>Only here</div><footer>f</footer>"),
        (3, None, None), (4, "http://[bad", "")], "page_id long, url string, html string")
    text = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_main_text(pages).collect()}
    assert text == {1: ("One & two\n\nA bold x", 19), 2: ("Only here", 9), 3: ("", 0), 4: ("", 0)}


def test_secrets_link_parts_only_together(spark, odd):
    # Made-up credentials.
    key = "AKIA" + "B" * 16
    text = f'user: bobby pw Ab3dEf6hIj9kLmNo0pQrStUv\n\nX9x{"Yz" * 12} api_key="abcdef" {key} token=ab {"0f" * 12}'
    rows = by_id(secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")))
    kinds = [(s.split(":")[0], text[int(s.split(":")[1]):int(s.split(":")[2])]) for s in rows[1]["spans"].split(",")]
    assert kinds == [("name", "user: bobby"), ("random", "Ab3dEf6hIj9kLmNo0pQrStUv"), ("random", "X9x" + "Yz" * 12),
                     ("assign", 'api_key="abcdef'), ("access", key), ("hex", "0f" * 12)]
    assert (rows[1]["n_assign"], rows[1]["n_access"], rows[1]["n_hex"], rows[1]["n_linked"]) == (1, 1, 1, 3)
    assert secrets.find_secrets(odd).count() == len(ODD)


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages without a declared article; the first host has only copies of one page.
    def page(text, views):
        return f"<div>Try our app</div><div>{text}</div><div>{views} views</div>"

    one, two = "The first of two long stories on this host", "Another story, which is about as long"
    pages = spark.createDataFrame([
        (1, "http://a.example/1", page(one, 7)), (2, "http://a.example/1?print", page(one, 7)),
        (3, "http://b.example/1", page(one, 7)), (4, "http://b.example/1?print", page(one, 8)),
        (5, "http://b.example/2", page(two, 9)), (6, "http://b.example/3", "")], "page_id long, url string, html string")
    text = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert text == {1: f"Try our app\n\n{one}\n\n7 views", 2: f"Try our app\n\n{one}\n\n7 views",
                    3: f"{one}\n\n7 views", 4: f"{one}\n\n8 views", 5: f"{two}\n\n9 views", 6: ""}


def test_sections_of_a_large_host_meet_their_own_pages(spark):
    # Made-up pages: each section of three pages has a notice of its own.
    rng = random.Random(6)
    stories = [words(rng, 20) for _ in range(900)]
    pages = spark.createDataFrame([
        (i, f"http://h.example/{i // 3:03}/{i}", f"<div>Notice of section {i // 3}</div><div>{story}</div>")
        for i, story in enumerate(stories)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()} == dict(enumerate(stories))


@pytest.mark.parametrize("html, text", [
    # Made-up pages.
    ("<main class='site-main has-sidebar'><p>One</p></main>", "One"),
    ("<div class='ad'>Buy</div><article class='post category-social'><p>One</p></article>", "One"),
    ("<main><p>One</p><ol class='comment-list'><li><article class='comment-body'><p>me too</p></article></ol></main>", "One"),
    ("<article><p>One</p></article><div id='comments'><article><p>me too</p></article></div>", "One"),
    ("<article><p>One</p></article><aside><article class='related-post'><p>Two</p></article></aside>", "One")])
def test_names_of_an_article_do_not_hide_it(html, text):
    assert page_text.main_text(page_text.page_lines(html), None) == text


@pytest.mark.parametrize("text, secret", [
    # Made-up credentials.
    (f"aws_access_key_id=AKIA{'B' * 16}\naws_secret_access_key=wJ4l{'rX/t' * 9}", f"wJ4l{'rX/t' * 9}"),
    (f"Protocol=https;AccountName=shop;AccountKey=q7{'Rk+d' * 21}==;Suffix=x", f"q7{'Rk+d' * 21}==")])
def test_secrets_after_an_equals_sign_are_linked(text, secret):
    certain = secrets.certain_secrets(text)
    linked = secrets.link_parts(text, certain, secrets.weak_parts(text, certain))
    assert secret in [text[start:end] for kind, start, end in linked if kind == "random"]


@pytest.mark.parametrize("text, plain, hidden", [
    # Made-up identifiers.
    ("é a@b.co, @x.y 1.2.3.256 1.2.3.4", ["a@b.co", "1.2.3.4"], []),
    ("4111 1111 1111 1111 and 4111 1111 1111 1112; +1 (555) 010-9999", ["4111 1111 1111 1111", "+1 (555) 010-9999"], []),
    ("write to bob.x at mail dot example dot com now", [], ["bob.x at mail dot example dot com"]),
    ("é ｂob [at] ex (dot) com", [], ["ｂob [at] ex (dot) com"]),
    ("jane [at] example dot com, joe@example dot com", [], ["jane [at] example dot com", "joe@example dot com"]),
    ("jane at example [dot] com; joe[@]example[.]com", [], ["jane at example [dot] com", "joe[@]example[.]com"]),
    ("from 192 dot 168 dot 1 dot 20 or 10[.]0[.]0[.]7", [], ["192 dot 168 dot 1 dot 20", "10[.]0[.]0[.]7"]),
    ("Look at example.com (at) noon", [], []),
    ("plus one five five five oh one oh nine nine nine nine!", [], ["plus one five five five oh one oh nine nine nine nine"]),
    ("We met at noon. The dot at last", [], []), ("@" * 5000 + "a" * 5000, [], [])])
def test_personal_data_spans(text, plain, hidden):
    found = personal_data.identifiers(text)
    assert [[text[a:b] for _, a, b in part] for part in found] == [plain, hidden]


def test_toxicity_learns_from_positives_and_unlabelled(spark, odd, empty):
    rng = random.Random(2)
    vocabulary = words(rng, 200).split()
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        text = rng.choices(vocabulary, k=40) + (["nastyword"] if toxic else [])  # made-up slur
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 600], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = by_id(toxicity.score(docs, model))
    held = [(scores[i]["score"], t) for i, _, t in rows if i >= 600]
    assert min(s for s, t in held if t) > max(s for s, t in held if not t)
    assert toxicity.score(odd, model).count() == len(ODD)
    assert toxicity.score(odd, toxicity.train(empty, labels.limit(0))).agg(F.max("score")).first()[0] == 0


def test_scores_of_held_out_documents_are_accurate(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    rows = jobs.score_toxicity(spark, sf_mid).join(labels, "doc_id").filter("held_out and toxic is not null").collect()
    score, toxic = np.array([r["score"] for r in rows]), np.array([r["toxic"] == 1 for r in rows])
    assert (score[toxic][:, None] > score[~toxic]).mean() > 0.8


def test_weight_decay_is_chosen_on_left_out_texts():
    # Features 1 to 5 mark toxic texts in this made-up sample; all others are chance.
    rng = np.random.default_rng(3)
    positive = np.arange(600) % 6 == 0
    texts = [np.unique(np.append(rng.integers(10, 5000, 60), rng.integers(1, 6, 2 * p))).astype(np.int32) for p in positive]
    chosen = toxicity.choose_decay(texts, positive, 0.17)
    order = rng.permutation(600)
    assert chosen in toxicity.DECAYS
    assert chosen == toxicity.choose_decay([texts[i] for i in order], positive[order], 0.17)
    assert toxicity.non_negative_risk(np.where(positive, 5.0, -5.0), positive, 0.17) < toxicity.non_negative_risk(
        np.zeros(600), positive, 0.17)
    # Nothing to compare: a single text lies in one part only.
    assert toxicity.choose_decay(texts[:1], positive[:1], 0.17) == toxicity.DECAYS[0]
